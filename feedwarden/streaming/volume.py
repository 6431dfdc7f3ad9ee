"""A live table of volume warnings, recomputed when late-arriving batches change a baseline."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from feedwarden.functions.arrays import struct_of
from feedwarden.operators.groups import union_by_name
from feedwarden.operators.sequences import with_bounded_window
from feedwarden.reports.ledger import BATCH_COLUMNS, succeeded
from feedwarden.reports.volume import (
    BASELINE_BATCHES,
    VOLUME_RATING_EXPRESSIONS,
    has_volume_warning,
)
from feedwarden.schemas import BATCH_ORDER, FEED_KEY, LEDGER
from feedwarden.sinks.files import collect_partition_values
from feedwarden.sinks.merged_table import MergedTable

_RATING_COLUMNS = {"previous_avg_record_count": "double", "volume_status": "string"}
_RATED_COLUMNS = {
    **{name: LEDGER.columns[name] for name in BATCH_COLUMNS},
    **_RATING_COLUMNS,
    "batch_date": "date",
}
_DAILY_COUNT_COLUMNS = {
    "source_name": "string",
    "endpoint_name": "string",
    "batches": "bigint",
    "batch_date": "date",
}


class VolumeWarnings:
    """Stores every successful batch with its current rating, since any of them can become part of a new baseline.

    A new batch depends on the previous five batches and affects the next five, which may be weeks away if the feed
    paused. A table of daily batch counts per feed identifies their date partitions, so only those are read.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.path = f"{output_dir}/volume_ratings"
        self._rated = MergedTable(spark, self.path, _RATED_COLUMNS, "batch_date")
        self._calendar = MergedTable(
            spark, f"{self.path}/calendar", _DAILY_COUNT_COLUMNS, "batch_date"
        )

    def apply(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        if not self._calendar.awaits(micro_batch_id):
            return
        new_batches_df = batch_df.filter(succeeded()).select(
            *BATCH_COLUMNS, F.to_date("batch_time").alias("batch_date")
        )
        new_counts_df = new_batches_df.groupBy(*FEED_KEY, "batch_date").agg(
            F.count("*").alias("batches")
        )
        affected_days = collect_partition_values(
            _find_affected_days(self._calendar.read(), new_counts_df), "batch_date"
        )
        self._rated.rewrite(
            micro_batch_id,
            affected_days,
            lambda existing_df: _recompute_ratings(existing_df, new_batches_df),
        )
        self._calendar.upsert(
            micro_batch_id, new_counts_df, FEED_KEY, [F.sum("batches").alias("batches")]
        )

    def read(self) -> DataFrame:
        return self._rated.read().filter(has_volume_warning()).drop("batch_date")


def _find_affected_days(
    existing_counts_df: DataFrame, new_counts_df: DataFrame
) -> DataFrame:
    """Return the days with new batches, plus days separated from them by fewer than five batches of the same feed."""
    ascending_window = Window.partitionBy(*FEED_KEY).orderBy("batch_date")
    daily_counts_df = (
        union_by_name(
            [existing_counts_df, new_counts_df.withColumn("is_new", F.lit(True))]
        )
        .groupBy(*FEED_KEY, "batch_date")
        .agg(F.sum("batches").alias("batches"), F.bool_or("is_new").alias("is_new"))
        .withColumn("end", F.sum("batches").over(ascending_window))
        .withColumn("start", F.col("end") - F.col("batches"))
    )
    descending_window = Window.partitionBy(*FEED_KEY).orderBy(F.desc("batch_date"))
    batches_since_new = F.col("start") - F.max(
        F.when(F.col("is_new"), F.col("end"))
    ).over(ascending_window)
    batches_until_new = F.min(F.when(F.col("is_new"), F.col("start"))).over(
        descending_window
    ) - F.col("end")
    return daily_counts_df.withColumn(
        "between", F.least(batches_since_new, batches_until_new)
    ).filter(F.col("between") < BASELINE_BATCHES)


def _recompute_ratings(existing_df: DataFrame, new_batches_df: DataFrame) -> DataFrame:
    """Rate new batches and those whose baseline includes a new batch. All others keep their stored rating."""

    def build_baseline_columns(feed_window: WindowSpec) -> dict[str, Column]:
        baseline_window = feed_window.rowsBetween(-BASELINE_BATCHES, -1)
        baseline = {
            "total": F.sum("record_count").over(baseline_window),
            "counted": F.count("record_count").over(baseline_window),
        }
        is_affected = F.bool_or("is_new").over(
            feed_window.rowsBetween(-BASELINE_BATCHES, 0)
        )
        return {"baseline": struct_of(baseline), "affected": is_affected}

    all_batches_df = union_by_name(
        [existing_df, new_batches_df.withColumn("is_new", F.lit(True))]
    )
    ratings = {
        name: F.when(
            F.col("affected"), F.expr(VOLUME_RATING_EXPRESSIONS[name])
        ).otherwise(F.col(name))
        for name in _RATING_COLUMNS
    }
    return with_bounded_window(
        all_batches_df,
        FEED_KEY,
        BATCH_ORDER,
        build_baseline_columns,
        reach=BASELINE_BATCHES,
    ).withColumns(ratings)
