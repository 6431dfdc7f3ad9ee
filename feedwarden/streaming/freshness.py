"""A live status table with one row per feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.operators.groups import with_group_aggregates
from feedwarden.reports.freshness import freshness_sql
from feedwarden.reports.ledger import failed, succeeded
from feedwarden.schemas import FEED_KEY
from feedwarden.sinks import files

_TAIL_COLUMNS = {
    "source_name": "string",
    "endpoint_name": "string",
    "batch_time": "timestamp_ntz",
    "succeeded": "boolean",
    "failures": "bigint",
}


class FeedStatusTable:
    """Tracks each feed's last success, subsequent failures and freshness as of the stream's latest poll time.

    The state is the tail of each feed's history: its poll times from the latest success onwards. A failure count alone
    is not enough, because a late-arriving success can fall between earlier recorded failures.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.path = f"{output_dir}/feed_board"
        self._spark = spark

    def apply(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        # Alternate between two state folders so a replayed micro-batch can still read its original input state.
        previous_path, next_path = (
            f"{self.path}/tails-{version % 2}"
            for version in (micro_batch_id - 1, micro_batch_id)
        )
        outcomes_df = batch_df.select(
            *FEED_KEY, "batch_time", succeeded(), failed().cast("bigint")
        )
        history_df = (
            files.read_parquet_or_empty(self._spark, previous_path, _TAIL_COLUMNS)
            .union(outcomes_df)
            .groupBy(*FEED_KEY, "batch_time")
            .agg(
                F.bool_or("succeeded").alias("succeeded"),
                F.sum("failures").alias("failures"),
            )
        )
        with_last_success_df = with_group_aggregates(
            history_df,
            FEED_KEY,
            F.max(F.when(F.col("succeeded"), F.col("batch_time"))).alias("since"),
        )
        state_df = with_last_success_df.filter(
            F.isnull("since") | (F.col("batch_time") >= F.col("since"))
        ).drop("since")
        files.overwrite_folder(
            _compute_feed_status(files.export_parquet(state_df, next_path)),
            f"{self.path}/rows",
        )

    def read(self) -> DataFrame:
        columns = dict(
            _compute_feed_status(
                files.empty_dataframe(self._spark, _TAIL_COLUMNS)
            ).dtypes
        )
        return files.read_parquet_or_empty(self._spark, f"{self.path}/rows", columns)


def _compute_feed_status(state_df: DataFrame) -> DataFrame:
    feeds_df = state_df.groupBy(*FEED_KEY).agg(
        F.max("batch_time").alias("latest_batch_time"),
        F.max(F.when(F.col("succeeded"), F.col("batch_time"))).alias(
            "latest_success_time"
        ),
        F.sum(F.when(F.col("succeeded"), 0).otherwise(F.col("failures"))).alias(
            "failures_since_success"
        ),
    )
    with_stream_time_df = feeds_df.withColumn(
        "stream_clock", state_df.agg(F.max("batch_time")).scalar()
    )
    return with_stream_time_df.selectExpr(
        *feeds_df.columns, *freshness_sql("latest_success_time", "stream_clock")
    )
