"""Summary tables of stop predictions. New rows are grouped into incremental loads by ingestion time and upserted."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.functions.clock import timestamp_lit
from feedwarden.functions.text import is_spaces, all_non_blank
from feedwarden.reports import delays
from feedwarden.schemas import PREDICTED_FIELDS, PREDICTION_ORDER, TRIPS, VISIT_KEY
from feedwarden.sinks.merged_table import MergedTable
from feedwarden.streaming.predictions import service_day_partition
from feedwarden.workspace import split_up

_LOADS_PER_MICRO_BATCH = 1 << 32


class LatestPredictions:
    """The latest prediction for each visit of a trip to a stop, with its report count and first-seen time.

    Rows ingested on the same day form one load. Recency is based on poll time, so a late-arriving row never
    overwrites a newer one.
    """

    _VALUES = ("route_id", "vehicle_id", *PREDICTED_FIELDS)

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.path = f"{output_dir}/latest_predictions"
        columns = {
            name: TRIPS.columns[name]
            for name in (*VISIT_KEY, "trip_update_id", *self._VALUES, "batch_time")
        }
        columns |= {
            "first_seen": "timestamp_ntz",
            "report_count": "bigint",
            "service_day": "string",
        }
        self._table = MergedTable(spark, self.path, columns, "service_day")

    def apply(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        prediction_columns = (*PREDICTION_ORDER, *self._VALUES)
        merge_aggregates = [
            *(
                F.max(F.struct(*prediction_columns))[name].alias(name)
                for name in prediction_columns
            ),
            F.min("first_seen").alias("first_seen"),
            F.sum("report_count").alias("report_count"),
        ]
        updates_df = (
            batch_df.filter(all_non_blank("trip_id", "stop_id"))
            .withColumns({"first_seen": F.col("batch_time"), "report_count": F.lit(1)})
            .groupBy(*VISIT_KEY, F.unix_date(F.to_date("created_at")).alias("load"))
            .agg(*merge_aggregates)
        )
        _merge_loads(
            self._table,
            micro_batch_id,
            updates_df.withColumn("service_day", service_day_partition()),
            VISIT_KEY,
            merge_aggregates,
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("service_day")


class DailyRouteDelays:
    """Delay metrics per day and route.

    Rows ingested between consecutive `refresh_times` form one load. Late-arriving rows count towards their poll date.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        refresh_times: Sequence[datetime] = (),
    ) -> None:
        self.path = f"{output_dir}/daily_route_delays"
        columns = {"batch_date": "date", "route_id": "string"} | delays.totals_schema()
        self._table = MergedTable(spark, self.path, columns, "batch_date")
        self._refresh_times = refresh_times

    def apply(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        after_refresh_flags = (
            (F.col("created_at") >= timestamp_lit(refresh_time)).cast("int")
            for refresh_time in self._refresh_times
        )
        load_id = sum(after_refresh_flags, F.lit(0))
        updates_df = (
            batch_df.filter(~is_spaces("route_id"))
            .groupBy(
                "route_id",
                F.to_date("batch_time").alias("batch_date"),
                load_id.alias("load"),
            )
            .agg(*delays.total_aggregates())
        )
        _merge_loads(
            self._table,
            micro_batch_id,
            updates_df,
            ["route_id"],
            delays.merge_total_aggregates(),
        )

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(
            "batch_date", "route_id", *delays.delay_metrics_sql()
        )


def _merge_loads(
    table: MergedTable,
    micro_batch_id: int,
    updates_df: DataFrame,
    keys: Sequence[str],
    merge_aggregates: Sequence[Column],
) -> None:
    """Upsert updates in `load` order. They are staged once, partitioned by load, so each upsert reads only its own rows."""
    partition_value = F.col(table.partition).cast("string").alias("partition")
    partition_counts_map = F.map_from_entries(
        F.collect_list(F.struct("partition", "count"))
    )
    with split_up(updates_df, "load") as staged_df:
        load_counts_df = (
            staged_df.groupBy("load", partition_value)
            .count()
            .groupBy("load")
            .agg(partition_counts_map)
        )
        for load_id, partition_counts in sorted(load_counts_df.collect()):
            sequence_number = micro_batch_id * _LOADS_PER_MICRO_BATCH + load_id
            table.upsert(
                sequence_number,
                staged_df.filter(F.col("load") == load_id),
                keys,
                merge_aggregates,
                partition_counts,
            )
