"""A live table of vehicle sessions: periods in which a vehicle continuously reported its position."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwarden.functions.clock import time_bucket
from feedwarden.functions.text import is_blank
from feedwarden.operators.groups import union_by_name
from feedwarden.sinks import files
from feedwarden.sinks.merged_table import MergedTable

SESSION_GAP = timedelta(minutes=30)

_SESSION_COLUMNS = {
    "vehicle_id": "string",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "reports": "bigint",
    "missing_positions": "bigint",
    "max_speed": "decimal(10,2)",
    "end_date": "date",
}


class VehicleSessions:
    """Sessionizes reports on gaps longer than `SESSION_GAP`. A late report can extend a session or merge two."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.path = f"{output_dir}/vehicle_sessions"
        self._table = MergedTable(spark, self.path, _SESSION_COLUMNS, "end_date")

    def apply(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        if not self._table.awaits(micro_batch_id):
            return
        reports_df = batch_df.filter(~is_blank("vehicle_id")).select(
            "vehicle_id",
            F.col("batch_time").alias("session_start"),
            F.col("batch_time").alias("session_end"),
            F.lit(1).alias("reports"),
            (F.isnull("latitude") | F.isnull("longitude"))
            .cast("int")
            .alias("missing_positions"),
            F.col("speed").alias("max_speed"),
            F.to_date("batch_time").alias("end_date"),
        )
        # Reports in the same gap-sized bucket share a session, so pre-aggregating reduces even a hot key to 48 rows a day.
        bucket = time_bucket("session_start", int(SESSION_GAP.total_seconds())).alias(
            "slot"
        )
        partial_sessions_df = (
            reports_df.groupBy("vehicle_id", bucket)
            .agg(*_session_merge_aggregates())
            .drop("slot")
        )
        self._table.rewrite(
            micro_batch_id,
            self._open_days(partial_sessions_df),
            lambda existing_df: _merge_partial_sessions(
                union_by_name([existing_df, partial_sessions_df])
            ),
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("end_date")

    def _open_days(self, partial_sessions_df: DataFrame) -> list[str]:
        """Return the date partitions of the new partial sessions and of any stored sessions they will merge with."""
        if not (stored_days := self._table.partitions()):
            return []
        new_days = files.collect_partition_values(partial_sessions_df, "end_date")
        lookback_date = date.fromisoformat(
            min(new_days, default=date.max.isoformat())
        ) - timedelta(days=1)
        sessions_df = self._table.read(
            [day for day in stored_days if day >= lookback_date.isoformat()]
        ).select(
            "vehicle_id",
            F.col("end_date").alias("stored_day"),
            (F.col("session_start") - SESSION_GAP).alias("open_from"),
            (F.col("session_end") + SESSION_GAP).alias("open_until"),
        )
        session_days_df = sessions_df.withColumn(
            "end_date",
            F.explode(F.sequence(F.to_date("open_from"), F.to_date("open_until"))),
        )
        candidates_df = session_days_df.join(
            partial_sessions_df, ["vehicle_id", "end_date"]
        )
        overlapping_df = candidates_df.filter(
            "session_end >= open_from AND session_start <= open_until"
        )
        return list(
            {*new_days, *files.collect_partition_values(overlapping_df, "stored_day")}
        )


def _merge_partial_sessions(partial_sessions_df: DataFrame) -> DataFrame:
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions_df.withColumn(
            "after_silence", F.col("session_start") - max_previous_end > SESSION_GAP
        )
        .withColumn("session", F.count_if("after_silence").over(vehicle_window))
        .groupBy("vehicle_id", "session")
        .agg(*_session_merge_aggregates())
    )


def _session_merge_aggregates() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        *(F.sum(name).alias(name) for name in ("reports", "missing_positions")),
        *(F.max(name).alias(name) for name in ("session_end", "max_speed", "end_date")),
    ]
