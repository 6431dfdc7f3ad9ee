"""A live table of the health status of each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.operators.groups import union_by_name
from feedwarden.reports.health import health_status_sql
from feedwarden.schemas import FEED_KEY
from feedwarden.sinks.merged_table import MergedTable

# Check results only reference their batch by id, so the table is partitioned by id range. Ids increase over time.
IDS_PER_PARTITION = 8192
MAX_PARTITIONS = 65_536

_LEDGER_COLUMNS = {
    "source_name": "string",
    "endpoint_name": "string",
    "batch_time": "timestamp_ntz",
    "batch_status": "string",
}
_CHECK_COUNT_COLUMNS = {
    "total_checks": "bigint",
    "warning_checks": "bigint",
    "failed_checks": "bigint",
}


def union_batch_events(ledger_df: DataFrame, checks_df: DataFrame) -> DataFrame:
    """Union the ledger and check streams so they share one checkpoint and avoid waiting on a stream-stream join."""
    ledger_events_df = ledger_df.select(
        "batch_id", *FEED_KEY, "batch_time", F.col("status").alias("batch_status")
    )
    check_events_df = checks_df.select(
        "batch_id",
        F.lit(1).alias("total_checks"),
        (F.col("status") == "warning").cast("int").alias("warning_checks"),
        (F.col("status") == "fail").cast("int").alias("failed_checks"),
    )
    return union_by_name([ledger_events_df, check_events_df]).fillna(
        0, list(_CHECK_COUNT_COLUMNS)
    )


class BatchHealth:
    """Consumes `union_batch_events`. Checks that precede their ledger row are counted but hidden until it arrives."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.path = f"{output_dir}/batch_health"
        columns = {
            "batch_id": "bigint",
            **_LEDGER_COLUMNS,
            **_CHECK_COUNT_COLUMNS,
            "health_status": "string",
            "id_range": "bigint",
        }
        self._table = MergedTable(spark, self.path, columns, "id_range")

    def apply(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        id_range = F.pmod(
            F.floor(F.col("batch_id") / IDS_PER_PARTITION), F.lit(MAX_PARTITIONS)
        )
        merge_aggregates = [
            *(F.max(name).alias(name) for name in _LEDGER_COLUMNS),
            *(F.sum(name).alias(name) for name in _CHECK_COUNT_COLUMNS),
            F.expr(
                health_status_sql("sum(failed_checks)", "sum(warning_checks)")
            ).alias("health_status"),
        ]
        self._table.upsert(
            micro_batch_id,
            batch_df.withColumn("id_range", id_range),
            ["batch_id"],
            merge_aggregates,
        )

    def read(self) -> DataFrame:
        return self._table.read().filter(F.isnotnull("batch_time")).drop("id_range")
