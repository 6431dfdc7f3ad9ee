"""Quarantine invalid stop predictions so that analyses read a clean table and rejected rows can be inspected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.text import is_blank
from feedwarden.operators.groups import null_safe_join
from feedwarden.quality.checks import DUPLICATE_STOP_TIME, REQUIRED_TRIP_IDS
from feedwarden.schemas import STOP_TIME_KEY
from feedwarden.session import with_settings
from feedwarden.sinks.files import export_parquet
from feedwarden.workspace import materialise

ROWS_PER_TASK = 500_000

# Allow concurrent writers for both destination partitions so that each task streams its rows without sorting first.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 3}


def with_quarantine_reasons(trips: DataFrame) -> DataFrame:
    """Add a `reasons` column with the comma-separated names of the checks a row fails, or null for a clean row.

    The first row in each duplicate group is not flagged as a duplicate, so deduplication loses no predictions.
    """
    dedup_keys = ["batch_id", *STOP_TIME_KEY]
    # Keys are almost all unique and no group is larger than its batch. Map-side aggregation would save little and
    # hold a whole input split in memory, so repartition by key first, scaling the partition count with the row count.
    num_partitions = max(
        trips.sparkSession.sparkContext.defaultParallelism,
        1 + trips.count() // ROWS_PER_TASK,
    )
    repartitioned_df = trips.select(*dedup_keys, "trip_update_id").repartition(
        num_partitions, *dedup_keys
    )
    key_counts_df = repartitioned_df.groupBy(*dedup_keys).agg(
        F.min("trip_update_id").alias("first_id"), F.count("*").alias("rows")
    )
    # Duplicates are rare. Materialize them so Spark knows their size and, if they fit, broadcasts them instead of
    # shuffling the wide rows.
    duplicates_df = materialise(
        key_counts_df.filter(F.col("rows") > 1).drop("rows"), "duplicates"
    )

    failure_conditions = {
        f"missing_{name}": is_blank(name) for name in REQUIRED_TRIP_IDS
    }
    failure_conditions[DUPLICATE_STOP_TIME.name] = F.col("trip_update_id") > F.col(
        "first_id"
    )
    reasons = F.concat_ws(
        ",",
        *(F.when(condition, name) for name, condition in failure_conditions.items()),
    )
    return (
        null_safe_join(trips, duplicates_df, dedup_keys, "left")
        .select(*trips.columns, reasons.alias("reasons"))
        .withColumn("reasons", F.nullif("reasons", F.lit("")))
    )


def quarantine(trips: DataFrame, output_dir: str) -> DataFrame:
    """Write `screened_trip_updates` partitioned by `destination` (`clean` or `quarantine`) and return all rows.

    Both partitions are overwritten in a single pass, so every row is always in exactly one of them.
    """
    destination = F.when(F.isnull("reasons"), "clean").otherwise("quarantine")
    validated_df = with_quarantine_reasons(trips).withColumn("destination", destination)
    with with_settings(trips.sparkSession, _UNSORTED_WRITE_CONF):
        return export_parquet(
            validated_df, f"{output_dir}/screened_trip_updates", "destination"
        )
