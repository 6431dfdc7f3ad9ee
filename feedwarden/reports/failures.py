"""Reports on feed outages and failure causes."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.clock import seconds_between
from feedwarden.operators.sequences import runs
from feedwarden.reports.ledger import failed, succeeded
from feedwarden.schemas import BATCH_ORDER, FEED_KEY


def find_outages(ledger: DataFrame) -> DataFrame:
    """Return one row per run of consecutive failed batches of a feed, with the recovery time if it has recovered."""
    status_runs = runs(
        ledger.filter(succeeded() | failed()), FEED_KEY, BATCH_ORDER, "status"
    )
    return status_runs.filter(failed()).select(
        F.col("first.batch_id").alias("first_batch_id"),
        *FEED_KEY,
        F.col("first.batch_time").alias("started_at"),
        F.col("last.batch_time").alias("last_failed_at"),
        F.col("length").alias("failed_batches"),
        F.col("next.batch_time").alias("recovered_at"),
        seconds_between("first.batch_time", "next.batch_time").alias("outage_seconds"),
    )


def count_failure_causes(ledger: DataFrame) -> DataFrame:
    """Count failed batches by source and cause.

    The cause is the first line of the error message, lowercased and with numbers replaced by `#`.
    """
    first_line = F.trim(F.substring_index("error_message", "\n", 1))
    normalized_error = F.regexp_replace(
        F.translate(first_line, string.ascii_uppercase, string.ascii_lowercase),
        "[0-9]+",
        "#",
    )
    return (
        ledger.filter(failed())
        .groupBy(
            "source_name",
            F.when(first_line != "", normalized_error)
            .otherwise("unknown")
            .alias("cause"),
        )
        .agg(
            F.count("*").alias("failed_batches"),
            F.count_distinct("endpoint_name").alias("endpoints"),
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
    )
