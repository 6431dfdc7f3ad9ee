"""Log only poll failures or only check results, to monitor feeds without storing their records."""

from collections.abc import Mapping
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.feeds.records import explode_records
from feedwarden.ingest.kinds import FeedKind
from feedwarden.operators.groups import union_by_name
from feedwarden.quality.checks import check_results
from feedwarden.sinks.append_table import AppendTable
from feedwarden.sources.polls import POLL_KEY, transform_and_deduplicate
from feedwarden.workspace import cached

_FAILURE_LOG_SCHEMA = {
    "source_name": "string",
    "poll_id": "bigint",
    "endpoint_name": "string",
    "batch_time": "timestamp_ntz",
    "failure_stage": "string",
    "status": "string",
    "record_count": "int",
    "error_message": "string",
    "batch_date": "date",
}
_CHECK_LOG_SCHEMA = {
    "poll_id": "bigint",
    "check_name": "string",
    "source_name": "string",
    "issue_count": "int",
    "status": "string",
    "details": "string",
    "batch_time": "timestamp_ntz",
    "batch_date": "date",
}


def log_failures(
    spark: SparkSession, deliveries: Mapping[FeedKind, DataFrame], output_dir: str
) -> DataFrame:
    """Append a row to the failure log for each poll that could not be fetched or parsed, and return the full log."""
    failures = union_by_name(
        transform_and_deduplicate(df, partial(_get_failed_polls, kind))
        for kind, df in deliveries.items()
    )
    keys = ("source_name", *POLL_KEY)
    return _append_and_read(
        AppendTable(
            spark,
            f"{output_dir}/failed_batches",
            _FAILURE_LOG_SCHEMA,
            keys,
            "batch_date",
        ),
        failures,
    )


def log_checks(
    spark: SparkSession, kind: FeedKind, deliveries: DataFrame, output_dir: str
) -> DataFrame:
    """Run the loader's quality checks on each readable poll and append the results to a log shared by all sources.

    Returns the log rows for this source.
    """
    results = check_results(kind.checks).alias("checks")
    checked = transform_and_deduplicate(
        deliveries,
        lambda polls: kind.read_records(polls).select(*POLL_KEY, "batch_date", results),
    )
    check_rows = explode_records(checked, *POLL_KEY, "batch_date", records="checks")

    keys = ("source_name", *POLL_KEY, "check_name")
    log = AppendTable(
        spark, f"{output_dir}/check_log", _CHECK_LOG_SCHEMA, keys, "batch_date"
    )
    source_name = F.lit(kind.source_name)
    return _append_and_read(
        log, check_rows.withColumn("source_name", source_name)
    ).filter(F.col("source_name") == source_name)


def _get_failed_polls(kind: FeedKind, polls: DataFrame) -> DataFrame:
    failure_cols = {
        "source_name": F.lit(kind.source_name),
        "status": F.lit("failed"),
        "record_count": F.lit(0),
    }
    return (
        kind.parse(polls)
        .filter(F.isnotnull("failure_stage"))
        .withColumns(failure_cols)
        .select(*_FAILURE_LOG_SCHEMA)
    )


def _append_and_read(log: AppendTable, df: DataFrame) -> DataFrame:
    # Appending to a non-empty log evaluates the new rows twice. Cache them, as they are expensive to decode.
    with nullcontext() if log.is_new() else cached(df):
        log.append_missing(df)
    return log.read().drop("batch_date")
