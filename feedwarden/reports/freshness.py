"""Current and historical feed freshness, measured as the time since the last successful load."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions import clock
from feedwarden.operators.sequences import with_bounded_window
from feedwarden.reports.ledger import SUCCEEDED, succeeded
from feedwarden.schemas import BATCH_ORDER, FEED_KEY

# Inclusive age thresholds for the fresh and warning statuses. Anything older is stale.
FRESH_MINUTES = 10
WARNING_MINUTES = 30


def freshness_sql(last_success: str, now: str) -> list[str]:
    """Return SQL for `minutes_since_last_success` and `freshness_status`. A feed that never succeeded is stale."""
    age_minutes = clock.minutes_between_sql(last_success, now)
    status = f"if({age_minutes} <= {FRESH_MINUTES}, 'fresh', if({age_minutes} <= {WARNING_MINUTES}, 'warning', 'stale'))"
    return [
        f"{age_minutes} AS minutes_since_last_success",
        f"{status} AS freshness_status",
    ]


# One row per feed with at least one successful batch. An empty response counts as a success.
LATEST_FRESHNESS_SQL = f"""
    SELECT source_name, endpoint_name, max(batch_time) AS latest_batch_time,
        {", ".join(freshness_sql("max(batch_time)", "$now"))}
    FROM $ingestion_batches
    WHERE {SUCCEEDED}
    GROUP BY source_name, endpoint_name
"""
VIEWS = {"latest_ingestion_freshness": LATEST_FRESHNESS_SQL}


def latest_success_aggregate() -> Column:
    """Return the aggregate expression for the timestamp of the latest successful batch."""
    return F.max(F.when(succeeded(), F.col("batch_time"))).alias("latest_success_time")


def freshness_by_day(ledger: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Compute the seconds each feed spent in each freshness status per day, from its first success to `as_of`."""
    now = clock.timestamp_lit(as_of)
    successful_batches = ledger.filter(succeeded() & (F.col("batch_time") < now))
    intervals = with_bounded_window(
        successful_batches,
        FEED_KEY,
        BATCH_ORDER,
        lambda window: {"next": F.lead("batch_time").over(window)},
    )
    intervals = intervals.select(
        *FEED_KEY,
        clock.to_epoch_seconds("batch_time").alias("start"),
        clock.to_epoch_seconds(F.coalesce("next", now)).alias("end"),
    )
    start = F.col("start")
    end = F.col("end")
    day_start = F.col("day") * clock.SECONDS_PER_DAY
    epoch_days = F.sequence(
        F.floor(start / clock.SECONDS_PER_DAY),
        F.floor((end - 1) / clock.SECONDS_PER_DAY),
    )

    def sum_overlap_seconds(status_start: Column, status_end: Column) -> Column:
        overlap = F.least(
            status_end, end, day_start + clock.SECONDS_PER_DAY
        ) - F.greatest(status_start, day_start)
        return F.sum(F.greatest(overlap, F.lit(0)))

    fresh_until = start + 60 * FRESH_MINUTES
    warning_until = start + 60 * WARNING_MINUTES
    return (
        intervals.filter(start < end)
        .withColumn("day", F.explode(epoch_days))
        .groupBy(
            *FEED_KEY,
            F.date_from_unix_date(F.col("day").cast("int")).alias("calendar_date"),
        )
        .agg(
            sum_overlap_seconds(start, fresh_until).alias("fresh_seconds"),
            sum_overlap_seconds(fresh_until, warning_until).alias("warning_seconds"),
            sum_overlap_seconds(warning_until, end).alias("stale_seconds"),
        )
    )
