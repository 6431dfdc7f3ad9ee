"""Reports on polling gaps and load lag. Neither is recorded as a failure in the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.clock import seconds_between, truncate_to_seconds
from feedwarden.operators.groups import null_safe_join, value_summary
from feedwarden.operators.sequences import with_previous
from feedwarden.reports.freshness import FRESH_MINUTES
from feedwarden.schemas import FEED_KEY


def find_polling_gaps(ledger: DataFrame) -> DataFrame:
    """Find gaps where a feed logged no batch, not even a failure, although its median polling interval implies one."""
    polls = ledger.select(
        *FEED_KEY, truncate_to_seconds("batch_time").alias("resumed_at")
    ).distinct()
    intervals = with_previous(polls, FEED_KEY, ["resumed_at"], "resumed_at").select(
        *FEED_KEY,
        F.col("previous.resumed_at").alias("last_polled_at"),
        "resumed_at",
        seconds_between("previous.resumed_at", "resumed_at").alias("gap_seconds"),
    )
    interval_stats = value_summary(
        intervals.dropna(subset="gap_seconds"), FEED_KEY, "gap_seconds"
    )
    median_intervals = interval_stats.select(
        *FEED_KEY, F.col("lower_middle").alias("usual_interval_seconds")
    )
    missed_polls = (
        F.round(F.col("gap_seconds") / F.col("usual_interval_seconds")).cast("bigint")
        - 1
    )
    return (
        null_safe_join(intervals, median_intervals, FEED_KEY)
        .withColumn("missed_polls", missed_polls)
        .filter(F.col("missed_polls") > 0)
    )


def summarize_load_lag(ledger: DataFrame) -> DataFrame:
    """Summarize poll-to-ledger lag per feed and day, counting batches that exceed the freshness threshold as late."""
    lag_seconds = seconds_between("batch_time", "created_at")
    return ledger.groupBy(*FEED_KEY, F.to_date("batch_time").alias("batch_date")).agg(
        F.count("*").alias("batches"),
        F.count_if(lag_seconds > 60 * FRESH_MINUTES).alias("late_batches"),
        F.avg(lag_seconds).alias("avg_lag_seconds"),
        F.max(lag_seconds).alias("max_lag_seconds"),
    )
