"""Volume anomaly detection: batches whose record count is far below or above their feed's rolling average."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.reports.ledger import BATCH_COLUMNS_SQL, SUCCEEDED

# The baseline is the mean record count of this many preceding successful batches. A count is normal if it is between
# LOW_PERCENT and HIGH_PERCENT of the baseline, inclusive.
BASELINE_BATCHES = 5
LOW_PERCENT = 80
HIGH_PERCENT = 120

LOW_VOLUME = "low_volume_warning"
HIGH_VOLUME = "high_volume_warning"

# Rate a batch against its `baseline` struct: the sum (`total`) and number (`counted`) of preceding record counts.
# Comparisons use integer arithmetic, because in floating point 14 exceeds 1.2 times the mean of 11, 12 and 12.
VOLUME_RATING_EXPRESSIONS = {
    "previous_avg_record_count": "try_divide(baseline.total, baseline.counted)",
    "record_count_difference": "record_count - try_divide(baseline.total, baseline.counted)",
    "volume_status": f"""
        CASE WHEN baseline.counted = 0 THEN 'not_enough_history'
            WHEN 100 * baseline.counted * record_count < {LOW_PERCENT} * baseline.total THEN '{LOW_VOLUME}'
            WHEN 100 * baseline.counted * record_count > {HIGH_PERCENT} * baseline.total THEN '{HIGH_VOLUME}'
            ELSE 'normal' END
    """,
}


def volume_rating_sql(batches: str) -> str:
    """Return SQL that adds the `VOLUME_RATING_EXPRESSIONS` columns to ledger rows.

    Failed batches get null values and are excluded from baselines. To handle skew, feeds are range-partitioned and
    rows near partition boundaries are recomputed in a second pass, as in `operators.sequences.with_bounded_window`.
    """
    slice_window = "PARTITION BY source_name, endpoint_name, status, slice ORDER BY batch_time, batch_id"
    over_preceding = f"OVER ({slice_window} ROWS BETWEEN {BASELINE_BATCHES} PRECEDING AND 1 PRECEDING)"
    baseline = f"named_struct('total', sum(record_count) {over_preceding}, 'counted', count(record_count) {over_preceding})"
    row_number = f"row_number() OVER ({slice_window})"
    slice_size = f"count(*) OVER ({slice_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    rating_columns = ", ".join(
        f"if({SUCCEEDED}, {expr}, NULL) AS {name}"
        for name, expr in VOLUME_RATING_EXPRESSIONS.items()
    )
    return f"""
        WITH ranges AS (
            SELECT /*+ REPARTITION_BY_RANGE(source_name, endpoint_name, status, batch_time, batch_id) */ *
            FROM {batches}
        ), slices AS (
            SELECT *, spark_partition_id() AS slice FROM ranges
        ), within_slices AS (
            SELECT *, {baseline} AS inner_baseline, least({row_number} - 1, {slice_size} - {row_number}) AS depth FROM slices
        ), seams_together AS (
            SELECT * EXCEPT (slice), if(depth < 2 * {BASELINE_BATCHES}, NULL, slice) AS slice FROM within_slices
        ), repaired AS (
            SELECT *, if(depth < {BASELINE_BATCHES}, {baseline}, inner_baseline) AS baseline FROM seams_together
        )
        SELECT * EXCEPT (slice, depth, inner_baseline, baseline), {rating_columns} FROM repaired
    """


_SUCCESS_VOLUME_RATING_SQL = volume_rating_sql(
    f"(SELECT * FROM $ingestion_batches WHERE {SUCCEEDED})"
)
VIEWS = {
    "batch_volume_anomaly": f"SELECT {BATCH_COLUMNS_SQL}, {', '.join(VOLUME_RATING_EXPRESSIONS)} FROM ({_SUCCESS_VOLUME_RATING_SQL})"
}


def has_volume_warning() -> Column:
    return F.col("volume_status").isin(LOW_VOLUME, HIGH_VOLUME)


def with_volume_rating(ledger: DataFrame) -> DataFrame:
    return ledger.sparkSession.sql(volume_rating_sql("{ledger}"), ledger=ledger)
