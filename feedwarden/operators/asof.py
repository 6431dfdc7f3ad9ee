"""An as-of join, which Spark's DataFrame API lacks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.clock import time_bucket
from feedwarden.operators.groups import null_safe_join, union_by_name

# Wider time buckets replicate fewer rows into the next bucket; narrower ones spread a hot key over more tasks.
TOLERANCES_PER_BUCKET = 6


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance_seconds: int,
) -> DataFrame:
    """Add `match`: the latest `right_df` row with the same keys that is 0 to `tolerance_seconds` older, or null.

    `right_df` must have at most one row per key and timestamp. To avoid a range join, the distinct timestamps of
    `left_df` are unioned with the right rows, which are then forward-filled within each key and time bucket.
    """
    bucket_seconds = TOLERANCES_PER_BUCKET * tolerance_seconds
    expiry = F.timestamp_add("SECOND", F.lit(tolerance_seconds), time_col)
    candidates_df = right_df.select(
        *keys,
        time_col,
        F.explode(
            F.sequence(
                time_bucket(time_col, bucket_seconds),
                time_bucket(expiry, bucket_seconds),
            )
        ).alias("_slot"),
        F.struct(*(column for column in right_df.columns if column not in keys)).alias(
            "_offer"
        ),
        expiry.alias("_expiry"),
    )
    left_times_df = (
        left_df.select(*keys, time_col)
        .distinct()
        .withColumn("_slot", time_bucket(time_col, bucket_seconds))
    )

    candidates_first_window = Window.partitionBy(*keys, "_slot").orderBy(
        time_col, F.isnull("_expiry")
    )
    running_window = candidates_first_window.rowsBetween(Window.unboundedPreceding, 0)
    fill_exprs = {
        "match": F.last("_offer", ignorenulls=True).over(running_window),
        "_valid_to": F.max("_expiry").over(running_window),
    }
    matches_df = (
        union_by_name([candidates_df, left_times_df])
        .withColumns(fill_exprs)
        .filter(F.isnull("_expiry") & (F.col(time_col) <= F.col("_valid_to")))
        .select(*keys, time_col, "match")
    )
    return null_safe_join(left_df, matches_df, [*keys, time_col], "left")
