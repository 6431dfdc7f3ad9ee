"""Approximate metrics from sketches, whose size is fixed regardless of the row count per route, day or feed."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.arrays import struct_of
from feedwarden.functions.text import is_blank, is_spaces
from feedwarden.reports.delays import is_late
from feedwarden.schemas import FEED_KEY

PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

ID_KINDS = ("trip", "route", "stop", "vehicle")
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# At this sketch size, a stop's count is overestimated by less than 10% of the threshold and never underestimated.
TRACKED_PER_CANDIDATE = 20


def delay_percentiles(trips: DataFrame) -> DataFrame:
    """Estimate arrival delay percentiles per route. Unlike the mean, these are robust to outliers."""
    percentiles = F.percentile_approx(
        "arrival_delay_seconds", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        trips.filter(F.isnotnull("arrival_delay_seconds") & ~is_spaces("route_id"))
        .groupBy("route_id")
        .agg(
            F.count("*").alias("delay_count"),
            *(percentiles[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )


def daily_coverage(trips: DataFrame) -> DataFrame:
    """Estimate distinct trip, route, stop and vehicle counts per day and over a trailing seven-day window."""
    id_columns = {
        kind: F.when(~is_blank(f"{kind}_id"), F.col(f"{kind}_id")) for kind in ID_KINDS
    }
    sketches = [
        struct_of(
            {
                "id_kind": F.lit(kind),
                "rows_with_id": F.count(kind),
                "sketch": F.hll_sketch_agg(kind, DISTINCT_SKETCH_BITS),
            }
        )
        for kind in ID_KINDS
    ]
    daily_sketches = (
        trips.withColumns(id_columns)
        .groupBy(F.to_date("batch_time").alias("batch_date"))
        .agg(F.array(*sketches).alias("kinds"))
        .select("batch_date", F.inline("kinds"))
    )
    week_window = (
        Window.partitionBy("id_kind")
        .orderBy(F.unix_date("batch_date"))
        .rangeBetween(-6, 0)
    )
    return daily_sketches.withColumns(
        {
            "distinct_day": F.hll_sketch_estimate("sketch"),
            "distinct_week": F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(week_window)
            ),
        }
    ).drop("sketch")


def frequent_late_stops(
    ledger: DataFrame, trips: DataFrame, min_percent: float = 1
) -> DataFrame:
    """Find stops that account for at least `min_percent` of a feed's late arrivals.

    Counts are approximate, so stops just below the threshold may also be included.
    """
    late_arrivals = trips.filter(is_late() & ~is_spaces("stop_id")).join(
        ledger.select("batch_id", *FEED_KEY), "batch_id"
    )
    num_candidates = 2 * math.ceil(100 / min_percent)
    top_stops = F.call_function(
        "approx_top_k",
        "stop_id",
        F.lit(num_candidates),
        F.lit(TRACKED_PER_CANDIDATE * num_candidates),
    )
    return (
        late_arrivals.groupBy(*FEED_KEY)
        .agg(top_stops.alias("top_stops"), F.count("*").alias("feed_late_rows"))
        .select(
            *FEED_KEY,
            F.inline("top_stops").alias("stop_id", "late_rows"),
            "feed_late_rows",
        )
        .filter(F.col("late_rows") * 100 >= F.col("feed_late_rows") * min_percent)
    )
