"""Forecast the record count of a feed's next batch.

The five-batch moving average lags at rush hour, and one doubled batch skews the next five forecasts. The latest count
is a better predictor unless it is itself an outlier. The model therefore assigns each batch a regime by comparing the
latest count with earlier ones, and selects for each regime the blend of base predictors with the lowest absolute error.
"""

from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from feedwarden.functions.arrays import struct_of
from feedwarden.functions.clock import SECONDS_PER_HOUR, timestamp_lit, seconds_between
from feedwarden.operators.sequences import with_bounded_window
from feedwarden.reports.ledger import BATCH_COLUMNS, succeeded
from feedwarden.reports.volume import BASELINE_BATCHES
from feedwarden.schemas import BATCH_ORDER, FEED_KEY

BASE_PREDICTORS = ("latest", "before_latest", "median")
# Blend weights are integers that sum to this total. Integer sums are order-independent, so fits are deterministic.
BLEND_WEIGHT_TOTAL = 4
CANDIDATE_BLENDS = [
    list(blend)
    for blend in product(range(BLEND_WEIGHT_TOTAL + 1), repeat=len(BASE_PREDICTORS))
    if sum(blend) == BLEND_WEIGHT_TOTAL
]
# Regimes not seen in training are atypical, so fall back to the median as the most robust predictor.
DEFAULT_BLEND = [0, 0, BLEND_WEIGHT_TOTAL]

# A change in count by more than this factor, in either direction, is treated as a jump.
JUMP_FACTOR = 1.5
# Below this count, a difference of only a few records looks like a jump.
LOW_VOLUME_THRESHOLD = 10
PAUSE_SECONDS = SECONDS_PER_HOUR


def forecast_volumes(ledger: DataFrame, training_end: datetime) -> DataFrame:
    """Return baseline and forecast record counts for successful batches at or after `training_end`.

    Each feed's first batch has no history and is excluded.
    """
    valid_batches = ledger.filter(succeeded() & F.isnotnull("record_count")).select(
        *BATCH_COLUMNS
    )
    with_history = with_bounded_window(
        valid_batches, FEED_KEY, BATCH_ORDER, _history_features, reach=BASELINE_BATCHES
    )
    batches = (
        with_history.filter(F.array_size("recent") > 0)
        .withColumns(_base_predictions())
        .withColumn("situation", _volume_regime())
    )

    is_training = F.col("batch_time") < timestamp_lit(training_end)
    blend = F.coalesce("blend", F.lit(DEFAULT_BLEND))
    return (
        batches.filter(~is_training)
        .join(_select_best_blends(batches.filter(is_training)), "situation", "left")
        .select(
            *BATCH_COLUMNS,
            "baseline_record_count",
            (_weighted_sum(blend) / BLEND_WEIGHT_TOTAL).alias("expected_record_count")
        )
    )


def _history_features(feed_order: WindowSpec) -> dict[str, Column]:
    trailing_window = feed_order.rowsBetween(-BASELINE_BATCHES, -1)
    gap_seconds = seconds_between(
        F.lag("batch_time", 2).over(feed_order), F.lag("batch_time").over(feed_order)
    )
    return {
        "recent": F.collect_list(F.col("record_count").cast("bigint")).over(
            trailing_window
        ),
        "baseline_record_count": F.avg("record_count").over(trailing_window),
        "just_resumed": F.coalesce(gap_seconds > PAUSE_SECONDS, F.lit(False)),
    }


def _base_predictions() -> dict[str, Column]:
    latest, before_latest = (F.try_element_at("recent", F.lit(i)) for i in (-1, -2))
    median = F.get(F.sort_array("recent"), F.shiftright(F.array_size("recent") - 1, 1))
    counts = (latest, F.coalesce(before_latest, latest), median)
    return {
        predictor: F.greatest(count, F.lit(0))
        for predictor, count in zip(BASE_PREDICTORS, counts)
    }


def _volume_regime() -> Column:
    latest = F.col("latest")
    jumps = {
        name: F.when(latest > F.col(name) * JUMP_FACTOR, 1)
        .when(latest * JUMP_FACTOR < F.col(name), -1)
        .otherwise(0)
        for name in BASE_PREDICTORS[1:]
    }
    return struct_of(
        {
            **jumps,
            "just_resumed": F.col("just_resumed"),
            "few": F.col("median") < LOW_VOLUME_THRESHOLD,
        }
    )


def _weighted_sum(weights: Column | list[int]) -> Column:
    return sum(
        F.col(predictor) * weights[i] for i, predictor in enumerate(BASE_PREDICTORS)
    )


def _select_best_blends(batches: DataFrame) -> DataFrame:
    errors = (
        F.sum(
            F.abs(
                _weighted_sum(blend)
                - F.col("record_count").cast("bigint") * BLEND_WEIGHT_TOTAL
            )
        )
        for blend in CANDIDATE_BLENDS
    )
    candidates = (
        struct_of({"error": error, "blend": F.lit(blend)})
        for error, blend in zip(errors, CANDIDATE_BLENDS)
    )
    return batches.groupBy("situation").agg(F.least(*candidates).blend.alias("blend"))
