"""Estimate the final reported delay at a stop by correcting the feed's first prediction.

Feeds propagate a trip's current delay to later stops, so they miss delay that accumulates en route. A linear regression
models this drift from the lead time, initial delay and time of day. A group effect per route and stop then models the
residual.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.clock import SECONDS_PER_HOUR, to_epoch_seconds, timestamp_lit
from feedwarden.functions.numbers import clamp
from feedwarden.functions.text import all_non_blank
from feedwarden.models.linear import (
    fit_linear_regression,
    is_rush_hour,
    with_group_effect,
)
from feedwarden.schemas import PREDICTION_ORDER, VISIT_KEY
from feedwarden.workspace import materialise

# Larger delays are caused by clock errors rather than traffic.
MAX_DELAY_SECONDS = 7200
# Drift is clipped to this magnitude in training so that outliers such as breakdowns do not dominate the fit.
MAX_TRAINING_DRIFT_SECONDS = 120
# Up to this delay, a trip that is already late tends to accumulate more delay.
DELAY_FEATURE_CAP_SECONDS = 180
PRIOR_VISITS = 5


def correct_first_predictions(trips: DataFrame, training_end: datetime) -> DataFrame:
    """Estimate the final delay of each stop visit first seen at or after `training_end` and seen again in a later poll.

    The model is trained only on polls before `training_end`, and its features use only a visit's first prediction.
    """
    cutoff = timestamp_lit(training_end)
    visits = materialise(_build_stop_visits(trips, cutoff), "visits")

    # A delay of 0 usually means that the feed reports no delays for this trip, so it is left uncorrected.
    has_delay = F.col("first_delay_seconds") != 0
    drift = F.col("training_delay_seconds") - F.col("first_delay_seconds")
    drift = F.when(
        has_delay, clamp(drift, -MAX_TRAINING_DRIFT_SECONDS, MAX_TRAINING_DRIFT_SECONDS)
    )
    fitted_drift = fit_linear_regression(visits, _feature_columns(), drift)

    with_effects = with_group_effect(
        visits,
        ["route_id", "stop_sequence", "stop_id"],
        drift - fitted_drift,
        PRIOR_VISITS,
    )
    correction = F.when(has_delay, fitted_drift + F.col("group_effect")).otherwise(0)
    return with_effects.filter(F.col("first_seen") >= cutoff).select(
        *VISIT_KEY,
        "first_seen",
        "first_delay_seconds",
        "final_delay_seconds",
        (F.col("first_delay_seconds") + correction).alias("predicted_delay_seconds"),
    )


def _build_stop_visits(trips: DataFrame, cutoff: Column) -> DataFrame:
    """Return one row per stop visit that appears in more than one poll.

    `training_delay_seconds` is the latest delay reported after the first poll and before `cutoff`, or null if none.
    """
    delay = F.col("arrival_delay_seconds")
    prediction = F.struct(*PREDICTION_ORDER, delay.alias("delay"))
    first = F.col("first")
    last = F.col("last")
    last_before_cutoff = F.col("known")
    return (
        trips.filter(
            delay.between(-MAX_DELAY_SECONDS, MAX_DELAY_SECONDS)
            & all_non_blank("trip_id", "stop_id")
        )
        .groupBy(*VISIT_KEY)
        .agg(
            F.min(
                F.struct(
                    *PREDICTION_ORDER,
                    delay.alias("delay"),
                    "arrival_time_utc",
                    "route_id",
                )
            ).alias("first"),
            F.max(prediction).alias("last"),
            F.max(F.when(F.col("batch_time") < cutoff, prediction)).alias("known"),
        )
        .filter(first.batch_time < last.batch_time)
        .select(
            *VISIT_KEY,
            "first.route_id",
            "first.arrival_time_utc",
            first.batch_time.alias("first_seen"),
            first.delay.alias("first_delay_seconds"),
            last.delay.alias("final_delay_seconds"),
            F.when(
                first.batch_time < last_before_cutoff.batch_time,
                last_before_cutoff.delay,
            ).alias("training_delay_seconds"),
        )
    )


def _feature_columns() -> list[Column]:
    lead_seconds = F.try_subtract("arrival_time_utc", to_epoch_seconds("first_seen"))
    has_valid_lead = lead_seconds.between(0, SECONDS_PER_HOUR)
    return [
        has_valid_lead,
        F.when(has_valid_lead, lead_seconds / 60),
        clamp(F.col("first_delay_seconds"), 0, DELAY_FEATURE_CAP_SECONDS) / 60,
        is_rush_hour("first_seen"),
    ]
