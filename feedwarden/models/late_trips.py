"""Predict the probability that a trip ends late from the first poll in which it appears."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.clock import timestamp_lit
from feedwarden.functions.numbers import clamp
from feedwarden.functions.text import is_blank
from feedwarden.models.linear import (
    fit_logistic_regression,
    is_rush_hour,
    with_group_effect,
)
from feedwarden.reports.delays import is_late
from feedwarden.schemas import TRIP_KEY
from feedwarden.workspace import materialise

# Beyond these bounds a trip is clearly early or late, and outliers would only distort the fit.
DELAY_CLAMP_SECONDS = (-300, 900)
# The number of completed stops indicates how much delay a trip can still accumulate, but only up to a point.
STOP_SEQUENCE_CLAMP = (0, 30)
PRIOR_TRIPS = 3


def late_probabilities(trips: DataFrame, training_end: datetime) -> DataFrame:
    """Return the actual outcome and predicted late probability of trips first seen at or after `training_end`.

    Only trips that appear in more than one poll are included. The model is trained on polls before `training_end`.
    Its features are the trip's first report and the delay that other trips on the route subsequently accumulated.
    """
    cutoff = timestamp_lit(training_end)
    outcomes_df = materialise(_build_trip_outcomes(trips, cutoff), "trip-outcomes")
    delay_change = clamp(F.col("training_delay"), *DELAY_CLAMP_SECONDS) - F.col(
        "mean_delay"
    )
    examples_df = materialise(
        with_group_effect(outcomes_df, ["route_id"], delay_change, PRIOR_TRIPS),
        "trip-examples",
    )
    features = [
        *(F.col(name) / 60 for name in ("mean_delay", "max_delay", "group_effect")),
        F.col("max_delay") == 0,
        clamp(F.col("next_stop_sequence"), *STOP_SEQUENCE_CLAMP),
        is_rush_hour("first_seen"),
    ]
    probability = fit_logistic_regression(
        examples_df, features, is_late("training_delay")
    )
    return examples_df.filter(F.col("first_seen") >= cutoff).select(
        *TRIP_KEY,
        "first_seen",
        is_late("final_delay").alias("ended_late"),
        probability.alias("late_probability"),
    )


def _build_trip_outcomes(trips: DataFrame, cutoff: Column) -> DataFrame:
    """Return the first-report features and final delay of each trip that appears in more than one poll.

    `training_delay` is the latest delay reported after the trip's first poll and before `cutoff`, or null.
    """
    delay = F.col("arrival_delay_seconds")
    reports_df = (
        trips.filter(delay.isNotNull() & ~is_blank("trip_id"))
        .groupBy(*TRIP_KEY, "batch_time", "route_id")
        .agg(
            F.max("trip_update_id").alias("last_id"),
            F.max_by(delay, "trip_update_id").alias("last_delay"),
            F.avg(clamp(delay, *DELAY_CLAMP_SECONDS)).alias("mean_delay"),
            F.max(clamp(delay, *DELAY_CLAMP_SECONDS)).alias("max_delay"),
            F.min("stop_sequence").alias("next_stop_sequence"),
        )
    )
    first_report_cols = ("route_id", "mean_delay", "max_delay", "next_stop_sequence")
    delay_report = F.struct("batch_time", "last_id", "last_delay")
    first = F.col("first")
    last = F.col("last")
    last_before_cutoff = F.col("known")
    return (
        reports_df.groupBy(*TRIP_KEY)
        .agg(
            F.min(F.struct("batch_time", "last_id", *first_report_cols)).alias("first"),
            F.max(delay_report).alias("last"),
            F.max(F.when(F.col("batch_time") < cutoff, delay_report)).alias("known"),
        )
        .filter(first.batch_time < last.batch_time)
        .select(
            *TRIP_KEY,
            *(f"first.{name}" for name in first_report_cols),
            first.batch_time.alias("first_seen"),
            last.last_delay.alias("final_delay"),
            F.when(
                first.batch_time < last_before_cutoff.batch_time,
                last_before_cutoff.last_delay,
            ).alias("training_delay"),
        )
    )
