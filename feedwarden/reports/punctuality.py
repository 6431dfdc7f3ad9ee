"""Punctuality reports based on the final prediction for each stop visit, the feed's best proxy for the actual time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.arrays import count_matching
from feedwarden.functions.clock import (
    SECONDS_PER_DAY,
    from_epoch_seconds,
    seconds_between,
)
from feedwarden.functions.text import all_non_blank
from feedwarden.operators.groups import (
    consecutive_pairs,
    last_per_group,
    value_summary,
    with_group_aggregates,
)
from feedwarden.reports.delays import is_late
from feedwarden.schemas import PREDICTION_ORDER, TRIP_KEY, VISIT_KEY

WORST_ROUTES = 10
MIN_RANKED_VISITS = 10
LEAD_STEP_MINUTES = 5
MAX_LEAD_MINUTES = 60
BUNCHING_THRESHOLD_SECONDS = 120

_DELAY_COLUMN = "arrival_delay_seconds"
_TIME_COLUMN = "arrival_time_utc"


def worst_routes(
    trips: DataFrame, top_n: int = WORST_ROUTES, min_visits: int = MIN_RANKED_VISITS
) -> DataFrame:
    """Return the routes with the highest share of late visits on each service day."""
    valid_trips = trips.filter(
        F.isnotnull(_DELAY_COLUMN) & all_non_blank(*TRIP_KEY, "route_id", "stop_id")
    )
    route_stats = (
        last_per_group(
            valid_trips, VISIT_KEY, PREDICTION_ORDER, ["route_id", _DELAY_COLUMN]
        )
        .groupBy("start_date", "route_id")
        .agg(
            F.count("*").alias("visits"),
            F.count_if(is_late()).alias("late_visits"),
            (F.count_if(is_late()) / F.count("*")).alias("late_share"),
            F.avg(_DELAY_COLUMN).alias("avg_arrival_delay_seconds"),
        )
        .filter(F.col("visits") >= min_visits)
    )
    rank_window = Window.partitionBy("start_date").orderBy(
        F.desc("late_share"), F.desc("visits"), "route_id"
    )
    rank = F.row_number().over(rank_window).alias("route_rank")
    return route_stats.select(
        "start_date", "route_id", rank, *route_stats.columns[2:]
    ).filter(F.col("route_rank") <= top_n)


def prediction_errors(trips: DataFrame) -> DataFrame:
    """Return the error of earlier predictions relative to the final one, per route and lead time bucket."""
    valid_trips = trips.filter(
        F.isnotnull(_DELAY_COLUMN) & all_non_blank("trip_id", "route_id", "stop_id")
    )
    final_prediction = F.max(
        F.struct(*PREDICTION_ORDER, "route_id", _DELAY_COLUMN)
    ).alias("final")
    earlier_predictions = with_group_aggregates(
        valid_trips, VISIT_KEY, final_prediction
    ).filter(F.col("batch_time") < F.col("final.batch_time"))

    lead_bucket = F.floor(
        seconds_between("batch_time", "final.batch_time") / (60 * LEAD_STEP_MINUTES)
        + 0.5
    )
    lead_minutes = F.least(
        lead_bucket * LEAD_STEP_MINUTES, F.lit(MAX_LEAD_MINUTES)
    ).cast("int")
    error = F.col(_DELAY_COLUMN).cast("bigint") - F.col("final")[_DELAY_COLUMN]
    return earlier_predictions.groupBy(
        F.col("final.route_id").alias("route_id"), lead_minutes.alias("lead_minutes")
    ).agg(
        F.count("*").alias("predictions"),
        F.avg(error).alias("mean_error_seconds"),
        F.avg(F.abs(error)).alias("mean_abs_error_seconds"),
        F.count_if(F.abs(error) <= 60).alias("within_one_minute"),
    )


def segment_delay_changes(trips: DataFrame) -> DataFrame:
    """Summarize the change in delay between consecutive stops. Negative values mean time was recovered."""
    valid_trips = trips.filter(
        F.isnotnull(_DELAY_COLUMN)
        & (F.col("stop_sequence") > 0)
        & all_non_blank("trip_id", "stop_id")
    )
    prediction = F.struct(
        *PREDICTION_ORDER, "stop_id", F.col(_DELAY_COLUMN).cast("bigint").alias("delay")
    )
    delay_changes = consecutive_pairs(
        valid_trips, TRIP_KEY, "stop_sequence", prediction
    ).select(
        F.col("here.stop_id").alias("from_stop_id"),
        F.col("following.stop_id").alias("to_stop_id"),
        (F.col("following.delay") - F.col("here.delay")).alias("gain"),
    )
    segment_key = ("from_stop_id", "to_stop_id")
    return value_summary(delay_changes, segment_key, "gain").select(
        *segment_key,
        F.col("size").alias("passages"),
        (F.col("total") / F.col("size")).alias("avg_gain_seconds"),
        ((F.col("lower_middle") + F.col("upper_middle")) / 2).alias(
            "median_gain_seconds"
        ),
        F.col("greatest").alias("max_gain_seconds"),
    )


def headways(
    trips: DataFrame, bunched_seconds: int = BUNCHING_THRESHOLD_SECONDS
) -> DataFrame:
    """Summarize the gaps between consecutive arrivals within a service day, per route and stop."""
    # Drop times far from the poll time, which excludes unset values and epoch milliseconds.
    earliest, latest = (
        F.timestamp_add("SECOND", F.lit(sign * SECONDS_PER_DAY), "batch_time")
        for sign in (-1, 1)
    )
    is_near_poll = from_epoch_seconds(_TIME_COLUMN).between(earliest, latest)
    valid_trips = trips.filter(
        all_non_blank(*TRIP_KEY, "route_id", "stop_id") & is_near_poll
    )
    arrivals = last_per_group(
        valid_trips, VISIT_KEY, PREDICTION_ORDER, ["route_id", _TIME_COLUMN]
    )

    # Grouping by day bounds each collected set at 86,400 distinct seconds, however many arrivals a stop has.
    headway_key = ["stop_id", "route_id", "start_date"]
    times = F.col("times")
    daily_arrivals = arrivals.groupBy(
        *headway_key, F.floor(F.col(_TIME_COLUMN) / SECONDS_PER_DAY).alias("day")
    ).agg(
        F.count("*").alias("arrivals"),
        F.sort_array(F.collect_set(_TIME_COLUMN)).alias("times"),
    )
    gaps = F.transform(times, lambda time, i: time - F.get(times, i - 1))
    bunched_ties = (F.col("arrivals") - F.size(times)) * int(bunched_seconds > 0)
    daily_stats = {
        "first": times[0],
        "last": F.element_at(times, -1),
        "longest": F.zeroifnull(F.array_max(gaps)),
        "bunched": bunched_ties
        + count_matching(gaps, lambda gap: gap < bunched_seconds),
    }
    overnight_gap = F.col("first") - F.lag("last").over(
        Window.partitionBy(headway_key).orderBy("day")
    )
    headway_count = F.sum(F.col("arrivals") - 1) + F.count("overnight")
    return (
        daily_arrivals.withColumns(daily_stats)
        .withColumn("overnight", overnight_gap)
        .groupBy("route_id", "stop_id")
        .agg(
            headway_count.alias("headways"),
            F.try_divide(
                F.expr("sum(last - first + zeroifnull(overnight))"), headway_count
            ).alias("avg_headway_seconds"),
            F.max(F.greatest("longest", "overnight")).alias("max_headway_seconds"),
            (F.sum("bunched") + F.count_if(F.col("overnight") < bunched_seconds)).alias(
                "bunched_headways"
            ),
        )
        .filter("headways > 0")
    )
