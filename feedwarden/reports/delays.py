"""Predicted delay metrics over all stored rows. Rows are not deduplicated: a stop in ten polls counts ten times.

Each report first computes totals, which are partial aggregates that can be merged across any number of loads or
slices, and derives averages from them only in the final step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.numbers import rounded_ratio_sql
from feedwarden.functions.text import is_spaces, is_blank_sql

LATE_SECONDS = 300
MIN_DASHBOARD_ROWS = 10

ARRIVAL_EVENTS = ("arrival",)
ALL_EVENTS = ("arrival", "departure")


def is_late(delay: str = "arrival_delay_seconds") -> Column:
    return F.col(delay) > LATE_SECONDS


def total_aggregates(events: Sequence[str] = ALL_EVENTS) -> list[Column]:
    """Return the aggregate expressions that compute totals from predictions."""
    return [
        F.expr(expr).alias(name) for name, expr in _total_expressions(events).items()
    ]


def merge_total_aggregates(events: Sequence[str] = ALL_EVENTS) -> list[Column]:
    """Return the aggregate expressions that merge multiple rows of totals into one."""
    return [
        (F.max(name) if name in _max_delay_columns(events) else F.sum(name)).alias(name)
        for name in _total_expressions(events)
    ]


def totals_schema(events: Sequence[str] = ALL_EVENTS) -> dict[str, str]:
    """Return the column names and types for tables that store totals."""
    return {
        name: "int" if name in _max_delay_columns(events) else "bigint"
        for name in _total_expressions(events)
    }


def delay_metrics_sql(events: Sequence[str] = ALL_EVENTS) -> list[str]:
    """Return SQL expressions for the metrics derived from totals: row count, averages, maxima and late counts."""
    avg_exprs = [
        f"try_divide({event}_delay_sum, {event}_delay_count) AS avg_{event}_delay_seconds"
        for event in events
    ]
    return [
        "stop_update_count",
        *avg_exprs,
        *_max_delay_columns(events),
        *_late_count_columns(events),
    ]


def delay_cube(trips: DataFrame) -> DataFrame:
    """Compute arrival delay metrics for every combination of route, day and hour. A null dimension marks a subtotal."""
    dimensions = ("route_id", "batch_date", "batch_hour")
    trips_with_time = trips.withColumns(
        {"batch_date": F.to_date("batch_time"), "batch_hour": F.hour("batch_time")}
    )
    # The cube expands each input row eight times, so pre-aggregate the predictions to the finest grain first.
    base_totals = (
        trips_with_time.filter(~is_spaces("route_id"))
        .groupBy(*dimensions)
        .agg(*total_aggregates())
    )
    return (
        base_totals.cube(*dimensions)
        .agg(*merge_total_aggregates(ARRIVAL_EVENTS))
        .selectExpr(*dimensions, *delay_metrics_sql(ARRIVAL_EVENTS))
    )


def _total_expressions(events: Sequence[str]) -> dict[str, str]:
    measures = {"stop_update_count": "count(*)"}
    for event, max_col, late_count_col in zip(
        events, _max_delay_columns(events), _late_count_columns(events)
    ):
        delay_col = f"{event}_delay_seconds"
        measures[f"{event}_delay_sum"] = f"sum({delay_col})"
        measures[f"{event}_delay_count"] = f"count({delay_col})"
        measures[max_col] = f"max({delay_col})"
        measures[late_count_col] = f"count_if({delay_col} > {LATE_SECONDS})"
    return measures


def _max_delay_columns(events: Sequence[str]) -> list[str]:
    return [f"max_{event}_delay_seconds" for event in events]


def _late_count_columns(events: Sequence[str]) -> list[str]:
    return [f"{event}s_over_5_mins_late" for event in events]


def _totals_by_key_sql(key: str) -> str:
    measures = ", ".join(
        f"{expr} AS {name}" for name, expr in _total_expressions(ALL_EVENTS).items()
    )
    return f"(SELECT {key}, {measures} FROM $trip_updates WHERE NOT {is_blank_sql(key)} GROUP BY ALL)"


def _delay_by_key_sql(key: str) -> str:
    return (
        f"SELECT {key}, {', '.join(delay_metrics_sql())} FROM {_totals_by_key_sql(key)}"
    )


def _dashboard_delay_by_key_sql(key: str) -> str:
    """Build the delay query for keys with at least `$min_rows` rows, with rounded averages in seconds and minutes."""
    avg_exprs = [
        rounded_ratio_sql(
            f"{event}_delay_sum", f"{seconds_per_unit} * {event}_delay_count"
        )
        + f" AS avg_{event}_delay_{unit}"
        for event in ALL_EVENTS
        for unit, seconds_per_unit in (("seconds", 1), ("minutes", 60))
    ]
    select_list = ", ".join(
        [
            key,
            "stop_update_count",
            *avg_exprs,
            *_max_delay_columns(ALL_EVENTS),
            *_late_count_columns(ALL_EVENTS),
        ]
    )
    return f"SELECT {select_list} FROM {_totals_by_key_sql(key)} WHERE stop_update_count >= $min_rows"


VIEWS = {
    "delay_by_route": _delay_by_key_sql("route_id"),
    "delay_by_stop": _delay_by_key_sql("stop_id"),
    "dashboard_route_delay_rank": _dashboard_delay_by_key_sql("route_id"),
    "dashboard_stop_delay_rank": _dashboard_delay_by_key_sql("stop_id"),
}
