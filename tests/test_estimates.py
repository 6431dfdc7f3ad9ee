"""Verify that sketch estimates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from feedwarden.plans import punctuality
from feedwarden.reports import estimates
from feedwarden.schemas import LEDGER, TRIPS
from tests.building import make_dataframe
from tests.plain_tables import group_rows, all_non_blank, read_sorted_rows


def read_rows_with_delay(data_dir, key_column):
    trips = read_sorted_rows(data_dir, TRIPS)
    return [
        row
        for row in trips
        if row.arrival_delay_seconds is not None
        and all_non_blank(getattr(row, key_column), blank=" ")
    ]


def test_percentiles(spark, data_dir):
    rows_by_route = group_rows(read_rows_with_delay(data_dir, "route_id"), "route_id")
    for row in punctuality.approx_route_delay_percentiles(spark, data_dir).collect():
        sorted_delays = sorted(
            record.arrival_delay_seconds
            for record in rows_by_route.pop((row.route_id,))
        )
        rank_tolerance = 0.002 * len(sorted_delays) + 1
        assert row.delay_count == len(sorted_delays)
        for name, quantile in estimates.PERCENTILES.items():
            min_rank = bisect_left(sorted_delays, row[name]) + 1
            max_rank = bisect_right(sorted_delays, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(sorted_delays)
                <= max_rank + rank_tolerance
            )
    assert not rows_by_route


def test_coverage(spark, data_dir):
    trips = read_sorted_rows(data_dir, TRIPS)

    def get_ids_in_window(kind, end_date, window_days):
        window_rows = (
            row
            for row in trips
            if 0 <= (end_date - row.batch_time.date()).days < window_days
        )
        return [
            value
            for row in window_rows
            if all_non_blank(value := getattr(row, f"{kind}_id"))
        ]

    rows = punctuality.approx_daily_coverage(spark, data_dir).collect()
    batch_dates = {row.batch_time.date() for row in trips}
    assert sorted(row[:2] for row in rows) == sorted(
        product(batch_dates, ["trip", "route", "stop", "vehicle"])
    )
    for row in rows:
        day_ids, week_ids = (
            get_ids_in_window(row.id_kind, row.batch_date, window_days)
            for window_days in (1, 7)
        )
        assert row.rows_with_id == len(day_ids)
        for estimate, exact in (
            (row.distinct_day, len(set(day_ids))),
            (row.distinct_week, len(set(week_ids))),
        ):
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_frequent_late_stops(spark, data_dir):
    feed_by_batch = {
        row.batch_id: (row.source_name, row.endpoint_name)
        for row in read_sorted_rows(data_dir, LEDGER)
    }
    late_rows = [
        row
        for row in read_rows_with_delay(data_dir, "stop_id")
        if row.arrival_delay_seconds > 300 and row.batch_id in feed_by_batch
    ]
    late_counts_by_feed = Counter(feed_by_batch[row.batch_id] for row in late_rows)

    actual = {
        row[:3]: row
        for row in punctuality.approx_frequent_late_stops(spark, data_dir).collect()
    }
    for (feed, stop_id), late_count in Counter(
        (feed_by_batch[row.batch_id], row.stop_id) for row in late_rows
    ).items():
        row = actual.pop((*feed, stop_id), None)
        if row is None:
            assert late_count < 0.01 * late_counts_by_feed[feed]
        else:
            assert late_count >= 0.008 * late_counts_by_feed[feed]
            assert abs(row.late_rows - late_count) <= 0.002 * late_counts_by_feed[feed]
            assert row.feed_late_rows == late_counts_by_feed[feed]
    assert not actual


def test_finds_frequent_stops_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    stop_id = (
        F.when(row_id % 100 == 0, "one percent")
        .when(row_id % 150 == 1, "too few")
        .otherwise(row_id.cast("string"))
    )
    late_columns = {
        "batch_id": F.lit(1),
        "stop_id": stop_id,
        "arrival_delay_seconds": F.lit(301),
    }
    trips_df = spark.range(90_000).withColumns(late_columns)
    [actual] = estimates.frequent_late_stops(
        make_dataframe(spark, LEDGER, [{}]), trips_df
    ).collect()
    assert actual.stop_id == "one percent"
    assert 900 <= actual.late_rows <= 900 + 0.002 * 90_000
