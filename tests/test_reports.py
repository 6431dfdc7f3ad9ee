"""Unit tests for report edge cases, using small inputs and hand-computed expected values."""

from datetime import date
from decimal import Decimal

import pytest
from feedwarden.reports import (
    cadence,
    cross_feed,
    freshness,
    plausibility,
    profile,
    trains,
    trip_quality,
)
from feedwarden.reports.views import build_report
from feedwarden.schemas import ALERTS, CHECKS, LEDGER, TRAINS, TRIPS, VEHICLES
from tests.building import START_EPOCH_SECONDS, make_dataframe, minute
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def batches(spark):
    """Return a ledger of nine polls, five minutes apart. The third and last failed, and the fifth was empty."""
    counts = [100, 120, 0, 88, 0, 200, 110, 100, 0]
    statuses = [
        "failed" if batch_id in (3, 9) else "success" for batch_id in range(1, 10)
    ]
    polls = zip(map(minute, range(0, 45, 5)), counts, statuses)
    return make_dataframe(
        spark,
        LEDGER,
        [dict(zip(("batch_time", "record_count", "status"), poll)) for poll in polls],
    )


def test_volume_anomaly_uses_average_of_last_five_successful_batches(batches):
    volume_df = build_report("batch_volume_anomaly", {LEDGER: batches})
    assert_rows_equal(
        volume_df.select(
            "batch_id", "previous_avg_record_count", "volume_status"
        ).collect(),
        [
            (1, None, "not_enough_history"),
            (2, 100, "normal"),
            (4, 110, "normal"),
            (5, 308 / 3, "low_volume_warning"),
            (6, 77, "high_volume_warning"),
            (7, 101.6, "normal"),
            (8, 103.6, "normal"),
        ],
    )


def test_volume_at_exactly_120_percent_of_repeating_decimal_average_is_normal(spark):
    ledger_df = make_dataframe(
        spark,
        LEDGER,
        [{"status": "success", "record_count": count} for count in (11, 12, 12, 14)],
    )
    assert (
        build_report("batch_volume_anomaly", {LEDGER: ledger_df})
        .filter("batch_id = 4")
        .first()
        .volume_status
        == "normal"
    )


@pytest.mark.parametrize(
    ("now", "status"),
    [(30, "fresh"), (45, "fresh"), (45.1, "warning"), (65, "warning"), (65.1, "stale")],
)
def test_freshness_thresholds_are_inclusive(batches, now, status):
    [feed] = build_report(
        "latest_ingestion_freshness", {LEDGER: batches}, as_of=minute(now)
    ).collect()
    assert (feed.minutes_since_last_success, feed.freshness_status) == (
        pytest.approx(now - 35),
        status,
    )


def test_daily_freshness_is_split_at_midnight(spark):
    ledger_df = make_dataframe(
        spark,
        LEDGER,
        [{"status": "success", "batch_time": minute(offset)} for offset in (820, 880)],
    )
    daily_rows = freshness.freshness_by_day(ledger_df, minute(885)).collect()
    assert sorted(row[2:] for row in daily_rows) == [
        (date(2025, 3, 3), 600, 600, 0),
        (date(2025, 3, 4), 300, 600, 1800),
    ]


def test_dashboard_overview_kpis(spark, batches):
    assert build_report("dashboard_overview_kpis", {LEDGER: batches}).first() == (
        9,
        718,
        7,
        2,
        77.78,
        minute(40),
    )
    assert build_report(
        "dashboard_overview_kpis", {LEDGER: make_dataframe(spark, LEDGER, [])}
    ).first() == (0, *[None] * 5)


def test_record_trend_is_sorted_by_batch_time(spark):
    ledger_df = make_dataframe(
        spark, LEDGER, [{"batch_time": minute(offset)} for offset in (10, 0, 5)]
    ).repartition(3)
    assert [
        row.batch_id
        for row in build_report("batch_record_trend", {LEDGER: ledger_df}).collect()
    ] == [2, 3, 1]


def test_failed_batch_is_green_and_hides_earlier_checks(spark, batches):
    check_results = [(4, "warning"), (5, "warning"), (5, "fail"), (8, "pass")]
    checks_df = make_dataframe(
        spark,
        CHECKS,
        [
            {"batch_id": batch_id, "status": status}
            for batch_id, status in check_results
        ],
    )
    tables = {LEDGER: batches, CHECKS: checks_df}
    health_by_batch = dict(
        build_report("batch_health_score", tables)
        .select("batch_id", "health_status")
        .collect()
    )
    assert health_by_batch == dict.fromkeys(range(1, 10), "green") | {
        4: "amber",
        5: "red",
    }
    assert build_report("latest_quality_status", tables).isEmpty()


def test_polling_gaps_count_missed_polls(spark):
    ledger_df = make_dataframe(
        spark,
        LEDGER,
        [{"batch_time": minute(offset)} for offset in (0, 5, 10, 10, 15, 35, 42)],
    )
    assert [gap[2:] for gap in cadence.find_polling_gaps(ledger_df).collect()] == [
        (minute(15), minute(35), 1200, 300, 3)
    ]


def test_route_delay_rank_requires_ten_rows_and_rounds_half_away_from_zero(spark):
    route_delays = {
        "nine": [400] * 9,
        "ten": [300, 301] + [None] * 8,
        "early": [-2] + [-1] * 199,
        "  ": [1] * 10,
    }
    rows = [
        {"route_id": route, "arrival_delay_seconds": delay}
        for route, delays in route_delays.items()
        for delay in delays
    ]
    rank_df = build_report(
        "dashboard_route_delay_rank", {TRIPS: make_dataframe(spark, TRIPS, rows)}
    )
    columns = (
        "route_id",
        "avg_arrival_delay_seconds",
        "avg_arrival_delay_minutes",
        "arrivals_over_5_mins_late",
    )
    assert sorted(rank_df.select(*columns).collect()) == [
        ("early", -1.01, -0.02, 0),
        ("ten", 300.5, 5.01, 1),
    ]


def test_frozen_batch_detection_ignores_row_order_but_counts_duplicates(spark):
    trip_a = {"trip_id": "A"}
    trip_b = {"trip_id": "B"}
    route_a = {"route_id": "A"}
    batch_rows = [
        [trip_a, trip_b],
        [trip_b, trip_a],
        [trip_a, trip_b],
        [trip_a, trip_a, trip_b],
        [trip_a, trip_b, trip_b],
        [trip_a],
        [route_a],
    ]
    trips = [
        row | {"batch_id": batch_id}
        for batch_id, rows in enumerate(batch_rows, 1)
        for row in rows
    ]
    ledger_df = make_dataframe(
        spark,
        LEDGER,
        [{"batch_time": minute(60 * hour)} for hour in range(len(batch_rows))],
    )
    frozen_df = trip_quality.find_frozen_batches(
        ledger_df, make_dataframe(spark, TRIPS, trips)
    )
    actual = frozen_df.select("batch_id", "first_batch_id", "frozen_seconds").collect()
    assert sorted(actual) == [(2, 1, 3600), (3, 1, 7200)]


def test_overlapping_alerts_count_prediction_once_with_exclusive_end_time(spark):
    periods = [(0, 200), (100, 300), (500, 400)]
    alerts = [
        {
            "route_id": "R",
            "active_start_utc": START_EPOCH_SECONDS + 60 * start,
            "active_end_utc": START_EPOCH_SECONDS + 60 * end,
        }
        for start, end in periods
    ]
    trips = [
        {"route_id": route, "batch_time": minute(offset)}
        for route in "RS"
        for offset in (-1, 0, 150, 299, 300, 450)
    ]
    impact_df = cross_feed.alert_impact(
        make_dataframe(spark, ALERTS, alerts), make_dataframe(spark, TRIPS, trips)
    )
    assert sorted(row[:3] for row in impact_df.collect()) == [
        ("R", False, 3),
        ("R", True, 3),
    ]


def test_source_name_filter_is_safe_from_sql_injection(spark):
    name = "{it's} \\' OR true --"
    ledger_df = make_dataframe(spark, LEDGER, [{}, {"source_name": name}])
    assert [
        row.batch_id
        for row in build_report(
            "batch_record_trend", {LEDGER: ledger_df}, source_name=name
        ).collect()
    ] == [2]


def test_delay_of_one_hour_or_more_is_implausible(spark):
    trips_df = make_dataframe(
        spark,
        TRIPS,
        [
            {"arrival_delay_seconds": delay}
            for delay in (3599, 3600, -3600, -(2**31), None)
        ],
    )
    implausible_df = plausibility.find_implausible_predictions(trips_df).select(
        "trip_update_id", "problem"
    )
    assert sorted(implausible_df.collect()) == [
        (update_id, "wild_arrival_delay") for update_id in (2, 3, 4)
    ]
    assert (
        plausibility.find_implausible_predictions(trips_df, wild_seconds=3000).count()
        == 4
    )


def test_spelling_variant_matching_trims_unicode_whitespace(spark):
    routes = ["R1", "R1", "R1\t", "\xa0r1", "R 1", "\t"]
    variants_df = plausibility.find_spelling_variants(
        make_dataframe(spark, TRIPS, [{"route_id": route} for route in routes])
    )
    assert sorted(variants_df.collect()) == [
        ("route", "R1\t", 1, "R1"),
        ("route", "\xa0r1", 1, "R1"),
    ]


def test_vehicle_listed_three_times_counts_as_one_duplicate(spark):
    position = {
        "latitude": Decimal(53),
        "longitude": Decimal(0),
        "timestamp_utc": START_EPOCH_SECONDS - 600,
    }
    rows = (
        [position | {"vehicle_id": "V"}] * 3
        + [{"vehicle_id": " "}] * 2
        + [position | {"timestamp_utc": START_EPOCH_SECONDS - 601}]
    )
    assert plausibility.count_vehicle_faults(
        make_dataframe(spark, VEHICLES, rows)
    ).collect() == [(1, 6, 2, 3, 1)]


def test_punctuality_uses_latest_parseable_message_per_train(spark):
    messages = [
        ("A", "R", "x: Up to Down to Town, 99 min behind"),
        ("A", "t", "x: Up to Down to Town, 6 min behind\nSorry"),
        ("A", "R", "x: Up to Down to Town, 1234567 min behind"),
        ("B", "R", "x: Up to Down to Town, -1 min behind"),
        ("B", "N", "x: Up to Down to Town, 50 min behind"),
        ("C", "R", ": : a: b to c, 1 min behind, 5 min behind"),
        ("D", "R", "x: Up to Town, 5 min behind\r\n"),
        ("E", "R", "x: y to " * 2000),
    ]
    rows = [
        dict(zip(("train_code", "train_status", "public_message"), message))
        for message in messages
    ]
    actual = trains.summarize_punctuality(make_dataframe(spark, TRAINS, rows)).collect()
    assert sorted(actual) == [
        ("Up", "Down to Town", 2, 1, 1, 2.5, 6),
        ("a: b", "c, 1 min behind", 1, 0, 0, 5, 5),
    ]


def test_column_profile_distinguishes_null_blank_and_zero_and_compares_across_date_gaps(
    spark,
):
    stops = [("0", 0), ("\xa0", 7), (None, 7), ("😀😀", None)]
    rows = [
        {"stop_id": stop_id, "stop_sequence": stop_sequence}
        for stop_id, stop_sequence in stops
    ]
    rows.append({"stop_id": "S", "batch_time": minute(9 * 1440)})
    profiles_df = profile.column_profiles(
        {TRIPS: make_dataframe(spark, TRIPS, rows)}
    ).filter("column_name LIKE 'stop%'")
    assert sorted(row[2:] for row in profiles_df.collect()) == [
        ("stop_id", 1, 0, 0, 0, 1, 1, 1, 0, 0.5),
        ("stop_id", 4, 1, 1, 0, 3, 1, 2, 0.5, None),
        ("stop_sequence", 1, 1, 0, 0, 0, None, None, 1, 0.25),
        ("stop_sequence", 4, 1, 0, 1, 2, 0, 7, 0.25, None),
    ]
