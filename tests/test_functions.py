from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedwarden.functions import arrays, clock, geo, numbers, text


def evaluate(spark, expressions):
    return list(spark.range(1).select(*expressions).first())


def test_is_blank_matches_all_whitespace_and_is_spaces_only_spaces(spark):
    spaces = [None, "", "  "]
    other_whitespace = ["\t", "\u00a0", "\r\n\u3000"]
    non_blank = [" a", "~z", "é", "\u200b"]
    values = [
        F.lit(value).cast("string") for value in spaces + other_whitespace + non_blank
    ]
    assert evaluate(spark, map(text.is_blank, values)) == [True] * 6 + [False] * 4
    values_df = spark.range(1).select(F.explode(F.array(*values)).alias("value"))
    assert [row[0] for row in values_df.select(text.is_spaces("value")).collect()] == [
        True
    ] * 3 + [False] * 7


def test_ratios_are_rounded_from_exact_value(spark):
    cases = {
        (201, 200): 1.01,
        (-201, 200): -1.01,
        (1, 3): 0.33,
        (1, 0): None,
        (10**15 // 200 - 1, 10**15): 0.0,
    }
    ratios = (
        F.expr(numbers.rounded_ratio_sql(f"{numerator}L", f"{denominator}L"))
        for numerator, denominator in cases
    )
    assert evaluate(spark, ratios) == list(cases.values())


def test_parse_decimal_rejects_malformed_and_out_of_range_values(spark):
    cases = {
        " -6.2500005 ": "-6.250001",
        "4.65E1": "46.5",
        "1e-99999999": "0",
        "9999.9999994": "9999.999999",
    }
    rejected = ["", "n/a", "NaN", "46,5", "46.5d", "\t1", "9999.9999995", "1e99999999"]
    parsed = evaluate(
        spark,
        (
            numbers.parse_decimal(F.lit(value), "decimal(10,6)")
            for value in [*cases, *rejected]
        ),
    )
    assert parsed == [*map(Decimal, cases.values()), *[None] * len(rejected)]


def test_clamp_preserves_null(spark):
    values = (F.lit(value).cast("int") for value in (-5, 2, 9, None))
    assert evaluate(spark, (numbers.clamp(value, 0, 3) for value in values)) == [
        0,
        2,
        3,
        None,
    ]


def test_time_arithmetic_ignores_daylight_saving(spark):
    times = [datetime(2025, 3, 9, hour, 30, 0, 750_000) for hour in (1, 2)]
    minutes = F.expr(clock.minutes_between_sql(*map(clock.clock_sql, times)))
    dst_gap_timestamp = clock.timestamp_lit(times[1])
    round_trip = clock.from_epoch_seconds(clock.to_epoch_seconds(dst_gap_timestamp))
    assert evaluate(
        spark, [minutes, clock.truncate_to_seconds(dst_gap_timestamp), round_trip]
    ) == [
        60,
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 2, 30),
    ]


def test_timezone_aware_and_current_times_are_converted_to_utc(spark):
    aware_time = datetime(2025, 3, 3, 12, tzinfo=timezone(timedelta(hours=2)))
    elapsed_minutes_sql = clock.minutes_between_sql(
        clock.clock_sql(datetime.now(timezone.utc)), clock.clock_sql(None)
    )
    converted, drift = evaluate(
        spark, [clock.timestamp_lit(aware_time), F.expr(elapsed_minutes_sql)]
    )
    assert converted == datetime(2025, 3, 3, 10)
    assert 0 <= drift < 5


def test_out_of_range_epoch_seconds_are_clamped(spark):
    years = (
        F.year(clock.from_epoch_seconds(F.lit(value)))
        for value in (-(2**63), 2**63 - 1)
    )
    assert evaluate(spark, years) == [1, 9999]


def test_count_duplicates_includes_every_occurrence(spark):
    keys = F.array(
        *(
            F.struct(F.lit(key).cast("string").alias("key"))
            for key in ["a", None, "b", "a", None, "", "a"]
        )
    )
    assert evaluate(
        spark,
        [arrays.count_duplicates(keys), arrays.count_duplicates(F.slice(keys, 1, 0))],
    ) == [5, 0]


def test_haversine_handles_antimeridian_and_antipodal_points(spark):
    def make_point(latitude, longitude):
        return arrays.struct_of(
            {"latitude": F.lit(latitude), "longitude": F.lit(longitude)}
        )

    distances = [
        geo.haversine_km(make_point(0, 179.5), make_point(0, -179.5)),
        geo.haversine_km(make_point(10, 20), make_point(-10, -160)),
    ]
    assert evaluate(spark, distances) == pytest.approx([111.195, 20015.087], abs=0.001)
