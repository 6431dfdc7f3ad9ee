"""Verify that the operators that split hot keys to handle skew match their naive equivalents."""

import statistics
from itertools import groupby
from operator import attrgetter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedwarden.operators import groups, sequences
from feedwarden.operators.asof import asof_join
from tests.building import minute
from tests.comparing import assert_rows_equal

ORDER_COLUMNS = ("time", "id")


@pytest.fixture(
    scope="module", params=[5, 150], ids=["long slices", "slices of a few rows"]
)
def series(spark, request):
    """Build a time series with a hot key that has tied timestamps, a null key, a sparse key and a single-row key."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", request.param)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = Random(7)
    key_specs = {
        "hot": (900, 400),
        None: (60, 200),
        "sparse": (40, 20_000),
        "single": (1, 1),
    }
    rows = []
    for key, (row_count, span_minutes) in key_specs.items():
        state = 0
        for offset in sorted(rng.randrange(span_minutes) for _ in range(row_count)):
            # Hold the state constant so that one run of the hot key spans several whole slices.
            state = (
                rng.randrange(3)
                if rng.random() < 0.3 and not 100 < offset < 310
                else state
            )
            rows.append(
                (key, minute(offset), len(rows), state, rng.choice([None, 1, 5, 9, 40]))
            )
    rng.shuffle(rows)
    return session.createDataFrame(
        rows, "key string, time timestamp_ntz, id int, state int, value int"
    ).cache()


def reference_runs(series):
    """Yield (rows, next row) for each run of consecutive rows with the same key and state."""
    sorted_rows = series.orderBy("key", *ORDER_COLUMNS).collect()
    for _, rows in groupby(sorted_rows, attrgetter("key")):
        runs = [list(run) for _, run in groupby(rows, attrgetter("state"))]
        yield from zip(runs, [*(run[0] for run in runs[1:]), None])


def get_order_key(row):
    return row and (row.time, row.id)


@pytest.mark.parametrize("reach", [1, 5])
def test_bounded_window_matches_standard_window(series, reach):
    def build_window_columns(window):
        trailing_sum = F.sum("value").over(window.rowsBetween(-reach, -1))
        return {"behind": trailing_sum, "ahead": F.lead("id", reach).over(window)}

    expected_df = series.withColumns(
        build_window_columns(Window.partitionBy("key").orderBy(*ORDER_COLUMNS))
    )
    assert_rows_equal(
        sequences.with_bounded_window(
            series, ["key"], ORDER_COLUMNS, build_window_columns, reach
        ).collect(),
        expected_df.collect(),
    )


def test_runs_span_slice_boundaries(series):
    runs_df = sequences.runs(series, ["key"], ORDER_COLUMNS, "state", maxima=["id"])
    assert_rows_equal(
        runs_df.select(
            "key", "first", "last", "next", "state", "length", "id"
        ).collect(),
        [
            (
                run[0].key,
                get_order_key(run[0]),
                get_order_key(run[-1]),
                get_order_key(next_row),
                run[0].state,
                len(run),
                run[-1].id,
            )
            for run, next_row in reference_runs(series)
        ],
    )


def test_run_start_is_added_to_every_row(series):
    result_df = sequences.with_run_start(
        series, ["key"], ORDER_COLUMNS, "state"
    ).select("id", "run_start")
    assert_rows_equal(
        result_df.collect(),
        [
            (row.id, get_order_key(run[0]))
            for run, _ in reference_runs(series)
            for row in run
        ],
    )


def test_asof_join_matches_latest_candidate_within_tolerance(series):
    candidates_df = (
        series.filter("id % 29 = 0")
        .groupBy("key", "time")
        .agg(F.min("id").alias("offer"))
    )
    candidates = candidates_df.collect()

    def find_expected_match(row):
        matches = [
            candidate
            for candidate in candidates
            if candidate.key == row.key
            and 0 <= (row.time - candidate.time).total_seconds() <= 600
        ]
        return max(matches, key=attrgetter("time")).offer if matches else None

    joined_df = asof_join(series, candidates_df, ["key"], "time", 600).select(
        "id", "match.offer"
    )
    assert_rows_equal(
        joined_df.collect(),
        [(row.id, find_expected_match(row)) for row in series.collect()],
    )


def test_value_summary_has_exact_medians(series):
    non_null_df = series.dropna(subset="value")
    expected = [
        (
            key,
            len(values),
            sum(values),
            max(values),
            statistics.median_low(values),
            statistics.median_high(values),
        )
        for key, values in non_null_df.groupBy("key")
        .agg(F.collect_list("value"))
        .collect()
    ]
    assert_rows_equal(
        groups.value_summary(non_null_df, ["key"], "value").collect(), expected
    )


def test_group_aggregates_are_added_to_rows_with_null_key(series):
    sizes_df = (
        groups.with_group_aggregates(series, ["key"], F.count("*").alias("size"))
        .groupBy("key", "size")
        .count()
    )
    assert_rows_equal(
        sizes_df.collect(),
        [("hot", 900, 900), (None, 60, 60), ("sparse", 40, 40), ("single", 1, 1)],
    )


def test_consecutive_pairs_require_both_positions(spark):
    max_int = 2**31 - 1
    rows = [(None, 1, "a"), (None, 2, "b"), (None, 2, "c"), (None, 4, "d")]
    rows += [(1, 3, "e"), (1, max_int - 1, "f"), (1, max_int, "g")]
    stops_df = spark.createDataFrame(rows, "trip int, position int, stop string")
    pairs_df = groups.consecutive_pairs(stops_df, ["trip"], "position", F.col("stop"))
    assert_rows_equal(
        pairs_df.collect(), [(None, 1, "a", "c"), (1, max_int - 1, "f", "g")]
    )


@pytest.mark.parametrize(
    "repeats", [[], [63], [-1, 200, 200], [-(2**63), 2**63 - 1, None]]
)
def test_find_duplicate_ids_matches_find_duplicate_keys(spark, repeats):
    ids = [*range(-70, 300), -(2**63), 2**63 - 1, None, *repeats]
    df = spark.createDataFrame([(row_id,) for row_id in ids], "id bigint")
    assert_rows_equal(
        groups.find_duplicate_ids(df, [], "id").collect(),
        groups.find_duplicate_keys(df, ["id"]).collect(),
    )
