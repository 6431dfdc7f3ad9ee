"""Tests that live tables and streaming loads give the same results regardless of arrival order, batching or restarts."""

import threading
import time
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from feedwarden.plans import live
from feedwarden.schemas import CHECKS, LEDGER, RAIL_POLLS, TRIP_POLLS, TRIPS, VEHICLES
from feedwarden.sinks import files
from feedwarden.streaming.freshness import FeedStatusTable
from feedwarden.streaming.health import BatchHealth, union_batch_events
from feedwarden.streaming.predictions import DistinctPredictions
from feedwarden.streaming.runner import Schedule
from feedwarden.streaming.sessions import VehicleSessions
from feedwarden.streaming.summaries import LatestPredictions
from feedwarden.streaming.volume import VolumeWarnings
from tests.building import append_rows, make_dataframe, minute
from tests.comparing import assert_rows_equal, list_parquet_files
from tests.faults import interrupt

DAY = 1440


def test_backlog_is_processed_in_multiple_micro_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("feedwarden.sources.tables.MICRO_BATCH_BYTES_PER_CORE", 1)
    for _ in range(3):
        append_rows(tmp_path, TRIPS, [{"route_id": "R"}])
    assert (
        live.stream_route_delay_windows(spark, str(tmp_path), str(tmp_path))
        .first()
        .stop_update_count
        == 3
    )
    assert files.count_entries(spark, f"{tmp_path}/route_delay_windows/loads") == 3


@pytest.mark.parametrize("moves", range(4))
def test_interrupted_micro_batch_is_applied_exactly_once(spark, tmp_path, moves):
    def run_and_collect_counts():
        windows_df = live.stream_route_delay_windows(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        return [row.stop_update_count for row in windows_df.collect()]

    append_rows(tmp_path, TRIPS, [{"route_id": "R"}])
    assert run_and_collect_counts() == [1]
    append_rows(tmp_path, TRIPS, [{"route_id": "R"}] * 2)
    with interrupt(files, "move", moves), pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        run_and_collect_counts()
    assert run_and_collect_counts() == [3]


def test_restart_with_missing_checkpoint_raises(spark, tmp_path):
    append_rows(tmp_path, TRIPS, [{"route_id": "R"}])
    live.stream_route_delay_windows(spark, str(tmp_path), str(tmp_path))
    (tmp_path / "route_delay_windows" / "checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(ValueError, match="checkpoint .* is lost"):
        live.stream_route_delay_windows(spark, str(tmp_path), str(tmp_path))


def get_rewritten_partitions(live_table, initial_df, late_df):
    """Apply the initial rows, then the late rows, and return the partitions that the late rows rewrote."""
    live_table.apply(initial_df, 0)
    files_before = list_parquet_files(Path(live_table.path, "rows"))
    live_table.apply(late_df, 1)
    assert len({file.parent for file in files_before}) > 2 and not list_parquet_files(
        Path(live_table.path, "retired")
    )
    return {
        file.parent.name
        for file in files_before ^ list_parquet_files(Path(live_table.path, "rows"))
    }


def test_late_vehicle_report_rewrites_only_affected_date_partitions(spark, tmp_path):
    def make_reports(*offsets):
        return make_dataframe(
            spark,
            VEHICLES,
            [{"vehicle_id": "V", "batch_time": minute(offset)} for offset in offsets],
        )

    rewritten = get_rewritten_partitions(
        VehicleSessions(spark, str(tmp_path)),
        make_reports(*range(850, 9000, DAY)),
        make_reports(830),
    )
    assert rewritten == {"end_date=2025-03-04"}


def test_undated_prediction_rewrites_one_bucket(spark, tmp_path):
    trips_df = make_dataframe(
        spark, TRIPS, [{"trip_id": f"T{i}", "stop_id": "S"} for i in range(20)]
    )
    assert (
        len(
            get_rewritten_partitions(
                LatestPredictions(spark, str(tmp_path)),
                trips_df,
                trips_df.filter("trip_id = 'T7'"),
            )
        )
        == 1
    )


def test_large_date_partition_and_small_buckets_are_written_by_multiple_tasks(
    spark, tmp_path
):
    dated_rows = [
        {"trip_id": f"T{i}", "start_date": "20250303", "stop_id": "S"}
        for i in range(70_000)
    ]
    undated_rows = [{"trip_id": f"T{i}", "stop_id": "S"} for i in range(20)]
    live_table = LatestPredictions(spark, str(tmp_path))
    trips_df = make_dataframe(spark, TRIPS, dated_rows + undated_rows)
    live_table.apply(trips_df, 0)
    live_table.apply(trips_df.filter("trip_update_id >= 70000"), 1)

    all_files = list_parquet_files(Path(live_table.path, "rows"))
    bucket_files = {file for file in all_files if "undated" in file.parent.name}
    assert len(all_files - bucket_files) > 1
    assert len({file.parent for file in bucket_files}) == len(bucket_files)
    assert len({file.name.split("-")[1] for file in bucket_files}) > 1
    assert_rows_equal(
        live_table.read().groupBy("report_count").count().collect(),
        [(1, 69_999), (2, 21)],
    )


def test_late_check_rewrites_one_id_range_partition(spark, tmp_path):
    ledger_df = make_dataframe(
        spark, LEDGER, [{"batch_id": batch_id} for batch_id in range(0, 50_000, 1000)]
    )
    checks_df = make_dataframe(spark, CHECKS, [{"batch_id": 1000, "status": "fail"}])
    event_dfs = union_batch_events(ledger_df, checks_df.limit(0)), union_batch_events(
        ledger_df.limit(0), checks_df
    )
    assert get_rewritten_partitions(BatchHealth(spark, str(tmp_path)), *event_dfs) == {
        "id_range=0"
    }


def snapshot_after_each_batch(spark, live_table, table, micro_batches, *columns):
    """Yield the live table's sorted rows after each micro-batch, applying each twice to simulate replay on restart."""
    for micro_batch_id, rows in enumerate(micro_batches):
        for _ in range(2):
            live_table.apply(make_dataframe(spark, table, rows), micro_batch_id)
        yield sorted(live_table.read().select(*columns).collect())


def batch(day, record_count):
    return {
        "batch_id": day,
        "batch_time": minute(day * DAY),
        "status": "success",
        "record_count": record_count,
    }


def collect_volume_warnings(spark, tmp_path, micro_batches):
    warnings_table = VolumeWarnings(spark, str(tmp_path))
    return list(
        snapshot_after_each_batch(
            spark,
            warnings_table,
            LEDGER,
            micro_batches,
            "batch_id",
            "previous_avg_record_count",
        )
    )


def test_late_batches_retract_and_add_warnings_for_batches_weeks_later(spark, tmp_path):
    micro_batches = [
        [batch(1, 100), batch(30, 130)],
        [batch(10, 120)],
        [batch(20, 500)],
        [],
    ]
    final_warnings = [(20, 110), (30, 240)]
    assert collect_volume_warnings(spark, tmp_path, micro_batches) == [
        [(30, 100)],
        [],
        final_warnings,
        final_warnings,
    ]


def test_late_batch_uses_previous_five_batches_and_updates_next_five(spark, tmp_path):
    micro_batches = [
        [batch(day, 10 * (day != 3)) for day in range(1, 16) if day != 8],
        [batch(8, 60)],
    ]
    *_, final_warnings = collect_volume_warnings(spark, tmp_path, micro_batches)
    assert final_warnings == [
        (3, 10),
        (4, 20 / 3),
        (5, 7.5),
        (6, 8),
        (7, 8),
        (8, 8),
        *((day, 20) for day in range(9, 14)),
    ]


def test_late_vehicle_report_merges_two_sessions_across_midnight(spark, tmp_path):
    def make_report(offset, speed=None):
        return {"vehicle_id": "V", "batch_time": minute(offset), "speed": speed}

    micro_batches = [
        [make_report(820), make_report(880)],
        [make_report(850, Decimal(9))],
        [make_report(910.1)],
    ]
    snapshots = snapshot_after_each_batch(
        spark,
        VehicleSessions(spark, str(tmp_path)),
        VEHICLES,
        micro_batches,
        "session_start",
        "reports",
    )
    assert list(snapshots) == [
        [(minute(820), 1), (minute(880), 1)],
        [(minute(820), 3)],
        [(minute(820), 3), (minute(910.1), 1)],
    ]


def test_late_success_clears_only_earlier_failures(spark, tmp_path):
    def make_ledger_rows(status, *offsets, endpoint_name="a"):
        return [
            {
                "status": status,
                "batch_time": minute(offset),
                "endpoint_name": endpoint_name,
            }
            for offset in offsets
        ]

    micro_batches = [
        make_ledger_rows("failed", 0, 10, 20),
        make_ledger_rows("success", 10),
        make_ledger_rows("success", 35, endpoint_name="b"),
    ]
    columns = ("endpoint_name", "failures_since_success", "freshness_status")
    assert list(
        snapshot_after_each_batch(
            spark,
            FeedStatusTable(spark, str(tmp_path)),
            LEDGER,
            micro_batches,
            *columns,
        )
    ) == [
        [("a", 3, "stale")],
        [("a", 1, "fresh")],
        [("a", 1, "warning"), ("b", 0, "fresh")],
    ]


def test_previously_seen_prediction_is_deduplicated(spark, tmp_path):
    micro_batches = [
        [{"trip_id": "T", "stop_id": "S", "arrival_delay_seconds": delay}]
        for delay in (1, 2, 1)
    ]
    snapshots = snapshot_after_each_batch(
        spark,
        DistinctPredictions(spark, str(tmp_path)),
        TRIPS,
        micro_batches,
        "arrival_delay_seconds",
    )
    assert list(snapshots) == [[(1,)], [(1,), (2,)], [(1,), (2,)]]


def test_finite_schedule_processes_data_arriving_between_runs(
    spark, tmp_path, monkeypatch
):
    def fake_sleep(seconds):
        append_rows(tmp_path, LEDGER, [{"endpoint_name": f"after {seconds} s"}])

    monkeypatch.setattr("feedwarden.streaming.runner.sleep", fake_sleep)
    append_rows(tmp_path, LEDGER, [{"endpoint_name": "at once"}])
    freshness_df = live.stream_feed_freshness(
        spark, str(tmp_path), schedule=Schedule(interval_seconds=60, runs=2)
    )
    assert sorted(row.endpoint_name for row in freshness_df.collect()) == [
        "after 60 s",
        "at once",
    ]


def wait_until(condition, timeout_seconds=60):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)
