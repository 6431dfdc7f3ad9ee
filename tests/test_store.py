"""Tests that each poll is stored exactly once, even when a load is repeated, split or interrupted."""

import re
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from feedwarden.ingest.backfill import backfill
from feedwarden.ingest.kinds import RAIL
from feedwarden.ingest.store import Store
from feedwarden.schemas import CHECKS, LEDGER, RAIL_POLLS, TRAINS, TRIP_POLLS, TRIPS
from feedwarden.sinks import files
from feedwarden.sinks.archive import PayloadArchive
from tests.building import make_dataframe, minute, make_train_xml

TRAIN = {
    "TrainCode": "A1",
    "TrainStatus": "R",
    "TrainLatitude": "53",
    "TrainLongitude": "-6",
}
# The last payload is deliberately truncated.
POLLS = [
    {
        "poll_id": 1,
        "polled_at": minute(0),
        "payload": make_train_xml(TRAIN, TRAIN | {"PublicMessage": ' "late",\nsorry '}),
    },
    {"poll_id": 2, "polled_at": minute(5), "payload": make_train_xml()},
    {"poll_id": 3, "polled_at": minute(10), "fetch_error": "Timed out"},
    {"poll_id": 4, "polled_at": minute(1440), "payload": make_train_xml(TRAIN)},
    {"poll_id": 5, "polled_at": minute(1445), "payload": "<TrainList><Train>"},
]
# Each tuple is (poll ID, status, stored record count, stored check count, archived payload count).
EXPECTED_STORE_SUMMARY = [
    (1, "success", 2, 6, 1),
    (2, "success", 0, 2, 1),
    (3, "failed", 0, 0, 0),
    (4, "success", 1, 6, 1),
    (5, "failed", 0, 0, 1),
]


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def summarize_store(store):
    record_batch_ids, check_batch_ids = (
        [row.batch_id for row in store.read(table).collect()]
        for table in (TRAINS, CHECKS)
    )
    archived_poll_ids = [
        row.poll_id
        for row in PayloadArchive(store.spark, store.root, RAIL.name).read().collect()
    ]
    ledger_rows = store.read(LEDGER).collect()
    assert {*record_batch_ids, *check_batch_ids} <= {
        row.batch_id for row in ledger_rows
    }
    return sorted(
        (
            row.poll_id,
            row.status,
            record_batch_ids.count(row.batch_id),
            check_batch_ids.count(row.batch_id),
            archived_poll_ids.count(row.poll_id),
        )
        for row in ledger_rows
    )


def test_backfill_recovers_failed_polls_and_skips_already_loaded_polls(store):
    history = [("success", 0), ("failed", 5), ("failed", 10)]
    history_rows = [
        {"batch_id": 10**15 + offset, "status": status, "batch_time": minute(offset)}
        for status, offset in history
    ]
    same_second_poll = POLLS[3] | {"poll_id": 9, "polled_at": minute(1440.01)}
    polls_df = make_dataframe(store.spark, RAIL_POLLS, [*POLLS, same_second_poll])

    for expected_additions in (3, 0):
        store.adopt_history({LEDGER: make_dataframe(store.spark, LEDGER, history_rows)})
        assert backfill(store, RAIL, polls_df) == expected_additions
    ledger_rows = (
        store.read(LEDGER).orderBy("batch_id").select("poll_id", "status").collect()
    )
    assert ledger_rows == [
        *((None, status) for status, _ in history),
        (2, "success"),
        (9, "success"),
        (5, "failed"),
    ]
    assert [row.poll_id for row in store.read(TRAINS).collect()] == [9]


def test_second_concurrent_load_of_same_feed_kind_fails_to_commit(store):
    first_load = store.begin(RAIL.name)
    second_load = store.begin(RAIL.name)
    store.commit(first_load, first_load.free_ids)
    with pytest.raises(OSError):
        store.commit(second_load, second_load.free_ids)


def test_marker_files_are_counted_without_listing_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(files, "_entries")
    for file_count in range(40):
        assert files.count_numbered_files(spark, str(tmp_path)) == file_count
        (tmp_path / str(file_count)).touch()
