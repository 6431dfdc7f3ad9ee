"""Test the jobs that process raw polls against pure-Python reference implementations."""

import re
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from feedwarden.functions.clock import EPOCH
from feedwarden.ingest.kinds import ALERT, CHECKED_KINDS, RAIL, TRIP, VEHICLE
from feedwarden.plans import inspection
from feedwarden.schemas import CHECKS, LEDGER, RAIL_POLLS, RECORD_TABLES, VEHICLE_POLLS
from tests import plain_decoding as plain
from tests.comparing import assert_rows_equal

REFERENCE_FLATTENERS = {
    RAIL: plain.trains,
    TRIP: plain.predictions,
    VEHICLE: plain.positions,
    ALERT: plain.alerts,
}
REFERENCE_CHECKS = {RAIL: plain.rail_checks, TRIP: plain.trip_checks}


def read_expected_outcomes(data_dir, kind):
    return build_expected_outcomes(plain.read_polls(data_dir, kind.poll_table), kind)


def expected_outcome_from_bytes(poll, kind):
    content = poll["payload"]
    if content is not None:
        content = (
            plain.xml_records(content) if kind is RAIL else plain.feed_message(content)
        )
    return next(build_expected_outcomes([poll | {"content": content}], kind))


def build_expected_outcomes(polls, kind):
    """Yield each poll enriched with its expected load status, records, check results and counts."""
    for poll in polls:
        is_decodable = poll["content"] is not None
        records = REFERENCE_FLATTENERS[kind](poll["content"]) if is_decodable else []
        checks = (
            REFERENCE_CHECKS[kind](records)
            if is_decodable and kind in REFERENCE_CHECKS
            else []
        )
        status_counts = Counter(status for _, _, status in checks)
        yield poll | {
            "source_name": kind.source_name,
            "status": "success" if is_decodable else "failed",
            "failure_stage": "fetch" if poll["payload"] is None else "parse",
            "records": records,
            "checks": checks,
            "record_count": len(records),
            "stored_rows": len(records),
            "stored_checks": len(checks),
            "warning_checks": status_counts["warning"],
            "failed_checks": status_counts["fail"],
            "issues_found": sum(
                count for _, count, status in checks if status in ("warning", "fail")
            ),
        }


def assert_result_matches(result_df, expected, free=()):
    """Assert that the result matches the expected rows, ignoring the `free` columns and any extra expected fields."""
    columns = [column for column in result_df.columns if column not in free]
    expected = [[row[column] for column in columns] for row in expected]
    assert expected
    assert_rows_equal(result_df.select(*columns).collect(), expected)


def build_check_rows(poll, checks):
    return [
        poll | dict(zip(("check_name", "issue_count", "status"), check))
        for check in checks
    ]


@pytest.mark.parametrize(
    ("job", "kind"),
    [
        (inspection.vehicle_positions_decode, VEHICLE),
        (inspection.service_alerts_decode, ALERT),
    ],
)
def test_decoded_records(spark, data_dir, job, kind):
    expected = (
        poll | record | {"record_no": record_no}
        for poll in read_expected_outcomes(data_dir, kind)
        for record_no, record in enumerate(poll["records"], 1)
    )
    assert_result_matches(job(spark, data_dir), expected, free=["batch_id"])


@pytest.mark.parametrize(
    ("job", "kind"),
    [(inspection.rail_quality_suite, RAIL), (inspection.trip_quality_suite, TRIP)],
)
def test_quality_suites(spark, data_dir, job, kind):
    expected = (
        row
        for poll in read_expected_outcomes(data_dir, kind)
        for row in build_check_rows(poll, poll["checks"])
    )
    assert_result_matches(job(spark, data_dir), expected, free=["details"])


def test_rail_validation(spark, data_dir):
    expected = (
        row
        for poll in plain.read_decodable_polls(data_dir, RAIL_POLLS)
        for row in build_check_rows(
            poll, plain.rail_checks(plain.extract_train_fields(poll["content"]))
        )
    )
    assert_result_matches(
        inspection.rail_validation_run(spark, data_dir), expected, free=["details"]
    )


def test_failed_batch_capture(spark, data_dir):
    polls = {
        (kind.source_name, poll["poll_id"]): poll
        for kind in CHECKED_KINDS
        for poll in read_expected_outcomes(data_dir, kind)
    }
    failures_df = inspection.failed_batch_capture(spark, data_dir)
    assert_result_matches(
        failures_df,
        (poll for poll in polls.values() if poll["status"] == "failed"),
        free=["error_message"],
    )
    for row in failures_df.collect():
        fetch_error = polls[row.source_name, row.poll_id]["fetch_error"]
        assert row.error_message
        assert (row.error_message == fetch_error) == (
            row.failure_stage == "fetch" and fetch_error is not None
        )


def test_raw_export(spark, data_dir):
    expected = (
        poll | {"record_no": record_no, "tag": tag, "field_value": text}
        for poll in plain.read_decodable_polls(data_dir, RAIL_POLLS)
        for record_no, record in enumerate(poll["content"], 1)
        for tag, text in dict(record).items()
        if text is not None
    )
    assert_result_matches(inspection.rail_raw_export(spark, data_dir), expected)


def test_feed_header_summary(spark, data_dir):
    expected = []
    for kind in (TRIP, VEHICLE, ALERT):
        for poll in plain.read_decodable_polls(data_dir, kind.poll_table):
            feed_timestamp = plain.field(poll["content"], 1, 3, default=0)
            age_seconds = (
                int((poll["batch_time"] - EPOCH).total_seconds()) - feed_timestamp
                if feed_timestamp
                else None
            )
            header = {
                "feed_timestamp": feed_timestamp,
                "entity_count": len(poll["content"][2]),
                "feed_age_seconds": age_seconds,
            }
            expected.append(poll | header | {"feed_kind": kind.name})
    assert_result_matches(inspection.feed_header_summary(spark, data_dir), expected)


def test_snapshot_preview(spark, data_dir):
    null_fields = dict.fromkeys(
        ["trip_id", "route_id", "vehicle_id", "latitude", "longitude", "timestamp_utc"]
    )
    expected = []
    for poll in plain.read_decodable_polls(data_dir, RAIL_POLLS):
        for record_no, train in enumerate(plain.trains(poll["content"])[:5], 1):
            preview_fields = null_fields | {
                name: train[f"train_{name}"] for name in ("latitude", "longitude")
            }
            expected.append(
                poll
                | preview_fields
                | dict(
                    feed_kind="rail", record_no=record_no, record_id=train["train_code"]
                )
            )
    for poll in plain.read_decodable_polls(data_dir, VEHICLE_POLLS):
        for record_no, entity in enumerate(poll["content"][2][:5], 1):
            [preview_fields] = plain.positions({2: [entity]}) or [null_fields]
            record_id = plain.field(entity, 1, default=b"").decode()
            expected.append(
                poll
                | preview_fields
                | dict(feed_kind="vehicle", record_no=record_no, record_id=record_id)
            )
    assert_result_matches(inspection.snapshot_preview(spark, data_dir), expected)


def test_schema_drift(spark, data_dir):
    polls = [poll for poll in plain.read_polls(data_dir, RAIL_POLLS) if poll["content"]]
    polls.sort(
        key=lambda poll: (poll["endpoint_name"], poll["polled_at"], poll["poll_id"])
    )
    expected = []
    for previous, poll in pairwise(polls):
        previous_tags, current_tags = (
            {tag.lower() for record in p["content"] for tag, _ in record}
            for p in (previous, poll)
        )
        if previous["endpoint_name"] == poll["endpoint_name"]:
            changes = (
                {
                    "field_name": tag,
                    "change": "added" if tag in current_tags else "removed",
                }
                for tag in previous_tags ^ current_tags
            )
            expected += [
                poll | change | {"previous_poll_id": previous["poll_id"]}
                for change in changes
            ]
    assert_result_matches(inspection.rail_schema_drift(spark, data_dir), expected)


def identity(row):
    return row["source_name"], row["endpoint_name"], row["batch_time"]


def read_stored_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table.folder}").sort_by(table.key).to_pylist()


def expected_backfilled_polls(data_dir, kind):
    ledger_rows = read_stored_rows(data_dir, LEDGER)
    existing_keys = set(map(identity, ledger_rows))
    loaded_keys = {identity(row) for row in ledger_rows if row["status"] == "success"}
    latest_polls = {
        identity(poll): poll
        for poll in sorted(
            read_expected_outcomes(data_dir, kind), key=lambda poll: poll["poll_id"]
        )
    }
    new_polls = (
        poll
        for key, poll in latest_polls.items()
        if key not in (loaded_keys if poll["status"] == "success" else existing_keys)
    )
    return [
        poll | {"origin": kind.poll_table.name, "origin_id": poll["poll_id"]}
        for poll in new_polls
    ]


def read_ledger_history(data_dir):
    """Yield each ledger row with its records and checks, in the same format as a poll outcome."""
    records_by_batch = defaultdict(list)
    checks_by_batch = defaultdict(list)
    for row in (
        row for table in RECORD_TABLES for row in read_stored_rows(data_dir, table)
    ):
        records_by_batch[row["batch_id"]].append(row)
    for row in read_stored_rows(data_dir, CHECKS):
        checks_by_batch[row["batch_id"]].append(
            (row["check_name"], row["issue_count"] or 0, row["status"])
        )
    for row in read_stored_rows(data_dir, LEDGER):
        batch_data = {
            "records": records_by_batch[row["batch_id"]],
            "checks": checks_by_batch[row["batch_id"]],
        }
        issue_count = sum(
            count
            for _, count, status in batch_data["checks"]
            if status in ("warning", "fail")
        )
        counts = {
            "stored_rows": len(batch_data["records"]),
            "stored_checks": len(batch_data["checks"]),
            "issues_found": issue_count,
        }
        yield row | batch_data | counts | {
            "origin": "ledger",
            "origin_id": row["batch_id"],
        }
