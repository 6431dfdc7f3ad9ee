"""Decode individual payloads against hand-computed results. The corrupt and malicious payloads are synthetic."""

from decimal import Decimal

from feedwarden.feeds.records import with_poll_status
from feedwarden.ingest.kinds import RAIL, TRIP, VEHICLE
from feedwarden.quality.checks import check_results
from tests.building import encode, make_dataframe, make_train_xml, make_trip_feed


def decode(spark, kind, *payloads):
    polls_df = with_poll_status(
        kind.read_records(
            make_dataframe(
                spark, kind.poll_table, [{"payload": payload} for payload in payloads]
            )
        )
    )
    if kind.checks:
        polls_df = polls_df.withColumn("checks", check_results(kind.checks))
    return sorted(polls_df.collect())


def get_check_results(poll):
    return {
        check.check_name: (check.issue_count, check.status) for check in poll.checks
    }


def test_quality_checks_flag_invalid_train_records(spark):
    trains = [
        ("R", "53.35", "-6.25", "E101"),
        ("r", "53.36", "-6.26", "E101"),
        ("N", "0", "0", "A200"),
        ("X", "abc", "-6.1", ""),
        ("", "", "", ""),
        (" T", "52.1", "-7.2", "  "),
    ]
    tags = ("TrainStatus", "TrainLatitude", "TrainLongitude", "TrainCode")
    [poll] = decode(
        spark, RAIL, make_train_xml(*(dict(zip(tags, train)) for train in trains))
    )
    assert get_check_results(poll) == {
        "total_rows": (6, "info"),
        "missing_train_code": (3, "fail"),
        "duplicate_train_code": (4, "warning"),
        "missing_train_latitude": (2, "warning"),
        "missing_train_longitude": (1, "warning"),
        "unexpected_train_status": (3, "warning"),
    }


def test_case_insensitive_duplicate_tags_use_last_value_even_if_empty(spark):
    [poll] = decode(
        spark,
        RAIL,
        make_train_xml(
            {"TrainCode": "A", "TRAINCODE": "B", "direction": "N", "Direction": ""}
        ),
    )
    assert (poll.records[0].train_code, poll.records[0].direction) == ("B", None)


def test_malicious_or_malformed_xml_fails_only_affected_poll(spark, tmp_path):
    (tmp_path / "private").write_text("not for the feed")
    xxe_payload = f'<!DOCTYPE a [<!ENTITY x SYSTEM "file://{tmp_path}/private">]><a><b><TrainCode>&x;</TrainCode></b></a>'
    nested_entities = "".join(
        f'<!ENTITY e{level + 1} "{f"&e{level};" * 10}">' for level in range(10)
    )
    billion_laughs_payload = (
        f'<!DOCTYPE a [<!ENTITY e0 "boom">{nested_entities}]><a>&e10;</a>'
    )
    polls = decode(
        spark, RAIL, xxe_payload, billion_laughs_payload, "<a/>trailing", "", "<a/>"
    )
    assert [poll.failure_stage for poll in polls] == [
        "parse",
        "parse",
        "parse",
        "parse",
        None,
    ]


def test_missing_event_is_null_and_unset_field_is_zero(spark):
    stops = [{2: {1: -60}}, {2: {2: 2000}, 3: {}}, {2: {1: 20}}]
    entities = [{3: {2: stops}}, {3: {1: {1: "no stops"}}}, {4: {}}]
    [poll] = decode(spark, TRIP, encode({2: entities}))
    assert [record[-4:] for record in poll.records] == [
        (-60, 0, None, None),
        (0, 2000, 0, 0),
        (20, 0, None, None),
    ]
    assert poll.records[0][:-4] == ("", "", "", "", "", "0", "", 0, "")
    assert get_check_results(poll)["duplicate_trip_stop_time"] == (2, "warning")


def test_corrupt_payload_fails_poll_but_empty_payload_is_empty_feed(spark):
    truncated_alert = encode({2: {5: {10: b"\x0a\x05cut"}}})
    corrupt_poll, empty_poll = decode(
        spark, TRIP, make_trip_feed(("T", "A")) + truncated_alert, b""
    )
    assert (corrupt_poll.status, corrupt_poll.record_count, corrupt_poll.checks) == (
        "failed",
        0,
        [],
    )
    assert empty_poll.status == "success"
    assert get_check_results(empty_poll) == {
        "total_rows": (0, "info"),
        "empty_feed_response": (1, "fail"),
    }


def test_invalid_utf8_and_integer_overflow_do_not_fail_poll(spark):
    [poll] = decode(
        spark,
        VEHICLE,
        encode({2: [{1: b"bad \xff", 4: {3: 2**32 - 1, 5: 2**64 - 1}}, {4: {3: 7}}]}),
    )
    actual = [
        (record.entity_id, record.current_stop_sequence, record.timestamp_utc)
        for record in poll.records
    ]
    assert actual == [("bad \ufffd", None, None), ("", 7, 0)]


def test_floats_are_rounded_from_exact_value(spark):
    [poll] = decode(
        spark,
        VEHICLE,
        encode({2: {4: {2: {1: 53.3498, 2: -0.0078125, 3: float("nan"), 5: 2.675}}}}),
    )
    assert poll.records[0][8:12] == (
        Decimal("53.349800"),
        Decimal("-0.007813"),
        None,
        Decimal("2.67"),
    )


def test_payloads_larger_than_chunk_size_are_fully_decoded(spark):
    message = "long " * 300_000
    polls = decode(
        spark, RAIL, *[make_train_xml({"PublicMessage": message})] * 2, make_train_xml()
    )
    assert [[record.public_message for record in poll.records] for poll in polls] == [
        [message],
        [message],
        [],
    ]
