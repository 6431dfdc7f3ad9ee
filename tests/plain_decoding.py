"""Pure-Python reference implementation of poll decoding and quality checks, using different parsers from the library."""

import math
import re
import struct
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

from feedwarden.schemas import TRAIN_FIELDS, Table

# Protobuf field numbers that contain nested messages, rooted at the feed message.
_TRIP_UPDATE_SCHEMA = {1: {}, 2: {2: {}, 3: {}}, 3: {}}
_VEHICLE_POSITION_SCHEMA = {1: {}, 2: {}, 8: {}}
_ALERT_SCHEMA = {1: {}, 5: {4: {}}, 8: {1: {}}, 10: {1: {}}, 11: {1: {}}}
_FEED_SCHEMA = {
    1: {},
    2: {3: _TRIP_UPDATE_SCHEMA, 4: _VEHICLE_POSITION_SCHEMA, 5: _ALERT_SCHEMA},
}


def read_polls(data_dir: str, table: Table) -> list[dict]:
    """Return polls deduplicated by `poll_id`, adding `batch_time` and decoded `content` (None if the poll failed)."""
    decode = xml_records if table.columns["payload"] == "string" else feed_message
    polls = {
        poll["poll_id"]: poll
        for poll in pq.read_table(f"{data_dir}/{table.folder}").to_pylist()
    }
    for poll in polls.values():
        poll["batch_time"] = poll["polled_at"].replace(microsecond=0)
        poll["content"] = None if poll["payload"] is None else decode(poll["payload"])
    return list(polls.values())


def read_decodable_polls(data_dir: str, table: Table) -> list[dict]:
    return [poll for poll in read_polls(data_dir, table) if poll["content"] is not None]


def xml_records(payload: str) -> list[list[tuple[str, str | None]]] | None:
    def get_child_elements(node: minidom.Node) -> list[minidom.Element]:
        return [
            child for child in node.childNodes if isinstance(child, minidom.Element)
        ]

    def get_text(element: minidom.Element) -> str | None:
        return (
            "".join(
                child.data
                for child in element.childNodes
                if isinstance(child, minidom.Text)
            )
            or None
        )

    try:
        root = minidom.parseString(payload).documentElement
    except ExpatError:
        return None
    return [
        [
            (element.localName, get_text(element))
            for element in get_child_elements(record)
        ]
        for record in get_child_elements(root)
    ]


def extract_train_fields(records: list) -> list[dict]:
    """Return the known fields present in each record, keyed by column name."""
    tag_to_column = {column.replace("_", ""): column for column in TRAIN_FIELDS}
    return [
        {
            tag_to_column[tag.lower()]: text
            for tag, text in record
            if tag.lower() in tag_to_column
        }
        for record in records
    ]


def trains(records: list) -> list[dict]:
    return [
        {
            name: (
                _parse_coordinate(raw_fields.get(name))
                if "itude" in name
                else raw_fields.get(name)
            )
            for name in TRAIN_FIELDS
        }
        for raw_fields in extract_train_fields(records)
    ]


def feed_message(payload: bytes) -> dict | None:
    try:
        return _decode_message(payload, _FEED_SCHEMA)
    except (IndexError, KeyError):
        return None


def field(message: dict | None, *path: int, default: object = None) -> object:
    for field_number in path:
        message = (
            message[field_number][-1]
            if message is not None and message.get(field_number)
            else None
        )
    return default if message is None else message


def predictions(feed: dict) -> list[dict]:
    return [
        {
            **_extract_trip_fields(entity, trip_update, vehicle=3),
            "stop_sequence": field(stop_update, 1, default=0),
            "stop_id": _get_text_field(stop_update, 4),
            **{
                f"{event}_{name}": (
                    None
                    if field(stop_update, event_field) is None
                    else field(stop_update, event_field, value_field, default=0)
                )
                for event, event_field in (("arrival", 2), ("departure", 3))
                for name, value_field in (("delay_seconds", 1), ("time_utc", 2))
            },
        }
        for entity in feed[2]
        for trip_update in entity[3]
        for stop_update in trip_update[2]
    ]


def positions(feed: dict) -> list[dict]:
    decimal_fields = {
        "latitude": (1, 6),
        "longitude": (2, 6),
        "bearing": (3, 2),
        "speed": (5, 2),
    }
    return [
        {
            **_extract_trip_fields(entity, vehicle_position, vehicle=8),
            "vehicle_label": _get_text_field(vehicle_position, 8, 2),
            **{
                name: _get_decimal_field(
                    field(vehicle_position, 2), field_number, scale
                )
                for name, (field_number, scale) in decimal_fields.items()
            },
            "timestamp_utc": field(vehicle_position, 5, default=0),
            "current_stop_sequence": field(vehicle_position, 3, default=0),
            "stop_id": _get_text_field(vehicle_position, 7),
            "current_status": str(field(vehicle_position, 4, default=2)),
            "congestion_level": str(field(vehicle_position, 6, default=0)),
            "occupancy_status": str(field(vehicle_position, 9, default=0)),
        }
        for entity in feed[2]
        for vehicle_position in entity[4]
    ]


def alerts(feed: dict) -> list[dict]:
    return [
        {
            "alert_no": alert_no,
            "period_no": period_no,
            "target_no": target_no,
            "entity_id": _get_text_field(entity, 1, unset=None),
            "cause": _get_text_field(alert, 6, unset=None),
            "effect": _get_text_field(alert, 7, unset=None),
            "active_start_utc": field(period, 1),
            "active_end_utc": field(period, 2),
            "route_id": _get_text_field(target, 2, unset=None),
            "stop_id": _get_text_field(target, 5, unset=None),
            "trip_id": _get_text_field(target, 4, 1, unset=None),
            "header_text": _get_first_translation(field(alert, 10)),
            "description_text": _get_first_translation(field(alert, 11)),
            "url": _get_first_translation(field(alert, 8)),
        }
        for alert_no, (entity, alert) in enumerate(
            ((entity, alert) for entity in feed[2] for alert in entity[5]), 1
        )
        for period_no, period in list(enumerate(alert[1], 1)) or [(0, None)]
        for target_no, target in list(enumerate(alert[5], 1)) or [(0, None)]
    ]


def rail_checks(rows: list[dict]) -> list[tuple[str, int, str]]:
    """Return (name, count, status) per check. A column absent from all rows gets a missing-column failure instead."""
    if not rows:
        return [("total_rows", 0, "info"), ("empty_api_response", 1, "fail")]
    present_columns = {column for row in rows for column in row}
    train_codes = [row.get("train_code") for row in rows]
    invalid_status_count = sum(
        row.get("train_status") not in list("NRTnrt") for row in rows
    )
    checks_by_column = {
        "train_code": [
            _check_missing(rows, "train_code", "fail"),
            _check_result("duplicate_train_code", _count_duplicates(train_codes)),
        ],
        "train_latitude": [_check_missing(rows, "train_latitude")],
        "train_longitude": [_check_missing(rows, "train_longitude")],
        "train_status": [
            _check_result("unexpected_train_status", invalid_status_count)
        ],
        "train_date": [],
        "direction": [],
    }
    results = [("total_rows", len(rows), "info")]
    for column, checks in checks_by_column.items():
        results += (
            checks
            if column in present_columns
            else [(f"missing_column_{column}", 1, "fail")]
        )
    return results


def trip_checks(rows: list[dict]) -> list[tuple[str, int, str]]:
    if not rows:
        return [("total_rows", 0, "info"), ("empty_feed_response", 1, "fail")]
    stop_times = [
        (
            row["trip_id"],
            row["stop_id"],
            row["arrival_time_utc"],
            row["departure_time_utc"],
        )
        for row in rows
    ]
    return [
        ("total_rows", len(rows), "info"),
        *(
            _check_missing(rows, column)
            for column in ("trip_id", "route_id", "stop_id")
        ),
        _check_result("duplicate_trip_stop_time", _count_duplicates(stop_times)),
    ]


def _check_result(
    name: str, count: int, severity: str = "warning"
) -> tuple[str, int, str]:
    return name, count, severity if count else "pass"


def _check_missing(
    rows: list[dict], column: str, severity: str = "warning"
) -> tuple[str, int, str]:
    missing_count = sum(
        row.get(column) is None or not str(row[column]).strip() for row in rows
    )
    return _check_result(f"missing_{column}", missing_count, severity)


def _count_duplicates(keys: list) -> int:
    return sum(count for count in Counter(keys).values() if count > 1)


def _parse_coordinate(text: str | None) -> Decimal | None:
    if text is None or not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    ):
        return None
    return _round_decimal(Decimal(text.strip()), 6)


def _get_decimal_field(
    position: dict | None, field_number: int, scale: int
) -> Decimal | None:
    [value] = struct.unpack("<f", field(position, field_number, default=bytes(4)))
    return (
        _round_decimal(Decimal(value), scale)
        if position is not None and math.isfinite(value)
        else None
    )


def _round_decimal(value: Decimal, scale: int) -> Decimal | None:
    step = Decimal(10) ** -scale
    limit = 10 ** (10 - scale)
    return (
        value.quantize(step, ROUND_HALF_UP)
        if value.copy_abs() < limit - step / 2
        else None
    )


def _get_text_field(
    message: dict | None, *path: int, unset: str | None = ""
) -> str | None:
    value = field(message, *path)
    return (
        unset
        if value is None
        else value.decode() if isinstance(value, bytes) else str(value)
    )


def _get_first_translation(translated_string: dict | None) -> str | None:
    return (
        _get_text_field(translated_string[1][0], 1, unset=None)
        if translated_string and translated_string[1]
        else None
    )


def _extract_trip_fields(entity: dict, message: dict, vehicle: int) -> dict:
    return {
        "entity_id": _get_text_field(entity, 1),
        "trip_id": _get_text_field(message, 1, 1),
        "route_id": _get_text_field(message, 1, 5),
        "start_time": _get_text_field(message, 1, 2),
        "start_date": _get_text_field(message, 1, 3),
        "schedule_relationship": str(field(message, 1, 4, default=0)),
        "vehicle_id": _get_text_field(message, vehicle, 1),
    }


def _decode_message(data: bytes, schema: dict) -> dict:
    fields, offset = defaultdict(list), 0
    while offset < len(data):
        tag, offset = _decode_varint(data, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _decode_varint(data, offset)
            fields[field_number].append(value - 2**64 if value >= 2**63 else value)
            continue
        length, offset = (
            _decode_varint(data, offset)
            if wire_type == 2
            else ({1: 8, 5: 4}[wire_type], offset)
        )
        body = data[offset : offset + length]
        offset = offset + length
        if offset > len(data) or field_number == 0:
            raise IndexError("The field is cut short or has no number.")
        fields[field_number].append(
            _decode_message(body, schema[field_number])
            if field_number in schema
            else body
        )
    return fields


def _decode_varint(data: bytes, offset: int) -> tuple[int, int]:
    if data[offset] < 128:
        return data[offset], offset + 1
    high_bits, end = _decode_varint(data, offset + 1)
    return data[offset] - 128 + (high_bits << 7), end
