"""Generate a small edge-case dataset with many ties, duplicates, nulls, blanks, extreme values and corrupt payloads.

All data is synthetic, including the deliberately corrupted payloads. Values are sampled from short lists so that keys
collide and every threshold is hit exactly.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from feedwarden import schemas
from feedwarden.functions.clock import EPOCH
from tests.building import append_rows, encode

BLANK_VALUES = [None, "", "  ", "\t", "\u00a0"]
EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    "#hash",
    "Ærø 🚆",
    '""',
]
EDGE_CASE_DELAYS = [None, 0, -61, 60, 120, 300, 301, 301, 7201, -(2**31), 2**31 - 1]
# Polling sessions that span midnight, a daylight-saving gap, and the reference times that the jobs assume.
SESSION_START_TIMES = [
    datetime(2025, 3, day, hour, 30)
    for day, hour in [(3, 23), (9, 1), (12, 23), (14, 16), (16, 23)]
]
COORDINATE_STRINGS = [
    *(
        "53.1",
        "-6.2500005",
        " 46.5 ",
        "+.5",
        "5.",
        "4.65E1",
        "1e-7",
        "5e-7",
        "9999.9999994",
        "9999.9999995",
        "0",
    ),
    *(
        "",
        " ",
        "n/a",
        "NaN",
        "inf",
        "46,5",
        "46.5d",
        "0x10",
        "465123",
        "\t46.5",
        "1e999999999",
        "1e-999999999",
        "٤٦",
    ),
]


def write(data_dir: Path, seed: int = 1) -> str:
    random = Random(seed)
    ledger = [
        _random_batch(random, batch_id)
        for batch_id in random.sample(range(-50, 2000), 300)
    ]
    unlogged_batches = [
        _random_batch(random, batch_id) for batch_id in range(3000, 3005)
    ]

    def generate_rows(endpoint_prefix: str, max_rows: int, make_row) -> list[dict]:
        rows, snapshot = [], []
        batches = [
            batch
            for batch in ledger + unlogged_batches
            if batch["endpoint_name"].startswith(endpoint_prefix)
        ]
        for batch in sorted(
            batches, key=lambda batch: (batch["endpoint_name"], batch["batch_time"])
        ):
            if random.random() > 0.3:
                snapshot = [
                    make_row(random, batch["batch_time"])
                    for _ in range(random.randint(0, max_rows))
                ]
            batch_metadata = {
                name: batch[name] for name in ("batch_id", "batch_time", "created_at")
            }
            rows += [
                row | batch_metadata
                for row in snapshot * random.choice([1, 1, 1, 1, 2])
            ]
        return random.sample(rows, len(rows))

    tables = {
        schemas.LEDGER: ledger,
        schemas.CHECKS: generate_rows("", 5, _random_check),
        schemas.TRAINS: generate_rows("current_trains", 8, _random_train),
        schemas.TRIPS: generate_rows("trip_updates", 50, _random_prediction),
        schemas.VEHICLES: generate_rows("", 3, _random_position),
        schemas.ALERTS: generate_rows("other", 1, _random_alert),
        schemas.RAIL_POLLS: _random_polls(random, _random_xml_payload),
        schemas.TRIP_POLLS: _random_polls(random, _random_feed_payload),
        schemas.VEHICLE_POLLS: _random_polls(random, _random_feed_payload),
        schemas.ALERT_POLLS: _random_polls(random, _random_feed_payload),
    }
    for table, rows in tables.items():
        append_rows(data_dir, table, rows)
    return str(data_dir)


def _random_time(random: Random) -> datetime:
    offset = timedelta(
        minutes=5 * random.randrange(24),
        seconds=random.choice([0, 0, 0, 0, 1, 150, 0.25]),
    )
    return random.choice(SESSION_START_TIMES) + offset


def _random_epoch_second(random: Random, base_time: datetime) -> int | None:
    seconds = int((base_time - EPOCH).total_seconds())
    plausible_values = [
        seconds + offset
        for offset in (0, 119, 120, 300, 600, 3600, 3601, -600, 86400, 86401)
    ]
    return random.choice([*plausible_values, None, 0, seconds * 1000])


def _id(random: Random, *common_ids: str) -> str | None:
    return random.choice(
        [
            *common_ids * 8,
            common_ids[0].lower(),
            f"{common_ids[0]} ",
            "É",
            "\U0001f686",
            "Ａ",
            *BLANK_VALUES,
        ]
    )


def _random_batch(random: Random, batch_id: int) -> dict:
    main_feeds = [("rail", "current_trains_a"), ("transit", "trip_updates_a")] * 2
    other_feeds = [
        ("rail", "current_trains_b"),
        ("transit", "trip_updates_b"),
        ("transit", "other"),
        ("Rail", "other"),
    ]
    source_name, endpoint_name = random.choice(
        [*main_feeds, *other_feeds, ("rail", "never_up")]
    )
    statuses = ["success"] * 6 * (endpoint_name != "never_up") + [
        "failed",
        "failed",
        "failed",
        "Success",
        None,
    ]
    batch_time = _random_time(random)
    return {
        "batch_id": batch_id,
        "source_name": source_name,
        "endpoint_name": endpoint_name,
        "batch_time": batch_time,
        "raw_file_path": random.choice([None, "None", "raw/file"]),
        "record_count": random.choice([None, 0, 4, 5, 5, 5, 6, 11, 12, 14, 2**31 - 1]),
        "status": random.choice(statuses),
        "error_message": random.choice(
            [
                *EDGE_CASE_STRINGS,
                " HTTP 503\nbody",
                "http 404 ",
                "\nÉ 1.25",
                "É 1.25",
                "é ٣",
            ]
        ),
        "created_at": batch_time + timedelta(seconds=random.choice([0, 0, 2.5, 86400])),
    }


def _random_check(random: Random, _: datetime) -> dict:
    return {
        "source_name": random.choice(["rail", "transit", None]),
        "check_name": random.choice(
            [
                "total_rows",
                "missing_trip_id",
                "missing_trip_id",
                "duplicate_code",
                "",
                None,
            ]
        ),
        "issue_count": random.choice([None, 0, 5, 2**31 - 1]),
        "status": random.choice(
            ["info", "pass", "warning", "warning", "fail", "failed", None]
        ),
        "details": random.choice(EDGE_CASE_STRINGS),
    }


def _random_train(random: Random, _: datetime) -> dict:
    return {
        "train_status": random.choice(["N", "R", "R", "r", "t", " T", "X", None]),
        "train_latitude": random.choice(
            [None, *map(Decimal, ["0", "53.1", "53.1", "53.100001", "90", "-90.5"])]
        ),
        "train_longitude": random.choice(
            [None, *map(Decimal, ["0", "-6.2", "-6.2", "-6.3", "-180", "9999.999999"])]
        ),
        "train_code": _id(random, "A1", "A2"),
        "train_date": random.choice(["03 Mar 2025", "03 Mar 2025", None]),
        "public_message": random.choice([*EDGE_CASE_STRINGS, "long " * 8000]),
        "direction": random.choice([*EDGE_CASE_STRINGS, "🚆" * 100, "x" * 101]),
    }


def _random_trip(random: Random) -> dict:
    return {
        "trip_id": _id(random, "T1", "T1", "T2", "T3"),
        "start_date": random.choice(
            ["20250303"] * 4 + ["20250312", "20259999", "a/b", "", None]
        ),
        "route_id": _id(random, "X1", "X1", "R2", "R3"),
        "vehicle_id": _id(random, "V1", "V2"),
    }


def _random_prediction(random: Random, batch_time: datetime) -> dict:
    return _random_trip(random) | {
        "entity_id": _id(random, "E1", "E2", "E3"),
        "stop_sequence": random.choice(
            [None, 0, 1, 2, 2, 3, 3, 4, 1023, 1024, 1025, 2**31 - 2, 2**31 - 1]
        ),
        "stop_id": random.choice(
            [_id(random, "HUB1", "S1", "S2"), f"S{random.randrange(400)}"]
        ),
        "arrival_delay_seconds": random.choice(EDGE_CASE_DELAYS),
        "arrival_time_utc": _random_epoch_second(random, batch_time),
        "departure_delay_seconds": random.choice(EDGE_CASE_DELAYS),
        "departure_time_utc": random.choice(
            [_random_epoch_second(random, batch_time), 2**63 - 1, -(2**63)]
        ),
    }


def _random_position(random: Random, batch_time: datetime) -> dict:
    measurements = {
        name: random.choice([None, 0, Decimal("7.25")])
        for name in ("latitude", "longitude", "speed")
    }
    return (
        _random_trip(random)
        | measurements
        | {"timestamp_utc": _random_epoch_second(random, batch_time)}
    )


def _random_alert(random: Random, batch_time: datetime) -> dict:
    return {
        "entity_id": random.choice([None, *"ABCDEFGHIJKLMN"]),
        "route_id": _id(random, "X1", "R2"),
        "active_start_utc": _random_epoch_second(random, batch_time) or None,
        "active_end_utc": random.choice(
            [None, int((_random_time(random) - EPOCH).total_seconds())]
        ),
    }


def _random_polls(random: Random, make_payload) -> list[dict]:
    polls = []
    for poll_id in [-(2**63), 0, 2**63 - 1, *range(1, 70)]:
        intact = make_payload(random)
        payload = random.choice(
            [
                *[intact] * 8,
                None,
                intact[:0],
                intact[: len(intact) // 2],
                intact + intact[:3],
            ]
        )
        polls.append(
            {
                "poll_id": poll_id,
                "endpoint_name": random.choice(["current_trains_a", "trip_updates_a"]),
                "polled_at": _random_time(random),
                "payload": payload,
                "fetch_error": random.choice([None, "Timed out\nafter 30 s"]),
            }
        )
    return polls + random.choices(polls, k=10) + polls[:1] * 30


def _random_xml_payload(random: Random) -> str:
    values_by_tag = {
        "TrainStatus": ["N", "r", "T", " T", "X", ""],
        "TrainLatitude": COORDINATE_STRINGS,
        "TrainLongitude": COORDINATE_STRINGS,
        "TrainCode": ["A1", "A1", "a1", "A2", "A3", "", " ", "&#160;", "<![CDATA[]]>"],
        "TrainDate": ["03 Mar 2025"],
        "PublicMessage": [
            "a &amp; b",
            '<![CDATA[<b>, "c"]]>',
            "x<!-- note -->y",
            "one\ntwo&#13;",
            "\\🚆",
            '"',
        ],
        "Direction": ["North", "#1"],
        "Platform.No": ["1"],
        "poll_id": ["text"],
    }
    prefix, namespace = random.choice(
        [("", ""), ("", ' xmlns="urn:trains"'), ("t:", ' xmlns:t="urn:trains"')]
    )
    apply_case = random.choice([str, str, str.lower, str.upper])
    included_tags = random.sample(list(values_by_tag), random.randint(5, 9))

    def make_element(tag: str, content: str) -> str:
        return f'<{prefix}{tag} note="ignored">{content}</{prefix}{tag}>'

    def make_record() -> str:
        tags = random.choice(
            [included_tags, included_tags, included_tags + included_tags[:2], []]
        )
        fields = "\n".join(
            make_element(apply_case(tag), random.choice(values_by_tag[tag]))
            for tag in tags
        )
        return make_element(random.choice(["Train", "Unit"]), fields)

    records = "".join(make_record() for _ in range(random.choice([0, 1, 4, 7])))
    return f'<?xml version="1.0" encoding="ISO-8859-1"?><{prefix}List{namespace}>{records}</{prefix}List>'


def _random_feed_payload(random: Random) -> bytes:
    def sample_fields(fields: dict) -> dict:
        return {
            number: value for number, value in fields.items() if random.random() < 0.75
        }

    def make_repeated(factory) -> list:
        return [factory() for _ in range(random.randint(0, 3))]

    def make_trip() -> dict:
        return sample_fields(
            {
                1: _id(random, "T1"),
                2: "25:10:00",
                3: "20250303",
                4: random.randint(0, 9),
                5: _id(random, "R1"),
            }
        )

    def make_stop_event() -> dict:
        return sample_fields(
            {
                1: random.choice(EDGE_CASE_DELAYS),
                2: random.choice([0, 1741000000, -1]),
                3: 30,
            }
        )

    def make_stop_update() -> dict:
        return sample_fields(
            {
                1: random.randint(0, 3),
                2: make_stop_event(),
                3: make_stop_event(),
                4: _id(random, "S1"),
            }
        )

    def make_translated_string() -> dict:
        return {
            1: make_repeated(
                lambda: sample_fields({1: random.choice(EDGE_CASE_STRINGS), 2: "en"})
            )
        }

    def make_entity() -> dict:
        floats = [
            53.3498,
            -6.2603,
            0.0078125,
            -0.125,
            9999.9999,
            1e8,
            float("nan"),
            float("inf"),
            1e-30,
            2.675,
        ]
        vehicle = sample_fields({1: "V1", 2: " Bus "})
        position = sample_fields(
            {number: random.choice(floats) for number in (1, 2, 3, 5)}
        )
        informed_entities = make_repeated(
            lambda: sample_fields({2: _id(random, "R1"), 4: make_trip(), 5: "S1"})
        )
        active_periods = make_repeated(lambda: sample_fields({1: 0, 2: 1741000000}))
        submessages = {
            3: sample_fields(
                {
                    1: make_trip(),
                    2: make_repeated(make_stop_update),
                    3: vehicle,
                    1000: "unknown",
                }
            ),
            4: sample_fields(
                {
                    1: make_trip(),
                    2: position,
                    3: 7,
                    4: 0,
                    5: 1741000000,
                    6: 1,
                    7: "S1",
                    8: vehicle,
                    9: 42,
                }
            ),
            5: sample_fields(
                {
                    1: active_periods,
                    5: informed_entities,
                    6: 3,
                    7: 99,
                    8: make_translated_string(),
                    10: make_translated_string(),
                    11: make_translated_string(),
                }
            ),
        }
        return sample_fields({1: _id(random, "E1"), **submessages})

    header = sample_fields({1: "2.0", 3: random.choice([0, 1741000000, 1751000000])})
    return encode(
        sample_fields(
            {1: header, 2: [make_entity() for _ in range(random.choice([0, 2, 7]))]}
        )
    )
