from datetime import datetime
from hashlib import sha256

import pyarrow as pa
import pytest

from feedwarden.plans import inspection
from feedwarden.sources import landing
from tests.building import make_train_xml, make_trip_feed
from tests.comparing import assert_rows_equal

TRAINS = make_train_xml({"TrainCode": "Ä1"}).encode()
TRIPS = make_trip_feed(("T", "AB"))
# The malformed response and the error message are synthetic test data.
LANDING_FILES = {
    "trains_20_n1_20250309_023000.xml": TRAINS,
    "trains_20_n1_20250309_023500.xml": b"<html>\xff",
    "current_trains_20250309_024000.err": b"HTTP 503",
    "other_20250309_024100.err": b"",
    "_n1_20250309_024200.xml": b"",
    "_n1_20250309_024300.pb": b"",
    "city trips_20250310_235959.pb": TRIPS,
    "trains_20251340_000000.xml": TRAINS,
    "trains_20250309_023000.xml.part": TRAINS,
    "trains_20250309_023000.XML": TRAINS,
    "_20250309_023000.xml": TRAINS,
    "notes.xml": TRAINS,
}


@pytest.fixture
def landing_dir(tmp_path):
    for file_name, content in LANDING_FILES.items():
        (tmp_path / file_name).write_bytes(content)
    return str(tmp_path)


def test_parses_feed_and_timestamp_from_file_name(spark, landing_dir):
    inventory = inspection.landing_inventory(spark, landing_dir).collect()
    assert_rows_equal(
        [row[1:4] for row in inventory],
        [
            ("rail", "trains_20_n1", datetime(2025, 3, 9, 2, 30)),
            ("rail", "trains_20_n1", datetime(2025, 3, 9, 2, 35)),
            ("rail", "_n1", datetime(2025, 3, 9, 2, 42)),
            ("transit", "_n1", datetime(2025, 3, 9, 2, 43)),
            ("transit", "city trips", datetime(2025, 3, 10, 23, 59, 59)),
        ],
    )
    for row in inventory:
        content = LANDING_FILES[row.file_name]
        assert (row.payload_bytes, row.payload_sha256) == (
            len(content),
            sha256(content).hexdigest(),
        )


def test_large_directory_listing_is_batched(tmp_path):
    file_names = {f"poll-{i}" for i in range(landing.NAMES_PER_BATCH + 1)}
    for file_name in file_names:
        (tmp_path / file_name).touch()
    batches = [
        batch["file_name"].to_pylist()
        for batch in landing._make_file_lister(tmp_path.as_uri())(iter([]))
    ]
    assert [len(batch) for batch in batches] == [landing.NAMES_PER_BATCH, 1]
    assert {file_name for batch in batches for file_name in batch} == file_names


def test_large_files_are_read_in_full_in_small_batches(spark, tmp_path):
    contents = {f"poll-{i}": bytes([i]) * 600_000 for i in range(41)}
    for file_name, content in contents.items():
        (tmp_path / file_name).write_bytes(content)
    batches = landing._make_content_reader(tmp_path.as_uri())(
        iter([pa.array(list(contents))])
    )
    assert [len(batch) for batch in batches] == [2] * 20 + [1]
    assert dict(landing.read_folder(spark, str(tmp_path)).collect()) == contents
