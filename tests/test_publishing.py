"""Test publishing to the catalog, the relational database and CSV files."""

import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedwarden import catalog
from feedwarden.plans import inspection, monitoring
from feedwarden.schemas import (
    CHECK_FIELDS,
    CHECKS,
    LEDGER,
    RAIL_POLLS,
    TRAINS,
    TRIP_POLLS,
    TRIPS,
)
from feedwarden.sinks.database import CONF_PREFIX, Database
from feedwarden.sinks.files import empty_dataframe
from feedwarden.sources.tables import read_table
from tests.building import append_rows, make_dataframe, minute, make_train_xml
from tests.comparing import assert_rows_equal, read_csv_rows, get_physical_plan


@pytest.fixture
def database(spark):
    return Database.from_settings(spark)


def test_listing_views_are_queryable_by_name_with_expected_columns(spark, small_dir):
    monitoring.ledger_listing_views(spark, small_dir)
    monitoring.check_listing_views(spark, small_dir)
    trend_df = spark.sql("SELECT * FROM dashboard_rail_batch_trend")
    assert trend_df.columns == [
        "batch_id",
        "batch_time",
        "record_count",
        "status",
        "endpoint_name",
    ]
    assert (
        "source_name" not in spark.sql("SELECT * FROM transit_quality_summary").columns
    )


def test_republish_completes_partial_load_and_preserves_values(
    spark, awkward_dir, database
):
    trains_df = read_table(spark, awkward_dir, TRAINS)
    for df in (trains_df.filter(F.col("snapshot_id") % 3 == 0), trains_df, trains_df):
        database.publish({TRAINS: df})
    assert_rows_equal(database.read(TRAINS).collect(), trains_df.collect())


def test_task_retry_after_commit_does_not_insert_duplicates(
    spark, database, monkeypatch
):
    database.publish({LEDGER: make_dataframe(spark, LEDGER, [{}])})
    # Hide the committed row from the first attempt to simulate a task that is retried after its commit.
    stale_reads = iter([empty_dataframe(spark, LEDGER.columns)])
    original_read_range = Database.read_range
    monkeypatch.setattr(
        Database,
        "read_range",
        lambda *args: next(stale_reads, None) or original_read_range(*args),
    )
    database.publish({LEDGER: make_dataframe(spark, LEDGER, [{}, {}])})
    assert sorted(row.batch_id for row in database.read(LEDGER).collect()) == [1, 2]


def test_incremental_publish_reads_only_key_range_of_new_loads(
    spark, database, monkeypatch
):
    rows = [{"created_at": minute(i // 10)} for i in range(50)]
    database.publish({LEDGER: make_dataframe(spark, LEDGER, rows[:40])})
    key_ranges = []
    original_read_range = Database.read_range
    monkeypatch.setattr(
        Database,
        "read_range",
        lambda *args: key_ranges.append(args[2:]) or original_read_range(*args),
    )
    for _ in range(2):
        database.publish({LEDGER: make_dataframe(spark, LEDGER, rows)})
    assert key_ranges == [(41, 50)] and database.read(LEDGER).count() == 50
    assert "*GreaterThanOrEqual(batch_id,41)" in get_physical_plan(
        database.read_range(LEDGER, 41, 50)
    )


def test_database_is_configured_from_spark_conf(spark):
    session = spark.newSession()
    # Dummy credentials for this test only.
    credentials = {"user": "reports", "password": "made-up"}
    for name, value in {
        "url": "jdbc:derby:memory:set;create=true",
        "connections": "2",
        **credentials,
    }.items():
        session.conf.set(CONF_PREFIX + name, value)
    database = Database.from_settings(session)
    database.publish({CHECKS: make_dataframe(session, CHECKS, [{}])})

    assert database.connections == 2
    assert "made-up" not in repr(database)
    assert database.receipt([CHECKS]).first()[:6] == (
        CHECKS.name,
        1,
        1,
        1,
        1,
        len(CHECK_FIELDS),
    )


@pytest.fixture
def many_fields(tmp_path):
    fields = {f"tag{i}": f' "{i}",\n' for i in range(1000)}
    append_rows(
        tmp_path,
        RAIL_POLLS,
        [{"payload": make_train_xml(fields | {"TrainCode": "A1", "empty": ""}, {})}],
    )
    return fields


def test_raw_export_preserves_any_number_of_tags(spark, tmp_path, many_fields):
    exported_df = inspection.rail_raw_export(
        spark, str(tmp_path), str(tmp_path / "output")
    )
    assert dict(exported_df.select("tag", "field_value").collect()) == many_fields | {
        "TrainCode": "A1"
    }
    written_fields = {
        row["tag"]: row["field_value"] for row in read_csv_rows(tmp_path / "output")
    }
    assert written_fields == many_fields | {"TrainCode": "A1", "empty": "", "": ""}


def test_validation_writes_files_with_all_extra_fields_and_no_tables(
    spark, tmp_path, many_fields
):
    inspection.rail_validation_run(spark, str(tmp_path), str(tmp_path / "output"))
    records = read_csv_rows(tmp_path / "output" / "validated_records.csv")
    batch_time = "2025-03-03 10:00:00.000000"
    assert [(record["train_code"], record["batch_time"]) for record in records] == [
        ("A1", batch_time),
        ("", batch_time),
    ]
    extra_field_rows = read_csv_rows(tmp_path / "output" / "extra_fields.csv")
    assert {
        row["tag"]: row["field_value"] for row in extra_field_rows
    } == many_fields | {"empty": ""}
    output_names = {path.name for path in (tmp_path / "output").iterdir()}
    assert output_names == {
        "archive",
        "validated_records.csv",
        "extra_fields.csv",
        "validation_checks.csv",
    }
