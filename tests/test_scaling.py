"""Tests for the query plan properties that let jobs scale to very large tables."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedwarden import workspace
from feedwarden.functions.clock import timestamp_lit
from feedwarden.operators import groups, sequences
from feedwarden.plans import inspection, monitoring, punctuality, record_quality
from feedwarden.reports import views
from feedwarden.schemas import LEDGER
from feedwarden.sinks.database import Database
from feedwarden.sources.tables import read_tables
from tests.building import START_TIME
from tests.comparing import get_physical_plan

ROWS = 600_000


def largest_partition_fraction(df):
    return (
        df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count") / F.sum("count"))
        .first()[0]
    )


@pytest.fixture
def session(spark):
    """Return a Spark session configured to plan small tables as if they were large."""
    session = spark.newSession()
    settings = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.files.maxPartitionBytes": "32b",
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.maxMetadataStringLength": 1000,
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def skewed(session):
    """Return a DataFrame in which a third of the rows share one key and all rows share one timestamp."""
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    return session.range(ROWS, numPartitions=16).withColumns(
        {"key": key, "time": timestamp_lit(START_TIME)}
    )


def test_window_spreads_skewed_key_across_partitions(skewed):
    lagged_df = sequences.with_previous(skewed, ["key"], ["time", "id"], "id")
    assert (
        largest_partition_fraction(lagged_df.filter(F.col("previous.id") < F.col("id")))
        < 0.1
    )


def test_explicit_slices_reshuffle_only_boundary_rows(skewed):
    lagged_df = sequences.with_previous(
        skewed, ["key"], ["id"], "id", slices=F.floor(F.col("id") / 100_000)
    )
    assert lagged_df.filter("key = -1 AND id - previous.id = 3").count() == ROWS / 3 - 1
    assert re.search(
        r"Exchange hashpartitioning.*\n(.*Project.*\n)*.*Filter .*< 2\)",
        get_physical_plan(lagged_df),
    )


def test_volume_view_spreads_skewed_feed_across_partitions(skewed):
    feed_exprs = (
        "'rail' AS source_name",
        "string(key) AS endpoint_name",
        "'success' AS status",
    )
    ledger_df = skewed.selectExpr(
        *feed_exprs, "id AS batch_id", "time AS batch_time", "int(id) AS record_count"
    )
    volume_df = views.build_report("batch_volume_anomaly", {LEDGER: ledger_df})
    assert (
        largest_partition_fraction(volume_df.filter("record_count_difference > 0"))
        < 0.1
    )
    assert volume_df.filter("record_count_difference = 9").count() == ROWS / 3 - 5


def test_group_aggregate_join_spreads_skewed_key_across_partitions(skewed):
    joined_df = groups.with_group_aggregates(skewed, ["key"], F.max("id").alias("last"))
    assert (
        largest_partition_fraction(joined_df.filter(F.col("id") < F.col("last"))) < 0.1
    )


def test_reports_avoid_python_udfs_cross_joins_and_single_partition_windows(
    session, small_dir
):
    jobs = [
        monitoring.freshness_history,
        monitoring.quality_issue_streaks,
        record_quality.frozen_feed_batches,
        record_quality.trip_churn_between_polls,
        punctuality.alert_delay_impact,
        punctuality.vehicle_trip_match,
        punctuality.segment_delay_gain,
        punctuality.stop_headways,
    ]
    tables = read_tables(session, small_dir)
    reports = {view: views.build_report(view, tables) for view in views.VIEWS}
    reports |= {job.__name__: job(session, small_dir) for job in jobs}
    forbidden_pattern = (
        r"Python|Arrow|Cartesian|Broadcast|Sort .*\n.*Exchange SinglePartition"
    )
    assert [
        name
        for name, report in reports.items()
        if re.search(forbidden_pattern, get_physical_plan(report))
    ] == []


def test_file_scans_use_predicate_pushdown_and_column_pruning(session, small_dir):
    delay_plan = get_physical_plan(punctuality.delay_by_route(session, small_dir))
    assert (
        "ReadSchema: struct<route_id:string,arrival_delay_seconds:int,departure_delay_seconds:int>"
        in delay_plan
    )
    assert delay_plan.count("Exchange") == 1
    assert "EqualTo(source_name,rail)" in get_physical_plan(
        monitoring.batch_health_score(session, small_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        inspection.feed_header_summary,
        inspection.snapshot_preview,
        inspection.rail_schema_drift,
    ],
)
def test_poll_summaries_do_not_shuffle_payloads(session, sample_dir, job):
    decoder_subplans = re.findall(
        r"(?s)MapInArrow.*?FileScan", get_physical_plan(job(session, sample_dir))
    )
    assert decoder_subplans
    assert not any("Exchange" in subplan for subplan in decoder_subplans)


def test_intermediate_tables_are_materialised_in_checkpoint_dir(spark):
    [file] = workspace.materialise(spark.range(1, numPartitions=1), "test").inputFiles()
    assert file.startswith(f"file://{spark.conf.get('spark.checkpoint.dir')}/")


def test_cluster_requires_checkpoint_dir_and_database_url():
    settings = {"spark.master": "spark://cluster.invalid:7077"}
    cluster_session = SimpleNamespace(
        conf=settings, sparkContext=SimpleNamespace(getCheckpointDir=lambda: None)
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.new_temp_folder(cluster_session, "test")
    settings["spark.checkpoint.dir"] = "/shared"
    with pytest.raises(ValueError, match="database.url"):
        Database.from_settings(cluster_session)
