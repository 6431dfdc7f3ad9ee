"""Verify that the quarantine job streams rows into its two output tables, so no task buffers a whole input split."""

from feedwarden.quality import quarantine
from feedwarden.schemas import TRIPS
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal, get_physical_plan

STOP_FIELDS = {"trip_id": "T", "route_id": "R", "stop_id": "S"}


def test_aggregates_only_after_shuffle_and_writes_without_sort(
    spark, tmp_path, monkeypatch
):
    plans = {}
    original_export = quarantine.export_parquet
    original_materialise = quarantine.materialise

    def capture_aggregation_plan(df, purpose):
        plans["groups"] = get_physical_plan(df)
        return original_materialise(df, purpose)

    def capture_write_plan(df, path, partition):
        df.limit(0).write.partitionBy(partition).saveAsTable(
            "screened", path=str(tmp_path / "declared")
        )
        plans["write"] = spark.sql(
            "EXPLAIN INSERT INTO screened SELECT * FROM {rows}", rows=df
        ).first()[0]
        return original_export(df, path, partition)

    monkeypatch.setattr(quarantine, "materialise", capture_aggregation_plan)
    monkeypatch.setattr(quarantine, "export_parquet", capture_write_plan)
    original_conf = spark.conf.getAll
    result_df = quarantine.quarantine(
        make_dataframe(
            spark, TRIPS, [STOP_FIELDS, STOP_FIELDS, STOP_FIELDS | {"stop_id": " "}]
        ),
        str(tmp_path),
    )

    assert "Aggregate" not in plans["groups"].rpartition("Exchange")[2]
    assert "WriteFiles" in plans["write"] and "Sort" not in plans["write"]
    assert spark.conf.getAll == original_conf
    assert_rows_equal(
        result_df.select("trip_update_id", "destination", "reasons").collect(),
        [
            (1, "clean", None),
            (2, "quarantine", "duplicate_trip_stop_time"),
            (3, "quarantine", "missing_stop_id"),
        ],
    )
