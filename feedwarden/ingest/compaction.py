"""Compact the small files produced by frequent loads into a few files per table and date partition."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from feedwarden.ingest.store import REVISION, Load, Store
from feedwarden.operators.groups import union_by_name, union_with_label
from feedwarden.schemas import STORED_TABLES, Table
from feedwarden.session import run_concurrently
from feedwarden.sinks import files
from feedwarden.workspace import new_temp_folder

# A date partition needs compaction if its file count exceeds 1 + total bytes / MIN_FILE_BYTES.
MIN_FILE_BYTES = 32 << 20
TARGET_FILE_BYTES = 256 << 20

# Approximate limits on the rows and on-disk bytes sorted per task, since rows are much larger in memory than on disk.
SLICE_ROWS = 500_000
SLICE_BYTES = 32 << 20


def get_file_inventory(store: Store) -> DataFrame:
    """Return the number of non-empty `files` and their total `bytes` per `table_name` and `batch_date`."""
    return _get_partition_sizes(store).drop("rows")


def compact(store: Store) -> None:
    """Rewrite fragmented date partitions sorted by key, preserving all rows unchanged.

    Small files overstate the data size, so a large partition may need a second pass once its actual size is known.
    """
    while True:
        load = store.begin(REVISION)
        fragmented_days = (
            _get_partition_sizes(store)
            .filter(F.col("files") > 1 + F.col("bytes") / MIN_FILE_BYTES)
            .collect()
        )
        if not fragmented_days:
            return
        days_by_table = {
            table: days
            for table in STORED_TABLES
            if (
                days := [day for day in fragmented_days if day.table_name == table.name]
            )
        }
        run_concurrently(
            store.spark,
            [
                partial(_stage_partitions, store, load, table, days)
                for table, days in days_by_table.items()
            ],
        )
        store.commit(
            load,
            load.free_ids,
            {table: _partition_dates(days) for table, days in days_by_table.items()},
        )


def _get_partition_sizes(store: Store) -> DataFrame:
    file_columns = ("batch_date", "_metadata.file_path", "_metadata.file_size")
    metadata_df = union_with_label(
        "table_name",
        {
            table.name: store.read(table).select(*file_columns)
            for table in STORED_TABLES
        },
    )
    size_aggs = (
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.sum("count").alias("rows"),
    )
    return (
        metadata_df.groupBy(metadata_df.columns)
        .count()
        .groupBy("table_name", "batch_date")
        .agg(*size_aggs)
    )


def _partition_dates(days: Sequence[Row]) -> list[str]:
    return [str(day.batch_date) for day in days]


def _slice_count(day: Row) -> int:
    return 1 + max(day.rows // SLICE_ROWS, day.bytes // SLICE_BYTES)


def _stage_partitions(
    store: Store, load: Load, table: Table, days: Sequence[Row]
) -> None:
    if small_dates := _partition_dates([day for day in days if _slice_count(day) == 1]):
        partition_id = F.array_position(
            F.lit(small_dates).cast("array<date>"), F.col("batch_date")
        ).cast("int")
        repartitioned_df = store.read(table, small_dates).repartitionById(
            len(small_dates), partition_id
        )
        store.stage(
            load, table, repartitioned_df.sortWithinPartitions("batch_date", table.key)
        )
    if large_days := [day for day in days if _slice_count(day) > 1]:
        _stage_in_slices(store, load, table, large_days)


def _stage_in_slices(
    store: Store, load: Load, table: Table, days: Sequence[Row]
) -> None:
    """Range-partition by key and sort the slices in parallel, then concatenate consecutive slices into output files."""
    spark = store.spark
    df = store.read(table, _partition_dates(days))
    temp_folder = new_temp_folder(spark, "slices")
    schema = df.drop("batch_date").schema
    repartitioned_df = df.repartitionByRange(
        sum(map(_slice_count, days)), "batch_date", table.key
    )
    slices_df = repartitioned_df.withColumn(
        "slice", F.spark_partition_id()
    ).sortWithinPartitions("batch_date", "slice", table.key)

    def concat_slices(day: Row, slice_ids: Sequence[str]) -> None:
        paths = (
            f"{temp_folder}/batch_date={day.batch_date}/slice={slice_id}"
            for slice_id in slice_ids
        )
        combined_df = union_by_name(
            spark.read.schema(schema).parquet(path) for path in paths
        )
        store.stage_file(load, table, str(day.batch_date), combined_df)

    try:
        files.overwrite_folder(slices_df, temp_folder, "batch_date", "slice")
        write_tasks = []
        for day in days:
            slice_ids = sorted(
                files.list_partitions(
                    spark, f"{temp_folder}/batch_date={day.batch_date}", "slice"
                ),
                key=int,
            )
            slices_per_file = math.ceil(
                len(slice_ids) / (1 + day.bytes // TARGET_FILE_BYTES)
            )
            write_tasks += [
                partial(concat_slices, day, slice_ids[i : i + slices_per_file])
                for i in range(0, len(slice_ids), slices_per_file)
            ]
        run_concurrently(spark, write_tasks, spark.sparkContext.defaultParallelism)
    finally:
        files.remove_temp_folders(spark, temp_folder)
