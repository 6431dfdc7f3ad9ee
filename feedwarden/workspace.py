"""Working folders on the cluster's shared storage, named by the `spark.checkpoint.dir` setting."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from feedwarden.session import is_single_machine
from feedwarden.sinks import files

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


def new_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder path that all executors can access."""
    return f"{_get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, or a new temporary folder for a trial run that does not specify one."""
    return output_dir or new_temp_folder(spark, "trial")


def materialise(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a temporary table and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream joins accurate size statistics.
    """
    return files.export_parquet(rows, new_temp_folder(rows.sparkSession, purpose))


def partition_per_core(rows: DataFrame) -> DataFrame:
    """Repartition to one partition per core, to avoid writing a small file for every shuffle partition."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


@contextmanager
def working_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialise` for intermediate results, and delete its temporary tables on exit."""
    folder = new_temp_folder(spark, purpose)
    try:
        yield lambda rows: files.export_parquet(rows, f"{folder}/{uuid.uuid4().hex}")
    finally:
        files.remove_temp_folders(spark, folder)


@contextmanager
def split_up(rows: DataFrame, partition: str) -> Iterator[DataFrame]:
    """Stage a DataFrame in a partitioned temporary table, deleted on exit, so each partition can be read separately."""
    folder = new_temp_folder(rows.sparkSession, partition)
    try:
        yield files.export_parquet(rows, folder, partition)
    finally:
        files.remove_temp_folders(rows.sparkSession, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_shared_folder(spark: SparkSession) -> str:
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if not is_single_machine(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share."
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="feedwarden-")
