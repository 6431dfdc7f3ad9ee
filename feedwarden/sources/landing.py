"""Read a landing folder, where a collector writes one complete file per poll.

Files are named `<endpoint>_YYYYMMDD_HHMMSS` using the UTC poll time. The extension is `.xml` for trains, `.pb` for
trip updates, or `.err` for the error message of a failed fetch. Other files are ignored.

Spark's built-in file readers skip empty files and names starting with an underscore, but both are valid polls here.
Instead, one task lists the folder and parallel tasks read the files, on any file system that Arrow supports. Both steps
yield small batches. Arrow only loads the full listing at once for folders that are not mounted, as on an object store.
"""

import os
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.schemas import RAIL_SOURCE, TRANSIT_SOURCE
from feedwarden.sinks import files

# The `.err` extension does not identify the feed format, so the source is inferred from the endpoint prefix.
RAIL_ENDPOINTS = "current_trains"

_FILE_NAME_PATTERN = r"(?s)\A(.+)_([0-9]{8}_[0-9]{6})\.(xml|pb|err)\z"

NAMES_PER_BATCH = 10_000
CONTENT_BYTES_PER_BATCH = 1 << 20


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return each `file_name` and its `payload`. Only files whose names pass the query's filters and joins are opened."""
    folder_uri = files.to_qualified_uri(spark, folder)
    file_names_df = spark.range(1, numPartitions=1).mapInArrow(
        _make_file_lister(folder_uri), "file_name string"
    )
    content_udf = F.arrow_udf(_make_content_reader(folder_uri), "binary")
    return file_names_df.repartition(spark.sparkContext.defaultParallelism).withColumn(
        "payload", content_udf("file_name")
    )


def extract_snapshots(files_df: DataFrame) -> DataFrame:
    """Return one row per successful fetch: `file_name`, `source_name`, `endpoint_name`, `batch_time` and `payload`."""
    responses_df = _parse_poll_file_names(files_df).filter("NOT fetch_failed")
    return responses_df.select(
        "file_name", "source_name", "endpoint_name", "batch_time", "payload"
    )


def extract_polls(files_df: DataFrame, source_name: str) -> DataFrame:
    """Convert one source's files to poll deliveries for the loader, which records their `file_name` in the ledger."""
    fetch_failed = F.col("fetch_failed")
    source_files_df = _parse_poll_file_names(files_df).filter(
        F.col("source_name") == source_name
    )
    return source_files_df.select(
        # Polls are keyed by both id and time, so this hash only has to be unique within one second.
        F.xxhash64("file_name").alias("poll_id"),
        "file_name",
        "endpoint_name",
        F.col("batch_time").alias("polled_at"),
        F.when(~fetch_failed, F.col("payload")).alias("payload"),
        F.when(fetch_failed, F.make_valid_utf8(F.col("payload").cast("string"))).alias(
            "fetch_error"
        ),
    )


def _make_file_lister(
    folder_uri: str,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def iter_file_names() -> Iterator[str]:
        filesystem, path = fs.FileSystem.from_uri(folder_uri)
        if isinstance(filesystem, fs.LocalFileSystem):
            with os.scandir(path) as entries:
                yield from (entry.name for entry in entries if entry.is_file())
        else:
            yield from (
                entry.base_name
                for entry in filesystem.get_file_info(fs.FileSelector(path))
                if entry.is_file
            )

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_names = iter_file_names()
        while batch := list(islice(file_names, NAMES_PER_BATCH)):
            yield pa.record_batch({"file_name": pa.array(batch, pa.string())})

    return list_files


def _make_content_reader(
    folder_uri: str,
) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """Build a file reader that rebatches its output by byte size, since input batches do not account for file sizes."""

    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, path = fs.FileSystem.from_uri(folder_uri)
        for file_names in batches:
            contents, buffered_bytes = [], 0
            for files_read, file_name in enumerate(file_names.to_pylist(), 1):
                with filesystem.open_input_file(f"{path}/{file_name}") as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= CONTENT_BYTES_PER_BATCH or files_read == len(
                    file_names
                ):
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0

    return read_contents


def _parse_poll_file_names(files_df: DataFrame) -> DataFrame:
    endpoint, timestamp, extension = (
        F.regexp_extract("file_name", _FILE_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    iso_timestamp = F.regexp_replace(
        timestamp, r"(?!0000)(....)(..)(..)_(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    is_rail = (extension == "xml") | (
        (extension == "err") & endpoint.startswith(RAIL_ENDPOINTS)
    )
    parsed_columns = {
        "source_name": F.when(is_rail, RAIL_SOURCE).otherwise(TRANSIT_SOURCE),
        "endpoint_name": endpoint,
        "batch_time": iso_timestamp.try_cast("timestamp_ntz"),
        "fetch_failed": extension == "err",
    }
    return files_df.withColumns(parsed_columns).filter(F.col("batch_time").isNotNull())
