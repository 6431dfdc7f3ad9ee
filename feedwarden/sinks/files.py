"""Helpers for Parquet directories and marker files on any Hadoop-compatible file system."""

from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.schemas import to_ddl


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def filter_existing_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Return the paths that exist. All paths must be on the same file system."""
    return [
        path
        for path, fs, hadoop_path in _resolve_paths(spark, paths)
        if fs.exists(hadoop_path)
    ]


def get_folder_sizes(spark: SparkSession, folders: Iterable[str]) -> dict[str, int]:
    """Return the size in bytes of each directory, skipping missing ones. All must be on the same file system."""
    return {
        folder: fs.getContentSummary(hadoop_path).getLength()
        for folder, fs, hadoop_path in _resolve_paths(spark, folders)
        if fs.exists(hadoop_path)
    }


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def count_entries(spark: SparkSession, folder: str) -> int:
    return len(_entries(spark, folder))


def count_numbered_files(spark: SparkSession, folder: str) -> int:
    """Count consecutive files named 0, 1, 2, etc. Uses binary search because listing a large directory is slow."""
    upper_bound = 1
    while exists(spark, f"{folder}/{upper_bound - 1}"):
        upper_bound *= 2
    return bisect_left(
        range(upper_bound - 1),
        True,
        upper_bound // 2,
        key=lambda i: not exists(spark, f"{folder}/{i}"),
    )


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, for readers other than Spark."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def move(
    spark: SparkSession,
    source: str,
    destination: str,
    names: Mapping[str, str] | None = None,
) -> None:
    """Move a file or directory to a path that does not exist yet.

    If `names` is given, both paths are directories and `names` maps each entry to move to its new name.
    """
    if names is None:
        paths = {source: destination}
    else:
        paths = {
            f"{source}/{old_name}": f"{destination}/{new_name}"
            for old_name, new_name in names.items()
        }
    moves = zip(_resolve_paths(spark, paths), _resolve_paths(spark, paths.values()))
    for i, ((src, _, src_hadoop_path), (dst, fs, dst_hadoop_path)) in enumerate(moves):
        if i == 0:
            fs.mkdirs(dst_hadoop_path.getParent())
        if fs.exists(dst_hadoop_path) or not fs.rename(
            src_hadoop_path, dst_hadoop_path
        ):
            raise OSError(f"Could not move {src} to {dst}.")


def remove_temp_folders(spark: SparkSession, *folders: str) -> None:
    """Recursively delete temporary directories. Only pass randomly named ones the caller created in this run."""
    for _, fs, hadoop_path in _resolve_paths(spark, folders):
        fs.delete(hadoop_path, True)


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a marker file by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}.draft"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def empty_dataframe(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return a DataFrame that Catalyst recognizes as empty, so joins against it are optimized away."""
    null_exprs = (
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in columns.items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def read_parquet_or_empty(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        return empty_dataframe(spark, columns)
    return spark.read.schema(to_ddl(columns)).parquet(path).select(*columns)


def list_partitions(spark: SparkSession, path: str, partition: str) -> list[str]:
    """List the values of a Parquet directory's top-level partition column."""
    names = (entry.getPath().getName() for entry in _entries(spark, path))
    return [
        name.removeprefix(f"{partition}=")
        for name in names
        if name.startswith(f"{partition}=")
    ]


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    names = (entry.getPath().getName() for entry in _entries(spark, folder))
    return [name for name in names if not name.startswith(("_", "."))]


def collect_partition_values(rows: DataFrame, partition: str) -> list[str]:
    """Collect the distinct partition values. Partitions are dates or fixed buckets, so the result stays small."""
    return [
        row[0]
        for row in rows.select(partition)
        .distinct()
        .select(F.col(partition).cast("string"))
        .collect()
    ]


def read_partitions(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    partition: str,
    values: Collection[str],
) -> DataFrame:
    """Read the given partitions directly by path, avoiding the cost of listing the rest of the table."""
    partition_paths = filter_existing_paths(
        spark, (f"{path}/{partition}={value}" for value in values)
    )
    if not partition_paths:
        return empty_dataframe(spark, columns)
    return (
        spark.read.schema(to_ddl(columns))
        .option("basePath", path)
        .parquet(*partition_paths)
        .select(*columns)
    )


def overwrite_folder(rows: DataFrame, path: str, *partitions: str) -> None:
    """Overwrite an entire Parquet directory, regardless of the session's partition overwrite mode."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partitions
    ).parquet(path)


def overwrite_partitions(rows: DataFrame, path: str, *partitions: str) -> None:
    """Overwrite only the partitions present in `rows`, using dynamic partition overwrite."""
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*partitions).parquet(path)


def export_parquet(rows: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads the written files."""
    overwrite_folder(rows, path, *partitions)
    return read_parquet_or_empty(rows.sparkSession, path, dict(rows.dtypes))


def _entries(spark: SparkSession, folder: str) -> Sequence[JavaObject]:
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    [(_, fs, hadoop_path)] = _resolve_paths(spark, [path])
    return fs, hadoop_path


def _resolve_paths(
    spark: SparkSession, paths: Iterable[str]
) -> Iterator[tuple[str, JavaObject, JavaObject]]:
    """Yield `(path, FileSystem, Hadoop Path)` for each path.

    All paths must share one file system. It is resolved once because the lookup costs more than most file operations.
    """
    # Looking up the fully qualified class name avoids a classpath search for each package level.
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    fs = None
    for path in paths:
        hadoop_path = path_class(path)
        if fs is None:
            fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        yield path, fs, hadoop_path
