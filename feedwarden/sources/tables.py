"""Read the declared tables from a data folder, where each is a Parquet file or folder named `<name>.parquet`."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from feedwarden.functions.clock import timestamp_lit
from feedwarden.schemas import STORED_TABLES, Table
from feedwarden.sinks import files

MICRO_BATCH_BYTES_PER_CORE = 256 << 20


@dataclass(frozen=True)
class Days:
    """An inclusive range of poll dates."""

    first: date = date.min
    last: date = date.max


ALL_DAYS = Days()


def read_table(
    spark: SparkSession, data_dir: str, table: Table, days: Days = ALL_DAYS
) -> DataFrame:
    """Read a table, optionally filtered by `batch_time`. Date partitions outside `days` are pruned before file listing."""
    path = f"{data_dir}/{table.folder}"
    if days == ALL_DAYS:
        return (
            spark.read.schema(table.ddl)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )
    if partitions := files.list_partitions(spark, path, "batch_date"):
        selected_partitions = [
            day
            for day in partitions
            if days.first.isoformat() <= day <= days.last.isoformat()
        ]
        df = files.read_partitions(
            spark,
            path,
            {**table.columns, "batch_date": "date"},
            "batch_date",
            selected_partitions,
        )
        return filter_date_range(df, days).drop("batch_date")
    start = timestamp_lit(datetime.combine(days.first, time.min))
    end = timestamp_lit(datetime.combine(days.last, time.max))
    return read_table(spark, data_dir, table).filter(
        F.col("batch_time").between(start, end)
    )


def read_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[Table] = STORED_TABLES,
    days: Days = ALL_DAYS,
) -> dict[Table, DataFrame]:
    return {table: read_table(spark, data_dir, table, days) for table in tables}


def filter_date_range(df: DataFrame, days: Days) -> DataFrame:
    return df.filter(
        F.col("batch_date").between(days.first.isoformat(), days.last.isoformat())
    )


def stream_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    reader = file_stream_reader(spark, table.ddl).option("recursiveFileLookup", True)
    # The file source only accepts a single file when it is matched by a glob pattern, hence the braces.
    return reader.parquet(f"{data_dir}/{{{table.folder}}}")


def file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Return a stream reader that processes any backlog in micro-batches sized to the cluster."""
    max_bytes_per_trigger = (
        MICRO_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
