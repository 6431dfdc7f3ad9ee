"""An append-only, partitioned Parquet table with unique keys."""

import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.operators.groups import null_safe_join
from feedwarden.sinks import files


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. Rows with equal `keys` must have the same non-null value in the `partition` column."""

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    keys: Sequence[str]
    partition: str

    def read(self) -> DataFrame:
        return files.read_parquet_or_empty(self.spark, self.path, self.columns)

    def is_new(self) -> bool:
        return not files.exists(self.spark, self.path)

    def read_partitions(self, values: Collection[str]) -> DataFrame:
        return files.read_partitions(
            self.spark, self.path, self.columns, self.partition, values
        )

    def append_missing(self, df: DataFrame) -> None:
        """Append rows whose keys are not yet in their target partitions. `df` must already be deduplicated by key."""
        if not self.is_new():
            existing_df = self.read_partitions(
                files.collect_partition_values(df, self.partition)
            )
            df = null_safe_join(
                df, existing_df.select(*self.keys), self.keys, "left_anti"
            )
        self.append(df.select(*self.columns).hint("rebalance", self.partition))

    def append(self, df: DataFrame) -> None:
        # Append mode would also commit task files left in `_temporary` by a killed job. Writing to a new
        # subpartition each time uses a separate staging directory and overwrites nothing.
        files.overwrite_partitions(
            df.withColumn("part", F.lit(_new_part_id())),
            self.path,
            self.partition,
            "part",
        )

    def append_files(self, source_dir: str) -> None:
        """Move files from `source_dir` into the table. They must use the same partitioning and have only new keys."""
        for value in files.list_partitions(self.spark, source_dir, self.partition):
            partition_dir = f"{self.partition}={value}"
            files.move(
                self.spark,
                f"{source_dir}/{partition_dir}",
                f"{self.path}/{partition_dir}/part={_new_part_id()}",
            )


def _new_part_id() -> str:
    return f"p{uuid.uuid4().hex}"
