"""A partitioned Parquet table that merges each incremental load exactly once.

The data in `<path>/rows` is plain Parquet that any tool can read. A load rewrites only the affected partitions,
which are written once to `<path>/staged` and swapped in by renaming directories. If a run is interrupted during the
swap, the next run completes it instead of merging the load again.

A run deletes superseded partition versions only if it wrote them itself. Versions from earlier runs remain in
`<path>/retired` and are never read.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.operators.groups import union_by_name
from feedwarden.sinks import files

# Each task writes one file per partition. Above this partition count, rebalancing first is worth the shuffle.
SMALL_PARTITION_COUNT = 8

# A partition gets an extra shard per SHARD_ROWS changed rows and per SHARD_BYTES stored bytes. Small shards
# balance the load across tasks.
SHARD_ROWS = 16_384
SHARD_BYTES = 256 << 10
SHARDS_PER_TASK = 32


@dataclass(frozen=True)
class MergedTable:
    """A table with idempotent merges. Supports one writer at a time; the `partition` column must not be null.

    Each load is identified by a monotonically increasing `position`, such as a micro-batch ID.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    partition: str
    _written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        if partitions is None:
            return files.read_parquet_or_empty(
                self.spark, f"{self.path}/rows", self.columns
            )
        return files.read_partitions(
            self.spark, f"{self.path}/rows", self.columns, self.partition, partitions
        )

    def partitions(self) -> list[str]:
        return files.list_partitions(self.spark, f"{self.path}/rows", self.partition)

    def awaits(self, position: int) -> bool:
        """Return whether the load is still unmerged. First completes any interrupted swap, so `read` is consistent."""
        last_version = self._count_loads() - 1
        if last_version < 0:
            return True
        commit = json.loads(
            files.read_marker(self.spark, f"{self.path}/loads/{last_version}")
        )
        if last_version > 0 and not files.exists(
            self.spark, f"{self.path}/swapped/{last_version}"
        ):
            self._swap(last_version, commit["attempt"], commit["replaced"])
        return commit["position"] < position

    def upsert(
        self,
        position: int,
        changes_df: DataFrame,
        keys: Sequence[str],
        agg_exprs: Sequence[Column],
        partition_counts: Mapping[str, int] | None = None,
    ) -> None:
        """Insert new keys and update existing ones by aggregating each key's stored row and changes with `agg_exprs`.

        If there is one change per key, pass the row counts as `partition_counts` to avoid a scan and a shuffle.
        """

        def merge(existing_df: DataFrame) -> DataFrame:
            return (
                union_by_name([existing_df, changes_df])
                .groupBy(*keys, self.partition)
                .agg(*agg_exprs)
            )

        if not self.awaits(position):
            return
        if partition_counts is None:
            partitions = (
                files.collect_partition_values(changes_df, self.partition)
                if self._count_loads()
                else []
            )
            self.rewrite(position, partitions, merge)
        else:
            stored_bytes = self._stored_bytes(partition_counts)
            sharded_df = self._sharded(changes_df, keys, partition_counts, stored_bytes)
            self._replace(
                position,
                list(stored_bytes),
                sharded_df.groupBy(*keys, self.partition, "_shard").agg(*agg_exprs),
            )

    def rewrite(
        self,
        position: int,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite `partitions` by applying `transform`. Output rows must belong to these partitions or to new ones."""
        if not self.awaits(position):
            return
        replaced_partitions = list(self._stored_bytes(partitions))
        updated_df = transform(self.read(replaced_partitions))
        if not 0 < len(partitions) <= SMALL_PARTITION_COUNT:
            updated_df = updated_df.select(*self.columns).hint(
                "rebalance", self.partition
            )
        self._replace(position, replaced_partitions, updated_df)

    def _stored_bytes(self, partitions: Collection[str]) -> dict[str, int]:
        """Return the size in bytes of each given partition that an earlier load has written."""
        value_by_path = (
            {self._folder("rows", value): value for value in partitions}
            if self._count_loads()
            else {}
        )
        return {
            value_by_path[path]: size
            for path, size in files.get_folder_sizes(self.spark, value_by_path).items()
        }

    def _sharded(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        partition_counts: Mapping[str, int],
        stored_bytes: Mapping[str, int],
    ) -> DataFrame:
        """Union stored rows with changes, sharding large partitions across cores and keeping small ones in one file."""
        shard_counts = {
            value: 1
            + row_count // SHARD_ROWS
            + stored_bytes.get(value, 0) // SHARD_BYTES
            for value, row_count in partition_counts.items()
        }
        large_partitions = {
            value: count for value, count in shard_counts.items() if count > 1
        }
        # Scan large partitions separately. Mixed with hundreds of tiny files, they would all be packed into one task.
        scans = self.read(stored_bytes.keys() & large_partitions), self.read(
            stored_bytes.keys() - large_partitions
        )
        num_shards = F.from_json(
            F.lit(json.dumps(large_partitions)), "map<string,int>"
        )[F.col(self.partition).cast("string")]
        shard_id = F.pmod(F.xxhash64(*keys), F.coalesce(num_shards, F.lit(1)))
        num_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            sum(large_partitions.values()) // SHARDS_PER_TASK,
        )
        return (
            union_by_name([*scans, changes_df])
            .withColumn("_shard", shard_id)
            .repartition(num_tasks, self.partition, "_shard")
        )

    def _replace(
        self, position: int, replaced_partitions: Sequence[str], df: DataFrame
    ) -> None:
        version = self._count_loads()
        attempt_id = uuid.uuid4().hex
        # The initial load is often by far the largest and has no existing data to protect, so it skips staging.
        output_dir = (
            f"{self.path}/staged/{attempt_id}" if version else f"{self.path}/rows"
        )
        files.overwrite_folder(df.select(*self.columns), output_dir, self.partition)
        written_partitions = files.list_partitions(
            self.spark, output_dir, self.partition
        )
        commit = {
            "position": position,
            "attempt": attempt_id,
            "replaced": replaced_partitions,
        }
        files.write_marker(
            self.spark, f"{self.path}/loads/{version}", json.dumps(commit)
        )
        if version:
            self._swap(version, attempt_id, replaced_partitions)
            cleanup_paths = (
                self._retired(attempt_id, value)
                for value in self._written.intersection(replaced_partitions)
            )
            files.remove_temp_folders(self.spark, output_dir, *cleanup_paths)
        self._written.update(written_partitions)

    def _count_loads(self) -> int:
        return files.count_numbered_files(self.spark, f"{self.path}/loads")

    def _swap(
        self, version: int, attempt_id: str, replaced_partitions: Sequence[str]
    ) -> None:
        data_dir = f"{self.path}/rows"
        staging_dir = f"{self.path}/staged/{attempt_id}"
        retired_paths = set(
            files.filter_existing_paths(
                self.spark,
                (self._retired(attempt_id, value) for value in replaced_partitions),
            )
        )
        pending_partitions = [
            value
            for value in replaced_partitions
            if self._retired(attempt_id, value) not in retired_paths
        ]
        renames = {
            f"{self.partition}={value}": f"{attempt_id}-{value}"
            for value in pending_partitions
        }
        files.move(self.spark, data_dir, f"{self.path}/retired", renames)
        staged_names = [
            f"{self.partition}={value}"
            for value in files.list_partitions(self.spark, staging_dir, self.partition)
        ]
        files.move(
            self.spark, staging_dir, data_dir, {name: name for name in staged_names}
        )
        files.write_marker(self.spark, f"{self.path}/swapped/{version}")

    def _folder(self, parent: str, value: str) -> str:
        return f"{self.path}/{parent}/{self.partition}={value}"

    def _retired(self, attempt_id: str, value: str) -> str:
        return f"{self.path}/retired/{attempt_id}-{value}"
