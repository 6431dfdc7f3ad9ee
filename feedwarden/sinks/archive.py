"""Archive of unmodified raw payloads, so polls can be replayed after a decoder fix."""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.sinks import files
from feedwarden.sinks.append_table import AppendTable
from feedwarden.sources.polls import POLL_KEY

_ARCHIVE_COLUMNS = {
    "poll_id": "bigint",
    "endpoint_name": "string",
    "polled_at": "timestamp_ntz",
    "batch_time": "timestamp_ntz",
    "payload": "binary",
    "batch_date": "date",
}


class PayloadArchive:
    """Raw payloads for one feed kind, stored as Parquet under `archive/feed_kind=<kind>/batch_date=<date>`."""

    def __init__(self, spark: SparkSession, output_dir: str, feed_kind: str) -> None:
        self.folder = f"archive/feed_kind={feed_kind}"
        self._table = AppendTable(
            spark,
            f"{output_dir}/{self.folder}",
            _ARCHIVE_COLUMNS,
            POLL_KEY,
            "batch_date",
        )
        self._feed_kind = feed_kind
        self._staging = f"{output_dir}/archive/_staging"

    def add(self, polls: DataFrame) -> None:
        """Archive new polls that have a payload, even a malformed one. `polls` must already be deduplicated."""
        payloads_df = polls.filter(F.col("payload").isNotNull()).withColumn(
            "payload", F.col("payload").cast("binary")
        )
        self._table.append_missing(payloads_df)

    @contextmanager
    def adding(self, polls: DataFrame, is_new: Column) -> Iterator[DataFrame]:
        """Stage polls as Parquet and yield them. If the block succeeds, move the `is_new` files into the archive."""
        staging_dir = f"{self._staging}/{uuid.uuid4().hex}"
        try:
            yield files.export_parquet(
                polls.withColumn("is_new", is_new), staging_dir, "is_new", "batch_date"
            )
            self._table.append_files(f"{staging_dir}/is_new=true")
        finally:
            files.remove_temp_folders(polls.sparkSession, staging_dir)

    def facts(self, batch_dates: Collection[str]) -> DataFrame:
        """Return the key and endpoint of each archived poll for the given dates, with `archived` set to true."""
        return self._table.read_partitions(batch_dates).select(
            *POLL_KEY, "endpoint_name", F.lit(True).alias("archived")
        )

    def read(self) -> DataFrame:
        """Read the archived polls, adding `feed_kind` and `raw_file_path` columns."""
        return self._table.read().withColumns(
            {"feed_kind": F.lit(self._feed_kind), "raw_file_path": self.day_folder()}
        )

    def day_folder(self) -> Column:
        """Return the relative path of a poll's archive partition, derived from its `batch_date`."""
        return F.concat(F.lit(f"{self.folder}/batch_date="), "batch_date")


def with_payload_digest(df: DataFrame) -> DataFrame:
    """Replace `payload` with its byte length and SHA-256 hash, for comparing copies of the payloads."""
    digest_columns = {
        "payload_bytes": F.octet_length("payload").cast("bigint"),
        "payload_sha256": F.sha2("payload", 256),
    }
    return df.withColumns(digest_columns).drop("payload")
