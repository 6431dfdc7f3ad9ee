"""The loaders' output directory. It uses the standard data folder layout, so every report and stream can read it.

    <table>.parquet/batch_date=<day>/load=<kind>-<n>/    the six tables
    csv/<table>/load=<kind>-<n>/                         human-readable copies of records and checks
    archive/feed_kind=<kind>/batch_date=<day>/           the raw payloads
    loads/<kind>/<n>                                     one commit marker per load
    retired/<attempt>/<table>.parquet/batch_date=<day>/  partitions replaced by a revision; never read

Parquet has no multi-table transactions, so each load (one run of a loader) is written to `staging`, committed by
creating its marker, and then moved into the tables, the ledger last. A run that stops before the commit stores nothing;
one that stops after it is completed by the next run. Files in the tables are immutable.

Feed kinds share no files and can be loaded concurrently, with one loader per kind. A revision is a load that also
overwrites whole date partitions. It needs exclusive access to the store, and streams that read the store's files must
then be restarted from scratch.
"""

import json
import threading
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.ingest.ids import NextIds
from feedwarden.ingest.kinds import FEED_KINDS
from feedwarden.operators.groups import union_by_name
from feedwarden.schemas import CHECKS, LEDGER, RECORD_TABLES, STORED_TABLES, Table
from feedwarden.session import run_concurrently
from feedwarden.sinks import files
from feedwarden.sinks.archive import PayloadArchive
from feedwarden.sinks.csv_files import write_csv

# The `feed_kind` of rows imported from a legacy system rather than loaded from polls.
HISTORY = "history"
REVISION = "revision"

# Loaders of different kinds may try to recover the same interrupted history import or revision.
_COMMIT_LOCK = threading.Lock()


@dataclass(frozen=True)
class Load:
    """One run of a loader. `free_ids` are the next ids not yet used by its feed kind or by the imported history."""

    feed_kind: str
    number: int
    free_ids: NextIds
    attempt: str

    @property
    def name(self) -> str:
        return f"{self.feed_kind}-{self.number}"

    def csv_folder(self, table: Table) -> str:
        return f"csv/{table.name}/load={self.name}"


@dataclass(frozen=True)
class Store:
    spark: SparkSession
    root: str

    def read(
        self, table: Table, batch_dates: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, or only the given date partitions, with the lineage columns that link each row to its poll."""
        path = f"{self.root}/{table.folder}"
        schema = _storage_schema(table)
        if batch_dates is None:
            return files.read_parquet_or_empty(self.spark, path, schema)
        return files.read_partitions(
            self.spark, path, schema, "batch_date", batch_dates
        )

    def archive(self, feed_kind: str) -> PayloadArchive:
        return PayloadArchive(self.spark, self.root, feed_kind)

    def begin(self, feed_kind: str) -> Load:
        """Start the next load of a feed kind, first recovering any interrupted loads that it depends on."""
        loader_kinds = (
            [kind.name for kind in FEED_KINDS] if feed_kind == REVISION else [feed_kind]
        )
        with _COMMIT_LOCK:
            last_loads = {
                kind: self._complete_last(kind)
                for kind in dict.fromkeys([HISTORY, REVISION, *loader_kinds])
            }
        if not last_loads[feed_kind]:
            self._create_tables()
        number = last_loads[feed_kind].number + 1 if last_loads[feed_kind] else 0
        previous = last_loads[feed_kind] or last_loads[HISTORY]
        return Load(
            feed_kind,
            number,
            previous.free_ids if previous else NextIds(),
            uuid.uuid4().hex,
        )

    def stage(self, load: Load, table: Table, df: DataFrame) -> None:
        if "batch_date" not in df.columns:
            df = df.withColumn("batch_date", F.to_date("batch_time"))
        columns = [column for column in _storage_schema(table) if column in df.columns]
        df.select(*columns).write.partitionBy("batch_date").parquet(
            self._staged(load, table.folder)
        )

    def stage_file(
        self, load: Load, table: Table, batch_date: str, df: DataFrame
    ) -> None:
        """Stage rows as a single file in a date partition, preserving their order. Safe to call concurrently."""
        temp_dir = self._staged(load, uuid.uuid4().hex)
        df.drop("batch_date").coalesce(1).write.parquet(temp_dir)
        file_names = {
            name: name for name in files.list_data_files(self.spark, temp_dir)
        }
        files.move(
            self.spark,
            temp_dir,
            self._staged(load, f"{table.folder}/batch_date={batch_date}"),
            file_names,
        )

    def stage_csv(self, load: Load, table: Table, df: DataFrame) -> None:
        write_csv(
            df.drop(table.key, "created_at"), self._staged(load, load.csv_folder(table))
        )

    def commit(
        self,
        load: Load,
        next_ids: NextIds,
        replaced: Mapping[Table, Collection[str]] | None = None,
    ) -> None:
        """Commit a staged load, overwriting the date partitions listed per table in `replaced`.

        Fails if another loader of the same feed kind has committed since this load began.
        """
        replaced_dates = {
            table.name: sorted(dates) for table, dates in (replaced or {}).items()
        }
        marker = {
            "attempt": load.attempt,
            "free_ids": next_ids._asdict(),
            "replaced": replaced_dates,
        }
        files.write_marker(
            self.spark, self._marker(load.feed_kind, load.number), json.dumps(marker)
        )
        with _COMMIT_LOCK:
            self._publish(load, replaced_dates)
        files.remove_temp_folders(self.spark, self._staged(load))

    def adopt_history(self, history: Mapping[Table, DataFrame]) -> None:
        """Bootstrap the store from existing tables, preserving their ids. Each table is imported only once."""
        load = self.begin(HISTORY)
        imported = {
            name
            for number in range(load.number)
            for name in self._read_marker(HISTORY, number)["replaced"]
        }
        history = {
            table: df for table, df in history.items() if table.name not in imported
        }
        if not history:
            return
        if any(
            self._count_loads(kind)
            for kind in (REVISION, *(kind.name for kind in FEED_KINDS))
        ):
            names = ", ".join(table.name for table in history)
            raise ValueError(
                f"The history of {names} can only be adopted before the first load, or ids could clash."
            )
        ids = union_by_name(
            df.select("batch_id", F.col(table.key).alias("row_id"))
            for table, df in history.items()
        )
        next_ids_df = ids.agg(
            *(
                F.greatest(F.max(name) + 1, F.lit(next_id))
                for name, next_id in zip(ids.columns, load.free_ids)
            )
        )
        writes = [partial(self.stage, load, table, df) for table, df in history.items()]
        next_ids, *_ = run_concurrently(self.spark, [next_ids_df.first, *writes])
        self.commit(load, NextIds(*next_ids), dict.fromkeys(history, ()))

    def has_loads(self) -> bool:
        return files.exists(self.spark, f"{self.root}/loads")

    def _has_ledger(self) -> bool:
        return files.count_entries(self.spark, f"{self.root}/{LEDGER.folder}") > 0

    def _create_tables(self) -> None:
        if self._has_ledger() and not self.has_loads():
            raise ValueError(
                f"{self.root} holds tables that no loader made. Import them into a new store first."
            )
        for table in STORED_TABLES:
            files.make_folder(self.spark, f"{self.root}/{table.folder}")

    def _complete_last(self, feed_kind: str) -> Load | None:
        """Finish publishing a feed kind's last committed load if needed, and return it with the next unused ids."""
        number = self._count_loads(feed_kind) - 1
        if number < 0:
            return None
        marker = self._read_marker(feed_kind, number)
        load = Load(feed_kind, number, NextIds(**marker["free_ids"]), marker["attempt"])
        if files.exists(self.spark, self._staged(load)):
            self._publish(load, marker["replaced"])
        return load

    def _publish(
        self, load: Load, replaced_dates: Mapping[str, Collection[str]]
    ) -> None:
        for table in (*RECORD_TABLES, CHECKS, LEDGER):
            if files.exists(
                self.spark, staged_csv := self._staged(load, load.csv_folder(table))
            ):
                files.move(
                    self.spark, staged_csv, f"{self.root}/{load.csv_folder(table)}"
                )
            for batch_date in replaced_dates.get(table.name, ()):
                partition = f"{table.folder}/batch_date={batch_date}"
                if not files.exists(
                    self.spark,
                    retired_path := f"{self.root}/retired/{load.attempt}/{partition}",
                ):
                    files.move(self.spark, f"{self.root}/{partition}", retired_path)
            for batch_date in files.list_partitions(
                self.spark, self._staged(load, table.folder), "batch_date"
            ):
                partition = f"{table.folder}/batch_date={batch_date}"
                files.move(
                    self.spark,
                    self._staged(load, partition),
                    f"{self.root}/{partition}/load={load.name}",
                )

    def _count_loads(self, feed_kind: str) -> int:
        return files.count_numbered_files(self.spark, f"{self.root}/loads/{feed_kind}")

    def _read_marker(self, feed_kind: str, number: int) -> dict:
        return {
            "replaced": {},
            **json.loads(
                files.read_marker(self.spark, self._marker(feed_kind, number))
            ),
        }

    def _marker(self, feed_kind: str, number: int) -> str:
        return f"{self.root}/loads/{feed_kind}/{number}"

    def _staged(self, load: Load, folder: str = "") -> str:
        return f"{self.root}/staging/{load.attempt}/{folder}"


def _storage_schema(table: Table) -> dict[str, str]:
    ledger_cols = {
        "feed_kind": "string",
        "failure_stage": "string",
        "file_name": "string",
        "content_digest": "bigint",
    }
    lineage_cols = {LEDGER: ledger_cols, CHECKS: {}}
    return {
        **table.columns,
        "poll_id": "bigint",
        **lineage_cols.get(table, {"record_no": "int"}),
        "batch_date": "date",
    }
