"""Publish stored tables to a relational database over JDBC, for reporting tools that cannot read Parquet.

Configure the connection with `spark.feedwarden.database.url`, `.user`, `.password` and `.driver`. The
`.connections` setting limits how many tasks read or write a table concurrently.

Each table has a companion `<table>_loads` table that records fully published loads, so later runs can skip them.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from feedwarden.operators.groups import union_with_label
from feedwarden.schemas import LEDGER, Table
from feedwarden.session import run_concurrently, is_single_process
from feedwarden.sinks.files import empty_dataframe
from feedwarden.sinks.increments import DIGEST_COLUMNS, pending_loads, rows_to_copy
from feedwarden.workspace import new_temp_folder, working_tables

CONF_PREFIX = "spark.feedwarden.database."
DEFAULT_CONNECTIONS = 8
JDBC_BATCH_SIZE = 10_000
MAX_WRITE_ATTEMPTS = 3

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Return the configured database, or an empty embedded Derby database for trial runs if no URL is set."""
        setting_names = ("url", "user", "password", "driver", "connections")
        settings = {
            name: value
            for name in setting_names
            if (value := spark.conf.get(CONF_PREFIX + name, None))
        }
        url = settings.pop("url", None) or _temp_database_url(spark)
        connections = int(settings.pop("connections", DEFAULT_CONNECTIONS))
        return cls(spark, url, settings, connections)

    def publish(self, tables: Mapping[Table, DataFrame]) -> None:
        """Append rows whose keys are not in the database. Write the ledger first because other tables reference it."""
        if LEDGER in tables:
            self._append_missing(LEDGER, tables[LEDGER])
        write_actions = [
            partial(self._append_missing, table, df)
            for table, df in tables.items()
            if table is not LEDGER
        ]
        run_concurrently(self.spark, write_actions)

    def read(self, table: Table) -> DataFrame:
        """Read a published table."""
        quoted_key = self._quoted(table.key)
        bounds_query = f"(SELECT MIN({quoted_key}) AS low, MAX({quoted_key}) AS high FROM {table.name}) k"
        min_key, max_key = self._reader().load(dbtable=bounds_query).first()
        return (
            empty_dataframe(self.spark, table.columns)
            if min_key is None
            else self.read_range(table, min_key, max_key)
        )

    def read_range(self, table: Table, min_key: int, max_key: int) -> DataFrame:
        """Read an inclusive key range using a partitioned JDBC read."""
        options = {
            "partitionColumn": table.key,
            "lowerBound": min_key,
            "upperBound": max_key,
            "numPartitions": self.connections,
        }
        return (
            self._reader()
            .load(dbtable=table.name, **options)
            .filter(F.col(table.key).between(min_key, max_key))
        )

    def receipt(self, tables: Sequence[Table]) -> DataFrame:
        """Summarize the published rows per table and batch, for reconciliation against the source."""
        return union_with_label(
            "table_name",
            {
                table.name: _summarize_batches(self.read(table), table)
                for table in tables
            },
        )

    def _append_missing(self, table: Table, df: DataFrame) -> None:
        """Append rows whose keys are not yet in the table, retrying failed writes.

        Each task is one transaction, and the key has a unique index. If an executor is lost right after committing,
        the retried task violates that index and the write fails. The next attempt skips the committed rows.
        """
        df = df.select(*table.columns)
        self._create_if_missing(table, df)
        loads_table = f"{table.name}_loads"
        properties = dict(self.properties)
        empty_dataframe(self.spark, DIGEST_COLUMNS).write.jdbc(
            self.url, loads_table, "ignore", properties
        )
        with working_tables(self.spark, "publish") as materialize:
            pending_df = materialize(
                pending_loads(table, df, self._reader().load(dbtable=loads_table))
            )
            for attempt in range(1, MAX_WRITE_ATTEMPTS + 1):
                missing_df = rows_to_copy(
                    table, df, pending_df, partial(self.read_range, table)
                )
                partitioned_df = missing_df.repartitionByRange(
                    self.connections, table.key
                ).sortWithinPartitions(table.key)
                writer = partitioned_df.write.option("batchsize", JDBC_BATCH_SIZE)
                try:
                    writer.jdbc(self.url, table.name, "append", properties)
                    break
                except Py4JJavaError:
                    if attempt == MAX_WRITE_ATTEMPTS:
                        raise
                    _log.warning(
                        "Writing %s failed. Trying again with the rows that are still missing.",
                        table.name,
                    )
            pending_df.coalesce(1).write.jdbc(
                self.url, loads_table, "append", properties
            )

    def _reader(self) -> DataFrameReader:
        options = {
            "url": self.url,
            "preferTimestampNTZ": True,
            "fetchsize": JDBC_BATCH_SIZE,
            **self.properties,
        }
        return self.spark.read.format("jdbc").options(**options)

    def _create_if_missing(self, table: Table, df: DataFrame) -> None:
        df.limit(0).write.jdbc(self.url, table.name, "ignore", dict(self.properties))
        with self._connect() as connection:
            metadata = connection.getMetaData()
            table_name = (
                table.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.name
            )
            if not metadata.getIndexInfo(
                connection.getCatalog(), connection.getSchema(), table_name, True, True
            ).next():
                index_ddl = f"CREATE UNIQUE INDEX {table.name}_key ON {table.name} ({self._quoted(table.key)})"
                connection.createStatement().execute(index_ddl)

    def _quoted(self, column: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    @contextmanager
    def _connect(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection


def _summarize_batches(df: DataFrame, table: Table) -> DataFrame:
    """Return the row count, key range, null count and latest batch time for each batch."""
    nulls_per_row = sum(F.isnull(column).cast("int") for column in table.columns)
    return df.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        F.min(table.key).alias("min_key"),
        F.max(table.key).alias("max_key"),
        F.sum(nulls_per_row).alias("null_cells"),
        F.max("batch_time").alias("latest_batch_time"),
    )


def _temp_database_url(spark: SparkSession) -> str:
    temp_uri = urlparse(new_temp_folder(spark, "database"), scheme="file")
    if temp_uri.scheme != "file" or not is_single_process(spark):
        raise ValueError(
            f"Set {CONF_PREFIX}url to a database that all executors can reach."
        )
    return f"jdbc:derby:{temp_uri.path};create=true"
