"""Register the six tables and 28 reporting views under the names that dashboards query in SQL.

They belong to a database in the Spark catalog, so they are visible to every session and, with a metastore, persist
after the application exits. Views resolve their tables at query time.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedwarden.ingest.store import Store
from feedwarden.reports.views import VIEWS, view_sql
from feedwarden.schemas import STORED_TABLES, Table
from feedwarden.session import run_concurrently
from feedwarden.sinks import files
from feedwarden.sinks.increments import load_digests, pending_loads, rows_to_copy


def register_store_tables(store: Store, database: str) -> None:
    """Register the store's tables in the database, backed by the files that the loaders write.

    A session caches a Parquet table's file listing until it is refreshed. The tables are therefore declared as views
    over the folders, which are listed on every query, so a completed load is immediately visible to all sessions.
    """
    spark = store.spark
    _create_database(spark, database, f"{store.root}/catalog")

    def register_table(table: Table) -> None:
        folder = f"{store.root}/{table.folder}"
        # Schema inference needs at least one file in the folder, so write an empty placeholder.
        if not files.exists(
            spark,
            (placeholder_path := f"{folder}/batch_date=1970-01-01/load=columns")
            + "/_SUCCESS",
        ):
            files.overwrite_folder(
                files.empty_dataframe(spark, table.columns), placeholder_path
            )
        columns = ", ".join(
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in table.columns.items()
        )
        _create_view(
            spark,
            _quote_identifier(database, table.name),
            f"SELECT {columns} FROM {_quote_identifier('parquet', folder)}",
        )

    run_concurrently(spark, [partial(register_table, table) for table in STORED_TABLES])


def load_tables(
    spark: SparkSession,
    database: str,
    output_dir: str,
    source_dfs: Mapping[Table, DataFrame],
) -> None:
    """Create the database and the six tables if missing, then insert the rows of `source_dfs` that have new keys."""
    _create_database(spark, database, f"{output_dir}/catalog")

    def load_table(table: Table) -> None:
        name = _quote_identifier(database, table.name)
        # An explicit location lets the table recover its data even without a persistent metastore.
        statement = f"CREATE TABLE IF NOT EXISTS {name} ({table.ddl}) USING parquet LOCATION :path"
        spark.sql(statement, {"path": f"{output_dir}/catalog/{table.folder}"})
        new_df = source_dfs[table]
        target_df = spark.table(name)
        if target_df.inputFiles():
            pending = pending_loads(table, new_df, load_digests(table, target_df))
            new_df = rows_to_copy(
                table,
                new_df,
                pending,
                lambda low, high: target_df.filter(
                    target_df[table.key].between(low, high)
                ),
            )
        new_df.select(*table.columns).write.insertInto(name)

    run_concurrently(spark, [partial(load_table, table) for table in STORED_TABLES])


def create_views(
    spark: SparkSession, database: str, as_of: datetime | None = None
) -> None:
    """Create or replace the views over the six tables of a database."""
    table_names = {
        table: _quote_identifier(database, table.name) for table in STORED_TABLES
    }
    view_queries = {
        _quote_identifier(database, view): view_sql(view, table_names, as_of)
        for view in VIEWS
    }
    run_concurrently(
        spark,
        [
            partial(_create_view, spark, name, query)
            for name, query in view_queries.items()
        ],
    )


def register_temp_views(dfs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Register each DataFrame as a session-scoped temporary view and return the input mapping."""
    for name, df in dfs.items():
        df.createOrReplaceTempView(name)
    return dfs


def read_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.table(_quote_identifier(database, name))


def describe_database(spark: SparkSession, database: str) -> DataFrame:
    """Return the row and column counts of each table and view."""
    object_types = {table.name: "table" for table in STORED_TABLES} | dict.fromkeys(
        VIEWS, "view"
    )
    column_lists = run_concurrently(
        spark,
        [
            partial(spark.catalog.listColumns, _quote_identifier(database, name))
            for name in object_types
        ],
    )
    count_queries = (
        f"SELECT '{name}', '{object_type}', count(*), {len(columns)} FROM {_quote_identifier(database, name)}"
        for (name, object_type), columns in zip(object_types.items(), column_lists)
    )
    return spark.sql(" UNION ALL ".join(count_queries)).toDF(
        "object_name", "object_type", "row_count", "column_count"
    )


def _create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION :path",
        {"path": location},
    )


def _create_view(spark: SparkSession, name: str, text: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {text}")


def _quote_identifier(*parts: str) -> str:
    return ".".join("`{}`".format(part.replace("`", "``")) for part in parts)
