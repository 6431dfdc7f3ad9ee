"""The 28 reporting views. Each is defined once as a SQL template, because a catalog can only store views as SQL.

Templates reference stored tables through placeholders such as `$ingestion_batches` and take three parameters: `$now`,
`$min_rows`, and `$source` for single-source views. Jobs with the same names run the same SQL.
"""

import re
from collections.abc import Mapping
from datetime import datetime
from string import Template

from pyspark.sql import DataFrame

from feedwarden.functions.clock import clock_sql
from feedwarden.reports import (
    delays,
    freshness,
    health,
    ledger,
    monitoring,
    trains,
    trip_quality,
    volume,
)
from feedwarden.schemas import RAIL_SOURCE, STORED_TABLES, Table

VIEWS = {
    name: template
    for module in (
        ledger,
        freshness,
        volume,
        health,
        monitoring,
        trains,
        trip_quality,
        delays,
    )
    for name, template in module.VIEWS.items()
}


def get_source_tables(view_name: str) -> list[Table]:
    return [table for table in STORED_TABLES if f"${table.name}" in VIEWS[view_name]]


def view_sql(
    view_name: str,
    table_names: Mapping[Table, str],
    as_of: datetime | None = None,
    source_name: str = RAIL_SOURCE,
    min_rows: int = delays.MIN_DASHBOARD_ROWS,
) -> str:
    """Render a view's SQL against the given table names. Without `as_of`, freshness is measured at query time."""
    escaped_source = re.sub(r"\W", lambda match: f"\\U{ord(match[0]):08X}", source_name)
    params = {
        "now": clock_sql(as_of),
        "source": f"'{escaped_source}'",
        "min_rows": int(min_rows),
    }
    return Template(VIEWS[view_name]).substitute(
        {table.name: name for table, name in table_names.items()}, **params
    )


def build_report(
    view_name: str, tables: Mapping[Table, DataFrame], **params: object
) -> DataFrame:
    """Evaluate a view over the given DataFrames, forwarding `params` to `view_sql`."""
    source_dfs = {table.name: tables[table] for table in get_source_tables(view_name)}
    query = view_sql(
        view_name, {table: f"{{{table.name}}}" for table in tables}, **params
    )
    return next(iter(source_dfs.values())).sparkSession.sql(query, **source_dfs)
