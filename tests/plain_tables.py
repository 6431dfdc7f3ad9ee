"""Load stored tables as Python lists for brute-force reference implementations of jobs that SQL cannot express."""

from collections import defaultdict
from collections.abc import Iterable
from operator import attrgetter
from types import SimpleNamespace

import pyarrow.parquet as pq

from feedwarden.schemas import Table


def read_sorted_rows(data_dir: str, table: Table) -> list[SimpleNamespace]:
    """Return the table's rows sorted by `batch_time`, then by key."""
    rows = pq.read_table(f"{data_dir}/{table.folder}").to_pylist()
    return sorted(
        (SimpleNamespace(**row) for row in rows),
        key=attrgetter("batch_time", table.key),
    )


def group_rows(
    rows: Iterable[SimpleNamespace], *columns: str
) -> dict[tuple, list[SimpleNamespace]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(getattr(row, column) for column in columns)].append(row)
    return dict(groups)


def all_non_blank(*ids: str | None, blank: str | None = None) -> bool:
    """Return whether every ID is non-null and non-empty after stripping `blank` characters (whitespace by default)."""
    return all(value is not None and value.strip(blank) for value in ids)
