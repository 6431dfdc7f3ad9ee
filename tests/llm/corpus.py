"""Helpers for building small, synthetic test corpora."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "edition",
    "count",
    "content",
    "node",
    "removed",
    "hits",
    "found",
    "size",
    "input",
    "slot",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], **extra_columns: pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame with `doc_id`, `text`, any extra columns and `CONFLICTING_COLUMNS`."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), **extra_columns})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in rows.select(*columns).collect()]


def components_from_pairs(
    ids: Sequence[int | None], pairs: Iterable[tuple[int, int]]
) -> list[tuple]:
    """Compute connected components from edges given as pairs of row indices.

    Return each row's ID, its degree, the smallest ID in its component, and whether the row has that smallest ID.
    """
    degrees = [0] * len(ids)
    components = {row_id: {row_id} for row_id in ids}
    for left, right in pairs:
        degrees[left] += 1
        degrees[right] += 1
        if components[ids[left]] is not components[ids[right]]:
            merged = components[ids[left]] | components[ids[right]]
            components.update(dict.fromkeys(merged, merged))
    return [
        (row_id, degree, min(components[row_id]), row_id == min(components[row_id]))
        for row_id, degree in zip(ids, degrees)
    ]
