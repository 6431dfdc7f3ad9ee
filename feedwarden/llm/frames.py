"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.arrays import bind_once
from feedwarden.llm.arrays import run_offsets
from feedwarden.operators.groups import null_safe_join

# Join key between results and documents. `edition` is a text hash that distinguishes different texts with the same id.
DOCUMENT_KEY = ["doc", "edition"]

_MAX_ID = (1 << 63) - 1


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns and nest each input row in a `row` struct to avoid column name collisions."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)).alias("doc"),
        F.hash("text").alias("edition"),
        F.struct("*").alias("row"),
    )


def unpack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Restore the rows nested by `pack_rows` and add `columns`, replacing any existing columns of the same name."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def join_without_broadcast(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `null_safe_join` against a lookup table that grows with the corpus but stays much smaller than `rows`.

    A shuffle hash join never broadcasts, so the plan is the same at any scale, and it avoids sorting `rows`.
    """
    return null_safe_join(rows, lookup_df.hint("shuffle_hash"), keys, how)


def integer_divide(dividend: Column | str, divisor: int) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def with_cumulative_offset(
    rows: DataFrame,
    key: str,
    bucket: Column,
    order_by: Sequence[Column | str],
    size: Column,
) -> DataFrame:
    """Add `offset`, the total `size` of the preceding rows with the same key, ordered by `bucket` and then `order_by`.

    Each window sorts either one bucket of a key or the key's bucket totals, never all of the key's rows.
    """
    rows = rows.withColumns({"_part": bucket, "_size": size})
    bucket_totals = rows.groupBy(key, "_part").agg(F.sum("_size").alias("_size"))
    bucket_offsets = bucket_totals.select(
        key, "_part", _sum_preceding_sizes([key], ["_part"]).alias("_start")
    )
    offset = F.col("_start") + _sum_preceding_sizes([key, "_part"], order_by)
    return (
        rows.join(bucket_offsets, [key, "_part"])
        .withColumn("offset", offset)
        .drop("_part", "_size", "_start")
    )


def merge_spans(
    spans: Column, should_merge: Callable[[Column, Column], Column] | None = None
) -> Column:
    """Sort an array of structs whose first fields are `start` and `stop`, and merge neighbours where `should_merge`.

    By default, spans are merged if they touch or overlap. Spans must not be nested.
    """
    should_merge = should_merge or (
        lambda previous, current: current.start <= previous.stop
    )

    def merge_sorted(sorted_spans: Column) -> Column:
        first_spans = F.filter(
            sorted_spans,
            lambda span, i: ~should_merge(F.get(sorted_spans, i - 1), span).eqNullSafe(
                True
            ),
        )
        last_spans = F.filter(
            sorted_spans,
            lambda span, i: ~should_merge(span, F.get(sorted_spans, i + 1)).eqNullSafe(
                True
            ),
        )
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: first.withField("stop", last.stop),
        )

    return bind_once(F.sort_array(spans), merge_sorted)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of complete groups and their offsets, avoiding the per-group overhead of `applyInArrow`.

    Keys must be numeric and non-null. The caller must ensure that group sizes are bounded.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
            if offsets[-1]:
                yield func(batch[: offsets[-1]], offsets)
            pending = [batch[offsets[-1] :]]
        for batch in pending:
            yield func(batch, np.array([0, len(batch)]))

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def _sum_preceding_sizes(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("_size").over(window) - F.col("_size")
