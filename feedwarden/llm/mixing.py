"""Mix sources to target weights, ordered so that every prefix of the output approximates those weights.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed word count. Slot `i`
of the mix takes the `i`-th point of the van der Corput sequence and is assigned to the source whose cumulative weight
interval contains that point. A source's `k`-th slot is filled with its `k`-th block.

The first `2^m` points are exactly the multiples of `2^-m`. Expressing weights in blocks and discarding points beyond
the last source therefore gives every source exactly the number of slots it needs.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.llm.frames import (
    DOCUMENT_KEY,
    integer_divide,
    join_without_broadcast,
    pack_rows,
    unpack_rows,
    with_cumulative_offset,
)
from feedwarden.llm.words import WORD_PATTERN, extract_excerpts
from feedwarden.operators.groups import null_safe_join
from feedwarden.workspace import materialise


@dataclass(frozen=True)
class MixPlan:
    """The plan for a data mix. Holds metadata only, no document text.

    `documents` has each document's `size` in words, and `sources` has each source's `source_size` and `target`.
    `pieces` maps a document's word range `[start, stop)` in a given `epoch` to a `position` in the block of a `slot`.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with its source's statistics and the number of words `taken`, including repeats."""
        words_taken = self.pieces.groupBy(*DOCUMENT_KEY, "source_no").agg(
            F.sum(F.col("stop") - F.col("start")).alias("taken")
        )
        joined = null_safe_join(self.documents, self.sources, ["source"]).join(
            words_taken, [*DOCUMENT_KEY, "source_no"], "left"
        )
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        ).fillna(0, "taken")

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return the mix in order, with one document row per planned piece and that piece as its `text`.

        Adds `slot`, `position`, `epoch`, `first_word` and `n_words`, overwriting columns of the same name.
        """
        piece = F.struct("start", "stop", "slot", "position", "epoch")
        pieces_by_doc = self.pieces.groupBy(*DOCUMENT_KEY, "source").agg(
            F.collect_list(piece).alias("piece")
        )
        df = pack_rows(docs).withColumn("source", F.col("row.source"))
        df = join_without_broadcast(df, pieces_by_doc, [*DOCUMENT_KEY, "source"])
        df = df.withColumn("text", extract_excerpts("row.text", "piece"))
        df = df.select("row", F.inline(F.arrays_zip("piece", "text")))
        position_columns = {
            name: F.col("piece")[name] for name in ("slot", "position", "epoch")
        }
        start = F.col("piece.start")
        stop = F.col("piece.stop")
        mixed = unpack_rows(
            df,
            text=F.col("text"),
            **position_columns,
            first_word=start,
            n_words=stop - start
        )
        sort_keys = ["slot", "position"]
        return (
            mixed.repartitionByRange("slot")
            .dropDuplicates(sort_keys)
            .sortWithinPartitions(sort_keys)
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `fraction` times the total word count, given a table with one `weight` per `source`.

    The word budget is allocated by weight, with each target capped at `max_epochs` times the source's size. Any excess
    is redistributed to the other sources, also by weight. Targets are rounded to the nearest word, so a source's last
    block may be partial. Words are delimited by ASCII whitespace. The plan is deterministic for a given input and seed.

    Null is a valid source. Sources without a positive weight contribute nothing, nor do null or empty texts. A long
    text spans multiple blocks. Rows are deduplicated on `doc_id`, `source` and `text`; ids may be null, and other
    columns are ignored. Empty input produces an empty plan.
    """
    word_count = F.coalesce(
        F.regexp_count("row.text", F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("bigint")
    documents = pack_rows(docs.select("doc_id", "source", "text"))
    documents = documents.select(
        *DOCUMENT_KEY, "row.doc_id", "row.source", word_count.alias("size")
    ).distinct()
    documents = materialise(documents, "sizes")
    sources = materialise(
        _compute_source_targets(documents, weights, fraction, max_epochs, block_words),
        "targets",
    )

    blocks = _split_into_blocks(
        null_safe_join(documents, sources, ["source"]), block_words, seed
    )
    pieces = blocks.join(_schedule_blocks(sources), ["source_no", "block"])
    columns = ["source_no", "source", "slot", "position", "epoch", "start", "stop"]
    return MixPlan(documents, sources, pieces.select(*DOCUMENT_KEY, *columns))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources, sorted by code point with nulls last."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.get(F.lit(list(cycle)), rank % len(cycle)))
    )


def _compute_source_targets(
    documents: DataFrame,
    weights: DataFrame,
    fraction: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Return each source's `target`, that target in whole `words` and `blocks`, and its offset `blocks_before`."""
    sources = documents.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = null_safe_join(
        sources, weights.select("source", "weight"), ["source"], "left"
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_epochs

    # Water-filling: sources reach their caps in this order. Each row computes the level assuming that all preceding
    # sources are capped, and the maximum of those levels is the correct one.
    cap_order = Window.orderBy(F.asc_nulls_last(F.try_divide(cap, weight)), "source")
    preceding_rows = cap_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = cap_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))

    remaining_words = fraction * F.sum("source_size").over(all_rows) - sum_preceding(
        cap
    )
    level = F.try_divide(
        remaining_words, F.sum(weight).over(all_rows) - sum_preceding(weight)
    )
    return (
        sources.withColumns(
            {
                "level": F.when(weight > 0, level),
                "source_no": F.row_number().over(cap_order),
            }
        )
        .withColumn(
            "target",
            F.when(
                weight > 0, F.least(cap, weight * F.max("level").over(all_rows))
            ).otherwise(0.0),
        )
        .withColumn("words", F.round("target").cast("bigint"))
        .withColumn(
            "blocks", integer_divide(F.col("words") + block_words - 1, block_words)
        )
        .withColumn("blocks_before", sum_preceding(F.col("blocks")))
        .drop("level")
    )


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Return each used `slot` with its assigned source and the `block` of that source that fills it."""
    n_bits = max(sources.agg(F.sum("blocks")).first()[0] or 0, 1).bit_length()
    # Bucket both the point-to-source range join and the slot ranking, using about sqrt(n) buckets of size sqrt(n).
    bucket_size = math.isqrt(1 << n_bits)
    point = F.conv(F.reverse(F.lpad(F.bin("slot"), n_bits, "0")), 2, 10).cast("bigint")
    slots = (
        sources.sparkSession.range(1 << n_bits).toDF("slot").withColumn("point", point)
    )

    first_point = F.col("blocks_before")
    last_point = F.col("blocks_before") + F.col("blocks") - 1
    buckets = F.explode(
        F.sequence(
            integer_divide(first_point, bucket_size),
            integer_divide(last_point, bucket_size),
        )
    )
    source_buckets = sources.filter("blocks > 0").withColumn("cell", buckets)
    assigned = slots.withColumn("cell", integer_divide("point", bucket_size)).join(
        source_buckets, "cell"
    )
    assigned = assigned.filter(F.col("point").between(first_point, last_point)).select(
        "slot", "source_no"
    )
    ranked = with_cumulative_offset(
        assigned, "source_no", integer_divide("slot", bucket_size), ["slot"], F.lit(1)
    )
    return ranked.withColumnRenamed("offset", "block")


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split documents into the pieces that make up each `block` of each source, up to the source's word target."""
    epochs = F.sequence(
        F.lit(0), (F.ceil(F.col("words") / F.col("source_size")) - 1).cast("int")
    )
    doc_epochs = documents.filter("size > 0 AND words > 0").withColumn(
        "epoch", F.explode(epochs)
    )
    doc_epochs = doc_epochs.select(
        *DOCUMENT_KEY, "source_no", "source", "epoch", "size", "words", "documents"
    )
    shuffle_key = F.xxhash64(*DOCUMENT_KEY, "epoch", F.lit(seed))
    bucket = F.pmod(shuffle_key, F.ceil(F.sqrt("documents")))
    with_offsets = with_cumulative_offset(
        doc_epochs,
        "source_no",
        bucket + F.col("epoch") * F.col("documents"),
        [shuffle_key],
        F.col("size"),
    )

    offset = F.col("offset")
    end = F.least(F.col("offset") + F.col("size"), "words")
    blocks = F.explode(
        F.sequence(
            integer_divide(offset, block_words), integer_divide(end - 1, block_words)
        )
    )
    block_start = F.col("block") * block_words
    piece_columns = {
        "position": F.greatest(offset, block_start) - block_start,
        "start": F.greatest(offset, block_start) - offset,
        "stop": F.least(end, block_start + block_words) - offset,
    }
    pieces = with_offsets.filter("offset < words").withColumn("block", blocks)
    return pieces.withColumns(
        {name: value.cast("int") for name, value in piece_columns.items()}
    )
