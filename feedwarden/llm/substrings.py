"""Exact substring deduplication: remove passages repeated in a corpus, using a compressed FM-index per shard.

Querying every shard with every document would be quadratic in the corpus size. Instead, text is sharded by content so
that identical word windows are co-located:

1. A window's anchor (its minimizer) is the minimum hash of its half-length n-grams. Identical windows have the same
   anchor, and adjacent windows usually do too. Windows whose anchor occurs only once cannot repeat and are pruned.
2. The remaining windows are sharded by anchor. Rare anchors are routed by the location of their first occurrence, so
   copied text stays together in long passages. Hot anchors too frequent for one shard are distributed window by window.
3. Identical passages are pre-aggregated before the shuffle. Each shard indexes its passages, queries the index with
   them, and reports where their matching statistics reach the window length.

Hashes are only used for routing. Duplicates are detected by comparing the words themselves.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.arrays import struct_of
from feedwarden.llm.arrays import (
    sizes_to_offsets,
    enumerate_lists,
    to_list_array,
    merge_intervals,
    run_offsets,
    to_struct_array,
)
from feedwarden.llm.fm_index import FMIndex
from feedwarden.llm.frames import (
    DOCUMENT_KEY,
    integer_divide,
    join_without_broadcast,
    merge_spans,
    pack_rows,
    unpack_rows,
)
from feedwarden.llm.words import Words, extract_excerpts, map_texts
from feedwarden.workspace import materialise, working_tables

SPANS_SCHEMA = "array<struct<start: int, stop: int>>"
_ANCHORS_SCHEMA = "array<struct<anchor: long, start: int, stop: int, places: int>>"

# Anchors occurring at most RARE_ANCHOR times are routed by the chunk of STRETCH_WORDS words where they first occur.
RARE_ANCHOR, STRETCH_WORDS = 64, 2048

# Passages are searched in lockstep, one word at a time, so long passages are split after this many windows.
PASSAGE_WINDOWS = 256


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    shard_words: int = 1 << 18,
    frequent_anchor: int = 1 << 14,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs elsewhere, including within the same document.

    All occurrences are removed, including the first. Words are delimited by ASCII whitespace and compared without
    normalisation. Returns every row with the cleaned `text`, the original `n_words`, `n_removed`, and the `removed`
    word spans as zero-based, half-open `[start, stop)` ranges. These overwrite columns of the same name; other columns
    are preserved.

    Each shard holds about `shard_words` words, and a single anchor adds at most `frequent_anchor` short passages to
    that. Neither setting affects the result. Null text and text shorter than a window are returned unchanged. There is
    no length limit. Duplicate rows count as copies of each other, and ids may be null. Empty input produces empty
    output.
    """
    packed = pack_rows(docs)
    spans = _find_repeated_spans(
        packed.select(*DOCUMENT_KEY, "row.text"), window, shard_words, frequent_anchor
    )
    joined = join_without_broadcast(packed, spans, DOCUMENT_KEY, "left")
    joined = joined.withColumn(
        "removed", F.coalesce("removed", F.array().cast(SPANS_SCHEMA))
    )
    joined = joined.withColumn(
        "cut",
        map_texts(_remove_spans, "n_words long, rest string", "row.text", "removed"),
    )
    return unpack_rows(
        joined,
        text=F.coalesce("cut.rest", "row.text"),
        n_words=F.col("cut.n_words"),
        n_removed=F.aggregate(
            "removed",
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span.stop - span.start,
        ),
        removed=F.col("removed"),
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, shard_words: int, frequent_anchor: int
) -> DataFrame:
    """Return the documents that contain repeated windows, with the spans those windows cover as `removed`."""
    with working_tables(texts.sparkSession, "substrings") as checkpoint:
        anchors = checkpoint(
            texts.select(
                *DOCUMENT_KEY,
                map_texts(
                    partial(_compute_anchors, window), _ANCHORS_SCHEMA, "text"
                ).alias("anchors"),
            )
        )
        routed = checkpoint(
            _route_candidate_spans(
                anchors.select(*DOCUMENT_KEY, F.inline("anchors")),
                window,
                frequent_anchor,
            )
        )
        total_words = (
            routed.select(F.inline("spans"))
            .agg(F.sum(F.col("stop") - F.col("start")))
            .first()[0]
            or 1
        )

        passages = join_without_broadcast(texts, routed, DOCUMENT_KEY)
        passages = passages.withColumn("text", extract_excerpts("text", "spans"))
        passages = passages.select(
            *DOCUMENT_KEY, F.inline(F.arrays_zip("spans", "text"))
        )
        # Single windows are sharded and counted by text, so normalise whitespace to give equal words the same key.
        normalised_text = F.regexp_replace("text", r"\s{2,}+|[\x09-\x0D]", " ")
        passages = passages.withColumn(
            "text",
            F.when(F.isnull("spans.route"), normalised_text).otherwise(F.col("text")),
        )
        passage_id = F.unhex(F.md5("text")).alias("passage")
        passages = checkpoint(
            passages.select(
                *DOCUMENT_KEY,
                F.col("spans.start").alias("offset"),
                "spans.route",
                "text",
                passage_id,
            )
        )

        shard = F.pmod(
            F.xxhash64(F.coalesce("route", F.hash("text"))),
            F.lit(math.ceil(total_words / shard_words)),
        )
        distinct_passages = passages.groupBy(
            shard.alias("shard"), "passage", "text"
        ).agg(F.count("*").alias("copies"))
        matches = distinct_passages.groupBy("shard").applyInArrow(
            lambda table: _search_shard(window, table),
            "passage binary, start int, stop int",
        )
        span = struct_of(
            {field: F.col("offset") + F.col(field) for field in ("start", "stop")}
        )
        matches_by_doc = passages.join(checkpoint(matches), "passage").groupBy(
            *DOCUMENT_KEY
        )
        return materialise(
            matches_by_doc.agg(merge_spans(F.collect_set(span)).alias("removed")),
            "repeated-passages",
        )


def _route_candidate_spans(
    anchors: DataFrame, window: int, frequent_anchor: int
) -> DataFrame:
    """Return each document's candidate word `spans` with their `route`, which is null for a hot anchor's windows."""
    count = F.count("*")
    first_chunk = F.min(F.hash("doc", integer_divide("start", STRETCH_WORDS)))
    route = F.when(
        count <= frequent_anchor,
        F.when(count <= RARE_ANCHOR, first_chunk).otherwise(F.hash("anchor")),
    )
    routes = anchors.groupBy("anchor").agg(
        route.alias("route"), F.sum("places").alias("total")
    )

    is_hot_anchor = F.isnull("route")
    starts = F.sequence(
        "start", F.when(is_hot_anchor, F.col("stop") - window).otherwise(F.col("start"))
    )
    candidates = join_without_broadcast(anchors, routes.filter("total > 1"), ["anchor"])
    candidates = candidates.select(
        *DOCUMENT_KEY, F.explode(starts).alias("start"), "stop", "route"
    )
    candidates = candidates.withColumn(
        "stop", F.when(is_hot_anchor, F.col("start") + window).otherwise(F.col("stop"))
    )

    def can_merge(previous: Column, current: Column) -> Column:
        same_passage = integer_divide(
            previous.start, PASSAGE_WINDOWS
        ) == integer_divide(current.start, PASSAGE_WINDOWS)
        return (
            (current.start == previous.stop - window + 1)
            & (current.route == previous.route)
            & same_passage
        )

    spans = merge_spans(F.collect_set(F.struct("start", "stop", "route")), can_merge)
    return candidates.groupBy(*DOCUMENT_KEY).agg(spans.alias("spans"))


def _compute_anchors(window: int, texts: pa.Array) -> pa.Array:
    """Return each text's runs of windows sharing an `anchor`, with their word span and anchor count (`places`).

    An anchor occurs more than once in a run only in repetitive text, which would otherwise produce one row per window.
    """
    words = Words(texts)
    ngram_size = (window + 1) // 2
    ngram_hashes = words.gram_hashes(ngram_size)
    # Pack the position into the low bits so that the sliding minimum also yields the argmin.
    minima = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    width = 1
    while shift := min(width, window - ngram_size + 1 - width):
        minima = np.minimum(minima[:-shift], minima[shift:])
        width = width + shift

    window_counts = np.maximum(words.counts - window + 1, 0)
    text_indices, starts = enumerate_lists(window_counts)
    anchor_positions = minima[words.bounds[text_indices] + starts].astype(np.uint32)
    position_runs = run_offsets(anchor_positions)
    starts = starts.astype(np.int32)
    anchors = ngram_hashes[anchor_positions[position_runs[:-1]]].view(np.int64)
    anchor_runs = run_offsets(
        anchors,
        text_indices[position_runs[:-1]],
        starts[position_runs[:-1]] // PASSAGE_WINDOWS,
    )
    window_runs = position_runs[anchor_runs]
    span = {
        "start": starts[window_runs[:-1]],
        "stop": starts[window_runs[1:] - 1] + window,
    }
    anchor_spans = to_struct_array(
        anchor=anchors[anchor_runs[:-1]],
        **span,
        places=np.diff(anchor_runs).astype(np.int32),
    )
    return to_list_array(
        np.searchsorted(window_runs, sizes_to_offsets(window_counts)), anchor_spans
    )


def _search_shard(window: int, passages: pa.Table) -> pa.Table:
    """Return the spans of each passage covered by windows that occur at least twice in the shard."""
    words = Words(passages["text"].combine_chunks())
    symbols = words.as_arrow().dictionary_encode().indices.to_numpy()
    is_duplicated = passages["copies"].to_numpy() > 1
    indexed_symbols = np.concatenate(
        [symbols, symbols[np.repeat(is_duplicated, words.counts)]]
    )
    index = FMIndex(
        indexed_symbols,
        sizes_to_offsets(np.concatenate([words.counts, words.counts[is_duplicated]])),
    )

    match_lengths = index.matching_statistics(symbols, words.bounds, occurrences=2)
    starts = np.flatnonzero(match_lengths >= window)
    starts, stops = merge_intervals(starts, starts + match_lengths[starts])
    passage_indices = np.searchsorted(words.bounds, starts, "right") - 1
    start, stop = (
        (positions - words.bounds[passage_indices]).astype(np.int32)
        for positions in (starts, stops)
    )
    return pa.table(
        {
            "passage": passages["passage"].take(passage_indices),
            "start": start,
            "stop": stop,
        }
    )


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    """Return each text's word count and, if it has spans, the `rest` after removing them and trailing whitespace."""
    words = Words(texts)
    span_offsets, starts, stops = words.locate(span_lists)
    word_starts = np.append(words.starts, len(words.data))
    cleaned_texts = [None] * len(texts)
    for i in np.flatnonzero(np.diff(span_offsets)):
        span_slice = slice(span_offsets[i], span_offsets[i + 1])
        segment_starts = [words.offsets[i], *word_starts[stops[span_slice]]]
        segment_ends = [*word_starts[starts[span_slice]], words.offsets[i + 1] - 1]
        cleaned_texts[i] = b"".join(
            words.data[start:end] for start, end in zip(segment_starts, segment_ends)
        )
    return to_struct_array(
        n_words=words.counts, rest=pa.array(cleaned_texts, pa.string())
    )
