"""Detect benchmark contamination in documents with an Aho-Corasick automaton built over all benchmark items.

The automaton matches words rather than characters: each benchmark word is encoded as two symbols, and all
out-of-vocabulary words share one pair. This cuts the automaton to a third of the size, and match positions become word
indices, which map back to the text.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.llm.arrays import (
    sizes_to_offsets,
    enumerate_lists,
    to_list_array,
    merge_intervals,
    to_struct_array,
)
from feedwarden.llm.frames import DOCUMENT_KEY, pack_rows, unpack_rows
from feedwarden.llm.words import NOT_ALPHANUMERIC, Words, map_texts
from feedwarden.workspace import materialise

HITS_SCHEMA = "array<struct<start: int, stop: int, first_char: int, end_char: int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    threshold_pct: float = 5,
    automaton_words: int = 150_000,
) -> DataFrame:
    """Flag the document words covered by an n-gram of `window` words that also occurs in a benchmark item.

    Items have an `item_id` and a `text`; pass a question and its answer as one text, or as two rows with the same id.
    An item shorter than `window` is matched as a single n-gram. Words are runs of ASCII letters, digits and non-ASCII
    characters, with ASCII letters lowercased.

    Returns every input row with its word count `n_words`, its matched word count `n_hit`, the sorted matching
    `item_ids` as strings, and its `hits`: word spans [`start`, `stop`), which correspond to code points [`first_char`,
    `end_char`) of the original text. A row is `contaminated` if at least one word and at least `threshold_pct` percent
    of its words match. These columns overwrite any of the same name; other columns are preserved.

    An automaton needs about 2 kB per word. Items beyond `automaton_words` go into additional automata, each of which
    costs another scan without changing the result.

    Null texts have no words, and text length is not limited. An item without words matches nothing, and one with a null
    id matches but is left out of `item_ids`. Duplicate items count once, rows are evaluated independently, and empty
    input gives empty output.
    """
    packed = pack_rows(docs)
    item_batches = _parts(benchmark, automaton_words)
    null_matches = {
        "hits": F.lit(None).cast(HITS_SCHEMA),
        "item_ids": F.lit(None).cast("array<string>"),
    }
    scanned = _scan_for_items(
        next(item_batches), packed.withColumns(null_matches), window
    )
    for items in item_batches:
        prior_matches = materialise(
            scanned.select(*DOCUMENT_KEY, "found.hits", "found.item_ids"),
            "benchmark-hits",
        )
        prior_matches = prior_matches.filter(F.size("hits") > 0).distinct()
        scanned = _scan_for_items(
            items, packed.join(prior_matches, DOCUMENT_KEY, "left"), window
        )

    match_cols = {
        name: F.col("found")[name] for name in ("n_words", "n_hit", "item_ids", "hits")
    }
    contaminated = (match_cols["n_hit"] > 0) & (
        match_cols["n_hit"] * 100 >= match_cols["n_words"] * threshold_pct
    )
    return unpack_rows(scanned, **match_cols, contaminated=contaminated)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, threshold_pct: float = 5
) -> DataFrame:
    """Return the uncontaminated rows, unchanged."""
    wrapped = docs.select("doc_id", "text", F.struct("*").alias("input"))
    return (
        find_contamination(wrapped, benchmark, window, threshold_pct)
        .filter("NOT contaminated")
        .select("input.*")
    )


def _parts(
    benchmark: DataFrame, automaton_words: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield items in batches, closing each once it reaches `automaton_words` words. Always yields at least one."""
    items, batch_words = [], 0
    word_count = F.regexp_count("text", F.lit(r"[0-9A-Za-z\P{ASCII}]+"))
    items_df = benchmark.dropna(subset="text").select(
        F.col("item_id").cast("string"), "text", word_count
    )
    for item_id, text, item_words in items_df.toLocalIterator():
        if batch_words >= automaton_words:
            yield items
            items, batch_words = [], 0
        items.append((item_id, text))
        batch_words += item_words
    yield items


def _scan_for_items(
    items: list[tuple[str | None, str]], df: DataFrame, window: int
) -> DataFrame:
    """Add a `found` column that merges the matches for `items` with each row's existing `hits` and `item_ids`."""
    words = _tokenize(pa.array([text for _, text in items], pa.string()))
    vocabulary = words.as_arrow().unique()
    symbols = _encode_words(words, vocabulary)
    item_indices, positions = enumerate_lists(
        np.maximum(words.counts - window + 1, words.counts > 0)
    )
    ngram_sizes = np.minimum(words.counts, window)

    item_ids_by_pattern = defaultdict(set)
    for item_idx, start in zip(item_indices, words.bounds[item_indices] + positions):
        item_ids_by_pattern[
            symbols[2 * start : 2 * (start + ngram_sizes[item_idx])]
        ].add(items[item_idx][0])
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in item_ids_by_pattern.items():
        automaton.add_word(pattern, (len(pattern) // 2, tuple(item_ids - {None})))
    automaton.make_automaton()

    broadcast = df.sparkSession.sparkContext.broadcast((vocabulary, automaton))
    schema = f"n_words long, n_hit long, item_ids array<string>, hits {HITS_SCHEMA}"
    return df.withColumn(
        "found",
        map_texts(
            partial(_scan_texts, broadcast), schema, "row.text", "hits", "item_ids"
        ),
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), NOT_ALPHANUMERIC)


def _encode_words(words: Words, vocabulary: pa.Array) -> str:
    """Encode each word as two symbols from disjoint ranges, so that a match cannot start mid-word."""
    base = math.isqrt(len(vocabulary)) + 1
    word_ids = (
        pc.index_in(words.as_arrow(), vocabulary).fill_null(len(vocabulary)).to_numpy()
    )
    symbols = np.column_stack([1 + word_ids // base, 1 + base + word_ids % base])
    return symbols.astype("<u2").tobytes().decode("utf-16-le")


def _scan_texts(
    shared: Broadcast, texts: pa.Array, earlier_hits: pa.Array, earlier_items: pa.Array
) -> pa.Array:
    vocabulary, automaton = shared.value
    words = _tokenize(texts)
    symbols = _encode_words(words, vocabulary)
    doc_offsets = words.bounds.tolist()
    spans = list(zip(*words.locate(earlier_hits)[1:]))
    item_ids_per_doc = [
        set(earlier_ids or ()) for earlier_ids in earlier_items.to_pylist()
    ]
    for doc_item_ids, doc_start, doc_end in (
        zip(item_ids_per_doc, doc_offsets, doc_offsets[1:]) if len(automaton) else ()
    ):
        for end_index, (ngram_size, item_ids) in automaton.iter(
            symbols[2 * doc_start : 2 * doc_end]
        ):
            stop = doc_start + end_index // 2 + 1
            spans.append((stop - ngram_size, stop))
            doc_item_ids.update(item_ids)

    starts, stops = merge_intervals(*np.array(spans, np.int64).reshape(-1, 2).T)
    hit_offsets = np.searchsorted(starts, words.bounds)
    return to_struct_array(
        n_words=words.counts,
        n_hit=np.diff(sizes_to_offsets(stops - starts)[hit_offsets]),
        item_ids=pa.array(
            [sorted(ids) for ids in item_ids_per_doc], pa.list_(pa.string())
        ),
        hits=to_list_array(hit_offsets, _to_local_spans(words, starts, stops)),
    )


def _to_local_spans(words: Words, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Convert word spans indexed across the whole batch to word and code point offsets within each document."""
    doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
    continuation_bytes = np.flatnonzero(np.frombuffer(words.data, np.uint8) >> 6 == 2)
    doc_start_chars, first_chars, end_chars = (
        byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
        for byte_offsets in (
            words.offsets[doc_indices],
            words.starts[starts],
            words.ends[stops - 1],
        )
    )
    span_fields = {
        "start": starts - words.bounds[doc_indices],
        "stop": stops - words.bounds[doc_indices],
        "first_char": first_chars - doc_start_chars,
        "end_char": end_chars - doc_start_chars,
    }
    return to_struct_array(
        **{name: values.astype(np.int32) for name, values in span_fields.items()}
    )
