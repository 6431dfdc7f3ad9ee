"""Vectorised word tokenization and hashing over the UTF-8 bytes of text batches."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwarden.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    enumerate_lists,
    to_list_array,
    run_offsets,
    mix64,
)

WHITE_SPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Texts are processed in chunks of about this size so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def map_texts(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *extra_cols: Column | str,
) -> Column:
    """Apply `func` as an Arrow UDF to chunks of whole texts and the corresponding slices of `extra_cols`."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(pc.binary_length(columns[0]).fill_null(0).to_numpy())
        chunks = pairwise(run_offsets(offsets[:-1] // CHUNK_BYTES))
        return pa.concat_arrays(
            [
                func(*(column[start:stop] for column in columns))
                for start, stop in chunks
            ]
        )

    return F.arrow_udf(apply_in_chunks, result_type)(text, *extra_cols)


def extract_excerpts(text: Column | str, spans: Column | str) -> Column:
    """Return the substring for each span in `spans`, given as a zero-based word range `[start, stop)`."""

    def slice_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        words = Words(texts)
        offsets, starts, stops = words.locate(span_lists)
        byte_ranges = zip(words.starts[starts].tolist(), words.ends[stops - 1].tolist())
        return to_list_array(
            offsets,
            pa.array(
                [words.data[start:end] for start, end in byte_ranges], pa.string()
            ),
        )

    return map_texts(slice_spans, "array<string>", text, spans)


def tokenize_lowercase(texts: pa.Array) -> "Words":
    """Split texts into lowercase tokens of Unicode letters and digits."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return Words(pc.utf8_lower(cleaned), NOT_ALPHANUMERIC)


class Words:
    """A batch of texts split into words on the `separators` bytes. A null text has no words.

    Word `i` is `data[starts[i] : ends[i]]`. Text `j` contains words `bounds[j] : bounds[j + 1]`. It starts at
    `offsets[j]` in `data` and is followed by a space.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE) -> None:
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        # Pad with trailing spaces so that 8-byte reads never run past the end of the buffer.
        self.data = b" ".join([*encoded.to_pylist(), b" " * 8])
        self.offsets = sizes_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
        self.in_word = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        self._edges = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def locate(self, span_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the list offsets of `span_lists`, and each span's `start` and `stop` as batch-wide word indices."""
        sizes = pc.list_value_length(span_lists).fill_null(0).to_numpy()
        spans = span_lists.flatten()
        word_offsets = np.repeat(self.bounds[:-1], sizes)
        return sizes_to_offsets(sizes), *(
            word_offsets + spans.field(name).to_numpy() for name in ("start", "stop")
        )

    def as_arrow(self) -> pa.Array:
        edges = np.append(self._edges, len(self.data))
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(edges) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def heads(self, size: int) -> np.ndarray:
        """Return the first `size` bytes (at most 8) of each word, packed into a uint64."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, size))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.heads(8) + lengths.astype(np.uint64) * GOLDEN_GAMMA)
        long_words = np.flatnonzero(lengths > 8)
        word_indices, block_indices = enumerate_lists((lengths[long_words] - 1) // 8)
        word_indices = long_words[word_indices]
        block_offsets = 8 * (block_indices + 1)
        blocks = self._read(
            self.starts[word_indices] + block_offsets,
            np.minimum(lengths[word_indices] - block_offsets, 8),
        )
        np.add.at(
            hashes, word_indices, mix64(blocks + mix64(block_offsets.astype(np.uint64)))
        )
        return hashes

    def gram_hashes(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of the `size`-word n-gram starting at each word, truncated at the end of its text."""
        padded = np.insert(self.hashes(), np.repeat(self.bounds[1:], size - 1), 0)
        ngrams = padded[: len(padded) - size + 1].copy()
        for shift in range(1, size):
            ngrams *= GOLDEN_GAMMA
            ngrams += padded[shift : shift + len(ngrams)]
        padding_before = np.repeat(
            np.arange(len(self.counts)) * (size - 1), self.counts
        )
        return mix64(ngrams[np.arange(len(self.starts)) + padding_before])

    def _read(self, positions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[positions] & _LOW_BYTE_MASKS[sizes]
