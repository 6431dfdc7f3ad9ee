"""A run-length compressed FM-index of one shard, with search vectorised across all of the shard's passages.

The Burrows-Wheeler transform (BWT) of repetitive text has few runs, so only one symbol per run is stored, in a wavelet
tree (Mäkinen and Navarro, "Succinct suffix arrays based on run-length encoding", 2005). Matching statistics follow
Ohlebusch, Gog and Kügel, "Computing matching statistics and maximal exact matches on compressed full-text indexes",
2010: extend a match to the left by backward search, and where that fails shorten it from the right.
"""

import numpy as np

from feedwarden.llm.arrays import sizes_to_offsets, run_offsets


class WaveletTree:
    """A symbol sequence stored as a wavelet matrix: one packed bit vector per level, least significant bit first."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            words = np.packbits(
                np.append(bits, np.zeros(32 - len(bits) % 32, bool)), bitorder="little"
            ).view("<u4")
            block_ranks = sizes_to_offsets(np.bitwise_count(words)).astype(np.uint32)
            self._levels.append(
                (words, block_ranks, np.uint32(len(bits)) - block_ranks[-1])
            )
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def sorted_place(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the stable-sort index of each (symbol, position) query, and whether the position holds the symbol.

        The index is the number of smaller symbols plus the number of equal symbols before the position.
        """
        symbols = symbols.astype(np.uint32)
        positions = positions.astype(np.uint32)
        mismatch = np.zeros(positions.shape, np.uint32)
        for words, block_ranks, num_zeros in self._levels:
            blocks = (positions >> 5).astype(np.intp)
            bit_offsets = positions & 31
            bits = symbols & 1
            shifted = words.take(blocks) >> bit_offsets
            rank1 = block_ranks[1:].take(blocks) - np.bitwise_count(shifted)
            mismatch |= shifted ^ bits
            positions = (positions - rank1) * (1 - bits) + (num_zeros + rank1) * bits
            symbols = symbols >> 1
        return positions, mismatch & 1 == 0


class FMIndex:
    """An FM-index over concatenated sequences of non-negative symbols, delimited by `offsets`."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        # Terminate each sequence with a unique sentinel so that no match crosses a sequence boundary.
        self._alphabet = int(symbols.max()) + 1
        text = np.insert(
            symbols.astype(np.int32),
            offsets[1:],
            self._alphabet + np.arange(len(offsets) - 1),
        )
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)

        bwt = np.minimum(text[suffix_array - 1], self._alphabet)
        self._runs = run_offsets(bwt)
        run_heads = bwt[self._runs[:-1]]
        self._heads = WaveletTree(run_heads)
        self._sorted_runs = sizes_to_offsets(
            np.diff(self._runs)[np.argsort(run_heads, kind="stable")]
        )

        self._common = np.concatenate([[-1], lcp, [-1]], dtype=np.int32)
        self._wider_from = _previous_smaller_indices(self._common)
        self._wider_to = len(text) - _previous_smaller_indices(self._common[::-1])[::-1]

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, occurrences: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match from each query position that occurs at least `occurrences` times."""
        statistics = np.zeros(len(symbols), np.int32)
        starts, cursors = offsets[:-1], offsets[1:] - 1
        ranges = np.tile([[0], [self._runs[-1]]], len(starts))
        lengths = np.zeros(len(starts), np.int32)
        while (active := cursors >= starts).any():
            starts = starts[active]
            cursors = cursors[active]
            ranges = ranges[:, active]
            lengths = lengths[active]
            extended = self._step_back(
                np.minimum(symbols[cursors], self._alphabet), ranges
            )
            matched = (extended[1] - extended[0] >= occurrences) & (
                symbols[cursors] < self._alphabet
            )
            must_shorten = ~matched & (lengths > 0)
            ranges = np.where(matched, extended, ranges)
            lengths = lengths + matched
            ranges[:, must_shorten], lengths[must_shorten] = self._shorten(
                ranges[:, must_shorten]
            )
            statistics[cursors] = lengths
            cursors = cursors - ~must_shorten
        return statistics

    def _step_back(self, symbols: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Run one backward search step: return the suffix array ranges after prepending a symbol to each match."""
        runs = np.searchsorted(self._runs, ranges, "right") - 1
        sorted_runs, head_matches = self._heads.sorted_place(symbols, runs)
        return self._sorted_runs[sorted_runs] + head_matches * (
            ranges - self._runs[runs]
        )

    def _shorten(self, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the range and length of each match's longest prefix that occurs more often (parent LCP interval)."""
        boundaries = np.where(
            self._common[ranges[0]] >= self._common[ranges[1]], ranges[0], ranges[1]
        )
        return (
            np.stack([self._wider_from[boundaries], self._wider_to[boundaries]]),
            self._common[boundaries],
        )


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the longest common prefix (LCP) of each suffix with the next."""
    size, ranks = len(text), [text]
    while True:
        next_ranks = np.roll(ranks[-1], -(1 << len(ranks) - 1))
        keys = ranks[-1].astype(np.int64) << 32 | next_ranks
        suffix_array = np.argsort(keys)
        key_changed = np.diff(keys[suffix_array]) > 0
        if key_changed.all():
            break
        ranks.append(np.empty(size, np.int32))
        ranks[-1][suffix_array] = sizes_to_offsets(key_changed)

    lcp = np.zeros(size - 1, np.int32)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (
            rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]
        ) * np.int32(1 << level)
    return suffix_array, lcp


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Find the index of each element's previous smaller value by pointer jumping.

    The first and last values must be sentinels smaller than all others. Their own results are undefined.
    """
    nearest = np.arange(-1, len(values) - 1, dtype=np.int32)
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
