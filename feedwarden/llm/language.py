"""Language identification by cross-parsing.

A text is greedily parsed into phrases, each the longest match in a language's reference text. The phrase count times
the bits needed to encode a position in the reference estimates the text's cross entropy under that language (Ziv and
Merhav, "A measure of relative entropy between individual sequences", 1993). The prediction is the language with the
lowest cross entropy.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.llm.arrays import sizes_to_offsets, to_struct_array
from feedwarden.llm.suffix_automaton import PADDING, build_automaton, count_phrases
from feedwarden.llm.words import tokenize_lowercase, map_texts

UNDETERMINED = "und"

# Parsing restarts at this interval for every language, so that it can be vectorised across all segments of all texts.
SEGMENT_BYTES = 256

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """The suffix automaton of each language's reference text, and its cost per phrase in bits."""

    languages: list[str]
    automata: list[np.ndarray]
    phrase_bits: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the whole text's most likely `lang`, its probability as `score`, and its `bits_per_byte`.

        Ties are broken alphabetically. Texts that are null or contain no letters get `und` with score 0, as does every
        text if the model has no languages. Text length is unlimited.
        """
        return map_texts(
            self._predict, "lang string, score double, bits_per_byte double", text
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        has_letters = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        best_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        if has_letters.any() and self.languages:
            segments, first_segments, sizes = _segment_texts(texts.filter(has_letters))
            phrase_counts = np.add.reduceat(
                [count_phrases(table, segments) for table in self.automata],
                first_segments,
                axis=1,
            )
            bits = (phrase_counts - -sizes % SEGMENT_BYTES) * self.phrase_bits[:, None]
            best_indices[has_letters], bits_per_byte[has_letters] = (
                bits.argmin(axis=0),
                bits.min(axis=0) / sizes,
            )
            scores[has_letters] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
        lang_codes = pa.array([UNDETERMINED, *self.languages]).take(best_indices + 1)
        return to_struct_array(
            lang=lang_codes,
            score=scores,
            bits_per_byte=pa.array(bits_per_byte, mask=best_indices < 0),
        )


def fit_language_model(
    docs: DataFrame,
    samples: int = 512,
    sample_chars: int = 256,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a language identification model on the `text` and `lang` columns.

    Each language's reference text is bounded: `sample_chars` characters from each of at most `samples` documents, with
    both the documents and the start positions chosen by hash. With the defaults, the automaton for a Latin script takes
    under 2 MB. Raises `ValueError` if there are more than `max_languages` languages.

    Rows with a null language or no letters are skipped, and duplicate samples count once. The only other column used is
    `doc_id`, which may be null. Empty input produces a model with no languages.
    """
    doc_counts = dict(
        docs.dropna(subset="lang").groupBy("lang").count().take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages.")
    doc_count = F.map_from_arrays(
        F.lit(list(doc_counts)), F.lit(list(doc_counts.values()))
    ).cast("map<string, long>")[F.col("lang")]

    doc_hash = F.xxhash64("doc_id", "text")
    start = (
        F.pmod(
            F.shiftright(doc_hash, 32),
            F.greatest(F.length("text") - sample_chars + 1, F.lit(1)),
        ).cast("int")
        + 1
    )
    sample = F.substring("text", start, sample_chars).alias("sample")
    # Downsample each language to about twice the target size before shuffling it to a single task.
    candidates = docs.filter(F.pmod(doc_hash, doc_count) < 2 * samples).select(
        "lang", sample, doc_hash.alias("pick")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("pick"))
    sampled = (
        candidates.filter(F.col("sample").rlike(_LETTER_PATTERN))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= samples)
    )

    models = sampled.groupBy("lang").applyInArrow(
        _build_language_automaton, "lang string, size long, automaton binary"
    )
    models = models.toArrow().sort_by("lang")
    automata = [
        np.frombuffer(table, np.uint32) for table in models["automaton"].to_pylist()
    ]
    # A phrase is encoded as either a position in the reference or one of the 256 literal bytes.
    return LanguageModel(
        models["lang"].to_pylist(), automata, np.log2(models["size"].to_numpy() + 256)
    )


def _build_language_automaton(samples: pa.Table) -> pa.Table:
    reference = _normalise_texts(samples.sort_by("pick")["sample"].unique())[
        0
    ].tobytes()
    automaton = build_automaton(reference).tobytes()
    return pa.table(
        {
            "lang": samples["lang"][:1],
            "size": [len(reference)],
            "automaton": [automaton],
        }
    )


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of the lowercased words, each followed by one space, and the offsets that delimit the texts."""
    words = tokenize_lowercase(texts)
    data = np.frombuffer(words.data, np.uint8).copy()
    keep_mask = words.in_word.copy()
    data[words.ends], keep_mask[words.ends] = ord(" "), True
    return (
        data[keep_mask],
        sizes_to_offsets(words.ends - words.starts + 1)[words.bounds],
    )


def _segment_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalised texts as padded segments, one per column, with each text's first column and byte length."""
    data, offsets = _normalise_texts(texts)
    sizes = np.diff(offsets)
    padding = -sizes % SEGMENT_BYTES
    padded = np.insert(data, np.repeat(offsets[1:], padding), PADDING)
    return (
        padded.reshape(-1, SEGMENT_BYTES).T.copy(),
        sizes_to_offsets(sizes + padding)[:-1] // SEGMENT_BYTES,
        sizes,
    )
