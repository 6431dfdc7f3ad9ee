"""Toxicity scoring with weak supervision.

1. Voters (labelling functions) flag documents. They consist of built-in English lexicons and regex patterns, plus
   lexicons mined from any available labels, which extend coverage to other languages.
2. A generative label model is fitted to the corpus-wide frequency of each flag combination. It estimates the voters'
   accuracies and correlations, and assigns each document a probability of being toxic.
3. A logistic regression on words and stems is trained on those soft labels. Only this classifier is used for scoring,
   and it also learns terms that no voter covers.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.llm.arrays import (
    enumerate_lists,
    to_list_array,
    run_offsets,
    mix64,
    to_struct_array,
)
from feedwarden.llm.label_model import LabelModel, fit_label_model
from feedwarden.llm.words import Words, tokenize_lowercase, map_texts
from feedwarden.workspace import working_tables

# Common abusive words in English, by category.
LEXICONS = {
    "name_calling": "idiot idiots moron morons imbecile cretin fool jerk loser losers clown halfwit",
    "belittling": "stupid dumb pathetic worthless useless brainless incompetent",
    "disgust": "disgusting vile filth scum trash garbage vermin",
    "profanity": "fuck fucking shit bullshit asshole bastard bitch",
}

# Regular expressions for abusive English phrases, matched case-insensitively.
PATTERNS = {
    "direct_insult": r"\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|moron|loser|stupid|worthless|pathetic)\b",
    "threat": r"\b(?:kill|hurt|strangle|destroy) (?:you|yourself)\b|\bhope you die\b",
    "dismissal": r"\b(?:shut up|go to hell|drop dead|nobody likes you)\b",
    "masked_profanity": r"\b(?:f|sh?|b)[*#$]{1,4}(?:c?k|t|t?ch)(?:ing)?\b",
}

# Together with the built-in voters this gives 20, so at most 2^20 flag combinations are collected to the driver.
MINED_LEXICONS = 12
MINED_TERMS, FEATURES = 512, 8192

# Number of latent toxic classes in the label model, which can represent different languages, for example.
NUM_ABUSE_CLASSES = 6

# Prefix lengths, in bytes, used as stems. A word's terms are the whole word and these prefixes.
STEM_BYTES = range(4, 9)

# Range of text lengths, in words, over which a term's weight can decay.
LENGTH_DECAY_WORDS = (100, 1000)

# Support thresholds, in toxic documents, for a term to be included and for it to get full weight.
LEAST_SUPPORT, FULL_SUPPORT = 2.5, 10

_RIDGE, _STEPS = 0.05, 600


@dataclass(frozen=True)
class TermCounts:
    """Sparse document-term matrix in COO format. Values are 1 for a single occurrence and saturate towards 4."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def per_row(self, column_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * column_weights[self.columns], self.shape[0]
        )

    def per_column(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier (sorted `terms`, `weights`, `bias`) with the `voters` and label model used to train it."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float
    voters: list[str]
    label_model: LabelModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null or empty text is scored on the bias alone."""
        return map_texts(self._score, "double", text)

    def _score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(
                self.bias + _extract_features(self.terms, texts).per_row(self.weights)
            )
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_docs: int = 10_000
) -> ToxicityModel:
    """Fit a toxicity model on `docs`. `labels` maps `doc_id` to `toxic` (0 or 1) and may be partial or empty.

    Flags are counted over all documents. Lexicons are mined from at most `sample_docs` labelled documents, and the
    classifier is trained on those plus at most `sample_docs` others. Sampling is by a hash of `doc_id`.

    Null labels and labels with no matching document are ignored, and conflicting labels resolve to toxic. The sample
    is deduplicated (repeated rows, exact duplicates and most near-duplicates) and excludes rows with a null id or no
    words. Text length is not limited and other columns are ignored. With no training data, every text scores 0.5.
    """
    docs = docs.select("doc_id", "text")
    with working_tables(docs.sparkSession, "toxicity") as materialise:
        sample = materialise(_sample_documents(docs, labels, sample_docs))
        labelled = sample.dropna(subset="toxic")
        mined_lexicons = _mine_lexicons(*_build_training_data(labelled))
        lexicons = {
            name: tokenize_lowercase(pa.array([words])).hashes().view(np.int64)
            for name, words in LEXICONS.items()
        }
        lexicons |= {f"mined_{i}": terms for i, terms in enumerate(mined_lexicons, 1)}
        voters = [*lexicons, *PATTERNS]

        flags = map_texts(
            partial(_compute_vote_flags, list(lexicons.values())), "long", "text"
        )
        label_model = _fit_voter_model(docs, labelled, flags, len(voters))

        @F.arrow_udf("double")
        def posterior(packed_flags: pa.Array) -> pa.Array:
            return pa.array(
                label_model.posterior(
                    _unpack_flags(packed_flags.to_numpy(), len(voters))
                )
            )

        soft_labelled = materialise(
            sample.withColumn("toxic", F.coalesce("toxic", posterior(flags)))
        )
        terms, features, targets = _build_training_data(soft_labelled)
    return ToxicityModel(
        terms, *_fit_classifier(features, targets), voters, label_model
    )


def _sample_documents(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return a deduplicated sample of documents with their `text` and `toxic` label, which is null if unlabelled."""

    def sample_by_hash(df: DataFrame) -> DataFrame:
        df, id_hash = df.dropna(), F.xxhash64("doc_id")
        # Pre-filter so that each partition does not send its own `sample_size` rows to the final top-k task.
        return (
            df.filter(F.pmod(id_hash, F.lit(df.count() + 1)) <= 2 * sample_size)
            .orderBy(id_hash)
            .limit(sample_size)
        )

    matched_labels = labels.select("doc_id", F.col("toxic").cast("double")).join(
        docs, "doc_id", "left_semi"
    )
    sampled = sample_by_hash(matched_labels).unionByName(
        sample_by_hash(docs.select("doc_id")), allowMissingColumns=True
    )
    texts = docs.join(
        F.broadcast(sampled.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))),
        "doc_id",
    )
    max_example = F.max("example").alias("example")
    deduplicated = (
        texts.withColumn("example", F.struct("toxic", "text"))
        .groupBy("doc_id")
        .agg(max_example)
    )
    minhash = map_texts(_min_shingle_hash, "long", "example.text").alias("family")
    return (
        deduplicated.groupBy(minhash)
        .agg(max_example)
        .select("example.*")
        .filter(F.col("text").rlike(r"[\p{L}\p{N}]"))
    )


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    shingles_by_doc = np.split(words.gram_hashes(5).view(np.int64), words.bounds[1:-1])
    return pa.array(
        [shingles.min(initial=np.iinfo(np.int64).max) for shingles in shingles_by_doc]
    )


def _extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and term hash of every term occurrence."""
    doc_indices = enumerate_lists(words.counts)[0]
    prefixes = words.heads(8)
    lengths = words.ends - words.starts
    occurrences = [(doc_indices, words.hashes())]
    for stem_length in STEM_BYTES:
        long_enough = np.flatnonzero(lengths >= stem_length)
        doc_indices = doc_indices[long_enough]
        prefixes = prefixes[long_enough]
        lengths = lengths[long_enough]
        occurrences.append((doc_indices, mix64(prefixes << 8 * (8 - stem_length))))
    doc_indices, terms = map(np.concatenate, zip(*occurrences))
    return doc_indices, terms.view(np.int64)


def _distinct_terms(texts: pa.Array) -> pa.Array:
    doc_indices, terms = _extract_terms(tokenize_lowercase(texts))
    order = np.lexsort([terms, doc_indices])
    distinct = order[run_offsets(terms[order], doc_indices[order])[:-1]]
    return to_list_array(
        np.searchsorted(doc_indices[distinct], np.arange(len(texts) + 1)),
        terms[distinct],
    )


def _count_terms(vocabulary: np.ndarray, words: Words) -> TermCounts:
    doc_indices, terms = _extract_terms(words)
    # Most terms are out of vocabulary, and a bitmap of the low hash bits rejects them faster than a binary search.
    bitmap = np.zeros(1 << 18, bool)
    bitmap[vocabulary & len(bitmap) - 1] = True
    candidates = np.flatnonzero(bitmap[terms & len(bitmap) - 1])
    columns = np.searchsorted(vocabulary[:-1], terms[candidates])
    in_vocabulary = vocabulary[columns] == terms[candidates]
    keys, counts = np.unique(
        doc_indices[candidates[in_vocabulary]] << 32 | columns[in_vocabulary],
        return_counts=True,
    )
    shape = (len(words.counts), len(vocabulary))
    return TermCounts(
        keys >> 32, keys.astype(np.int32), 4 * counts / (counts + 3), shape
    )


def _extract_features(vocabulary: np.ndarray, texts: pa.Array) -> TermCounts:
    """Return the term counts, followed by a negative length-decay feature per term that grows with text length.

    This lets the classifier down-weight a term in long texts, which it does only for terms that occur there by chance.
    """
    words = tokenize_lowercase(texts)
    counts, (decay_start, decay_end) = (
        _count_terms(vocabulary, words),
        LENGTH_DECAY_WORDS,
    )
    decay = np.log(words.counts.clip(decay_start, decay_end) / decay_start) / np.log(
        decay_end / decay_start
    )
    columns = np.column_stack(
        [counts.columns, counts.columns + len(vocabulary)]
    ).ravel()
    values = np.column_stack(
        [counts.values, -counts.values * decay[counts.rows]]
    ).ravel()
    return TermCounts(
        counts.rows.repeat(2), columns, values, (len(texts), 2 * len(vocabulary))
    )


def _build_training_data(
    sample: DataFrame,
) -> tuple[np.ndarray, TermCounts, np.ndarray]:
    """Return the vocabulary, feature matrix and targets for a sample.

    The vocabulary consists of the most frequent terms that occur mainly in toxic documents.
    """
    target = F.col("toxic")
    base_rate = sample.agg(F.avg(target)).first()[0] or 0.0
    occurrences = sample.select(
        F.explode(map_texts(_distinct_terms, "array<long>", "text")).alias("term"),
        target,
    )
    stats = occurrences.groupBy("term").agg(
        F.round(F.sum(target), 3).alias("support"), F.avg(target).alias("share")
    )
    toxic_terms = stats.filter(
        (F.col("support") > LEAST_SUPPORT) & (F.col("share") >= (1 + base_rate) / 2)
    )
    vocabulary = np.sort(
        toxic_terms.orderBy(F.desc("support"), "term")
        .limit(FEATURES)
        .toArrow()["term"]
        .to_numpy()
    )

    def vectorize(texts: pa.Array) -> pa.Array:
        features = _extract_features(vocabulary, texts)
        offsets = np.searchsorted(features.rows, np.arange(len(texts) + 1))
        return to_list_array(
            offsets,
            to_struct_array(
                column=features.columns, value=features.values.astype(np.float32)
            ),
        )

    vectors = map_texts(vectorize, "array<struct<column: int, value: float>>", "text")
    table = (
        sample.select(vectors, target, F.xxhash64("text"))
        .toDF("cells", "target", "order")
        .toArrow()
        .sort_by("order")
    )
    vectors = table["cells"].combine_chunks()
    coo_arrays = (
        array.to_numpy()
        for array in (vectors.value_parent_indices(), *vectors.flatten().flatten())
    )
    return (
        vocabulary,
        TermCounts(*coo_arrays, (len(table), 2 * len(vocabulary))),
        table["target"].to_numpy(),
    )


def _mine_lexicons(
    terms: np.ndarray, features: TermCounts, targets: np.ndarray
) -> list[np.ndarray]:
    """Greedily select terms that cover the remaining toxic documents, and split them into lexicons, strongest first."""
    uncovered = targets.copy()
    costs = 2.0 * features.per_column(1 - targets)
    selected = []
    costs[len(terms) :] = np.inf
    while (
        len(selected) < MINED_TERMS
        and (gains := features.per_column(uncovered) - costs).max(initial=0) > 2
    ):
        selected.append(best := gains.argmax())
        costs[best] = np.inf
        uncovered[features.rows[features.columns == best]] /= 8
    return [
        terms[indices]
        for indices in np.array_split(selected, MINED_LEXICONS)
        if len(indices)
    ]


def _compute_vote_flags(lexicons: Sequence[np.ndarray], texts: pa.Array) -> pa.Array:
    """Return a bitmask per text with one bit per voter: lexicons in the low bits, followed by patterns."""
    vocabulary = np.unique(np.concatenate(lexicons))
    counts = _count_terms(vocabulary, tokenize_lowercase(texts))
    flags = [counts.per_row(np.isin(vocabulary, lexicon)) > 0 for lexicon in lexicons]
    flags += [
        pc.match_substring_regex(texts.fill_null(""), pattern, ignore_case=True)
        for pattern in PATTERNS.values()
    ]
    return pa.array(
        sum(np.asarray(flag).astype(np.int64) << bit for bit, flag in enumerate(flags))
    )


def _unpack_flags(flags: np.ndarray, num_voters: int) -> np.ndarray:
    return (flags[:, None] >> np.arange(num_voters) & 1).astype(np.int8)


def _fit_voter_model(
    docs: DataFrame, labelled: DataFrame, flags: Column, num_voters: int
) -> LabelModel:
    combined = labelled.unionByName(docs.select("text"), allowMissingColumns=True)
    flag_counts = combined.groupBy(flags.alias("flags"), "toxic").count().toArrow()
    flag_counts = flag_counts.sort_by([("flags", "ascending"), ("toxic", "ascending")])
    labels = flag_counts["toxic"].to_numpy()
    weights = flag_counts["count"].to_numpy().astype(float)
    # Cap the total unlabelled weight at max(labelled weight, 1000) so that a large corpus does not dominate the labels.
    unlabelled = np.isnan(labels)
    weights[unlabelled] /= max(
        1, weights[unlabelled].sum() / max(weights[~unlabelled].sum(), 1000)
    )
    return fit_label_model(
        _unpack_flags(flag_counts["flags"].to_numpy(), num_voters),
        weights,
        labels,
        NUM_ABUSE_CLASSES,
    )


def _fit_classifier(
    features: TermCounts, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative weights using accelerated projected gradient descent.

    Features are first scaled by a support-weighted log-count ratio, so that regularisation is strongest for terms that
    may be spurious (Wang and Manning, "Baselines and bigrams", 2012).
    """
    num_docs, num_features = features.shape
    toxic, clean = (
        np.bincount(features.columns, probs[features.rows], num_features)
        for probs in (targets, 1 - targets)
    )
    scale = np.minimum(toxic / FULL_SUPPORT, 1) * np.log1p(toxic / (clean + 1)) / 2
    features = replace(features, values=features.values * scale[features.columns])

    # Step sizes come from a per-coordinate curvature bound. The last coordinate is the bias.
    abs_features = replace(features, values=np.abs(features.values))
    row_sums = abs_features.per_row(np.ones(num_features)) + 1
    step_sizes = 4 / (np.append(abs_features.per_column(row_sums), row_sums.sum()) + 1)
    weights = lookahead = np.zeros(num_features + 1)
    for step in range(_STEPS):
        errors = _sigmoid(features.per_row(lookahead) + lookahead[-1]) - targets
        updated = lookahead - step_sizes * np.append(
            features.per_column(errors) + _RIDGE * lookahead[:-1], errors.sum()
        )
        updated[:-1] = np.maximum(updated[:-1], 0)
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights[:-1] * scale, float(weights[-1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
