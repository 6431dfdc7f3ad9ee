"""Jobs that run the corpus operators on a data folder, each returning one summary row per input row.

The folder contains Parquet tables named `<name>.parquet`:

    documents    doc_id, text, lang, source
    labels       doc_id, toxic
    benchmark    item_id, text
    embeddings   vec_id, embedding, label
    pages        page_id, url, html
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.functions.arrays import count_matching
from feedwarden.llm import (
    contamination,
    embeddings,
    jaccard,
    language,
    lines,
    mixing,
    personal_data,
    substrings,
    toxicity,
    warc,
)
from feedwarden.workspace import resolve_output_folder

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7
CORE_PII_KINDS = ("email", "ip", "card", "phone")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, cycling source weights through 5, 2 and 1."""
    return plan_source_mix(read_corpus_table(spark, data_dir, "documents")).usage()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, folds=4)
    model = language.fit_language_model(docs.filter(~is_held_out))
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.predict("text").alias("best")
    )
    return predictions.select(
        "doc_id", "held_out", F.col("best.lang").alias("lang_pred"), "best.score"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component within its label, at cosine similarity >= 0.98."""
    return embeddings.cluster_by_cosine(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's link count and cluster, at Jaccard similarity >= 0.8 over five-word shingles."""
    return jaccard.cluster_by_jaccard(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicate 35-word windows, and hash the remaining words."""
    deduplicated = substrings.remove_repeated_passages(_read_texts(spark, data_dir))
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}+|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear earlier in the corpus, and count the lines removed from each document."""
    return lines.remove_repeated_lines(_read_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest for the four core kinds."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            count_matching(F.col("spans"), lambda span: span.kind == kind)
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    spans_df = _read_texts(spark, data_dir).select(
        "doc_id", personal_data.find_personal_data(F.col("text")).alias("spans")
    )
    digest = F.sha2(
        format_spans(F.filter("spans", lambda span: span.kind.isin(*CORE_PII_KINDS))),
        256,
    )
    all_spans = format_spans(F.col("spans")).alias("spans")
    return spans_df.select(
        "doc_id",
        *map(count_spans, CORE_PII_KINDS),
        digest.alias("base_sha256"),
        all_spans,
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a new WARC archive, then read each page back and return its record metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    root = resolve_output_folder(spark, output_dir)
    warc.write_archive(pages, root)
    size = F.length("payload").cast("bigint").alias("payload_bytes")
    digest = F.sha1("payload").alias("payload_digest")
    return warc.read_pages(pages, root).select(
        "page_id", size, digest, "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. A third of them are held out of training to measure accuracy."""
    docs = _read_texts(spark, data_dir)
    score = train_toxicity_model(spark, docs, data_dir).score("text")
    scored = docs.select(
        "doc_id", _in_toxicity_test_fold().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 13-grams from benchmark items, and hash the matching item ids."""
    overlap_df = contamination.find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    item_count = F.size("item_ids").cast("bigint").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return overlap_df.select(
        "doc_id", "n_words", "n_hit", item_count, digest, "contaminated"
    )


def plan_source_mix(docs: DataFrame) -> mixing.MixPlan:
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(
        docs.filter(~_in_toxicity_test_fold()),
        read_corpus_table(spark, data_dir, "labels"),
    )


def _in_toxicity_test_fold() -> Column:
    return _in_fold(1, folds=3)


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
