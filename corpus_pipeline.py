"""Build a training mix from raw documents: filter toxic content, deduplicate, decontaminate and mix the sources.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage reads the full output of the previous stage, which is materialized as Parquet. All stages but the last
preserve their input columns, including extra columns of any name. All columns are nullable, texts may be of any
length, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm import contamination, jaccard, jobs, lines
from feedwarden.session import start_session
from feedwarden.workspace import resolve_output_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on `labels`. Each row is scored on its text only."""
    return docs.filter(
        jobs.train_toxicity_model(spark, docs, sf_dir).score("text")
        < jobs.TOXICITY_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become empty.

    Texts that were already null or empty are kept, as are rows with the same id and text, which the next stage handles.
    """
    return _recompute_n_chars(lines.drop_repeated_lines(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the smallest id. Rows with no id or no words are all kept."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with `benchmark`. Rows without words are kept."""
    return contamination.drop_contaminated(
        docs, jobs.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the ordered training mix, with one row per document chunk in a block.

    Rows without words produce no chunks, and rows are deduplicated on id, source and text.
    """
    return _recompute_n_chars(jobs.plan_source_mix(docs).texts(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table. Each stage writes a table named after it to the output folder."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    output_folder = resolve_output_folder(spark, output_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_folder}/{name}.parquet")
        docs = jobs.read_corpus_table(spark, output_folder, name)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run_pipeline(start_session(), arguments.data_dir, arguments.output_dir)
