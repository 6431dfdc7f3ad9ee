import zlib

import pyarrow as pa

import corpus_pipeline
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    collect_tuples,
    generate_text,
    words_of,
)

COLUMN_TYPES = {"lang": pa.string(), "source": pa.string(), "n_chars": pa.int64()}


def run_pipeline_on_rows(spark, data_dir, rows, labels=(), benchmark_items=()):
    doc_rows = [
        (doc_id, text, None, "web" if i % 3 else None, len(text or ""))
        for i, (doc_id, text) in enumerate(rows)
    ]
    docs_df = documents(spark, doc_rows, **COLUMN_TYPES)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(
        list(benchmark_items), "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    mix_df = corpus_pipeline.run_pipeline(spark, str(data_dir), f"{data_dir}/out")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    return stage_dfs, mix_df


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    # The abusive text is synthetic test data.
    abusive = [
        (doc_id, f"{generate_text(doc_id, 50)} you stupid idiot")
        for doc_id in range(100, 130)
    ]
    footer = "\nhome\nabout\ncontact"
    benchmark_text = generate_text("item", 20)
    clean = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(100)] + [
        (200, generate_text(200, 50) + footer)
    ]
    clean += [
        (201, None),
        (202, ""),
        (None, generate_text("no id", 40)),
        (203, generate_text("long", 100_000)),
    ]
    repeated = [(300, generate_text(300, 50) + footer), (301, clean[1][1])]
    trimmed = [(300, generate_text(300, 50))]
    duplicates = [(302, apply_random_edits(clean[2][1], 0, 2)), clean[3]]
    contaminated = [(303, f"{generate_text(303, 50)} {benchmark_text}")]
    labels = [
        (doc_id, int(doc_id >= 100))
        for doc_id in range(130)
        if zlib.crc32(b"%d" % doc_id) % 2
    ]

    stage_dfs, mix_df = run_pipeline_on_rows(
        spark,
        tmp_path,
        clean + abusive + repeated + duplicates + contaminated,
        labels,
        [(1, benchmark_text)],
    )
    expected = [
        repeated + duplicates + contaminated,
        trimmed + duplicates + contaminated,
        trimmed + contaminated,
        trimmed,
    ]
    for stage_df, remaining in zip(stage_dfs, expected):
        assert_rows_equal(collect_tuples(stage_df, "doc_id", "text"), clean + remaining)
    texts = dict(clean + trimmed)
    for chunk in mix_df.collect():
        assert (
            words_of(chunk.text)
            == words_of(texts[chunk.doc_id])[chunk.first_word :][: chunk.n_words]
        )
        assert (chunk.n_chars, chunk.row) == (len(chunk.text), "mine")
    assert (
        abs(
            sum(row.n_words for row in mix_df.collect())
            - sum(len(words_of(text)) for text in texts.values())
        )
        <= 1
    )


def test_empty_input(spark, tmp_path):
    assert run_pipeline_on_rows(spark, tmp_path, [])[1].collect() == []
