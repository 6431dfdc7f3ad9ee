import math
import random
from collections import Counter

import pytest

from feedwarden.llm import jobs
from feedwarden.llm.lines import drop_repeated_lines, remove_repeated_lines
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, collect_tuples, read_sample_rows

COLUMNS = ("doc_id", "n_lines", "n_removed", "text")


def count_lines(texts):
    return Counter(
        filter(
            None,
            (line.strip(" \t\v\f\r") for text in texts for line in text.split("\n")),
        )
    )


def reference_line_dedup(rows, run_lines=3, line_chars=100, line_copies=2):
    seen_runs = set()
    seen_lines = set()
    line_counts = count_lines(text for _, text in rows)
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank = [
            (i, line.strip(" \t\v\f\r"))
            for i, line in enumerate(lines)
            if line.strip(" \t\v\f\r")
        ]
        for i, line in non_blank:
            if line in seen_lines and line_counts[line] >= line_copies:
                removed.add(i)
            seen_lines.add(line)
        for first in range(len(non_blank)):
            for last in range(first, min(first + run_lines, len(non_blank))):
                run = tuple(line for _, line in non_blank[first : last + 1])
                if sum(math.ceil(len(line) / line_chars) for line in run) >= run_lines:
                    removed.update(
                        range(non_blank[first][0], non_blank[last][0] + 1)
                        if run in seen_runs
                        else ()
                    )
                    seen_runs.add(run)
        yield doc_id, len(lines), len(removed), "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )


def test_sample_matches_brute_force_line_dedup(spark, sample_dir):
    expected = reference_line_dedup(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_rows_equal(
        collect_tuples(jobs.repeated_lines(spark, sample_dir), *COLUMNS), expected
    )


def test_keeps_each_distinct_sample_line_exactly_once(spark, sample_dir):
    input_counts = count_lines(
        text for (text,) in read_sample_rows(sample_dir, "documents", "text")
    )
    output_counts = count_lines(
        row.text for row in jobs.repeated_lines(spark, sample_dir).collect()
    )
    assert_rows_equal(output_counts.items(), [(line, 1) for line in input_counts])


def test_removes_later_duplicates_regardless_of_run_length(spark):
    rows = [
        (1, "home\nabout\ncontact"),
        (2, "x\n home\r\ny"),
        (3, "about\ncontact\nz\n\nz"),
        (4, "y"),
    ]
    rows += [(5, "home\n\nabout\n\ncontact\nx\nend")]
    expected = [
        (1, 3, 0, rows[0][1]),
        (2, 3, 1, "x\ny"),
        (3, 5, 3, "z\n"),
        (4, 1, 1, ""),
        (5, 7, 6, "end"),
    ]
    docs_df = documents(spark, rows)
    assert_rows_equal(
        collect_tuples(remove_repeated_lines(docs_df), *COLUMNS), expected
    )
    assert_rows_equal(
        collect_tuples(drop_repeated_lines(docs_df), "doc_id"), [(1,), (2,), (3,), (5,)]
    )


# No line occurs 10,000 times, so in that case winnowing alone must find every line to remove.
@pytest.mark.parametrize("line_copies", [2, 150, 10_000])
@pytest.mark.parametrize("run_lines", [1, 3, 5])
def test_winnowing_finds_all_duplicate_runs_of_frequent_lines(
    spark, run_lines, line_copies
):
    rng = random.Random(run_lines)
    line_pool = [
        "a",
        "a",
        "a",
        "b",
        " b\r",
        "c",
        "d",
        "",
        " ",
        "of middling size",
        "a line of very great length",
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randrange(1, 14))))
        for doc_id in range(150)
    ]
    deduplicated_df = remove_repeated_lines(
        documents(spark, rows), run_lines, line_chars=10, line_copies=line_copies
    )
    assert_rows_equal(
        collect_tuples(deduplicated_df, *COLUMNS),
        reference_line_dedup(rows, run_lines, line_chars=10, line_copies=line_copies),
    )


LONG_TEXT = "\n".join(f"line {number}" for number in range(30_000))
EDGE_CASE_ROWS = [
    *[(1, None), (2, ""), (3, "\n\n\n"), (4, "\n\n\n"), (None, "x\na\nb\nc")],
    *[
        (5, "a\nb\nc"),
        (5, "a\nb\nc"),
        (6, "a\n\nb\nc\n"),
        (7, f"{LONG_TEXT}\nagain\n{LONG_TEXT}"),
    ],
]


def test_edge_case_rows(spark):
    expected = [
        (1, 0, 0, None),
        (2, 1, 0, ""),
        (3, 4, 0, "\n\n\n"),
        (4, 4, 0, "\n\n\n"),
        (None, 4, 3, "x"),
    ]
    expected += [
        (5, 3, 0, "a\nb\nc"),
        (5, 3, 0, "a\nb\nc"),
        (6, 5, 4, ""),
        (7, 60_001, 30_000, f"{LONG_TEXT}\nagain"),
    ]
    assert_rows_equal(
        collect_tuples(
            remove_repeated_lines(documents(spark, EDGE_CASE_ROWS)), *COLUMNS
        ),
        expected,
    )


def test_drops_only_documents_emptied_by_deduplication(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS[:-1])
    deduplicated_df = drop_repeated_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        collect_tuples(deduplicated_df, "doc_id", "removed"),
        [(doc_id, "mine") for doc_id in (1, 2, 3, 4, None, 5, 5)],
    )


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
