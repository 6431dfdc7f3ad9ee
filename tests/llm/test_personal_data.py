"""All addresses and numbers in these tests are synthetic or published examples."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from feedwarden.llm import jobs
from feedwarden.llm.personal_data import find_personal_data, mask_spans
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, collect_tuples, read_sample_rows


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_luhn_valid(match):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19 and is_luhn_valid(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_summary(doc_id, text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    serialized = ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )
    counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
    return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()


def assert_summary_matches_reference(spark, data_dir):
    expected = [
        reference_summary(*row)
        for row in read_sample_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert_rows_equal(
        collect_tuples(jobs.personal_data_spans(spark, data_dir).drop("spans"), "*"),
        expected,
    )


def detect_personal_data(spark, *texts):
    docs_df = documents(spark, enumerate(texts)).orderBy("doc_id")
    return [
        row[0] for row in docs_df.select(find_personal_data(F.col("text"))).collect()
    ]


def test_sample_matches_reference(spark, sample_dir):
    assert_summary_matches_reference(spark, sample_dir)


def test_fuzzed_and_edge_case_texts_match_reference(spark, tmp_path):
    rng = random.Random(7)
    fragments = [
        *"@.-+_ ()é😀a1",
        "255",
        "256",
        "007",
        "b.c",
        "x@y.z",
        "1.2.3",
        "4111 1111",
        "11111111",
        "+44 20 7946 0",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(2000)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "a" * 3000 + "@",
        "1" * 3000,
        "0" * 30 + "1.2.3.4",
        "é a@b.cd 1.1.1.1 " * 20_000,
    ]
    documents(spark, [*enumerate(texts), (0, texts[0]), (None, "a@b.c")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_summary_matches_reference(spark, str(tmp_path))


def test_megabyte_inputs_do_not_hang_or_overflow_stack(spark):
    texts = [
        "a" * 10**6 + " @",
        "1" * 10**6,
        "+1" + " 1" * 10**6,
        "1:" * 10**6,
        "x@" + "a." * 10**6 + "a",
    ]
    assert [len(spans) for spans in detect_personal_data(spark, *texts)] == [
        0,
        0,
        0,
        0,
        1,
    ]


def test_validates_iban_ipv6_and_ssn(spark):
    valid = "GB82 WEST 1234 5698 7654 32, DE89370400440532013000, 2001:db8::8a2e:370:7334, ssn 078-05-1120"
    invalid = (
        "GB82 WEST 1234 5698 7654 33, DE89370400440532013001, 12:30:45, ssn 000-05-1120"
    )
    kinds = [
        [span.kind for span in spans]
        for spans in detect_personal_data(spark, valid, invalid)
    ]
    assert kinds == [["iban", "iban", "ipv6", "ssn"], []]


def test_context_words_adjust_score(spark):
    texts = [
        "10.0.0.1",
        "Server 10.0.0.1",
        "10.0.0.1 is the version",
        "server" + " " * 50 + "10.0.0.1",
    ]
    texts += ["202-555-0142", "call 202-555-0142", "call +1 202-555-0142"]
    scores = [
        [span.score for span in spans] for spans in detect_personal_data(spark, *texts)
    ]
    assert scores == [[60], [90], [40], [60], [], [60], [90]]


def test_masking_covers_overlapping_spans(spark):
    texts = [
        None,
        "",
        "clean",
        "😀 a@b.cd é 1.2.3.4",
        "x@1.2.3.4.org!",
        "+1 202.55.50.142x",
    ]
    docs_df = documents(spark, enumerate(texts)).orderBy("doc_id")
    masked_df = docs_df.select(
        mask_spans(F.col("text"), find_personal_data(F.col("text")))
    )
    assert [row[0] for row in masked_df.collect()] == [
        None,
        "",
        "clean",
        "😀 <EMAIL> é <IP>",
        "<EMAIL>!",
        "<PHONE>x",
    ]


def test_plan_has_no_python_udf_or_shuffle(spark, small_dir, capsys):
    jobs.personal_data_spans(spark, small_dir).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_empty_input(spark):
    assert detect_personal_data(spark) == []
