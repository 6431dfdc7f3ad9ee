import gzip
import hashlib
import re

import pytest

from feedwarden.llm import jobs
from feedwarden.llm.capture_index import CaptureIndex, read_parts, to_surt_key
from feedwarden.llm.gzip_members import MemberReader
from feedwarden.llm.warc import read_captures, read_pages, write_archive
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    collect_tuples,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def reference_records(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        canonical_id = max(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        is_revisit = len(payload) >= 1000 and page_id != canonical_id
        yield page_id, payload, *(
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )


def assert_round_trip(spark, rows, root):
    actual = collect_tuples(
        read_pages(create_pages_df(spark, rows), root),
        "page_id",
        "payload",
        "record_type",
        "refers_to",
    )
    assert_rows_equal(actual, reference_records(rows))


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    """Write a skewed archive in which a third of the pages share a URL and another third share a payload."""
    urls = [
        f"http://{('www', 'blog')[page_id % 2]}.site{page_id % 7}.example/{page_id}"
        for page_id in range(600)
    ]
    urls[::3] = ["http://hot.example/"] * 200
    rows = [
        (page_id, url, generate_text(0 if page_id % 3 == 1 else page_id, 200))
        for page_id, url in enumerate(urls)
    ]
    root = tmp_path_factory.mktemp("crawl")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        write_archive(
            create_pages_df(spark, rows), str(root), block_lines=8, file_bytes=20_000
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return rows, root


def test_sample_round_trip(spark, sample_dir):
    expected = reference_records(
        read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    )
    expected = [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *rest)
        for page_id, payload, *rest in expected
    ]
    assert_rows_equal(
        collect_tuples(jobs.archived_pages(spark, sample_dir), "*"), expected
    )


def test_reads_pages_across_files_blocks_and_index_parts(spark, crawl):
    rows, root = crawl
    assert len(read_parts(spark, str(root))) > 1
    assert_round_trip(spark, rows, str(root))


def test_files_are_standard_gzip_with_valid_warc_framing(crawl):
    record_types = []
    for file in (crawl[1] / "warc").iterdir():
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            record_types.append(
                (re.search(rb"WARC-Type: (\w+)", header)[1], length > 1000)
            )
            remaining = remaining[length + 4 :]
    assert (
        record_types.count((b"response", True)),
        record_types.count((b"revisit", False)),
    ) == (400, 200)


def test_prefix_lookup_matches_url_host_or_subdomains(spark, crawl):
    rows, root = crawl
    url_substrings = {
        "example,hot)/ ": "hot.",
        "example,site3)": "www.site3",
        "example,site3,": "blog.site3",
        "a": "?",
    }
    for prefix, substring in url_substrings.items():
        captures_df = read_captures(spark.createDataFrame([(prefix,)]), str(root))
        assert sorted(row.page_id for row in captures_df.collect()) == [
            page_id for page_id, url, _ in rows if substring in url
        ]


def test_lookup_reads_at_most_two_index_parts_and_two_blocks(spark, crawl, monkeypatch):
    rows, root = crawl
    parts = read_parts(spark, str(root))
    original_read = MemberReader.read
    read_calls = []
    monkeypatch.setattr(
        MemberReader,
        "read",
        lambda self, location: read_calls.append(location)
        or original_read(self, location),
    )
    for page_id, url, _ in rows[::17]:
        read_calls.clear()
        with MemberReader(str(root)) as reader:
            assert (
                len(
                    list(
                        CaptureIndex(parts, reader).starting_with(
                            f"{to_surt_key(url)} {page_id} "
                        )
                    )
                )
                == 1
            )
        assert 2 <= len(read_calls) <= 4


def test_surt_key_canonicalizes_urls():
    assert (
        to_surt_key("http://user@www.Example.org:80/a/?y=2&x=1#top")
        == "org,example)/a?x=1&y=2"
    )
    assert to_surt_key("https://m.example.org:8443") == "org,example,m:8443)/"
    assert to_surt_key("http://[::1]/é b\n") == "[::1])/%c3%a9%20b%0a"


def test_edge_case_rows(spark, tmp_path):
    # Inject a synthetic header and record to test WARC framing.
    forged_url = "x\r\nWARC-Type: revisit"
    forged_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, forged_url, forged_html),
        (-4, "http://a.example/é", "😀" * 1_000_000),
    ]
    rows += [
        (5, "a", "x" * 999),
        (6, "a", "x" * 999),
        (7, "b", "é" * 500),
        (None, "c", "é" * 500),
    ]
    rows += [
        (8, None, "é" * 500),
        (8, None, "é" * 500),
        (None, "d", "z" * 1000),
        (None, "e", "z" * 1000),
    ]
    write_archive(create_pages_df(spark, rows), str(tmp_path))
    assert_round_trip(spark, rows, str(tmp_path))


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_archive(create_pages_df(spark, []), str(tmp_path))
    assert (
        read_pages(create_pages_df(spark, [(1, "a", "b")]), str(tmp_path)).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_archive(create_pages_df(spark, []), str(tmp_path))
