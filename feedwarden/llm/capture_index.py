"""A two-level index of the captures in a web archive: sorted lines in compressed blocks, and a sparse directory.

Each line starts with a SURT key, whose reversed host makes a domain and its subdomains sort together. The directory
holds the first line and the location of each block. It is split into one part per range partition, so neither the
driver nor a task ever loads all of it. A lookup binary-searches the directory, then reads single blocks by byte range.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, islice, takewhile
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedwarden.llm.gzip_members import Location, MemberReader, MemberWriter
from feedwarden.sinks import files

PLACEHOLDER_URL = "about:blank"

_PARTS_SCHEMA = "entry string"
_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:]*)(:[0-9]*)?([^?#]*)\??([^#]*)"
)
_BLOCK_CACHE_SIZE = 64


def escape_url(url: str | None) -> str:
    """Percent-encode everything except visible ASCII, so that the URL cannot break a header or an index line."""
    return quote(url or PLACEHOLDER_URL, safe=bytes(range(0x21, 0x7F)))


def to_surt_key(url: str | None) -> str:
    """`http://www.Example.org:80/a/?y=2&x=1#top` becomes `org,example)/a?x=1&y=2`."""
    host, port, path, query = _URL_PATTERN.match(escape_url(url).lower()).groups("")
    reversed_host = ",".join(reversed(host.strip(".").removeprefix("www.").split(".")))
    port = "" if port in (":", ":80", ":443") else port
    query = query and "?" + "&".join(sorted(query.split("&")))
    return f"{reversed_host}{port}){path.rstrip('/') or '/'}{query}"


def write_index(lines: DataFrame, root: str, lines_per_block: int) -> None:
    """Index a column of ASCII lines. The index becomes visible only once its list of parts is committed."""
    root_uri = files.to_qualified_uri(lines.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line_iter = chain.from_iterable(batch[0].to_pylist() for batch in batches)
        directory = []
        with MemberWriter(root_uri, "index/blocks-{}.cdx.gz") as block_writer:
            while block := list(islice(line_iter, lines_per_block)):
                directory.append(
                    f"{block[0]} {block_writer.append(_encode_lines(block))}"
                )
        if directory:
            with MemberWriter(
                root_uri, "index/directory-{}.idx.gz"
            ) as directory_writer:
                location = directory_writer.append(_encode_lines(directory))
            yield pa.record_batch({"entry": [f"{directory[0]} {location}"]})

    sorted_lines = lines.toDF("line").orderBy("line")
    sorted_lines.mapInArrow(write_partition, _PARTS_SCHEMA).write.parquet(
        f"{root}/index/parts.parquet"
    )


def read_parts(spark: SparkSession, root: str) -> list[str]:
    """Return the first entry and the location of each directory part. There is one part per non-empty partition."""
    return sorted(
        spark.read.schema(_PARTS_SCHEMA)
        .parquet(f"{root}/index/parts.parquet")
        .toArrow()[0]
        .to_pylist()
    )


class CaptureIndex:
    """Prefix lookups on the index from within a task. Lookups made in key order read each block only once."""

    def __init__(self, parts: Sequence[str], reader: MemberReader) -> None:
        self._parts = parts
        self._lines = lru_cache(_BLOCK_CACHE_SIZE)(
            lambda location: reader.read(location).decode().splitlines()
        )

    def starting_with(self, prefix: str) -> Iterator[str]:
        for part in _candidate_entries(self._parts, prefix):
            for block in _candidate_entries(self._lines(Location.ending(part)), prefix):
                yield from _lines_with_prefix(
                    self._lines(Location.ending(block)), prefix
                )


def _lines_with_prefix(lines: Sequence[str], prefix: str) -> Iterator[str]:
    candidates = (lines[i] for i in range(bisect_left(lines, prefix), len(lines)))
    return takewhile(lambda line: line.startswith(prefix), candidates)


def _candidate_entries(entries: Sequence[str], prefix: str) -> Iterator[str]:
    """Return the entries that start with the prefix, plus the preceding entry, whose range may hold the first match."""
    index = bisect_left(entries, prefix)
    return chain(
        entries[max(index - 1, 0) : index], _lines_with_prefix(entries, prefix)
    )


def _encode_lines(lines: Sequence[str]) -> bytes:
    return "".join(f"{line}\n" for line in lines).encode()
