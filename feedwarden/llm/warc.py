"""Write web pages to WARC 1.1 archives and look up individual captures through an index.

    warc/*.warc.gz      the records, each in a separate gzip member so that it can be read by byte range
    index/              the capture index, with lines of `url_key page_id digest record_type file offset length`

Payloads are deduplicated: a shared payload is stored once, and the other pages get revisit records that refer to it.
"""

import base64
import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedwarden.llm.capture_index import (
    CaptureIndex,
    read_parts,
    escape_url,
    to_surt_key,
    write_index,
)
from feedwarden.llm.gzip_members import Location, MemberReader, MemberWriter
from feedwarden.sinks import files
from feedwarden.workspace import working_tables

# Profile URI that the WARC standard defines for a revisit whose payload is identical to that of another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURE_TYPES = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload": pa.binary(),
}
_BATCH_BYTES, _CACHED_RECORDS = 8 << 20, 16
_NULL_ID = "-"


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields and HTTP response body."""

    fields: dict[str, str]
    payload: bytes

    def to_bytes(self) -> bytes:
        """Serialise the record. Revisit records include the HTTP header but omit the body."""
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        block = block % len(self.payload) + (
            self.payload if self.fields["WARC-Type"] == "response" else b""
        )
        fields = {
            **self.fields,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)

    @classmethod
    def parse(cls, content: bytes) -> "Record":
        header, _, rest = content.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        return cls(
            fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        )


def write_archive(
    pages: DataFrame,
    root: str,
    revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    block_lines: int = 1000,
    file_bytes: int = 1 << 30,
) -> None:
    """Write and index one WARC record per row of `page_id`, `url` and `html`.

    `root` must be a new directory on storage shared by the executors. Identical payloads of at least `revisit_bytes`
    are deduplicated: the page with the largest id is written as the response and the others as revisits. Smaller
    payloads are always responses. A failed task may leave an orphaned file that the index does not reference.

    Null html becomes an empty payload, and a null or empty URL becomes `about:blank`. Null ids sort lowest. Rows that
    tie for the largest id are all responses, and duplicate rows produce duplicate records. Payload size is not
    limited, other columns are ignored, and empty input produces an empty archive.
    """
    spark = pages.sparkSession
    warc_date = (captured_at or datetime.now(timezone.utc)).strftime(
        "%Y-%m-%dT%H:%M:%SZ"
    )
    if files.exists(spark, f"{root}/index"):
        raise FileExistsError(f"{root} already holds an archive.")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    records = records.withColumn("digest", F.sha1("payload"))
    root_uri = files.to_qualified_uri(spark, root)

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with MemberWriter(root_uri, "warc/pages-{}.warc.gz", file_bytes) as writer:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "line": [
                            _write_record(writer, warc_date, **page)
                            for page in batch.to_pylist()
                        ]
                    }
                )

    with working_tables(spark, "archive") as materialise:
        by_digest = records.where(F.length("payload") >= revisit_bytes).groupBy(
            "digest"
        )
        originals = by_digest.agg(
            F.max(F.struct("page_id", "url")).alias("stored"),
            F.count("*").alias("pages"),
        )
        originals = materialise(originals.where("pages > 1").select("digest", "stored"))
        with_originals = records.join(originals, "digest", "left")
        write_index(
            materialise(with_originals.mapInArrow(write_records, "line string")),
            root,
            block_lines,
        )


def read_pages(pages: DataFrame, root: str) -> DataFrame:
    """Read the captures for the given `url` and `page_id` pairs. The output schema matches `read_captures`."""

    @F.arrow_udf("string")
    def to_prefix(urls: pa.Array, page_ids: pa.Array) -> pa.Array:
        return pa.array(
            map(_page_key, urls.to_pylist(), page_ids.to_pylist()), pa.string()
        )

    return read_captures(pages.select(to_prefix("url", "page_id")), root)


def read_captures(prefixes: DataFrame, root: str) -> DataFrame:
    """Look up each distinct prefix in the index and read the matching records.

    A SURT key followed by a space matches all captures of a URL, `org,example)` matches a host, and `org,example,`
    matches its subdomains. Each capture has a `page_id`, `url`, `record_type` and full `payload`. A revisit's payload
    is resolved from the page that it `refers_to`. The read fails if a payload does not match its digest.
    """
    spark = prefixes.sparkSession
    index_parts = read_parts(spark, root)
    root_uri = files.to_qualified_uri(spark, root)

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with MemberReader(root_uri) as reader:
            index = CaptureIndex(index_parts, reader)
            lines = (
                line
                for batch in batches
                for key in batch[0].to_pylist()
                for line in index.starting_with(key)
            )
            # Cache records so that a payload shared by many pages is not fetched again for each revisit.
            read_record = lru_cache(_CACHED_RECORDS)(
                lambda line: Record.parse(reader.read(Location.ending(line)))
            )
            yield from _to_record_batches(
                _read_capture(index, read_record, line) for line in lines
            )

    # Fix the partition count: keys are tiny compared with their records, so AQE must not size partitions by them.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_keys = (
        prefixes.toDF("prefix")
        .repartitionByRange(num_partitions, "prefix")
        .distinct()
        .sortWithinPartitions("prefix")
    )
    return sorted_keys.mapInArrow(
        read_records, from_arrow_schema(pa.schema(_CAPTURE_TYPES))
    )


def _page_key(url: str | None, page_id: int | None) -> str:
    return f"{to_surt_key(url)} {_NULL_ID if page_id is None else page_id} "


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{_NULL_ID if page_id is None else page_id}:{digest}>"


def _page_id(record_id: str) -> int | None:
    raw_id = record_id.split(":")[2]
    return None if raw_id == _NULL_ID else int(raw_id)


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _write_record(
    writer: MemberWriter,
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    stored: dict,
) -> str:
    """Write one page as a response or revisit record and return its index line."""
    digest = _format_digest(bytes.fromhex(digest))
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": escape_url(url),
        "WARC-Payload-Digest": digest,
    }
    if stored and stored["page_id"] != page_id:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(stored["page_id"], digest),
            "WARC-Refers-To-Target-URI": escape_url(stored["url"]),
            "WARC-Refers-To-Date": date,
        }
    location = writer.append(Record(fields, payload).to_bytes())
    return f"{_page_key(url, page_id)}{digest} {fields['WARC-Type']} {location}"


def _read_capture(
    index: CaptureIndex, read_record: Callable[[str], Record], line: str
) -> dict:
    record = response = read_record(line)
    digest = record.fields["WARC-Payload-Digest"]
    refers_to = None
    if record.fields["WARC-Type"] == "revisit":
        refers_to = _page_id(record.fields["WARC-Refers-To"])
        key = _page_key(record.fields["WARC-Refers-To-Target-URI"], refers_to)
        response = read_record(next(index.starting_with(f"{key}{digest} response")))
    if _format_digest(hashlib.sha1(response.payload).digest()) != digest:
        raise ValueError(f"The payload does not match its digest: {line}")
    return {
        "page_id": _page_id(record.fields["WARC-Record-ID"]),
        "url": record.fields["WARC-Target-URI"],
        "record_type": record.fields["WARC-Type"],
        "refers_to": refers_to,
        "payload": response.payload,
    }


def _to_record_batches(captures: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(_CAPTURE_TYPES)
    batch = []
    batch_bytes = 0
    for capture in captures:
        batch.append(capture)
        batch_bytes += len(capture["payload"]) + len(capture["url"])
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)
