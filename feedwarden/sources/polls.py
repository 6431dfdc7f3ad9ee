"""Deduplicate raw polls (one row per delivery of a feed response) and decode their payloads on the executors."""

import sys
from collections.abc import Callable, Iterator
from typing import Any, Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from feedwarden.functions.clock import truncate_to_seconds

# Pickle the decoding code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POLL_KEY = ("batch_time", "poll_id")

# Parsed payloads take many times their raw size in memory, so limit how many bytes are parsed at a time.
CHUNK_BYTES = 1 << 20


class Codec(Protocol):
    """Parses individual payloads and converts the results (None if missing or unparseable) to an Arrow array."""

    errors: tuple[type[Exception], ...]

    def parse(self, payload: bytes) -> Any: ...

    def to_arrow(self, parsed: list[Any]) -> pa.Array: ...


def with_batch_time(deliveries_df: DataFrame) -> DataFrame:
    """Add `batch_time` and `batch_date`, derived from the poll time regardless of when the poll arrived."""
    time_columns = {
        "batch_time": truncate_to_seconds("polled_at"),
        "batch_date": F.to_date("polled_at"),
    }
    return deliveries_df.withColumns(time_columns).drop("landed_at")


def deduplicate_polls(deliveries_df: DataFrame) -> DataFrame:
    """Add `batch_time` and `batch_date`, then deduplicate deliveries to one row per poll."""
    return with_batch_time(deliveries_df).dropDuplicates(list(POLL_KEY))


def transform_and_deduplicate(
    deliveries_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform`, which must reduce each poll to at most one small row that retains the `POLL_KEY`.

    Deduplication runs afterwards, so payloads are decoded where they are read and are never shuffled.
    """
    return transform(with_batch_time(deliveries_df)).dropDuplicates(list(POLL_KEY))


def decode_payloads(
    polls_df: DataFrame, codec_factory: Callable[[], Codec], output_field: pa.Field
) -> DataFrame:
    """Replace `payload` and `fetch_error` with the decoded `output_field`, `failure_stage` and `error_message`.

    The failure stage is `fetch` if the payload is missing and `parse` if it is malformed. A failed poll gets an error
    message instead of decoded content, and never fails the task.
    """
    polls_df = polls_df.withColumns(
        {"payload": F.col("payload").cast("binary"), "answered": F.isnotnull("payload")}
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_factory()
        for chunk in _split_batches(batches):
            parsed, errors = zip(
                *(
                    _try_parse(codec, payload)
                    for payload in chunk["payload"].to_pylist()
                )
            )
            yield (
                chunk.drop_columns("payload")
                .append_column(output_field, codec.to_arrow(list(parsed)))
                .append_column("parse_error", pa.array(errors, pa.string()))
            )

    schema = (
        polls_df.drop("payload")
        .schema[:]
        .add(output_field.name, from_arrow_type(output_field.type))
    )
    decoded_df = polls_df.mapInArrow(
        decode_batches, schema.add("parse_error", "string")
    )
    fetch_error_message = F.coalesce(
        F.nullif("fetch_error", F.lit("")), F.lit("The fetch gave no payload")
    )
    failure_columns = {
        "failure_stage": F.when(~F.col("answered"), "fetch").when(
            F.isnotnull("parse_error"), "parse"
        ),
        "error_message": F.when(F.col("answered"), F.col("parse_error")).otherwise(
            fetch_error_message
        ),
    }
    return decoded_df.withColumns(failure_columns).drop(
        "answered", "fetch_error", "parse_error"
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_per_chunk = max(1, batch.num_rows * CHUNK_BYTES // max(1, batch.nbytes))
        for offset in range(0, batch.num_rows, rows_per_chunk):
            yield batch.slice(offset, rows_per_chunk)


def _try_parse(codec: Codec, payload: bytes | None) -> tuple[Any, str | None]:
    if payload is None:
        return None, None
    try:
        return codec.parse(payload), None
    except codec.errors as error:
        return None, f"Unreadable payload: {error}"
