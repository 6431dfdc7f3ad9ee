"""Builders for small, synthetic test tables and payloads."""

import struct
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedwarden.schemas import Table

START_TIME = datetime(2025, 3, 3, 10)
START_EPOCH_SECONDS = 1_740_996_000

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(10,6)": pa.decimal128(10, 6),
}
_DEFAULT_VALUES = {
    "batch_id": 1,
    "source_name": "rail",
    "endpoint_name": "feed",
    **dict.fromkeys(["batch_time", "created_at", "polled_at", "landed_at"], START_TIME),
}


def minute(number: float) -> datetime:
    return START_TIME + timedelta(minutes=number)


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with sequential keys from 1 and defaults for non-null columns, unless a row sets them."""
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in table.columns.items()}
    )
    return pa.Table.from_pylist(
        [{**_DEFAULT_VALUES, table.key: key, **row} for key, row in enumerate(rows, 1)],
        schema,
    )


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def append_rows(
    data_dir: Path, table: Table, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append rows to a table in `data_dir` as a new Parquet file."""
    table_dir = data_dir / table.folder
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores dot-prefixed files, so a running stream never reads a partially written file.
    temp_path = table_dir / ".draft"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows), temp_path
    )
    temp_path.rename(table_dir / f"{uuid.uuid4()}.parquet")


def make_train_xml(*trains: Mapping[str, str]) -> str:
    fields = (
        "".join(f"<{tag}>{escape(text)}</{tag}>" for tag, text in train.items())
        for train in trains
    )
    return f"<TrainList>{''.join(f'<Train>{content}</Train>' for content in fields)}</TrainList>"


def encode(message: Mapping[int, object]) -> bytes:
    """Encode field numbers and values as protobuf. Dicts are messages, lists are repeated fields and None is unset."""
    encoded = b""
    for number, values in message.items():
        for value in values if isinstance(values, list) else [values]:
            if isinstance(value, int):
                encoded += _encode_varint(number << 3) + _encode_varint(value % 2**64)
            elif isinstance(value, float):
                encoded += _encode_varint(number << 3 | 5) + struct.pack("<f", value)
            elif value is not None:
                body = (
                    encode(value)
                    if isinstance(value, dict)
                    else value.encode() if isinstance(value, str) else value
                )
                encoded += (
                    _encode_varint(number << 3 | 2) + _encode_varint(len(body)) + body
                )
    return encoded


def make_trip_feed(*trips: tuple[str, Iterable[str]]) -> bytes:
    """Build a trip updates feed for route R from `(trip_id, stop_ids)` pairs."""
    updates = [
        {1: {1: trip_id, 5: "R"}, 2: [{4: stop_id} for stop_id in stop_ids]}
        for trip_id, stop_ids in trips
    ]
    return encode({2: [{1: "entity", 3: update} for update in updates]})


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
