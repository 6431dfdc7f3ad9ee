"""Decode XML responses whose root has one element per record, each with one text element per field.

Spark's `from_xml` requires a known record tag and accepts trailing text after the root. Feeds change their record tag,
and a malformed response must fail its poll, so a strict parser splits the documents and Spark handles the rest.
"""

import sys
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.sources.polls import decode_payloads

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RECORDS_ARROW_TYPE = pa.list_(
    pa.struct({"tags": pa.list_(pa.string()), "texts": pa.list_(pa.string())})
)


def decode_xml(polls: DataFrame) -> DataFrame:
    """Replace `payload` with `raw_records`, or with error details if the fetch or parse failed.

    Each raw record holds its fields' `tags` (without namespace) and `texts` (null for an empty element). Both arrays
    are in reverse document order, so a lookup returns the last occurrence of a repeated tag.
    """
    return decode_payloads(
        polls, _XmlCodec, pa.field("raw_records", _RECORDS_ARROW_TYPE)
    )


def get_field_text(record: Column, tag: Column | str) -> Column:
    """Return the text of a raw record's last field with the given tag, or null if there is none."""
    return F.get(record.texts, F.array_position(record.tags, tag).cast("int") - 1)


def has_field(record: Column, tag: str) -> Column:
    return F.array_contains(record.tags, tag)


class _XmlCodec:
    errors = (ElementTree.ParseError,)

    def parse(self, payload: bytes) -> list[tuple[list[str], list[str | None]]]:
        root = ElementTree.fromstring(payload, ElementTree.XMLParser(encoding="utf-8"))
        return [
            (
                [field.tag.rpartition("}")[2] for field in fields],
                [field.text or None for field in fields],
            )
            for fields in (record[::-1] for record in root)
        ]

    def to_arrow(self, parsed: list) -> pa.Array:
        return pa.array(parsed, _RECORDS_ARROW_TYPE)
