"""Parse the rail feed's XML responses into typed train snapshot records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.arrays import struct_of
from feedwarden.functions.numbers import parse_decimal
from feedwarden.schemas import TRAIN_FIELDS
from feedwarden.sources.xml_records import decode_xml, get_field_text

# Each column maps to the tag of the same name without underscores, ignoring case: train_code maps to TrainCode.
XML_TAGS = {column: column.replace("_", "") for column in TRAIN_FIELDS}
COORDINATE_COLUMNS = ("train_latitude", "train_longitude")

# Not yet running, running and terminated.
TRAIN_STATES = ("N", "R", "T")


def read_trains(polls: DataFrame) -> DataFrame:
    """Replace `payload` with `records` that match the train table schema.

    Unknown fields are dropped. Missing fields and non-numeric coordinates become null.
    """
    return read_train_fields(polls).withColumn(
        "records", F.transform("records", typed_train)
    )


def read_train_fields(polls: DataFrame) -> DataFrame:
    """Replace `payload` with `records`, keeping all fields as strings and lowercasing their tags."""
    normalized_records = F.transform(
        "raw_records", lambda raw: raw.withField("tags", F.transform(raw.tags, F.lower))
    )
    return (
        decode_xml(polls).withColumn("records", normalized_records).drop("raw_records")
    )


def parse_train_state(status: Column) -> Column:
    """Return the uppercased status if it is a known train state, otherwise null."""
    return F.when(F.upper(status).isin(*TRAIN_STATES), F.upper(status))


def typed_train(record: Column) -> Column:
    """Convert a record from `read_train_fields` to the train table schema."""
    text_fields = {
        column: get_field_text(record, tag) for column, tag in XML_TAGS.items()
    }
    coordinates = {
        column: parse_decimal(text_fields[column], TRAIN_FIELDS[column])
        for column in COORDINATE_COLUMNS
    }
    return struct_of({**text_fields, **coordinates})
