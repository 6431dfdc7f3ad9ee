"""Inspect feed contents without loading them. All public functions take raw poll deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.feeds.rail import read_train_fields, typed_train
from feedwarden.feeds.records import explode_records
from feedwarden.feeds.transit import vehicle_position
from feedwarden.functions.arrays import struct_of
from feedwarden.functions.clock import to_epoch_seconds
from feedwarden.operators.sequences import with_previous
from feedwarden.sources.gtfs_realtime import decode_gtfs_realtime, decode_unsigned
from feedwarden.sources.polls import POLL_KEY, transform_and_deduplicate

PREVIEW_RECORDS = 5


def summarize_headers(deliveries: DataFrame) -> DataFrame:
    """Return the feed timestamp, feed age at batch time and entity count of each decodable GTFS Realtime poll."""
    feed_timestamp = decode_unsigned(F.col("message.header.timestamp"), 0)

    def extract_header(polls: DataFrame) -> DataFrame:
        decoded_df = decode_gtfs_realtime(polls).filter(F.isnotnull("message"))
        return decoded_df.select(
            "poll_id",
            "endpoint_name",
            "batch_time",
            feed_timestamp.alias("feed_timestamp"),
            F.array_size("message.entity").alias("entity_count"),
            F.when(
                feed_timestamp != 0, to_epoch_seconds("batch_time") - feed_timestamp
            ).alias("feed_age_seconds"),
        )

    return transform_and_deduplicate(deliveries, extract_header)


def preview_trains(deliveries: DataFrame, limit: int = PREVIEW_RECORDS) -> DataFrame:
    """Return the code and position of the first `limit` trains in each poll."""
    first_records = F.slice("records", 1, limit).alias("records")
    polls = transform_and_deduplicate(
        deliveries, lambda df: read_train_fields(df).select(*POLL_KEY, first_records)
    )
    train = typed_train(F.struct("tags", "texts"))
    return explode_records(polls, "poll_id").select(
        "poll_id",
        "record_no",
        train.train_code.alias("record_id"),
        train.train_latitude.alias("latitude"),
        train.train_longitude.alias("longitude"),
    )


def preview_vehicles(deliveries: DataFrame, limit: int = PREVIEW_RECORDS) -> DataFrame:
    """Return the first `limit` entities in each poll. Non-vehicle entities are included with only their id set."""
    first_records = F.slice("message.entity", 1, limit).alias("records")
    polls = transform_and_deduplicate(
        deliveries,
        lambda df: decode_gtfs_realtime(df, ["vehicle"]).select(
            *POLL_KEY, first_records
        ),
    )
    position = vehicle_position(F.struct("id", "vehicle"))
    preview_columns = (
        "trip_id",
        "route_id",
        "vehicle_id",
        "latitude",
        "longitude",
        "timestamp_utc",
    )
    return explode_records(polls, "poll_id").select(
        "poll_id",
        "record_no",
        position.entity_id.alias("record_id"),
        *(
            F.when(F.isnotnull("vehicle"), position[name]).alias(name)
            for name in preview_columns
        ),
    )


def detect_schema_drift(deliveries: DataFrame) -> DataFrame:
    """Return the fields that a train feed `added` or `removed` since its previous non-empty poll."""

    def extract_field_names(polls: DataFrame) -> DataFrame:
        fields = F.array_distinct(F.flatten("records.tags")).alias("fields")
        decoded_df = read_train_fields(polls).withColumn(
            "record_count", F.array_size("records")
        )
        return decoded_df.select(
            *POLL_KEY, "endpoint_name", "polled_at", "record_count", fields
        )

    fields_df = transform_and_deduplicate(deliveries, extract_field_names).filter(
        F.col("record_count") > 0
    )
    lagged_df = with_previous(
        fields_df, ["endpoint_name"], ["polled_at", "poll_id"], "poll_id", "fields"
    )
    changes = F.concat(
        _diff_fields("fields", "previous.fields", "added"),
        _diff_fields("previous.fields", "fields", "removed"),
    )
    return lagged_df.withColumn("drift", F.explode(changes)).select(
        "poll_id",
        "drift.field_name",
        "endpoint_name",
        "batch_time",
        F.col("previous.poll_id").alias("previous_poll_id"),
        "drift.change",
    )


def _diff_fields(fields: str, other_fields: str, change_type: str) -> Column:
    names = F.array_except(fields, other_fields)
    return F.transform(
        names,
        lambda name: struct_of({"field_name": name, "change": F.lit(change_type)}),
    )
