"""Dry runs that inspect train polls and write files for manual review without loading any tables."""

from contextlib import AbstractContextManager
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.feeds.rail import COORDINATE_COLUMNS, XML_TAGS, read_train_fields
from feedwarden.feeds.records import explode_records
from feedwarden.functions.arrays import struct_of
from feedwarden.ingest.intake import get_batch_dates, reconcile_polls, taken_in
from feedwarden.ingest.kinds import RAIL
from feedwarden.quality import checks
from feedwarden.quality.checks import Check
from feedwarden.sinks.archive import PayloadArchive
from feedwarden.sinks.csv_files import export_csv, write_csv
from feedwarden.sources.polls import POLL_KEY
from feedwarden.sources.xml_records import decode_xml, get_field_text, has_field
from feedwarden.workspace import cached

REQUIRED_COLUMNS = tuple(column for column in XML_TAGS if column != "public_message")


def _is_field_present(column: str, records: Column) -> Column:
    return F.exists(records, lambda record: has_field(record, XML_TAGS[column]))


def _missing_column_check(column: str) -> Check:
    def is_column_missing(records: Column) -> Column:
        return checks.has_records(records) & ~_is_field_present(column, records)

    return Check(
        f"missing_column_{column}",
        "fail",
        f"No record has the field {column}",
        lambda _: F.lit(1),
        is_column_missing,
    )


def _check_if_present(column: str, check: Check) -> Check:
    return replace(check, applies=partial(_is_field_present, column))


# Unlike the loader, the validator distinguishes a missing field from empty values and checks coordinates as strings.
VALIDATION_CHECKS = (
    checks.TOTAL_ROWS,
    checks.EMPTY_RAIL_POLL,
    *(_missing_column_check(column) for column in REQUIRED_COLUMNS),
    _check_if_present("train_code", checks.MISSING_TRAIN_CODE),
    _check_if_present("train_code", checks.DUPLICATE_TRAIN_CODE),
    *(
        _check_if_present(coordinate, checks.missing_field_check(coordinate))
        for coordinate in COORDINATE_COLUMNS
    ),
    _check_if_present("train_status", checks.UNEXPECTED_TRAIN_STATUS),
)


def validate_train_polls(deliveries: DataFrame, output_dir: str) -> DataFrame:
    """Validate train polls and return the check results.

    Writes the payloads to `archive`, the records with their seven known fields to `validated_records.csv`, one row per
    additional field to `extra_fields.csv`, and the check results to `validation_checks.csv`.
    """
    with _archive_polls(deliveries, output_dir) as polls, cached(
        read_train_fields(polls)
    ) as decoded_df:
        parsed_df = decoded_df.withColumn(
            "records", F.transform("records", _with_text_columns)
        )
        write_csv(
            explode_records(parsed_df, *POLL_KEY).drop("tags"),
            f"{output_dir}/validated_records.csv",
        )
        extra_tags = F.array_except("tags", F.lit(list(XML_TAGS.values())))
        write_csv(
            _explode_fields(
                explode_records(decoded_df, *POLL_KEY), F.explode(extra_tags)
            ),
            f"{output_dir}/extra_fields.csv",
        )
        results_df = explode_records(
            parsed_df, *POLL_KEY, records=checks.check_results(VALIDATION_CHECKS)
        )
        columns = (
            "poll_id",
            "check_name",
            "batch_time",
            "issue_count",
            "status",
            "details",
        )
        return export_csv(
            results_df.select(*columns), f"{output_dir}/validation_checks.csv"
        )


def export_raw_trains(deliveries: DataFrame, output_dir: str) -> DataFrame:
    """Export train polls with all their fields, and return one row per exported value.

    Writes the payloads to `archive`, and one row per record field to `raw_records.csv`, keeping the original tag. A
    record without fields produces one row with a null tag.
    """
    with _archive_polls(deliveries, output_dir) as polls:
        records = explode_records(decode_xml(polls), "poll_id", records="raw_records")
        fields_df = _explode_fields(records, F.explode_outer(F.array_distinct("tags")))
        return export_csv(fields_df, f"{output_dir}/raw_records.csv").dropna(
            subset="field_value"
        )


def _archive_polls(
    deliveries: DataFrame, output_dir: str
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that yields the deduplicated polls. Their payloads are archived by the time it exits."""
    archive = PayloadArchive(deliveries.sparkSession, output_dir, RAIL.name)
    return taken_in(
        reconcile_polls(deliveries, archive.facts(get_batch_dates(deliveries))), archive
    )


def _explode_fields(records: DataFrame, exploded_tag: Column) -> DataFrame:
    """Unpivot raw records into `tag` and `field_value` rows, so the schema does not depend on the feed's tags."""
    value = get_field_text(F.struct("tags", "texts"), F.col("tag"))
    return (
        records.withColumn("tag", exploded_tag)
        .withColumn("field_value", value)
        .drop("tags", "texts")
    )


def _with_text_columns(record: Column) -> Column:
    return struct_of(
        {
            "tags": record.tags,
            **{column: get_field_text(record, tag) for column, tag in XML_TAGS.items()},
        }
    )
