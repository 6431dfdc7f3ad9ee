"""Data quality checks that count the invalid records in a poll. Checks never drop or modify records.

Each check is a column expression over the poll's records array, so a whole suite runs in one pass without a shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwarden.feeds.rail import COORDINATE_COLUMNS, parse_train_state
from feedwarden.functions.arrays import count_duplicates, count_matching, struct_of
from feedwarden.functions.text import is_blank
from feedwarden.schemas import STOP_TIME_KEY

RecordsExpression = Callable[[Column], Column]


def has_records(records: Column) -> Column:
    return F.array_size(records) > 0


@dataclass(frozen=True)
class Check:
    """A data quality check that logs `count` for each poll where `applies` is true.

    The status is `severity` if the count is positive and `pass` otherwise. An `info` check always logs `info`.
    """

    name: str
    severity: str
    details: str
    count: RecordsExpression
    applies: RecordsExpression = has_records


def empty_poll_check(name: str) -> Check:
    """Build a check that fails empty polls. It is not logged for other polls."""
    return Check(
        name,
        "fail",
        "The poll holds no records",
        lambda _: F.lit(1),
        lambda records: ~has_records(records),
    )


def missing_field_check(
    field: str,
    severity: str = "warning",
    is_missing: Callable[[Column], Column] = is_blank,
) -> Check:
    def count_missing(records: Column) -> Column:
        return count_matching(records, lambda record: is_missing(record[field]))

    return Check(
        f"missing_{field}", severity, f"Records without a usable {field}", count_missing
    )


def duplicate_check(name: str, key_fields: Sequence[str]) -> Check:
    """Build a check that counts records with duplicate `key_fields`, including the first occurrence."""

    def count_duplicate_keys(records: Column) -> Column:
        return count_duplicates(
            F.transform(
                records,
                lambda record: struct_of({key: record[key] for key in key_fields}),
            )
        )

    return Check(
        name,
        "warning",
        f"Records that share their {', '.join(key_fields)} with another",
        count_duplicate_keys,
    )


def _count_unexpected_states(records: Column) -> Column:
    return count_matching(
        records, lambda record: parse_train_state(record.train_status).isNull()
    )


TOTAL_ROWS = Check(
    "total_rows", "info", "Records in the poll", F.array_size, F.isnotnull
)
EMPTY_RAIL_POLL = empty_poll_check("empty_api_response")
MISSING_TRAIN_CODE = missing_field_check("train_code", "fail")
DUPLICATE_TRAIN_CODE = duplicate_check("duplicate_train_code", ["train_code"])
UNEXPECTED_TRAIN_STATUS = Check(
    "unexpected_train_status",
    "warning",
    "Records in no known state",
    _count_unexpected_states,
)

RAIL_CHECKS = (
    TOTAL_ROWS,
    EMPTY_RAIL_POLL,
    MISSING_TRAIN_CODE,
    DUPLICATE_TRAIN_CODE,
    *(
        missing_field_check(coordinate, is_missing=F.isnull)
        for coordinate in COORDINATE_COLUMNS
    ),
    UNEXPECTED_TRAIN_STATUS,
)

REQUIRED_TRIP_IDS = ("trip_id", "route_id", "stop_id")
DUPLICATE_STOP_TIME = duplicate_check("duplicate_trip_stop_time", STOP_TIME_KEY)

TRIP_CHECKS = (
    TOTAL_ROWS,
    empty_poll_check("empty_feed_response"),
    *(missing_field_check(field) for field in REQUIRED_TRIP_IDS),
    DUPLICATE_STOP_TIME,
)


def check_results(suite: Sequence[Check]) -> Column:
    """Return an array of results for the checks that apply to a poll's `records`. No checks apply to a failed poll."""
    records = F.col("records")
    raw_results = (
        struct_of(
            {
                "check_name": F.lit(check.name),
                "issue_count": F.when(check.applies(records), check.count(records)),
                "status": F.lit(check.severity),
                "details": F.lit(check.details),
            }
        )
        for check in suite
    )

    def resolve_status(result: Column) -> Column:
        passed = (result.issue_count == 0) & (result.status != "info")
        return result.withField(
            "status", F.when(passed, "pass").otherwise(result.status)
        )

    return F.transform(
        F.filter(F.array(*raw_results), lambda result: result.issue_count.isNotNull()),
        resolve_status,
    )
