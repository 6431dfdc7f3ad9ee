"""Arithmetic on UTC `TIMESTAMP_NTZ` values, independent of the session time zone.

`date_trunc`, `timestamp_diff` and `date_format` convert these values through the session time zone, which shifts times
that fall into a daylight saving gap. Subtraction and `timestamp_add` do not, so this module is built on those.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwarden.functions.numbers import clamp

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

_MIN_EPOCH_SECONDS = (datetime.min - EPOCH) // timedelta(seconds=1)
_MAX_EPOCH_SECONDS = (datetime.max - EPOCH) // timedelta(seconds=1)


def clock_sql(as_of: datetime | None) -> str:
    """Return SQL for `as_of`, or for the query execution time if it is None. Naive datetimes are treated as UTC."""
    if as_of is None:
        return f"timestampadd(MICROSECOND, unix_micros(current_timestamp()), {clock_sql(EPOCH)})"
    if as_of.tzinfo is not None:
        as_of = (as_of - as_of.utcoffset()).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{as_of.isoformat()}'"


def timestamp_lit(value: datetime | None) -> Column:
    """Return `clock_sql(value)` as a Column."""
    return F.expr(clock_sql(value))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def minutes_between_sql(start: str, end: str) -> str:
    """Return SQL for the fractional number of minutes from `start` to `end`."""
    return f"(double(CAST({end} - {start} AS DECIMAL(18, 6))) / 60)"


def truncate_to_seconds(timestamp: Column | str) -> Column:
    """Drop the fractional seconds from a timestamp."""
    return _to_column(timestamp) - F.make_dt_interval(
        secs=F.extract(F.lit("SECOND"), timestamp) % 1
    )


def to_epoch_seconds(timestamp: Column | str) -> Column:
    return seconds_between(timestamp_lit(EPOCH), timestamp)


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp. Feeds can send out-of-range values, which are clamped to the valid range."""
    return F.timestamp_add(
        "SECOND",
        clamp(_to_column(seconds), _MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        timestamp_lit(EPOCH),
    )


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return F.floor(to_epoch_seconds(timestamp) / bucket_seconds)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
