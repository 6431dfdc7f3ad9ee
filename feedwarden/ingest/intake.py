"""Ingest delivered polls with a single shuffle and a single write per payload.

Deliveries are unioned with the keys of already stored polls and range-partitioned by time. This co-locates each poll
with its duplicates and its stored state, so no join is needed. The deduplicated polls are written once and decoded from
those files, which are then added to the archive.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.ingest.ids import with_row_position
from feedwarden.operators.groups import union_by_name
from feedwarden.sinks import files
from feedwarden.sinks.archive import PayloadArchive
from feedwarden.sources.polls import with_batch_time

FEED_SECOND_KEY = ("batch_time", "endpoint_name")
_POLL_IDENTITY_KEY = (*FEED_SECOND_KEY, "poll_id")


def get_batch_dates(deliveries: DataFrame) -> list[str]:
    return files.collect_partition_values(with_batch_time(deliveries), "batch_date")


def reconcile_polls(deliveries: DataFrame, *flag_dfs: DataFrame) -> DataFrame:
    """Merge `deliveries` and `flag_dfs` into one row per poll, with the columns of both, range-partitioned by time.

    Each of `flag_dfs` has the `FEED_SECOND_KEY` columns, `poll_id`, and flag columns that are true or null.
    """
    polls = with_batch_time(deliveries).withColumn(
        "payload", F.col("payload").cast("binary")
    )
    combined = union_by_name([polls, *flag_dfs]).repartitionByRange(*FEED_SECOND_KEY)
    aggs = (
        F.first(name, ignorenulls=True).alias(name)
        for name in combined.columns
        if name not in _POLL_IDENTITY_KEY
    )
    return combined.groupBy(*_POLL_IDENTITY_KEY).agg(*aggs)


def over_feed_second(aggregate: Column) -> Column:
    """Apply an aggregate over a window of the `reconcile_polls` rows that share a feed and second."""
    return aggregate.over(Window.partitionBy(*FEED_SECOND_KEY))


def was_delivered() -> Column:
    return F.isnotnull("polled_at")


@contextmanager
def taken_in(polls: DataFrame, archive: PayloadArchive) -> Iterator[DataFrame]:
    """Write the delivered polls from `reconcile_polls` with their row position (`place`) and yield the written rows.

    On exit, their payloads are added to the archive, except those that `archive.facts` flagged as already archived.
    """
    positioned = with_row_position(
        polls.filter(was_delivered()).sortWithinPartitions(*_POLL_IDENTITY_KEY)
    )
    with archive.adding(
        positioned, F.isnotnull("payload") & F.isnull("archived")
    ) as written:
        yield written
