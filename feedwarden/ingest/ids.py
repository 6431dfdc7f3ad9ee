"""Ids for the batches, records and checks of a load, given out without a shuffle or a shared counter.

A load reserves as many ids as it would need if every task were its fullest and every poll its longest. A poll's id
then follows from its place in its task, and the ids of its rows from their numbers. So ids have gaps, but they rise
from load to load and, within a load, in the order of the rows.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.ingest.kinds import FEED_KINDS

# Ids go up in steps of this size, and each kind of feed has its own remainder. Revisions have the last.
ID_STEP = 10
_ID_OFFSET_BY_KIND = {kind.name: position for position, kind in enumerate(FEED_KINDS)}
_MAX_CHECKS = max(len(kind.checks) for kind in FEED_KINDS)

# `monotonically_increasing_id` keeps the task's number above this many bits and the row's number below.
_ROW_BITS = 33


class NextIds(NamedTuple):
    """The ids for batches, and for their records and checks, from which on all are unused."""

    batch: int = 1
    row: int = 1


@dataclass(frozen=True)
class IdReservation:
    """The ids from `first` on for a number of `polls`."""

    first: NextIds
    polls: int
    tasks: int
    polls_per_task: int
    rows_per_poll: int

    def batch_id(self) -> Column:
        task, row = _split_row_position()
        return self.first.batch + ID_STEP * (task * self.polls_per_task + row)

    def row_id(self) -> Column:
        """The id of a record or check, from its `batch_id` and `record_no`."""
        earlier_polls = (F.col("batch_id") - self.first.batch) * self.rows_per_poll
        return (
            self.first.row
            + earlier_polls
            + ID_STEP * (F.col("record_no").cast("bigint") - 1)
        )

    def next_free(self) -> NextIds:
        batch_ids = ID_STEP * self.tasks * self.polls_per_task
        return NextIds(
            self.first.batch + batch_ids,
            self.first.row + batch_ids * self.rows_per_poll,
        )


def with_row_position(polls: DataFrame) -> DataFrame:
    """Add `place`. It differs each time that it is worked out, so it has to be written down before it is used."""
    return polls.withColumn("place", F.monotonically_increasing_id())


def reserve_ids(placed: DataFrame, feed_kind: str, free: NextIds) -> IdReservation:
    """Ids for decoded polls that have their `place`."""
    task, row = _split_row_position()
    maxima = (F.zeroifnull(F.max(size)) for size in (task + 1, row + 1, "record_count"))
    polls, tasks, polls_per_task, records_per_poll = placed.agg(
        F.count("*"), *maxima
    ).first()
    remainder = _ID_OFFSET_BY_KIND.get(feed_kind, ID_STEP - 1)
    first = NextIds(*(lowest + (remainder - lowest) % ID_STEP for lowest in free))
    return IdReservation(
        first, polls, tasks, polls_per_task, max(records_per_poll, _MAX_CHECKS)
    )


def _split_row_position() -> tuple[Column, Column]:
    return F.shiftright("place", _ROW_BITS), F.col("place") % (1 << _ROW_BITS)
