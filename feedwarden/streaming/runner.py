"""Start streaming queries and await their termination."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, islice
from time import sleep
from typing import Protocol

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame

from feedwarden.sinks import files

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Schedule:
    """Process new data every `interval_seconds`, either `runs` times or, if `runs` is None, until the query is stopped."""

    interval_seconds: int = 300
    runs: int | None = 1

    def __post_init__(self) -> None:
        if self.interval_seconds < 1 or (self.runs is not None and self.runs < 1):
            raise ValueError("The interval and the number of runs must be at least 1.")

    def rounds(self) -> Iterator[int]:
        """Yield run numbers starting at 1, sleeping for one interval between runs."""
        for run_number in islice(count(1), self.runs):
            if run_number > 1:
                sleep(self.interval_seconds)
            yield run_number


# Process all data that has arrived since the last run, then stop.
RUN_ONCE = Schedule()


class LiveTable(Protocol):
    """A result table updated incrementally from a stream. Applying a micro-batch must be idempotent."""

    path: str

    def apply(self, batch_df: DataFrame, micro_batch_id: int) -> None: ...

    def read(self) -> DataFrame: ...


def run_stream(
    open_stream: Callable[[], DataFrame],
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_path: str,
    schedule: Schedule,
) -> None:
    """Call `process_batch` on each micro-batch until the schedule ends. Later calls resume from the checkpoint.

    Failures are logged and the next run resumes from the point of failure. Only a failure in the final run is raised.
    """
    run_indefinitely = schedule.runs is None
    trigger = (
        {"processingTime": f"{schedule.interval_seconds} seconds"}
        if run_indefinitely
        else {"availableNow": True}
    )
    for run_number in schedule.rounds():
        try:
            writer = (
                open_stream()
                .writeStream.foreachBatch(process_batch)
                .option("checkpointLocation", checkpoint_path)
            )
            writer.trigger(**trigger).start().awaitTermination()
            if run_indefinitely:
                return
        except (AnalysisException, StreamingQueryException):
            if run_number == schedule.runs:
                raise
            _log.exception(
                "The stream of %s failed. It resumes in %d s.",
                checkpoint_path,
                schedule.interval_seconds,
            )


def stream_to_table(
    stream_df: DataFrame, table: LiveTable, schedule: Schedule = RUN_ONCE
) -> DataFrame:
    """Update a table from a stream until the schedule ends, and return it. The checkpoint is kept in the table's folder.

    A table tracks its progress by micro-batch id, and those ids restart with a new checkpoint. The table therefore
    stores a copy of the id of the query that writes to it, and rejects any other query.
    """
    spark = stream_df.sparkSession
    checkpoint_path = f"{table.path}/checkpoint"
    query_id_path = f"{table.path}/stream/id"
    if files.read_marker(spark, query_id_path) not in (
        None,
        files.read_marker(spark, f"{checkpoint_path}/metadata"),
    ):
        raise ValueError(
            f"The checkpoint of {table.path} is lost. Restore it, or build the table in a new folder."
        )

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        if not files.exists(spark, query_id_path):
            files.write_marker(
                spark,
                query_id_path,
                files.read_marker(spark, f"{checkpoint_path}/metadata"),
            )
        table.apply(batch_df, micro_batch_id)

    run_stream(lambda: stream_df, process_batch, checkpoint_path, schedule)
    return table.read()
