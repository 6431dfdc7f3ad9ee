"""Run loads on a schedule, continuing after failures and recording every run in a run log."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.ingest.intake import get_batch_dates
from feedwarden.ingest.kinds import FeedKind
from feedwarden.ingest.loader import load_polls
from feedwarden.ingest.store import Store
from feedwarden.quality.audit import load_receipts
from feedwarden.reports.ledger import failed
from feedwarden.schemas import CHECKS, LEDGER
from feedwarden.sinks.append_table import AppendTable
from feedwarden.sources.polls import POLL_KEY, deduplicate_polls
from feedwarden.streaming.runner import Schedule
from feedwarden.workspace import working_tables

RUN_COUNT_COLUMNS = (
    "due_polls",
    "logged_polls",
    "failed_polls",
    "stored_rows",
    "stored_checks",
)

_RUN_LOG_SCHEMA = {
    "round_no": "int",
    "source_name": "string",
    "run_status": "string",
    **dict.fromkeys(RUN_COUNT_COLUMNS, "bigint"),
    "error_message": "string",
    "feed_kind": "string",
    "ended_at": "timestamp_ntz",
    "run_date": "date",
}

_logger = logging.getLogger(__name__)


def get_run_log(store: Store) -> AppendTable:
    return AppendTable(
        store.spark,
        f"{store.root}/run_log",
        _RUN_LOG_SCHEMA,
        ("feed_kind", "ended_at"),
        "run_date",
    )


def load_in_rounds(
    store: Store,
    kinds: Sequence[FeedKind],
    get_deliveries: Callable[[FeedKind, int], DataFrame],
    schedule: Schedule,
    load_fn: Callable[[Store, FeedKind, DataFrame], int] = load_polls,
) -> None:
    """In each round, call `load_fn` for each feed kind in turn with the deliveries that are not yet in the ledger.

    A failed run is logged and does not stop the schedule. Its polls remain pending for the next round.
    """
    for round_no in schedule.rounds():
        for kind in kinds:
            result = dict.fromkeys(RUN_COUNT_COLUMNS, 0) | {
                "round_no": round_no,
                "run_status": "ok",
                "error_message": None,
            }
            try:
                with working_tables(store.spark, "due") as materialise_temp:
                    deliveries = get_deliveries(kind, round_no)
                    pending = materialise_temp(
                        _get_pending_polls(store, kind, deliveries)
                    )
                    result["due_polls"] = pending.count()
                    load_fn(
                        store, kind, _filter_pending_deliveries(deliveries, pending)
                    )
                    result |= _count_stored(store, kind, pending)
            except Exception as error:
                _logger.exception(
                    "Round %d failed to load the %s polls.", round_no, kind.name
                )
                result |= {
                    "run_status": "error",
                    "error_message": f"{type(error).__name__}: {error}",
                }
            _log_run(store, kind, result)


def _read_logged_polls(
    store: Store, kind: FeedKind, batch_dates: list[str]
) -> DataFrame:
    return store.read(LEDGER, batch_dates).filter(F.col("feed_kind") == kind.name)


def _get_pending_polls(
    store: Store, kind: FeedKind, deliveries: DataFrame
) -> DataFrame:
    polls = deduplicate_polls(deliveries.select("poll_id", "polled_at"))
    return polls.join(
        _read_logged_polls(store, kind, get_batch_dates(deliveries)),
        list(POLL_KEY),
        "left_anti",
    )


def _filter_pending_deliveries(deliveries: DataFrame, pending: DataFrame) -> DataFrame:
    # The lower bound on `polled_at` lets the reader skip files that contain only older polls.
    earliest = pending.agg(F.min("polled_at")).scalar()
    return deliveries.filter(F.col("polled_at") >= earliest).join(
        pending, ["poll_id", "polled_at"], "left_semi"
    )


def _count_stored(store: Store, kind: FeedKind, pending: DataFrame) -> dict[str, int]:
    batch_dates = get_batch_dates(pending)
    ledger = _read_logged_polls(store, kind, batch_dates).join(
        pending, list(POLL_KEY), "left_semi"
    )
    receipts = load_receipts(
        ledger,
        store.read(CHECKS, batch_dates),
        [store.read(kind.record_table, batch_dates)],
    )
    stored_totals = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("stored_rows", "stored_checks")
    )
    poll_counts = (
        F.count("*").alias("logged_polls"),
        F.count_if(failed()).alias("failed_polls"),
    )
    return receipts.agg(*poll_counts, *stored_totals).first().asDict()


def _log_run(store: Store, kind: FeedKind, result: dict[str, object]) -> None:
    now = datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
    values = {
        **result,
        "source_name": kind.source_name,
        "feed_kind": kind.name,
        "ended_at": now,
        "run_date": now,
    }
    columns = (
        F.lit(values[name]).cast(sql_type).alias(name)
        for name, sql_type in _RUN_LOG_SCHEMA.items()
    )
    try:
        get_run_log(store).append(
            store.spark.range(1, numPartitions=1).select(*columns)
        )
    except Exception:
        # Whatever failed the run may also fail this write, and that must not stop the schedule.
        _logger.exception("This run could not be added to the run log: %s", values)
