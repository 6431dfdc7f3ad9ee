"""Backfill raw polls into a store that already contains some of them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.ingest.intake import over_feed_second, was_delivered
from feedwarden.ingest.kinds import FeedKind
from feedwarden.ingest.loader import run_load, with_facts
from feedwarden.ingest.store import Store
from feedwarden.reports.ledger import succeeded


def backfill(store: Store, feed_kind: FeedKind, deliveries: DataFrame) -> int:
    """Load new polls, retry those logged only as failed, and skip the rest. Return the number of polls added.

    Imported history has no poll ids, so polls are matched on feed and timestamp (to the second), keeping the last poll
    per key. Existing ledger rows are immutable: a successful retry adds a success row alongside the failed one, and
    a repeated failure is not logged again.
    """
    load = store.begin(feed_kind.name)
    ledger_flags = {"known": F.lit(True), "loaded": succeeded()}
    window_columns = {name: over_feed_second(F.max(name)) for name in ledger_flags}
    window_columns["last_poll"] = over_feed_second(
        F.max(F.when(was_delivered(), F.col("poll_id")))
    )
    polls = with_facts(store, feed_kind, deliveries, ledger_flags).withColumns(
        window_columns
    )
    pending_polls = polls.filter("poll_id = last_poll AND loaded IS NULL").drop(
        "last_poll", "loaded"
    )
    return run_load(
        store, feed_kind, load, pending_polls, admit=F.isnull("known") | succeeded()
    )
