"""Streaming ingestion of polls."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from feedwarden.ingest.kinds import FeedKind
from feedwarden.ingest.loader import load_polls
from feedwarden.ingest.store import Store
from feedwarden.session import run_concurrently
from feedwarden.streaming.runner import Schedule, run_stream


def run_streaming_ingest(
    store: Store,
    kinds: Sequence[FeedKind],
    open_stream: Callable[[FeedKind], DataFrame],
    schedule: Schedule,
) -> None:
    """Load each micro-batch of deliveries, with all feed kinds sharing one ledger and one check log.

    Each kind runs as a separate query. A query that fails to start or crashes does not affect the others, and is
    retried after the schedule's interval.

    Checkpoints only avoid rereading old files. The ledger is what prevents a poll from being loaded twice, so
    redeliveries, replayed micro-batches and even a lost checkpoint are all safe.
    """

    def ingest_kind(kind: FeedKind) -> None:
        stream_factory = partial(open_stream, kind)
        checkpoint_path = f"{store.root}/checkpoints/{kind.name}"
        run_stream(
            stream_factory,
            lambda batch_df, _: load_polls(store, kind, batch_df),
            checkpoint_path,
            schedule,
        )

    run_concurrently(store.spark, [partial(ingest_kind, kind) for kind in kinds])
