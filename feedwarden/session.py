"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    # AQE splits skewed join partitions and avoids sorts by using a shuffled hash join when one side is small enough.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library defaults. Set master, memory and parallelism via `spark-submit`."""
    return (
        SparkSession.builder.appName("feedwarden")
        .config(map={**DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def with_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override Spark settings. Other threads share them, so they must not affect query results."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_single_machine(spark: SparkSession) -> bool:
    return spark.conf.get("spark.master").startswith("local")


def is_single_process(spark: SparkSession) -> bool:
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def run_concurrently(
    spark: SparkSession,
    actions: Sequence[Callable[[], Result]],
    max_workers: int | None = None,
) -> list[Result]:
    """Run independent actions in a thread pool and return their results. All finish before any error is raised."""
    with ThreadPoolExecutor(max_workers=max_workers or len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
