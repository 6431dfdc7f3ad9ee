"""Live tables built from the stream of stop predictions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.functions.text import is_spaces, all_non_blank
from feedwarden.reports import delays
from feedwarden.schemas import PREDICTED_FIELDS, TRIP_FIELDS, VISIT_KEY
from feedwarden.sinks.append_table import AppendTable
from feedwarden.sinks.merged_table import MergedTable

WINDOW_LENGTH = "15 minutes"
UNDATED_BUCKETS = 256


def service_day_partition() -> Column:
    """Return a trip's partition value: `start_date` if it looks like a date, otherwise a hash bucket of `trip_id`.

    Bucketing prevents malformed dates from creating an unbounded number of partitions.
    """
    start_date = F.col("start_date")
    bucket = F.pmod(F.xxhash64("trip_id"), F.lit(UNDATED_BUCKETS))
    fallback_partition = F.concat(F.lit("undated-"), bucket)
    return F.when(
        start_date.rlike(r"\A20[0-9]{2}[01][0-9][0-3][0-9]\z"), start_date
    ).otherwise(fallback_partition)


class RouteDelayWindows:
    """Arrival delay metrics per route and 15-minute tumbling window of poll time."""

    _KEYS = {
        "route_id": "string",
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
    }

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.path = f"{output_dir}/route_delay_windows"
        columns = (
            self._KEYS
            | delays.totals_schema(delays.ARRIVAL_EVENTS)
            | {"window_date": "date"}
        )
        self._table = MergedTable(spark, self.path, columns, "window_date")

    def apply(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        window_bounds = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
        }
        totals_df = (
            batch_df.filter(~is_spaces("route_id"))
            .withColumn("window", F.window("batch_time", WINDOW_LENGTH))
            .withColumns({**window_bounds, "window_date": F.to_date("window.start")})
            .groupBy(*self._KEYS, "window_date")
            .agg(*delays.total_aggregates(delays.ARRIVAL_EVENTS))
        )
        self._table.upsert(
            micro_batch_id,
            totals_df,
            list(self._KEYS),
            delays.merge_total_aggregates(delays.ARRIVAL_EVENTS),
        )

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(
            *self._KEYS, *delays.delay_metrics_sql(delays.ARRIVAL_EVENTS)
        )


class DistinctPredictions:
    """The distinct predictions for each stop visit, deduplicated across polls."""

    _KEYS = (*VISIT_KEY, *PREDICTED_FIELDS)

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.path = f"{output_dir}/distinct_predictions"
        columns = {name: TRIP_FIELDS[name] for name in self._KEYS} | {
            "service_day": "string"
        }
        self._table = AppendTable(
            spark, f"{self.path}/rows", columns, self._KEYS, "service_day"
        )

    def apply(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        predictions_df = (
            batch_df.filter(all_non_blank("trip_id", "stop_id"))
            .select(*self._KEYS)
            .distinct()
        )
        self._table.append_missing(
            predictions_df.withColumn("service_day", service_day_partition())
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("service_day")
