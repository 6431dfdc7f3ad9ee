"""Cluster routes by the times of day at which they run late."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.text import is_spaces
from feedwarden.reports.delays import MIN_DASHBOARD_ROWS, is_late
from feedwarden.session import run_concurrently
from feedwarden.workspace import materialise

# Maps each column of a route's profile to the poll hours it covers.
TIME_BANDS = {
    "morning_late_share": [*range(6, 10)],
    "midday_late_share": [*range(10, 15)],
    "evening_late_share": [*range(15, 19)],
    "night_late_share": [*range(19, 24), *range(6)],
}
NUM_CLUSTERS = 4
# k-means can converge to a poor local optimum, so it is fitted with several seeds and the best model is kept.
SEEDS = range(4)
ROUTES_PER_TASK = 20_000


def build_lateness_profiles(
    trips_df: DataFrame, min_rows: int = MIN_DASHBOARD_ROWS
) -> DataFrame:
    """Return each route's share of late arrivals per time band. Empty bands fall back to the route's overall share."""
    late_flag = is_late().cast("int")
    hour = F.hour("batch_time")
    shares = {
        band: F.coalesce(F.avg(F.when(hour.isin(hours), late_flag)), F.avg(late_flag))
        for band, hours in TIME_BANDS.items()
    }
    return (
        trips_df.filter(late_flag.isNotNull() & ~is_spaces("route_id"))
        .groupBy("route_id")
        .agg(
            F.count("*").alias("rows"),
            *(share.alias(band) for band, share in shares.items()),
        )
        .filter(F.col("rows") >= min_rows)
        .drop("rows")
    )


def cluster_routes(trips_df: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Return the route profiles with a `cluster_id`, numbered from 0 in order of increasing lateness."""
    profiles_df = materialise(build_lateness_profiles(trips_df), "route-profiles")
    route_count = profiles_df.count()
    if not route_count:
        return profiles_df.withColumn("cluster_id", F.lit(0))

    features_df = profiles_df.withColumn(
        "features", array_to_vector(F.array(*TIME_BANDS))
    )
    # Seeded initialisation is reproducible only if the partitioning and row order are deterministic.
    sorted_df = features_df.repartition(
        math.ceil(route_count / ROUTES_PER_TASK), "route_id"
    ).sortWithinPartitions("route_id")
    # The block solver fails when there are fewer distinct profiles than clusters.
    make_kmeans = partial(
        KMeans, k=num_clusters, initSteps=num_clusters, maxIter=100, solver="row"
    )
    fit_tasks = [partial(make_kmeans(seed=seed).fit, sorted_df) for seed in SEEDS]
    model = min(
        run_concurrently(trips_df.sparkSession, fit_tasks), key=_model_selection_key
    )

    centroids = model.clusterCenters()
    clusters_by_lateness = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    cluster_id = (
        F.array_position(F.lit(clusters_by_lateness), F.col("prediction")).cast("int")
        - 1
    )
    return model.transform(features_df).select(
        *profiles_df.columns, cluster_id.alias("cluster_id")
    )


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    summary = model.summary
    return -sum(size > 0 for size in summary.clusterSizes), summary.trainingCost
