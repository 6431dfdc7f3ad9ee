"""Jobs that train and apply models on historical data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedwarden.models.anomalies import score_batches
from feedwarden.models.arrivals import correct_first_predictions
from feedwarden.models.batch_volume import forecast_volumes
from feedwarden.models.late_trips import late_probabilities
from feedwarden.models.route_clusters import NUM_CLUSTERS, cluster_routes
from feedwarden.plans.defaults import TRAINING_END
from feedwarden.schemas import CHECKS, LEDGER, TRIPS
from feedwarden.sources.tables import read_table, read_tables


def arrival_delay_model(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the final reported delay at a stop by correcting the feed's first arrival prediction."""
    return correct_first_predictions(read_table(spark, data_dir, TRIPS), training_end)


def late_trip_classifier(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict, from a trip's first report, the probability that it ends more than five minutes late."""
    return late_probabilities(read_table(spark, data_dir, TRIPS), training_end)


def batch_volume_forecast(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Forecast the size of each batch from earlier batches, with the mean of the last five as a baseline."""
    return forecast_volumes(read_table(spark, data_dir, LEDGER), training_end)


def route_delay_clusters(
    spark: SparkSession, data_dir: str, clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster routes by the time of day at which they run late."""
    return cluster_routes(read_table(spark, data_dir, TRIPS), clusters)


def batch_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each batch deviates from its feed's typical volume, issue rates, delays and load lag."""
    return score_batches(
        *read_tables(spark, data_dir, [LEDGER, CHECKS, TRIPS]).values()
    )
