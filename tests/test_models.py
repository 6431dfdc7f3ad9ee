"""Verify that the models score the expected rows, beat their baselines on held-out days, and do not leak future data."""

from datetime import datetime
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedwarden.functions.clock import timestamp_lit
from feedwarden.models import (
    anomalies,
    arrivals,
    batch_volume,
    late_trips,
    route_clusters,
)
from feedwarden.plans import learning
from feedwarden.plans.defaults import TRAINING_END
from feedwarden.schemas import CHECKS, FEED_KEY, LEDGER, TRIP_KEY, TRIPS, VISIT_KEY
from feedwarden.sources.tables import read_table
from tests.building import make_dataframe, minute
from tests.comparing import table_to_tuples, assert_rows_equal
from tests.plain_tables import group_rows, all_non_blank, read_sorted_rows


def read_rows_with_delay(data_dir):
    return [
        row
        for row in read_sorted_rows(data_dir, TRIPS)
        if row.arrival_delay_seconds is not None
    ]


def held_out(rows, key_columns):
    """Return (key, first row, last row) for each group that starts after the training period and spans multiple polls."""
    group_bounds = (
        (key, group[0], group[-1])
        for key, group in group_rows(rows, *key_columns).items()
    )
    return [
        (key, first, last)
        for key, first, last in group_bounds
        if TRAINING_END <= first.batch_time < last.batch_time
    ]


def plain_visits(data_dir):
    rows = (
        row
        for row in read_rows_with_delay(data_dir)
        if abs(row.arrival_delay_seconds) <= 7200
    )
    for key, first, last in held_out(
        (row for row in rows if all_non_blank(row.trip_id, row.stop_id)), VISIT_KEY
    ):
        yield *key, first.batch_time, first.arrival_delay_seconds, last.arrival_delay_seconds


def plain_trips(data_dir):
    for key, first, last in held_out(
        (row for row in read_rows_with_delay(data_dir) if all_non_blank(row.trip_id)),
        TRIP_KEY,
    ):
        yield *key, first.batch_time, last.arrival_delay_seconds > 300


def plain_batches(data_dir):
    valid_batches = (
        row
        for row in read_sorted_rows(data_dir, LEDGER)
        if row.status == "success" and row.record_count is not None
    )
    for feed_key, batches in group_rows(valid_batches, *FEED_KEY).items():
        for index, batch in enumerate(batches):
            if index and batch.batch_time >= TRAINING_END:
                baseline = fmean(
                    previous.record_count for previous in batches[:index][-5:]
                )
                yield batch.batch_id, *feed_key, batch.batch_time, batch.record_count, baseline


def plain_profiles(data_dir):
    time_bands = [
        range(6, 10),
        range(10, 15),
        range(15, 19),
        [*range(6), *range(19, 24)],
    ]
    for (route_id,), rows in group_rows(
        read_rows_with_delay(data_dir), "route_id"
    ).items():
        if all_non_blank(route_id, blank=" ") and len(rows) >= 10:
            rows_by_band = (
                [row for row in rows if row.batch_time.hour in hours] or rows
                for hours in time_bands
            )
            yield route_id, *(
                fmean(row.arrival_delay_seconds > 300 for row in band_rows)
                for band_rows in rows_by_band
            )


def validate_and_collect_estimates(result_df, expected):
    """Assert that the result is the expected rows plus a last column of finite estimates, and return it in pandas."""
    table = result_df.toArrow()
    assert_rows_equal([row[:-1] for row in table_to_tuples(table)], expected)
    assert np.isfinite(table.columns[-1].to_numpy()).all()
    return table.to_pandas()


def mean_absolute_error(predicted, actual):
    return (predicted - actual).abs().mean()


def test_corrected_delays_beat_first_prediction_baseline(spark, sample_dir):
    visits_pdf = validate_and_collect_estimates(
        learning.arrival_delay_model(spark, sample_dir), plain_visits(sample_dir)
    )
    actual = visits_pdf.final_delay_seconds
    assert mean_absolute_error(
        visits_pdf.predicted_delay_seconds, actual
    ) < 0.9 * mean_absolute_error(visits_pdf.first_delay_seconds, actual)


def test_late_trips_get_higher_probabilities(spark, sample_dir):
    trips_pdf = validate_and_collect_estimates(
        learning.late_trip_classifier(spark, sample_dir), plain_trips(sample_dir)
    )
    late_probs, on_time_probs = (
        trips_pdf.late_probability[trips_pdf.ended_late == label].to_numpy()
        for label in (True, False)
    )
    assert trips_pdf.late_probability.between(0, 1).all()
    assert (late_probs[:, None] > on_time_probs).mean() > 0.85


def test_volume_forecast_beats_moving_average_baseline(spark, sample_dir):
    batches_pdf = validate_and_collect_estimates(
        learning.batch_volume_forecast(spark, sample_dir), plain_batches(sample_dir)
    )
    actual = batches_pdf.record_count
    assert (batches_pdf.expected_record_count >= 0).all()
    assert mean_absolute_error(
        batches_pdf.expected_record_count, actual
    ) < 0.9 * mean_absolute_error(batches_pdf.baseline_record_count, actual)


def test_route_clusters_have_low_within_cluster_variance(spark, sample_dir):
    routes_pdf = validate_and_collect_estimates(
        learning.route_delay_clusters(spark, sample_dir), plain_profiles(sample_dir)
    )
    profiles = routes_pdf[list(route_clusters.TIME_BANDS)]
    centroids = profiles.groupby(routes_pdf.cluster_id).mean()
    squared_distances = (
        (profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.sum(axis=1).is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == routes_pdf.cluster_id).all()
    assert (
        squared_distances.min(axis=1).sum()
        < 0.5 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_route_clusters_do_not_depend_on_partitioning(spark, sample_dir):
    trips_df = read_table(spark, sample_dir, TRIPS)
    assert_rows_equal(
        *(
            route_clusters.cluster_routes(df).collect()
            for df in (trips_df, trips_df.repartition(7))
        )
    )


@pytest.mark.parametrize(
    ("job", "plain_rows"),
    [
        (learning.arrival_delay_model, plain_visits),
        (learning.late_trip_classifier, plain_trips),
        (learning.batch_volume_forecast, plain_batches),
        (learning.route_delay_clusters, plain_profiles),
    ],
)
def test_edge_case_rows_get_finite_estimates(spark, awkward_dir, job, plain_rows):
    assert (
        len(
            validate_and_collect_estimates(
                job(spark, awkward_dir), plain_rows(awkward_dir)
            )
        )
        > 0
    )


@pytest.mark.parametrize(
    ("model", "table", "measure", "time", "keys"),
    [
        (
            arrivals.correct_first_predictions,
            TRIPS,
            "arrival_delay_seconds",
            "first_seen",
            4,
        ),
        (
            late_trips.late_probabilities,
            TRIPS,
            "arrival_delay_seconds",
            "first_seen",
            2,
        ),
        (batch_volume.forecast_volumes, LEDGER, "record_count", "batch_time", 1),
    ],
)
def test_estimates_do_not_depend_on_future_polls_or_partitioning(
    spark, sample_dir, model, table, measure, time, keys
):
    cutoff = timestamp_lit(datetime(2025, 3, 14, 17))
    original_df = read_table(spark, sample_dir, table)
    perturbed_measure = F.when(F.col("batch_time") > cutoff, -F.col(measure)).otherwise(
        F.col(measure)
    )
    perturbed_df = original_df.withColumn(measure, perturbed_measure).repartition(5)
    original_estimates, perturbed_estimates = (
        {
            row[:keys]: row[-1]
            for row in model(df, TRAINING_END).where(F.col(time) <= cutoff).collect()
        }
        for df in (original_df, perturbed_df)
    )
    assert original_estimates
    assert original_estimates == perturbed_estimates


def make_trip_reports(trip_id, first_minute, delays):
    visit = {"trip_id": trip_id, "stop_id": "S"}
    batch_times = (minute(first_minute + 5 * i) for i in range(len(delays)))
    return [
        visit | {"batch_time": batch_time, "arrival_delay_seconds": delay}
        for batch_time, delay in zip(batch_times, delays)
    ]


def test_models_fall_back_to_defaults_without_training_data(spark):
    trips_df = make_dataframe(spark, TRIPS, make_trip_reports("new", 0, [30, 400]))
    assert (
        arrivals.correct_first_predictions(trips_df, minute(0))
        .first()
        .predicted_delay_seconds
        == 30
    )
    assert (
        late_trips.late_probabilities(trips_df, minute(0)).first().late_probability
        == 0.5
    )


def test_models_fit_on_single_training_example(spark):
    trips_df = make_dataframe(
        spark,
        TRIPS,
        make_trip_reports("old", 0, [30, 50])
        + make_trip_reports("new", 60, [100, 400]),
    )
    assert (
        arrivals.correct_first_predictions(trips_df, minute(30))
        .first()
        .predicted_delay_seconds
        == 120
    )
    assert (
        late_trips.late_probabilities(trips_df, minute(30)).first().late_probability
        == 0
    )


@pytest.mark.parametrize("late_rows", [[3], [0, 10], [0] * 40 + [1, 2, 10]])
def test_one_cluster_per_profile_when_few_are_distinct(spark, late_rows):
    rows = [
        {
            "route_id": f"R{route_index:02}",
            "arrival_delay_seconds": 400 * (row_index < late_count),
        }
        for route_index, late_count in enumerate(late_rows)
        for row_index in range(10)
    ]
    clustered_df = route_clusters.cluster_routes(
        make_dataframe(spark, TRIPS, rows)
    ).orderBy("route_id")
    assert [row.cluster_id for row in clustered_df.collect()] == [
        sorted(set(late_rows)).index(late_count) for late_count in late_rows
    ]


def test_detects_anomalies_not_flagged_by_rules(spark):
    """Use a synthetic feed in which record count and delay follow the same cycle, with three outlier batches."""
    rng = Random(5)
    ledger_rows, trip_rows = [], []
    for batch_id in range(1, 601):
        seasonality = np.sin(batch_id / 25)
        delay = {119: 200 - 150 * seasonality, 200: 3600}.get(
            batch_id, 200 + 150 * seasonality + rng.gauss(0, 5)
        )
        lag_minutes = 90 if batch_id == 300 else rng.uniform(0.05, 0.1)
        timestamps = {
            "batch_time": minute(5 * batch_id),
            "created_at": minute(5 * batch_id + lag_minutes),
        }
        ledger_rows.append(
            {
                "status": "success",
                "record_count": round(200 * np.exp(seasonality)),
                **timestamps,
            }
        )
        trip_rows.append({"batch_id": batch_id, "arrival_delay_seconds": round(delay)})

    scores_df = anomalies.score_batches(
        make_dataframe(spark, LEDGER, ledger_rows),
        make_dataframe(spark, CHECKS, []),
        make_dataframe(spark, TRIPS, trip_rows),
    )
    detected = {row.batch_id: row for row in scores_df.where("is_anomaly").collect()}
    assert set(detected) == {119, 200, 300}
    assert (detected[200].main_signal, detected[300].main_signal) == (
        "mean_delay_minutes",
        "log_load_lag",
    )
    assert not any(row.flagged_by_rules for row in detected.values())


def test_detects_injected_faults_and_reports_main_signal(spark, sample_dir):
    ledger_df, checks_df, trips_df = (
        read_table(spark, sample_dir, table) for table in (LEDGER, CHECKS, TRIPS)
    )
    baseline_df = anomalies.score_batches(ledger_df, checks_df, trips_df)
    normal_batches = baseline_df.where("anomaly_score < 3").join(
        trips_df.dropna(subset="arrival_delay_seconds"), "batch_id", "semi"
    )
    normal_batches = sorted(row.batch_id for row in normal_batches.collect())
    wrong_timezone_ids = normal_batches[::50]
    late_load_ids = normal_batches[25::50]

    def one_hour_offset(batch_ids):
        return F.col("batch_id").isin(batch_ids).cast("int") * 3600

    ledger_df = ledger_df.withColumn(
        "created_at",
        F.timestamp_add("SECOND", one_hour_offset(late_load_ids), "created_at"),
    )
    trips_df = trips_df.withColumn(
        "arrival_delay_seconds",
        F.col("arrival_delay_seconds") + one_hour_offset(wrong_timezone_ids),
    )
    detected = (
        anomalies.score_batches(ledger_df, checks_df, trips_df)
        .where("is_anomaly")
        .collect()
    )
    expected = dict.fromkeys(wrong_timezone_ids, "mean_delay_minutes") | dict.fromkeys(
        late_load_ids, "log_load_lag"
    )
    assert (
        len(expected) > 8
        and {
            row.batch_id: row.main_signal
            for row in detected
            if row.batch_id in normal_batches
        }
        == expected
    )


def test_every_successful_batch_gets_a_score(spark, data_dir):
    scores_df = learning.batch_anomaly_scores(spark, data_dir).select(
        "batch_id", "anomaly_score"
    )
    batches_pdf = validate_and_collect_estimates(
        scores_df,
        [
            (row.batch_id,)
            for row in read_sorted_rows(data_dir, LEDGER)
            if row.status == "success"
        ],
    )
    assert (batches_pdf.anomaly_score >= 0).all()
