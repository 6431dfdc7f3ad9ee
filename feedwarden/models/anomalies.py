"""Per-feed detection of anomalous batches that rule-based checks miss.

Each batch is described by a few signals. The model estimates each feed's signal medians, spreads and correlations, and
scores a batch by its Mahalanobis distance. This also catches values that are normal individually but unusual in
combination, such as rush-hour delays in a batch with night-time volume.
"""

import sys
from itertools import product

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.clock import seconds_between
from feedwarden.functions.numbers import clamp
from feedwarden.operators.groups import null_safe_join, with_group_aggregates
from feedwarden.quality.checks import TOTAL_ROWS
from feedwarden.reports.delays import is_late
from feedwarden.reports.health import found_issues
from feedwarden.reports.ledger import BATCH_COLUMNS, succeeded
from feedwarden.reports.volume import has_volume_warning, with_volume_rating
from feedwarden.schemas import FEED_KEY
from feedwarden.workspace import materialise

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Minimum standard deviation for each signal. Without this floor, any small change in a signal that has been constant
# for a feed would have an infinite z-score.
SIGNALS = {
    "log_records": 0.1,
    "missing_rate": 0.05,
    "duplicate_rate": 0.05,
    "other_issue_rate": 0.05,
    "mean_delay_minutes": 0.25,
    "late_share": 0.05,
    "log_load_lag": 0.5,
}

# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563
_PERCENTILE_ACCURACY = 1000
# Z-scores are clipped to this magnitude during training so that anomalies do not distort the fitted correlations.
_MAX_TRAINING_DEVIATION = 3.0
# Weight, in batches, of the prior that signals are independent. This regularises feeds with little history.
_PRIOR_BATCHES = 20
# Square root of the 0.999 chi-square quantile with 7 degrees of freedom, for a 0.1% false positive rate.
ANOMALY_THRESHOLD = 4.93


def score_batches(ledger: DataFrame, checks: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each successful batch with its `anomaly_score` and the top contributor to that score, `main_signal`.

    `flagged_by_rules` indicates whether a quality check or the volume rule already flagged the batch.
    """
    batches = materialise(_compute_signals(ledger, checks, trips), "signals")
    batches = materialise(_with_robust_z_scores(batches), "deviations")

    z_scores = F.col("deviations")
    contributions = F.zip_with(
        z_scores,
        "precision",
        lambda z_score, row: z_score * _dot_product(row, z_scores),
    )
    scored = null_safe_join(batches, _precision_matrices(batches), FEED_KEY).withColumn(
        "shares", contributions
    )
    score = F.round(F.sqrt(F.abs(_array_sum(F.col("shares")))), 3)
    main_signal_index = F.array_position("shares", F.array_max("shares")).cast("int")
    return scored.select(
        *BATCH_COLUMNS,
        score.alias("anomaly_score"),
        (score > ANOMALY_THRESHOLD).alias("is_anomaly"),
        F.element_at(F.lit(list(SIGNALS)), main_signal_index).alias("main_signal"),
        "flagged_by_rules",
    )


def _compute_signals(
    ledger: DataFrame, checks: DataFrame, trips: DataFrame
) -> DataFrame:
    """Compute the `SIGNALS` for each successful batch. Signals are null where there is no check or delay data."""
    check_name = F.col("check_name")
    missing = check_name.startswith("missing_")
    duplicate = check_name.startswith("duplicate_")
    rate_filters = {
        "missing_rate": missing,
        "duplicate_rate": duplicate,
        "other_issue_rate": ~missing & ~duplicate,
    }
    issues = (
        checks.where(check_name != TOTAL_ROWS.name)
        .groupBy("batch_id")
        .agg(
            F.bool_or(found_issues()).alias("found_issues"),
            *(
                F.max(F.when(condition, F.col("issue_count"))).alias(rate)
                for rate, condition in rate_filters.items()
            ),
        )
    )
    delays = trips.groupBy("batch_id").agg(
        (F.avg("arrival_delay_seconds") / 60).alias("mean_delay_minutes"),
        F.avg(is_late().cast("int")).alias("late_share"),
    )
    rated_batches = with_volume_rating(ledger.where(succeeded()))
    return (
        rated_batches.join(issues, "batch_id", "left")
        .join(delays, "batch_id", "left")
        .select(
            *BATCH_COLUMNS,
            (has_volume_warning() | F.col("found_issues").eqNullSafe(True)).alias(
                "flagged_by_rules"
            ),
            _safe_log1p(F.col("record_count")).alias("log_records"),
            *(
                (F.col(rate) / F.greatest("record_count", F.lit(1))).alias(rate)
                for rate in rate_filters
            ),
            "mean_delay_minutes",
            "late_share",
            _safe_log1p(seconds_between("batch_time", "created_at")).alias(
                "log_load_lag"
            ),
        )
    )


def _safe_log1p(value: Column) -> Column:
    return F.log1p(F.when(value >= 0, value))


def _with_robust_z_scores(batches: DataFrame) -> DataFrame:
    """Replace the signal columns with `deviations`, an array of per-feed robust z-scores. Null signals score 0."""
    deciles, z_scores = [], []
    for signal, min_stddev in SIGNALS.items():
        deciles.append(
            F.percentile_approx(signal, [0.1, 0.5, 0.9], _PERCENTILE_ACCURACY).alias(
                f"{signal}_deciles"
            )
        )
        p10, median, p90 = (F.col(f"{signal}_deciles")[i] for i in range(3))
        robust_stddev = F.greatest(
            (p90 - p10) / _NORMAL_INTERDECILE_RANGE, F.lit(min_stddev)
        )
        z_scores.append(F.zeroifnull((F.col(signal) - median) / robust_stddev))
    other_cols = batches.drop(*SIGNALS).columns
    return with_group_aggregates(batches, FEED_KEY, *deciles).select(
        *other_cols, F.array(*z_scores).alias("deviations")
    )


def _precision_matrices(batches: DataFrame) -> DataFrame:
    """Return the inverse of each feed's signal correlation matrix as `precision`."""
    clipped = {
        signal: clamp(
            F.col("deviations")[i], -_MAX_TRAINING_DEVIATION, _MAX_TRAINING_DEVIATION
        )
        for i, signal in enumerate(SIGNALS)
    }
    product_sums = F.array(
        *(
            F.sum(F.col(min(pair)) * F.col(max(pair)))
            for pair in product(SIGNALS, repeat=2)
        )
    )
    feed_stats = (
        batches.withColumns(clipped)
        .groupBy(*FEED_KEY)
        .agg(product_sums.alias("product_sums"))
    )
    invert_udf = F.pandas_udf(_invert_correlations, "array<array<double>>")
    return feed_stats.select(*FEED_KEY, invert_udf("product_sums").alias("precision"))


def _invert_correlations(product_sums: pd.Series) -> pd.Series:
    num_signals = len(SIGNALS)
    scatter = np.stack(product_sums).reshape(
        -1, num_signals, num_signals
    ) + _PRIOR_BATCHES * np.eye(num_signals)
    norms = np.sqrt(np.diagonal(scatter, axis1=1, axis2=2))
    return pd.Series(
        np.linalg.inv(scatter / norms[:, :, None] / norms[:, None, :]).tolist()
    )


def _dot_product(left: Column, right: Column) -> Column:
    return _array_sum(F.zip_with(left, right, lambda x, y: x * y))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
