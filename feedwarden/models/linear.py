"""Linear models fitted with MLlib and applied as column expressions, plus feature engineering helpers."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.operators.groups import null_safe_join

RUSH_HOURS = (7, 8, 9, 16, 17, 18)

# A small L2 penalty keeps the fit well-defined when features are constant or classes are perfectly separable.
_REG_PARAM = 0.01
# Floating-point summation order varies between runs and affects a coefficient's last digits. Rounding removes that noise.
_COEFFICIENT_DIGITS = 6


def is_rush_hour(time_col: Column | str) -> Column:
    return F.hour(time_col).isin(*RUSH_HOURS)


def fit_linear_regression(
    df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit on rows with a non-null `label` and return the prediction expression (0 if there are no such rows)."""
    return _fit_linear_predictor(
        LinearRegression(regParam=_REG_PARAM, solver="normal"), df, features, label
    )


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit on rows with a non-null `label` and return an expression for the positive-class probability."""
    return 1 / (
        1
        + F.exp(
            -_fit_linear_predictor(
                LogisticRegression(regParam=_REG_PARAM), df, features, label
            )
        )
    )


def with_group_effect(
    df: DataFrame, keys: Sequence[str], target: Column, prior_weight: int
) -> DataFrame:
    """Add `group_effect`, a smoothed leave-one-out target encoding of `keys`. Target values are rounded to integers.

    Each row's own value is excluded to avoid target leakage. The mean is computed as if the group had `prior_weight`
    extra rows with value 0, so small groups shrink towards 0 and unseen groups get 0.
    """
    value = F.round(target).cast("bigint")
    stats_df = (
        df.filter(value.isNotNull())
        .groupBy(*keys)
        .agg(F.sum(value).alias("_total"), F.count("*").alias("_rows"))
    )
    other_row_count = F.zeroifnull("_rows") - value.isNotNull().cast("int")
    effect = (F.zeroifnull("_total") - F.zeroifnull(value)) / (
        other_row_count + prior_weight
    )
    return null_safe_join(df, stats_df, keys, "left").select(
        *df.columns, effect.alias("group_effect")
    )


def _fit_linear_predictor(
    estimator: Estimator, df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    feature_values = [
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features
    ]
    training_df = df.filter(label.isNotNull()).select(
        array_to_vector(F.array(*feature_values)).alias("features"),
        label.cast("double").alias("label"),
    )
    if training_df.isEmpty():
        return F.lit(0.0)
    model = estimator.fit(training_df)
    intercept, *weights = (
        round(float(weight), _COEFFICIENT_DIGITS)
        for weight in (model.intercept, *model.coefficients)
    )
    return sum(
        (weight * value for weight, value in zip(weights, feature_values)),
        F.lit(intercept),
    )
