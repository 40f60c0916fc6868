"""Forecast next year's enrollment per school and grade.

The baseline is the size of the cohort moving up, or the grade's own size if the school has no grade
below it. A linear regression predicts the relative change from that baseline.
"""

import logging

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rollbook.analytics.returns import value_at_offset
from rollbook.models.features import (
    SCHOOL_HISTORY_WINDOW,
    build_return_features,
    vector,
)
from rollbook.vocabulary import PANDEMIC_YEARS

FEATURES = {
    "moves_within_elementary": "moves_up AND grade_order <= 6",
    "moves_into_secondary": "moves_up AND grade_order BETWEEN 7 AND 11",
    "moves_into_last_grade": "moves_up AND grade_order = 12",
    "secondary_retention": "if(moves_up AND grade_order >= 7, secondary_retention, 0)",
    "cohort_against_own_grade": "least(try_divide(size, base) - 1, 1)",
    "is_entry_grade": "NOT moves_up",
    "entry_against_own_past": "if(moves_up, 0, least(try_divide(grade_mean, base) - 1, 1))",
    "entry_against_school": "if(moves_up, 0, least(try_divide(school_mean, base) - 1, 1))",
    "pandemic_ahead": f"ay_start = {PANDEMIC_YEARS[0] - 1}",
    "rebound_ahead": f"ay_start IN {PANDEMIC_YEARS}",
}

logger = logging.getLogger(__name__)


def build_forecast_features(silver: DataFrame, last_year: int) -> DataFrame:
    """Build point-in-time features for the returns up to ``last_year``, with next year's ``actual_total``."""
    retention_expr = "if(grade_order >= 7, retention, NULL)"
    return (
        build_return_features(silver.filter(f"ay_start <= {last_year + 1}"))
        .withColumns(
            {
                "lower_size": value_at_offset("size", grades=-1),
                "lower_total": value_at_offset("total_enrollment", grades=-1),
                "next_size": value_at_offset("size", years=1),
                "actual_total": value_at_offset("total_enrollment", years=1),
            }
        )
        .selectExpr(
            *(
                "school_id",
                "ay_start",
                "grade_level",
                "grade_order",
                "size",
                "lower_total",
                "next_size",
            ),
            "actual_total",
            "total_enrollment AS last_total",
            "lower_size IS NOT NULL AS moves_up",
            "coalesce(lower_size, size) AS base",
            f"sum({retention_expr}) {SCHOOL_HISTORY_WINDOW} / (count({retention_expr}) {SCHOOL_HISTORY_WINDOW} + 3) AS secondary_retention",
            f"avg(size) {SCHOOL_HISTORY_WINDOW} AS school_mean",
            "avg(size) OVER (PARTITION BY school_id, grade_order ORDER BY ay_start) AS grade_mean",
        )
        .filter(f"ay_start <= {last_year}")
    )


def train(train_df: DataFrame, path: str) -> None:
    """Fit a linear regression on the labelled rows of `build_forecast_features` and save it to a new ``path``."""
    examples = train_df.filter("next_size IS NOT NULL AND base > 0").select(
        vector(FEATURES.values()).alias("features"),
        F.expr("least(next_size / base - 1, 1) AS label"),
        F.expr("sqrt(base) AS weight"),
    )
    # One zero-change example per feature keeps the fit well-defined with little or no history.
    one_hot = vector(f"id = {index}" for index in range(len(FEATURES)))
    prior = train_df.sparkSession.range(len(FEATURES), numPartitions=1).select(
        one_hot, F.lit(0.0), F.lit(1.0)
    )
    LinearRegression(weightCol="weight", fitIntercept=False, solver="normal").fit(
        examples.union(prior)
    ).save(path)


def predict(features_df: DataFrame, path: str) -> DataFrame:
    """Predict ``forecast_total`` for `build_forecast_features` rows with the saved model, rounded to whole learners."""
    scored = LinearRegressionModel.load(path).transform(
        features_df.withColumn("features", vector(FEATURES.values()))
    )
    return scored.selectExpr(
        *("school_id", "grade_level", "last_total", "lower_total", "actual_total"),
        "rint(base * greatest(1 + prediction, 0)) AS forecast_total",
    )


def evaluate(forecasts: DataFrame) -> Row:
    """Compute the mean absolute error of the model and of the naive same-grade and grade-below baselines."""
    errors = forecasts.selectExpr(
        "avg(abs(forecast_total - actual_total)) AS model",
        "avg(abs(double(last_total) - actual_total)) AS same_grade",
        "avg(abs(double(coalesce(lower_total, last_total)) - actual_total)) AS grade_below",
    ).first()
    logger.info(
        "enrollment forecast: mean absolute error on the held-out year is %s",
        errors.asDict(),
    )
    return errors
