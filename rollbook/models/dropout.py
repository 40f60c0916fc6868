"""Predict which junior high cohorts are likely to shrink sharply by the next year."""

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.analytics.returns import get_latest_register_entries, value_at_offset
from rollbook.functions.dates import utc
from rollbook.models.features import (
    SCHOOL_HISTORY_WINDOW,
    build_return_features,
    vector,
)
from rollbook.vocabulary import PANDEMIC_YEARS

# A cohort shrinks sharply if its retention into next year's grade is below this percentage.
RETENTION_THRESHOLD_PCT = 85

FEATURES = {
    "share_shrunk": "shrunk / (followed + 2)",
    "lack_of_history": "2 / (followed + 2)",
    "usual_retention": "retained / (followed + 2)",
    "retention_by_size": "retained / (followed + 2) * ln(learners)",
    "log_size": "ln(learners)",
    "chance_spread": "1 / sqrt(learners)",
    "leavers_needed": f"(floor(learners * {100 - RETENTION_THRESHOLD_PCT}D / 100) + 1) / learners",
    "slipped_digit": "size < learners",
    "urban": "setting = 'urban'",
    "remote": "setting = 'remote'",
    "private": "school_type = 'Private'",
    "pandemic_ahead": f"ay_start = {PANDEMIC_YEARS[0] - 1}",
}

logger = logging.getLogger(__name__)


def build_cohort_features(
    silver: DataFrame, register: DataFrame, last_year: int
) -> DataFrame:
    """Build point-in-time features for the Grade 7 to 9 cohorts up to ``last_year``.

    ``outcome`` is 1 if the cohort shrank sharply the next year, 0 if not, and null if its next return is missing.
    """
    schools = get_latest_register_entries(
        register.filter(F.col("changed_at") < utc(last_year + 1)),
        "setting",
        "school_type",
    )
    retention_expr = "if(grade_order BETWEEN 8 AND 10, retention, NULL)"
    return (
        build_return_features(silver.filter(f"ay_start <= {last_year + 1}"))
        .withColumn(
            "next_total", value_at_offset("total_enrollment", years=1, grades=1)
        )
        .selectExpr(
            "*",
            f"count({retention_expr}) {SCHOOL_HISTORY_WINDOW} AS followed",
            f"sum({retention_expr}) {SCHOOL_HISTORY_WINDOW} AS retained",
            f"count_if({retention_expr} < {RETENTION_THRESHOLD_PCT - 100} / 100) {SCHOOL_HISTORY_WINDOW} AS shrunk",
        )
        .filter(
            f"grade_order BETWEEN 7 AND 9 AND total_enrollment > 0 AND ay_start <= {last_year}"
        )
        .join(schools, "school_id", "left")
        .selectExpr(
            "school_id",
            "ay_start",
            "grade_level",
            "total_enrollment AS learners",
            f"int(100BD * next_total < {RETENTION_THRESHOLD_PCT}BD * total_enrollment) AS outcome",
            *("size", "followed", "retained", "shrunk", "setting", "school_type"),
        )
    )


def train(train_df: DataFrame, path: str) -> None:
    """Fit a logistic regression on the labelled rows of `build_cohort_features` and save it to a new ``path``."""
    examples = train_df.filter("outcome IS NOT NULL").select(
        vector(FEATURES.values()).alias("features"), "outcome"
    )
    # One all-zero example per class keeps the fit well-defined with little or no history.
    prior = train_df.sparkSession.range(2, numPartitions=1).select(
        vector(["0"] * len(FEATURES)), F.expr("int(id)")
    )
    # With a dozen features, Newton steps need far fewer passes over the data than a gradient method.
    regression = GeneralizedLinearRegression(
        family="binomial", labelCol="outcome", regParam=0.01, tol=0.01
    )
    regression.fit(examples.union(prior)).save(path)


def score(features_df: DataFrame, path: str) -> DataFrame:
    """Score `build_cohort_features` rows with the saved model. ``risk`` is the probability of shrinking sharply."""
    model = GeneralizedLinearRegressionModel.load(path)
    scored = model.transform(
        features_df.withColumn("features", vector(FEATURES.values()))
    )
    return scored.selectExpr(
        "school_id",
        "grade_level",
        "learners",
        "outcome",
        "round(prediction, 6) AS risk",
    )


def evaluate(scored: DataFrame) -> float:
    """Compute the ROC AUC over the scored cohorts that have a known outcome."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="outcome"
    )
    auc = evaluator.evaluate(scored.filter("outcome IS NOT NULL"))
    logger.info(
        "dropout risk: area under the ROC curve on the held-out year is %.3f", auc
    )
    return auc
