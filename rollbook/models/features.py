"""Shared features of enrollment returns. Each uses only data from the return's school year and earlier."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.analytics.returns import value_at_offset, partition_returns_by_school

# A grade total above this multiple of the school's median for the year is treated as an extra-digit typo.
DIGIT_ERROR_FACTOR = 5

# Cumulative window over a school's returns, up to and including the current year.
SCHOOL_HISTORY_WINDOW = "OVER (PARTITION BY school_id ORDER BY ay_start)"


def build_return_features(silver: DataFrame) -> DataFrame:
    """Add ``size`` (the total corrected for extra-digit typos) and ``retention`` to the latest returns.

    Retention is the relative change in the cohort's size since the previous year, clipped to [-0.5, 0.5].
    """
    median_expr = "greatest(percentile_approx(total_enrollment, 0.5) OVER (PARTITION BY school_id, ay_start), 1)"
    size_expr = f"greatest(total_enrollment, 0) / if(total_enrollment / {median_expr} > {DIGIT_ERROR_FACTOR}, 10, 1)"
    return (
        partition_returns_by_school(silver, "total_enrollment")
        .withColumn("size", F.expr(size_expr))
        .withColumn("intake", value_at_offset("size", years=-1, grades=-1))
        .withColumn(
            "retention",
            F.expr(
                "if(intake > 0, least(greatest(size / intake - 1, -0.5), 0.5), NULL)"
            ),
        )
    )


def vector(features: Iterable[str]) -> Column:
    """Assemble SQL expressions into a feature vector, replacing nulls with 0."""
    return array_to_vector(
        F.expr(
            f"array({', '.join(f'coalesce(double({expr}), 0D)' for expr in features)})"
        )
    )
