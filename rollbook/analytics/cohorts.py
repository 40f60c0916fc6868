"""Cohort analysis: survival rates, grade transition rates and enrollment projections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.analytics.returns import (
    latest_returns,
    value_at_offset,
    partition_returns_by_school,
)
from rollbook.functions.numbers import percent
from rollbook.schemas import COUNT_COLUMNS
from rollbook.vocabulary import FIRST_YEAR, GRADES, REPORT_YEAR


def _retention_pct(prefix: str) -> Column:
    """Return summed ``later`` enrollment as a percentage of the earlier sum. ``prefix`` is male, female or total."""
    return percent(f"sum(later.{prefix}_enrollment)", f"sum({prefix}_enrollment)")


def compute_survival_rates(
    silver: DataFrame, entry_grade: int = 7, exit_grade: int = 10
) -> DataFrame:
    """Compute same-school cohort survival from ``entry_grade`` to ``exit_grade`` per region and entry year."""

    def get_grade_submissions(grade: int, *columns: str) -> DataFrame:
        return latest_returns(
            silver.filter(f"grade_level = '{GRADES[grade]}'"), *COUNT_COLUMNS, *columns
        )

    entry_cohorts = get_grade_submissions(entry_grade, "region_clean")
    exit_cohorts = get_grade_submissions(exit_grade).selectExpr(
        "school_id",
        f"ay_start - {exit_grade - entry_grade}L AS ay_start",
        f"struct({', '.join(COUNT_COLUMNS)}) AS later",
    )
    return (
        entry_cohorts.join(exit_cohorts, ["school_id", "ay_start"])
        .groupBy(
            F.expr("region_clean AS region_name"), F.expr("ay_start AS entry_year")
        )
        .agg(
            F.expr("count(*) AS schools"),
            F.expr("sum(total_enrollment) AS entrants"),
            F.expr("sum(later.total_enrollment) AS survivors"),
            _retention_pct("total").alias("survival_pct"),
            _retention_pct("male").alias("male_survival_pct"),
            _retention_pct("female").alias("female_survival_pct"),
        )
    )


def compute_transition_rates(silver: DataFrame) -> DataFrame:
    """Compute, per year and grade, the same-school transition rate into the next grade the following year.

    Rates are reported overall and by sex to show where attrition occurs and whom it affects most.
    """
    transitions = partition_returns_by_school(silver, *COUNT_COLUMNS).withColumn(
        "later",
        value_at_offset(f"struct({', '.join(COUNT_COLUMNS)})", years=1, grades=1),
    )
    rate_columns = {
        "total": "transition_pct",
        "male": "male_transition_pct",
        "female": "female_transition_pct",
    }
    return (
        transitions.filter("later IS NOT NULL")
        .groupBy("ay_start", "grade_level")
        .agg(
            F.expr("count(*) AS schools"),
            F.expr("sum(total_enrollment) AS learners"),
            *(
                _retention_pct(prefix).alias(name)
                for prefix, name in rate_columns.items()
            ),
        )
    )


def project_enrollment(
    silver: DataFrame,
    base_year: int = REPORT_YEAR,
    horizon: int = 5,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Project enrollment per school and grade for ``horizon`` years after ``base_year`` using cohort progression.

    Each grade is projected from the grade below using the progression rate observed since ``first_year``,
    or 1.0 if the rate is unknown. Enrollment is held constant if the school does not report the grade below.
    """
    history = silver.filter(f"ay_start BETWEEN {first_year} AND {base_year}")
    window = "OVER (PARTITION BY school_id, grade_order)"
    rate_sql = f"try_divide(sum(if(intake IS NULL, NULL, total_enrollment)) {window}, sum(intake) {window})"
    projections = (
        partition_returns_by_school(history, "total_enrollment")
        .withColumn("intake", value_at_offset("total_enrollment", years=-1, grades=-1))
        .withColumn("rate", F.expr(f"coalesce({rate_sql}, 1D)"))
        .filter(f"ay_start = {base_year}")
        .withColumn("total_0", F.expr("double(total_enrollment)"))
    )
    for step in range(horizon):
        projected_total = value_at_offset(f"total_{step}", grades=-1) * F.col("rate")
        projections = projections.withColumn(
            f"total_{step + 1}", F.coalesce(projected_total, f"total_{step}")
        )
    stack_args = ", ".join(
        f"{base_year + step}, total_{step}" for step in range(1, horizon + 1)
    )
    return projections.selectExpr(
        "school_id",
        "grade_level",
        f"stack({horizon}, {stack_args}) AS (ay_start, projected_total)",
    )
