"""Plausibility checks for counts that pass cleaning but are inconsistent with the school's other submissions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.analytics.returns import partition_returns_by_school
from rollbook.schemas import SUBMISSION_KEY
from rollbook.vocabulary import FIRST_YEAR, REPORT_YEAR


def find_outliers(
    silver: DataFrame, mad_threshold: float = 10, min_submissions: int = 8
) -> DataFrame:
    """Find submissions far from their school's median grade size, such as those with an extra or missing digit.

    Distance is measured in multiples of the median absolute deviation (``mad``), floored at 1 learner.
    """
    school_window = Window.partitionBy("school_id")
    return (
        partition_returns_by_school(silver, "total_enrollment")
        .withColumns(
            {
                "returns": F.count("*").over(school_window),
                "median_total": F.median("total_enrollment").over(school_window),
            }
        )
        .filter(f"returns >= {min_submissions}")
        .withColumn("deviation", F.expr("abs(total_enrollment - median_total)"))
        .withColumn("mad", F.median("deviation").over(school_window))
        .filter(f"deviation > {mad_threshold} * greatest(mad, 1)")
        .select("silver_id", *SUBMISSION_KEY, "total_enrollment", "median_total", "mad")
    )


def find_gaps(
    silver: DataFrame, first_year: int = FIRST_YEAR, last_year: int = REPORT_YEAR
) -> DataFrame:
    """Find missing years between a school's submissions for a grade, and linearly interpolate their totals.

    ``whole_school`` is true if the school reported no grades at all that year.
    """
    in_period = silver.filter(f"ay_start BETWEEN {first_year} AND {last_year}")
    grade_window = Window.partitionBy("school_id", "grade_level").orderBy("ay_start")
    return (
        partition_returns_by_school(in_period, "total_enrollment")
        .withColumn(
            "school_years",
            F.collect_set("ay_start").over(Window.partitionBy("school_id")),
        )
        .withColumn(
            "next", F.lead(F.struct("ay_start", "total_enrollment")).over(grade_window)
        )
        .filter("next.ay_start > ay_start + 1")
        .withColumnRenamed("ay_start", "previous_year")
        .withColumn(
            "ay_start",
            F.expr("explode(sequence(previous_year + 1, next.ay_start - 1))"),
        )
        .selectExpr(
            "school_id",
            "grade_level",
            "ay_start",
            "previous_year",
            "next.ay_start AS next_year",
            """total_enrollment + (double(next.total_enrollment) - total_enrollment)
                                  * (ay_start - previous_year) / (next.ay_start - previous_year) AS estimated_total""",
            "NOT array_contains(school_years, ay_start) AS whole_school",
        )
    )
