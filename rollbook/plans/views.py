"""The six analytical views of the Gold layer.

GPI is the gender parity index, female / male. Ratios are computed from sums and are null when the denominator is 0.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.education import parity_status
from rollbook.functions.numbers import rounded_percent, rounded_ratio
from rollbook.operators.ranking import sort_keys
from rollbook.plans.facts import Facts
from rollbook.vocabulary import GRADES, PARITY_BAND, PRE_PANDEMIC_YEAR


def _aggregate_by_year_label(facts: Facts, *attributes: str) -> DataFrame:
    learner_exprs = (
        f"{prefix}_enrollment AS {prefix}_learners"
        for prefix in ("total", "male", "female")
    )
    return facts.totals("sy", *attributes).selectExpr(
        "sy", *attributes, "first_year", *learner_exprs
    )


def national_enrollment_trend(facts: Facts) -> DataFrame:
    """Return national enrollment and GPI for each school year."""
    return (
        facts.totals("sy", "ay_start", "is_pandemic_year")
        .selectExpr(
            "sy",
            "ay_start",
            "is_pandemic_year",
            "total_enrollment AS total_learners",
            "male_enrollment AS total_male",
            "female_enrollment AS total_female",
        )
        .withColumn("national_gpi", rounded_ratio("total_female", "total_male"))
    )


def regional_enrollment(facts: Facts) -> DataFrame:
    """Return enrollment and GPI for each school year and region."""
    return (
        _aggregate_by_year_label(facts, "region_name", "island_group")
        .withColumn("regional_gpi", rounded_ratio("female_learners", "male_learners"))
        .drop("first_year")
    )


def gender_parity(facts: Facts, band: tuple[float, float] = PARITY_BAND) -> DataFrame:
    """Return GPI and parity status for each grade and school year. The status is based on the unrounded GPI."""
    grade_cols = ("grade_name", "education_level", "grade_order")
    return (
        _aggregate_by_year_label(facts, *grade_cols)
        .select(*grade_cols, "sy", "male_learners", "female_learners")
        .withColumns(
            {
                "gpi": rounded_ratio("female_learners", "male_learners"),
                "parity_status": parity_status(
                    "female_learners", "male_learners", band
                ),
            }
        )
    )


def education_level_summary(facts: Facts) -> DataFrame:
    """Return enrollment by school year and education level, with each level's share of the yearly total."""
    return (
        _aggregate_by_year_label(facts, "education_level")
        .withColumn(
            "year_learners", F.sum("total_learners").over(Window.partitionBy("sy"))
        )
        .withColumn("pct_of_year", rounded_percent("total_learners", "year_learners"))
        .drop("first_year", "year_learners")
    )


def grade_pairs(facts: Facts, entry_grade: int = 7, exit_grade: int = 10) -> DataFrame:
    """Pivot the enrollment of two grades into columns, for each year and region that has both."""
    grade_by_column = {
        f"grade{grade}_enrollment": GRADES[grade] for grade in (entry_grade, exit_grade)
    }
    return (
        facts.totals("ay_start", "region_name", "grade_name")
        .filter(F.col("grade_name").isin(*grade_by_column.values()))
        .groupBy("ay_start", "region_name")
        .agg(
            *(
                F.expr(
                    f"sum(total_enrollment) FILTER (WHERE grade_name = '{grade}') AS {column}"
                )
                for column, grade in grade_by_column.items()
            )
        )
        .dropna(subset=list(grade_by_column))
    )


def dropout_proxy(
    facts: Facts, entry_grade: int = 7, exit_grade: int = 10
) -> DataFrame:
    """Return ``exit_grade`` enrollment as a percentage of ``entry_grade`` enrollment in the same year and region.

    This does not track a cohort over time, so the rate can exceed 100.
    """
    rate = rounded_percent(
        f"grade{exit_grade}_enrollment", f"grade{entry_grade}_enrollment"
    )
    return grade_pairs(facts, entry_grade, exit_grade).withColumn(
        "jhs_survival_rate_pct", rate
    )


def covid_impact(
    facts: Facts, before: int = PRE_PANDEMIC_YEAR, after: int = PRE_PANDEMIC_YEAR + 1
) -> DataFrame:
    """Return each region's enrollment change between two years. Regions missing either year are kept, with nulls."""
    return (
        facts.totals("region_name", "ay_start")
        .groupBy("region_name")
        .agg(
            *(
                F.expr(
                    f"sum(total_enrollment) FILTER (WHERE ay_start = {year}) AS enroll_{year}"
                )
                for year in (before, after)
            )
        )
        .withColumn(
            "pct_change",
            rounded_percent(f"enroll_{after} - enroll_{before}", f"enroll_{before}"),
        )
    )


# SQL view name -> (builder function, sort order).
VIEWS = {
    "vw_national_enrollment_trend": (
        national_enrollment_trend,
        {"ay_start": "asc", "sy": "asc"},
    ),
    "vw_regional_enrollment": (
        regional_enrollment,
        {"first_year": "asc", "total_learners": "desc"},
    ),
    "vw_gender_parity": (gender_parity, {"first_year": "asc", "grade_order": "asc"}),
    "vw_education_level_summary": (
        education_level_summary,
        {"first_year": "asc", "education_level": "asc"},
    ),
    "vw_dropout_proxy": (
        dropout_proxy,
        {"ay_start": "asc", "jhs_survival_rate_pct": "asc"},
    ),
    "vw_covid_impact": (covid_impact, {"pct_change": "asc", "region_name": "asc"}),
}


def build_sorted_view(facts: Facts, name: str) -> DataFrame:
    """Build the view ``name`` with the sort order defined in `VIEWS`."""
    build_view, sort_order = VIEWS[name]
    return build_view(facts).orderBy(*sort_keys(sort_order))


def register(facts: Facts) -> None:
    """Register the six views as temporary SQL views, replacing any existing ones."""
    for name in VIEWS:
        build_sorted_view(facts, name).createOrReplaceTempView(name)
