"""Regional trends and comparisons. Window functions here run only on aggregates, never on row-level data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions import education
from rollbook.functions.dates import utc_day
from rollbook.functions.numbers import percent, rounded_percent
from rollbook.plans.facts import Facts, with_island_group
from rollbook.plans.views import grade_pairs
from rollbook.schemas import COUNT_COLUMNS
from rollbook.vocabulary import FIRST_YEAR, PRE_PANDEMIC_YEAR, REPORT_YEAR


def _previous_year_sql(column: str, partition_keys: str) -> str:
    """Return SQL for the value of ``column`` at exactly ``ay_start - 1``, or null if that year is missing."""
    window = f"OVER (PARTITION BY {partition_keys} ORDER BY ay_start)"
    return f"if(lag(ay_start) {window} + 1 = ay_start, lag({column}) {window}, NULL)"


def roll_up_enrollment(silver: DataFrame, islands: DataFrame) -> DataFrame:
    """Roll up yearly enrollment, school counts and GPI to region, island group and nation, by level and overall."""
    sum_exprs = [F.expr(f"sum({column}) AS {column}") for column in COUNT_COLUMNS]
    school_totals = (
        silver.filter(education.is_fact())
        .withColumns(
            {
                "region_name": F.col("region_clean"),
                "education_level": education.education_level(),
            }
        )
        .groupBy("ay_start", "region_name", "education_level", "school_id")
        .agg(*sum_exprs)
    )
    geo_groupings = (["island_group", "region_name"], ["island_group"], [])
    grouping_sets = [
        ["ay_start", *geo, *level]
        for geo in geo_groupings
        for level in (["education_level"], [])
    ]
    scope_sql = "elt(1 + grouping(region_name) + grouping(island_group), 'region', 'island', 'nation')"
    return (
        with_island_group(school_totals, islands)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.expr(f"{scope_sql} AS scope"),
            F.expr("count(DISTINCT school_id) AS schools"),
            *sum_exprs,
        )
        .selectExpr(
            "ay_start",
            "scope",
            "island_group",
            "region_name",
            "education_level",
            "total_enrollment AS total_learners",
            "schools",
            "try_divide(female_enrollment, male_enrollment) AS gpi",
        )
    )


def compute_recovery(
    facts: Facts, base_year: int = PRE_PANDEMIC_YEAR, last_year: int = REPORT_YEAR
) -> DataFrame:
    """Compute each region's year-over-year growth, enrollment relative to ``base_year`` and recovery year.

    The drop occurs in ``base_year + 1``, so the search for a return to baseline starts at ``base_year + 2``.
    """
    recovered_sql = (
        f"ay_start BETWEEN {base_year + 2} AND {last_year} AND total_learners >= base"
    )
    return (
        facts.totals("region_name", "ay_start")
        .selectExpr(
            "region_name",
            "ay_start",
            "total_enrollment AS total_learners",
            f"{_previous_year_sql('total_enrollment', 'region_name')} AS previous",
            f"max(if(ay_start = {base_year}, total_enrollment, NULL)) OVER (PARTITION BY region_name) AS base",
        )
        .withColumns(
            {
                "yoy_pct": percent("total_learners - previous", "previous"),
                f"pct_of_{base_year}": percent("total_learners", "base"),
                "recovery_year": F.expr(
                    f"min(if({recovered_sql}, ay_start, NULL)) OVER (PARTITION BY region_name)"
                ),
            }
        )
        .drop("previous", "base")
    )


def compute_sector_shares(facts: Facts) -> DataFrame:
    """Compute the government and private shares of each region's enrollment, with the previous year's shares."""
    return (
        facts.totals("region_name", "ay_start", "sector")
        .selectExpr(
            "region_name",
            "ay_start",
            "sector",
            "total_enrollment AS total_learners",
            "sum(total_enrollment) OVER (PARTITION BY region_name, ay_start) AS region_learners",
        )
        .withColumn("share_pct", rounded_percent("total_learners", "region_learners"))
        .withColumn(
            "previous_share_pct",
            F.expr(_previous_year_sql("share_pct", "region_name, sector")),
        )
        .drop("region_learners")
    )


def compute_island_survival(facts: Facts, islands: DataFrame) -> DataFrame:
    """Compute the survival proxy per island group and year, with the minimum and maximum regional rates."""
    regional_rate = percent("grade10_enrollment", "grade7_enrollment")
    return (
        with_island_group(grade_pairs(facts), islands)
        .groupBy("ay_start", "island_group")
        .agg(
            F.expr("count(*) AS regions"),
            F.expr("sum(grade7_enrollment) AS grade7_enrollment"),
            F.expr("sum(grade10_enrollment) AS grade10_enrollment"),
            percent("sum(grade10_enrollment)", "sum(grade7_enrollment)").alias(
                "survival_pct"
            ),
            F.min(regional_rate).alias("lowest_pct"),
            F.max(regional_rate).alias("highest_pct"),
        )
    )


def fit_parity_trends(
    facts: Facts,
    first_year: int = FIRST_YEAR,
    last_year: int = REPORT_YEAR,
    min_years: int = 3,
) -> DataFrame:
    """Fit a least-squares line to yearly GPI per region and grade, evaluated at ``first_year`` and ``last_year + 1``."""
    regression_args = (
        f"try_divide(female_enrollment, male_enrollment), ay_start - {first_year}"
    )
    num_years = last_year + 1 - first_year
    return (
        facts.totals("region_name", "grade_name", "ay_start")
        .filter(
            f"ay_start BETWEEN {first_year} AND {last_year} AND male_enrollment > 0"
        )
        .groupBy("region_name", "grade_name")
        .agg(
            F.expr("int(count(*)) AS years"),
            F.expr(f"regr_intercept({regression_args}) AS fitted_{first_year}"),
            F.expr(
                f"regr_intercept({regression_args}) + {num_years} * regr_slope({regression_args}) AS fitted_{last_year + 1}"
            ),
        )
        .filter(f"years >= {min_years}")
    )


def compute_restatements(silver: DataFrame) -> DataFrame:
    """Compute each school year's cumulative national total as of the end of each UTC processing month."""
    return (
        silver.filter(education.is_fact())
        .groupBy(
            "ay_start", F.trunc(utc_day("processed_at"), "month").alias("month_start")
        )
        .agg(F.expr("sum(total_enrollment) AS added_learners"))
        .selectExpr(
            "*",
            "sum(added_learners) OVER (PARTITION BY ay_start ORDER BY month_start) AS reported_learners",
            "sum(added_learners) OVER (PARTITION BY ay_start) AS final_learners",
        )
        .withColumn("pct_of_final", percent("reported_learners", "final_learners"))
        .drop("final_learners")
    )
