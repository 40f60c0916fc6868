"""The KPI sections of the report. Each takes one of the Gold views; ties are broken by name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.ranking import first_and_last_rows, first_rows, with_position
from rollbook.vocabulary import JUNIOR_HIGH, REPORT_YEAR, year_label

PANDEMIC_FLAG = "⚠ COVID"


def _filter_by_year(view: DataFrame, year: int) -> DataFrame:
    return view.filter(f"sy = '{year_label(year)}'")


def _mean_of_rounded(column: str) -> str:
    """Return SQL to average values with up to four decimal places. A decimal sum makes it independent of row order."""
    return f"try_divide(double(sum(CAST({column} AS DECIMAL(28, 4)))), count({column}))"


def national_trend(trend: DataFrame) -> DataFrame:
    """Return the national trend in chronological order, with formatted totals and pandemic years flagged."""
    return with_position(trend, {"ay_start": "asc", "sy": "asc"}).selectExpr(
        "position",
        "sy",
        "format_number(total_learners, 0) AS total_learners",
        "national_gpi",
        f"if(is_pandemic_year = 1, '{PANDEMIC_FLAG}', '') AS flag",
    )


def regional_extremes(
    regional: DataFrame, year: int = REPORT_YEAR, limit: int = 3
) -> DataFrame:
    """Return the top and bottom ``limit`` regions by enrollment, each group in descending order."""
    regions = _filter_by_year(regional, year).select(
        "region_name", "total_learners", "regional_gpi"
    )
    return first_and_last_rows(
        regions,
        {"total_learners": "desc", "region_name": "asc"},
        limit,
        ("top", "bottom"),
    )


def _filter_by_year_and_level(parity: DataFrame, year: int, level: str) -> DataFrame:
    return _filter_by_year(parity, year).filter(F.col("education_level") == level)


def level_parity(
    parity: DataFrame, year: int = REPORT_YEAR, level: str = JUNIOR_HIGH
) -> DataFrame:
    """Return gender parity for each grade of one education level, in grade order."""
    grades = with_position(
        _filter_by_year_and_level(parity, year, level), {"grade_order": "asc"}
    )
    return grades.select("position", "grade_name", "gpi", "parity_status")


def level_average_gpi(
    parity: DataFrame, year: int = REPORT_YEAR, level: str = JUNIOR_HIGH
) -> DataFrame:
    """Return the unweighted mean of the rounded GPI values in `level_parity`."""
    return _filter_by_year_and_level(parity, year, level).selectExpr(
        f"{_mean_of_rounded('gpi')} AS avg_gpi"
    )


def survival_extremes(
    survival: DataFrame, year: int = REPORT_YEAR, limit: int = 3
) -> DataFrame:
    """Return the regions with the lowest and highest survival rates, each group in ascending order."""
    regions = survival.filter(f"ay_start = {year}").drop("ay_start")
    return first_and_last_rows(
        regions,
        {"jhs_survival_rate_pct": "asc", "region_name": "asc"},
        limit,
        ("lowest", "highest"),
    )


def survival_summary(survival: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Return the unweighted mean and the range (max - min) of the regional survival rates."""
    return survival.filter(f"ay_start = {year}").selectExpr(
        f"{_mean_of_rounded('jhs_survival_rate_pct')} AS national_surv",
        "max(jhs_survival_rate_pct) - min(jhs_survival_rate_pct) AS gap",
    )


def covid_drops(impact: DataFrame, limit: int = 5) -> DataFrame:
    """Return the regions with the steepest enrollment drop. Regions with a null ``pct_change`` sort first."""
    return first_rows(impact, {"pct_change": "asc", "region_name": "asc"}, limit)


def level_share(levels: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Return each education level's share of the year's enrollment, largest first."""
    shares = _filter_by_year(levels, year).select(
        "education_level", "total_learners", "pct_of_year"
    )
    return with_position(shares, {"pct_of_year": "desc", "education_level": "asc"})
