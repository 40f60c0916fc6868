"""The report stage: build the load summary and KPI sections from the stored layers without modifying them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from rollbook.functions.education import is_known_grade
from rollbook.functions.numbers import percent
from rollbook.plans import cleaning, gold, kpis, views
from rollbook.plans.bronze import BRONZE
from rollbook.plans.silver import QUALITY_LOG, QUARANTINE, SILVER
from rollbook.sources.warehouse import Snapshot
from rollbook.vocabulary import REPORT_YEAR

REPORT_LINES = "report_lines"

TITLES = {
    "layer_summary": "Load summary",
    "kpi_national_trend": "National enrollment by school year",
    "kpi_regional_extremes": "Largest and smallest regions",
    "kpi_jhs_parity": "Gender parity in junior high school (GPI is female / male)",
    "kpi_jhs_average_gpi": "Mean junior high GPI",
    "kpi_survival_extremes": "Lowest and highest junior high survival (Grade 10 as a percentage of Grade 7)",
    "kpi_survival_summary": "Mean regional survival, and the gap between best and worst",
    "kpi_covid_drops": "Steepest drops in the first pandemic year",
    "kpi_level_share": "Learners by education level",
}

# The (item, value) expressions for sections that produce one report line per row.
# All other sections have a single row, which is unpivoted to one line per column.
_LINE_COLUMNS = {
    "kpi_national_trend": ("sy", "replace(total_learners, ',')"),
    "kpi_regional_extremes": ("region_name", "total_learners"),
    "kpi_jhs_parity": ("grade_name", "gpi"),
    "kpi_survival_extremes": ("region_name", "jhs_survival_rate_pct"),
    "kpi_covid_drops": ("region_name", "pct_change"),
    "kpi_level_share": ("education_level", "pct_of_year"),
}


def _with_pass_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("pass_rate_pct", percent("silver_rows", "bronze_rows"))


def layer_summary(snapshot: Snapshot, bronze: DataFrame) -> DataFrame:
    """Return the row count of each stored layer, the fix and rejection counts, and the pass rate.

    Fixes are counted as quality log entries, up to four per row. Rejections are counted from the quarantine
    table, because the log retains rejections for rows that a replay has since accepted.
    """
    sources = {
        "bronze_rows": bronze,
        "silver_rows": snapshot.read(SILVER),
        "fact_rows": snapshot.read(gold.FACT),
        "fix_entries": snapshot.read(QUALITY_LOG).filter(
            f"action <> '{cleaning.REJECTED}'"
        ),
        "rejected_rows": snapshot.read(QUARANTINE),
    }
    tagged = reduce(
        DataFrame.union,
        (df.selectExpr(f"{tag} AS tag") for tag, df in enumerate(sources.values())),
    )
    return _with_pass_rate(
        tagged.selectExpr(
            *(f"count_if(tag = {tag}) AS {name}" for tag, name in enumerate(sources))
        )
    )


def expected_layer_summary(validated: DataFrame) -> DataFrame:
    """Compute the expected `layer_summary` from validation results in one pass, without writing Silver or Gold."""
    fix_count_sql = " + ".join(
        f"count_if({cleaning.ACCEPTED} AND {rule.counter})"
        for rule in cleaning.FIX_RULES
    )
    counts = validated.withColumn(
        "is_known_grade", is_known_grade("grade_text")
    ).selectExpr(
        "coalesce(sum(copies), 0) AS bronze_rows",
        f"count_if({cleaning.ACCEPTED}) AS silver_rows",
        f"count_if({cleaning.ACCEPTED} AND is_known_grade) AS fact_rows",
        f"{fix_count_sql} AS fix_entries",
        "count(issue_type) AS rejected_rows",
    )
    return _with_pass_rate(counts)


def build_sections(
    snapshot: Snapshot, bronze: DataFrame | None = None, year: int = REPORT_YEAR
) -> dict[str, DataFrame]:
    """Build the report sections, keyed by name in display order. The KPIs are computed from the stored cube.

    ``bronze`` is required only if Bronze is stored outside the warehouse.
    """
    facts = gold.cube(snapshot)
    parity = views.gender_parity(facts)
    survival = views.dropout_proxy(facts)
    return {
        "layer_summary": layer_summary(
            snapshot, snapshot.read(BRONZE) if bronze is None else bronze
        ),
        "kpi_national_trend": kpis.national_trend(
            views.national_enrollment_trend(facts)
        ),
        "kpi_regional_extremes": kpis.regional_extremes(
            views.regional_enrollment(facts), year
        ),
        "kpi_jhs_parity": kpis.level_parity(parity, year),
        "kpi_jhs_average_gpi": kpis.level_average_gpi(parity, year),
        "kpi_survival_extremes": kpis.survival_extremes(survival, year),
        "kpi_survival_summary": kpis.survival_summary(survival, year),
        "kpi_covid_drops": kpis.covid_drops(views.covid_impact(facts)),
        "kpi_level_share": kpis.level_share(views.education_level_summary(facts), year),
    }


def _flatten_section(name: str, section: DataFrame) -> DataFrame:
    if name not in _LINE_COLUMNS:
        structs = (
            f"struct({index}, '{column}', double({column}))"
            for index, column in enumerate(section.columns, 1)
        )
        return section.selectExpr(
            f"'{name}' AS section",
            f"inline(array({', '.join(structs)})) AS (position, item, value)",
        )
    item, value = _LINE_COLUMNS[name]
    position = "position"
    if "side" in section.columns:
        position = "row_number() OVER (ORDER BY side IN ('bottom', 'highest'), position) AS position"
    return section.selectExpr(
        f"'{name}' AS section", position, f"{item} AS item", f"double({value}) AS value"
    )


def flatten_report(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Flatten the key metrics from `build_sections` into one table: ``section``, ``position``, ``item``, ``value``."""
    return reduce(
        DataFrame.unionByName,
        (_flatten_section(name, section) for name, section in sections.items()),
    )
