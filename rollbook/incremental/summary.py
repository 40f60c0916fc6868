"""Gold summary by year, region, school type and grade, updated incrementally with late-arriving Silver rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.education import is_fact
from rollbook.incremental.partitions import merge_partitions
from rollbook.sources.scratch import materialize, scratch_scope
from rollbook.sources.warehouse import Change

SUMMARY = "gold_year_summary"

_GROUP_KEYS = ("ay_start", "region_name", "school_type", "grade_name")
_SUM_COLUMNS = (
    "fact_rows",
    "late_rows",
    "total_learners",
    "male_learners",
    "female_learners",
)


def _sum_by_keys(df: DataFrame) -> DataFrame:
    return df.groupBy(*_GROUP_KEYS).agg(
        *(F.expr(f"sum({column}) AS {column}") for column in _SUM_COLUMNS)
    )


def _summarize(silver: DataFrame, late: bool) -> DataFrame:
    facts = silver.filter(is_fact()).selectExpr(
        "ay_start",
        "region_clean AS region_name",
        "school_type_clean AS school_type",
        "grade_level AS grade_name",
        "1 AS fact_rows",
        f"{int(late)} AS late_rows",
        *(
            f"{prefix}_enrollment AS {prefix}_learners"
            for prefix in ("total", "male", "female")
        ),
    )
    return _sum_by_keys(facts).withColumn("year_rewritten", F.lit(late))


def _merge_late_summary(stored: DataFrame, late: DataFrame) -> DataFrame:
    return _sum_by_keys(stored.unionByName(late)).withColumn(
        "year_rewritten", F.lit(True)
    )


def rebuild(change: Change, silver: DataFrame) -> None:
    """Fully rebuild the summary table from ``silver``."""
    change.drop(SUMMARY)
    change.replace(SUMMARY, _summarize(silver, late=False), partition_by="ay_start")


@scratch_scope()
def fold_in(change: Change, late_silver: DataFrame, load_id: str) -> None:
    """Merge late-arriving rows into the summary, rewriting only the affected year partitions.

    Each ``load_id`` is applied only once, because replaying a load would double-count its rows.
    """
    applied_loads = change.notes(SUMMARY).setdefault("folded_loads", [])
    if load_id not in applied_loads:
        merge_partitions(
            change,
            SUMMARY,
            materialize(_summarize(late_silver, late=True)),
            _merge_late_summary,
            "ay_start",
        )
        applied_loads.append(load_id)
