"""The current state of each school: its latest enrollment submissions (returns) and latest register entry.

After deduplication, a school has at most thirteen submissions per year. This bounds the size of the
``school_id`` window partitions in the school-level analyses, even if the input is skewed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.education import grade_order, is_known_grade
from rollbook.operators.copies import keep_latest
from rollbook.operators.sizing import (
    materialize_in_small_tasks,
    estimate_partition_count,
)
from rollbook.schemas import REGISTER_ENTRY_ORDER, SUBMISSION_KEY, SUBMISSION_ORDER

# More than twice the number of grades, so a grade offset never matches a row from another year.
_SLOTS_PER_YEAR = 32


def latest_returns(silver: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` of the latest submission per school, year and known grade. Corrections supersede earlier rows.

    Adds ``grade_order`` and ``slot``, a sort key that orders a school's submissions by year, then grade.
    """
    valid_rows = silver.filter(F.expr("school_id IS NOT NULL") & is_known_grade())
    latest = keep_latest(
        valid_rows.select(*SUBMISSION_KEY, *SUBMISSION_ORDER, *columns),
        SUBMISSION_KEY,
        SUBMISSION_ORDER,
    )
    return (
        materialize_in_small_tasks(latest)
        .withColumn("grade_order", grade_order())
        .withColumn("slot", F.expr(f"ay_start * {_SLOTS_PER_YEAR}L + grade_order"))
    )


def partition_returns_by_school(silver: DataFrame, *columns: str) -> DataFrame:
    """Repartition `latest_returns` by ``school_id`` so that all per-school windows share one shuffle.

    Each window re-sorts the rows in a partition, so the partition count scales with the size of ``silver``.
    """
    submissions = latest_returns(silver, *columns)
    num_partitions = estimate_partition_count(silver)
    if num_partitions <= silver.sparkSession.sparkContext.defaultParallelism:
        return submissions.repartition("school_id")
    return submissions.repartition(num_partitions, "school_id")


def value_at_offset(column: str, years: int = 0, grades: int = 0) -> Column:
    """Return ``column`` from the same school's submission at the given year and grade offset, or null if missing.

    Any number of offset lookups share one shuffle and one sort, whereas each self-join would need its own.
    """
    offset = years * _SLOTS_PER_YEAR + grades
    bound = f"{abs(offset)} {'FOLLOWING' if offset > 0 else 'PRECEDING'}"
    return F.expr(
        f"max({column}) OVER (PARTITION BY school_id ORDER BY slot RANGE BETWEEN {bound} AND {bound})"
    )


def get_latest_register_entries(register: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` of the latest register entry for each school."""
    entries = register.select(
        "school_id",
        *REGISTER_ENTRY_ORDER,
        *(name for name in columns if name not in REGISTER_ENTRY_ORDER),
    )
    return materialize_in_small_tasks(
        keep_latest(entries, ["school_id"], REGISTER_ENTRY_ORDER).select(
            "school_id", *columns
        )
    )
