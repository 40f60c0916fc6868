"""The Gold stage: build four dimensions, the enrollment fact table, the aggregate cube and six views from Silver."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import vocabulary
from rollbook.functions import education
from rollbook.functions.numbers import ratio_half_even
from rollbook.functions.text import map_literal_values
from rollbook.operators.constraints import enforce
from rollbook.operators.joins import lookup_join
from rollbook.operators.limits import estimated_rows
from rollbook.operators.numbering import number_by_key, number_in_order
from rollbook.operators.sizing import small_task_settings
from rollbook.plans import views
from rollbook.plans.facts import (
    Cube,
    SilverFacts,
    StarSchema,
    build_cube,
    with_island_group,
)
from rollbook.schemas import COUNT_COLUMNS, YEAR_COLUMNS
from rollbook.session import run_concurrently
from rollbook.sources.scratch import materialize, scratch_scope
from rollbook.sources.tables import literal_table
from rollbook.sources.warehouse import Change, Snapshot

FACT = "fact_enrollment"
CUBE = "enrollment_cube"
DIM_REGION = "dim_region"
DIM_SCHOOL_TYPE = "dim_school_type"
DIM_GRADE_LEVEL = "dim_grade_level"
DIM_ACADEMIC_YEAR = "dim_academic_year"

DIMENSIONS = {
    "region_id": DIM_REGION,
    "school_type_id": DIM_SCHOOL_TYPE,
    "grade_id": DIM_GRADE_LEVEL,
    "year_id": DIM_ACADEMIC_YEAR,
}

# Table name -> (primary key, nullable columns).
CONSTRAINTS = {table: (key, ()) for key, table in DIMENSIONS.items()} | {
    FACT: ("fact_id", ("gender_parity_index",))
}

SCHOOL_TYPE_IDS = {
    name: type_id for type_id, name in enumerate(vocabulary.SCHOOL_TYPES, start=1)
}
GRADE_IDS = {name: grade_id for grade_id, name in enumerate(vocabulary.GRADES, start=1)}

logger = logging.getLogger(__name__)


def dim_region(silver: DataFrame, islands: DataFrame) -> DataFrame:
    """Build the region dimension from ``silver``, with island groups and surrogate keys in name order."""
    region_names = silver.selectExpr("region_clean AS region_name").distinct()
    regions = number_in_order(
        with_island_group(region_names, islands), ["region_name"], "region_id"
    )
    return regions.selectExpr(
        "int(region_id) AS region_id", "region_name", "island_group"
    )


def dim_academic_year(
    silver: DataFrame, pandemic_years: Sequence[int] = vocabulary.PANDEMIC_YEARS
) -> DataFrame:
    """Return the distinct label and year combinations in ``silver``, with chronological keys and a pandemic flag."""
    years = number_in_order(
        silver.select("sy", *YEAR_COLUMNS).distinct(), [*YEAR_COLUMNS, "sy"], "year_id"
    )
    return years.selectExpr("int(year_id) AS year_id", "sy", *YEAR_COLUMNS).withColumn(
        "is_pandemic_year", education.pandemic_flag("ay_start", pandemic_years)
    )


def dim_school_type(spark: SparkSession) -> DataFrame:
    """Build the static dimension of the three school types and their sectors."""
    rows = [
        (type_id, name, vocabulary.SCHOOL_SECTORS[name])
        for name, type_id in SCHOOL_TYPE_IDS.items()
    ]
    return literal_table(
        spark, rows, "school_type_id", "school_type", "sector"
    ).coalesce(1)


def dim_grade_level(spark: SparkSession) -> DataFrame:
    """Build the static dimension of the thirteen grades, with education level and sort order."""
    rows = [
        (grade_id, name, vocabulary.GRADE_LEVELS[name], grade_id - 1)
        for name, grade_id in GRADE_IDS.items()
    ]
    return literal_table(
        spark, rows, "grade_id", "grade_name", "education_level", "grade_order"
    ).coalesce(1)


def fact_enrollment(
    silver: DataFrame, region_dim: DataFrame, year_dim: DataFrame
) -> DataFrame:
    """Build one fact per Silver row that matches all four dimensions, assigning IDs in ``silver_id`` order.

    A year with multiple labels resolves to its highest ``year_id`` to prevent join fan-out.
    """
    region_ids = region_dim.selectExpr("region_name AS region_clean", "region_id")
    year_ids = year_dim.groupBy(*YEAR_COLUMNS).agg(F.expr("max(year_id) AS year_id"))
    joined = lookup_join(
        silver.filter(education.is_fact()), region_ids, ["region_clean"], "inner"
    )
    joined = lookup_join(joined, year_ids, YEAR_COLUMNS, "inner").withColumns(
        {
            "school_type_id": map_literal_values("school_type_clean", SCHOOL_TYPE_IDS),
            "grade_id": map_literal_values("grade_level", GRADE_IDS),
        }
    )
    parity = F.when(
        F.expr("male_enrollment > 0"),
        ratio_half_even("female_enrollment", "male_enrollment"),
    )
    facts = joined.select("silver_id", *DIMENSIONS, *COUNT_COLUMNS)
    return number_by_key(
        facts, ["silver_id"], "fact_id", estimated_rows(silver)
    ).select(
        "fact_id", *DIMENSIONS, *COUNT_COLUMNS, parity.alias("gender_parity_index")
    )


def _write_and_validate(
    change: Change, table: str, build: Callable[..., DataFrame], *inputs
) -> int:
    """Overwrite ``table``, validate the written data against its constraints and return the row count."""
    change.replace(table, build(*inputs))
    return enforce(table, change.read(table), *CONSTRAINTS[table])


def _pre_aggregate_silver(silver: DataFrame) -> DataFrame:
    """Materialize a small aggregate of ``silver`` in one scan, preserving its regions, years and totals."""
    fact_cols = (
        F.when(education.is_fact(), F.col(name)).alias(name)
        for name in ("school_type_clean", "grade_level")
    )
    grouped = silver.groupBy("region_clean", "sy", *YEAR_COLUMNS, *fact_cols)
    return materialize(
        grouped.agg(*(F.sum(column).alias(column) for column in COUNT_COLUMNS))
    )


def write_dimensions(change: Change, silver: DataFrame, islands: DataFrame) -> None:
    """Overwrite the four dimension tables. This runs before the fact table is built."""
    run_concurrently(
        change.spark,
        partial(_write_and_validate, change, DIM_REGION, dim_region, silver, islands),
        partial(
            _write_and_validate, change, DIM_ACADEMIC_YEAR, dim_academic_year, silver
        ),
        partial(
            _write_and_validate, change, DIM_SCHOOL_TYPE, dim_school_type, change.spark
        ),
        partial(
            _write_and_validate, change, DIM_GRADE_LEVEL, dim_grade_level, change.spark
        ),
    )


def keyed_facts(stored: Snapshot, silver: DataFrame) -> DataFrame:
    """Build fact rows from ``silver``, looking up surrogate keys in the stored dimensions."""
    return fact_enrollment(
        silver, stored.read(DIM_REGION), stored.read(DIM_ACADEMIC_YEAR)
    )


def publish_views(change: Change, silver: DataFrame, islands: DataFrame) -> None:
    """Write the aggregate `cube` and publish each view from it as plain Parquet for readers without this library."""
    change.replace(CUBE, build_cube(SilverFacts(silver, islands)))
    facts = cube(change)

    def publish_view(name: str) -> None:
        views.build_sorted_view(facts, name).write.parquet(change.draft(name))

    run_concurrently(
        change.spark, *(partial(publish_view, name) for name in views.VIEWS)
    )


@scratch_scope()
def rebuild(change: Change, silver: DataFrame, islands: DataFrame) -> int:
    """Overwrite the star schema, cube and published views, and return the fact row count.

    Raises `ConstraintError` if a table violates its `CONSTRAINTS`, so that the transaction is not committed.
    """
    aggregated = _pre_aggregate_silver(silver)

    def write_star_schema() -> int:
        write_dimensions(change, aggregated, islands)
        return _write_and_validate(change, FACT, keyed_facts, change, silver)

    with small_task_settings(silver):
        fact_count, _ = run_concurrently(
            change.spark,
            write_star_schema,
            partial(publish_views, change, aggregated, islands),
        )
    logger.info("Gold: %d facts", fact_count)
    return fact_count


def cube(stored: Snapshot) -> Cube:
    """Return the stored facts aggregated by all attributes, so views and reports avoid a fact table scan."""
    return (
        Cube(stored.read(CUBE)) if CUBE in stored else Cube.of(load_star_schema(stored))
    )


def load_star_schema(stored: Snapshot, fact_df: DataFrame | None = None) -> StarSchema:
    """Return a star schema of the stored dimensions and ``fact_df``, which defaults to the stored fact table."""
    dimensions = {key: stored.read(table) for key, table in DIMENSIONS.items()}
    return StarSchema(stored.read(FACT) if fact_df is None else fact_df, dimensions)
