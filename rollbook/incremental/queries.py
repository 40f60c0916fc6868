"""Queries that run the incremental jobs on a data directory's tables, split into several loads.

Each query runs in a temporary warehouse and returns the final state of its table.
"""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.dates import period_conditions, utc
from rollbook.incremental import dimensions, returns, silver_runs, summary
from rollbook.plans import cleaning
from rollbook.schemas import CLEAN_CONTENT_COLUMNS, SUBMISSION_ORDER
from rollbook.sources.tables import InputTables
from rollbook.sources.warehouse import Warehouse

# Cutoff timestamps between consecutive loads.
SILVER_RUN_CUTOFFS = (utc(2020, 10), utc(2022, 10))
REGION_LOAD_CUTOFFS = (utc(2020), utc(2022))
LATE_FACTS_FROM = utc(2023, 8)
RECENT_ENTRIES_FROM = utc(2020)


def upsert_latest_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest counts per school, year and grade after upserting newly cleaned rows."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with warehouse.change() as change:
        returns.initialize(change, tables.history, SUBMISSION_ORDER)
    ingestion_order = ("ingested_at", "bronze_id")
    cleaned = cleaning.select_valid_rows(
        cleaning.deduplicate_and_validate(tables.raw, tables.aliases), *ingestion_order
    )
    with warehouse.change() as change:
        returns.upsert(change, cleaned, ingestion_order)
    return warehouse.read(returns.LATEST_RETURNS)


def gold_year_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gold summary after merging late-arriving Silver rows into only the affected school years."""
    history = InputTables(spark, data_dir).history
    is_on_time, is_late = period_conditions("processed_at", LATE_FACTS_FROM)
    warehouse = Warehouse.temporary(spark)
    with warehouse.change() as change:
        summary.rebuild(change, history.filter(is_on_time))
    with warehouse.change() as change:
        summary.fold_in(
            change, history.filter(is_late), load_id=LATE_FACTS_FROM.isoformat()
        )
    return warehouse.read(summary.SUMMARY)


def dim_region_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region dimension after three loads, each of which preserves existing region ids."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for load_no, load_filter in enumerate(
        period_conditions("processed_at", *REGION_LOAD_CUTOFFS), start=1
    ):
        with warehouse.change() as change:
            dimensions.merge_regions(
                change, tables.history.filter(load_filter), tables.islands, load_no
            )
    return warehouse.read(dimensions.STABLE_REGIONS)


def school_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 school dimension after loading recent entries, then older ones as late arrivals."""
    register = InputTables(spark, data_dir).register
    warehouse = Warehouse.temporary(spark)
    for load_filter in reversed(period_conditions("changed_at", RECENT_ENTRIES_FROM)):
        with warehouse.change() as change:
            dimensions.merge_school_entries(change, register.filter(load_filter))
    return warehouse.read(dimensions.SCHOOL_VERSIONS).drop("school_bucket")
