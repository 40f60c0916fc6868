"""Named approximation and sampling queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.estimates import sampling, screening, sketches
from rollbook.functions.dates import period_conditions, utc
from rollbook.sources.tables import InputTables
from rollbook.sources.warehouse import Warehouse

# Rows ingested at or after this cutoff are screened for duplicates of rows ingested before it.
NEW_ROWS_FROM = utc(2021, 10)


def approx_reporting_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting schools per region and year, with rollup totals, using only persisted sketches."""
    with Warehouse.temporary(spark).change() as txn:
        txn.append(
            sketches.SCHOOL_SKETCHES,
            sketches.build_school_sketches(InputTables(spark, data_dir).history),
        )
    return sketches.estimate_distinct_schools(txn.read(sketches.SCHOOL_SKETCHES))


def approx_grade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate grade size quantiles per region and year to highlight very small and overcrowded grades."""
    return sketches.grade_size_quantiles(InputTables(spark, data_dir).history)


def frequent_unknown_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent unknown region spellings, excluding the long tail of rare typos."""
    tables = InputTables(spark, data_dir)
    return sketches.frequent_unknown_spellings(tables.raw, tables.aliases)


def approx_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag newly ingested rows that may duplicate older rows, using a persisted Bloom filter."""
    raw = InputTables(spark, data_dir).raw
    is_old, is_new = period_conditions("ingested_at", NEW_ROWS_FROM)
    with Warehouse.temporary(spark).change() as txn:
        screening.write_seen_filter(txn, raw.filter(is_old))
    return screening.flag_maybe_seen(txn, raw.filter(is_new)).select(
        "bronze_id", "source_file", "maybe_seen"
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of twenty Silver rows per region and year, with sampling weights."""
    silver = InputTables(spark, data_dir).history
    population = silver.select(
        "silver_id", "school_id", "ay_start", "region_clean", "total_enrollment"
    )
    return sampling.stratified_sample(
        population, ["ay_start", "region_clean"], "silver_id"
    )
