"""Entry points that run data quality audits on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import gold
from rollbook.quality import defects, feed, integrity, lineage, plausibility, spellings
from rollbook.sources.csv_records import extract_header_record
from rollbook.sources.tables import InputTables
from rollbook.sources.warehouse import Warehouse


def validate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file's header against the nine expected columns to detect schema drift before a load."""
    return feed.check_headers(
        InputTables(spark, data_dir).files.withColumn(
            "header", extract_header_record("file_text")
        )
    )


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's content hash and the number of rows that share it."""
    return feed.count_duplicates(InputTables(spark, data_dir).raw)


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source file's row count and raw learner total, to reconcile a load with the sender's figures."""
    return feed.control_totals(InputTables(spark, data_dir).raw)


def bronze_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files and rows in Bronze, and the rows that lack a region or a total."""
    return feed.audit_bronze(InputTables(spark, data_dir).raw)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: nulls, blanks, padding, distinct values and the most frequent value."""
    return feed.profile_columns(InputTables(spark, data_dir).raw)


def resent_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace duplicate rows to their original source files to detect resent exports."""
    return feed.find_file_overlap(InputTables(spark, data_dir).raw)


def file_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, rejections and pass rate per source file to show which senders need follow-up."""
    tables = InputTables(spark, data_dir)
    return feed.score_files(tables.raw, tables.aliases)


def route_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw row as a dropped duplicate, quarantined, Silver-only, or a fact."""
    tables = InputTables(spark, data_dir)
    return lineage.route_rows(tables.raw, tables.aliases)


def learner_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported learner counts with the fact table for each school year."""
    tables = InputTables(spark, data_dir)
    return lineage.reconcile_learners(tables.raw, tables.aliases)


def normalize_school_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each school type spelling in the feed with the official type it resolves to."""
    return spellings.list_school_types(InputTables(spark, data_dir).raw)


def standardize_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each region spelling in the feed with the official region it resolves to."""
    tables = InputTables(spark, data_dir)
    return spellings.list_regions(tables.raw, tables.aliases)


def suggest_region_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an official region for each unknown spelling by fuzzy matching against known spellings."""
    tables = InputTables(spark, data_dir)
    return spellings.suggest_regions(tables.raw, tables.aliases)


def alias_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve misspelled regions transitively through chains of similar spellings in the feed."""
    tables = InputTables(spark, data_dir)
    return spellings.propagate_regions(tables.raw, tables.aliases)


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a raw feed from Silver with common export defects injected, to exercise quality rules."""
    tables = InputTables(spark, data_dir)
    return defects.inject_defects(tables.history, tables.aliases)


def constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null, primary-key and foreign-key violations in the input tables."""
    tables = InputTables(spark, data_dir)
    return integrity.check_inputs(
        tables.raw, tables.history, tables.register, tables.islands
    )


def star_constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold, then verify the not-null, primary-key and foreign-key constraints of its five tables."""
    tables = InputTables(spark, data_dir)
    with Warehouse.temporary(spark).change() as transaction:
        gold.rebuild(transaction, tables.history, tables.islands)
    return integrity.check_layers(transaction)


def year_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find school years with nonstandard labels or mistyped years, and the label Gold reports for each."""
    return integrity.find_label_conflicts(InputTables(spark, data_dir).history)


def grain_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schools with multiple Silver rows per year and grade, and the resulting overcount in Gold."""
    return integrity.find_grain_conflicts(InputTables(spark, data_dir).history)


def unresolved_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver rows and learners excluded from the fact table by an unresolved dimension key."""
    return integrity.find_unresolved(InputTables(spark, data_dir).history)


def register_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver rows that do not match the school register as of their processing time."""
    tables = InputTables(spark, data_dir)
    return integrity.compare_with_register(tables.history, tables.register)


def enrollment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counts that pass cleaning but are far from the school's median grade size."""
    return plausibility.find_outliers(InputTables(spark, data_dir).history)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grades that a school omitted for one or more years and then reported again."""
    return plausibility.find_gaps(InputTables(spark, data_dir).history)
