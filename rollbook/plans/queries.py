"""Entry points that run the layer jobs, views and KPIs on the tables in a data directory.

Jobs that write tables use a temporary warehouse and return the data read back from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import period_conditions, utc
from rollbook.functions.numbers import percent
from rollbook.operators.sizing import materialize_in_small_tasks, small_task_settings
from rollbook.plans import bronze, cleaning, exports, gold, kpis, rebuild, report, views
from rollbook.plans.facts import Cube, SilverFacts
from rollbook.schemas import CSV_COLUMNS, CLEAN_CONTENT_COLUMNS
from rollbook.sources.landing import Landing, restore_files
from rollbook.sources.scratch import scratch_path
from rollbook.sources.tables import InputTables
from rollbook.sources.warehouse import Snapshot, Warehouse
from rollbook.vocabulary import REPORT_YEAR, year_label

# Cutoff that splits the input into two runs in the failure recovery scenarios.
SECOND_RUN_START = utc(2021, 8)

REGIONAL_SCORECARD = """
    SELECT regional.region_name, regional.island_group, regional.total_learners, regional.regional_gpi,
           survival.jhs_survival_rate_pct, impact.pct_change,
           rank() OVER (PARTITION BY regional.sy ORDER BY regional.total_learners DESC) AS size_rank
    FROM vw_regional_enrollment AS regional
    LEFT JOIN vw_dropout_proxy AS survival
           ON survival.region_name = regional.region_name AND survival.ay_start = 2023
    LEFT JOIN vw_covid_impact AS impact ON impact.region_name = regional.region_name
    WHERE regional.sy = '2023-2024'
"""


def _prepare_landing_folder(archive: DataFrame) -> str:
    landing_dir = scratch_path(archive.sparkSession, "landing")
    restore_files(archive, landing_dir)
    return landing_dir


def _create_landing_zone(spark: SparkSession, data_dir: str) -> Landing:
    return Landing(spark, _prepare_landing_folder(InputTables(spark, data_dir).files))


def _load_facts(spark: SparkSession, data_dir: str) -> SilverFacts:
    return SilverFacts(InputTables(spark, data_dir).history)


def _load_report_year_facts(spark: SparkSession, data_dir: str) -> SilverFacts:
    return _load_facts(spark, data_dir).around(year_label(REPORT_YEAR))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports as nine string columns, mapped by each file's own header."""
    return (
        _create_landing_zone(spark, data_dir)
        .rows()
        .select("source_file", "row_no", *CSV_COLUMNS)
    )


def bronze_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw rows to the Bronze column types; malformed values become null instead of failing the load."""
    return bronze.typed(InputTables(spark, data_dir).raw).select(
        "bronze_id", *CSV_COLUMNS
    )


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into Bronze as received, with row IDs, hashes and lineage."""
    with Warehouse.temporary(spark).change() as txn:
        bronze.load(txn, _create_landing_zone(spark, data_dir))
    return txn.read(bronze.BRONZE).select(
        "bronze_id", "source_file", "row_hash", *CSV_COLUMNS
    )


def ingestion_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit log of a load: one entry per CSV file with its record count."""
    landing = _create_landing_zone(spark, data_dir)
    with Warehouse.temporary(spark).change() as txn:
        txn.append(
            bronze.INGESTION_LOG,
            bronze.log_entries(bronze.plan_load(txn, landing.pieces())),
        )
    return txn.read(bronze.INGESTION_LOG).select(
        "log_id", "source_file", "rows_ingested", "status"
    )


def ingest_bronze_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and retry an incremental load, then reconcile Bronze with the ingestion log for each file."""
    archive = InputTables(spark, data_dir).files
    in_first_run, in_second_run = period_conditions("delivered_at", SECOND_RUN_START)
    warehouse = Warehouse.temporary(spark)
    landing_dir = _prepare_landing_folder(archive.filter(in_first_run))
    with warehouse.change() as txn:
        first_load_file_count = bronze.load_new_files(txn, Landing(spark, landing_dir))

    restore_files(archive.filter(in_second_run), landing_dir)
    landing = Landing(spark, landing_dir)
    # Simulate a load that fails after writing its rows, before it logs or commits.
    interrupted_txn = warehouse.begin()
    bronze.append_rows(
        interrupted_txn,
        landing,
        bronze.filter_new_files(interrupted_txn, landing.files()),
    )

    with warehouse.change() as txn:
        bronze.load_new_files(txn, Landing(spark, landing_dir))
    return _reconcile_file_loads(warehouse.snapshot(), first_load_file_count)


def _reconcile_file_loads(snapshot: Snapshot, first_load_file_count: int) -> DataFrame:
    log_stats = (
        snapshot.read(bronze.INGESTION_LOG)
        .groupBy("source_file")
        .agg(
            F.expr(f"if(min(log_id) <= {first_load_file_count}, 1, 2) AS load_no"),
            F.expr("sum(rows_ingested) AS rows_logged"),
            F.expr("count(*) AS log_entries"),
        )
    )
    bronze_stats = (
        snapshot.read(bronze.BRONZE)
        .groupBy("source_file")
        .agg(
            F.expr("count(*) AS rows_stored"),
            F.expr("min(bronze_id) AS first_bronze_id"),
            F.expr("max(bronze_id) AS last_bronze_id"),
        )
    )
    reconciled = log_stats.join(bronze_stats, "source_file", "full").fillna(
        {"rows_stored": 0, "log_entries": 0}
    )
    return reconciled.select(
        "source_file",
        "load_no",
        "rows_stored",
        "rows_logged",
        "log_entries",
        "first_bronze_id",
        "last_bronze_id",
    )


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate across all files, keeping the first loaded row and counting its dropped duplicates."""
    raw = InputTables(spark, data_dir).raw
    deduplicated = cleaning.deduplicate_rows(
        cleaning.with_file_key(raw).drop("source_file")
    )
    result = cleaning.with_file_name(deduplicated, raw).selectExpr(
        *raw.columns, "copies - 1 AS copies_dropped"
    )
    return materialize_in_small_tasks(result)


def impute_school_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's school-year label and years, deriving missing labels from the years."""
    return cleaning.repair_years(InputTables(spark, data_dir).raw)


def repair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's three counts after filling nulls, rejecting negatives and reconciling the total."""
    return cleaning.repair_counts(InputTables(spark, data_dir).raw)


def silver_quality_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows affected by each cleaning rule, and the overall pass rate."""
    tables = InputTables(spark, data_dir)
    return cleaning.compute_quality_stats(
        cleaning.deduplicate_and_validate(tables.raw, tables.aliases)
    )


def layer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a load's expected Bronze, Silver and fact row counts, with its fix and rejection counts."""
    tables = InputTables(spark, data_dir)
    return report.expected_layer_summary(
        cleaning.deduplicate_and_validate(tables.raw, tables.aliases)
    )


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension: the regions present in Silver, with surrogate keys and island groups."""
    tables = InputTables(spark, data_dir)
    return gold.dim_region(tables.history, tables.islands)


def dim_academic_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the school-year dimension: the labels and years present in Silver, with the pandemic flag."""
    return gold.dim_academic_year(InputTables(spark, data_dir).history)


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from Silver, publish and register its six views, and return the fact table."""
    tables = InputTables(spark, data_dir)
    with Warehouse.temporary(spark).change() as txn:
        gold.rebuild(txn, tables.history, tables.islands)
    views.register(gold.cube(txn))
    return txn.read(gold.FACT)


def vw_national_enrollment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national enrollment and gender parity for each school year."""
    return views.national_enrollment_trend(_load_facts(spark, data_dir))


def vw_regional_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollment and gender parity for each region and school year."""
    tables = InputTables(spark, data_dir)
    return views.regional_enrollment(SilverFacts(tables.history, tables.islands))


def vw_gender_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gender parity index and its status for each grade and school year."""
    return views.gender_parity(_load_facts(spark, data_dir))


def vw_education_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollment by education level and school year, with each level's share of the yearly total."""
    return views.education_level_summary(_load_facts(spark, data_dir))


def vw_dropout_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Grade 10 enrollment as a percentage of Grade 7 enrollment in the same year and region."""
    return views.dropout_proxy(_load_facts(spark, data_dir))


def vw_covid_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's change in enrollment from 2019-2020 to 2020-2021."""
    return views.covid_impact(_load_facts(spark, data_dir))


def regional_scorecard_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the registered views with SQL for enrollment, parity, survival rate and pandemic change per region."""
    tables = InputTables(spark, data_dir)
    views.register(Cube.of(SilverFacts(tables.history, tables.islands)))
    return spark.sql(REGIONAL_SCORECARD)


def kpi_national_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national trend with formatted totals and a flag on pandemic years."""
    return kpis.national_trend(vw_national_enrollment_trend(spark, data_dir))


def kpi_regional_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three and bottom three regions by enrollment in 2023-2024."""
    return kpis.regional_extremes(
        views.regional_enrollment(_load_report_year_facts(spark, data_dir))
    )


def kpi_jhs_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gender parity for each junior high grade in 2023-2024."""
    return kpis.level_parity(
        views.gender_parity(_load_report_year_facts(spark, data_dir))
    )


def kpi_jhs_average_gpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean gender parity index of the junior high grades in 2023-2024."""
    return kpis.level_average_gpi(
        views.gender_parity(_load_report_year_facts(spark, data_dir))
    )


def kpi_survival_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom three and top three regions by junior high survival rate in 2023."""
    return kpis.survival_extremes(vw_dropout_proxy(spark, data_dir))


def kpi_survival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and the range (max - min) of the regional survival rates in 2023."""
    return kpis.survival_summary(vw_dropout_proxy(spark, data_dir))


def kpi_covid_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five regions with the steepest drop in enrollment from 2019 to 2020."""
    return kpis.covid_drops(vw_covid_impact(spark, data_dir))


def kpi_level_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each education level's share of 2023-2024 enrollment, largest first."""
    return kpis.level_share(
        views.education_level_summary(_load_report_year_facts(spark, data_dir))
    )


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the CSV exports to the report, and return the national trend."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    rebuild.rebuild(
        warehouse, _prepare_landing_folder(tables.files), tables.aliases, tables.islands
    )
    return views.national_enrollment_trend(gold.load_star_schema(warehouse.snapshot()))


def export_csv_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw rows as CSV files partitioned by school year, and read them back."""
    with Warehouse.temporary(spark).change() as txn:
        exports.export_csv(txn, InputTables(spark, data_dir).raw)
    return exports.read_csv_export(txn)


def star_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema into one table partitioned by school year, for dashboards and notebooks."""
    tables = InputTables(spark, data_dir)
    with Warehouse.temporary(spark).change() as txn:
        gold.write_dimensions(txn, tables.history, tables.islands)
        exports.export_wide(
            txn, gold.load_star_schema(txn, gold.keyed_facts(txn, tables.history))
        )
    return txn.read(exports.WIDE_EXPORT)
