"""Named regional and school-level queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.analytics import cohorts, regional, schools
from rollbook.plans.facts import SilverFacts
from rollbook.sources.tables import InputTables


def enrollment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly dashboard totals for the nation, island groups and regions, by education level and overall."""
    tables = InputTables(spark, data_dir)
    return regional.roll_up_enrollment(tables.history, tables.islands)


def pandemic_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's year-over-year growth and the year enrollment recovered to its pre-pandemic level."""
    return regional.compute_recovery(SilverFacts(InputTables(spark, data_dir).history))


def sector_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the government and private shares of each region's enrollment over time."""
    return regional.compute_sector_shares(
        SilverFacts(InputTables(spark, data_dir).history)
    )


def island_group_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the junior high survival proxy per island group, with the range across its regions."""
    tables = InputTables(spark, data_dir)
    return regional.compute_island_survival(SilverFacts(tables.history), tables.islands)


def gpi_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a gender parity trend line per region and grade to show where gaps are narrowing or widening."""
    return regional.fit_parity_trends(SilverFacts(InputTables(spark, data_dir).history))


def trend_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly restatements of each school year's national total as late submissions were processed."""
    return regional.compute_restatements(InputTables(spark, data_dir).history)


def top_schools_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest schools per region and year, with their share of regional enrollment."""
    tables = InputTables(spark, data_dir)
    return schools.get_largest_schools(tables.history, tables.register)


def persistent_parity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schools with a gender gap in the same direction for at least three consecutive years."""
    return schools.find_persistent_parity_gaps(InputTables(spark, data_dir).history)


def setting_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare enrollment, gender parity and junior high survival across urban, rural and remote schools."""
    tables = InputTables(spark, data_dir)
    return schools.compare_settings(tables.history, tables.register)


def school_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each school ID to its final successor after closures, mergers and ID changes."""
    return schools.resolve_successors(InputTables(spark, data_dir).register)


def linked_school_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly enrollment for each current school, including its predecessors."""
    tables = InputTables(spark, data_dir)
    return schools.build_linked_series(tables.history, tables.register)


def cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute same-school cohort survival from Grade 7 to Grade 10 three years later, by region and sex."""
    return cohorts.compute_survival_rates(InputTables(spark, data_dir).history)


def grade_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly grade-to-grade transition rates by sex to show where attrition occurs."""
    return cohorts.compute_transition_rates(InputTables(spark, data_dir).history)


def cohort_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each school's enrollment by grade five years ahead using its historical progression rates."""
    return cohorts.project_enrollment(InputTables(spark, data_dir).history)
