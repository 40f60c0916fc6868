"""Integrity checks on the stored tables, for issues that row-level validation cannot detect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions import education
from rollbook.operators.constraints import Constraints, count_violations
from rollbook.operators.copies import keep_latest
from rollbook.operators.temporal import as_of_join
from rollbook.plans import gold
from rollbook.plans.silver import CONSTRAINTS as SILVER_CONSTRAINTS
from rollbook.plans.silver import SILVER
from rollbook.schemas import (
    CSV_COLUMNS,
    COUNT_COLUMNS,
    REGISTER_ENTRY_ORDER,
    SUBMISSION_KEY,
    SUBMISSION_ORDER,
    YEAR_COLUMNS,
)
from rollbook.sources.warehouse import Snapshot
from rollbook.vocabulary import GRADES, SCHOOL_TYPES


def check_inputs(
    bronze: DataFrame, silver: DataFrame, register: DataFrame, islands: DataFrame
) -> DataFrame:
    """Count not-null, primary-key and foreign-key violations in the input tables."""
    foreign_keys = {
        "region_clean": islands.select("region_name"),
        "school_id": register.select("school_id"),
        "school_type_clean": SCHOOL_TYPES,
        "grade_level": GRADES,
    }
    return count_violations(
        Constraints(
            "enrollment_raw", bronze, not_null=CSV_COLUMNS, primary_key="bronze_id"
        ),
        Constraints(
            "enrollment_history",
            silver,
            primary_key="silver_id",
            foreign_keys=foreign_keys,
        ),
        Constraints("school_register", register, primary_key="entry_id"),
    )


def check_layers(snapshot: Snapshot) -> DataFrame:
    """Count constraint violations in the Silver and Gold tables present in the snapshot."""

    def build_constraints(table: str, **foreign_keys: DataFrame) -> Constraints:
        df, (key, nullable) = (
            snapshot.read(table),
            (SILVER_CONSTRAINTS | gold.CONSTRAINTS)[table],
        )
        return Constraints(
            table,
            df,
            [column for column in df.columns if column not in nullable],
            key,
            foreign_keys,
        )

    constraints = []
    if SILVER in snapshot:
        constraints += map(build_constraints, SILVER_CONSTRAINTS)
    if gold.FACT in snapshot:
        dimension_keys = {
            key: snapshot.read(table).select(key)
            for key, table in gold.DIMENSIONS.items()
        }
        constraints += [
            *map(build_constraints, gold.DIMENSIONS.values()),
            build_constraints(gold.FACT, **dimension_keys),
        ]
    if not constraints:
        raise LookupError(f"{snapshot.root} holds neither Silver nor Gold")
    return count_violations(*constraints)


def find_label_conflicts(silver: DataFrame) -> DataFrame:
    """Return all labels of each year pair that has a nonstandard label or does not span exactly one school year.

    Gold reports all rows of such a pair under its maximum label, ``reported_as``. A single mislabeled row can
    therefore relabel a year and exclude it from every KPI that filters by label.
    """
    year_window = "OVER (PARTITION BY ay_start, ay_end)"
    is_usual = "sy = concat(ay_start, '-', ay_end) AND ay_end = ay_start + 1L"
    return (
        silver.groupBy(*YEAR_COLUMNS, "sy")
        .agg(
            F.expr("count(*) AS row_count"), F.expr("min(silver_id) AS first_silver_id")
        )
        .selectExpr(
            "*", f"{is_usual} AS is_usual", f"max(sy) {year_window} AS reported_as"
        )
        .withColumn("all_usual", F.expr(f"bool_and(is_usual) {year_window}"))
        .filter("NOT all_usual")
        .drop("all_usual")
    )


def find_grain_conflicts(silver: DataFrame) -> DataFrame:
    """Find schools with multiple rows per year and grade. Gold sums them, overcounting by all but the latest."""
    latest = keep_latest(
        silver.filter("school_id IS NOT NULL").select(
            *SUBMISSION_KEY, *SUBMISSION_ORDER, *COUNT_COLUMNS
        ),
        SUBMISSION_KEY,
        SUBMISSION_ORDER,
        F.expr("count(*) AS row_count"),
        F.expr(f"count(DISTINCT {', '.join(COUNT_COLUMNS)}) AS distinct_counts"),
        F.expr("sum(total_enrollment) AS summed_total"),
    )
    return latest.filter("row_count > 1").selectExpr(
        *SUBMISSION_KEY,
        "row_count",
        "distinct_counts",
        "summed_total",
        "silver_id AS latest_silver_id",
        "total_enrollment AS latest_total",
        "summed_total - total_enrollment AS overcount",
    )


def find_unresolved(silver: DataFrame) -> DataFrame:
    """Count rows and learners excluded from the fact table because their school type or grade has no dimension row."""
    missing_dimension = (
        F.when(education.is_known_grade(), "school_type")
        .when(education.is_known_school_type(), "grade_level")
        .otherwise("both")
    )
    return (
        silver.filter(~education.is_fact())
        .groupBy("school_type_clean", "grade_level")
        .agg(
            missing_dimension.alias("missing_dimension"),
            F.expr("count(*) AS row_count"),
            F.expr("sum(total_enrollment) AS learners"),
            F.expr("min(silver_id) AS first_silver_id"),
        )
    )


def compare_with_register(silver: DataFrame, register: DataFrame) -> DataFrame:
    """Return rows that do not match the school register as of their processing time."""
    submissions = silver.filter("school_id IS NOT NULL").select(
        "school_id", *SUBMISSION_ORDER, "region_clean", "school_type_clean"
    )
    entries = register.select(
        "school_id", *REGISTER_ENTRY_ORDER, "region_name", "school_type"
    )
    problem_sql = """
        CASE WHEN in_force IS NULL THEN if(next_change_at IS NULL, 'UNREGISTERED', 'NOT_YET_REGISTERED')
             WHEN in_force.region_name <> region_clean THEN 'REGION_DIFFERS'
             WHEN in_force.school_type <> school_type_clean THEN 'TYPE_DIFFERS'
        END
    """
    checked = as_of_join(
        submissions, entries, "school_id", SUBMISSION_ORDER, REGISTER_ENTRY_ORDER
    ).withColumn("problem", F.expr(problem_sql))
    return checked.filter("problem IS NOT NULL").selectExpr(
        "silver_id",
        "school_id",
        "problem",
        "in_force.entry_id",
        """CASE problem WHEN 'REGION_DIFFERS' THEN in_force.region_name
                        WHEN 'TYPE_DIFFERS' THEN in_force.school_type
           END AS register_value""",
    )
