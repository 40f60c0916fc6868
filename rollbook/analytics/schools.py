"""School-level analytics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.analytics.returns import get_latest_register_entries, latest_returns
from rollbook.functions.education import parity_status
from rollbook.functions.numbers import percent
from rollbook.operators.chains import resolve_chains
from rollbook.operators.joins import lookup_join
from rollbook.operators.ranking import first_rows_per_group
from rollbook.operators.temporal import as_of_join
from rollbook.schemas import COUNT_COLUMNS, REGISTER_ENTRY_ORDER, SUBMISSION_ORDER
from rollbook.sources.scratch import materialize
from rollbook.vocabulary import AT_PARITY


def get_largest_schools(
    silver: DataFrame, register: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` largest schools per region and year, with their share of regional enrollment."""
    group_keys = ["ay_start", "region_name"]
    school_totals = materialize(
        latest_returns(silver, "region_clean", "total_enrollment")
        .groupBy("ay_start", F.expr("region_clean AS region_name"), "school_id")
        .agg(F.expr("sum(total_enrollment) AS total_learners"))
    )
    region_totals = school_totals.groupBy(group_keys).agg(
        F.expr("sum(total_learners) AS region_learners")
    )
    return (
        first_rows_per_group(
            school_totals,
            group_keys,
            {"total_learners": "desc", "school_id": "asc"},
            top_n,
        )
        .join(region_totals, group_keys)
        .join(get_latest_register_entries(register, "school_name"), "school_id", "left")
        .withColumn("pct_of_region", percent("total_learners", "region_learners"))
        .select(
            *group_keys,
            "position",
            "school_id",
            "school_name",
            "total_learners",
            "pct_of_region",
        )
    )


def find_persistent_parity_gaps(silver: DataFrame, min_years: int = 3) -> DataFrame:
    """Find runs of at least ``min_years`` consecutive years in which a school's gender gap has the same direction."""
    # Gaps and islands: year minus row number is constant across consecutive years, so it identifies the run.
    run_id_sql = "bigint(ay_start) - row_number() OVER (PARTITION BY school_id, parity_status ORDER BY ay_start)"
    return (
        latest_returns(silver, "male_enrollment", "female_enrollment")
        # Repartition up front so both aggregations and the window share one shuffle.
        .repartition("school_id")
        .groupBy("school_id", "ay_start")
        .agg(
            F.expr("sum(male_enrollment) AS male"),
            F.expr("sum(female_enrollment) AS female"),
        )
        .withColumn("parity_status", parity_status("female", "male"))
        .filter(f"parity_status <> '{AT_PARITY}'")
        .withColumn("run", F.expr(run_id_sql))
        .groupBy("school_id", "parity_status", "run")
        .agg(
            F.expr("count(*) AS years"),
            F.expr("min(ay_start) AS first_year"),
            F.expr("max(ay_start) AS last_year"),
            F.expr("sum(male) AS male_learners"),
            F.expr("sum(female) AS female_learners"),
        )
        .filter(f"years >= {min_years}")
        .select(
            "school_id",
            "first_year",
            "last_year",
            "parity_status",
            "male_learners",
            "female_learners",
        )
    )


def compare_settings(silver: DataFrame, register: DataFrame) -> DataFrame:
    """Compute yearly enrollment, GPI and the survival proxy for urban, rural and remote schools.

    Each submission uses its school's registered setting as of its processing time, or null if there was none.
    """
    submissions = latest_returns(silver, *COUNT_COLUMNS).drop("grade_level", "slot")
    setting_history = register.select("school_id", *REGISTER_ENTRY_ORDER, "setting")
    grade_total_sql = "sum(total_enrollment) FILTER (WHERE grade_order = {})".format
    return (
        as_of_join(
            materialize(submissions),
            setting_history,
            "school_id",
            SUBMISSION_ORDER,
            REGISTER_ENTRY_ORDER,
        )
        .groupBy("ay_start", "in_force.setting")
        .agg(
            F.expr("count(DISTINCT school_id) AS schools"),
            F.expr("sum(total_enrollment) AS total_learners"),
            F.expr("try_divide(sum(female_enrollment), sum(male_enrollment)) AS gpi"),
            percent(grade_total_sql(10), grade_total_sql(7)).alias("survival_pct"),
        )
    )


def resolve_successors(register: DataFrame) -> DataFrame:
    """Resolve each registered school to its final successor ID after any closures and mergers.

    The status is ACTIVE if there is no successor, MERGED if the chain ends at a registered school,
    DANGLING if it ends at an unregistered ID, and CYCLE if it never terminates.
    """
    schools = materialize(get_latest_register_entries(register, "successor_id"))
    edges = schools.filter("successor_id IS NOT NULL").toDF("node", "target")
    resolved = lookup_join(
        resolve_chains(edges),
        schools.selectExpr("school_id AS target", "true AS known"),
        ["target"],
    )
    closed_schools = resolved.selectExpr(
        "node AS school_id",
        "target AS final_school_id",
        "int(hops) AS hops",
        "CASE WHEN target IS NULL THEN 'CYCLE' WHEN known THEN 'MERGED' ELSE 'DANGLING' END AS status",
    )
    return closed_schools.union(
        schools.filter("successor_id IS NULL").selectExpr(
            "school_id", "school_id", "0", "'ACTIVE'"
        )
    )


def build_linked_series(silver: DataFrame, register: DataFrame) -> DataFrame:
    """Aggregate yearly enrollment by final successor ID so that mergers are not mistaken for growth.

    ``reporting_schools`` counts the contributing IDs. Unregistered IDs and IDs with cyclic chains map to themselves.
    """
    successors = (
        resolve_successors(register)
        .filter("hops > 0")
        .select("school_id", "final_school_id")
    )
    return (
        latest_returns(silver, "total_enrollment")
        .groupBy("school_id", "ay_start")
        .agg(F.expr("sum(total_enrollment) AS learners"))
        .join(successors, "school_id", "left")
        .groupBy(
            F.expr("coalesce(final_school_id, school_id) AS final_school_id"),
            "ay_start",
        )
        .agg(
            F.expr("count(*) AS reporting_schools"),
            F.expr("sum(learners) AS total_learners"),
        )
    )
