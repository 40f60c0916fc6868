"""Row lineage and learner count reconciliation from Bronze to the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.education import is_known_grade
from rollbook.operators import limits
from rollbook.operators.bloom import DuplicateKeyFilter
from rollbook.operators.joins import lookup_join
from rollbook.operators.sizing import materialize_in_small_tasks, small_task_settings
from rollbook.plans import cleaning
from rollbook.schemas import CONTENT_COLUMNS


def _route_rows(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Validate ``df`` and add the ``route`` each row takes unless it is dropped as a duplicate."""
    route = F.when(~F.expr(cleaning.ACCEPTED), "QUARANTINE").when(
        is_known_grade("grade_text"), "FACT"
    )
    return cleaning.validate_rows(df, aliases).withColumn(
        "route", route.otherwise("SILVER_ONLY")
    )


def _with_first_duplicate_id(df: DataFrame) -> DataFrame:
    """Add ``first_id``, the lowest ``bronze_id`` in each row's duplicate group, or null for unique rows."""
    hashed = cleaning.with_row_hash(df)
    hash_counts = hashed.groupBy("row_hash").agg(
        F.expr("min(bronze_id) AS first_id"), F.expr("count(*) AS copies")
    )
    with small_task_settings(df):
        with_first_id = lookup_join(
            hashed, hash_counts.filter("copies > 1"), ["row_hash"]
        )
    return materialize_in_small_tasks(with_first_id.select(*df.columns, "first_id"))


def route_rows(bronze: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the destination of each Bronze row.

    The ``route`` is DROPPED_COPY (with the original row's ID in ``copy_of``), QUARANTINE (with an ``issue_type``),
    SILVER_ONLY for an accepted row with an unknown grade, or FACT.
    """
    if limits.input_bytes(bronze) <= limits.ONE_TASK_BYTES:
        with_first_id = _with_first_duplicate_id(bronze)
    else:
        unique_rows, duplicate_candidates = DuplicateKeyFilter(
            bronze, ["row_hash"] if "row_hash" in bronze.columns else CONTENT_COLUMNS
        ).split(bronze)
        with_first_id = unique_rows.unionByName(
            _with_first_duplicate_id(duplicate_candidates), allowMissingColumns=True
        )
    return _route_rows(with_first_id, aliases).selectExpr(
        "bronze_id",
        "source_file",
        "if(bronze_id > first_id, 'DROPPED_COPY', route) AS route",
        "nullif(first_id, bronze_id) AS copy_of",
        "if(bronze_id > first_id, NULL, issue_type) AS issue_type",
    )


def reconcile_learners(bronze: DataFrame, aliases: DataFrame) -> DataFrame:
    """Reconcile reported learner counts with the fact table for each ``ay_start``.

    reported - in_copies - in_rejected + from_repairs - in_unknown_grades = in_facts. Repairs are filled and
    recalculated totals. An unparseable total counts as 0, and an unparseable year as null. Sums use
    decimals because extreme reported totals, which cleaning repairs, can overflow a 64-bit integer.
    """
    metrics = {
        "reported": "given_total * copies",
        "in_copies": "given_total * (copies - 1)",
        "in_rejected": "if(route = 'QUARANTINE', given_total, 0)",
        "from_repairs": "if(route = 'QUARANTINE', 0, total - coalesce(given_total, 0))",
        "in_unknown_grades": "if(route = 'SILVER_ONLY', total, 0)",
        "in_facts": "if(route = 'FACT', total, 0)",
    }
    return (
        _route_rows(cleaning.deduplicate_rows(bronze), aliases)
        .withColumn(
            "given_total",
            cleaning.parse_integer_column(bronze, "total_enrollment").cast(
                "decimal(19, 0)"
            ),
        )
        .groupBy(F.expr("start_year AS ay_start"))
        .agg(
            *(
                F.expr(f"sum(coalesce({expr}, 0)::DECIMAL(38, 0)) AS {name}")
                for name, expr in metrics.items()
            )
        )
    )
