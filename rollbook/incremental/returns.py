"""Maintain the table of latest counts per school, year and grade."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.incremental.partitions import merge_partitions
from rollbook.operators.copies import keep_latest
from rollbook.operators.sizing import small_task_settings
from rollbook.schemas import COUNT_COLUMNS, SUBMISSION_KEY
from rollbook.sources.scratch import materialize, scratch_scope
from rollbook.sources.warehouse import Change

LATEST_RETURNS = "latest_returns"

_VALUE_COLUMNS = (*COUNT_COLUMNS, "as_of")
_ORDER_COLUMNS = ("as_of", "row_id")


def _select_merge_columns(rows: DataFrame, order: tuple[str, str]) -> DataFrame:
    order_exprs = (
        f"{column} AS {alias}" for column, alias in zip(order, _ORDER_COLUMNS)
    )
    return rows.filter("school_id IS NOT NULL").selectExpr(
        *SUBMISSION_KEY, *order_exprs, *COUNT_COLUMNS
    )


def initialize(change: Change, rows: DataFrame, order: tuple[str, str]) -> None:
    """Overwrite the table with the latest row per key. ``order`` names a timestamp column and a tiebreaker id."""
    latest = keep_latest(
        _select_merge_columns(rows, order), SUBMISSION_KEY, _ORDER_COLUMNS
    )
    initial_rows = latest.selectExpr(
        *SUBMISSION_KEY, *_VALUE_COLUMNS, "'untouched' AS outcome"
    )
    with small_task_settings(rows):
        change.replace(LATEST_RETURNS, initial_rows, partition_by="ay_start")


@scratch_scope()
def upsert(change: Change, rows: DataFrame, order: tuple[str, str]) -> None:
    """Upsert cleaned ``rows`` into the table. Older counts never overwrite newer ones.

    ``outcome`` records the result of the last merge that included the key: inserted, updated or stale.
    """
    stored = [change.read(LATEST_RETURNS)] if LATEST_RETURNS in change else []
    with small_task_settings(rows, *stored):
        merge_partitions(
            change,
            LATEST_RETURNS,
            materialize(_select_merge_columns(rows, order)),
            _upsert_latest,
            "ay_start",
        )


def _upsert_latest(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge each key's latest update with its stored row in one aggregation, so neither side is shuffled twice."""
    existing = stored.select(
        *SUBMISSION_KEY, F.struct(*_VALUE_COLUMNS, "outcome").alias("old")
    )
    incoming = updates.select(
        *SUBMISSION_KEY, F.struct(*_ORDER_COLUMNS, *COUNT_COLUMNS).alias("new")
    )
    grouped = existing.unionByName(incoming, allowMissingColumns=True).groupBy(
        *SUBMISSION_KEY
    )
    paired = grouped.agg(F.expr("max(old) AS old"), F.expr("max(new) AS new")).select(
        *SUBMISSION_KEY, "old.*", "new"
    )
    return paired.selectExpr(
        *SUBMISSION_KEY,
        *(
            f"if(as_of IS NULL OR new.as_of >= as_of, new.{column}, {column}) AS {column}"
            for column in _VALUE_COLUMNS
        ),
        """CASE WHEN new IS NULL THEN outcome
                WHEN as_of IS NULL THEN 'inserted'
                WHEN new.as_of >= as_of THEN 'updated'
                ELSE 'stale'
           END AS outcome""",
    )
