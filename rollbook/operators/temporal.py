"""Temporal operators over a change log: as-of joins and SCD Type 2 validity periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.operators.running import RunningAggregate, with_running_aggregates


def as_of_join(
    df: DataFrame,
    changes: DataFrame,
    key: str,
    row_order: tuple[str, str],
    change_order: tuple[str, str],
) -> DataFrame:
    """Join each row to the latest change for its ``key`` at or before the row's time.

    Each order tuple names a time column and an integer tie-breaker. Adds ``in_force`` (a struct of the
    change's columns, or null) and ``next_change_at``. The inputs are unioned into one timeline, so the
    cost is that of a sort, regardless of how many rows and changes share a key.
    """
    (row_time, row_id), (change_time, change_id) = row_order, change_order
    state_cols = [
        *change_order,
        *(column for column in changes.columns if column not in (key, *change_order)),
    ]
    change_events = changes.selectExpr(
        key,
        f"{change_time} AS _at",
        "false AS _is_row",
        f"{change_id} AS _id",
        f"struct({', '.join(state_cols)}) AS _state",
    )
    row_events = df.selectExpr(
        "*", f"{row_time} AS _at", "true AS _is_row", f"{row_id} AS _id"
    )
    timeline = with_running_aggregates(
        row_events.unionByName(change_events, allowMissingColumns=True),
        [key],
        ["_at", "_is_row", "_id"],
        {
            "in_force": RunningAggregate("max", "_state"),
            "next_change_at": RunningAggregate(
                "min", "if(_is_row, NULL, _at)", after=True
            ),
        },
    )
    return timeline.filter("_is_row").select(*df.columns, "in_force", "next_change_at")


def validity_periods(
    states: DataFrame, key: str, time_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Build numbered versions with ``valid_from`` and ``valid_to`` from states unique per ``key`` and ``time_col``.

    A state identical to the previous one does not create a version. The comparison is null-safe.
    """
    current_state = f"struct({', '.join(attributes)})"
    with_previous = with_running_aggregates(
        states,
        [key],
        [time_col],
        {
            "_previous": RunningAggregate(
                "max", f"struct({time_col}, {current_state} AS state)"
            )
        },
    )
    changes = with_previous.filter(f"NOT _previous.state <=> {current_state}").drop(
        "_previous"
    )
    periods = with_running_aggregates(
        changes,
        [key],
        [time_col],
        {
            "_earlier": RunningAggregate("sum", "1"),
            "valid_to": RunningAggregate("min", time_col, after=True),
        },
    )
    return periods.selectExpr(
        key,
        "int(coalesce(_earlier, 0) + 1) AS version_no",
        *attributes,
        f"{time_col} AS valid_from",
        "valid_to",
    )
