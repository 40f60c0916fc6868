"""Deduplicate rows by key.

These operators use aggregations rather than windows: partial aggregation runs before the shuffle, so even
a heavily skewed key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Keep the row with the lowest ``id_col`` per ``keys`` and add the group size as ``copies``. Ids must be unique."""
    value_cols = [column for column in df.columns if column not in (*keys, id_col)]
    first = df.groupBy(*keys).agg(
        F.expr(f"min({id_col}) AS {id_col}"),
        F.expr("count(*) AS copies"),
        *(F.expr(f"min_by({column}, {id_col}) AS {column}") for column in value_cols),
    )
    return first.select(*df.columns, "copies")


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Keep the last row by ``order_by`` per ``keys``, adding any extra group ``aggregates``.

    Every column of ``df`` is shuffled, so select only the required columns first.
    """
    fields = [
        *order_by,
        *(column for column in df.columns if column not in (*keys, *order_by)),
    ]
    latest = df.groupBy(*keys).agg(
        F.expr(f"max(struct({', '.join(fields)})) AS _latest"), *aggregates
    )
    columns = [
        column if column in keys else f"_latest.{column}" for column in df.columns
    ]
    return latest.select(*columns, *latest.columns[len(keys) + 1 :])
