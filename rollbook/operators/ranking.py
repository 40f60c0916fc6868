"""Top-N and bottom-N selection. Each task keeps only its local top rows, which avoids a global sort."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sort columns with their direction, most significant first. Null sorts as the lowest value.
SortOrder = Mapping[str, Literal["asc", "desc"]]


def sort_keys(order_by: SortOrder, reverse: bool = False) -> list[Column]:
    """Convert ``order_by`` to ``orderBy`` arguments, inverting the ordering if ``reverse`` is set."""
    return [
        F.desc(column) if (direction == "desc") != reverse else F.asc(column)
        for column, direction in order_by.items()
    ]


def with_position(
    df: DataFrame, order_by: SortOrder, keys: Sequence[str] = ()
) -> DataFrame:
    """Prepend a 1-based ``position``. Each group is sorted in one task, so use this only on report-sized data."""
    position = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*sort_keys(order_by))
    )
    return df.select(position.alias("position"), "*")


def first_rows(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows with their ``position``."""
    return with_position(df.orderBy(*sort_keys(order_by)).limit(n), order_by)


def last_rows(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the last ``n`` rows, still sorted by ``order_by``, with their ``position`` within the result."""
    return with_position(
        df.orderBy(*sort_keys(order_by, reverse=True)).limit(n), order_by
    )


def first_and_last_rows(
    df: DataFrame, order_by: SortOrder, n: int, side_labels: tuple[str, str]
) -> DataFrame:
    """Union `first_rows` and `last_rows`, labelled by ``side``. In a small table a row can appear in both."""
    first_df = first_rows(df, order_by, n).select(
        F.lit(side_labels[0]).alias("side"), "*"
    )
    last_df = last_rows(df, order_by, n).select(
        F.lit(side_labels[1]).alias("side"), "*"
    )
    return first_df.unionByName(last_df)


def first_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their ``position``.

    Spark applies the limit before the shuffle as long as ``n`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (default 1000).
    """
    return with_position(df, order_by, keys).filter(f"position <= {n}")
