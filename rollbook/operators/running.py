"""Running aggregates over ordered groups of any size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators import limits
from rollbook.sources.scratch import materialize

_COMBINE_SQL = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate ``function`` of the SQL expression ``value`` over preceding rows, or following rows if ``after``.

    The current row is excluded, and the result is null if the frame has no non-null value. For a struct that starts
    with the sort columns, max over preceding rows acts as ``lag`` and min over following rows as ``lead``.
    """

    function: Literal["sum", "min", "max"]
    value: str
    after: bool = False

    def over(
        self, value_sql: str, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        # A preceding frame over the reversed order takes linear time; Spark recomputes a following frame for every row.
        sort_sql = ", ".join(
            f"{column} DESC" if self.after else column for column in order_by
        )
        partition_sql = f"PARTITION BY {', '.join(keys)}" if keys else ""
        frame_sql = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return F.expr(
            f"{self.function}({value_sql}) OVER ({partition_sql} ORDER BY {sort_sql} {frame_sql})"
        )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add one column per running aggregate, partitioned by ``keys`` (global if empty) and sorted by ``order_by``.

    If every group is small, this is a plain window. Otherwise the table is range-partitioned evenly, and each
    range is aggregated locally and then combined with the partial aggregates carried over from the other ranges.
    """
    if limits.groups_fit_one_task(df, *keys):
        return df.withColumns(
            {
                name: agg.over(agg.value, keys, order_by)
                for name, agg in aggregates.items()
            }
        )

    # Range boundaries are sampled, so materialize to give both consumers the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    # Only groups that span a range boundary have a carry-over, so at most two rows per range are broadcast.
    carryover = (
        partitioned.groupBy(*range_keys)
        .agg(
            *(
                F.expr(f"{agg.function}({agg.value}) AS {name}")
                for name, agg in aggregates.items()
            )
        )
        .select(
            F.struct(*range_keys).alias("_piece"),
            *(
                agg.over(name, keys, ["_range"]).alias(f"_carried_{name}")
                for name, agg in aggregates.items()
            ),
        )
        .filter(" OR ".join(f"_carried_{name} IS NOT NULL" for name in aggregates))
    )
    combined = {
        name: F.expr(_COMBINE_SQL[agg.function].format(name, f"_carried_{name}"))
        for name, agg in aggregates.items()
    }
    return (
        partitioned.withColumns(
            {
                name: agg.over(agg.value, range_keys, order_by)
                for name, agg in aggregates.items()
            }
        )
        .join(F.broadcast(carryover), F.struct(*range_keys) == F.col("_piece"), "left")
        .withColumns(combined)
        .drop("_range", *carryover.columns)
    )
