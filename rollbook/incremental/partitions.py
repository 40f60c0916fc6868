"""Partition-level merges for tables partitioned by a column such as school year or school bucket."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import is_one_of
from rollbook.sources.warehouse import Change


def school_bucket(change: Change, table: str, num_buckets: int) -> Column:
    """Return the hash bucket of ``school_id``. A table's bucket count is fixed by its first write."""
    return F.expr(
        f"int(pmod(xxhash64(school_id), {change.notes(table).setdefault('buckets', num_buckets)}))"
    )


def merge_partitions(
    change: Change,
    table: str,
    updates: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    partition_column: str,
) -> None:
    """Overwrite the partitions present in ``updates`` with ``merge_fn(existing, updates)``.

    Other partitions are neither read nor written. A missing table is treated as empty. ``updates`` is read twice.
    """
    if table not in change:
        change.replace(
            table, merge_fn(updates.limit(0), updates), partition_by=partition_column
        )
        return
    # Collects only one value per partition directory, and the commit lists those anyway.
    affected_partitions = [
        value for (value,) in updates.select(partition_column).distinct().collect()
    ]
    if affected_partitions:
        existing = change.read(table).filter(
            is_one_of(partition_column, affected_partitions)
        )
        change.replace_partitions(
            table, merge_fn(existing, updates), partition_by=partition_column
        )
