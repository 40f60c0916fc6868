"""Assign gapless sequential ids in a given order, without a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators import limits
from rollbook.operators.joins import lookup_join
from rollbook.operators.running import RunningAggregate, with_running_aggregates
from rollbook.operators.sizing import estimate_partition_count, small_task_settings
from rollbook.sources.scratch import materialize, materialize_bucketed

_MAX_BUCKET_BITS = 21


def with_offsets(
    df: DataFrame, order_by: Sequence[str], weights: Mapping[str, str]
) -> DataFrame:
    """Add an exclusive prefix sum, ordered by ``order_by``, for each named SQL expression in ``weights``."""
    aggregates = {
        name: RunningAggregate("sum", weight) for name, weight in weights.items()
    }
    return with_running_aggregates(materialize(df), [], order_by, aggregates).fillna(
        0, list(weights)
    )


def number_in_order(df: DataFrame, order_by: Sequence[str], id_col: str) -> DataFrame:
    """Number rows from 1 in ascending order. The ``order_by`` columns can be of any type but must form a unique key."""
    return with_offsets(df, order_by, {id_col: "1"}).withColumn(
        id_col, F.expr(f"{id_col} + 1")
    )


def _bucket(key: str, expected_rows: int) -> Column:
    """Assign about sqrt(``expected_rows``) consecutive keys to each bucket, keeping bucket size and count small."""
    bits = min(expected_rows.bit_length() // 2 + 1, _MAX_BUCKET_BITS)
    return F.expr(f"coalesce(shiftright({key}, {bits}), 0)")


def _key_range_id(key: str) -> Column:
    return F.expr(f"coalesce(shiftright({key}, {limits.RUN_BITS}), 0)")


def is_clustered_by(df: DataFrame, key: str) -> bool:
    """Return whether ``df`` is a large table whose partitions each hold long ranges of the integer ``key``.

    This is typical of ids assigned at ingestion, and allows numbering without a shuffle. The check costs one scan.
    """
    if limits.input_bytes(df) <= limits.TASK_FILE_BYTES:
        return False
    segments = df.select(
        F.xxhash64(F.spark_partition_id(), _key_range_id(key)).alias("piece")
    )
    with small_task_settings(df):
        row_count, segment_count = segments.selectExpr(
            "count(*)", "approx_count_distinct(piece)"
        ).first()
    return row_count > segment_count * limits.FILE_ROWS


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` range to restore clustering after a shuffle."""
    return df.repartition(_key_range_id(key))


def _materialize_key_ranges(
    df: DataFrame, key: str, *sum_exprs: Column
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``df`` so one task reads each key range (``_bucket``), and return it with the sums per range."""
    bucket_count = max(
        estimate_partition_count(df), df.sparkSession.sparkContext.defaultParallelism
    )
    with small_task_settings(df):
        bucketed = materialize_bucketed(
            df.withColumn("_bucket", _key_range_id(key)), "_bucket", bucket_count
        )
    # Without the hint, the small aggregate would keep as many partitions as the full table.
    return bucketed, bucketed.groupBy("_bucket").agg(*sum_exprs).hint("rebalance")


def number_by_key(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str,
    expected_rows: int,
    after: int = 0,
) -> DataFrame:
    """Prepend a sequential id starting at ``after`` + 1. Cheaper than `number_in_order`: one shuffle or one write.

    The first ``order_by`` column must be an integer with few rows per value. Rows are numbered in buckets
    of its consecutive values. ``df`` is scanned twice, and a large table once more for `is_clustered_by`.
    Clustered input is materialized with all its columns instead of shuffled, so prune unused columns first.
    """
    count_expr = F.expr("count(*) AS _size")
    if is_clustered_by(df, order_by[0]):
        bucketed, bucket_sizes = _materialize_key_ranges(df, order_by[0], count_expr)
    else:
        bucketed = df.withColumn("_bucket", _bucket(order_by[0], expected_rows))
        bucket_sizes = bucketed.groupBy("_bucket").agg(count_expr)
    offsets = with_offsets(bucket_sizes, ["_bucket"], {"_start": "_size"})
    row_number_sql = (
        f"row_number() OVER (PARTITION BY _bucket ORDER BY {', '.join(order_by)})"
    )
    return bucketed.join(offsets, "_bucket").selectExpr(
        f"{after} + _start + {row_number_sql} AS {id_col}", *df.columns
    )


def materialize_with_offsets(
    df: DataFrame,
    key: str,
    weights: Mapping[str, str],
    expected_rows: int,
    in_runs: bool = False,
) -> DataFrame:
    """Like `with_offsets`, for expensive input ordered by an integer ``key`` with few rows per value.

    ``df`` is computed and materialized once, regardless of the number of ``weights`` and consumers. It is also shuffled
    once, unless ``in_runs`` marks it as already clustered (see `is_clustered_by`). The result is the same either way.
    """
    window_sql = f"OVER (PARTITION BY _bucket ORDER BY {key} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    local_offsets = [
        f"coalesce(sum({weight}) {window_sql}, 0) AS _inner_{name}"
        for name, weight in weights.items()
    ]
    sum_exprs = [
        F.expr(f"sum({weight}) AS _{name}") for name, weight in weights.items()
    ]
    if in_runs:
        bucketed, totals = _materialize_key_ranges(df, key, *sum_exprs)
        with_local_offsets = bucketed.selectExpr("*", *local_offsets)
    else:
        with_local_offsets = materialize(
            df.withColumn("_bucket", _bucket(key, expected_rows)).selectExpr(
                "*", *local_offsets
            )
        )
        totals = with_local_offsets.groupBy("_bucket").agg(*sum_exprs)
    offsets = with_offsets(
        totals, ["_bucket"], {name: f"_{name}" for name in weights}
    ).select("_bucket", *weights)
    return lookup_join(with_local_offsets, offsets, ["_bucket"], "inner").selectExpr(
        *df.columns, *(f"{name} + _inner_{name} AS {name}" for name in weights)
    )
