"""Lookup joins that handle skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators import limits
from rollbook.sources.scratch import materialize

# Any key outside the 1,000 most frequent holds less than 0.1% of the rows and needs no salting.
_MAX_HOT_KEYS = 1000

# A stream cannot be sampled, so every key is salted into this many buckets.
_STREAM_SALT_BUCKETS = 16


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with few rows per key; ``how`` is left, inner, left_semi or left_anti.

    The lookup table is broadcast only if its measured decoded size is small; if it might be too large, it is
    materialized first. With a large lookup table, the hot keys of ``df`` are salted to spread them across tasks.
    """
    keys = list(keys)
    if limits.estimate_size_in_bytes(lookup_df) > limits.BROADCAST_BYTES:
        lookup_df = materialize(lookup_df)
    if limits.can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    add_salt_count = _make_salt_count_annotator(df, keys)
    salted = (
        add_salt_count(df)
        .withColumn("_salt", F.expr("spark_partition_id() % _tasks"))
        .drop("_tasks")
    )
    replicated = (
        add_salt_count(lookup_df)
        .withColumn("_salt", F.expr("explode(sequence(0, _tasks - 1))"))
        .drop("_tasks")
    )
    # Force a sort-merge join; otherwise Spark might still broadcast the table based on its compressed size.
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _make_salt_count_annotator(
    df: DataFrame, keys: list[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds each key's salt bucket count, ``_tasks``, to either side of the join."""
    if df.isStreaming:
        return lambda side: side.withColumn("_tasks", F.lit(_STREAM_SALT_BUCKETS))
    # Sampling affects only how work is distributed. Materialize the result so both sides see the same hot keys.
    hot_keys = materialize(
        limits.find_oversized_groups(df, *keys)
        .orderBy(F.desc("_tasks"))
        .limit(_MAX_HOT_KEYS)
    )
    salt_counts = F.broadcast(
        hot_keys.select(F.struct(*keys).alias("_hot_key"), "_tasks")
    )
    # Struct comparison is null-safe for its fields, so null can be a hot key too.
    is_hot_key = F.struct(*keys) == F.col("_hot_key")
    return (
        lambda side: side.join(salt_counts, is_hot_key, "left")
        .drop("_hot_key")
        .fillna({"_tasks": 1})
    )
