"""Balanced, stable assignment of rows to shards using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. Shards claim the first free slot in
their permutation in round-robin order, so their slot counts differ by at most one, and adding or removing a shard
moves few slots between the others. A row is assigned to the shard that owns the slot its key hashes to.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.documents import unique_column_name

DEFAULT_SLOTS = 65_537

# Caps the broadcast size. Large enough for 10,000 shards with less than 1% imbalance.
MAX_SLOTS = 2**20


def slot_preferences(shard: int, slots: int) -> Iterator[int]:
    """Yield all slots in preference order for ``shard``. Since ``slots`` is prime, any step visits each slot once."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    step = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + i * step) % slots for i in range(slots))


def assign_slots(shards: Iterable[int], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Return the shard assigned to each slot. The result is independent of the order of ``shards``."""
    shards = sorted(set(shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % divisor == 0 for divisor in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}")
    if not 1 <= len(shards) <= slots:
        raise ValueError(f"there must be 1 to {slots} shards")
    preferences = {shard: slot_preferences(shard, slots) for shard in shards}
    slot_to_shard = [None] * slots
    for shard in islice(cycle(shards), slots):
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot_to_shard[slot] is None)
        ] = shard
    return slot_to_shard


def build_lookup_table(
    spark: SparkSession, shards: Iterable[int], slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Return the result of `assign_slots` as a DataFrame of ``slot`` and ``shard``."""
    slot_to_shard = F.from_json(
        F.lit(json.dumps(assign_slots(shards, slots))), "array<int>"
    )
    return spark.tvf.posexplode(slot_to_shard).toDF("slot", "shard")


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add or replace the ``shard`` column, without a shuffle or a Python UDF.

    The assignment depends only on ``key`` cast to string, so rows with equal keys share a shard, as do all rows
    with a null key. Keep ``slots`` fixed when adding or removing shards.
    """
    slot_column = unique_column_name(df, "slot")
    lookup_table = build_lookup_table(df.sparkSession, shards, slots).toDF(
        slot_column, "shard"
    )
    hashed = df.withColumn(
        slot_column,
        F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots)).cast("int"),
    )
    return (
        hashed.drop("shard")
        .join(F.broadcast(lookup_table), slot_column, "left")
        .drop(slot_column)
    )


def write_shards(df: DataFrame, directory: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by shard.

    Rebalancing splits a shard that is too large for one task, such as that of a hot key, into several files.
    """
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(directory)
