import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from rollbook.llm.sharding import (
    assign_shards,
    assign_slots,
    slot_preferences,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    sort_rows,
)
from tests.support import physical_plan

# Seed used by Spark's xxhash64, which is also the hash it returns for null input.
SPARK_SEED = 42


def test_assigns_slots_round_robin_by_shard_preference():
    preferences = {shard: list(slot_preferences(shard, 13)) for shard in (2, 5, 9)}
    slot_to_shard = {}
    assert all(sorted(slots) == list(range(13)) for slots in preferences.values())
    for shard in ([2, 5, 9] * 5)[:13]:
        slot_to_shard[
            min(set(range(13)) - set(slot_to_shard), key=preferences[shard].index)
        ] = shard
    assert assign_slots([9, 2, 5, 2], 13) == [slot_to_shard[slot] for slot in range(13)]


def test_shards_are_balanced_and_removing_one_reassigns_few_other_slots():
    before = assign_slots(range(100))
    after = assign_slots(set(range(100)) - {17})
    assert set(Counter(before).values()) == {655, 656}
    assert sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "slots"),
    [(range(3), 15), (range(3), 1), ([], 7), (range(8), 7), ([1], 2**31 - 1)],
)
def test_rejects_invalid_slot_or_shard_count(shards, slots):
    with pytest.raises(ValueError):
        assign_slots(shards, slots)


def test_writes_each_row_to_the_shard_assigned_to_its_slot(spark, tmp_path):
    def hash_to_slot(key):
        digest = xxhash.xxh64_digest(str(key).encode(), SPARK_SEED)
        return (
            SPARK_SEED if key is None else int.from_bytes(digest, signed=True)
        ) % 101

    rows = [*EDGE_CASE_ROWS, *((doc_id, "text") for doc_id in range(200))]
    slot_to_shard = assign_slots(range(5), 101)
    docs = documents(spark, rows)
    sharded = assign_shards(docs.withColumn("shard", F.lit("old")), range(5), slots=101)
    assert_columns_preserved(sharded, docs)
    write_shards(sharded, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "text", "shard"
    )
    assert sort_rows(stored.collect()) == sort_rows(
        (key, text, slot_to_shard[hash_to_slot(key)]) for key, text in rows
    )


def test_shard_assignment_uses_broadcast_join_without_python_udfs(spark):
    plan = physical_plan(
        assign_shards(spark.range(10), range(3), key="id", slots=101), "simple"
    )
    assert "BroadcastHashJoin" in plan and not re.search(
        "Python|Arrow|RDD|hashpartitioning", plan
    )
