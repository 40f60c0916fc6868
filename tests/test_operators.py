from collections import Counter
from itertools import accumulate, product
from random import Random

import pytest
from pyspark.sql import functions as F

from rollbook.operators import bloom, limits
from rollbook.operators.chains import resolve_chains
from rollbook.operators.copies import keep_first, keep_latest
from rollbook.operators.edit_distance import fuzzy_join, propagate_labels
from rollbook.operators.joins import lookup_join
from rollbook.operators.numbering import number_by_key, number_in_order, with_offsets
from rollbook.operators.ranking import first_and_last_rows
from rollbook.operators.running import RunningAggregate, with_running_aggregates
from rollbook.operators.temporal import as_of_join, validity_periods
from tests import brute_force
from tests.support import table, collect_tuples


@pytest.fixture(params=["small", "large"])
def at_any_scale(request):
    if request.param == "large":
        request.getfixturevalue("large_scale")


def largest_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition of ``df``."""
    sizes = [
        size for _, size in collect_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def test_running_aggregates_match_brute_force(spark, at_any_scale):
    rng = Random(1)
    rows = [
        (rng.choice([None, 1, 2, 2, 2, 2, 3]), pos, rng.choice([None, 1, 5, 9]))
        for pos in range(200)
    ]
    aggregates = {
        "total": RunningAggregate("sum", "value"),
        "high": RunningAggregate("max", "value"),
        "next": RunningAggregate("min", "place", after=True),
    }
    result_df = with_running_aggregates(
        table(spark, rows, "key int, place int, value int"),
        ["key"],
        ["place"],
        aggregates,
    )

    expected = []
    for key, pos, _ in rows:
        preceding_values = [
            value
            for other_key, other_pos, value in rows
            if other_key == key and other_pos < pos and value is not None
        ]
        following_positions = [
            other_pos
            for other_key, other_pos, _ in rows
            if other_key == key and other_pos > pos
        ]
        expected.append(
            (
                pos,
                sum(preceding_values) or None,
                max(preceding_values, default=None),
                min(following_positions, default=None),
            )
        )
    assert collect_tuples(result_df, "place", *aggregates) == expected


def test_running_aggregates_split_large_group_across_partitions(
    spark, large_scale, settings
):
    settings({"spark.sql.shuffle.partitions": 16})
    df = spark.range(8000).selectExpr("0 AS key", "id")
    assert (
        largest_partition_share(
            with_running_aggregates(
                df, ["key"], ["id"], {"before": RunningAggregate("sum", "1")}
            ).filter("before > 0")
        )
        < 0.3
    )


def test_row_numbers_and_offsets_follow_code_point_order(spark, at_any_scale):
    names = [
        "b",
        "",
        "Z",
        "É",
        "a",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "\N{MATHEMATICAL BOLD CAPITAL A}",
    ]
    df = table(
        spark, [(name, len(name) + 1) for name in names], "name string, size int"
    )
    assert collect_tuples(number_in_order(df, ["name"], "id"), "id", "name") == list(
        enumerate(sorted(names), start=1)
    )
    offsets = accumulate((len(name) + 1 for name in sorted(names)), initial=0)
    assert collect_tuples(
        with_offsets(df, ["name"], {"start": "size"}), "name", "start"
    ) == list(zip(sorted(names), offsets))


def test_number_by_key_assigns_consecutive_ids_to_sparse_keys(spark, at_any_scale):
    keys = [-(2**63), 2**63 - 1, *Random(2).sample(range(-100_000, 100_000), 300)]
    pairs = sorted((key, step) for key in keys for step in range(1 + key % 3))
    numbered_df = number_by_key(
        table(spark, pairs[::-1], "key bigint, step int"),
        ["key", "step"],
        "id",
        10**6,
        after=10,
    )
    assert collect_tuples(numbered_df, "id", "key", "step") == [
        (row_id, *pair) for row_id, pair in enumerate(pairs, start=11)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, at_any_scale, how):
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS value")
    assert Counter(collect_tuples(lookup_join(df, lookup_df, ["key"], how))) == Counter(
        collect_tuples(df.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize("hot_key", ["8", "NULL"])
def test_lookup_join_mitigates_skew_without_broadcast(
    spark, large_scale, settings, monkeypatch, hot_key
):
    monkeypatch.setattr(limits, "ONE_TASK_ROWS", 1000)
    settings({"spark.sql.shuffle.partitions": 16})
    skewed_df = spark.range(60_000, numPartitions=32).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    joined_df = lookup_join(
        skewed_df, spark.range(60_000).selectExpr("id AS key", "id AS value"), ["key"]
    )
    assert largest_partition_share(joined_df) < 0.2


def test_deduplication_preserves_nulls_in_retained_row(spark):
    df = table(
        spark,
        [(None, 2, "b"), (None, 1, None), ("k", 3, "c"), ("k", 4, None)],
        "key string, id int, note string",
    )
    assert collect_tuples(
        keep_first(df, ["key"], "id"), "id", "key", "note", "copies"
    ) == [
        (1, None, None, 2),
        (3, "k", "c", 2),
    ]
    assert collect_tuples(keep_latest(df, ["key"], ["id"]), "id", "note") == [
        (2, "b"),
        (4, None),
    ]


def test_first_and_last_rows_overlap_on_small_input_and_sort_nulls_lowest(spark):
    df = table(
        spark, [("a", 2), ("b", None), ("c", 2), ("d", 1)], "name string, rate int"
    )
    ranked_df = first_and_last_rows(
        df, {"rate": "asc", "name": "asc"}, 3, ("first", "last")
    )
    assert [
        name for *_, name in collect_tuples(ranked_df, "side", "position", "name")
    ] == [*"bda", *"dac"]


def test_as_of_join_matches_brute_force(spark, at_any_scale):
    rng = Random(4)
    rows = [
        (rng.choice([1, 1, 1, 2, 3]), rng.randrange(12), row_id)
        for row_id in range(120)
    ]
    changes = [
        (rng.choice([1, 1, 2, 4]), rng.randrange(3, 10), entry_id)
        for entry_id in range(30)
    ]
    joined_df = as_of_join(
        table(spark, rows, "key int, at int, id int"),
        table(spark, changes + changes[:5], "key int, since int, entry int"),
        "key",
        ("at", "id"),
        ("since", "entry"),
    )
    expected = []
    for key, event_time, row_id in rows:
        key_changes = [change[1:] for change in changes if change[0] == key]
        _, entry_id = max(
            (change for change in key_changes if change[0] <= event_time),
            default=(None, None),
        )
        expected.append(
            (
                row_id,
                entry_id,
                min(
                    (
                        valid_from
                        for valid_from, _ in key_changes
                        if valid_from > event_time
                    ),
                    default=None,
                ),
            )
        )
    assert (
        collect_tuples(joined_df, "id", "in_force.entry", "next_change_at") == expected
    )


def test_validity_periods_start_new_version_only_on_state_change(spark, at_any_scale):
    names = [None, None, "a", "a", "a", "b", "a", None, "c", "c"]
    states_df = table(
        spark,
        [(1, event_time, name) for event_time, name in enumerate(names)]
        + [(2, 0, "c")],
        "key int, at int, name string",
    )
    versions_df = validity_periods(states_df, "key", "at", ["name"])
    assert collect_tuples(versions_df, *versions_df.columns) == [
        (1, 1, None, 0, 2),
        (1, 2, "a", 2, 5),
        (1, 3, "b", 5, 6),
        (1, 4, "a", 6, 7),
        (1, 5, None, 7, 8),
        (1, 6, "c", 8, None),
        (2, 1, "c", 0, None),
    ]


def test_resolve_chains_handles_long_chains_and_returns_null_for_cycles(spark):
    chain_edges = [(node, node + 1) for node in range(1000)]
    cycle_edges = [(2000, 2000), (2001, 2002), (2002, 2003), (2003, 2001), (2004, 2002)]
    resolved_df = resolve_chains(
        table(spark, chain_edges + cycle_edges, "node bigint, target bigint")
    )
    assert collect_tuples(resolved_df, "node", "target", "hops") == [
        *((node, 1000, 1000 - node) for node, _ in chain_edges),
        *((node, None, None) for node, _ in cycle_edges),
    ]


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, limit):
    words = [
        "".join(letters)
        for length in range(7)
        for letters in product("aé\N{GRINNING FACE}", repeat=length)
    ]
    texts = words[:20] + Random(5).sample(words[20:], 150)
    candidates = words[:10] + Random(6).sample(words[10:], 60)
    matches_df = fuzzy_join(
        table(spark, zip(texts), "text string"),
        table(spark, zip(candidates), "candidate string"),
        limit,
    )
    distances = (
        (*pair, brute_force.edit_distance(*pair, limit))
        for pair in product(texts, candidates)
    )
    assert set(collect_tuples(matches_df)) == {
        match for match in distances if match[2] <= limit
    }


def test_labels_propagate_across_multiple_hops(spark):
    words = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product("abé", repeat=length)
    ]
    seeds = [("aaa", "first"), ("bbb", "second"), ("bbb", "third"), ("x", "long")]
    texts = set(Random(7).sample(words, 90)) - {"aaa", "bbb"} | {
        "x" * length for length in [*range(2, 11), 12, 5000]
    }
    result_df = propagate_labels(
        table(spark, seeds, "text string, label string"),
        table(spark, zip(texts), "text string"),
    )
    assert {text for text, *_ in collect_tuples(result_df)} == texts
    reachable = {
        text: (hops, set(labels))
        for text, hops, labels in collect_tuples(result_df)
        if hops
    }
    assert reachable == brute_force.nearest_labels(seeds, texts)
    assert reachable["x" * 10] == (9, {"long"})


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    num_words = bloom.required_words(50_000)
    bloom_filter = bloom.build_filter(spark.range(50_000), "id", num_words)
    probed_df = bloom.probe_filter(
        spark.range(100_000), "id", bloom_filter, num_words, "hit"
    )
    true_positives, false_positives = probed_df.selectExpr(
        "count_if(hit AND id < 50000)", "count_if(hit AND id >= 50000)"
    ).first()
    assert true_positives == 50_000 and false_positives < 400
