from fractions import Fraction
from random import Random

import pytest

from rollbook.llm import set_candidates, set_tiles, shingles
from rollbook.llm.components import connected_components
from rollbook.llm.jaccard import drop_near_duplicates, similarity_groups
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    sort_rows,
    generate_words,
    generate_sentence,
)
from tests.support import physical_plan, track_shuffled_rows, table, collect_tuples


def brute_force(rows, width=5, threshold=Fraction(4, 5)):
    def build_shingle_set(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    def are_similar(left, right):
        return left and len(left & right) >= threshold * (
            len(left) + len(right) - len(left & right)
        )

    sets = [build_shingle_set(text) for _, text in rows]
    neighbors = [
        {
            i
            for i, right in enumerate(sets)
            if left is not right and are_similar(left, right)
        }
        for left in sets
    ]
    for row_index, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {row_index}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[i] for i in frontier)) - visited
        component_id = min({rows[i][0] for i in visited} - {None}, default=None)
        yield doc_id, len(sets[row_index]), component_id, len(neighbors[row_index])


def generate_near_duplicates(seed):
    """Generate texts of varying length, with exact duplicates and variants above and below the similarity threshold."""
    random, texts = Random(seed), []
    for length, n_variants in [
        *((length, 6) for length in range(1, 30)),
        (60, 50),
        (150, 25),
        (400, 6),
    ]:
        variants = [generate_words(random, length, vocabulary=9)]
        for _ in range(n_variants):
            words = random.choice(variants)
            i = random.randrange(len(words))
            new_words = generate_words(random, 1)
            suffix = words[random.randrange(len(words) // 4 + 1) :]
            variants.append(
                random.choice(
                    [
                        words,
                        words + new_words,
                        suffix,
                        words[:i] + new_words + words[i + 1 :],
                    ]
                )
            )
        texts += (
            random.choice([" ", "\n", "\t "]).join(words).capitalize()
            for words in variants
        )
    return [
        *zip(random.sample(range(900), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (None, texts[-1]),
        (906, texts[-9]),
    ]


def collect_similarity_groups(docs, **kwargs):
    return sort_rows(
        similarity_groups(docs, **kwargs).drop("is_first", "doc_key").collect()
    )


@pytest.fixture
def crowded(monkeypatch):
    """Lower the limits so small clusters exercise skew handling: frequent shingles, oversized cells and many tiles."""
    monkeypatch.setattr(shingles, "COMMON_COUNT", 15)
    monkeypatch.setattr(set_candidates, "COUNTED_GUESTS", 3)
    monkeypatch.setattr(set_tiles, "BLOCK_SETS", 4)


@pytest.mark.parametrize(
    "boundary", [None, 12, 1000], ids=["by cost", "mixed", "all small"]
)
def test_groups_match_brute_force_for_any_size_boundary(spark, crowded, boundary):
    rows = generate_near_duplicates(seed=boundary or 0)
    assert collect_similarity_groups(
        documents(spark, rows), boundary=boundary
    ) == sort_rows(brute_force(rows))


def test_custom_shingle_width_and_threshold_without_broadcast(spark, large_scale):
    rows = generate_near_duplicates(seed=1)
    actual = collect_similarity_groups(
        documents(spark, rows), width=2, threshold=0.6, boundary=5
    )
    assert actual == sort_rows(brute_force(rows, 2, Fraction(3, 5)))


def test_groups_are_unchanged_when_link_counting_is_disabled(spark, crowded):
    rows = generate_near_duplicates(seed=2)
    assert collect_similarity_groups(
        documents(spark, rows), count_links=False
    ) == sort_rows(row[:3] for row in brute_force(rows))


@pytest.mark.parametrize("step", [1, -1], ids=["longest first", "shortest first"])
def test_signature_matches_as_cell_owner_and_as_member_are_summed(spark, step):
    words = [f"w{i}" for i in range(204)]
    rows = [
        (doc_id, " ".join(words[:length]))
        for doc_id, length in [(1, 204), (2, 164), (3, 163)]
    ][::step]
    assert collect_similarity_groups(
        table(spark, rows, "doc_id bigint, text string").coalesce(1)
    ) == sort_rows(brute_force(rows))


def test_candidate_in_oversized_cell_is_not_pruned_when_it_matches_owner_elsewhere(
    spark,
):
    oversized_cell = [
        (set_id, 5) for set_id in range(10, 11 + set_candidates.COUNTED_GUESTS)
    ]
    rows = [
        *((100, *member, 1) for member in oversized_cell),
        (200, 5, 1, 1),
        (200, 10, 1, 1),
    ]
    candidates = table(
        spark, rows, "signature bigint, set_id bigint, cell bigint, weight int"
    )
    assert set(oversized_cell) <= set(
        collect_tuples(set_candidates._prune_chance_candidates(candidates))
    )


def test_connects_large_near_duplicate_cluster_without_comparing_all_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(set_tiles, "BLOCK_SETS", 10)
    sets = spark.range(2000).selectExpr(
        "id AS set_id", "1L AS copies", "sequence(1L, 50L) || array(-id) AS shingles"
    )
    candidates = sets.filter("set_id > 0").selectExpr(
        "set_id", "51 AS size", "0L AS cell"
    )
    members = sets.join(set_tiles.plan_cells(candidates), "set_id")
    with track_shuffled_rows(spark) as shuffled_rows:
        edges = (
            set_tiles.connect(members, Fraction(4, 5))
            .select("set_id", "root")
            .collect()
        )
    assert shuffled_rows() < 2000 * 200 / 10
    assert (
        collect_tuples(connected_components(spark.createDataFrame(edges)), "root")
        == [(0,)] * 1999
    )


def test_keeps_one_row_per_group_and_shuffles_texts_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    text = generate_sentence(1, 60)
    docs = documents(
        spark,
        [
            (3, text),
            (2, f"{text} more"),
            (2, f"{text} more"),
            (None, text),
            *EDGE_CASE_ROWS,
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert physical_plan(deduplicated, "simple").count("Exchange hashpartitioning") == 2
    assert sort_rows(deduplicated.select("doc_id", "text").collect()) == sort_rows(
        {(2, f"{text} more"), *EDGE_CASE_ROWS}
    )
    assert_columns_preserved(deduplicated, docs)


def test_cost_model_prefers_subsets_when_inverted_lists_yield_many_candidates():
    set_counts_by_size = dict.fromkeys(range(1, 129), 100)
    candidate_counts_by_size = {size: 100 * (size // 5 + 2) for size in range(1, 21)}
    assert set_candidates.min_cost_boundary(set_counts_by_size, {}, Fraction(4, 5)) < 10
    assert (
        20
        <= set_candidates.min_cost_boundary(
            set_counts_by_size, candidate_counts_by_size, Fraction(4, 5)
        )
        <= 26
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (5000, 5000),
    ]
    roots = connected_components(table(spark, edges, "a bigint, b bigint"))
    assert dict(collect_tuples(roots)) == dict.fromkeys(
        range(1, 100), 0
    ) | dict.fromkeys([*range(201, 300), 999], 200)
