from random import Random

import pytest

from rollbook.llm.top_k import quantize, top_k
from tests.support import collect_tuples


def search(spark, vectors, k, block_rows=8192):
    vectors_df = spark.createDataFrame(
        vectors, "vec_id long, vector array<long>"
    ).selectExpr("*", "0 AS low", "0 AS score")
    queries_df = vectors_df.filter("vec_id % 5 = 0").selectExpr(
        "*", "vec_id AS query_id"
    )
    return sorted(collect_tuples(top_k(queries_df, vectors_df, k, block_rows)))


def brute_force(vectors, k):
    results = []
    for query_id, query in sorted(row for row in vectors if row[0] % 5 == 0):
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return results


@pytest.mark.parametrize("largest", [1, 300], ids=["many ties", "few ties"])
def test_tiled_search_matches_brute_force_with_many_duplicate_vectors(spark, largest):
    random = Random(largest)
    values = range(-largest, largest + 1)
    vectors = [
        (vec_id, random.choices(values, k=4) if vec_id % 3 else [largest] * 4)
        for vec_id in range(-9, 99)
    ]
    assert search(spark, vectors, k=4, block_rows=12) == brute_force(vectors, k=4)


def test_scores_are_exact_beyond_double_precision(spark):
    vectors = [
        (vec_id, [3 * 10**9 * (-1) ** vec_id, vec_id % 7]) for vec_id in range(1, 25)
    ]
    assert search(spark, vectors, k=3) == brute_force(vectors, k=3)


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [(0, [1, 2]), (1, [-3]), (2, []), (3, [1, 1, 9]), (5, [0, 0])]
    edge_case_rows = [
        (None, [9, 9]),
        (10, None),
        (15, [9, None]),
        (0, [1, 2]),
        (3, [0, 7]),
    ]
    assert search(spark, valid_rows + edge_case_rows, k=9, block_rows=1) == brute_force(
        valid_rows, k=9
    )
    assert search(spark, valid_rows[:1], k=1) == []


def test_int64_overflow_raises_only_for_required_scores(spark):
    assert search(spark, [(0, [2**40]), (1, [-(2**22)]), (2, [3])], k=2) == [
        (0, 1, 2, 3 * 2**40),
        (0, 2, 1, -(2**62)),
    ]
    with pytest.raises(Exception, match="does not fit 64 bits"):
        search(spark, [(0, [2**32]), (1, [2**32])], k=1)


def test_quantize_rounds_down_and_drops_null_or_non_finite_embeddings(spark):
    embeddings = enumerate(
        [[0.5, -0.001, 0.0039], None, [1.0, None], [float("nan")], [float("-inf")], []]
    )
    embeddings_df = spark.createDataFrame(
        list(embeddings), "vec_id long, embedding array<float>"
    )
    assert sorted(collect_tuples(quantize(embeddings_df))) == [
        (0, [128, -1, 0]),
        (5, []),
    ]
