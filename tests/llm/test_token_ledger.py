from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from rollbook.llm.token_ledger import (
    COUNTS_SCHEMA,
    ENTRIES,
    TOTALS,
    commit_batch,
    count_tokens,
)
from rollbook.llm.tokens import Encoder
from rollbook.sources.warehouse import Change
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows
from tests.support import track_shuffled_rows, table, collect_tuples


@pytest.fixture
def commit(spark, warehouse):
    """Provide a function that commits a batch of token counts and deletions, then returns the updated totals."""

    def commit_and_read_totals(batch_id, counts=(), deleted=()):
        counts_df = table(spark, counts, COUNTS_SCHEMA.replace("long", "bigint"))
        commit_batch(
            warehouse, batch_id, counts_df, table(spark, zip(deleted), "doc_id bigint")
        )
        return sort_rows(warehouse.read(TOTALS).collect())

    return commit_and_read_totals


def test_totals_match_tokenizer_for_edge_case_documents(spark, warehouse, encode):
    docs = documents(spark, EDGE_CASE_ROWS).withColumns(
        {"source": F.lit("web"), "lang": F.lit(None), "n_tokens": F.lit(5)}
    )
    encoder = Encoder()
    assert commit_batch(warehouse, "none", count_tokens(docs.limit(0), encoder))
    assert collect_tuples(warehouse.read(TOTALS)) == []
    assert commit_batch(warehouse, "all", count_tokens(docs, encoder))
    n_tokens = sum(len(encode(text)) for _, text in EDGE_CASE_ROWS)
    assert collect_tuples(warehouse.read(TOTALS)) == [
        ("web", None, encoder.version, len(EDGE_CASE_ROWS), n_tokens)
    ]


def test_totals_reflect_inserts_updates_and_deletes(commit, warehouse):
    initial_counts = [
        (1, "web", "en", "v1", 10),
        (2, "web", "en", "v1", 20),
        (3, "web", "de", "v1", 5),
    ]
    assert commit("a", [*initial_counts, (1, "web", "en", "v2", 12)]) == [
        ("web", "de", "v1", 1, 5),
        ("web", "en", "v1", 2, 30),
        ("web", "en", "v2", 1, 12),
    ]
    assert commit(
        "b", [(1, "web", "en", "v1", 7), initial_counts[1], (3, "web", "en", "v1", 5)]
    ) == [
        ("web", "en", "v1", 3, 32),
        ("web", "en", "v2", 1, 12),
    ]
    entries = collect_tuples(
        warehouse.read(ENTRIES).filter("batch_id = 'b'"),
        "doc_id",
        "lang",
        "n_documents",
        "n_tokens",
    )
    assert entries == [(1, "en", 0, -3), (3, "de", -1, -5), (3, "en", 1, 5)]
    assert commit("c", [(2, "web", "en", "v1", 1)], deleted=[1, 1, 2, 99, None]) == [
        ("web", "en", "v1", 2, 6)
    ]


def test_duplicate_rows_and_nulls_are_counted_and_can_be_retracted(commit):
    edge_case_counts = [
        (1, None, None, None, 4),
        (1, None, None, None, 4),
        (2, None, None, None, None),
        (None, None, None, None, 1),
    ]
    assert commit("a", edge_case_counts) == [(None, None, None, 4, 9)]
    assert commit(
        "b", [(1, None, None, None, 3), edge_case_counts[-1]], deleted=[2]
    ) == [(None, None, None, 3, 5)]


def test_small_batch_does_not_shuffle_large_ledger(spark, warehouse, commit, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    counts = spark.range(50_000).selectExpr("id", "'web'", "'en'", "'v1'", "2")
    commit_batch(
        warehouse,
        "all",
        counts.toDF("doc_id", "source", "lang", "tokenizer_version", "n_tokens"),
    )
    with track_shuffled_rows(spark) as shuffled_rows:
        assert commit("one", deleted=[7]) == [("web", "en", "v1", 49_999, 99_998)]
    assert shuffled_rows() < 1000


def test_batch_is_applied_exactly_once_after_failure_or_late_replay(
    commit, warehouse, monkeypatch
):
    counts = [(1, "web", "en", "v1", 10), (2, "web", "en", "v1", 1)]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Change, "commit", Mock(side_effect=OSError))
        commit("insert", counts)
    assert commit("insert", counts) == [("web", "en", "v1", 2, 11)]
    assert (
        commit("delete", deleted=[1])
        == commit("insert", counts)
        == [("web", "en", "v1", 1, 1)]
    )
    assert not commit_batch(warehouse, "delete") and warehouse.snapshot().version == 2
