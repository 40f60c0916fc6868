"""End-to-end tests for the corpus queries on full tables."""

import inspect
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollbook.llm import queries
from rollbook.llm.corpus import CorpusTables
from rollbook.llm.definitions import get_reference_sql
from tests.support import assert_same_rows, run_sql, get_shared_data_dir, collect_tuples

TABLES = ("documents", "labels", "benchmark", "embeddings")
QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def copy_tables(output_dir, transform):
    for name in TABLES:
        rows = pq.read_table(f"{get_shared_data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(transform(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, name):
    data_dir = get_shared_data_dir("sf0.01")
    assert_same_rows(
        QUERIES[name](spark, data_dir).toArrow(),
        run_sql(get_reference_sql(name), data_dir, TABLES),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    assert (
        QUERIES[name](spark, copy_tables(tmp_path, lambda _, rows: rows[:0])).collect()
        == []
    )


def test_detects_all_verbatim_benchmark_leaks_with_few_extra_matches(spark):
    data_dir = get_shared_data_dir("sf0.01")
    sql = "SELECT doc_id, item_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)"
    verbatim = {
        tuple(row.values()) for row in run_sql(sql, data_dir, TABLES).to_pylist()
    }
    detected = set(
        collect_tuples(queries.benchmark_leaks(spark, data_dir), "doc_id", "item_id")
    )
    assert verbatim and verbatim <= detected and len(detected) <= 1.1 * len(verbatim)


@pytest.mark.parametrize(
    ("name", "label"), [("quality_scores", "quality"), ("toxicity_scores", "toxic")]
)
def test_both_classes_have_high_recall_on_held_out_labels(spark, name, label):
    data_dir = get_shared_data_dir("sf0.01")
    predictions = (
        QUERIES[name](spark, data_dir)
        .filter("held_out")
        .join(CorpusTables(spark, data_dir).labels, "doc_id")
    )
    recalls = collect_tuples(
        predictions.selectExpr(label, f"int(predicted = {label}) AS is_right")
        .groupBy(label)
        .avg("is_right")
    )
    assert len(recalls) == 2 and all(recall >= 0.8 for _, recall in recalls)


@pytest.mark.parametrize(
    ("name", "folds", "held_out"), [("quality_scores", 3, 1), ("toxicity_scores", 5, 0)]
)
def test_held_out_labels_do_not_affect_scores(spark, tmp_path, name, folds, held_out):
    def drop_held_out_labels(table_name, rows):
        if table_name != "labels":
            return rows
        return rows.filter(
            pa.array(
                zlib.crc32(str(doc_id).encode()) % folds != held_out
                for doc_id in rows["doc_id"]
            )
        )

    data_dirs = (
        get_shared_data_dir("sf0.001"),
        copy_tables(tmp_path, drop_held_out_labels),
    )
    assert_same_rows(
        *(QUERIES[name](spark, data_dir).toArrow() for data_dir in data_dirs)
    )
