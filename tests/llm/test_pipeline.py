"""The low-quality documents and the benchmark item in these tests are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rollbook.llm.corpus import CorpusTables
from rollbook.sources.scratch import materialize
from tests.llm.support import (
    CLASHING_COLUMNS,
    unpack_token_ids,
    sort_rows,
    generate_sentence,
)
from tests.support import arrow_table, collect_tuples

FOOTER = generate_sentence(100, 8)
ITEM = generate_sentence(101, 20)
HIGH_QUALITY_DOCS = {doc_id: generate_sentence(doc_id, 150) for doc_id in range(20)}
LOW_QUALITY_DOCS = {
    doc_id: generate_sentence(doc_id, 150).upper().replace(" ", "!! ")
    for doc_id in range(20, 30)
}
INJECTED_DOCS = {
    **{
        doc_id: f"{generate_sentence(doc_id, 150)}\n{FOOTER}" for doc_id in (30, 31, 32)
    },
    33: f"{LOW_QUALITY_DOCS[20]}\n{FOOTER}",
    40: f"{HIGH_QUALITY_DOCS[0]} kalo",
    41: f"{generate_sentence(41, 150)} {ITEM}",
    None: generate_sentence(42, 150),
}


def write_corpus(output_dir, texts):
    docs = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in texts]
    labels = [
        (doc_id, int(doc_id in HIGH_QUALITY_DOCS))
        for doc_id in [*HIGH_QUALITY_DOCS, *LOW_QUALITY_DOCS]
    ]
    tables = {
        "documents": arrow_table(
            docs,
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
        ),
        "labels": arrow_table(labels, "doc_id bigint, quality int"),
        "benchmark": arrow_table([(1, ITEM)], "item_id bigint, text string"),
    }
    for name, rows in tables.items():
        pq.write_table(rows, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture
def data_dir(tmp_path):
    return write_corpus(
        tmp_path,
        [
            *(HIGH_QUALITY_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
            (1, HIGH_QUALITY_DOCS[1]),
        ],
    )


def test_packed_sequences_reflect_every_pipeline_stage(spark, data_dir, encode):
    expected_docs = HIGH_QUALITY_DOCS | {
        30: generate_sentence(30, 150),
        31: generate_sentence(31, 150),
        32: INJECTED_DOCS[32],
        None: INJECTED_DOCS[None],
    }
    chunks = (
        (chunk.doc_id, unpack_token_ids(chunk.token_ids))
        for chunk in corpus_pipeline.run(spark, data_dir).collect()
    )
    assert sort_rows(chunks) == sort_rows(
        (doc_id, [*encode(text), 1]) for doc_id, text in expected_docs.items()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, data_dir, name, stage
):
    docs = CorpusTables(spark, data_dir).documents
    edge_case_docs = spark.createDataFrame(
        [(50, None, None, None, None), (51, "", "en", "web", 0)], docs.schema
    )
    docs = docs.union(edge_case_docs).select(
        "*", *(F.lit("extra").alias(column) for column in (*CLASHING_COLUMNS, "score"))
    )
    result = materialize(stage(spark, docs, data_dir))
    assert result.dtypes == docs.dtypes, name
    assert set(zip(HIGH_QUALITY_DOCS)) <= set(collect_tuples(result, "doc_id"))
    assert result.filter("n_chars != length(text) OR score != 'extra'").isEmpty()


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
