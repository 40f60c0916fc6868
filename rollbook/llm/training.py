"""Fitting a classifier on a bounded sample of labelled texts."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import astuple
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.documents import Model, select_texts
from rollbook.sources.scratch import materialize


class TrainingExamples(NamedTuple):
    """Full texts and their labels (0 or 1), shuffled deterministically."""

    texts: pa.Array
    labels: np.ndarray


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int,
    max_bytes: int,
) -> DataFrame:
    """Sample up to ``max_documents`` distinct texts within ``max_bytes`` in total, with half of each limit per class.

    ``labels`` must contain ``doc_id`` and ``label_col``. Labels other than 0 and 1, ids with conflicting labels,
    and ids that are null or missing from ``docs`` are ignored. Returns ``text``, ``label`` and the sampling hash
    ``draw``. Sampling by hash makes the result independent of partitioning.
    """
    doc_labels = (
        labels.select("doc_id", F.col(label_col).cast("double").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    negative, positive = (
        doc_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents // 2)
        for label in (0, 1)
    )
    joined = select_texts(docs).join(
        F.broadcast(materialize(negative.union(positive))), "doc_id"
    )
    sampled = materialize(
        joined.selectExpr(
            "int(label) AS label", "text", "xxhash64(text) AS draw"
        ).distinct()
    )

    sizes = (
        sampled.selectExpr("draw", "label", "octet_length(text)")
        .orderBy("draw", "label")
        .limit(max_documents)
    )
    remaining_bytes = [max_bytes // 2] * 2
    selected = []
    for text_hash, label, size in sizes.collect():
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected.append({"draw": text_hash, "label": label})
    keys = pa.Table.from_pylist(
        selected, pa.schema({"draw": pa.int64(), "label": pa.int32()})
    )
    return sampled.join(
        F.broadcast(docs.sparkSession.createDataFrame(keys)),
        keys.column_names,
        "left_semi",
    )


def fit_on_executor(
    fit: Callable[[TrainingExamples], Model], sample: DataFrame
) -> tuple:
    """Run ``fit`` on an executor over the `sample_examples` output, returning only the model's fields to the driver."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            rows = pa.concat_batches(batches).sort_by(
                [("draw", "ascending"), ("label", "ascending")]
            )
            model = fit(TrainingExamples(rows["text"], rows["label"].to_numpy()))
            yield pa.record_batch({"fields": [pickle.dumps(astuple(model))]})

    if (
        model_rows := sample.coalesce(1)
        .mapInArrow(fit_partition, "fields binary")
        .collect()
    ):
        return pickle.loads(model_rows[0].fields)
    return astuple(
        fit(TrainingExamples(pa.array([], pa.string()), np.empty(0, np.int32)))
    )
