"""Helpers for sanitizing and scoring document text, and keys for joining results back to documents."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.arrays import text_slices
from rollbook.llm.sharing import broadcast_with_code

KEY_TYPE = "struct<doc_id: long, doc_hash: long>"

# A trained classifier that returns one probability per text. Its size does not grow with the corpus.
Model = Callable[[pa.Array], np.ndarray]


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized, non-null ``text``."""
    return docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))


def document_key() -> Column:
    """Return a (``doc_id``, ``doc_hash``) struct that identifies documents even with null or duplicate ids."""
    doc_id = F.col("doc_id").cast("long")
    # Match the nullable fields of a stored key. Otherwise, joining with one would add a cast and another shuffle.
    return F.struct(doc_id, F.xxhash64(doc_id, sanitized_text())).cast(KEY_TYPE)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def score_text(spark: SparkSession, model: Model) -> Column:
    """Score each ``text`` with ``model``, without truncation. Null text is scored as an empty string."""
    broadcast_model = broadcast_with_code(spark, model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [broadcast_model.value(texts[chunk]) for chunk in text_slices(texts)]
            )
        )

    return score(sanitized_text())


def with_score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, which depends only on the row's text, and ``predicted`` (1 if ``score >= 0.5``, else 0)."""
    scored = docs.withColumn("score", score_text(docs.sparkSession, model))
    return scored.withColumn("predicted", F.expr("int(score >= 0.5)"))
