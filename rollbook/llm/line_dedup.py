"""Line-level deduplication of boilerplate shared by many documents, such as banners and footers.

Only hashes are sorted. They are range-partitioned by (hash, document, position), so even the most frequent line is
spread across many tasks. Each task streams through its partition and keeps each hash only in its first document.
The result is a compressed keep bitmap per document, which can be stored and applied to the texts later.
"""

from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.documents import document_key, unique_column_name, sanitized_text
from rollbook.sources.scratch import materialize, materialize_result

_LINE_DECISIONS_SCHEMA = (
    "high long, low long, doc_id long, doc_hash long, position int, is_dropped boolean"
)


def split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the 128-bit hash (``high``, ``low``) and location of each normalized line of at least ``min_length``."""
    lines = docs.select(
        document_key().alias("doc"), split_lines(sanitized_text()).alias("lines")
    )
    # For ASCII lines, lower() is equivalent to translate() and much faster.
    key = F.when(F.length("line") == F.octet_length("line"), F.lower("line")).otherwise(
        F.translate("line", ascii_uppercase, ascii_lowercase)
    )
    return (
        lines.select("doc", F.posexplode_outer("lines").alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(whitespace)))
        .filter(F.length("line") >= min_length)
        .withColumn("key", key)
        .selectExpr(
            "xxhash64(key) AS high", "xxhash64(1, key) AS low", "doc.*", "position"
        )
    )


def _change_mask(rows: pa.RecordBatch, *columns: str) -> np.ndarray:
    """Return a mask of the first row and all rows that differ from the previous row in any of ``columns``."""
    changed = [np.diff(rows[column].to_numpy()) != 0 for column in columns]
    return np.concatenate([[True], np.any(changed, axis=0)])


def _with_drop_flag(rows: pa.RecordBatch, is_dropped: bool) -> pa.RecordBatch:
    return rows.append_column("is_dropped", pa.repeat(is_dropped, len(rows)))


def _scan_sorted_range(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Scan a sorted partition, yielding confirmed duplicate lines and lines that cannot be resolved locally.

    The first and last hash may span partitions, so their lines in the first ``min_documents`` documents are unresolved.
    Only those of the last hash are carried over between batches. A dropped line may be emitted twice.
    """
    carryover, in_first_hash = [], True
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        rows = rows.filter(_change_mask(rows, "high", "low", "doc_hash", "position"))
        is_new_hash = _change_mask(rows, "high", "low")
        hash_idx = np.cumsum(is_new_hash) - 1
        doc_ordinal = np.cumsum(is_new_hash | _change_mask(rows, "doc_hash"))
        rank = doc_ordinal - doc_ordinal[is_new_hash][hash_idx]
        doc_counts = np.maximum.reduceat(rank, np.flatnonzero(is_new_hash)) + 1
        yield _with_drop_flag(
            rows.filter((rank > 0) & (doc_counts[hash_idx] >= min_documents)), True
        )
        if in_first_hash and hash_idx[-1] > 0:
            yield _with_drop_flag(
                rows.filter((rank < min_documents) & (hash_idx == 0)), False
            )
            in_first_hash = False
        carryover = [rows.filter((rank < min_documents) & (hash_idx == hash_idx[-1]))]
    yield from (_with_drop_flag(rows, False) for rows in carryover)


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return ``doc_key`` (see `document_key`) and a keep bitmap, ``flips``, for each document with lines to drop.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. A normalized line of at least
    ``min_length`` code points that occurs in at least ``min_documents`` documents is dropped from all but the one
    with the largest id. Duplicate rows count as one document, and a null id is treated as the smallest.

    The bitmap is run-length encoded: it starts at "keep" and flips at each of the ascending, zero-based line numbers
    in ``flips``. For example, ``[2, 5]`` drops lines 2, 3 and 4.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1")
    sort_keys = ["high", "low", F.desc_nulls_last("doc_id"), "doc_hash", "position"]
    scan_range = partial(_scan_sorted_range, min_documents=min_documents)

    def flag_duplicates(partitioned: DataFrame) -> DataFrame:
        return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
            scan_range, _LINE_DECISIONS_SCHEMA
        )

    def compute_bitmaps() -> DataFrame:
        # Materialize so that sampling the range bounds does not reread the texts. `origin` salts duplicate rows.
        lines = materialize(
            _hash_lines(docs, min_length).withColumn("origin", F.spark_partition_id())
        )
        first_pass = materialize(
            flag_duplicates(
                lines.repartitionByRange(*sort_keys, "origin").drop("origin")
            )
        )
        second_pass = flag_duplicates(
            first_pass.filter("NOT is_dropped")
            .drop("is_dropped")
            .repartition("high", "low")
        )
        return (
            first_pass.union(second_pass)
            .filter("is_dropped")
            .groupBy(F.struct("doc_id", "doc_hash").alias("doc_key"))
            .agg(F.collect_set("position").alias("lost"))
            .selectExpr("*", "transform(lost, line -> line + 1) AS next")
            .selectExpr(
                "doc_key",
                "sort_array(array_except(lost, next) || array_except(next, lost)) AS flips",
            )
        )

    return materialize_result(docs.sparkSession, compute_bitmaps)


def _kept_lines(lines: Column, flips: Column) -> Column:
    starts = F.concat(
        F.array(F.lit(0)), F.filter(flips, lambda _, index: index % 2 == 1)
    )
    stops = F.concat(
        F.filter(flips, lambda _, index: index % 2 == 0), F.array(F.size(lines))
    )
    return F.flatten(
        F.zip_with(
            starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
        )
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, with_counts: bool = False
) -> DataFrame:
    """Return every row of ``docs`` with the lines of ``text`` filtered by its keep bitmap.

    ``with_counts`` adds ``n_lines`` (the original line count) and ``n_dropped``. A null or empty text counts as one
    empty line. It is returned as an empty string, as is a text whose lines are all dropped.
    """
    key, flips, lines, kept = (
        unique_column_name(docs, name) for name in ("doc_key", "flips", "lines", "kept")
    )
    counts = {
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": (F.size(lines) - F.size(kept)).cast("long"),
    }
    return (
        docs.withColumn(key, document_key())
        .join(bitmaps.select("doc_key", "flips").toDF(key, flips), key, "left")
        .withColumn(lines, split_lines(sanitized_text()))
        .withColumn(kept, F.coalesce(_kept_lines(F.col(lines), F.col(flips)), lines))
        .withColumns(
            {"text": F.array_join(kept, "\n"), **(counts if with_counts else {})}
        )
        .drop(key, flips, lines, kept)
    )
