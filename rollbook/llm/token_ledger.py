"""Incrementally maintain token totals by source, language and tokenizer version using signed deltas.

The ledger is append-only: an insert appends a document's token count, a delete appends the negated count, and an
update appends the difference. Each batch's deltas are added to the stored totals, so existing text is never
re-tokenized. Entries, totals and the batch id are committed atomically.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.documents import sanitized_text
from rollbook.llm.sharing import broadcast_with_code
from rollbook.llm.tokens import Encoder
from rollbook.operators import bloom
from rollbook.sources.scratch import materialize, scratch_scope
from rollbook.sources.warehouse import Warehouse

ENTRIES = "token_entries"
TOTALS = "token_totals"

_GROUP_KEYS = ("source", "lang", "tokenizer_version")
_GROUP_SCHEMA = "source string, lang string, tokenizer_version string"
_TOTALS_SCHEMA = f"{_GROUP_SCHEMA}, n_documents long, n_tokens long"
COUNTS_SCHEMA = f"doc_id long, {_GROUP_SCHEMA}, n_tokens long"


def count_tokens(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Count tokens per row, as `COUNTS_SCHEMA`. ``docs`` also needs ``source`` and ``lang``. Null text counts as 0."""
    encoder_bc = broadcast_with_code(docs.sparkSession, encoder)
    version = encoder.version

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tokens in encoder_bc.value.encode_batches(batches):
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(tokens.offsets))
            )

    return docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.lit(version).alias("tokenizer_version"),
        sanitized_text().alias("text"),
    ).mapInArrow(count_partition, COUNTS_SCHEMA)


def _sum_net_counts(entries: DataFrame, *keys: str) -> DataFrame:
    sums = entries.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
    )
    return sums.filter("n_documents != 0 OR n_tokens != 0")


def compute_delta_entries(
    ledger: DataFrame, counts: DataFrame, deleted: DataFrame
) -> DataFrame:
    """Return the delta entries that remove the ``deleted`` ids from ``ledger`` and then upsert ``counts``.

    A Bloom filter of the changed ids prunes the ledger before the join, so a small batch shuffles little of it.
    """
    upsert_keys = counts.selectExpr(
        "bigint(doc_id) AS doc_id",
        "tokenizer_version AS version",
        "false AS is_deleted",
    )
    changed_keys = materialize(
        upsert_keys.union(deleted.selectExpr("doc_id", "NULL", "true")).distinct()
    )
    is_outdated = F.expr(
        "doc_id = touched_id AND (is_deleted OR tokenizer_version <=> version)"
    )
    candidates = bloom.prefilter_by_keys(ledger, changed_keys, "doc_id")
    outdated = candidates.join(
        changed_keys.withColumnRenamed("doc_id", "touched_id"), is_outdated, "left_semi"
    )
    additions = counts.selectExpr(
        "doc_id", *_GROUP_KEYS, "1L AS n_documents", "coalesce(n_tokens, 0) AS n_tokens"
    )
    retractions = outdated.selectExpr(
        "doc_id", *_GROUP_KEYS, "-n_documents", "-n_tokens"
    )
    return _sum_net_counts(additions.union(retractions), "doc_id", *_GROUP_KEYS)


@scratch_scope()
def commit_batch(
    warehouse: Warehouse,
    batch_id: str,
    counts: DataFrame | None = None,
    deleted: DataFrame | None = None,
) -> bool:
    """Apply one batch atomically. Return False without reading the input if ``batch_id`` is already committed.

    The ids in ``deleted`` are removed first, across all tokenizer versions; unknown and null ids are ignored. Then
    ``counts`` (`COUNTS_SCHEMA`) is upserted by id and tokenizer version, which also updates source and language.
    Rows with the same id in one batch are all counted, and are later updated or deleted together. A row with a
    null id is always an insert, a null count is treated as 0, and a null source or language forms its own group.
    A group is removed from `TOTALS` once it has no documents.
    """
    txn = warehouse.begin()
    committed_batch_ids = txn.notes(TOTALS).setdefault("batches", [])
    if batch_id in committed_batch_ids:
        return False
    txn.create(ENTRIES, f"doc_id long, {_TOTALS_SCHEMA}, batch_id string")
    txn.create(TOTALS, _TOTALS_SCHEMA)
    ledger = txn.read(ENTRIES)
    counts = (
        ledger.limit(0)
        if counts is None
        else materialize(counts.select("doc_id", *_GROUP_KEYS, "n_tokens"))
    )
    entries = materialize(
        compute_delta_entries(
            ledger, counts, ledger.limit(0) if deleted is None else deleted
        )
    )
    txn.append(ENTRIES, entries.withColumn("batch_id", F.lit(batch_id)))
    txn.replace(
        TOTALS,
        _sum_net_counts(
            txn.read(TOTALS).unionByName(entries.drop("doc_id")), *_GROUP_KEYS
        ),
    )
    committed_batch_ids.append(batch_id)
    txn.commit()
    return True
