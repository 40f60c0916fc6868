"""Bloom filter screening of new rows against existing Bronze rows, so only likely duplicates need an exact check."""

from pyspark.sql import DataFrame

from rollbook.operators import bloom
from rollbook.plans.cleaning import with_row_hash
from rollbook.sources.warehouse import Change, Snapshot

SEEN_FILTER = "bronze_seen_filter"


def write_seen_filter(txn: Change, bronze: DataFrame) -> None:
    """Overwrite the persisted Bloom filter with one built from ``bronze``, using about three bytes per row."""
    num_words = bloom.required_words(bronze.count())
    txn.replace(
        SEEN_FILTER, bloom.build_filter(with_row_hash(bronze), "row_hash", num_words)
    )
    txn.notes(SEEN_FILTER)["words"] = num_words


def flag_maybe_seen(snapshot: Snapshot, df: DataFrame) -> DataFrame:
    """Probe the Bloom filter and add ``maybe_seen``, with no false negatives and a false positive rate of about 0.4%."""
    bloom_filter = snapshot.read(SEEN_FILTER)
    num_words = snapshot.notes(SEEN_FILTER)["words"]
    return bloom.probe_filter(
        with_row_hash(df), "row_hash", bloom_filter, num_words, "maybe_seen"
    )
