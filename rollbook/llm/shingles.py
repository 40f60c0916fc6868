"""Represent documents as sets of hashed word shingles, with a global rarest-first ordering for prefix filtering."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import HASH_MULTIPLIER, split_words, text_slices
from rollbook.llm.documents import KEY_TYPE
from rollbook.llm.sharing import broadcast_with_code

# Shingles are counted in a fixed-size table indexed by their leading hash bits: at most 32 MB for any corpus.
_COUNTER_BITS = 22
_COUNTER_PARTS = 256
_COUNTERS_PER_PART = (1 << _COUNTER_BITS) // _COUNTER_PARTS

# A shingle is common if its counter exceeds both this value and twice the mean. A rare shingle's document
# frequency is therefore at most this value or one two-millionth of all occurrences, whichever is larger.
COMMON_COUNT = 1000

_PROFILES_SCHEMA = (
    f"doc_key {KEY_TYPE}, fingerprint binary, size int, prefix array<long>, n_rare int"
)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text shorter than ``width`` words produces one shingle, and a text with no words produces none.
    """
    for chunk in text_slices(texts):
        words = split_words(pc.ascii_lower(texts[chunk]))
        # Zero-pad each text so that shingles never cross text boundaries and short texts fill a whole shingle.
        hashes = np.insert(
            words.vocabulary_hashes()[words.codes],
            np.repeat(words.offsets[1:], width),
            0,
        )
        shingles = np.zeros(len(hashes) - width + 1, np.uint64)
        for position in range(width):
            shingles += hashes[position : position + len(shingles)]
            shingles *= HASH_MULTIPLIER
            shingles ^= shingles >> np.uint64(32)
        for text_index, (start, stop) in enumerate(pairwise(words.offsets.tolist())):
            offset = start + text_index * width
            n_shingles = max(stop - start - width + 1, min(stop - start, 1))
            ordered = np.sort(shingles[offset : offset + n_shingles].view(np.int64))
            yield np.concatenate(
                [ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]]
            )


def shingles_column(text: Column, width: int) -> Column:
    """Apply `shingle_sets` to ``text`` and return an array column."""

    @F.arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(list(shingle_sets(texts, width)), pa.list_(pa.int64()))

    return compute_shingles(text)


def _counter_indices(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - _COUNTER_BITS)) + (1 << (_COUNTER_BITS - 1))


def _compress_counters(counts: np.ndarray) -> bytes:
    """Downcast the counters to the smallest dtype that fits, then compress them."""
    return zstandard.compress(
        counts.astype(np.min_scalar_type(counts.max())).tobytes(), 1
    )


def _decompress_counters(compressed: bytes) -> np.ndarray:
    content = zstandard.decompress(compressed)
    return np.frombuffer(content, f"u{len(content) // _COUNTERS_PER_PART}")


def count_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Build the counter table for ``texts``. A shingle's counter is an upper bound on its document frequency."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _COUNTER_BITS, np.uint32)
        for batch in batches:
            for shingles in shingle_sets(batch["text"], width):
                counts[_counter_indices(shingles)] += 1
        if counts.any():
            parts = [
                _compress_counters(part) for part in np.split(counts, _COUNTER_PARTS)
            ]
            yield pa.record_batch({"part": np.arange(_COUNTER_PARTS), "counts": parts})

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_COUNTERS_PER_PART, np.uint64)
        for batch in batches:
            for counts in batch["counts"]:
                total += _decompress_counters(counts.as_py())
        yield pa.record_batch(
            {"part": [key[0].as_py()], "counts": [_compress_counters(total)]}
        )

    schema = "part long, counts binary"
    totals = (
        texts.select("text")
        .mapInArrow(count_partition, schema)
        .groupBy("part")
        .applyInArrow(merge_counts, schema)
    )
    parts = [_decompress_counters(counts) for _, counts in sorted(totals.collect())]
    return np.concatenate(parts) if parts else np.zeros(1 << _COUNTER_BITS, np.uint8)


def profile_sets(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Summarize the shingle set of each (``doc_key``, ``text``) row for the similarity join.

    Returns a 128-bit ``fingerprint``, the ``size``, and a rarest-first ``prefix`` long enough to contain the first
    two shingles shared with any similar set. The first ``n_rare`` shingles of the prefix are rare.
    """
    counters = count_shingles(texts, width)
    max_rare_count = max(COMMON_COUNT, 2 * counters.mean())
    counters_bc = broadcast_with_code(texts.sparkSession, counters)

    def build_profile(shingles: np.ndarray) -> tuple:
        counts = counters_bc.value[_counter_indices(shingles)]
        prefix_indices = np.argsort(counts, kind="stable")[
            : len(shingles) - ceil(threshold * len(shingles)) + 2
        ]
        n_rare = np.count_nonzero(counts[prefix_indices] <= max_rare_count)
        return (
            xxhash.xxh3_128_digest(shingles.tobytes()),
            len(shingles),
            shingles[prefix_indices],
            n_rare,
        )

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints, sizes, prefixes, n_rare = zip(
                *map(build_profile, shingle_sets(batch["text"], width))
            )
            yield pa.record_batch(
                {
                    "doc_key": batch["doc_key"],
                    "fingerprint": pa.array(fingerprints),
                    "size": pa.array(sizes, pa.int32()),
                    "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                    "n_rare": pa.array(n_rare, pa.int32()),
                }
            )

    return texts.mapInArrow(profile_partition, _PROFILES_SCHEMA)
