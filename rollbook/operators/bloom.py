"""A distributed Bloom filter stored as a DataFrame.

Spark's built-in filter is one array that must fit in a single JVM. Here each key sets all its bits in one
64-bit word and every word is a row, so building is an aggregation and probing is a join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators import limits
from rollbook.operators.joins import lookup_join
from rollbook.operators.sizing import small_task_settings
from rollbook.sources.scratch import materialize

# Four keys per word and six bits per key give a false positive rate of about 0.4%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6

# `DuplicateKeyFilter` packs several words into each row to reduce row overhead in the broadcast.
_WORDS_PER_BLOCK = 16
_BLOCK_BYTES = limits.ROW_OVERHEAD_BYTES + 8 * (_WORDS_PER_BLOCK + 2)

# Sizes the filter for about one duplicate key per eight rows.
_INPUT_BYTES_PER_BLOCK = 4096


def required_words(key_count: int) -> int:
    """Return the number of words a filter needs to hold up to ``key_count`` distinct keys."""
    return key_count // _KEYS_PER_WORD + 1


def _with_bit_positions(df: DataFrame, key: str, num_words: int) -> DataFrame:
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(_mixed, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    return (
        df.withColumn("_hash", F.xxhash64(key))
        .selectExpr(
            "*", f"pmod(_hash, {num_words}L) AS word_no", "xxhash64(_hash) AS _mixed"
        )
        .selectExpr("* EXCEPT (_hash, _mixed)", f"{' | '.join(bit_exprs)} AS _mask")
    )


def build_filter(df: DataFrame, key: str, num_words: int) -> DataFrame:
    """Build a Bloom filter on ``key``, with one (``word_no``, ``bits``) row per non-zero word."""
    return (
        _with_bit_positions(df, key, num_words)
        .groupBy("word_no")
        .agg(F.expr("bit_or(_mask) AS bits"))
    )


def probe_filter(
    df: DataFrame, key: str, bloom_df: DataFrame, num_words: int, output_col: str
) -> DataFrame:
    """Add ``output_col``, which is true for every key in the filter and for occasional false positives."""
    probed = lookup_join(_with_bit_positions(df, key, num_words), bloom_df, ["word_no"])
    return probed.selectExpr(
        *df.columns, f"coalesce(bits & _mask = _mask, false) AS {output_col}"
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in the materialized ``keys_df``, plus false positives, without shuffling ``df``.

    A filter too large to broadcast gives no benefit, so in that case ``df`` is returned unchanged.
    """
    num_words = required_words(keys_df.count())
    if num_words * (limits.ROW_OVERHEAD_BYTES + 16) > limits.BROADCAST_BYTES:
        return df
    return (
        probe_filter(
            df, key, build_filter(keys_df, key, num_words), num_words, "_passes"
        )
        .filter("_passes")
        .drop("_passes")
    )


class DuplicateKeyFilter:
    """A Bloom filter of the ``keys`` values that occur more than once in the materialized ``df``.

    Building it shuffles one 64-bit hash per row. Its size is capped at the broadcast limit: exceeding its
    capacity raises the false positive rate, but a duplicate row is never reported as unique.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        num_blocks = min(
            limits.input_bytes(df) // _INPUT_BYTES_PER_BLOCK,
            limits.BROADCAST_BYTES // _BLOCK_BYTES,
        )
        self._words = max(num_blocks, 1) * _WORDS_PER_BLOCK
        self._key = F.xxhash64(*keys).alias("_key")
        duplicate_keys = (
            df.select(self._key).groupBy("_key").count().filter("count > 1")
        )
        words = F.array(
            *(
                F.expr(f"bit_or(if(_word = {i}, _mask, 0L))")
                for i in range(_WORDS_PER_BLOCK)
            )
        )
        with small_task_settings(df):
            self._blocks = materialize(
                self._located(duplicate_keys)
                .groupBy("_block")
                .agg(words.alias("_words"))
            )

    def _located(self, df: DataFrame) -> DataFrame:
        return _with_bit_positions(df, "_key", self._words).selectExpr(
            "*",
            f"word_no div {_WORDS_PER_BLOCK} AS _block",
            f"int(word_no % {_WORDS_PER_BLOCK}) AS _word",
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split any subset of the source table into known-unique rows and possible duplicates, without a shuffle."""
        probed = self._located(df.select("*", self._key)).join(
            F.broadcast(self._blocks), "_block", "left"
        )
        maybe_duplicate = F.expr("coalesce(_words[_word], 0L) & _mask = _mask")
        return probed.filter(~maybe_duplicate).select(*df.columns), probed.filter(
            maybe_duplicate
        ).select(*df.columns)
