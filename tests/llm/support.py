"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "doc_key",
    "doc_key_",
    "Flips",
    "lines",
    "kept",
    "slot",
    "size",
    "start",
    "label",
    "origin",
    "a.b",
)


def generate_words(rng: Random, num_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate words made of random syllables."""
    syllables = ["ka", "lo", "mi", "nu", "ren", "sta", "tö", "vi", "zu", "pe"]
    return [
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    ]


def generate_sentence(seed: int, num_words: int) -> str:
    return " ".join(generate_words(Random(seed), num_words))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with extra columns that test for name collisions."""
    docs_df = table(spark, rows, "doc_id bigint, text string").repartition(3)
    return docs_df.select(
        "*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS)
    )


def assert_columns_preserved(result_df: DataFrame, docs_df: DataFrame) -> None:
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert {
        value for row in result_df.collect() for value in row[2 : len(docs_df.columns)]
    } == {"extra"}


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def unpack_token_ids(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (
        904,
        "Ünïcödé İ ß 😀\N{NO-BREAK SPACE}e\N{COMBINING ACUTE ACCENT} ^ it's 12 <|endoftext|> a\x00b\x1cc",
    ),
    (905, "a row that is repeated"),
    (905, "a row that is repeated"),
    (906, "one id"),
    (906, "with two texts"),
    (None, "a text without an id"),
    (-907, generate_sentence(907, 30_000)),
]
