"""Vectorized steps on the Arrow batches that tasks receive."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd 64-bit constant (2**64 divided by the golden ratio) for multiplicative and rolling hashes.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_slices(texts: pa.Array, max_bytes: int = 2 * 2**20) -> Iterator[slice]:
    """Runs of whole texts of at most ``max_bytes``, which bound a task's memory. A longer text is a run of its own."""
    ends = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, int(np.searchsorted(ends, ends[start] + max_bytes, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of these lengths, the run that each element belongs to and its place in that run."""
    runs = np.repeat(np.arange(len(counts)), counts)
    return runs, np.arange(len(runs)) - lengths_to_offsets(counts)[runs]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def to_strings(texts: pa.Array) -> list:
    """Like ``to_pylist``, but many times faster."""
    return texts.to_numpy(zero_copy_only=False).tolist()


class TokenizedTexts(NamedTuple):
    """The words of some texts. Those of text ``i`` are ``vocabulary[codes[offsets[i] : offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        spellings = to_strings(self.vocabulary.cast(pa.large_binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )

    def text_numbers(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts, none of them null, at runs of ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    encoded = pieces.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(pieces.value_lengths().to_numpy())
    # White space at either end of a text leaves an empty piece.
    empty = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty),
        offsets - np.searchsorted(empty, offsets),
    )
