"""Turning texts into token ids with a model of the ``tokenizers`` library."""

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rollbook.llm.arrays import lengths_to_offsets, split_words, text_slices, to_strings

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_SLICE_BYTES = 8 * 2**20

# A full memory of words takes about 100 MB. It is then cut to its first half, which holds the common ones.
_REMEMBERED_WORDS = 2_500_000

# New words are encoded many to a call, with this rare word between them.
_SEPARATOR = "^"
_WORDS_PER_CALL = 256

_PROBE_TEXT = " Two  words,\tit's\n1 2\r\n\x0bthe\x0cend . ́e New York\n\n"


class Tokens(NamedTuple):
    """The ids of some texts. Those of text ``i`` are ``ids[offsets[i] : offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray

    def ended_with(self, end_id: int) -> "Tokens":
        return Tokens(
            np.insert(self.ids, self.offsets[1:], end_id),
            self.offsets + np.arange(len(self.offsets)),
        )

    def to_binary(self) -> pa.Array:
        """One value per text: its ids as little-endian unsigned 32-bit integers."""
        buffers = [
            pa.py_buffer((4 * self.offsets).astype(np.int32)),
            pa.py_buffer(self.ids.astype("<u4", copy=False)),
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(self.offsets) - 1, [None, *buffers]
        )


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Many tokenizers drop white space and treat each word on its own. With such a tokenizer every distinct word
    is encoded once per worker and looked up from then on, which is several times faster.
    """

    def __init__(self, path: str | None = None):
        """Load a tokenizer file, by default `DEFAULT_TOKENIZER` in the folder that ``TOKENIZER_DIR`` names."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._definition = file.read_text("utf-8")
        self.version = (
            f"{file.stem}@{hashlib.sha256(self._definition.encode()).hexdigest()[:12]}"
        )
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    @cached_property
    def _treats_words_alone(self) -> bool:
        added = self._tokenizer.get_added_tokens_decoder().values()
        if any(token.content.split() != [token.content] for token in added):
            return False
        whole, apart, separator = (
            self._encode_each(texts).ids
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split(), [_SEPARATOR])
        )
        return np.array_equal(whole, apart) and len(separator) == 1

    def encode(self, texts: pa.Array) -> Tokens:
        if not self._treats_words_alone:
            return self._encode_each(to_strings(texts))
        words = split_words(texts)
        rows = self._remember(words.vocabulary.cast(pa.large_string()))
        ids = self._word_ids.take(rows).take(words.codes)
        return Tokens(ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets])

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
        """The rows of a task in slices of bounded size, each with the ids of its ``text`` column."""
        for batch in batches:
            for part in text_slices(batch["text"], _SLICE_BYTES):
                yield batch[part], self.encode(batch["text"][part])
                # Arrow would hold on to its freed buffers for as long as the worker lives.
                pa.default_memory_pool().release_unused()

    def _encode_each(self, texts: Iterable[str]) -> Tokens:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts
        )
        ids = [
            np.array(encoding.ids, np.uint32)
            for encoding in chain.from_iterable(encodings)
        ]
        return Tokens(
            np.concatenate([np.empty(0, np.uint32), *ids]),
            lengths_to_offsets([len(each) for each in ids]),
        )

    def _encode_words(self, words: tuple[str, ...]) -> pa.Array:
        ids = self._encode_each([f" {_SEPARATOR} ".join(("", *words, ""))]).ids
        gaps = np.flatnonzero(ids == ids[0])
        if len(gaps) == len(words) + 1:
            tokens = Tokens(np.delete(ids, gaps), gaps - np.arange(len(gaps)))
        else:
            # One of the words has the separator's id in it.
            tokens = self._encode_each(words)
        return pa.LargeListArray.from_arrays(tokens.offsets, tokens.ids)

    def _remember(self, vocabulary: pa.Array) -> np.ndarray:
        """Where the ids of each of these distinct words lie in the memory, after adding those that are new."""
        if len(self._words) > _REMEMBERED_WORDS:
            self._words, self._word_ids = (
                known[: _REMEMBERED_WORDS // 2]
                for known in (self._words, self._word_ids)
            )
        places = pc.index_in(self._words, vocabulary)
        rows = np.full(len(vocabulary), -1)
        rows[places.drop_null().to_numpy()] = np.flatnonzero(places.is_valid())
        new = np.flatnonzero(rows < 0)
        rows[new] = len(self._words) + np.arange(len(new))
        learnt = map(
            self._encode_words,
            batched(to_strings(vocabulary.take(new)), _WORDS_PER_CALL),
        )
        self._word_ids = pa.concat_arrays([self._word_ids, *learnt])
        self._words = pa.concat_arrays([self._words, vocabulary.take(new)])
        return rows
