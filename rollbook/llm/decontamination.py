"""Detect benchmark contamination in documents, including partial, reformatted and lightly edited matches.

Texts are normalized before comparison: lowercased, with each run of non-alphanumeric characters collapsed to a space.
Benchmark items are indexed by character q-grams to catch typos, and by word q-grams to catch rewording.
The indexes are broadcast in blocks of bounded size. Documents are searched within their partitions using
`qgram_filter`; no text is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import text_slices, to_strings
from rollbook.llm.documents import KEY_TYPE, document_key, sanitized_text
from rollbook.llm.folding import SPACE, NormalizedTexts, TextNormalizer
from rollbook.llm.qgram_filter import PassageIndex
from rollbook.llm.sharing import broadcast_with_code
from rollbook.operators.numbering import with_offsets
from rollbook.sources.scratch import materialize

# Benchmark characters indexed per block, give or take one item. A block's index takes up to about 100 MB.
BLOCK_CHARACTERS = 2**20

_LEAKS_SCHEMA = f"doc_key {KEY_TYPE}, item_id long, start long, end long, edits long, coverage double"
_MATCH_FIELDS = ("document", "item", "edits", "start", "item_start", "end", "item_end")


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching documents against benchmark items.

    A passage is a sliding window over an item, sized by ``passage_lengths`` in normalized characters or by
    ``passage_words`` in words; a shorter item is a single passage. The defaults allow three edits in 50 characters
    and five in 80, or one word substitution, insertion or deletion (of any length) in ten words and two in 13.
    An item under ``shortest_edited`` characters must match exactly, in full and on word boundaries. If it also has
    fewer than ``fewest_words`` words, like "yes" or "none of these", it is too generic to indicate contamination.

    ``q`` and ``word_q`` affect only search performance, never the results.
    """

    passage_lengths: tuple[int, ...] = (50, 80)
    error_rate: float = 1 / 16
    q: int = 11
    passage_words: tuple[int, ...] = (10, 13)
    word_error_rate: float = 1 / 6
    word_q: int = 3
    shortest_edited: int = 40
    fewest_words: int = 4


class _SymbolSequences(NamedTuple):
    """Normalized texts encoded as characters or words. Text ``i`` is ``codes[bounds[i] : bounds[i + 1]]``."""

    codes: np.ndarray
    bounds: np.ndarray
    # Word sequences only: each word's start offset in the normalized characters, plus a final end offset.
    word_starts: np.ndarray | None = None

    def of(self, text: int) -> np.ndarray:
        """Return the symbols of one text, without its trailing space."""
        codes = self.codes[self.bounds[text] : self.bounds[text + 1]]
        return codes[:-1] if self.word_starts is None else codes

    def span(
        self, text: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert symbol ranges to normalized character ranges, clipped to the bounds of each ``text``."""
        max_position = self.bounds[text + 1] - (2 if self.word_starts is None else 1)
        first, last = (
            np.clip(position, self.bounds[text], max_position)
            for position in (start, end - 1)
        )
        if self.word_starts is None:
            return first, last + 1
        return self.word_starts[first], self.word_starts[last + 1] - 1


def _words(normalized: NormalizedTexts) -> tuple[pa.Array, np.ndarray]:
    """Return the bytes of each word and the ``word_starts`` offsets for `_SymbolSequences`."""
    starts = np.append(0, np.flatnonzero(normalized.characters == SPACE) + 1)
    buffers = [
        None,
        pa.py_buffer(starts * normalized.characters.itemsize),
        pa.py_buffer(normalized.characters),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers), starts


class _PassageMatcher:
    """Matches passages of the items at ``item_indices``, at either character or word level."""

    def __init__(
        self,
        items: _SymbolSequences,
        item_indices: np.ndarray,
        error_rate: float,
        q: int,
        windows: tuple[int, ...],
    ):
        self._items, self._chosen = items, item_indices
        self._index = PassageIndex(
            [items.of(item) for item in item_indices], error_rate, q, windows
        )

    def quotations(self, texts: _SymbolSequences) -> Iterator[np.ndarray]:
        """Yield the `_MATCH_FIELDS` of each run of consecutive matched passages. Spans use normalized characters."""
        index, bounds = self._index, texts.bounds
        # Pad each document by more than the largest edit budget so that no match can span two documents.
        padding = index.largest_budget + 1
        padded_bounds = bounds + padding * np.arange(len(bounds))
        for passage, end, edits in index.search(
            np.insert(texts.codes, np.repeat(bounds[1:], padding), 0)
        ):
            if not len(passage):
                continue
            item = self._chosen[index.items[passage]]
            lengths = index.lengths[passage]
            passage_start = self._items.bounds[item] + index.places[passage]
            document = (
                np.searchsorted(padded_bounds, end - 1 - lengths // 2, "right") - 1
            )
            end = end - padding * document
            is_consecutive = (
                (np.diff(passage_start) == 1)
                & (np.diff(item) == 0)
                & (np.diff(document) == 0)
            )
            is_consecutive &= (np.diff(lengths) == 0) & (
                np.abs(np.diff(end)) < 2 * padding
            )
            # Drop passages with more edits than a neighbour: they only extend further past the match boundary.
            edit_deltas = np.diff(edits) * is_consecutive
            keep_mask = np.append(True, edit_deltas <= 0) & np.append(
                edit_deltas >= 0, True
            )
            start, end = texts.span(document, end - lengths, end)
            item_start, item_end = self._items.span(
                item, passage_start, passage_start + lengths
            )
            matches = np.stack(
                [document, item, edits, start, item_start, end, item_end]
            )[:, keep_mask]
            run_starts = np.flatnonzero(
                ~np.append(False, is_consecutive & keep_mask[:-1])[keep_mask]
            )
            ends = np.maximum.reduceat(matches[-2:], run_starts, axis=1)
            yield np.vstack(
                [np.minimum.reduceat(matches[:-2], run_starts, axis=1), ends]
            )


class _BenchmarkMatcher:
    """Matches batches of documents against the passages of a block of benchmark items."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self._folding = TextNormalizer()
        normalized = self._folding.fold(items["text"].to_pylist())
        self._item_ids = items["item_id"].combine_chunks()
        self._item_lengths = np.diff(normalized.bounds) - 1
        self._vocabulary = _words(normalized)[0].unique()
        symbols = self._symbols(normalized)
        is_long = self._item_lengths >= config.shortest_edited
        n_words = np.diff(symbols["words"].bounds)
        is_short = ~is_long & (n_words >= config.fewest_words)
        has_qgrams = n_words >= config.word_q
        rules = [
            (
                "characters",
                is_long,
                config.error_rate,
                config.q,
                config.passage_lengths,
            ),
            (
                "words",
                is_long & has_qgrams,
                config.word_error_rate,
                config.word_q,
                config.passage_words,
            ),
            ("words", is_short, 0, min(config.word_q, config.fewest_words), ()),
        ]
        self._searches = [
            (
                unit,
                _PassageMatcher(
                    symbols[unit], np.flatnonzero(item_mask), *matcher_args
                ),
            )
            for unit, item_mask, *matcher_args in rules
            if item_mask.any()
        ]

    def leaks_in(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if self._searches else ():
            for chunk in text_slices(batch["text"]):
                yield self._leaks(batch[chunk])

    def are_clean(self, texts: pa.Array) -> np.ndarray:
        clean_mask = np.ones(len(texts), bool)
        for chunk in text_slices(texts) if self._searches else ():
            clean_mask[
                chunk.start + self._quotations(to_strings(texts[chunk]))["document"]
            ] = False
        return clean_mask

    def _symbols(self, normalized: NormalizedTexts) -> dict[str, _SymbolSequences]:
        """Encode texts as characters and words. Word ids start at 1; out-of-vocabulary words share one extra id."""
        words, starts = _words(normalized)
        word_indices = (
            pc.index_in(words, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        return {
            "characters": _SymbolSequences(normalized.characters, normalized.bounds),
            "words": _SymbolSequences(
                word_indices.astype(np.uint32) + 1,
                np.searchsorted(starts, normalized.bounds),
                starts,
            ),
        }

    def _quotations(self, texts: list[str]) -> pd.DataFrame:
        """Return every match, with its document index and character offsets in the original document text."""
        normalized = self._folding.fold(texts)
        symbols = self._symbols(normalized)
        match_batches = (
            batch
            for unit, matcher in self._searches
            for batch in matcher.quotations(symbols[unit])
        )
        matches = dict(
            zip(
                _MATCH_FIELDS,
                np.hstack(
                    [np.empty((len(_MATCH_FIELDS), 0), np.int64), *match_batches]
                ),
            )
        )
        doc_offsets = normalized.origins[matches["document"]]
        matches["start"] = normalized.places[matches["start"]] - doc_offsets
        matches["end"] = normalized.places[matches["end"] - 1] + 1 - doc_offsets
        return pd.DataFrame(matches)

    def _leaks(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        group_keys = ["document", "item"]
        matches = self._quotations(to_strings(docs["text"])).sort_values(
            [*group_keys, "item_start"]
        )
        matches["reached"] = matches.groupby(group_keys)["item_end"].cummax()
        uncovered_start = np.maximum(
            matches.groupby(group_keys)["reached"].shift(fill_value=0),
            matches["item_start"],
        )
        leaks = (
            matches.assign(covered=matches["reached"] - uncovered_start)
            .groupby(group_keys, as_index=False)
            .agg({"start": "min", "end": "max", "edits": "min", "covered": "sum"})
        )
        return pa.record_batch(
            {
                "doc_key": docs["doc_key"].take(leaks["document"].to_numpy()),
                "item_id": self._item_ids.take(leaks["item"].to_numpy()),
                **{name: leaks[name].to_numpy() for name in ("start", "end", "edits")},
                "coverage": leaks["covered"].to_numpy()
                / self._item_lengths[leaks["item"]],
            }
        )


def _broadcast_matchers(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator[Broadcast]:
    """Yield a broadcast `_BenchmarkMatcher` for each block of the benchmark. Always yields at least one."""
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitized_text().alias("text")
    ).distinct()
    items_with_offsets = with_offsets(
        items, ["item_id", "text"], {"before": "length(text) + 1"}
    )
    blocks = items_with_offsets.selectExpr(
        "item_id", "text", f"before div {BLOCK_CHARACTERS} AS block"
    )
    for block in range(blocks.selectExpr("coalesce(max(block), 0)").first()[0] + 1):
        yield broadcast_with_code(
            benchmark.sparkSession,
            _BenchmarkMatcher(blocks.where(F.col("block") == block).toArrow(), config),
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) with a matching passage.

    Each row has ``doc_id``, ``doc_key`` (see `document_key`) and ``item_id``. ``coverage`` is the fraction of the
    item's normalized characters covered by matched passages. ``edits`` is the minimum edit distance among those
    passages, each in its own unit (characters or words). The character range from ``start`` to ``end`` (exclusive)
    spans all matches; either offset may be off by up to a passage's edit budget.

    Documents are scanned once per `BLOCK_CHARACTERS` of benchmark text. Null and empty texts on either side match
    nothing, null ids are reported as null, and duplicate rows on either side are reported once.
    """
    texts = docs.select(document_key().alias("doc_key"), sanitized_text().alias("text"))

    def search_block(matcher: Broadcast) -> DataFrame:
        leaks = materialize(
            texts.mapInArrow(
                lambda batches: matcher.value.leaks_in(batches), _LEAKS_SCHEMA
            )
        )
        matcher.destroy()
        return leaks

    all_leaks = reduce(
        DataFrame.union, map(search_block, _broadcast_matchers(benchmark, config))
    )
    return all_leaks.distinct().select("doc_key.doc_id", "*")


def _is_clean(matcher: Broadcast) -> Column:
    @F.arrow_udf("boolean")
    def is_clean(texts: pa.Array) -> pa.Array:
        return pa.array(matcher.value.are_clean(texts))

    return is_clean(sanitized_text())


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that `find_leaks` would report, using a filter rather than a join."""
    for block, matcher in enumerate(_broadcast_matchers(benchmark, config)):
        # Materialize the previous block's output so that a task never needs two indexes at once.
        docs = (materialize(docs) if block else docs).where(_is_clean(matcher))
    return docs
