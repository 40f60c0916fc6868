"""Approximate passage matching within an edit distance limit, using the q-gram lemma (Jokinen and Ukkonen, 1991).

An edit destroys at most q of a passage's q-grams and shifts the rest by at most one diagonal. An occurrence of a
length-m passage with k edits therefore shares at least m + 1 - q(k + 1) q-grams with it, all within k + 1 adjacent
diagonals. Counting shared q-grams in overlapping diagonal bands (Rasmussen, Stoye and Myers, 2006) thus has no
false negatives and leaves only a few candidate bands to verify by alignment.

The passages are all substrings of the given lengths in the indexed items. Each item's q-grams are indexed once, and
the lemma is applied to a sliding window along each band.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from rollbook.llm.arrays import lengths_to_offsets, expand_run_lengths

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Batch size limits that bound memory usage.
_CHARACTERS_AT_ONCE = 2**17
_HITS_AT_ONCE = 2**20
_BANDS_AT_ONCE = 2**12


class Occurrences(NamedTuple):
    """Parallel arrays of each match's passage index, end position in the text and edit distance."""

    passage: np.ndarray
    end: np.ndarray
    edits: np.ndarray


class _QGramHits(NamedTuple):
    """Shared q-grams, sorted by band index and position within the item."""

    band: np.ndarray
    # The lowest diagonal of the band.
    lowest: np.ndarray
    item: np.ndarray
    place: np.ndarray
    diagonal: np.ndarray


def _extract_windows(
    symbols: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a row of ``length`` symbols for each offset in ``starts``, zero-padded where out of bounds."""
    indices = starts[:, None] + np.arange(length)
    return symbols.take(indices, mode="clip") * (
        (indices >= 0) & (indices < len(symbols))
    )


def _hash_qgrams(characters: np.ndarray, q: int) -> np.ndarray:
    """Hash every q-gram along the last axis. Collisions only add false positives, which verification discards."""
    n_qgrams = max(characters.shape[-1] - q + 1, 0)
    hashes = np.zeros((*characters.shape[:-1], n_qgrams), np.uint32)
    for offset in range(q):
        hashes += characters[..., offset : offset + n_qgrams]
        hashes *= _HASH_MULTIPLIER
    return hashes


def banded_distances(
    passages: np.ndarray, lengths: np.ndarray, regions: np.ndarray
) -> np.ndarray:
    """Compute a banded semi-global alignment of each passage to its region, whose extra width defines the band.

    Returns, for each passage and diagonal, the minimum edit distance of an alignment ending on that diagonal.
    """
    band_width = regions.shape[1] - passages.shape[1] + 1
    gap_costs = np.arange(band_width, dtype=np.int32)[:, None]
    regions = np.ascontiguousarray(regions.T)
    costs = np.zeros((band_width, len(passages)), np.int32)
    for pos, character in enumerate(passages.T):
        next_costs = costs + (regions[pos : pos + band_width] != character)
        np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
        # Each skipped text character moves the alignment up one diagonal.
        next_costs = np.minimum.accumulate(next_costs - gap_costs) + gap_costs
        costs = np.where(pos < lengths, next_costs, costs)
    return costs.T


class PassageIndex:
    """A q-gram index over items, each an array of non-zero symbols such as code points or word ids.

    Every substring of an item whose length is in ``windows`` is a passage. A match may edit up to ``error_rate`` of
    its symbols. The whole item is used as a passage if it is shorter than a window, or if no windows are given.
    Passage ``p`` is the ``lengths[p]`` symbols starting at ``places[p]`` in the item with index ``items[p]``.
    """

    def __init__(
        self,
        items: Sequence[np.ndarray],
        error_rate: float,
        q: int,
        windows: Sequence[int] = (),
    ):
        self.q = q
        sizes = np.array([len(item) for item in items])
        self._symbols = np.concatenate(items)
        self._offsets = lengths_to_offsets(sizes)

        # These arrays have one row per window and one column per item.
        self._windows = np.minimum.outer(np.array(windows or [sizes.max()]), sizes)
        self._least_hits = (
            self._windows + 1 - q * ((self._windows * error_rate).astype(np.int64) + 1)
        )
        if self._least_hits.min() < 1:
            raise ValueError(
                "an occurrence need not share any q-gram; lower q or the error rate"
            )
        self._last_places = sizes - self._windows
        self._first_passages = lengths_to_offsets(self._last_places.ravel() + 1)[
            :-1
        ].reshape(self._windows.shape)

        run_idx, pos = expand_run_lengths(self._last_places.ravel() + 1)
        self.items = (run_idx % len(items)).astype(np.int32)
        self.places = pos.astype(np.int32)
        self.lengths = self._windows.ravel()[run_idx].astype(np.int32)
        self._error_rate = error_rate
        self.largest_budget = int(self._windows.max() * error_rate)

        # A band spans two adjacent bins of diagonals, so any k + 1 adjacent diagonals fall within one band.
        self._bin_bits = self.largest_budget.bit_length()
        self._longest_occurrence = int(self._windows.max()) + self.largest_budget
        # Offset added to a text chunk's diagonals so that every bin index is positive.
        self._lead = int(sizes.max()) + (1 << self._bin_bits)

        # Keep the hash table sparse so that a single lookup in `_is_used` rejects most of a text's q-grams.
        item, pos = expand_run_lengths(sizes - q + 1)
        hashes = _hash_qgrams(self._symbols, q)[self._offsets[item] + pos]
        order = np.argsort(hashes)
        self._item = item[order].astype(np.int32)
        self._place = pos[order].astype(np.int32)
        self._hashes, counts = np.unique(hashes, return_counts=True)
        self._starts = lengths_to_offsets(counts)
        self._shift = np.uint32(max(32 - len(self._hashes).bit_length() - 4, 0))
        self._is_used = np.zeros(1 << (32 - int(self._shift)), bool)
        self._is_used[self._hashes >> self._shift] = True

    def search(self, text: np.ndarray) -> Iterator[Occurrences]:
        """Yield each passage's best match per band, if within the edit distance limit. May yield duplicates."""
        for start in range(0, len(text), _CHARACTERS_AT_ONCE):
            for hits in self._promising_bands(text, start, _CHARACTERS_AT_ONCE):
                candidates = np.concatenate(
                    list(self._promising_passages(hits)), axis=1
                )
                for batch_start in range(0, candidates.shape[1], _BANDS_AT_ONCE):
                    yield self._verified(
                        text, *candidates[:, batch_start : batch_start + _BANDS_AT_ONCE]
                    )

    def _promising_bands(
        self, text: np.ndarray, start: int, size: int
    ) -> Iterator[_QGramHits]:
        """Yield the hits in bands that meet the q-gram count threshold, for matches starting in this chunk."""
        hashes = _hash_qgrams(
            text[start : start + size + self._longest_occurrence], self.q
        )
        text_pos = np.flatnonzero(self._is_used.take(hashes >> self._shift))
        entries = np.minimum(
            np.searchsorted(self._hashes, hashes[text_pos]), len(self._hashes) - 1
        )
        counts = (self._starts[entries + 1] - self._starts[entries]) * (
            self._hashes[entries] == hashes[text_pos]
        )
        if counts.sum() > _HITS_AT_ONCE and size > self._longest_occurrence:
            yield from self._promising_bands(text, start, size // 2)
            yield from self._promising_bands(text, start + size // 2, size - size // 2)
            return
        qgram_idx, offset = expand_run_lengths(counts)
        hits = self._starts[entries][qgram_idx] + offset
        item = self._item[hits].astype(np.int64)
        item_pos = self._place[hits]
        diagonal = text_pos[qgram_idx] - item_pos
        keys = item << 32 | (diagonal + self._lead) >> self._bin_bits
        order = np.argsort(keys)
        bin_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        bin_keys = keys[order[bin_starts]]
        band_counts = np.diff(bin_starts, append=len(keys))
        band_counts[:-1] += band_counts[1:] * (np.diff(bin_keys) == 1)
        candidate_bands = np.flatnonzero(
            band_counts >= self._least_hits.min(axis=0)[bin_keys >> 32]
        )
        if len(candidate_bands):
            band, offset = expand_run_lengths(band_counts[candidate_bands])
            hit_idx = order[bin_starts[candidate_bands][band] + offset]
            hit_idx = hit_idx[np.lexsort((item_pos[hit_idx], band))]
            min_diag = (
                ((bin_keys[candidate_bands] & 0xFFFFFFFF) << self._bin_bits)
                + start
                - self._lead
            )
            yield _QGramHits(
                band,
                min_diag[band],
                item[hit_idx],
                item_pos[hit_idx],
                diagonal[hit_idx] + start,
            )

    def _promising_passages(self, hits: _QGramHits) -> Iterator[np.ndarray]:
        """For each window, yield candidate passages with their band's lowest diagonal and first hit's diagonal."""
        after_previous = np.where(
            np.diff(hits.band, prepend=-1) == 0, np.roll(hits.place, 1) + 1, 0
        )
        for window, lengths in enumerate(self._windows):
            # A passage must start after the previous hit and cover the last hit needed to meet the threshold.
            last_hit = (
                np.arange(len(hits.band)) + self._least_hits[window, hits.item] - 1
            )
            in_band = np.append(hits.band, -1).take(last_hit, mode="clip") == hits.band
            earliest = np.maximum(
                hits.place.take(last_hit, mode="clip") + self.q - lengths[hits.item],
                after_previous,
            )
            latest = np.minimum(hits.place, self._last_places[window, hits.item])
            hit_idx, offset = expand_run_lengths(
                np.maximum(latest - earliest + 1, 0) * in_band
            )
            passage = (
                self._first_passages[window, hits.item[hit_idx]]
                + earliest[hit_idx]
                + offset
            )
            yield np.stack([passage, hits.lowest[hit_idx], hits.diagonal[hit_idx]])

    def _verified(
        self,
        text: np.ndarray,
        passage: np.ndarray,
        min_diag: np.ndarray,
        diag: np.ndarray,
    ) -> Occurrences:
        pos = self.places[passage]
        lengths = self.lengths[passage]
        max_len = lengths.max()
        symbols = _extract_windows(
            self._symbols, self._offsets[self.items[passage]] + pos, max_len
        )
        edits = np.zeros(len(passage), np.int64)
        end = diag + pos + lengths
        # Skip alignment for passages that match exactly on the diagonal of their first hit.
        mismatch = (symbols != _extract_windows(text, diag + pos, max_len)) & (
            np.arange(max_len) < lengths[:, None]
        )
        if len(inexact := np.flatnonzero(mismatch.any(axis=1))):
            # A band starts at the bin of its first hit, but an alignment can run below it by up to the edit limit.
            starts = (min_diag + pos)[inexact] - self.largest_budget
            regions = _extract_windows(
                text, starts, self.largest_budget + max_len + (2 << self._bin_bits) - 1
            )
            costs = banded_distances(symbols[inexact], lengths[inexact], regions)
            edits[inexact], end[inexact] = (
                costs.min(axis=1),
                starts + costs.argmin(axis=1) + lengths[inexact],
            )
        is_match = edits <= lengths * self._error_rate
        return Occurrences(passage[is_match], end[is_match], edits[is_match])
