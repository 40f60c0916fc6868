"""Text normalization to lowercase alphanumeric tokens, each followed by a single space."""

import sys
from typing import NamedTuple

import numpy as np

from rollbook.llm.arrays import code_points, lengths_to_offsets

SPACE = ord(" ")


class NormalizedTexts(NamedTuple):
    """Code points of a batch of normalized texts. Text ``i`` is ``characters[bounds[i] : bounds[i + 1]]``."""

    characters: np.ndarray
    bounds: np.ndarray
    # Character ``c`` of text ``i`` was at offset ``places[c] - origins[i]`` before normalization.
    places: np.ndarray
    origins: np.ndarray


class TextNormalizer:
    """Normalizes texts using a lookup table of all Unicode code points."""

    def __init__(self):
        self._table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        characters = self._table.view("U1").copy()
        uppercase_codes = np.flatnonzero(np.strings.isupper(characters))
        self._table[uppercase_codes] = [
            ord(chr(code).lower()[0]) for code in uppercase_codes
        ]
        self._table[~np.strings.isalnum(characters)] = SPACE

    def fold(self, texts: list[str]) -> NormalizedTexts:
        characters = self._table.take(code_points(" ".join([*texts, ""])))
        keep_mask = characters != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        source_positions = np.flatnonzero(keep_mask)
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        return NormalizedTexts(
            characters.take(source_positions),
            np.searchsorted(source_positions, text_offsets),
            source_positions,
            text_offsets,
        )
