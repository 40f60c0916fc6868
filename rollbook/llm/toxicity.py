"""Compression-based toxicity classifier.

One Zstandard dictionary is trained per class (toxic and non-toxic). Each window of a document is compressed with both.
The bytes saved by the toxic dictionary are binned and mapped to log-likelihood ratios calibrated on held-out folds.

On raw text, short random matches overwhelm the sparse toxic terms, and Zstandard's built-in trainer fills both
dictionaries with frequent but uninformative content. Words are therefore first encoded as fixed-width hash codes of
their stems and of the full word, which rules out partial matches. Each dictionary holds the common codes plus the
codes that are much more frequent in its own class.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from rollbook.llm.arrays import HASH_MULTIPLIER, text_slices, to_strings
from rollbook.llm.folding import SPACE, TextNormalizer
from rollbook.llm.training import TrainingExamples, sample_examples, fit_on_executor
from rollbook.sources.scratch import scratch_scope

_STEM_LENGTHS = (5, 7)
_WINDOW_WORDS = 16
_COMPRESSION_LEVEL = 3

# Maximum number of common and discriminative codes per dictionary. Each code takes 8 bytes.
_MAX_COMMON_CODES = 64
_MAX_DISCRIMINATIVE_CODES = 8192

# A discriminative code must exceed this frequency ratio between classes and reach this log-likelihood ratio.
_MIN_RATIO = 6
_MIN_SIGNIFICANCE = 10

# Bin edges for the number of bytes the toxic dictionary saves on a window.
_SAVINGS_THRESHOLDS = np.array([4, 9, 14, 20, 30])

# Evidence scales roughly linearly up to this log-likelihood ratio, and logarithmically beyond it.
_EVIDENCE_SCALE = 8

_NUM_FOLDS = 4
_ENCODE_BATCH_BYTES = 2**18


def encode_words(texts: pa.Array, normalizer: TextNormalizer) -> list[np.ndarray]:
    """Encode each text as a matrix with one row per word, holding the 64-bit codes of its stems and the full word."""
    normalized = normalizer.fold(to_strings(texts))
    ends = np.flatnonzero(normalized.characters == SPACE) + 1
    lengths = np.diff(ends, prepend=0)
    starts = ends - lengths
    # Hash each character with its position in the word, so any prefix's code is a difference of cumulative sums.
    hashes = (
        (np.arange(len(normalized.characters)) - np.repeat(starts, lengths)) << 21
        | normalized.characters
    ).view("u8")
    hashes *= HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * hashes)])
    stops = [*(np.minimum(starts + length, ends) for length in _STEM_LENGTHS), ends]
    codes = np.column_stack(
        [sums[stop] - sums[starts] + np.uint64(i) for i, stop in enumerate(stops)]
    )
    codes *= HASH_MULTIPLIER
    codes ^= codes >> np.uint64(32)
    return [
        codes[start:end]
        for start, end in pairwise(np.searchsorted(starts, normalized.bounds))
    ]


class CodeOccurrences(NamedTuple):
    """The distinct ``codes`` in a sample, with the code index and text index of each occurrence."""

    codes: np.ndarray
    code_numbers: np.ndarray
    text_numbers: np.ndarray


def _collect_occurrences(encoded: Sequence[np.ndarray]) -> CodeOccurrences:
    """Collect occurrences, deduplicated by word trigram so near-duplicates don't make rare words discriminative."""
    codes = np.concatenate([np.empty((0, len(_STEM_LENGTHS) + 1), np.uint64), *encoded])
    text_indices = np.repeat(
        np.arange(len(encoded), dtype=np.int32), [len(words) for words in encoded]
    )
    words = codes[:, -1]
    is_new = ~pd.Index(
        (np.roll(words, 1) * HASH_MULTIPLIER + words) * HASH_MULTIPLIER
        + np.roll(words, -1)
    ).duplicated()
    code_indices, unique_codes = pd.factorize(codes[is_new].ravel(), size_hint=2**16)
    return CodeOccurrences(
        unique_codes, code_indices, np.repeat(text_indices[is_new], codes.shape[1])
    )


def _build_dictionary_content(
    codes: np.ndarray, n_class: np.ndarray, n_other: np.ndarray
) -> bytes:
    """Build one class's dictionary from the code counts in that class (``n_class``) and the other (``n_other``)."""
    codes, n_class, n_other = (
        values[n_class + n_other > 1] for values in (codes, n_class, n_other)
    )
    n_total = n_class + n_other
    prior = (n_class.sum() + 1) / (n_total.sum() + 2)
    llr = sum(
        n * np.log(np.maximum(n, 1) / (n_total * p))
        for n, p in ((n_class, prior), (n_other, 1 - prior))
    )
    class_rate = n_class / prior
    other_rate = n_other / (1 - prior)
    is_discriminative = (class_rate > _MIN_RATIO * other_rate) & (
        llr >= _MIN_SIGNIFICANCE
    )
    is_shared = np.maximum(class_rate, other_rate) <= _MIN_RATIO * np.minimum(
        class_rate, other_rate
    )
    discriminative = codes[is_discriminative][
        np.argsort(llr[is_discriminative], kind="stable")[-_MAX_DISCRIMINATIVE_CODES:]
    ]
    common = codes[is_shared][
        np.argsort(n_total[is_shared], kind="stable")[-_MAX_COMMON_CODES:]
    ]
    # Pad both ends: Zstandard cannot find matches that start in the first or last bytes of a dictionary.
    return np.pad(np.concatenate([discriminative, common]), 1).tobytes()


@dataclass(frozen=True)
class Dictionaries:
    """The contents of the two Zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes

    @classmethod
    def train(
        cls,
        occurrences: CodeOccurrences,
        labels: np.ndarray,
        held_out: Sequence[int] = (),
    ) -> "Dictionaries":
        train_mask = ~np.isin(np.arange(len(labels)), held_out)
        codes, code_indices, text_indices = occurrences
        indices_by_class = (
            code_indices[(train_mask & (labels == label))[text_indices]]
            for label in (0, 1)
        )
        ordinary, toxic = (
            np.bincount(indices, minlength=len(codes)) for indices in indices_by_class
        )
        return cls(
            _build_dictionary_content(codes, ordinary, toxic),
            _build_dictionary_content(codes, toxic, ordinary),
        )

    def savings(self, encoded: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the bytes saved by the toxic dictionary over the ordinary one, for each window of each text."""
        compress_ordinary, compress_toxic = (
            _build_compressor(content).compress
            for content in (self.ordinary, self.toxic)
        )

        def bytes_saved(window: np.ndarray) -> int:
            # Zero padding makes every window compressible; an incompressible one would be stored raw.
            data = window.tobytes() + bytes(32)
            return len(compress_ordinary(data)) - len(compress_toxic(data))

        return [
            np.array(
                [
                    bytes_saved(words[i : i + _WINDOW_WORDS])
                    for i in range(0, len(words), _WINDOW_WORDS)
                ]
            )
            for words in encoded
        ]

    def grades(self, encoded: Sequence[np.ndarray]) -> list[np.ndarray]:
        return [
            np.searchsorted(_SAVINGS_THRESHOLDS, savings, "right")
            for savings in self.savings(encoded)
        ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary)


def _grade_log_likelihood_ratios(
    bins: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Estimate a smoothed log-likelihood ratio for each savings bin, constrained to be non-decreasing."""
    counts = np.zeros((2, len(_SAVINGS_THRESHOLDS) + 1))
    for text_bins, label in zip(bins, labels):
        counts[label] += np.bincount(text_bins, minlength=counts.shape[1])
    rates = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1) + 1 / (
        counts.sum() + 1
    )
    return np.maximum.accumulate(np.log(rates[1] / rates[0]))


def _evidence_features(bins: Sequence[np.ndarray], evidence: np.ndarray) -> np.ndarray:
    """Build each text's features: an intercept and the arcsinh-scaled maximum subarray sum of its window evidence.

    The maximum subarray lets one toxic paragraph flag a long text. It is penalized by the number of start positions.
    """
    features = np.ones((len(bins), 2))
    for row, text_bins in zip(features, bins):
        sums = np.concatenate([[0], np.cumsum(evidence[text_bins])])
        row[1] = np.arcsinh(
            ((sums - np.minimum.accumulate(sums)).max() - np.log(len(sums)))
            / _EVIDENCE_SCALE
        )
    return features


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(weights)
        )
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probs) - l2_penalty * weights
        )
    return weights


@dataclass(frozen=True)
class CompressionClassifier:
    """A trained model: the dictionaries, per-bin log-likelihood ratios and logistic regression weights."""

    dictionaries: Dictionaries
    evidence: np.ndarray
    weights: np.ndarray

    @cached_property
    def folding(self) -> TextNormalizer:
        return TextNormalizer()

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text. A text with no words scores like a non-toxic one."""
        bins = self.dictionaries.grades(encode_words(texts, self.folding))
        return _sigmoid(_evidence_features(bins, self.evidence) @ self.weights)


def fit(examples: TrainingExamples) -> CompressionClassifier:
    """Train the dictionaries and calibrate on out-of-fold scores. With no examples, the model predicts 0.5."""
    normalizer, (texts, labels) = TextNormalizer(), examples
    encoded = [
        words
        for batch in text_slices(texts, _ENCODE_BATCH_BYTES)
        for words in encode_words(texts[batch], normalizer)
    ]
    occurrences = _collect_occurrences(encoded)
    bins = [None] * len(encoded)
    for fold in range(_NUM_FOLDS):
        held_out = np.argsort(labels, kind="stable")[fold::_NUM_FOLDS]
        fold_dictionaries = Dictionaries.train(occurrences, labels, held_out)
        for index, text_bins in zip(
            held_out, fold_dictionaries.grades([encoded[index] for index in held_out])
        ):
            bins[index] = text_bins
    evidence = _grade_log_likelihood_ratios(bins, labels)
    weights = _fit_logistic(_evidence_features(bins, evidence), labels)
    return CompressionClassifier(
        Dictionaries.train(occurrences, labels), evidence, weights
    )


@scratch_scope()
def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_documents: int = 8000,
    max_bytes: int = 12 * 2**20,
) -> CompressionClassifier:
    """Train a model with `fit` on a size-limited sample; see `sample_examples`. Apply it with `with_score`."""
    contents, evidence, weights = fit_on_executor(
        fit, sample_examples(docs, labels, label, max_documents, max_bytes)
    )
    return CompressionClassifier(Dictionaries(*contents), evidence, weights)
