"""A text classifier based on supervised subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Words, character n-grams and word bigrams are each hashed to a row of an embedding table. A word vector is the mean
of the word's own embedding and those of its n-grams, and a text vector is the mean over its words and bigrams.
The text vector feeds a linear layer and a softmax. Embeddings and layer are trained by stochastic gradient descent.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.arrays import HASH_MULTIPLIER, code_points, split_words, to_strings
from rollbook.llm.training import TrainingExamples, sample_examples, fit_on_executor
from rollbook.sources.scratch import scratch_scope

_BUCKET_BITS = 19
_NGRAM_LENGTHS = range(3, 6)

# Small samples are trained for extra epochs to reach roughly this many SGD steps.
_MIN_STEPS = 5000


class Features(NamedTuple):
    """Hashed features for a batch of texts. Word features are stored once per distinct word."""

    # One entry per word occurrence: text index, word index, and the bucket of the bigram ending at that word.
    texts: np.ndarray
    words: np.ndarray
    pair_buckets: np.ndarray
    # One entry per feature of a distinct word (the word itself or one of its n-grams): word index and bucket.
    owners: np.ndarray
    word_buckets: np.ndarray


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes * HASH_MULTIPLIER >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)


def extract_features(texts: pa.Array) -> Features:
    words = split_words(texts)
    hashes = words.vocabulary_hashes()
    word_ids = [np.arange(len(hashes))]
    buckets = [_bucket(hashes)]

    # Spaces mark word boundaries and may appear only at the start or end of an n-gram.
    characters = code_points(f" {' '.join(to_strings(words.vocabulary))} ").astype(
        np.uint64
    )
    char_word_ids = np.cumsum(characters == ord(" ")) - 1
    ngrams = characters
    for length in range(2, _NGRAM_LENGTHS.stop):
        ngrams = ngrams[:-1] * HASH_MULTIPLIER + characters[length - 1 :]
        if length in _NGRAM_LENGTHS:
            within_word = (
                char_word_ids[: len(ngrams)]
                == char_word_ids[length - 2 : length - 2 + len(ngrams)]
            )
            word_ids.append(char_word_ids[: len(ngrams)][within_word])
            buckets.append(_bucket(ngrams[within_word]))

    # A bigram is hashed by the difference of its word hashes, so all immediately repeated words share one feature.
    # This lets the model learn to detect word repetition from a few examples.
    text_ids = words.text_numbers()
    current = hashes[words.codes]
    previous = np.where(
        np.diff(text_ids, prepend=-1) == 0, np.roll(current, 1), HASH_MULTIPLIER
    )
    return Features(
        text_ids,
        words.codes,
        _bucket(current - previous),
        *map(np.concatenate, (word_ids, buckets)),
    )


def feature_weights(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature buckets of a single text and their normalized weights in its vector."""
    features = extract_features(text)
    features_per_word = np.bincount(features.owners)
    weights = (
        np.bincount(features.words, minlength=len(features_per_word))
        / features_per_word
    )[features.owners]
    buckets, inverse = np.unique(
        np.concatenate([features.word_buckets, features.pair_buckets]),
        return_inverse=True,
    )
    counts = np.bincount(
        inverse, np.concatenate([weights, np.ones(len(features.words))])
    )
    return buckets.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained classifier. Averaging is linear, so the output layer is pre-applied to each bucket's embedding."""

    bucket_logits: np.ndarray
    bias: np.ndarray

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of label 1. A text with no words has a zero vector and uses only the bias."""
        features = extract_features(texts)

        def sum_logits(weights: np.ndarray) -> np.ndarray:
            word_logits = np.bincount(
                features.owners, weights[features.word_buckets]
            ) / np.bincount(features.owners)
            return np.bincount(
                features.texts,
                word_logits[features.words] + weights[features.pair_buckets],
                len(texts),
            )

        n_features = 2 * np.bincount(features.texts, minlength=len(texts))
        logits = np.column_stack(
            [sum_logits(class_logits) for class_logits in self.bucket_logits]
        )
        return softmax(logits / np.maximum(n_features, 1)[:, None] + self.bias)[:, 1]


def fit(
    examples: TrainingExamples, dimensions: int = 8, epochs: int = 5, rate: float = 0.5
) -> SubwordClassifier:
    """Minimize cross-entropy by SGD, decaying the learning rate to 0. With no examples, the model predicts 0.5."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << _BUCKET_BITS, dimensions), np.float32)
    output_layer = rng.normal(0, dimensions**-0.5, (2, dimensions)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    feature_bags = [
        feature_weights(examples.texts[i : i + 1]) for i in range(len(examples.texts))
    ]
    epochs = max(epochs, _MIN_STEPS // max(len(feature_bags), 1))
    example_order = np.concatenate(
        [rng.permutation(len(feature_bags)) for _ in range(epochs)]
    )
    for i, lr in zip(
        example_order, np.linspace(rate, 0, len(example_order), dtype=np.float32)
    ):
        buckets, weights = feature_bags[i]
        vectors = embeddings.take(buckets, axis=0)
        mean = weights @ vectors
        error = softmax(output_layer @ mean + bias)
        error[examples.labels[i]] -= 1
        # Divide each update by the squared norm of its input so that long and short texts have a similar effect.
        embeddings[buckets] = vectors - np.outer(
            weights * (lr / (weights @ weights + 1e-12)), error @ output_layer
        )
        output_layer -= np.outer(error, mean * (lr / (1 + mean @ mean) / dimensions))
        bias -= error * (lr / dimensions)
    return SubwordClassifier(output_layer @ embeddings.T, bias)


@scratch_scope()
def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 8000,
    max_bytes: int = 16 * 2**20,
) -> SubwordClassifier:
    """`fit` a model to a sample within the document and byte limits (see `sample_examples`), for `with_score`."""
    return SubwordClassifier(
        *fit_on_executor(
            fit, sample_examples(docs, labels, label, max_documents, max_bytes)
        )
    )
