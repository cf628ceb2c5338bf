"""A fastText-style quality classifier using learned subword embeddings.

Each word, word bigram and character n-gram is hashed to a row of an embedding table. The rows are
mean-pooled and fed to a softmax over the two labels. Both layers are trained with stochastic
gradient descent (Joulin et al., "Bag of Tricks for Efficient Text Classification").
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fraudlens.llm.arrays import (
    unpack_binary_array,
    mix64,
    lengths_to_offsets,
    row_sums,
)
from fraudlens.llm.samples import SampleLimits, fit_in_task, sample_labelled_texts
from fraudlens.llm.tasks import iter_chunks, map_texts
from fraudlens.llm.words import split_on_whitespace

_CHARACTER_MULTIPLIER = np.uint32(0x9E3779B1)
# Cap the mean-vector update for texts with few distinct n-grams at this multiple of a typical one.
_MAX_STRIDE = 16
# At the full learning rate, the softmax weights would collapse to zero before the embeddings train.
_OUTPUT_LEARNING_RATE_SCALE = 0.03


@dataclass(frozen=True)
class QualityParams:
    """Model size and training hyperparameters. Each step trains on one text."""

    bucket_bits: int = 18
    dimensions: int = 8
    longest_ngram: int = 4
    steps: int = 20_000
    learning_rate: float = 0.3
    seed: int = 42
    sample: SampleLimits = SampleLimits(rows=10_000, text_bytes=16 * 2**20)


DEFAULT_QUALITY_PARAMS = QualityParams()


@dataclass(frozen=True, eq=False)
class QualityModel:
    """One embedding per hash bucket, and a softmax layer over a text's mean embedding."""

    params: QualityParams
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for each row.

        The score depends only on the full text; null is scored as an empty string.
        Duplicate rows and rows with a null id are scored normally.
        """
        # Both layers are linear, so precompute each bucket's contribution to the log-odds.
        bucket_log_odds = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        intercept = float(self.bias[1] - self.bias[0])
        params = self.params

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            log_odds_sum = num_ngrams = 0
            for buckets, offsets in _iter_ngram_buckets(texts, params):
                log_odds_sum += row_sums(
                    bucket_log_odds.take(buckets), offsets, np.float64
                )
                num_ngrams += np.diff(offsets)
            return [
                np.exp(
                    -np.logaddexp(
                        0, -intercept - log_odds_sum / np.maximum(num_ngrams, 1)
                    )
                )
            ]

        return map_texts(docs, lambda: score_batch, "score double")


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    params: QualityParams = DEFAULT_QUALITY_PARAMS,
) -> QualityModel:
    """Fit the classifier on a sample of the labelled documents, limited by ``params.sample``.

    If there are no valid labels, the model scores every text 0.5.
    """
    sample = sample_labelled_texts(docs, labels, label_col, params.sample)
    return QualityModel(
        params, *fit_in_task(sample, lambda table: _train_sgd(table, params))
    )


def _train_sgd(sample: pa.Table, params: QualityParams) -> tuple[np.ndarray, ...]:
    """Minimize cross-entropy loss, one text per step, with linear learning rate decay."""
    bags = [
        bag
        for chunk in iter_chunks(sample.to_batches())
        for bag in _iter_ngram_bags(chunk["text"], params)
    ]
    labels = sample["label"].to_numpy()
    rng = np.random.default_rng(params.seed)
    embeddings = np.zeros((2**params.bucket_bits, params.dimensions), np.float32)
    output = (
        rng.standard_normal((params.dimensions, 2), np.float32) / params.dimensions**0.5
    )
    bias = np.zeros(2, np.float32)
    if not bags:
        return embeddings, output, bias
    # Mean pooling scales the gradient by this factor; the step size compensates for it.
    pooling_scale = np.median([freqs @ freqs for _, freqs in bags])
    for step, sample_index in enumerate(rng.integers(len(bags), size=params.steps)):
        learning_rate = params.learning_rate * (1 - step / params.steps)
        buckets, freqs = bags[sample_index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = freqs @ vectors
        logits = hidden @ output + bias
        grad_logits = np.exp(logits - np.logaddexp(*logits))
        grad_logits[labels[sample_index]] -= 1
        step_size = learning_rate / max(pooling_scale, freqs @ freqs / _MAX_STRIDE)
        embeddings[buckets] = vectors - np.outer(
            freqs, step_size * output @ grad_logits
        )
        output -= np.outer(
            hidden / (1 + hidden @ hidden),
            _OUTPUT_LEARNING_RATE_SCALE * learning_rate * grad_logits,
        )
        bias -= _OUTPUT_LEARNING_RATE_SCALE * learning_rate * grad_logits
    return embeddings, output, bias


def _iter_ngram_bags(
    texts: pa.Array, params: QualityParams
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct n-gram buckets and their relative frequencies."""
    ngram_groups = list(_iter_ngram_buckets(texts, params))
    for row in range(len(texts)):
        row_buckets = [
            buckets[offsets[row] : offsets[row + 1]]
            for buckets, offsets in ngram_groups
        ]
        buckets, counts = np.unique(np.concatenate(row_buckets), return_counts=True)
        yield buckets, (counts / counts.sum()).astype(np.float32)


def _iter_ngram_buckets(
    texts: pa.Array, params: QualityParams
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened hash buckets and per-text offsets for each n-gram type."""
    words = split_on_whitespace(*unpack_binary_array(texts))
    hashes = words.hashes()
    prev_hashes = np.concatenate([np.zeros(1, np.uint64), hashes])
    prev_hashes[words.offsets] = 0
    # Hashing the difference puts all doubled words in one bucket, which generalizes to unseen words.
    for ngrams in hashes, mix64(hashes - prev_hashes[:-1]):
        yield (ngrams >> np.uint64(64 - params.bucket_bits)).astype(
            np.uint32
        ), words.offsets

    padding = " " * (params.longest_ngram - 1)
    padded = [padding + text for text in texts.to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer("".join([*padded, padding]).encode("utf-32-le"), "<u4")
    rolling_hash = np.ones(offsets[-1], np.uint32)
    for length in range(1, params.longest_ngram + 1):
        rolling_hash += code_points[length - 1 :][: len(rolling_hash)]
        rolling_hash *= _CHARACTER_MULTIPLIER
        if length > 1:
            yield rolling_hash >> np.uint32(32 - params.bucket_bits), offsets
