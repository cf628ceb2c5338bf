"""Document scoring by pseudo-log-likelihood under a masked language model.

Text is tokenized on ASCII whitespace, without normalization. A small network predicts the *class*
of a masked token from its left and right context. Each of the most frequent words has its own
class; the rest are bucketed by *word shape*, a hash of their capitalization and suffix. Within a
class, a word's probability is proportional to its corpus frequency. A document's score is the sum
of its token log-probabilities.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
    zeroifnull,
)

from fraudlens.llm.arrays import (
    unpack_binary_array,
    build_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from fraudlens.llm.tasks import (
    Batches,
    iter_chunks,
    map_batches,
    map_texts,
    sum_over_tasks,
    sanitize_text,
)
from fraudlens.llm.window_network import NetworkShape, WindowNetwork
from fraudlens.llm.words import split_on_whitespace
from fraudlens.workspace import staged

_NUM_WORD_SHAPES = 2**10
_COUNTING_CHUNK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class LanguageModelParams:
    """Model size and training hyperparameters.

    Every word has its own probability. Each task holds the counts of the top ``vocabulary`` words
    in memory; the remaining counts are looked up with a join. The top ``input_words`` have their
    own embedding and the top ``word_classes`` their own class. Training makes ``epochs`` passes
    over all tokens. Each task trains on its own partition, and the weights are averaged across
    tasks ``syncs`` times per epoch.
    """

    context: int = 2
    vocabulary: int = 2**18
    input_words: int = 2**11
    word_classes: int = 24
    shape_classes: int = 40
    embedding_size: int = 8
    hidden_size: int = 32
    epochs: int = 1
    syncs: int = 3
    batch_tokens: int = 1024
    learning_rate: float = 0.01
    seed: int = 42

    @property
    def network(self) -> NetworkShape:
        """The network dimensions. The last input id is reserved for padding."""
        return NetworkShape(
            inputs=self.input_words + _NUM_WORD_SHAPES + 1,
            window=2 * self.context,
            embedding=self.embedding_size,
            hidden=self.hidden_size,
            classes=self.word_classes + self.shape_classes,
        )


DEFAULT_LANGUAGE_MODEL_PARAMS = LanguageModelParams()


class Vocabulary:
    """The frequent words in rank order, then one out-of-vocabulary (OOV) entry per word shape.

    An OOV entry has the probability of a single occurrence; scoring scales it by the word's count.
    """

    def __init__(
        self, words: pa.Table, shape_counts: pa.Table, params: LanguageModelParams
    ) -> None:
        self._keys = words["key"].to_numpy()
        counts = words["count"].to_numpy()
        self._context = params.context
        self._nothing = params.network.inputs - 1
        shape = np.concatenate(
            [self._keys % _NUM_WORD_SHAPES, np.arange(_NUM_WORD_SHAPES)]
        )
        rank = np.concatenate(
            [np.arange(len(counts)), np.full(_NUM_WORD_SHAPES, np.iinfo(np.int32).max)]
        )
        self._inputs = np.where(
            rank < params.input_words, rank, params.input_words + shape
        )
        shape_class = params.word_classes + shape % params.shape_classes
        self.classes = np.where(rank < params.word_classes, rank, shape_class)
        self.stands_in = np.arange(len(rank)) >= len(counts)

        def sum_by_class(shape_ids: np.ndarray, token_counts) -> np.ndarray:
            classes = params.word_classes + shape_ids % params.shape_classes
            return np.bincount(classes, token_counts, params.network.classes)

        # Add a pseudocount to each shape class to reserve probability for unseen words.
        corpus_shapes = shape_counts["shape"].to_numpy()
        vocab_shapes = shape[: len(counts)]
        pseudocounts = np.arange(params.network.classes) >= params.word_classes
        oov_counts = (
            sum_by_class(corpus_shapes, shape_counts["tokens"].to_numpy())
            - sum_by_class(vocab_shapes, counts)
            + pseudocounts
        )
        vocab_counts = np.bincount(
            self.classes[: len(counts)], counts, params.network.classes
        )
        self.class_counts = vocab_counts + oov_counts
        entry_counts = np.concatenate([counts, np.ones(_NUM_WORD_SHAPES)])
        self.log_share_of_class = np.log(entry_counts / self.class_counts[self.classes])

    def reader(self) -> Callable[[pa.Array], tuple[np.ndarray, ...]]:
        """Return an encoder from texts to token keys, entry ids, contexts and per-text offsets."""
        vocab_index = pd.Index(self._keys)
        radius = self._context
        context_shifts = np.delete(np.arange(-radius, radius + 1), radius)

        def encode(texts: pa.Array) -> tuple[np.ndarray, ...]:
            keys, offsets = _hash_tokens(texts)
            entry_ids = vocab_index.get_indexer(keys)
            entry_ids[entry_ids < 0] = (
                len(vocab_index) + keys[entry_ids < 0] % _NUM_WORD_SHAPES
            )
            positions = np.arange(len(keys)) + radius * (
                offsets_to_row_indices(offsets) + 1
            )
            padded = np.full(len(keys) + radius * len(offsets), self._nothing)
            padded[positions] = self._inputs[entry_ids]
            contexts = np.stack(
                [padded[positions + shift] for shift in context_shifts], axis=1
            )
            return keys, entry_ids, contexts, offsets

        return encode


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted model: the corpus ``count`` per word ``key``, the vocabulary and the network."""

    counts: DataFrame
    vocabulary: Vocabulary
    shape: NetworkShape
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``perplexity`` for each row.

        The log-likelihood sums each token's log-probability given its context, in nats. A null or
        blank text has no tokens, log-likelihood 0 and a null perplexity. Duplicate rows and rows
        with a null id are scored normally. Unseen words are treated as having a count of 1.
        """
        vocabulary = self.vocabulary
        shape = self.shape
        weights = self.weights

        def make_scorer() -> Callable:
            encode = vocabulary.reader()
            network = WindowNetwork(shape, weights)

            def score_batch(texts: pa.Array) -> Sequence:
                keys, entry_ids, contexts, offsets = encode(texts)
                class_log_probs = network.log_probabilities(
                    contexts, vocabulary.classes[entry_ids]
                )
                token_log_probs = (
                    class_log_probs + vocabulary.log_share_of_class[entry_ids]
                )
                is_oov = vocabulary.stands_in[entry_ids]
                oov_keys = build_list_array(
                    keys[is_oov],
                    lengths_to_offsets(row_sums(is_oov, offsets, np.int64)),
                )
                return np.diff(offsets), row_sums(token_log_probs, offsets), oov_keys

            return score_batch

        partial_scores = map_texts(
            docs, make_scorer, "n_tokens long, of_entries double, rare array<long>"
        )
        # doc_id may be duplicated or null, so add a surrogate key and materialize to keep it stable.
        partial_scores = staged(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        # Skip words with a count of 1, since log(1) = 0.
        oov_log_counts = (
            partial_scores.select("row", explode("rare").alias("key"))
            .join(self.counts.where(col("count") > 1), "key")
            .groupBy("row")
            .agg(F.sum(log("count")).alias("of_counts"))
        )
        log_likelihood = (col("of_entries") + zeroifnull("of_counts")).alias(
            "log_likelihood"
        )
        scored = partial_scores.join(oov_log_counts, "row", "left").select(
            "doc_id", "n_tokens", log_likelihood
        )
        return scored.withColumn(
            "perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
        )


def fit_language_model(
    docs: DataFrame, params: LanguageModelParams = DEFAULT_LANGUAGE_MODEL_PARAMS
) -> LanguageModel:
    """Count words and train on all tokens. A corpus with no tokens gives an untrained model.

    The weights vary slightly with the partitioning of the documents.
    """
    counts = _count_words(docs)
    vocabulary = _vocabulary(counts, params)
    weights = params.network.initial_weights(vocabulary.class_counts, params.seed)
    shard_id = pmod(xxhash64("doc_id"), lit(params.syncs))
    num_steps = params.epochs * params.syncs
    for step in range(num_steps):
        learning_rate = params.learning_rate * (1 - step / num_steps)
        shard = docs.where(shard_id == step % params.syncs)
        weights = _train_and_average_weights(
            shard, vocabulary, weights, learning_rate, params
        )
    return LanguageModel(counts, vocabulary, params.network, weights)


def _count_words(docs: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Iterator[Sequence]:
        for chunk in iter_chunks(batches, limit=_COUNTING_CHUNK_BYTES):
            yield np.unique(_hash_tokens(chunk["text"])[0], return_counts=True)

    partial_counts = map_batches(
        docs.select(sanitize_text().alias("text")),
        count_partition,
        "key long, count long",
    )
    return staged(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))


def _vocabulary(counts: DataFrame, params: LanguageModelParams) -> Vocabulary:
    shape_counts = counts.groupBy(
        pmod("key", lit(_NUM_WORD_SHAPES)).alias("shape")
    ).agg(F.sum("count").alias("tokens"))
    top_words = counts.orderBy(desc("count"), "key").limit(params.vocabulary)
    return Vocabulary(top_words.toArrow(), shape_counts.toArrow(), params)


def _train_and_average_weights(
    docs: DataFrame,
    vocabulary: Vocabulary,
    weights: np.ndarray,
    learning_rate: float,
    params: LanguageModelParams,
) -> np.ndarray:
    """Train from ``weights`` on each partition and average the results, weighted by token count."""

    def train_partition(chunks: Iterator[pa.Array]) -> np.ndarray:
        encode = vocabulary.reader()
        rng = np.random.default_rng(params.seed)

        def iter_minibatches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for texts in chunks:
                _, entry_ids, contexts, _ = encode(texts)
                classes = vocabulary.classes[entry_ids]
                order = rng.permutation(len(entry_ids))
                for start in range(0, len(order), params.batch_tokens):
                    batch_indices = order[start : start + params.batch_tokens]
                    yield contexts.take(batch_indices, axis=0), classes[batch_indices]

        network = WindowNetwork(params.network, weights)
        num_tokens = network.train(iter_minibatches(), learning_rate)
        return np.append(network.weights, 1.0) * num_tokens

    totals = sum_over_tasks(docs, train_partition, len(weights) + 1)
    return totals[:-1] / totals[-1] if totals[-1] else weights


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes, with the word shape in the low bits, and per-text offsets."""
    words = split_on_whitespace(*unpack_binary_array(texts))
    last_pos = words.starts + words.lengths - 1
    is_capitalized = words.data[words.starts] - np.uint8(ord("A")) < 26
    suffix = (
        words.data[np.maximum(last_pos - 1, words.starts)].astype(np.int32) << 8
        | words.data[last_pos]
    )
    shape_mask = np.uint64(_NUM_WORD_SHAPES - 1)
    keys = (
        words.hashes() & ~shape_mask | mix64(suffix << 1 | is_capitalized) & shape_mask
    )
    return keys.view(np.int64), words.offsets
