"""Score text toxicity using compression distance.

One zstandard dictionary is trained on toxic text and another on non-toxic text. Each word is
compressed with both, and a text is scored by the window of words with the largest total savings
under the toxic dictionary. Two thresholds are calibrated on held-out texts: the minimum per-word
savings to distinguish signal from noise, and the minimum per-window savings to classify a text as
toxic.
"""

import sys
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from fraudlens.llm.arrays import (
    build_binary_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)
from fraudlens.llm.memo import MEMO_CHUNK_BYTES, MemoizedFunction
from fraudlens.llm.samples import SampleLimits, fit_in_task, sample_labelled_texts
from fraudlens.llm.tasks import iter_chunks, map_texts, filter_by_text
from fraudlens.llm.words import normalize_words

TOXICITY_THRESHOLD = 0.5

# Zstandard stores a block raw unless it saves several bytes, and skips matching near the block end.
# Padding both sides makes the savings visible in the compressed length, even for short words.
_LEAD, _TAIL = bytes(24), bytes(range(1, 18))
# A multi-byte separator makes a whole-word match save clearly more than a prefix or suffix match.
_SEPARATOR = b" | "
_WORD_THRESHOLDS = np.arange(0.25, 0.7, 0.05)
_MIN_DICTIONARY_SIZE = 8


@dataclass(frozen=True)
class ToxicityParams:
    """Parameters for training and applying the dictionaries.

    A word is eligible for the toxic dictionary if at least a ``purity`` fraction of the texts
    containing it are toxic and its log-likelihood ratio is at least ``evidence``. A rare inflection
    can qualify through the pooled counts of all words with the same ``stem_bytes``-byte prefix.
    Each toxic text contributes only its top ``words_per_text`` words, and all but the first must
    reach ``further_evidence``. This excludes non-toxic words that merely co-occur with insults.
    """

    window_words: int = 256
    dictionary_bytes: int = 16 * 2**10
    purity: float = 0.7
    evidence: float = 6.0
    stem_bytes: int = 6
    words_per_text: int = 3
    further_evidence: float = 12.0
    folds: int = 4
    sample: SampleLimits = SampleLimits()


DEFAULT_TOXICITY_PARAMS = ToxicityParams()


class Dictionaries(NamedTuple):
    """The contents of the two zstandard dictionaries, as space-separated words."""

    ordinary: bytes
    toxic: bytes

    def savings(self, words: pa.Array) -> np.ndarray:
        """Return each word's relative size reduction with the toxic vs. the ordinary dictionary."""
        delimited = pc.replace_substring(words, " ", _SEPARATOR)
        padded = pc.binary_join_element_wise(_LEAD + _SEPARATOR, delimited, _TAIL, b"")
        padded = [_LEAD + _TAIL, *padded.to_numpy(zero_copy_only=False)]
        net_sizes = []
        for content in self:
            sizes = np.fromiter(
                map(len, map(_build_compressor(content).compress, padded)), np.float32
            )
            net_sizes.append(np.maximum(sizes[1:] - sizes[0], 1))
        return 1 - net_sizes[1] / net_sizes[0]


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries with their calibrated thresholds."""

    dictionaries: Dictionaries
    window_words: int
    word_threshold: float
    window_threshold: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, where 0.5 corresponds to the window threshold.

        The score depends only on the row's full text. Null texts and texts with no words score 0.
        Duplicate rows and rows with a null id are scored like any other.
        """

        def make_score_fn() -> Callable:
            score_texts = self._scorer()
            return lambda texts: [score_texts(texts)]

        return map_texts(
            docs, make_score_fn, "score double", chunk_bytes=MEMO_CHUNK_BYTES
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows that score below 0.5, with all columns unchanged."""

        def make_predicate() -> Callable:
            score_texts = self._scorer()
            return lambda texts: score_texts(texts) < TOXICITY_THRESHOLD

        return filter_by_text(docs, make_predicate, MEMO_CHUNK_BYTES)

    def _scorer(self) -> Callable[[pa.Array], np.ndarray]:
        get_savings = MemoizedFunction(
            lambda words: pa.array(self.dictionaries.savings(words))
        )

        def score_texts(texts: pa.Array) -> np.ndarray:
            words, offsets = _tokenize_words(texts)
            savings = get_savings(words).to_numpy()
            max_savings = _max_window_savings(
                savings, offsets, self.word_threshold, self.window_words
            )
            odds = (max_savings / self.window_threshold) ** 2
            return odds / (1 + odds)

        return score_texts


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    params: ToxicityParams = DEFAULT_TOXICITY_PARAMS,
) -> ToxicityModel:
    """Fit a model on a sample of the labelled documents, limited by ``params.sample``.

    The model scores every text 0 unless both classes are present and some word separates them.
    """
    sample = sample_labelled_texts(docs, labels, label, params.sample)
    contents, thresholds = fit_in_task(
        sample, lambda table: _fit_and_calibrate(_Sample(table), params)
    )
    return ToxicityModel(Dictionaries(*contents), params.window_words, *thresholds)


def _fit_and_calibrate(
    sample: "_Sample", params: ToxicityParams
) -> tuple[tuple, tuple]:
    """Return both trained dictionaries and the thresholds that minimize cross-validation error."""
    fold_ids = np.arange(len(sample.toxic)) % params.folds
    max_savings = np.zeros((len(_WORD_THRESHOLDS), len(fold_ids)))
    for fold in range(params.folds):
        savings, offsets = sample.savings(
            fold_ids == fold, sample.train(fold_ids != fold, params)
        )
        for window_savings, threshold in zip(max_savings, _WORD_THRESHOLDS):
            window_savings[fold_ids == fold] = _max_window_savings(
                savings, offsets, threshold, params.window_words
            )

    errors, window_thresholds = np.transpose(
        [_find_best_threshold(row, sample.toxic) for row in max_savings]
    )
    tied_indices = np.flatnonzero(errors == errors.min())
    best_index = tied_indices[len(tied_indices) // 2]
    thresholds = float(_WORD_THRESHOLDS[best_index]), float(
        window_thresholds[best_index]
    )
    return tuple(sample.train(fold_ids >= 0, params)), thresholds


class _Sample:
    """Labelled texts encoded as sequences of word ids."""

    def __init__(self, table: pa.Table) -> None:
        id_counter = count()
        encode_words = MemoizedFunction(
            lambda new_words: pa.array(islice(id_counter, len(new_words)), pa.int32()),
            sys.maxsize,
        )
        parts = [[np.zeros(0, np.int32)] * 4]
        row_offset = 0
        for chunk in iter_chunks(table.to_batches()):
            words, offsets = _tokenize_words(chunk["text"])
            word_ids = encode_words(words).to_numpy()
            text_word_pairs = np.sort(
                row_offset + offsets_to_row_indices(offsets) << 32 | word_ids
            )
            text_word_pairs = text_word_pairs[run_offsets(text_word_pairs)[:-1]]
            columns = word_ids, np.diff(offsets), text_word_pairs >> 32, text_word_pairs
            parts.append([column.astype(np.int32) for column in columns])
            row_offset += len(chunk)
        self._numbers, self._lengths, self._user, self._used = map(
            np.concatenate, zip(*parts)
        )
        self.toxic = table["label"].to_numpy() == 1
        self._vocabulary = encode_words.known

    def train(self, text_mask: np.ndarray, params: ToxicityParams) -> Dictionaries:
        """Build each class's dictionary from the words that best cover its selected texts."""
        is_toxic_pair = (text_mask & self.toxic)[self._user]
        vocab_size = len(self._vocabulary)
        toxic_counts = np.bincount(self._used[is_toxic_pair], minlength=vocab_size)
        ordinary_counts = np.bincount(
            self._used[(text_mask & ~self.toxic)[self._user]], minlength=vocab_size
        )
        meets_purity, evidence = _record(toxic_counts, ordinary_counts, params.purity)

        stems = pc.binary_slice(
            self._vocabulary, 0, params.stem_bytes
        ).dictionary_encode()
        stem_ids = stems.indices.to_numpy()
        stem_counts = (
            np.bincount(stem_ids, counts) for counts in (toxic_counts, ordinary_counts)
        )
        stem_evidence = _record(*stem_counts, params.purity)[1][stem_ids]
        meets_purity |= stem_evidence >= params.evidence
        evidence = np.maximum(evidence, stem_evidence)

        is_candidate = is_toxic_pair & (evidence >= params.evidence)[self._used]
        text_indices = self._user[is_candidate]
        word_ids = self._used[is_candidate]
        word_ids = word_ids[np.lexsort((-evidence[word_ids], text_indices))]
        rank_in_text = concat_ranges(0, np.diff(run_offsets(text_indices)))
        is_eligible = (rank_in_text == 0) | (
            evidence[word_ids] >= params.further_evidence
        )
        toxic_ids = np.unique(
            word_ids[is_eligible & (rank_in_text < params.words_per_text)]
        )
        ordinary_ids = np.flatnonzero(~meets_purity)
        return Dictionaries(
            self._content(
                ordinary_ids, ordinary_counts[ordinary_ids], params.dictionary_bytes
            ),
            self._content(toxic_ids, evidence[toxic_ids], params.dictionary_bytes),
        )

    def savings(
        self, text_mask: np.ndarray, dictionaries: Dictionaries
    ) -> tuple[np.ndarray, ...]:
        """Return the per-word savings and the offsets of the selected texts."""
        encoded = pa.array(
            self._numbers[np.repeat(text_mask, self._lengths)]
        ).dictionary_encode()
        word_savings = dictionaries.savings(self._vocabulary.take(encoded.dictionary))
        return word_savings[encoded.indices.to_numpy()], lengths_to_offsets(
            self._lengths[text_mask]
        )

    def _content(
        self, word_ids: np.ndarray, scores: np.ndarray, max_bytes: int
    ) -> bytes:
        """Serialize a dictionary with top-scoring words last, where back-references are cheapest."""
        words = self._vocabulary.take(
            word_ids[np.argsort(scores, kind="stable")][-max_bytes:]
        )
        return (b" " + b"".join(words.to_pylist()))[-max_bytes:].rjust(
            _MIN_DICTIONARY_SIZE
        )


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all normalized words, each with a trailing space, and the offsets of each text."""
    words = normalize_words(texts)
    return (
        build_binary_array(words.data, np.append(words.starts, len(words.data))),
        words.offsets,
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    compression_params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        window_log=18,
        hash_log=17,
        chain_log=16,
        search_log=4,
        min_match=6,
    )
    delimited = content.replace(b" ", _SEPARATOR)
    dictionary = zstandard.ZstdCompressionDict(
        delimited, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=compression_params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=compression_params
    )


def _max_window_savings(
    savings: np.ndarray, offsets: np.ndarray, word_threshold: float, window_words: int
) -> np.ndarray:
    """Return each text's maximum sliding-window sum of the savings above ``word_threshold``."""
    positions = np.flatnonzero(savings > word_threshold)
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    # Integer percentages sum exactly, so a score never depends on other texts in the batch.
    prefix_sums = lengths_to_offsets(np.rint(100 * savings[positions]).astype(np.int64))
    window_ends = np.searchsorted(
        positions, np.minimum(positions + window_words, offsets[text_indices + 1])
    )
    max_savings = np.zeros(len(offsets) - 1)
    np.maximum.at(
        max_savings, text_indices, (prefix_sums[window_ends] - prefix_sums[:-1]) / 100
    )
    return max_savings


def _find_best_threshold(values: np.ndarray, is_toxic: np.ndarray) -> tuple[int, float]:
    """Return the minimum misclassification count and the positive threshold that achieves it."""
    levels = np.unique(np.concatenate([[0], values, [values.max(initial=0) + 1]]))
    thresholds = (levels[1:] + levels[:-1]) / 2
    false_negatives = np.searchsorted(np.sort(values[is_toxic]), thresholds)
    false_positives = np.count_nonzero(~is_toxic) - np.searchsorted(
        np.sort(values[~is_toxic]), thresholds
    )
    return (false_negatives + false_positives).min(), thresholds[
        (false_negatives + false_positives).argmin()
    ]


def _record(
    toxic_counts: np.ndarray, ordinary_counts: np.ndarray, min_purity: float
) -> tuple:
    """Return which count pairs meet ``min_purity`` and their log-likelihood ratios (0 otherwise)."""
    meets_purity = toxic_counts >= min_purity * (toxic_counts + ordinary_counts)
    return meets_purity, meets_purity * _log_likelihood_ratios(
        toxic_counts, ordinary_counts
    )


def _log_likelihood_ratios(counts_a: np.ndarray, counts_b: np.ndarray) -> np.ndarray:
    """Return the log-likelihood ratio of each count pair against the overall class proportions."""
    pair_totals = np.maximum(counts_a + counts_b, 1)
    grand_total = max(counts_a.sum() + counts_b.sum(), 1)
    return sum(
        counts
        * np.log(
            np.maximum(counts, 1) * grand_total / (pair_totals * max(counts.sum(), 1))
        )
        for counts in (counts_a, counts_b)
    )
