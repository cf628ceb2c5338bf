"""Benchmark decontamination: detect exact and approximate copies of benchmark items in documents.

The CGK embedding (Chakraborty, Goldenberg and Koucky) is a random walk over a string: each step
emits the byte at a pointer, and a random table indexed by step and byte decides whether the pointer
advances. Strings with a small edit distance produce walks with a small Hamming distance, so hashes
of randomly sampled steps are likely to collide. A walk starts at every word of the items and the
documents. On a collision, the surrounding item-sized window is verified by exact edit distance.

Walks are short and restart at each word because the distortion of a single walk over a whole item
is quadratic in the number of edits. In text without spaces they restart at each character.
Items too short for walks are matched with a pigeonhole index of their segments instead.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice, pairwise, product, starmap

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, octet_length, pmod, sort_array, xxhash64

from fraudlens.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
)
from fraudlens.llm.edit_distance import fewest_edits
from fraudlens.llm.tasks import (
    Batches,
    iter_chunk_bounds,
    iter_chunks,
    map_batches,
    filter_by_text,
    sanitize_text,
)
from fraudlens.llm.words import (
    SPACE,
    WordSpans,
    is_utf8_char_start,
    normalize_words,
    split_on_whitespace,
)
from fraudlens.workspace import staged

logger = logging.getLogger(__name__)

_LEAKS_TYPE = "array<struct<item_id: long, edits: int>>"
_WALK_BATCH_SIZE = 2**15
_COLLISION_BATCH_SIZE = 2**16
_NGRAM_BATCH_SIZE = 2**18
# In a word of at least this many bytes, a match may start at any character.
_LONG_WORD_BYTES = 32
# Scripts written without spaces use 3+ bytes per UTF-8 character, with a lead byte >= this value.
_UTF8_THREE_BYTE_LEAD = 0xE0
_NUM_TRIALS = 1_000
# Calibration trials use items up to this multiple of the shortest length in their size class.
_TRIAL_SPREAD = 1.25
# Number of sampled steps between filter checks, which prune walks that match no item.
_SAMPLES_PER_FILTER = 4
_NGRAM_SIZE = 4


@dataclass(frozen=True)
class LeakParams:
    """Leak detection settings. A match may edit at most ``edit_share`` of an item's bytes.

    Items of at least ``min_bytes`` are matched by CGK walks. Hash tables are added until they reach
    ``target_recall`` on synthetic copies of the shortest items with the maximum allowed edits; a
    warning is logged if ``max_repetitions`` is not enough. An exact copy is always found if it
    starts a word, or lies in a long word or in a script without spaces. For shorter items, every
    exact or edited copy is found, provided it consists of whole words or lies in such text.
    Each pass over the documents indexes about ``block_bytes`` of items.
    """

    edit_share: float = 0.1
    min_bytes: int = 16
    walk_steps: int = 40
    target_recall: float = 0.995
    max_repetitions: int = 32
    block_bytes: int = 4 * 2**20
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_share < 1
            and self.min_bytes >= 4
            and 2 <= self.walk_steps <= 64
        ):
            raise ValueError(
                "need 0 <= edit_share < 1, min_bytes >= 4 and 2 <= walk_steps <= 64"
            )


DEFAULT_LEAK_PARAMS = LeakParams()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, params: LeakParams = DEFAULT_LEAK_PARAMS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``leaks``, the ``item_id`` and ``edits`` of every match.

    Texts and items are compared as lowercase UTF-8, with each run of punctuation and whitespace
    collapsed to one space. Null or empty texts and items never match, and duplicate items count
    once. Duplicate documents, and documents or items with a null id, get no special handling.
    """

    def append_leaks(df: DataFrame, index: ItemIndex) -> DataFrame:
        def search_partition(batches: Batches) -> Iterator[Sequence]:
            for chunk in iter_chunks(batches):
                matches = zip(chunk["leaks"].to_pylist(), index.leaks(chunk["text"]))
                leaks = [
                    [tuple(leak.values()) for leak in old] + new for old, new in matches
                ]
                yield chunk["doc_id"], chunk["text"], leaks

        return map_batches(
            df, search_partition, f"doc_id long, text string, leaks {_LEAKS_TYPE}"
        )

    input_df = docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        array().cast(_LEAKS_TYPE).alias("leaks"),
    )
    leaks_df = _apply_index_by_block(input_df, append_leaks, benchmark, params)
    return leaks_df.select("doc_id", sort_array("leaks").alias("leaks"))


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, params: LeakParams = DEFAULT_LEAK_PARAMS
) -> DataFrame:
    """Return the rows for which ``find_leaks`` reports no match, with all columns unchanged."""

    def drop_matches(df: DataFrame, index: ItemIndex) -> DataFrame:
        return filter_by_text(
            df, lambda: lambda texts: [not leaks for leaks in index.leaks(texts)]
        )

    return _apply_index_by_block(docs, drop_matches, benchmark, params)


def _apply_index_by_block(
    df: DataFrame, transform: Callable, benchmark: DataFrame, params: LeakParams
) -> DataFrame:
    """Apply ``transform`` once per block of items, so only one index is in memory at a time."""
    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / params.block_bytes)

    def build_index(block: int) -> ItemIndex:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        return ItemIndex(block_items.toArrow().sort_by("text"), params)

    initial_df = transform(df, build_index(0))
    return reduce(
        lambda acc, block: transform(staged(acc), build_index(block)),
        range(1, num_blocks),
        initial_df,
    )


class _WalkHashTable:
    """An LSH table of the items, keyed by a hash of the sampled steps of one CGK random walk."""

    def __init__(
        self, items: WordSpans, item_mask: np.ndarray, steps: int, rng
    ) -> None:
        self._moves = rng.integers(0, 2, (steps, 256))
        self._sampled = rng.permutation(steps) < steps // 2
        starts, (begins, ends) = _find_walk_starts(items), _text_bounds(items)
        item_indices = np.searchsorted(begins, starts, "right") - 1
        starts = starts[item_mask[item_indices]]
        item_indices = item_indices[item_mask[item_indices]]
        self._sieve = np.zeros(16 << len(starts).bit_length(), np.uint8)
        _, hashes, walk_ends = self._walk(_pad_bytes(items.data), starts, learn=True)
        in_bounds = np.flatnonzero(walk_ends <= ends[item_indices])
        order = in_bounds[np.argsort(hashes[in_bounds], kind="stable")]
        # Deduplicate repeated hashes within an item, keeping the first and last offset.
        runs = run_offsets(hashes[order], item_indices[order])
        first = order[runs[:-1]]
        last = order[runs[1:] - 1]
        offsets_in_item = starts - begins[item_indices]
        self._hashes = hashes[first]
        self._entries = np.stack(
            [item_indices[first], offsets_in_item[first], offsets_in_item[last]]
        )

    def collisions(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield hash collisions as arrays of walk start, item, and first and last offset in it.

        Results come in bounded batches, since all items of a benchmark may share a phrase.
        """
        for batch_start in range(0, len(starts), _WALK_BATCH_SIZE):
            active_starts, hashes, _ = self._walk(
                data, starts[batch_start : batch_start + _WALK_BATCH_SIZE]
            )
            low = np.searchsorted(self._hashes, hashes)
            counts = np.searchsorted(self._hashes, hashes, "right") - low
            for batch in starmap(
                slice, iter_chunk_bounds(counts, _COLLISION_BATCH_SIZE)
            ):
                matches = concat_ranges(low[batch], counts[batch])
                yield np.repeat(active_starts[batch], counts[batch]), *self._entries[
                    :, matches
                ]

    def _walk(self, data: np.ndarray, starts: np.ndarray, learn: bool = False) -> tuple:
        """Return the starts, hashes and end positions of the walks that pass the Bloom filter.

        With ``learn``, the walks are added to the filter, so all of them pass.
        """
        pointers = starts.copy()
        hashes = np.zeros(len(starts), np.uint64)
        shift = np.uint64(65 - len(self._sieve).bit_length())
        num_samples = 0
        for moves, is_sampled in zip(self._moves, self._sampled):
            symbols = data.take(pointers)
            pointers += moves.take(symbols)
            if not is_sampled:
                continue
            hashes += symbols
            hashes *= GOLDEN_RATIO_64
            num_samples += 1
            if num_samples % _SAMPLES_PER_FILTER == 0:
                slots = (hashes >> shift).view(np.int64)
                filter_bit = np.uint8(1 << num_samples // _SAMPLES_PER_FILTER - 1)
                if learn:
                    self._sieve[slots] |= filter_bit
                active = np.flatnonzero(self._sieve.take(slots) & filter_bit != 0)
                starts = starts[active]
                pointers = pointers[active]
                hashes = hashes[active]
        return starts, hashes, pointers


class _PigeonholeIndex:
    """An index of short items, each split into ``max_edits + 1`` segments so one must match."""

    def __init__(
        self, texts: Sequence[bytes], max_edits: np.ndarray, item_mask: np.ndarray
    ) -> None:
        spans = {}
        for item in np.flatnonzero(item_mask).tolist():
            text, edit_budget = texts[item].decode("latin-1"), int(max_edits[item])
            for start, end in pairwise(
                len(text) * n // (edit_budget + 1) for n in range(edit_budget + 2)
            ):
                # Possible begin and end offsets of a match, relative to the segment's last byte.
                spans.setdefault(text[start:end], []).extend(
                    (item, 1 - end + left, 1 - end + len(text) + right)
                    for left, right in product(
                        range(-edit_budget, edit_budget + 1), repeat=2
                    )
                    if abs(left) + abs(right) <= edit_budget
                )
        self._automaton = ahocorasick.Automaton()
        for segment_id, segment in enumerate(spans):
            self._automaton.add_word(segment, segment_id)
        self._automaton.make_automaton()
        self._offsets = lengths_to_offsets(
            [len(segment_spans) for segment_spans in spans.values()]
        )
        self._spans = np.concatenate(list(spans.values())).T

    def candidates(self, words: WordSpans) -> Iterator[list[int]]:
        """Yield ``[text, item, begin, end]`` for each word-aligned span around a segment match."""
        (is_word_start, is_word_end), (begins, ends) = _find_word_boundaries(
            words
        ), _text_bounds(words)
        hits = self._automaton.iter(words.data.tobytes().decode("latin-1"))
        while hit_batch := list(islice(hits, _COLLISION_BATCH_SIZE)):
            hit_ends, segment_ids = np.array(hit_batch).T
            low = self._offsets[segment_ids]
            counts = self._offsets[segment_ids + 1] - low
            for batch in starmap(
                slice, iter_chunk_bounds(counts, _COLLISION_BATCH_SIZE)
            ):
                item, begin_offset, end_offset = self._spans[
                    :, concat_ranges(low[batch], counts[batch])
                ]
                hit_end = np.repeat(hit_ends[batch], counts[batch])
                text_idx = np.searchsorted(begins, hit_end, "right") - 1
                begin = np.maximum(hit_end + begin_offset, begins[text_idx])
                end = np.minimum(hit_end + end_offset, ends[text_idx])
                is_valid = is_word_start.take(begin, mode="clip") & is_word_end.take(
                    end, mode="clip"
                )
                is_valid &= begin < end
                yield from np.stack([text_idx, item, begin, end], axis=1)[
                    is_valid
                ].tolist()


class ItemIndex:
    """A search index over one block of benchmark items.

    ``recall`` is the lowest calibration recall across the item size classes.
    """

    def __init__(self, items: pa.Table, params: LeakParams) -> None:
        words = normalize_words(items["text"].combine_chunks())
        begins, ends = _text_bounds(words)
        self._ids = items["item_id"].to_pylist()
        self._lengths = ends - begins
        self._texts = [
            words.data[begin:end].tobytes() for begin, end in zip(begins, ends)
        ]
        self._allowed = np.floor(self._lengths * params.edit_share + 1e-9).astype(
            np.int64
        )
        self._grams = np.zeros(8 << len(words.data).bit_length(), bool)
        item_indices = np.arange(len(begins))
        self._grams[
            self._gram_slots(_pad_bytes(words.data), item_indices, begins, ends)
        ] = True

        rng = np.random.default_rng(params.seed)
        is_long_enough = self._lengths >= params.min_bytes
        size_classes = 2 ** np.log2(np.maximum(self._lengths, 1)).astype(np.int64)
        steps = np.minimum(size_classes * 3 // 4, params.walk_steps)
        self.repetitions, self.recall = [], 1.0
        for class_steps in np.unique(steps[is_long_enough]):
            self._calibrate(
                words, is_long_enough & (steps == class_steps), class_steps, params, rng
            )
        is_short = ~is_long_enough & (self._lengths > 0)
        self._pieces = (
            _PigeonholeIndex(self._texts, self._allowed, is_short)
            if is_short.any()
            else None
        )
        if self._pieces:
            logger.warning(
                "%d items are so short that they may match by chance", is_short.sum()
            )

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return, for each text, the id and minimum edit distance of every matching item."""
        words = normalize_words(texts)
        matches = [{} for _ in range(len(texts))]
        for text_idx, item, begin, end in self._windows(
            words, self.repetitions
        ).T.tolist():
            edits = fewest_edits(self._texts[item], words.data[begin:end].tobytes())
            if edits <= matches[text_idx].get(item, self._allowed[item]):
                matches[text_idx][item] = edits
        for text_idx, item, begin, end in (
            self._pieces.candidates(words) if self._pieces else ()
        ):
            max_edits = matches[text_idx].get(item, self._allowed[item])
            edits = _bounded_edit_distance(
                self._texts[item], words.data[begin:end].tobytes(), max_edits
            )
            if edits <= max_edits:
                matches[text_idx][item] = edits
        return [
            [(self._ids[item], edits) for item, edits in leaks.items()]
            for leaks in matches
        ]

    def _calibrate(
        self,
        words: WordSpans,
        item_mask: np.ndarray,
        steps: int,
        params: LeakParams,
        rng,
    ) -> None:
        """Add hash tables for the selected items until recall on edited copies meets the target.

        Trials use the shortest items, which have the fewest walks that can collide.
        """
        is_trial_item = item_mask & (
            self._lengths <= _TRIAL_SPREAD * self._lengths[item_mask].min()
        )
        source_items = np.resize(
            rng.permutation(np.flatnonzero(is_trial_item)), _NUM_TRIALS
        )
        copies = [
            _apply_random_edits(self._texts[item], self._allowed[item], rng)
            for item in source_items
        ]
        data = np.frombuffer(b"".join(copies), np.uint8)
        trials = split_on_whitespace(
            data, lengths_to_offsets([len(copy) for copy in copies])
        )
        detected = np.zeros(_NUM_TRIALS, bool)
        for _ in range(params.max_repetitions):
            self.repetitions.append(_WalkHashTable(words, item_mask, steps, rng))
            trial, item, _, _ = self._windows(trials, self.repetitions[-1:])
            detected[trial[item == source_items[trial]]] = True
            if detected.mean() >= params.target_recall:
                break
        else:
            logger.warning(
                "walks of %d steps find only %.3f of edited items",
                steps,
                detected.mean(),
            )
        self.recall = min(self.recall, float(detected.mean()))

    def _windows(
        self, words: WordSpans, hash_tables: Sequence[_WalkHashTable]
    ) -> np.ndarray:
        """Return candidate match windows, one ``(text, item, begin, end)`` column per window."""
        data, starts, (begins, ends) = (
            _pad_bytes(words.data),
            _find_walk_starts(words),
            _text_bounds(words),
        )
        candidates = [np.zeros((4, 0), np.int64)]
        for hash_table in hash_tables:
            for position, item, first_offset, last_offset in hash_table.collisions(
                data, starts
            ):
                text_idx = np.searchsorted(begins, position, "right") - 1
                max_edits = self._allowed[item]
                begin = np.maximum(position - last_offset - max_edits, begins[text_idx])
                end = np.minimum(
                    position - first_offset + self._lengths[item] + max_edits,
                    ends[text_idx],
                )
                candidates += self._sifted(
                    data, _merged(np.stack([text_idx, item, begin, end]), len(data))
                )
        return _merged(np.concatenate(candidates, axis=1), len(data))

    def _sifted(self, data: np.ndarray, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of the windows that share enough n-grams with their item.

        One edit changes at most ``_NGRAM_SIZE`` n-grams, so this filter has no false negatives.
        """
        for low, high in iter_chunk_bounds(windows[3] - windows[2], _NGRAM_BATCH_SIZE):
            _, item, begin, end = batch = windows[:, low:high]
            ngram_hits = self._grams[self._gram_slots(data, item, begin, end)]
            min_hits = self._lengths[item] + 1 - _NGRAM_SIZE * (self._allowed[item] + 1)
            yield batch[
                :,
                row_sums(ngram_hits, lengths_to_offsets(end - begin), np.int64)
                >= min_hits,
            ]

    def _gram_slots(self, data, item_indices, begins, ends) -> np.ndarray:
        """Return the slot of every n-gram starting in each range, hashed with that range's item."""
        ngrams = np.ndarray(
            len(data) - _NGRAM_SIZE, f"<u{_NGRAM_SIZE}", data, strides=(1,)
        )
        keys = (
            np.repeat(item_indices << 8 * _NGRAM_SIZE, ends - begins)
            + ngrams[concat_ranges(begins, ends - begins)]
        )
        shift = np.uint64(65 - len(self._grams).bit_length())
        return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> shift).view(np.int64)


def _merged(windows: np.ndarray, data_size: int) -> np.ndarray:
    """Merge the overlapping windows of each item. All offsets must be less than ``data_size``."""
    text_idx, item, begin, end = windows[
        :, np.argsort(windows[1] * data_size + windows[2])
    ]
    max_end = np.maximum.accumulate(item * data_size + end)
    is_boundary = np.ones(len(item) + 1, bool)
    is_boundary[1:-1] = (item * data_size + begin)[1:] > max_end[:-1]
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    return np.stack(
        [
            text_idx[is_first],
            item[is_first],
            begin[is_first],
            max_end[is_last] % data_size,
        ]
    )


def _find_walk_starts(words: WordSpans) -> np.ndarray:
    """Return the offset of each word, and of each character where words are not space-delimited."""
    is_start = words.data >= _UTF8_THREE_BYTE_LEAD
    is_long_word = words.lengths >= _LONG_WORD_BYTES
    long_word_positions = concat_ranges(
        words.starts[is_long_word], words.lengths[is_long_word]
    )
    is_start[long_word_positions] = is_utf8_char_start(words.data[long_word_positions])
    is_start[words.starts] = True
    return np.flatnonzero(is_start)


def _find_word_boundaries(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the byte offsets where a word may start and where one may end (exclusive)."""
    is_space = words.data == SPACE
    is_boundary = is_space.copy()
    char_starts = np.flatnonzero(is_utf8_char_start(words.data))
    is_boundary[
        char_starts[1:][words.data[char_starts[:-1]] >= _UTF8_THREE_BYTE_LEAD]
    ] = True
    is_boundary[_find_walk_starts(words)] = True
    return is_boundary & ~is_space, is_boundary & ~np.roll(is_space, 1)


def _bounded_edit_distance(item: bytes, candidate: bytes, max_edits: int) -> int:
    """Return the edit distance from ``item`` to the whole ``candidate``, exact up to ``max_edits``.

    Both are padded with more sentinel bytes than ``max_edits`` can remove, which anchors the ends.
    """
    prefix = b"\xfe" * int(max_edits + 1)
    suffix = b"\xff" * int(max_edits + 1)
    return fewest_edits(prefix + item + suffix, prefix + candidate + suffix)


def _text_bounds(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the begin and end offsets of each text, excluding its trailing space."""
    bounds = np.append(words.starts, len(words.data))[words.offsets]
    return bounds[:-1], np.maximum(bounds[1:] - 1, bounds[:-1])


def _pad_bytes(data: np.ndarray) -> np.ndarray:
    """Zero-pad ``data`` so that the longest walk from its last byte stays in bounds."""
    return np.concatenate([data, np.zeros(64, np.uint8)])


def _apply_random_edits(text: bytes, num_edits: int, rng) -> bytes:
    """Apply ``num_edits`` random insertions, deletions or substitutions, and append a space."""
    positions = np.sort(rng.choice(len(text), num_edits, replace=False)).tolist()
    edited = bytearray(text[: min(positions, default=len(text))])
    for position, next_position in pairwise([*positions, len(text)]):
        random_byte = bytes([text[rng.integers(len(text))]])
        edited += (random_byte + text[position : position + 1], b"", random_byte)[
            rng.integers(3)
        ]
        edited += text[position + 1 : next_position]
    return bytes(edited) + b" "
