"""Exact substring deduplication: remove every long substring that repeats in a corpus.

A *window* is a substring of the minimum length. Its *anchor* (minimizer) is the smallest hash of
a shorter substring within it, so identical windows always have the same anchor. Consecutive
windows with the same anchor form a *fragment*, and only fragments sharing an anchor are compared.

Duplicate fragments are counted first, so their bytes are shuffled only once. Each task computes
the Burrows-Wheeler transform of its anchors' fragments shard by shard, merges the transforms, and
finds repeated windows from the longest common prefix (LCP) array. A skewed anchor, with too many
distinct fragments for one task, is split by re-fragmenting them with longer anchors.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from fraudlens.llm.arrays import (
    GOLDEN_RATIO_64,
    build_binary_array,
    unpack_binary_array,
    sliding_uint64,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from fraudlens.llm.bwt import merge, encode_symbols, transform
from fraudlens.llm.tasks import (
    Batches,
    iter_chunk_bounds,
    iter_chunks,
    map_batches,
    map_groups,
    sanitize_text,
)
from fraudlens.operators.skew import lookup_side
from fraudlens.workspace import staged

_WINDOW_BATCH_SIZE = 2**15
_SHARD_BYTES = 2**15
_MERGE_BYTES = 2**18


@dataclass(frozen=True)
class RepeatParams:
    """Parameters for substring deduplication.

    ``min_bytes`` is the minimum length of a repeat. An anchor is split if its distinct fragments
    total more than ``crowd_bytes``, which bounds task memory without affecting the result.
    """

    min_bytes: int = 400
    crowd_bytes: int = 2**20

    def __post_init__(self) -> None:
        if not 1 <= self.min_bytes <= 2**16:
            raise ValueError("min_bytes must be from 1 to 65,536")

    @property
    def anchor_lengths(self) -> list[int]:
        """Anchor lengths in ascending order. At the longest, each window is its own fragment."""
        window_size = self.min_bytes
        return sorted(
            {
                window_size - window_size * 3 // 4,
                window_size - window_size // 25,
                window_size,
            }
        )


DEFAULT_REPEAT_PARAMS = RepeatParams()


def remove_repeats(
    docs: DataFrame, params: RepeatParams = DEFAULT_REPEAT_PARAMS
) -> DataFrame:
    """Remove repeated substrings, returning ``doc_id``, ``n_bytes``, ``spans`` and ``kept``.

    A byte is removed if it lies in a substring of ``params.min_bytes`` that also occurs at another
    position in any text. All occurrences are removed, including the first. The removed ``spans``
    are maximal, use zero-based UTF-8 byte offsets, and have an exclusive ``end``. They may split a
    character, so the remaining content in ``kept`` is binary. Null text is treated as empty. Each
    row counts as a separate document, including duplicate rows and rows with a null ``doc_id``.
    """
    key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")
    strings = docs.select(key, sanitize_text().cast("binary").alias("data"))
    spans = _find_repeated_spans(strings, params.anchor_lengths, params)
    doc_spans = spans.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("spans")
    )

    def strip_spans(batches: Batches) -> Iterator[Sequence]:
        for chunk in iter_chunks(batches, "data"):
            yield chunk["key"].field("doc_id"), *_remove_spans(
                chunk["data"], chunk["spans"]
            )

    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_batches(
        strings.join(lookup_side(doc_spans), "key", "left"), strip_spans, schema
    )


def _find_repeated_spans(
    strings: DataFrame, anchor_lengths: Sequence[int], params: RepeatParams
) -> DataFrame:
    """Return spans (``key``, ``start``, ``end``) that together cover all repeated windows."""
    anchor_length, *remaining_lengths = anchor_lengths
    fragments = staged(_extract_fragments(strings, params.min_bytes, anchor_length))
    shared_anchors = staged(
        fragments.groupBy("anchor").agg(_may_repeat().alias("shared")).filter("shared")
    )
    fragments = staged(fragments.join(shared_anchors, "anchor", "left_semi"))
    distinct_fragments = staged(
        fragments.groupBy("anchor", "digest", "size", "periodic").agg(
            count("*").alias("copies"), F.min(struct("key", "start")).alias("source")
        )
    )
    candidates = staged(_fetch_candidate_fragments(strings, distinct_fragments))

    is_skewed = col("crowd") > params.crowd_bytes if remaining_lengths else lit(False)
    duplicate_spans = distinct_fragments.filter(col("copies") > 1).select(
        "digest", lit(0), "size"
    )
    spans = _find_merged_spans(candidates.filter(~is_skewed), params.min_bytes).union(
        duplicate_spans
    )
    skewed_fragments = candidates.filter(is_skewed).select(
        col("digest").alias("key"), "data"
    )
    if not skewed_fragments.isEmpty():
        spans = spans.union(
            _find_repeated_spans(skewed_fragments, remaining_lengths, params)
        )
    return fragments.join(staged(spans), "digest").selectExpr(
        "key", "start + low AS start", "start + high AS end"
    )


def _may_repeat() -> Column:
    """Return an aggregate testing whether an anchor's fragments may contain a repeated window."""
    return (count("*") > 1) | bool_or("periodic")


def _extract_fragments(
    strings: DataFrame, window_size: int, anchor_length: int
) -> DataFrame:
    """Return the location, ``anchor`` and 128-bit ``digest`` of every fragment.

    A window can repeat within a single fragment only if the fragment is ``periodic``, meaning the
    bytes covered by all of its windows occur in it again.
    """

    def extract_partition(batches: Batches) -> Iterator[Sequence]:
        for chunk in iter_chunks(batches, "data"):
            data, offsets = unpack_binary_array(chunk["data"])
            row_idx, starts, sizes, anchors = _fragment_bounds(
                data, offsets, window_size, anchor_length
            )
            raw = data.tobytes()
            bounds = zip(starts.tolist(), (starts + sizes).tolist())
            digests, periodic = [], []
            for start, end in bounds:
                last_start = end - window_size
                digests.append(xxh3_128_digest(raw[start:end]))
                periodic.append(
                    raw.find(raw[last_start : start + window_size], last_start + 1, end)
                    >= 0
                )
            locations = chunk["key"].take(row_idx), starts - offsets[row_idx], sizes
            yield *locations, anchors, digests, periodic

    key_type = strings.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, start int, size int, anchor long, digest binary, periodic boolean"
    return map_batches(strings, extract_partition, schema)


def _fetch_candidate_fragments(
    strings: DataFrame, distinct_fragments: DataFrame
) -> DataFrame:
    """Fetch the bytes of each distinct fragment whose anchor may still have undetected repeats."""
    unresolved_anchors = (
        distinct_fragments.groupBy("anchor")
        .agg(
            (_may_repeat() & (F.min("copies") == 1)).alias("open"),
            F.sum("size").alias("crowd"),
        )
        .filter("open")
    )
    request = struct("anchor", "crowd", "digest", "source.start", "size")
    requests_by_key = (
        distinct_fragments.join(staged(unresolved_anchors), "anchor")
        .groupBy("source.key")
        .agg(collect_list(request).alias("requests"))
    )

    def slice_fragments(batches: Batches) -> Iterator[Sequence]:
        for chunk in iter_chunks(batches, "data"):
            data, offsets = unpack_binary_array(chunk["data"])
            *metadata, starts, sizes = chunk["requests"].flatten().flatten()
            starts = starts.to_numpy() + _element_row_offsets(
                chunk["requests"], offsets
            )
            sizes = sizes.to_numpy()
            yield *metadata, build_binary_array(
                data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
            )

    schema = "anchor long, crowd long, digest binary, data binary"
    return map_batches(
        strings.join(lookup_side(requests_by_key), "key"), slice_fragments, schema
    )


def _find_merged_spans(fragments: DataFrame, window_size: int) -> DataFrame:
    """Return the spans ``[low, high)`` of each fragment in which every window is repeated."""

    def find_spans(
        batch: pa.RecordBatch, group_offsets: np.ndarray
    ) -> Iterator[Sequence]:
        group_sizes = np.diff(unpack_binary_array(batch["data"])[1][group_offsets])
        for group_start, group_end in iter_chunk_bounds(group_sizes, _MERGE_BYTES):
            # Spread similar fragments round-robin so that suffixes within a shard diverge early.
            indices = np.arange(group_offsets[group_start], group_offsets[group_end])
            num_shards = group_sizes[group_start:group_end].sum() // _SHARD_BYTES + 1
            reordered = batch.take(indices[np.argsort(indices % num_shards)])
            symbols, offsets = encode_symbols(*unpack_binary_array(reordered["data"]))
            shards = [
                transform(symbols[offsets[low] : offsets[high]], offsets[low])
                for low, high in iter_chunk_bounds(np.diff(offsets), _SHARD_BYTES)
            ]
            merged, lcp = merge(shards, window_size)
            matches_previous = lcp >= window_size
            starts = np.sort(
                merged.positions[matches_previous | np.roll(matches_previous, -1)]
            )
            runs = run_offsets(starts - np.arange(len(starts)))
            low, high = starts[runs[:-1]], starts[runs[1:] - 1] + window_size
            row_idx = np.searchsorted(offsets, low, "right") - 1
            yield reordered["digest"].take(row_idx), low - offsets[
                row_idx
            ], high - offsets[row_idx]

    schema = "digest binary, low int, high int"
    return map_groups(fragments.drop("crowd"), ["anchor"], find_spans, schema)


def _fragment_bounds(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return each fragment's row index, start, size and anchor. Fragments partition the windows."""
    run_starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    for low in range(0, len(data) - window_size + 1, _WINDOW_BATCH_SIZE):
        minimizers = _compute_minimizers(
            data[low : low + _WINDOW_BATCH_SIZE + window_size - 1],
            window_size,
            anchor_length,
        )
        batch_run_starts = run_offsets(minimizers)[:-1]
        run_starts.append(low + batch_run_starts)
        anchors.append(minimizers[batch_run_starts])
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)

    splits = np.union1d(run_starts[run_offsets(anchors)[:-1]], offsets)
    row_idx = np.searchsorted(offsets, splits[:-1], "right") - 1
    run_ends = np.minimum(splits[1:], offsets[row_idx + 1] - window_size + 1)
    # Periodic text can keep the same anchor indefinitely, so split long runs.
    max_windows = window_size - anchor_length + 1
    fragment_counts = (
        np.maximum(run_ends - splits[:-1] + max_windows - 1, 0) // max_windows
    )
    starts = np.repeat(splits[:-1], fragment_counts) + max_windows * concat_ranges(
        0, fragment_counts
    )
    sizes = (
        np.minimum(np.repeat(run_ends, fragment_counts) - starts, max_windows)
        + window_size
        - 1
    )
    anchors = anchors[np.searchsorted(run_starts, starts, "right") - 1]
    return np.repeat(row_idx, fragment_counts), starts, sizes, anchors


def _compute_minimizers(
    data: np.ndarray, window_size: int, anchor_length: int
) -> np.ndarray:
    """Return each window's minimum hash over its substrings of ``anchor_length`` bytes."""
    initial_width = 8 if anchor_length >= 8 else 1
    hashes = (sliding_uint64(data)[:-7] if initial_width == 8 else data).astype(
        np.uint64
    )
    for shift in _iter_doubling_shifts(initial_width, anchor_length):
        mixed = hashes[:-shift] * GOLDEN_RATIO_64
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[shift:]
        hashes = mixed
    for shift in _iter_doubling_shifts(1, window_size - anchor_length + 1):
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
    return hashes.view(np.int64)


def _iter_doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the doubling shifts that grow a sliding window from ``width`` to ``target_width``."""
    while width < target_width:
        yield (shift := min(width, target_width - width))
        width += shift


def _remove_spans(strings: pa.Array, spans: pa.Array) -> tuple:
    """Return the original size, merged spans and remaining bytes of each string."""
    data, offsets = unpack_binary_array(strings)
    # Leave a gap after each string so that spans from adjacent rows are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    base_offsets = _element_row_offsets(spans, padded_offsets)
    starts, ends = (
        np.sort(bound.to_numpy() + base_offsets) for bound in spans.flatten().flatten()
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]

    row_idx = np.searchsorted(padded_offsets, starts, "right") - 1
    span_offsets = np.searchsorted(starts, padded_offsets)
    bounds = [starts - padded_offsets[row_idx], ends - padded_offsets[row_idx]]
    merged_spans = build_list_array(
        pa.StructArray.from_arrays(bounds, ["start", "end"]), span_offsets
    )
    remaining_data = np.delete(data, concat_ranges(starts - row_idx, ends - starts))
    remaining_offsets = offsets - lengths_to_offsets(ends - starts)[span_offsets]
    return (
        np.diff(offsets),
        merged_spans,
        build_binary_array(remaining_data, remaining_offsets),
    )


def _element_row_offsets(lists: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return the parent row's offset for each list element."""
    return np.repeat(offsets[:-1], lists.value_lengths().fill_null(0).to_numpy())
