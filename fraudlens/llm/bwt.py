"""Build and merge Burrows-Wheeler transforms (BWTs) of string collections.

Strings are slices of UTF-8 text, which never contains byte 255, so each byte is incremented to
reserve 0 as the terminator. Terminators compare as distinct: that of an earlier string sorts first.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fraudlens.llm.arrays import sliding_uint64, run_offsets

END_SYMBOL = 0

# Sort keys pack either two ranks or the initial prefix, followed by a position of this many bits.
_POSITION_BITS = 21
_INITIAL_PREFIX_LENGTH = 5


class BwtResult(NamedTuple):
    """The preceding symbol (BWT) and start position (suffix array) of each sorted suffix."""

    preceding: np.ndarray
    positions: np.ndarray


def encode_symbols(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode strings as terminated symbol sequences, with offsets that include the terminators."""
    return np.insert(data + np.uint8(1), offsets[1:], END_SYMBOL), offsets + np.arange(
        len(offsets)
    )


def transform(symbols: np.ndarray, base_offset: int = 0) -> BwtResult:
    """Compute the BWT of one shard by prefix doubling; positions start at ``base_offset``."""
    if len(symbols) >> _POSITION_BITS:
        raise ValueError(f"a shard must have fewer than 2 ** {_POSITION_BITS} symbols")
    slots = np.arange(len(symbols))
    terminators = np.flatnonzero(symbols == END_SYMBOL)
    suffix_lengths = np.repeat(terminators, np.diff(terminators, prepend=-1)) - slots
    excess_bits = 8 * np.maximum(_INITIAL_PREFIX_LENGTH - suffix_lengths, 0)
    prefixes = (
        sliding_uint64(symbols).byteswap() >> np.uint64(64 - 8 * _INITIAL_PREFIX_LENGTH)
    ).view(np.int64)

    suffix_array = np.empty_like(slots)
    ranks = np.empty_like(slots)
    keys = prefixes >> excess_bits << excess_bits
    tied = slots
    depth = _INITIAL_PREFIX_LENGTH
    while len(tied):
        keys = np.sort(keys << _POSITION_BITS | tied)
        suffix_array[slots] = tied = keys & (1 << _POSITION_BITS) - 1
        # A suffix that has reached its terminator is unique, so keep its position in the key.
        runs = run_offsets(keys - tied * (suffix_lengths[tied] >= depth))
        run_lengths = np.diff(runs)
        ranks[tied] = np.repeat(slots[runs[:-1]], run_lengths)
        still_tied = np.flatnonzero(np.repeat(run_lengths > 1, run_lengths))
        slots, tied = slots[still_tied], tied[still_tied]
        keys = ranks[tied] << _POSITION_BITS | ranks[tied + depth]
        depth *= 2
    return BwtResult(
        symbols[suffix_array - 1], (suffix_array + base_offset).astype(np.int32)
    )


def merge(shards: Sequence[BwtResult], depth: int) -> tuple[BwtResult, np.ndarray]:
    """Merge BWTs so that their suffixes are sorted by the first ``depth`` symbols.

    Also returns the longest common prefix (LCP) length of each suffix and its predecessor, capped
    at ``depth``. The original text is not read.

    After ``h`` steps the interleave consists of blocks of suffixes with the same first ``h``
    symbols. Applying the last-to-first (LF) mapping to the rows, ordered by preceding symbol,
    refines it by one symbol, and a boundary created in step ``h`` marks an LCP of ``h`` (Holt and
    McMillan; Egidi and Manzini). Only rows in newly split blocks can split another block, so each
    step visits only those rows.
    """
    preceding = np.concatenate([shard.preceding for shard in shards])
    lf_mapping = _last_to_first(shards)
    symbol_order = np.argsort(preceding, kind="stable")
    rows = lf_mapping[symbol_order]
    first_symbols = preceding[symbol_order]

    # A block's ID is its end offset in the interleave, so the remainder of a split keeps its ID.
    boundaries = run_offsets(first_symbols, rows * (first_symbols == END_SYMBOL))
    row_to_block = np.empty(len(rows), np.int32)
    block_starts = np.empty(len(rows) + 1, np.int32)
    lcp = np.full(len(rows) + 1, depth, np.int32)
    row_to_block[rows] = block_ids = np.repeat(boundaries[1:], np.diff(boundaries))
    block_starts[boundaries[1:]], lcp[boundaries] = boundaries[:-1], 0

    for step in range(1, depth):
        symbols = preceding.take(rows)
        order = np.argsort(symbols, kind="stable")[
            len(rows) - np.count_nonzero(symbols) :
        ]
        if not len(order):
            break
        rows = lf_mapping.take(rows.take(order))
        source_blocks = block_ids.take(order)
        parent_blocks = row_to_block.take(rows)

        # The mapped rows form new blocks at the start of their parent blocks.
        runs = run_offsets(parent_blocks, source_blocks)
        sizes = np.diff(runs)
        parent_blocks = parent_blocks[runs[:-1]]
        parent_runs = run_offsets(parent_blocks)
        split_blocks = parent_blocks[parent_runs[:-1]]
        ends = runs[1:] + np.repeat(
            block_starts[split_blocks] - runs[parent_runs[:-1]], np.diff(parent_runs)
        )
        block_starts[split_blocks] = ends[parent_runs[1:] - 1]
        block_starts[ends] = ends - sizes
        is_new = ends != parent_blocks
        lcp[ends[is_new]] = step
        rows = rows[np.repeat(is_new, sizes)]
        block_ids = np.repeat(ends[is_new], sizes[is_new])
        row_to_block[rows] = block_ids

    interleave = (
        np.sort(row_to_block.astype(np.int64) << 32 | np.arange(len(row_to_block)))
        & 0xFFFFFFFF
    )
    positions = np.concatenate([shard.positions for shard in shards])
    return BwtResult(preceding[interleave], positions[interleave]), lcp[:-1]


def _last_to_first(shards: Sequence[BwtResult]) -> np.ndarray:
    """Map each row of the concatenated shards to the row whose suffix starts one symbol earlier."""
    lf_mapping = np.empty(sum(len(shard.preceding) for shard in shards), np.int32)
    offset = 0
    for preceding, _ in shards:
        lf_mapping[offset + np.argsort(preceding, kind="stable")] = np.arange(
            offset, offset + len(preceding)
        )
        offset += len(preceding)
    return lf_mapping
