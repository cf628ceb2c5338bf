"""Vectorized word tokenization for batches of texts inside a task."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fraudlens.llm.arrays import unpack_binary_array, hash_spans

SPACE = ord(" ")


class WordSpans(NamedTuple):
    """Words as spans of ``data``; text ``i`` has the words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | _in_char_range(data, "\t", "\r")


def is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data >> 6 != 0b10


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Return the bytes with A-Z converted to lowercase."""
    return data + _in_char_range(data, "A", "Z").view(np.uint8) * np.uint8(32)


def split_on_whitespace(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Split each text into words on ASCII whitespace."""
    is_word_byte = ~is_whitespace(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
    return WordSpans(data, starts, ends - starts, np.searchsorted(starts, offsets))


def normalize_words(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase words, each followed by exactly one space.

    The separators are all non-alphanumeric ASCII characters, plus Unicode punctuation and spaces.
    """
    data, offsets = unpack_binary_array(pc.utf8_lower(texts))
    data = np.insert(data, offsets[1:], SPACE)
    offsets = offsets + np.arange(len(offsets))
    is_word_byte = _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9")
    non_ascii_indices = np.flatnonzero(data > 127)
    is_word_byte[non_ascii_indices] = ~_is_separator(data[non_ascii_indices])
    is_terminator = np.zeros(len(data), bool)
    is_terminator[1:] = is_word_byte[:-1] & ~is_word_byte[1:]
    terminator_indices = np.flatnonzero(is_terminator)
    data[terminator_indices] = SPACE
    data = data[is_word_byte | is_terminator]
    ends = np.flatnonzero(data == SPACE)
    lengths = np.diff(ends, prepend=-1) - 1
    return WordSpans(
        data, ends - lengths, lengths, np.searchsorted(terminator_indices, offsets)
    )


def _is_separator(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in punctuation or space characters. Requires valid UTF-8."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
    unique_code_points = np.flatnonzero(np.bincount(code_points)).tolist()
    separators = [
        code
        for code in unique_code_points
        if unicodedata.category(chr(code))[0] in "PZ"
    ]
    return np.isin(code_points, separators)[np.cumsum(is_utf8_char_start(data)) - 1]


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)
