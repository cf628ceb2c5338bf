"""Memoization, so expensive work runs once per distinct word instead of once per occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fraudlens.llm.arrays import (
    build_binary_array,
    unpack_binary_array,
    build_list_array,
    unpack_list_array,
)

# Larger chunks contain more duplicate words, which reduces cache lookups.
MEMO_CHUNK_BYTES = 4 * 2**20


class MemoizedFunction:
    """A vectorized function over byte strings that caches up to ``capacity`` bytes of results."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 48 * 2**20
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._keys = pa.array([], pa.binary())
        self._values = compute(self._keys)

    @property
    def known(self) -> pa.Array:
        """The cached keys, in insertion order."""
        return self._keys

    def __call__(self, strings: pa.Array) -> pa.Array:
        if self._keys.nbytes + self._values.nbytes > self._capacity:
            # Evict the newer half, since frequent words tend to be cached first.
            half = len(self._keys) // 2
            self._keys, self._values = self._keys[:half], self._values[:half]
        encoded = strings.dictionary_encode()
        dict_indices = (
            pc.index_in(self._keys, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        missing_keys = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._keys) + np.arange(
            len(missing_keys)
        )
        self._keys = pa.concat_arrays([self._keys, missing_keys])
        self._values = pa.concat_arrays([self._values, self._compute(missing_keys)])
        return self._values.take(cache_indices).take(encoded.indices)


def encode_in_parts(
    texts: pa.Array, can_split: np.ndarray, encode: MemoizedFunction
) -> pa.Array:
    """Split each text into segments, encode them and concatenate their token ids.

    ``can_split[x, y]`` is true if no token can span byte ``x`` followed by byte ``y``.
    """
    data, offsets = unpack_binary_array(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = can_split.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_boundary[offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    ids, id_offsets = unpack_list_array(
        encode(build_binary_array(data, segment_offsets))
    )
    return build_list_array(ids, id_offsets[np.searchsorted(segment_offsets, offsets)])
