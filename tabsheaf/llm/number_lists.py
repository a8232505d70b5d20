"""Serialize lists of numbers as one binary value each, in a layout suited to shuffle compression.

Values use byte stream split encoding: the first byte of every number, then every second byte and
so on, so unused bytes form long runs of zeros. Conversion is vectorized across lists: a million
lists of one number cost about as much as one list of a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tabsheaf.llm.word_hashes import HashKeys
from tabsheaf.llm.workers import flatten_bytes


def pack(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each list as one binary value, where list `i` is `numbers[bounds[i] : bounds[i + 1]]`."""
    width = numbers.itemsize
    packed = np.zeros(numbers.nbytes, np.uint8)
    for byte_plane, offsets in zip(
        numbers.view(np.uint8).reshape(-1, width).T, _iter_byte_offsets(bounds, width)
    ):
        if byte_plane.any():
            packed[offsets] = byte_plane
    buffers = [None, pa.py_buffer(bounds * width), pa.py_buffer(packed)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack(values: pa.Array, dtype: type = np.uint64) -> HashKeys:
    (packed, byte_bounds), width = flatten_bytes(values), np.dtype(dtype).itemsize
    numbers = np.empty(len(packed) // width, dtype)
    bounds = byte_bounds // width
    for byte_plane, offsets in zip(
        numbers.view(np.uint8).reshape(-1, width).T, _iter_byte_offsets(bounds, width)
    ):
        byte_plane[:] = packed[offsets]
    return HashKeys(numbers, bounds)


def pack_deltas(keys: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode and `pack` non-empty, ascending lists, storing each list's first key and successive differences."""
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[bounds[:-1]] = keys[bounds[:-1]]
    return pack(deltas, bounds)


def unpack_deltas(values: pa.Array) -> HashKeys:
    deltas = unpack(values)
    keys = np.cumsum(deltas.values)
    list_starts = deltas.bounds[:-1]
    keys -= np.repeat(keys[list_starts] - deltas.values[list_starts], deltas.sizes)
    return HashKeys(keys, deltas.bounds)


def _iter_byte_offsets(bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield the packed offsets of every number's first byte, then its second, and so on, reusing one array in place."""
    sizes = np.diff(bounds)
    offsets = np.repeat((width - 1) * bounds[:-1], sizes)
    offsets += np.arange(len(offsets))
    strides = np.repeat(sizes.astype(np.int32), sizes)
    for _ in range(width):
        yield offsets
        offsets += strides
