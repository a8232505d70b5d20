"""Vectorized 64-bit hashing of words and shingles in a batch of texts, avoiding a Python object per word."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tabsheaf.llm.workers import flatten_bytes, pad_texts

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class HashKeys(NamedTuple):
    """A ragged array of hash keys, where `values[bounds[i] : bounds[i + 1]]` holds the keys of text `i`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def places(self) -> np.ndarray:
        """Each key's index within its text."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.sizes)

    def where(self, mask: np.ndarray) -> HashKeys:
        indices = np.flatnonzero(mask)
        return HashKeys(self.values[indices], np.searchsorted(indices, self.bounds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_words(texts: pa.Array) -> HashKeys:
    """Hash the words of each text in order, after lowercasing A-Z and splitting on ASCII whitespace."""
    data, bounds = flatten_bytes(pad_texts(pc.ascii_lower(texts), "", " " * 8))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_bounds = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = word_bounds[::2].copy()
    lengths = word_bounds[1::2] - word_bounds[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    hashes = (
        mix64(uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        blocks = (
            uint64_view[starts[pending] + offset]
            & _BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ blocks)
        pending = pending[lengths[pending] > offset + 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return HashKeys(hashes, np.searchsorted(starts, bounds))


def hash_shingles(texts: pa.Array, width: int) -> HashKeys:
    """Return the distinct hashes of each text's `width`-word shingles, in ascending order.

    A text shorter than `width` words produces one shingle, or none if it has no words.
    """
    words = hash_words(texts)
    positions = words.places
    n_remaining = np.repeat(words.sizes, words.sizes) - positions
    hashes = words.values
    for offset in range(1, width):
        hashes = hashes * GOLDEN_GAMMA + np.roll(words.values, -offset) * (
            n_remaining > offset
        )
    shingles = HashKeys(mix64(hashes), words.bounds).where(
        (n_remaining >= width) | (positions == 0)
    )
    for start, end in pairwise(shingles.bounds.tolist()):
        shingles.values[start:end].sort()
    return shingles.where(
        (shingles.values != np.roll(shingles.values, 1)) | (shingles.places == 0)
    )
