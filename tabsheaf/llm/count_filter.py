"""Corpus-wide counts of hashed keys in a log-frequency Bloom filter (Talbot and Osborne, 2007).

A count is quantised to its *level*, `1 + floor(log2(count))`, and stored by inserting the entries
`(key, 1)` through `(key, level)`. A lookup probes these entries until one is absent, so a level is
occasionally overestimated but never underestimated.

The filter is stored as a table of shards, each built by one task for one key range. The shard count
scales with the corpus, so the false positive rate stays constant and no keys are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsheaf.llm.corpus import estimate_block_count
from tabsheaf.llm.number_lists import pack, pack_deltas, unpack, unpack_deltas
from tabsheaf.llm.word_hashes import GOLDEN_GAMMA, HashKeys, mix64
from tabsheaf.llm.workers import (
    iter_groups,
    prepare_workers,
    find_run_bounds,
    slice_text_batches,
    tidy,
)
from tabsheaf.plans.scratch import materialize

MAX_BROADCAST_BYTES = 256 << 20
# Each entry sets five bits in one 64-bit cell. Twelve bits per entry gives a false positive rate of about 1%.
BITS_PER_ENTRY = 12
_N_HASHES = 5
_TEXT_BYTES_PER_SHARD = 4 << 20
_TEXT_BYTES_PER_BLOCK = 4 << 20
_KEYS_PER_RUN = 1 << 20
_KEYS_PER_BATCH = 1 << 15

_SEEDS = mix64(np.arange(1, 2**16 + 1, dtype=np.uint64))
_BIT_MASKS = np.bitwise_or.reduce(
    [np.uint64(1) << ((_SEEDS >> 6 * bit) & 63) for bit in range(_N_HASHES)]
)

KeyExtractor = Callable[[pa.Array], HashKeys]


class KeyCounts(NamedTuple):
    """Each key's filter level and, if the table stores it, its exact count. Both are 0 if absent."""

    levels: np.ndarray
    exact: np.ndarray

    def take(self, indexes: np.ndarray) -> KeyCounts:
        return KeyCounts(self.levels[indexes], self.exact[indexes])


BatchFinalizer = Callable[[pa.RecordBatch, HashKeys, KeyCounts], pa.RecordBatch]


@dataclass(frozen=True)
class CountTable:
    """The materialized shards `(shard, cells, exact_keys, exact_counts)` and their totals."""

    shards: DataFrame
    n_shards: int
    n_cells: int
    n_exact_keys: int
    exact_total: int

    @property
    def n_bytes(self) -> int:
        return 8 * self.n_cells + 16 * (self.n_exact_keys + self.n_shards)


def estimate_shard_count(docs: DataFrame) -> int:
    return estimate_block_count(docs, _TEXT_BYTES_PER_SHARD, bytes_per_row=0)


def short_key_mask(n_shards: int) -> int:
    """Return a mask that keeps the leading bits that select a key's shard, plus the next 32.

    These are enough for keys without an exact count, so the remaining bits need not be shuffled.
    Collisions between truncated keys are far rarer than the filter's own false positives.
    """
    return 2**64 - 2 ** (32 - n_shards.bit_length())


def count_keys(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    n_shards: int,
    *,
    discount: int = 0,
    is_exact: Callable[[np.ndarray], np.ndarray] | None = None,
) -> CountTable:
    """Count keys across all texts, and store each count minus `discount` in the filter.

    Tasks pre-aggregate before the shuffle and shards merge the partial counts incrementally, so a
    hot key uses no more memory than a rare one. Exact counts are also stored for the keys selected
    by `is_exact`.
    """

    @tidy
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for run in _concat_into_runs(
            extract_keys(batch["text"]).values.ravel()
            for batch in slice_text_batches(batches)
        ):
            yield from _count_and_pack_run(run, n_shards)

    @tidy
    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, runs in iter_groups(batches, "shard"):
            keys, counts = _aggregate_runs(runs)
            exact_selector = is_exact(keys) if is_exact else slice(0)
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "cells": [_build_filter_cells(keys, counts - discount).tobytes()],
                    "exact_keys": [keys[exact_selector].tobytes()],
                    "exact_counts": [counts[exact_selector].tobytes()],
                    "exact_total": [int(counts[exact_selector].sum())],
                }
            )

    prepare_workers(docs.sparkSession)
    shards = materialize(
        docs.select("text")
        .mapInArrow(compute_partial_counts, "shard bigint, keys binary, counts binary")
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            build_shards,
            "shard bigint, cells binary, exact_keys binary, exact_counts binary, exact_total bigint",
        )
        .selectExpr(
            "*",
            "length(cells) div 8 as n_cells",
            "length(exact_keys) div 8 as n_exact_keys",
        )
    )
    totals = shards.agg(
        F.sum("n_cells"), F.sum("n_exact_keys"), F.sum("exact_total")
    ).first()
    return CountTable(shards, n_shards, *(total or 0 for total in totals))


def map_with_counts(
    docs: DataFrame,
    table: CountTable,
    extract_keys: KeyExtractor,
    finalize_batch: BatchFinalizer,
    schema: str,
    *,
    key_mask: int = 2**64 - 1,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Apply `finalize_batch(batch, keys, counts)` to each document batch, masking keys with `key_mask` for lookup.

    Tables up to `max_broadcast_bytes` are broadcast to avoid shuffling the text. For larger tables,
    the keys are shuffled to their shards instead. Both strategies return the same results.
    """
    prepare_workers(docs.sparkSession)
    if table.n_bytes > max_broadcast_bytes:
        return _map_with_shuffle_lookup(
            docs, table, extract_keys, finalize_batch, schema, key_mask
        )
    count_filter = _CountFilter(
        table.shards.toLocalIterator(),
        table.n_shards,
        table.n_cells,
        table.n_exact_keys,
    )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(count_filter)

    @tidy
    def look_up_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            keys = extract_keys(batch["text"])
            distinct_keys, indexes = np.unique(
                keys.values & key_mask, return_inverse=True
            )
            yield finalize_batch(
                batch,
                keys,
                broadcast_filter.value.look_up(distinct_keys).take(
                    indexes.reshape(keys.values.shape)
                ),
            )

    return docs.mapInArrow(look_up_counts, schema)


def _map_with_shuffle_lookup(
    docs: DataFrame,
    table: CountTable,
    extract_keys: KeyExtractor,
    finalize_batch: BatchFinalizer,
    schema: str,
    key_mask: int,
) -> DataFrame:
    """Shuffle each document block's distinct keys to their shards, which return counts in the same order.

    A shard with a hot key receives a request from every block, so requests are processed as a stream.
    Building the requests and finalizing the blocks reuse the same shuffle of the texts.
    """
    n_shards = table.n_shards

    def build_requests(rows: pa.Table) -> pa.Table:
        # return_counts forces NumPy to sort, which is much faster than hashing for this many distinct keys.
        keys, _ = np.unique(
            extract_keys(rows["text"].combine_chunks()).values & key_mask,
            return_counts=True,
        )
        shards, bounds = _split_by_shard(keys, n_shards)
        block_ids = np.full(len(shards), rows["block"][0].as_py())
        return pa.table(
            {"block": block_ids, "shard": shards, "keys": pack_deltas(keys, bounds)}
        )

    def finalize_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        [batch] = rows.drop_columns("block").combine_chunks().to_batches()
        keys = extract_keys(batch["text"])
        responses = responses.sort_by("shard")
        _, indexes = np.unique(keys.values & key_mask, return_inverse=True)
        counts = KeyCounts(
            unpack(responses["levels"].combine_chunks(), np.uint8).values,
            unpack(responses["exact"].combine_chunks(), np.int64).values,
        )
        return pa.Table.from_batches(
            [
                finalize_batch(
                    batch, keys, counts.take(indexes.reshape(keys.values.shape))
                )
            ]
        )

    block_id = F.pmod(
        F.xxhash64(*docs.columns),
        F.lit(estimate_block_count(docs, _TEXT_BYTES_PER_BLOCK)),
    )
    blocks = docs.select("*", block_id.alias("block")).groupBy("block")
    responses = (
        blocks.applyInArrow(build_requests, "block bigint, shard bigint, keys binary")
        .unionByName(
            table.shards.select("shard", F.struct("*").alias("stored")),
            allowMissingColumns=True,
        )
        .repartition("shard")
        .sortWithinPartitions("shard", F.isnull("stored"))
        .mapInArrow(
            tidy(_process_shard_lookups),
            "block bigint, shard bigint, levels binary, exact binary",
        )
    )
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        finalize_block, schema
    )


def _process_shard_lookups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Process each shard's lookup requests. The shard's `stored` row must come first; empty shards have no such row."""
    for _, shard_batches in iter_groups(batches, "shard"):
        shard_filter = _CountFilter([], 1, 0, 0)
        for batch in shard_batches:
            if shard_data := batch["stored"][0].as_py():
                shard_filter = _CountFilter(
                    [{**shard_data, "shard": 0}],
                    1,
                    shard_data["n_cells"],
                    shard_data["n_exact_keys"],
                )
            requests = batch.slice(1) if shard_data else batch
            keys, bounds = unpack_deltas(requests["keys"])
            levels, exact = (
                pack(values, bounds) for values in shard_filter.look_up(keys)
            )
            yield pa.record_batch(
                {
                    "block": requests["block"],
                    "shard": requests["shard"],
                    "levels": levels,
                    "exact": exact,
                }
            )


class _CountFilter:
    """In-memory count filter assembled from shards. Empty shards share cell 0, which is always zero."""

    def __init__(
        self, shards: Iterable, n_shards: int, n_cells: int, n_exact_keys: int
    ):
        self.cells = np.zeros(n_cells + 1, np.uint64)
        self.starts, self.sizes = np.zeros((2, n_shards), np.uint64)
        exact_keys = np.empty(n_exact_keys, np.uint64)
        exact_counts = np.empty(n_exact_keys, np.int64)
        cell_offset, key_offset = 1, 0
        for shard in shards:
            cells, keys = (
                np.frombuffer(shard[name], np.uint64)
                for name in ("cells", "exact_keys")
            )
            self.starts[shard["shard"]], self.sizes[shard["shard"]] = cell_offset, len(
                cells
            )
            self.cells[cell_offset : cell_offset + len(cells)] = cells
            exact_keys[key_offset : key_offset + len(keys)] = keys
            exact_counts[key_offset : key_offset + len(keys)] = np.frombuffer(
                shard["exact_counts"], np.int64
            )
            cell_offset = cell_offset + len(cells)
            key_offset = key_offset + len(keys)
        self.exact_counts = exact_counts.astype(
            np.min_scalar_type(exact_counts.max(initial=0))
        )[exact_keys.argsort()]
        exact_keys.sort()
        self.exact_keys = exact_keys

    def look_up(self, keys: np.ndarray) -> KeyCounts:
        return KeyCounts(self._levels(keys), self._exact(keys))

    def _levels(self, keys: np.ndarray) -> np.ndarray:
        levels = np.zeros(len(keys), np.uint8)
        active_indexes = np.arange(len(keys))
        for level in range(1, 64):
            shards = _get_shard_ids(keys, len(self.starts))
            cell_indexes, masks = _get_cell_and_mask(keys, level, self.sizes[shards])
            hits = np.flatnonzero(
                self.cells[(self.starts[shards] + cell_indexes).view(np.int64)] & masks
                == masks
            )
            if not len(hits):
                break
            keys = keys[hits]
            active_indexes = active_indexes[hits]
            levels[active_indexes] = level
        return levels

    def _exact(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.exact_keys):
            return np.zeros(len(keys), np.int64)
        indexes = np.minimum(
            np.searchsorted(self.exact_keys, keys), len(self.exact_keys) - 1
        )
        return self.exact_counts[indexes].astype(np.int64) * (
            self.exact_keys[indexes] == keys
        )


def _get_cell_and_mask(
    keys: np.ndarray, level: int, n_cells: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bit mask for each `(key, level)` entry."""
    hashes = mix64(keys + level * GOLDEN_GAMMA % 2**64)
    return (hashes >> 32) * n_cells >> 32, _BIT_MASKS[(hashes & 0xFFFF).view(np.int64)]


def _build_filter_cells(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    _, levels = np.frexp(np.maximum(counts, 0))
    cells = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 64, np.uint64)
    for level in count(1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        if not len(keys):
            return cells
        cell_indexes, masks = _get_cell_and_mask(keys, level, len(cells))
        np.bitwise_or.at(cells, cell_indexes.view(np.int64), masks)


def _get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return ((keys >> 32) * n_shards >> 32).view(np.int64)


def _split_by_shard(
    sorted_keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids of the sorted keys and the index bounds of each shard's keys."""
    shards = _get_shard_ids(sorted_keys, n_shards)
    bounds = find_run_bounds(shards)
    return shards[bounds[:-1]], bounds


def _concat_into_runs(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for array in arrays:
        buffer.append(array)
        n_buffered += len(array)
        if n_buffered >= _KEYS_PER_RUN:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def _count_and_pack_run(run: np.ndarray, n_shards: int) -> Iterator[pa.RecordBatch]:
    """Sort a run in place and count its keys in batches, since packing allocates many temporary copies.

    A key that spans several batches gets a partial count in each, which its shard merges as usual.
    """
    run.sort()
    for start in range(0, len(run), _KEYS_PER_BATCH):
        keys, counts = np.unique(
            run[start : start + _KEYS_PER_BATCH], return_counts=True
        )
        shards, bounds = _split_by_shard(keys, n_shards)
        yield pa.record_batch(
            {
                "shard": shards,
                "keys": pack_deltas(keys, bounds),
                "counts": pack(counts, bounds),
            }
        )


def _aggregate_runs(runs: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate a shard's runs into sorted distinct keys and their total counts."""
    partial_counts, n_unmerged = [], 0
    for batch in runs:
        if n_unmerged >= 2 * _KEYS_PER_RUN:
            partial_counts = [_merge_counts(partial_counts)]
            n_unmerged = 0
        keys = unpack_deltas(batch["keys"]).values
        partial_counts.append((keys, unpack(batch["counts"], np.int64).values))
        n_unmerged += len(keys)
    return _merge_counts(partial_counts)


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum `(keys, counts)` pairs by key. Clears the input list to free memory before sorting."""
    keys, counts = map(np.concatenate, zip(*partial_counts))
    partial_counts.clear()
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)
