"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Documents longer than the context window are first split into window-sized chunks. Remainders and
shorter documents are never split: in descending order of length, each chunk is assigned to the open
sequence with the smallest remaining capacity that fits it.

Documents are hash-partitioned into pools of bounded size. Each pool is a random sample of the corpus
and is packed by a single task. Packing pools independently costs about one partly filled sequence per pool.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsheaf.llm.corpus import estimate_block_count
from tabsheaf.llm.tokenizing import TOKEN_ID_DTYPE, load_encoder
from tabsheaf.llm.workers import (
    iter_groups,
    prepare_workers,
    release_memory,
    slice_text_batches,
    tidy,
)

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, "
    "row_id bigint, sequence_id bigint, offset bigint"
)
# Each pool's row and sequence ids start at the pool id multiplied by this value.
_IDS_PER_POOL = 1 << 36


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: the `tokenizers` file, the end-of-document token id and the sequence length in tokens."""

    tokenizer_path: str
    end_id: int
    window: int = 4096
    pool_bytes: int = 8 << 20

    def __post_init__(self):
        if min(self.window, self.pool_bytes) < 1:
            raise ValueError("window and pool_bytes must be at least 1")


def pack_documents(docs: DataFrame, config: PackingConfig) -> DataFrame:
    """Tokenize `(doc_id, text)` rows and assign every token to exactly one chunk of one sequence.

    Returns one row per chunk: `doc_id`, its `start` and `length` within the document's `doc_tokens`,
    its `ids` as little-endian 32-bit integers, its `sequence_id` and its `offset` in that sequence.
    Chunks are contiguous within a sequence. The result is independent of the input partitioning.

    Null or empty text yields only the end token. Rows with null or duplicate ids are packed normally,
    and `row_id` distinguishes their chunks. Ties in length are broken by `doc_id`.
    Other columns are ignored, and empty input returns no rows.
    """

    @tidy
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_id, pool_batches in iter_groups(batches, "pool"):
            yield from _pack_pool(pool_batches, config, pool_id * _IDS_PER_POOL)

    prepare_workers(docs.sparkSession)
    input_df = docs.select(F.col("doc_id").cast("bigint"), "text")
    n_pools = estimate_block_count(input_df, config.pool_bytes)
    pooled = input_df.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_pools))
    ).repartition("pool")
    return pooled.sortWithinPartitions("pool", "doc_id", "text").mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )


def assemble_sequences(
    chunks: DataFrame, config: PackingConfig, pad_id: int = 0
) -> DataFrame:
    """Concatenate the chunks from `pack_documents` into `(sequence_id, n_tokens, ids, doc_ids, offsets)`.

    `ids` is padded to the window unless `n_tokens` is a power of two, as those sequences can be batched by length.
    `offsets` holds the document boundaries for masking cross-document attention.
    """
    grouped = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("listagg(ids) within group (order by offset)").alias("ids"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id"))).alias("places"),
    )
    padded = F.rpad(
        "ids",
        config.window * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    ids = F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded)
    return grouped.withColumn("ids", ids).selectExpr(
        "sequence_id",
        "n_tokens",
        "ids",
        "places.doc_id as doc_ids",
        "places.offset as offsets",
    )


def best_fit_decreasing(
    lengths: Sequence[int], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and offset assigned to each chunk. Lengths must be between 1 and `window`."""
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    open_sequences = _CapacitySegmentTree(window)
    n_sequences = 0
    for chunk_idx in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        sequence_id, capacity = open_sequences.take_tightest(lengths[chunk_idx]) or (
            n_sequences,
            window,
        )
        n_sequences = max(n_sequences, sequence_id + 1)
        sequence_ids[chunk_idx], offsets[chunk_idx] = sequence_id, window - capacity
        if capacity > lengths[chunk_idx]:
            open_sequences.put(sequence_id, capacity - lengths[chunk_idx])
    return sequence_ids, offsets


class _CapacitySegmentTree:
    """A segment tree with one leaf per remaining capacity. Each node stores the maximum available in its subtree."""

    def __init__(self, window: int):
        self._first_leaf = 1 << window.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._with_room: defaultdict[int, list[int]] = defaultdict(list)

    def put(self, sequence_id: int, capacity: int) -> None:
        self._with_room[capacity].append(sequence_id)
        self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for `length` and return `(sequence_id, capacity)`, or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._first_leaf
        sequence_id = self._with_room[capacity].pop()
        self._refresh(capacity)
        return sequence_id, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._first_leaf + capacity
        value = capacity if self._with_room[capacity] else 0
        while node and self._largest[node] != value:
            self._largest[node] = value
            node, value = node // 2, max(value, self._largest[node ^ 1])


def _pack_pool(
    batches: Iterable[pa.RecordBatch], config: PackingConfig, first_id: int
) -> Iterator[pa.RecordBatch]:
    next_sequence_id = first_id
    # Very long texts or duplicate rows can skew a pool past its target size. It is then packed one buffer at a time.
    for chunks in _buffer_batches(
        _tokenize_and_split(batches, config, first_id), 4 * config.pool_bytes
    ):
        sequence_ids, offsets = best_fit_decreasing(
            chunks["length"].to_pylist(), config.window
        )
        packed = chunks.append_column(
            "sequence_id", pa.array(sequence_ids + next_sequence_id)
        )
        yield from packed.append_column("offset", pa.array(offsets)).to_batches()
        next_sequence_id += int(sequence_ids.max()) + 1


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch], config: PackingConfig, next_row_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and split each into window-sized chunks plus a remainder."""
    for batch in slice_text_batches(batches, max_bytes=4 << 20):
        # Tokenizing uses Arrow's memory pool and splitting uses the C heap; neither can reuse memory freed by the other.
        release_memory()
        ids, doc_offsets = load_encoder(config.tokenizer_path).encode(batch["text"])
        release_memory()
        ids = np.insert(ids, doc_offsets[1:], config.end_id)
        doc_lengths = np.diff(doc_offsets) + 1
        n_chunks = -(-doc_lengths // config.window)
        row_indices = np.repeat(np.arange(len(doc_lengths)), n_chunks)
        starts = (
            np.arange(len(row_indices)) - (np.cumsum(n_chunks) - n_chunks)[row_indices]
        ) * config.window
        lengths = np.minimum(doc_lengths[row_indices] - starts, config.window)
        byte_offsets = pa.array(
            np.append(0, np.cumsum(lengths)) * ids.itemsize, pa.int32()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[row_indices],
                "ids": pa.Array.from_buffers(
                    pa.binary(),
                    len(row_indices),
                    [None, byte_offsets.buffers()[1], pa.py_buffer(ids)],
                ),
                "row_id": row_indices + next_row_id,
            }
        )
        next_row_id += len(doc_lengths)


def _buffer_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
