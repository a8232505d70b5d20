"""Utilities for running the operators' Arrow code in Spark's Python workers."""

from __future__ import annotations

import ctypes
import io
import sys
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import chain, groupby, pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import SparkSession

from tabsheaf.plans.scratch import new_scratch_dir
from tabsheaf.storage.files import HadoopPath

ArrowBatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20
_MAX_OUTPUT_BATCH_BYTES = 1 << 20
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the workers and lower the Arrow batch size, unless the session already sets one.

    By default a batch of texts can reach 64 MiB, and the JVM and the worker hold several off-heap
    copies of it.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed, once per application."""
    with _ship_lock:
        # If the library was imported from an archive, it has already been distributed via --py-files.
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        scratch_dir = new_scratch_dir(spark, "code")
        zip_path = HadoopPath(
            spark, f"{scratch_dir.path}/{scratch_dir.path.rpartition('/')[2]}.zip"
        )
        zip_path.publish(buffer.getvalue())
        scratch_dir.remove_at_exit()
        spark.sparkContext.addPyFile(zip_path.path)
        _shipped_contexts.add(spark.sparkContext)


def tidy(task: ArrowBatchFunction) -> ArrowBatchFunction:
    """Wrap a task to limit the memory retained by its Python worker and the JVM, which later stages reuse.

    Output is split into small batches because the JVM reads each one into an off-heap buffer, and
    each JVM thread retains the memory allocated for its largest buffers. Freed memory is returned
    to the OS when the task finishes.
    """

    @wraps(task)
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from chain.from_iterable(map(_split_batch, task(batches)))
        release_memory()

    return wrapper


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Recursively halve a batch into zero-copy slices until each fits the size limit or is a single row."""
    if len(batch) < 2 or batch.nbytes <= _MAX_OUTPUT_BATCH_BYTES:
        yield batch
    else:
        yield from _split_batch(batch.slice(0, len(batch) // 2))
        yield from _split_batch(batch.slice(len(batch) // 2))


def release_memory() -> None:
    """Release unused memory from Arrow's pool and from the C heap, which holds numpy arrays and input batches."""
    pa.default_memory_pool().release_unused()
    # `release_unused` acts on the default pool regardless of which pool it is called on, so call glibc directly.
    if _malloc_trim:
        _malloc_trim(ctypes.c_size_t(0))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20, max_rows: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Slice batches to keep arrays derived from `text` small. A text over `max_bytes` gets its own slice."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(end_offsets):
            n_within_limit = (
                np.searchsorted(
                    end_offsets,
                    (end_offsets[start - 1] if start else 0) + max_bytes,
                    "right",
                )
                - start
            )
            n_rows = int(np.clip(n_within_limit, 1, max_rows))
            yield batch.slice(start, n_rows)
            start += n_rows


def find_run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal, non-negative values, followed by the end of the last run."""
    return np.append(
        np.flatnonzero(np.diff(sorted_values, prepend=-1)), len(sorted_values)
    )


def iter_groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Stream rows grouped by a numeric `column` without buffering whole groups. Input must be sorted by `column`."""
    slices = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(find_run_bounds(batch[column].to_numpy()).tolist())
    )
    return groupby(slices, lambda batch_slice: batch_slice[column][0].as_py())


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pad_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a prefix and a suffix to each text, treating null as empty."""
    prefix, suffix, separator = (
        pa.scalar(text, texts.type) for text in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts.fill_null(""), suffix, separator)
