"""Read and write large numbers of CSV files directly on the executors.

Spark's built-in writer commits, and its reader lists, every file on the driver. With one file per
dataset, that overhead far exceeds the cost of processing the rows, so paths are passed as a column instead.
"""

from __future__ import annotations

import io
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabsheaf.plans.scratch import materialize
from tabsheaf.storage.files import HadoopPath

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 10_000
_READ_BUFFER_BYTES = 64 << 10


def can_reach(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder's file system is accessible to PyArrow as well as Spark."""
    try:
        file_system, root = _resolve_file_system(HadoopPath(spark, folder).path)
        file_system.get_file_info(root)
    except (OSError, pa.ArrowException):
        return False
    return True


def write_records(
    df: DataFrame,
    folder: str,
    file_keys: Sequence[str],
    path: Column,
    *,
    order: str,
    text: str,
) -> DataFrame:
    """Group rows by the `file_keys` columns and write each group to its `path` under `folder`, one `text` per line.

    Returns the `file_keys` and `path` columns for each file. Each file is written atomically, so task retries are safe.
    """
    folder, output_columns = HadoopPath(df.sparkSession, folder).path, [
        *file_keys,
        "path",
    ]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_file_system(folder)
        attempt_id = uuid.uuid4().hex
        last_parent = None
        written_files = []
        for relative_path, file_batches in groupby(
            _split_batches_by_path(batches), itemgetter(0)
        ):
            parent, _, name = f"{root}/{relative_path}".rpartition("/")
            if parent != last_parent:
                file_system.create_dir(last_parent := parent)
            with file_system.open_output_stream(
                temp_path := f"{parent}/.{name}.{attempt_id}", compression=None
            ) as stream:
                for _, batch in file_batches:
                    stream.write(b"\n".join([*batch[text].to_pylist(), b""]))
            file_system.move(temp_path, f"{parent}/{name}")
            written_files.append(batch.select(output_columns).take([0]))
            if len(written_files) == _BATCH_ROWS:
                yield pa.concat_batches(written_files)
                written_files = []
        if written_files:
            yield pa.concat_batches(written_files)

    sorted_df = df.repartition(*file_keys).sortWithinPartitions(*file_keys, order)
    records = sorted_df.select(
        *file_keys, path.alias("path"), F.col(text).cast("binary")
    )
    return materialize(
        records.mapInArrow(write_partition, records.select(*output_columns).schema)
    )


def read_records(
    files: DataFrame, folder: str, first_only: Sequence[str] = ()
) -> DataFrame:
    """Read each `path` under `folder` into one row per CSV record, adding a zero-based `record_no` and `record_text`.

    The `first_only` columns are null except in each file's first record. Files are streamed, not loaded whole.
    """
    spark = files.sparkSession
    folder = HadoopPath(spark, folder).path

    def build_output_batch(
        file_batch: pa.RecordBatch, records: list[tuple[int, int, bytes]]
    ) -> pa.RecordBatch:
        file_indices, record_numbers, record_texts = map(pa.array, zip(*records))
        first_only_indices = pc.if_else(pc.equal(record_numbers, 0), file_indices, None)
        columns = {
            name: file_batch[name].take(
                first_only_indices if name in first_only else file_indices
            )
            for name in file_batch.schema.names
        }
        return pa.record_batch(
            columns | {"record_no": record_numbers, "record_text": record_texts}
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_file_system(folder)
        for file_batch in batches:
            records, n_bytes = [], 0
            for file_index, relative_path in enumerate(file_batch["path"].to_pylist()):
                if ".." in relative_path.split("/"):
                    raise ValueError(f"{relative_path} leads out of {folder}")
                with file_system.open_input_stream(
                    f"{root}/{relative_path}", compression=None
                ) as stream:
                    for record_no, record in enumerate(
                        _iter_csv_records(
                            io.BufferedReader(stream, _READ_BUFFER_BYTES), relative_path
                        )
                    ):
                        records.append((file_index, record_no, record))
                        if (n_bytes := n_bytes + len(record)) >= _BATCH_BYTES or len(
                            records
                        ) == _BATCH_ROWS:
                            yield build_output_batch(file_batch, records)
                            records, n_bytes = [], 0
            if records:
                yield build_output_batch(file_batch, records)

    schema = (
        StructType([*files.schema.toNullable()])
        .add("record_no", "long")
        .add("record_text", "binary")
    )
    # Repartition explicitly: the path list is so small that Spark would otherwise process it in a single task.
    partitioned_files = files.repartition(
        2 * spark.sparkContext.defaultParallelism, "path"
    )
    return partitioned_files.mapInArrow(read_partition, schema).withColumn(
        "record_text", F.col("record_text").cast("string")
    )


def _split_batches_by_path(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield `(path, batch)` pairs, splitting each batch wherever its `path` changes."""
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        for path, (start, end) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            yield path, batch.slice(start, end - start)


def _iter_csv_records(lines: Iterable[bytes], path: str) -> Iterator[bytes]:
    """Yield CSV records, each terminated by the first newline outside quotes."""
    buffered_lines, in_quotes = [], False
    for line in lines:
        buffered_lines.append(line)
        in_quotes ^= line.count(b'"') % 2 == 1
        if not in_quotes:
            yield b"".join(buffered_lines).removesuffix(b"\n").removesuffix(b"\r")
            buffered_lines = []
    if buffered_lines:
        raise ValueError(f"{path} ends inside a quoted cell")


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path, which is not percent-encoded, to a PyArrow file system and path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + path.lstrip("/")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )
