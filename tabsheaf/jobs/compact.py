"""Compact datasets that streams, appends and merges have fragmented into many small chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsheaf.functions.numbers import quotient
from tabsheaf.model import CHUNK_BYTES, PACKED_LAYOUTS
from tabsheaf.operators.rows import ROWS_PER_PACK, chunk_element_count, pack_rows
from tabsheaf.plans.scratch import materialize
from tabsheaf.store import Store


def compact_datasets(store: Store, rows_per_chunk: int = ROWS_PER_PACK) -> DataFrame:
    """Compact each dataset that has more than twice the chunks it needs, preserving its rows and their order.

    Chunks are split by row count and byte size. A dataset is skipped if any of its chunks is not an
    array of rows, since repacking would lose that chunk. Returns the `dataset_id`, `urn` and
    `n_chunks_before` of the compacted datasets.
    """
    n_rows = F.when(
        F.coalesce(F.col("own_layout").isin(*PACKED_LAYOUTS), F.lit(True)),
        chunk_element_count(),
    )
    n_chunks_needed = F.ceil(F.sum(n_rows) / rows_per_chunk) + 2 * quotient(
        F.sum(F.octet_length("j")), CHUNK_BYTES
    )
    fragmented_datasets = (
        store.chunks.groupBy("dataset_id")
        .agg(
            F.count("*").alias("n_chunks_before"),
            F.count(n_rows).alias("n_arrays"),
            n_chunks_needed.alias("n_needed"),
        )
        .where("n_arrays = n_chunks_before and n_chunks_before > 2 * n_needed")
    )
    packed_datasets = store.catalog.where(F.col("layout").isin(*PACKED_LAYOUTS)).select(
        "dataset_id", "urn", "layout"
    )
    datasets_to_compact = materialize(
        packed_datasets.join(fragmented_datasets, "dataset_id")
    )
    new_chunks = pack_rows(
        store.chunks, datasets_to_compact, rows_per_chunk, split_large=True
    ).withColumnRenamed("doc", "j")
    with store.change() as txn:
        txn.empty_datasets(datasets_to_compact)
        txn.add_chunks(new_chunks, ["pack_no", "part"])
    return datasets_to_compact.select("dataset_id", "urn", "n_chunks_before")
