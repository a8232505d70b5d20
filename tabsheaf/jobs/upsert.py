"""Upsert a source dataset into a target dataset by primary key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsheaf.dataset import Dataset
from tabsheaf.functions.arrays import collect_sorted_by, has_null
from tabsheaf.functions.binding import with_materialized_columns
from tabsheaf.functions.cells import extract_key_cells, row_json
from tabsheaf.functions.json_text import element_texts, json_array
from tabsheaf.jobs.merge import MergeRejectedError, plan_merge
from tabsheaf.model import PACKED_LAYOUTS, STORED_CHUNKS
from tabsheaf.operators.merges import reshape_arrays
from tabsheaf.operators.rows import (
    ROW_LOCATION_COLUMNS,
    filter_dataset_chunks,
    explode_rows,
    field_names_literal,
)
from tabsheaf.plans.joins import lookup_join
from tabsheaf.plans.scratch import materialize
from tabsheaf.store import StoreTransaction, Store


@dataclass(frozen=True)
class UpsertResult:
    """`changes` holds each upserted `key` and its `change_kind`; `rejected` holds updates with a null key field."""

    changes: DataFrame
    rejected: DataFrame


def upsert(store: Store, source_urn: str, target_urn: str) -> UpsertResult:
    """Upsert the source rows into the target on the target's primary key, or raise `MergeRejectedError`.

    Updates are deduplicated by key, keeping the last one, which replaces all target rows with that key.
    Only chunks containing a replaced row are rewritten, and the deduplicated updates are appended.
    """
    plan_merge(store, [source_urn], target_urn)
    source, target = store.datasets(source_urn, target_urn)
    if not target.key:
        raise MergeRejectedError(f"{target_urn} has no primary key")

    def get_keyed_rows(dataset: Dataset) -> DataFrame:
        key = extract_key_cells(
            F.col("row"),
            field_names_literal(dataset),
            F.lit([field.position for field in target.key]),
        )
        return with_materialized_columns(
            explode_rows(filter_dataset_chunks(store.chunks, dataset)), key=key
        )

    updates = get_keyed_rows(source).select(
        "key", *ROW_LOCATION_COLUMNS, row_json(F.col("row")).alias("row_json")
    )
    has_null_key = has_null(F.col("key"))
    latest_by_key = (
        updates.where(~has_null_key)
        .groupBy("key")
        .agg(F.max(F.struct(*ROW_LOCATION_COLUMNS, "row_json")).alias("last"))
    )
    latest_updates = materialize(latest_by_key.select("key", "last.*"))
    target_keys = get_keyed_rows(target).select("key", *ROW_LOCATION_COLUMNS)
    matched_rows = materialize(
        lookup_join(
            target_keys,
            latest_updates.select("key"),
            ["key"],
            spread_by=ROW_LOCATION_COLUMNS,
        )
    )
    with store.change() as txn:
        _remove_rows(txn, matched_rows, target)
        txn.add_chunks(
            _build_target_chunks(latest_updates, source, target), ["chunk_id", "piece"]
        )

    updated_keys = matched_rows.select(
        "key", F.lit("updated").alias("change_kind")
    ).distinct()
    changes = (
        latest_updates.select("key")
        .join(updated_keys, "key", "left")
        .fillna("inserted", ["change_kind"])
    )
    return UpsertResult(changes, updates.where(has_null_key).drop("key"))


def _remove_rows(
    txn: StoreTransaction, row_locations: DataFrame, dataset: Dataset
) -> None:
    deletes = row_locations.groupBy("chunk_id").agg(
        F.collect_list("pos").alias("holes")
    )
    chunks = txn.tables.take_files(STORED_CHUNKS, deletes.select("chunk_id")).join(
        deletes, "chunk_id", "left"
    )
    is_unchanged = F.isnull("holes")
    is_packed = F.coalesce("own_layout", F.lit(dataset.layout)).isin(*PACKED_LAYOUTS)
    remaining_rows = F.filter(
        element_texts(F.col("j")),
        lambda _, index: ~F.array_contains("holes", index + 1),
    )
    updated_columns = {
        "j": F.when(is_unchanged, F.col("j")).otherwise(json_array(remaining_rows)),
        "n_elements": F.col("n_elements") - F.coalesce(F.array_size("holes"), F.lit(0)),
    }
    txn.tables.put_back(
        STORED_CHUNKS,
        chunks.where(is_unchanged | is_packed).withColumns(updated_columns),
    )


def _build_target_chunks(
    rows: DataFrame, source: Dataset, target: Dataset
) -> DataFrame:
    """Group source rows `(chunk_id, pos, row_json)` into chunks and reshape them for the target."""
    packed = rows.groupBy("chunk_id").agg(
        json_array(collect_sorted_by("row_json", by="pos")).alias("j")
    )
    return reshape_arrays(packed, source, target)
