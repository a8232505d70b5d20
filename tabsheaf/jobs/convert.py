"""Convert datasets from object layouts to array layouts, which are smaller and faster to read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsheaf.functions.cells import (
    parse_chunk_rows,
    extract_field_variants,
    row_json,
    undeclared_members,
)
from tabsheaf.functions.json_text import exact_json, is_object, json_array
from tabsheaf.model import CATALOG, PACKED_LAYOUTS, STORED_CHUNKS
from tabsheaf.operators.catalog import parse_descriptors, has_fields
from tabsheaf.operators.rows import join_dataset_chunks, explode_rows
from tabsheaf.plans.joins import lookup_join
from tabsheaf.plans.scratch import materialize, scratch_scope
from tabsheaf.store import StoreTransaction, Store

OBJECT_TO_ARRAY_LAYOUT = {"tab-aoo": "tab-aoa", "tab-1opr": "tab-1apr"}


def convert_to_arrays(store: Store) -> DataFrame:
    """Rewrite the object rows of every object-layout dataset as arrays of cells, in one transaction.

    Datasets that would lose data are skipped. Returns `(dataset_id, urn, reason)` for every object-layout
    dataset, where `reason` is 'no_fields' or 'undeclared_member' if it was skipped and null otherwise.
    Chunk ids are preserved, so row numbers do not change.
    """
    datasets = parse_descriptors(
        store.catalog.where(F.col("layout").isin(*OBJECT_TO_ARRAY_LAYOUT))
    )
    rows = explode_rows(
        join_dataset_chunks(
            store.chunks, datasets.select("dataset_id", "layout", "field_names")
        )
    )
    violations = rows.where(
        F.size(undeclared_members(F.col("row"), F.col("field_names"))) > 0
    )
    violations = violations.select(
        "dataset_id", F.lit("undeclared_member").alias("reason")
    ).distinct()
    validation_results = materialize(
        datasets.join(violations, "dataset_id", "left")
        .withColumn(
            "reason", F.when(has_fields(), F.col("reason")).otherwise("no_fields")
        )
        .select(*store.catalog.columns, "field_names", "reason")
    )
    convertible = validation_results.where("reason is null")
    if not convertible.isEmpty():
        with scratch_scope(), store.change() as txn:
            txn.together(
                lambda: _convert_chunks(
                    txn, convertible.select("dataset_id", "layout", "field_names")
                ),
                lambda: txn.tables.upsert(
                    CATALOG,
                    convertible.replace(OBJECT_TO_ARRAY_LAYOUT, subset="layout"),
                ),
            )
    return validation_results.select("dataset_id", "urn", "reason")


def _convert_chunks(txn: StoreTransaction, datasets: DataFrame) -> None:
    def convert_row(row: Column) -> Column:
        return F.when(
            is_object(row),
            exact_json(extract_field_variants(row, F.col("field_names"))),
        ).otherwise(row_json(row))

    chunk_json = F.col("j")
    layout = F.coalesce("own_layout", "layout")
    rows = F.transform(parse_chunk_rows(chunk_json, layout), convert_row)
    single_row = F.when(chunk_json.startswith("{"), F.nullif(rows[0], F.lit("null")))
    converted_json = F.when(layout.isin(*PACKED_LAYOUTS), json_array(rows)).otherwise(
        single_row
    )
    chunks_to_rewrite = txn.tables.take_files(
        STORED_CHUNKS, datasets.select("dataset_id")
    )
    chunks_with_metadata = lookup_join(
        chunks_to_rewrite, datasets, ["dataset_id"], "left", spread_by=["chunk_id"]
    )
    output_json = F.coalesce(
        F.when(F.isnotnull("field_names"), converted_json), chunk_json
    )
    txn.tables.put_back(
        STORED_CHUNKS, chunks_with_metadata.withColumn("j", output_json)
    )
