"""Validation of stored rows against the layouts, types, primary keys and foreign keys declared in the catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsheaf.functions.arrays import has_null
from tabsheaf.functions.binding import with_materialized_columns
from tabsheaf.functions.cells import extract_key_cells
from tabsheaf.functions.field_types import CHECKED_TYPES, is_type_mismatch
from tabsheaf.functions.json_text import is_non_empty_array, is_object
from tabsheaf.operators.catalog import parse_descriptors, parse_descriptors_with_keys
from tabsheaf.operators.rows import (
    join_dataset_chunks,
    explode_rows,
    join_chunks_with_offsets,
    rows_in_chunk,
    rows_with_cells,
)

CHECKED_LAYOUTS = ("tab-aoa", "tab-1apr", "tab-aoo")

# Finding codes reported by `check_structure`.
HAS_ROWS = "1.1"
ROWS_HAVE_SHAPE = "1.2"
LAYOUT_IS_CHECKED = "99"


def compute_chunk_statistics(chunks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return `n_chunks`, `n_bytes`, `n_rows` and `n_bad_rows` for each dataset that has chunks.

    `n_bad_rows` counts rows that do not match the dataset's layout. All four metrics are additive,
    so they can be updated incrementally from new chunks.
    """
    rows = (
        join_dataset_chunks(chunks, catalog.select("dataset_id", "layout"))
        .withColumn("n_bytes", F.octet_length("j"))
        .select(
            "dataset_id",
            "layout",
            "n_bytes",
            F.posexplode_outer(rows_in_chunk()).alias("index", "row"),
        )
    )
    layout, row = F.col("layout"), F.col("row")
    is_first_in_chunk = F.coalesce("index", F.lit(0)) == 0
    matches_layout = F.when(layout == "tab-aoo", is_object(row)).otherwise(
        is_non_empty_array(row)
    )
    return rows.groupBy("dataset_id").agg(
        F.count_if(is_first_in_chunk).alias("n_chunks"),
        F.sum(F.when(is_first_in_chunk, F.col("n_bytes"))).alias("n_bytes"),
        F.count("index").alias("n_rows"),
        F.count_if(
            F.col("index").isNotNull() & layout.isin(*CHECKED_LAYOUTS) & ~matches_layout
        ).alias("n_bad_rows"),
    )


def _build_finding(
    code: str, n_failed: Column, severity: str, message: Column
) -> Column:
    return F.struct(
        F.lit(code).alias("code"),
        F.when(n_failed > 0, severity).otherwise("SUCCESS").alias("status"),
        n_failed.cast("bigint").alias("n_failed"),
        F.when(n_failed > 0, message).alias("message"),
    )


def check_structure(
    chunks: DataFrame, catalog: DataFrame, dataset_id: int | None = None
) -> DataFrame:
    """Check that each dataset, or only `dataset_id`, has rows that match its layout, and return the findings."""
    if dataset_id is not None:
        chunks, catalog = (
            table.where(F.col("dataset_id") == dataset_id)
            for table in (chunks, catalog)
        )
    layout = F.col("layout")
    is_empty = F.coalesce("n_rows", F.lit(0)) == 0
    expected_shape = F.when(layout == "tab-aoo", "objects").otherwise(
        "arrays with an element"
    )
    unsupported_layout_finding = _build_finding(
        LAYOUT_IS_CHECKED,
        F.lit(1),
        "ERROR",
        F.format_string("layout %s cannot be checked", layout),
    )
    has_rows_finding = _build_finding(
        HAS_ROWS, is_empty.cast("int"), "ERROR", F.lit("the dataset has no rows")
    )
    row_shape_finding = _build_finding(
        ROWS_HAVE_SHAPE,
        F.col("n_bad_rows"),
        "WARNING",
        F.format_string(
            "%d of %d rows are not %s", "n_bad_rows", "n_rows", expected_shape
        ),
    )
    findings = (
        F.when(~layout.isin(*CHECKED_LAYOUTS), F.array(unsupported_layout_finding))
        .when(is_empty, F.array(has_rows_finding))
        .otherwise(F.array(has_rows_finding, row_shape_finding))
    )
    statistics = compute_chunk_statistics(
        chunks, catalog.where(layout.isin(*CHECKED_LAYOUTS))
    )
    return (
        catalog.join(statistics, "dataset_id", "left")
        .select("dataset_id", "urn", F.inline(findings))
        .select("dataset_id", "code", "urn", "status", "n_failed", "message")
    )


def find_type_mismatches(chunks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return stored cells whose text does not match the declared field type. Fields with a `sparkType` are skipped."""
    checked_types = F.transform(
        "fields",
        lambda field: F.when(
            field["type"].isin(*CHECKED_TYPES) & field["sparkType"].isNull(),
            field["type"],
        ),
    )
    datasets = (
        parse_descriptors(catalog)
        .select(
            "dataset_id", "layout", "field_names", checked_types.alias("checked_types")
        )
        .where(F.size(F.array_compact("checked_types")) > 0)
    )
    cells = rows_with_cells(chunks, datasets).select(
        "chunk_id",
        "pos",
        "dataset_id",
        F.posexplode(F.arrays_zip("checked_types", "cells")).alias("index", "cell"),
    )
    return cells.select(
        "chunk_id",
        "pos",
        (F.col("index") + 1).alias("field_pos"),
        "dataset_id",
        F.col("cell.checked_types").alias("field_type"),
        F.col("cell.cells").alias("cell_text"),
    ).where(is_type_mismatch(F.col("cell_text"), F.col("field_type")))


def _get_keyed_datasets(catalog: DataFrame, has_key: Column) -> DataFrame:
    return (
        parse_descriptors_with_keys(catalog)
        .where(has_key)
        .select("dataset_id", "layout", "field_names", "key_positions")
    )


def _extract_key(row: Column) -> Column:
    return extract_key_cells(row, F.col("field_names"), F.col("key_positions"))


def get_keyed_rows(chunks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return rows with a fully non-null primary key, along with their `row_no`, `key_cells` and `field_names`."""
    rows = explode_rows(
        join_chunks_with_offsets(
            chunks, _get_keyed_datasets(catalog, ~has_null(F.col("key_positions")))
        )
    )
    return with_materialized_columns(rows, key_cells=_extract_key(F.col("row"))).where(
        ~has_null(F.col("key_cells"))
    )


def find_duplicate_keys(chunks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the duplicate values of each declared primary key. Rows with a null key cell are ignored."""
    return (
        get_keyed_rows(chunks, catalog)
        .groupBy("dataset_id", "key_cells")
        .agg(
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
            F.count("*").alias("n_rows"),
        )
        .where("n_rows > 1")
        .select("dataset_id", "first_row_no", "last_row_no", "key_cells", "n_rows")
    )


def build_key_strings(chunks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Concatenate each row's key cells with ';' for keyed datasets. A null cell or an unknown key name yields null."""
    keyed_chunks = join_dataset_chunks(
        chunks, _get_keyed_datasets(catalog, F.isnotnull("key_names"))
    )
    rows = explode_rows(keyed_chunks).withColumn(
        "key_cells", _extract_key(F.col("row"))
    )
    key_text = F.when(~has_null(F.col("key_cells")), F.array_join("key_cells", ";"))
    return rows.select("chunk_id", "pos", "dataset_id", key_text.alias("key_text"))


def find_orphans(
    child: DataFrame, parent: DataFrame, key_mapping: Mapping[str, str]
) -> DataFrame:
    """Return foreign key values missing from the parent, each with its `n_rows` in the child.

    `key_mapping` maps child columns to parent columns. Child rows with a null in any of them are ignored.
    Both sides are deduplicated before the join, so frequent values do not cause skew.
    """
    child_keys = (
        child.dropna(subset=list(key_mapping))
        .groupBy(*key_mapping)
        .agg(F.count("*").alias("n_rows"))
    )
    parent_keys = parent.select(
        *[
            F.col(parent_col).alias(child_col)
            for child_col, parent_col in key_mapping.items()
        ]
    ).distinct()
    return child_keys.join(parent_keys, list(key_mapping), "left_anti")
