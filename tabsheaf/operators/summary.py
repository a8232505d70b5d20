"""Row counts and sizes of datasets and namespaces.

Chunks are aggregated to one row per dataset before any join, so a very large dataset costs no more
than its scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsheaf.functions.arrays import collect_sorted_by
from tabsheaf.functions.json_text import TEXT_ONLY_OPTIONS, json_array, json_object
from tabsheaf.functions.numbers import size_label
from tabsheaf.operators.catalog import parse_descriptors
from tabsheaf.operators.rows import (
    chunk_element_count,
    row_count,
    with_optional_chunk_columns,
)
from tabsheaf.plans.numbering import with_row_number

DATASETS_PER_PAGE = 1000


def _coalesce_zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0)).alias(name)


def with_row_counts(datasets: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add an `n_rows` column to `datasets`, which must have `dataset_id` and `layout` columns."""
    inherits_layout = F.isnull("own_layout")
    n_elements = F.col("n_elements")
    counts = (
        with_optional_chunk_columns(chunks)
        .withColumn("n_elements", chunk_element_count())
        .groupBy("dataset_id")
        .agg(
            F.count_if(inherits_layout).alias("_n_chunks"),
            F.sum(F.when(inherits_layout, n_elements)).alias("_n_elements"),
            F.sum(row_count(n_elements, F.lit(1), "own_layout")).alias("_n_others"),
        )
    )
    n_rows = row_count(F.col("_n_elements"), F.col("_n_chunks")) + F.coalesce(
        "_n_others", F.lit(0)
    )
    return (
        datasets.join(counts, "dataset_id", "left")
        .withColumn("n_rows", n_rows)
        .drop(*counts.columns[1:])
    )


def count_rows_and_nulls(chunks: DataFrame) -> DataFrame:
    """Return `n_rows` and `n_null_cells` for each loaded dataset, counted from its array-of-arrays chunks."""
    rows = chunks.select(
        "dataset_id",
        F.explode(F.from_json("j", "array<array<string>>", TEXT_ONLY_OPTIONS)).alias(
            "cells"
        ),
    )
    n_nulls = F.size("cells") - F.size(F.array_compact("cells"))
    return rows.groupBy("dataset_id").agg(
        F.count("*").alias("n_rows"), F.sum(n_nulls).alias("n_null_cells")
    )


def summarize(catalog: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return each dataset's primary key names joined with '/', language, layout, and column and row counts."""
    datasets = parse_descriptors(catalog).select(
        "dataset_id",
        "urn",
        F.array_join("key_names", "/").alias("pkey"),
        "descriptor.lang",
        "layout",
        F.array_size("descriptor.schema.fields").alias("n_cols"),
    )
    return with_row_counts(datasets, chunks)


def paginate_summary(
    summary: DataFrame, page_size: int = DATASETS_PER_PAGE
) -> DataFrame:
    """Serialize a summary as one JSON array per page, ordered by URN, so no single value grows with the catalog."""
    json_fields = {
        name: F.col(name) for name in ("urn", "pkey", "lang", "n_cols", "n_rows")
    }
    objects = summary.select(
        "urn",
        json_object(id=F.col("dataset_id"), jtd=F.col("layout"), **json_fields).alias(
            "object"
        ),
    )
    return (
        with_row_number(objects, "sort_no", ["urn"])
        .groupBy(F.ceil(F.col("sort_no") / page_size).alias("page_no"))
        .agg(
            F.count("*").alias("n_datasets"),
            json_array(collect_sorted_by("object", by="sort_no")).alias("doc"),
        )
    )


def _with_sizes(catalog: DataFrame, chunks: DataFrame) -> DataFrame:
    sizes = chunks.groupBy("dataset_id").agg(
        F.count("*").alias("n_chunks"), F.sum(F.octet_length("j")).alias("n_bytes")
    )
    return catalog.join(sizes, "dataset_id", "left")


def _with_size_label(sizes: DataFrame) -> DataFrame:
    return sizes.withColumn("size_label", size_label(F.col("n_bytes")))


def compute_dataset_sizes(catalog: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the chunk count and JSON size in bytes of each dataset."""
    return _with_size_label(
        _with_sizes(catalog, chunks).select(
            "dataset_id", "urn", _coalesce_zero("n_chunks"), _coalesce_zero("n_bytes")
        )
    )


def compute_namespace_sizes(
    namespaces: DataFrame, catalog: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Return the dataset count and JSON size in bytes of each namespace, including empty ones."""
    totals = (
        _with_sizes(catalog, chunks)
        .groupBy("ns_name")
        .agg(F.count("*").alias("n_datasets"), F.sum("n_bytes").alias("n_bytes"))
    )
    return _with_size_label(
        namespaces.join(totals, "ns_name", "left").select(
            "ns_name", _coalesce_zero("n_datasets"), _coalesce_zero("n_bytes")
        )
    )
