"""Queries that apply column functions to stored datasets: sums, percentages, rounding, hashes, text and arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsheaf.functions import arrays, cells, hashing, numbers, text
from tabsheaf.functions.field_types import as_array
from tabsheaf.operators.rows import (
    ROW_LOCATION_COLUMNS,
    join_dataset_chunks,
    filter_dataset_chunks,
    explode_rows,
)
from tabsheaf.plans.sizing import repartition_small_scan
from tabsheaf.queries.common import AGE_COUNTS, BUDGET, payments
from tabsheaf.store import Store


def _read_untyped_rows(spark: SparkSession, data_dir: str, urn: str) -> DataFrame:
    store = Store.from_tables(spark, data_dir)
    return explode_rows(
        repartition_small_scan(
            filter_dataset_chunks(store.chunks, store.dataset(urn)), "chunk_id"
        )
    )


def slice_sum_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each budget row's full-year and first-quarter totals."""
    year_total, q1_total = (
        cells.slice_sum_float(F.col("row"), 3, last) for last in (14, 5)
    )
    return _read_untyped_rows(spark, data_dir, BUDGET).select(
        *ROW_LOCATION_COLUMNS,
        year_total.alias("year_total"),
        q1_total.alias("q1_total"),
    )


def slice_sum_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each census row's exact total across age groups, flagging rows that fail on a type mismatch or overflow."""
    totals_df = _read_untyped_rows(spark, data_dir, AGE_COUNTS).select(
        *ROW_LOCATION_COLUMNS, cells.slice_sum_int(F.col("row"), 2).alias("total")
    )
    return totals_df.withColumn("failed", F.isnull("total"))


def safe_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute paid amounts as a percentage of planned amounts per state and payee, using each `percent` variant."""
    paid, planned = F.col("paid"), F.col("planned")
    return (
        payments(spark, data_dir, "state", "payee", "amount", "planned")
        .groupBy("state", "payee")
        .agg(F.sum("amount").alias("paid"), F.sum("planned").alias("planned"))
        .select(
            "state",
            "payee",
            numbers.percent(paid, planned).alias("pct"),
            numbers.percent(paid, planned, null_as_zero=False).alias("pct_or_null"),
            numbers.percent(paid, planned, digits=2).alias("pct_2"),
            numbers.percent_int(paid, planned).alias("pct_int"),
        )
    )


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each payment's rate to 0 and 2 places using decimal arithmetic."""
    rounded_rates = [
        numbers.round_decimal(F.col("rate"), digits).alias(f"rate_{digits}")
        for digits in (0, 2)
    ]
    return payments(spark, data_dir, "rate").select(
        *ROW_LOCATION_COLUMNS, *rounded_rates
    )


def hash_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each payment's payee to a stable 28-bit ID."""
    return payments(spark, data_dir, "payee").select(
        *ROW_LOCATION_COLUMNS, hashing.hash_id(F.col("payee")).alias("payee_hash")
    )


def hash_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each payment's payee to a stable two-digit bucket."""
    return payments(spark, data_dir, "payee").select(
        *ROW_LOCATION_COLUMNS, hashing.hash_bucket(F.col("payee")).alias("bucket")
    )


def term_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's payee and memo as normalized terms."""
    terms = [
        text.normalize_term(F.col(column)).alias(f"{column}_term")
        for column in ("payee", "memo")
    ]
    return payments(spark, data_dir, "payee", "memo").select(
        *ROW_LOCATION_COLUMNS, *terms
    )


def text_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of each payment's memo, truncating long values."""
    return payments(spark, data_dir, "memo").select(
        *ROW_LOCATION_COLUMNS, text.preview(F.col("memo")).alias("preview")
    )


def json_array_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each chunk that holds a single JSON array row into an array of strings."""
    store = Store.from_tables(spark, data_dir)
    single_row_chunks_df = join_dataset_chunks(
        store.chunks, store.catalog.where("layout = 'tab-1apr'").select("dataset_id")
    )
    return single_row_chunks_df.select(
        "chunk_id", "dataset_id", as_array(F.col("j")).alias("cells")
    )


def array_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and sort each payment's tags, both with and without nulls."""
    tags = F.col("tags")
    return payments(spark, data_dir, "tags").select(
        *ROW_LOCATION_COLUMNS,
        arrays.sorted_distinct(tags).alias("tags_distinct"),
        arrays.sorted_distinct(tags, ignore_nulls=True).alias("tags_no_nulls"),
    )


def array_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the first element of each payment's tags."""
    return payments(spark, data_dir, "tags").select(
        *ROW_LOCATION_COLUMNS, arrays.drop_first(F.col("tags")).alias("tags_rest")
    )
