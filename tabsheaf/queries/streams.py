"""Queries that backfill each streaming job from a full table in several batches, restarting between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsheaf.model import CATALOG, CHUNKS
from tabsheaf.operators.catalog import parse_descriptors
from tabsheaf.operators.summary import count_rows_and_nulls
from tabsheaf.queries.common import new_store, copy_store
from tabsheaf.sources.tables import (
    BAGS,
    CATALOG_REQUESTS,
    DELIVERIES,
    PACKAGES,
    RECORDS,
    read_table,
)
from tabsheaf.streaming import records, registrations, totals
from tabsheaf.streaming.backfill import backfill


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all CSV records as a stream and return the stored and quarantined counts per resource and delivery."""
    store = new_store(spark)
    records.register_feeds(
        store,
        read_table(spark, data_dir, PACKAGES),
        read_table(spark, data_dir, DELIVERIES),
    )
    backfill(
        read_table(spark, data_dir, RECORDS),
        lambda stream: records.load_records(stream, store),
    )

    stored_counts = count_rows_and_nulls(store.chunks).withColumnRenamed(
        "n_rows", "n_stored"
    )
    quarantined_counts = (
        store.tables.read(records.QUARANTINE)
        .groupBy("dataset_id")
        .agg(
            *[
                F.count_if(F.col("fault") == error_type).alias(f"n_bad_{error_type}")
                for error_type in ("width", "type")
            ]
        )
    )
    counts = stored_counts.join(quarantined_counts, "dataset_id", "full").fillna(0)
    return (
        store.tables.read(records.FEEDS)
        .join(counts, "dataset_id")
        .drop("dataset_id", "field_types")
    )


def stream_catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each dataset's size, row count and malformed row count from a stream of chunks."""
    store = new_store(spark)
    catalog = read_table(spark, data_dir, CATALOG)
    backfill(
        read_table(spark, data_dir, CHUNKS),
        lambda stream: totals.track_statistics(stream, catalog, store),
    )
    return catalog.select("dataset_id", "urn").join(
        store.tables.read(totals.DATASET_STATISTICS), "dataset_id"
    )


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of registrations and return the catalog with the latest valid request for each URN."""
    store = copy_store(spark, data_dir)
    existing_urns = store.catalog.select("urn", F.lit(False).alias("is_new"))
    backfill(
        read_table(spark, data_dir, CATALOG_REQUESTS),
        lambda stream: registrations.upsert_registrations(stream, store),
    )
    return (
        parse_descriptors(store.catalog)
        .join(store.tables.read(registrations.WINNING_REQUESTS), "urn", "left")
        .join(existing_urns, "urn", "left")
        .select("urn", "request_id", "layout", "field_names", "is_new")
        .fillna(True, ["is_new"])
    )


def stream_bag_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum a stream of bags into one bag per day, deduplicating redelivered bags."""
    store = new_store(spark)
    bags = read_table(spark, data_dir, BAGS).select(
        "bag_id", "seen_at", F.col("bag_a").alias("bag")
    )
    backfill(bags, lambda stream: totals.sum_daily_bags(stream, store))
    return store.tables.read(totals.DAILY_BAGS)
