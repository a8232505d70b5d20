"""Streaming upserts of registration requests into the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tabsheaf.model import CATALOG, Table
from tabsheaf.operators.registration import derive_entries
from tabsheaf.store import StoreTransaction, Store, with_catalog_defaults
from tabsheaf.streaming.sink import create_store_writer

WINNING_REQUESTS = Table(
    "winning_requests", "urn string, sent_at timestamp_ntz, request_id bigint", ("urn",)
)
REJECTED_REQUESTS = Table(
    "rejected_requests",
    "request_id bigint, ns_name string, dataset_name string, layout string, fault string",
    ("request_id",),
)


def upsert_registrations(requests: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert a stream of requests into the catalog; invalid ones go to `REJECTED_REQUESTS`.

    For each URN, the most recently sent request sets the layout and descriptor. It is tracked in
    `WINNING_REQUESTS`, so a late-arriving or duplicate request cannot overwrite a newer one.
    """
    return create_store_writer(
        derive_entries(requests), store, "registrations", _apply_batch
    )


def _apply_batch(change: StoreTransaction, entries: DataFrame) -> None:
    tables = change.tables
    catalog = tables.read(CATALOG)
    newer_entries = _get_newer_entries(
        entries.where("fault is null"), tables.read(WINNING_REQUESTS)
    )
    with_old_entry = newer_entries.join(
        catalog.select("urn", F.struct("*").alias("old")), "urn", "left"
    )
    # Datasets without an existing entry sort first, so they get the next available ids without gaps.
    with_ids = with_catalog_defaults(
        change.with_new_ids(with_old_entry, ["old.dataset_id", "urn"])
    )
    updated = (
        F.col("old")
        .withField("layout", F.col("layout"))
        .withField("info", F.col("info"))
    )
    catalog_rows = with_ids.select(
        F.coalesce(updated, F.struct(*catalog.columns)).alias("entry")
    ).select("entry.*")
    rejected = entries.where("fault is not null").join(
        tables.read(REJECTED_REQUESTS), "request_id", "left_anti"
    )
    change.together(
        lambda: tables.upsert(CATALOG, catalog_rows),
        lambda: change.add_namespaces(with_ids.where("old is null")),
        lambda: tables.upsert(WINNING_REQUESTS, with_ids),
        lambda: tables.append(REJECTED_REQUESTS, rejected.distinct()),
    )


def _get_newer_entries(entries: DataFrame, applied_requests: DataFrame) -> DataFrame:
    """Return the batch's latest entry for each URN, if it is newer than any request already applied to that URN."""
    ordering_key = F.struct("sent_at", "request_id")
    return (
        entries.groupBy("urn")
        .agg(F.max_by(F.struct("*"), ordering_key).alias("latest"))
        .select("latest.*")
        .join(
            applied_requests.select("urn", ordering_key.alias("to_beat")), "urn", "left"
        )
        .where(F.isnull("to_beat") | (ordering_key > F.col("to_beat")))
    )
