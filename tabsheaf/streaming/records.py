"""Streaming ingestion of CSV records. Invalid records are quarantined instead of failing the whole file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tabsheaf.jobs.catalog import add_resource_datasets
from tabsheaf.jobs.load import pack_records
from tabsheaf.model import Table
from tabsheaf.operators.catalog import has_fields
from tabsheaf.plans.joins import lookup_join
from tabsheaf.plans.scratch import materialize
from tabsheaf.sources.deliveries import data_records, encode_records
from tabsheaf.sources.packages import package_resources
from tabsheaf.store import StoreTransaction, Store
from tabsheaf.streaming.sink import create_store_writer

FEEDS = Table(
    "feeds",
    "dataset_id bigint, package_path string, resource_pos int, file_id bigint, field_types array<string>",
    ("dataset_id",),
)
QUARANTINE = Table(
    "quarantine",
    "dataset_id bigint, record_no bigint, record_text string, fault string, bad_pos int",
    ("dataset_id", "record_no"),
)


def register_feeds(store: Store, packages: DataFrame, deliveries: DataFrame) -> None:
    """Register an empty dataset for each new delivery of a resource with fields, and record it in `FEEDS`."""
    feed_key = ["package_path", "resource_pos", "file_id"]
    resources = (
        package_resources(packages)
        .where(has_fields())
        .select(
            "package_path",
            "resource_pos",
            "file_path",
            "ns_name",
            "info",
            "field_types",
        )
    )
    resource_deliveries = lookup_join(
        deliveries, resources, ["file_path"], spread_by=["file_id"]
    )
    new_feeds = resource_deliveries.join(
        store.tables.read(FEEDS), feed_key, "left_anti"
    )
    with store.change() as change:
        change.tables.append(FEEDS, add_resource_datasets(change, new_feeds, feed_key))


def load_records(records: DataFrame, store: Store) -> DataStreamWriter:
    """Append a stream of CSV records to the datasets created by `register_feeds`; invalid ones go to `QUARANTINE`.

    Headers and records from unregistered files are ignored. Rows are stored in micro-batch order.
    """

    def load_batch(change: StoreTransaction, batch: DataFrame) -> None:
        feeds = change.tables.read(FEEDS).select("dataset_id", "file_id", "field_types")
        rejected_text = F.when(F.isnotnull("fault"), F.col("record_text")).alias(
            "record_text"
        )
        encoded = encode_records(data_records(batch, feeds))
        checked = materialize(
            encoded.select(
                "dataset_id", "record_no", "row_json", "fault", "bad_pos", rejected_text
            )
        )
        chunks = pack_records(
            checked.where("fault is null"), "dataset_id", encode=lambda df: df
        )
        change.together(
            lambda: change.add_numbered_chunks(change.with_chunk_ids(chunks)),
            lambda: change.tables.append(
                QUARANTINE, checked.where("fault is not null").hint("rebalance")
            ),
        )

    return create_store_writer(records, store, "records", load_batch)
