"""Running totals. Each micro-batch is aggregated and added to a persisted table, so late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tabsheaf.functions.bags import parse_bag
from tabsheaf.model import Table
from tabsheaf.operators.bags import sum_groups
from tabsheaf.operators.validation import compute_chunk_statistics
from tabsheaf.plans.scratch import materialize
from tabsheaf.store import StoreTransaction, Store
from tabsheaf.streaming.sink import create_store_writer

DATASET_STATISTICS = Table(
    "dataset_statistics",
    "dataset_id bigint, n_chunks bigint, n_bytes bigint, n_rows bigint, n_bad_rows bigint",
    ("dataset_id",),
)
DAILY_BAGS = Table(
    "daily_bags", "seen_on date, e string, m bigint, n_bags bigint", ("seen_on", "e")
)


def track_statistics(
    chunks: DataFrame, catalog: DataFrame, store: Store
) -> DataStreamWriter:
    """Incrementally update the store's `DATASET_STATISTICS` from a stream of chunks."""

    def add_batch(change: StoreTransaction, batch: DataFrame) -> None:
        change.tables.accumulate(
            DATASET_STATISTICS, materialize(compute_chunk_statistics(batch, catalog))
        )

    return create_store_writer(chunks, store, DATASET_STATISTICS.name, add_batch)


def sum_daily_bags(bags: DataFrame, store: Store) -> DataStreamWriter:
    """Incrementally update `DAILY_BAGS` from a stream of `(bag_id, seen_at, bag)`, where `bag` is a JSON string.

    Bags are deduplicated by `bag_id` however far apart the duplicates arrive, so the streaming state retains every id.
    """

    def add_batch(change: StoreTransaction, batch: DataFrame) -> None:
        change.tables.accumulate(
            DAILY_BAGS,
            materialize(sum_groups(batch, ["seen_on"], parse_bag(F.col("bag")))),
        )

    deduplicated = bags.where("seen_at is not null").dropDuplicates(["bag_id"])
    return create_store_writer(
        deduplicated.select(F.col("seen_at").cast("date").alias("seen_on"), "bag"),
        store,
        DAILY_BAGS.name,
        add_batch,
    )
