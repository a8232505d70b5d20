"""Exactly-once streaming sink for a store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tabsheaf.plans.scratch import materialize, scratch_scope
from tabsheaf.store import StoreTransaction, Store


def create_store_writer(
    stream: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[StoreTransaction, DataFrame], None],
) -> DataStreamWriter:
    """Create a writer that applies each micro-batch to the store in a single transaction.

    The transaction also records the batch id, so a batch that Spark replays after a crash is
    detected and skipped. The checkpoint is kept in the store's folder, under `checkpoints/<name>`.
    The caller sets the trigger and starts the query.
    """
    last_batch_key = f"last_batch_of_{name}"

    def apply_batch_once(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Materialize replayed batches too, because Spark only commits streaming state when a batch is computed.
            materialized_batch = materialize(batch, store.spark)
            if batch_id > store.tables.version.notes.get(last_batch_key, -1):
                with store.change() as change:
                    apply_batch(change, materialized_batch)
                    change.tables.notes[last_batch_key] = batch_id

    return stream.writeStream.foreachBatch(apply_batch_once).option(
        "checkpointLocation", f"{store.tables.folder}/checkpoints/{name}"
    )
