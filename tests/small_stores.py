"""Build small test stores from inline dataset definitions."""

import json
from itertools import count

from tabsheaf import Store
from tabsheaf.model import CATALOG, CHUNKS
from tabsheaf.sources.tables import create_local_dataframe


def make_store(spark, folder, **datasets):
    """Create a writable store from a mapping of URN to `(layout, descriptor, chunk_texts)`."""
    catalog_rows = []
    chunk_rows = []
    chunk_ids = count(1)
    for dataset_id, (urn, (layout, descriptor, chunk_texts)) in enumerate(
        datasets.items(), start=1
    ):
        catalog_rows.append(
            (
                dataset_id,
                urn,
                "",
                urn,
                layout,
                False,
                None,
                None,
                json.dumps(descriptor),
            )
        )
        chunk_rows += [
            (next(chunk_ids), dataset_id, False, text) for text in chunk_texts
        ]
    for table, rows in ((CATALOG, catalog_rows), (CHUNKS, chunk_rows)):
        create_local_dataframe(spark, rows, table.schema).coalesce(1).write.parquet(
            f"{folder}/given/{table.name}.parquet"
        )
    return Store.from_tables(spark, f"{folder}/given").copy_to(f"{folder}/store")
