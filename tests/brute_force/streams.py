from tests.brute_force import bags, catalog, loads, quality, sources
from tests.brute_force.values import group_by, nulls_first, total


def stream_csv_ingest(tables):
    for resource in sources.list_resources(tables):
        for file_id in (
            tables.deliveries.get(resource.file_path, []) if resource.fields else []
        ):
            results = [resource.judge(record) for record in tables.data(file_id)]
            valid_rows, errors = [cells for cells, error, _ in results if not error], [
                error for _, error, _ in results
            ]
            if results:
                n_nulls = sum(cells.count(None) for cells in valid_rows)
                yield *resource.identity, file_id, len(
                    valid_rows
                ), n_nulls, errors.count("width"), errors.count("type")


def stream_catalog_summary(tables):
    for dataset in tables.datasets:
        if dataset.chunks:
            yield (
                dataset.dataset_id,
                dataset.urn,
                len(dataset.chunks),
                catalog.count_stored_bytes(dataset),
                len(dataset.rows),
                quality.count_bad_rows(dataset),
            )


def stream_catalog_upsert(tables):
    entries = {
        dataset.urn: (None, dataset.layout, dataset.names, False)
        for dataset in tables.datasets
    }
    for update in sorted(
        loads.derive_catalog_entries(tables),
        key=lambda entry: (nulls_first(entry.sent_at), entry.request_id),
    ):
        if not update.fault:
            entries[update.urn] = (
                update.request_id,
                update.layout,
                update.descriptor.names,
                update.urn not in tables.by_urn,
            )
    return [(urn, *entry) for urn, entry in entries.items()]


def stream_bag_sum(tables):
    timestamped_rows = [row for row in bags.get_distinct_bags(tables) if row.seen_at]
    for day, rows in group_by(timestamped_rows, lambda row: row.seen_at.date()).items():
        yield from (
            (day, element, total(counts), len(counts))
            for element, counts in bags.group_counts_by_element(
                row.a for row in rows
            ).items()
        )
