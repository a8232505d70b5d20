from collections import Counter

from tests.brute_force.values import compact, group_by, term
from tests.brute_force.views import get_key_cells


def _iter_merge_requests(tables, operation):
    for request in sorted(tables.merge_requests, key=lambda request: request.merge_id):
        if request.verb == operation:
            yield request.merge_id, list(
                dict.fromkeys(request.source_urns or [])
            ), request.target_name


def _are_compatible(datasets):
    return all(
        dataset and dataset.fields and dataset.types == datasets[0].types
        for dataset in datasets
    )


def merge_into(tables):
    return [
        row.values
        for urn in ("geo:city_codes", "geo:city_updates", "geo:city_archive")
        for row in tables[urn].view
    ]


def merge_to_new(tables):
    used_urns = set(tables.by_urn)
    for merge_id, sources, target_name in _iter_merge_requests(tables, "new"):
        urn = term(target_name)
        if (
            sources
            and _are_compatible([tables.by_urn.get(source) for source in sources])
            and urn
            and urn not in used_urns
        ):
            used_urns.add(urn)
            yield from (
                (urn, source, row.row_no, merge_id, [*row.texts, source])
                for source in sources
                for row in tables[source].rows
            )


def merge_replay(tables):
    active_datasets = dict(tables.by_urn)
    merges_by_source = {}
    for merge_id, sources, target in _iter_merge_requests(tables, "into"):
        if (
            sources
            and target not in sources
            and _are_compatible(
                [active_datasets.get(urn) for urn in [target, *sources]]
            )
        ):
            for source in sources:
                merges_by_source[active_datasets.pop(source).urn] = merge_id, target

    final_targets, row_counts = {}, Counter()
    for dataset in tables.datasets:
        urn, n_merges = dataset.urn, 0
        while urn in merges_by_source:
            urn, n_merges = merges_by_source[urn][1], n_merges + 1
        final_targets[dataset.urn] = urn, n_merges
        row_counts[urn] += len(dataset.rows)
    return [
        (
            dataset.dataset_id,
            merges_by_source.get(dataset.urn, [None])[0],
            *final_targets[dataset.urn],
            row_counts[dataset.urn],
        )
        for dataset in tables.datasets
    ]


def dataset_drop(tables):
    dropped_urns = {
        urn for _, sources, _ in _iter_merge_requests(tables, "drop") for urn in sources
    }
    for dataset in tables.datasets:
        yield dataset.dataset_id, dataset.urn, *(
            (False, 0) if dataset.urn in dropped_urns else (True, len(dataset.rows))
        )


def dataset_upsert(tables):
    def get_merge_key(row):
        return row.state, row.lexlabel

    updates = {
        get_merge_key(row): row
        for row in tables["geo:city_updates"].view
        if None not in get_merge_key(row)
    }
    cities = tables["geo:city_codes"].view
    existing_keys = set(map(get_merge_key, cities))
    yield from (
        (*row.values, "kept") for row in cities if get_merge_key(row) not in updates
    )
    yield from (
        (*row.values, "updated" if get_merge_key(row) in existing_keys else "inserted")
        for row in updates.values()
    )


def namespace_rename(tables):
    new_urns = {
        dataset.urn: f"places:{term(dataset.dataset_name)}"
        for dataset in tables.datasets
        if dataset.ns_name == "geo"
    }
    for dataset in tables.datasets:
        urn, *links = (
            new_urns.get(old_urn, old_urn)
            for old_urn in (dataset.urn, dataset.sametypes_as, dataset.projection_of)
        )
        yield dataset.dataset_id, urn, (
            "places" if dataset.ns_name == "geo" else dataset.ns_name
        ), *links


def catalog_rename(tables):
    def build_urn(namespace, name):
        return f"{namespace}:{term(name)}" if namespace else term(name)

    namespaces = {row.ns_name for row in tables.dataset_ns}
    new_names = {}
    new_namespaces = {}
    used_urns = set(tables.by_urn)
    for request in sorted(
        tables.rename_requests, key=lambda request: request.rename_id
    ):
        old_name = request.old_name
        new_name = request.new_name
        if (
            request.kind == "dataset"
            and old_name in tables.by_urn.keys() - new_names.keys()
            and term(new_name)
        ):
            if (
                urn := build_urn(tables[old_name].ns_name, new_name)
            ) not in tables.by_urn:
                new_names[old_name] = None if urn in used_urns else new_name
                used_urns.add(urn)
        if (
            request.kind == "namespace"
            and old_name in namespaces - {"", *new_namespaces}
            and new_name
            and new_name == term(new_name) not in namespaces
        ):
            new_namespaces[old_name] = (
                None if new_name in new_namespaces.values() else new_name
            )

    resolved_names = {
        dataset.urn: (
            new_namespaces.get(dataset.ns_name) or dataset.ns_name,
            new_names.get(dataset.urn) or dataset.dataset_name,
        )
        for dataset in tables.datasets
    }
    changed_urns = [
        dataset.urn
        for dataset in tables.datasets
        if new_namespaces.get(dataset.ns_name) or new_names.get(dataset.urn)
    ]
    new_urns = {urn: build_urn(*resolved_names[urn]) for urn in changed_urns}
    for dataset in tables.datasets:
        urn, *links = (
            new_urns.get(old_urn, old_urn)
            for old_urn in (dataset.urn, dataset.sametypes_as, dataset.projection_of)
        )
        yield dataset.dataset_id, urn, *resolved_names[dataset.urn], *links


def store_compact(tables):
    for dataset in tables.datasets:
        n_target_chunks = -(-len(dataset.rows) // 1000)
        is_packed = dataset.layout in ("tab-aoa", "tab-aoo") and all(
            chunk.j.startswith("[") for chunk in dataset.chunks
        )
        if is_packed and len(dataset.chunks) > 2 * n_target_chunks:
            yield dataset.dataset_id, dataset.urn, len(
                dataset.chunks
            ), n_target_chunks, len(dataset.rows)


def layout_convert(tables):
    for dataset in tables.datasets:
        if new_layout := {"tab-aoo": "tab-aoa", "tab-1opr": "tab-1apr"}.get(
            dataset.layout
        ):
            object_rows = [row for row in dataset.rows if isinstance(row.value, dict)]
            is_convertible = dataset.fields and all(
                row.value.keys() <= set(dataset.names) for row in object_rows
            )
            for row in dataset.rows:
                value = (
                    dataset.cells(row.value)
                    if is_convertible and isinstance(row.value, dict)
                    else row.value
                )
                yield dataset.dataset_id, row.row_no, (
                    new_layout if is_convertible else dataset.layout
                ), compact(value)


def object_merge_by_key(tables):
    for dataset in filter(lambda dataset: dataset.key_positions, tables.datasets):
        for key, rows in group_by(
            dataset.rows, lambda row: tuple(get_key_cells(dataset, row))
        ).items():
            if None not in key:
                merged = {}
                for row in rows:
                    merged.update(
                        row.value
                        if isinstance(row.value, dict)
                        else zip(dataset.names, row.value)
                    )
                merged.pop(None, None)
                yield dataset.dataset_id, rows[0].row_no, len(rows), compact(merged)
