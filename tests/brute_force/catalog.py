from tests.brute_force.values import (
    normalize_column_name,
    make_unique_column_names,
    compact,
    group_by,
    drop_nulls,
    get_member,
)


def catalog_summary(tables):
    for dataset in tables.datasets:
        n_cols = (
            len(dataset.fields)
            if isinstance(get_member(dataset.value, "schema", "fields"), list)
            else None
        )
        primary_key = dataset.key_names and "/".join(drop_nulls(dataset.key_names))
        yield dataset.dataset_id, dataset.urn, primary_key, get_member(
            dataset.value, "lang"
        ), dataset.layout, n_cols, len(dataset.rows)


def build_summary_objects(tables):
    names = ("id", "urn", "pkey", "lang", "jtd", "n_cols", "n_rows")
    return sorted(
        (dict(zip(names, row)) for row in catalog_summary(tables)),
        key=lambda summary: summary["urn"],
    )


def catalog_summary_json(tables):
    summaries = build_summary_objects(tables)
    for page_no, start in enumerate(range(0, len(summaries), 1000), 1):
        page = summaries[start : start + 1000]
        yield page_no, len(page), compact(page)


def catalog_fields(tables):
    for dataset, field_pos, field_type in tables.all_fields():
        yield dataset.dataset_id, field_pos, dataset.urn, dataset.names[
            field_pos - 1
        ], field_type, get_member(dataset.fields[field_pos - 1], "description")


def catalog_fields_json(tables):
    for (dataset_id, urn), rows in group_by(
        catalog_fields(tables), lambda row: (row[0], row[2])
    ).items():
        fields = [
            dict(zip(("field_name", "field_type", "field_desc"), row[3:]))
            for row in rows
        ]
        yield dataset_id, compact(
            {"dataset": {"id": dataset_id, "urn": urn}, "fields": fields}
        )


def catalog_diagram(tables):
    for dataset in tables.datasets:
        lines = [
            ("-" if field_pos in (dataset.key_positions or []) else "")
            + ":".join(drop_nulls(field))
            for field_pos, field in enumerate(
                zip(make_unique_column_names(dataset.names), dataset.types), 1
            )
        ]
        if lines:
            yield dataset.dataset_id, dataset.urn, f"[{dataset.dataset_name}|{';'.join(lines)}]"


def primary_key_extract(tables):
    return [
        (dataset.dataset_id, dataset.key_names, dataset.key_positions)
        for dataset in tables.datasets
    ]


def column_name_normalize(tables):
    for dataset in tables.datasets:
        for field_pos, (name, column) in enumerate(
            zip(dataset.names, make_unique_column_names(dataset.names)), 1
        ):
            yield dataset.dataset_id, field_pos, name, normalize_column_name(
                name
            ), column


def array_position_map(tables):
    for dataset in tables.datasets:
        positions = {
            name: field_pos
            for field_pos, name in enumerate(dataset.names, 1)
            if name is not None
        }
        yield from ((dataset.dataset_id, *pair) for pair in positions.items())


def merge_compatible(tables):
    datasets_with_schema = [dataset for dataset in tables.datasets if dataset.fields]
    for signature, group in group_by(
        datasets_with_schema,
        lambda dataset: ",".join("?" if t is None else t for t in dataset.types),
    ).items():
        if len(group) > 1:
            yield from (
                (
                    dataset.dataset_id,
                    dataset.urn,
                    signature,
                    len(group),
                    min(other.urn for other in group),
                )
                for dataset in group
            )


def size_label(n_bytes):
    for exponent, unit in enumerate(("bytes", "kB", "MB", "GB", "TB")):
        rounded = (2 * n_bytes + 1024**exponent) // (2 * 1024**exponent)
        if rounded < 10240 or unit == "TB":
            return f"{rounded} {unit}"


def count_stored_bytes(dataset):
    return sum(len(chunk.j.encode()) for chunk in dataset.chunks)


def dataset_size(tables):
    for dataset in tables.datasets:
        yield dataset.dataset_id, dataset.urn, len(dataset.chunks), count_stored_bytes(
            dataset
        ), size_label(count_stored_bytes(dataset))


def namespace_size(tables):
    for namespace in tables.dataset_ns:
        sizes = [
            count_stored_bytes(dataset)
            for dataset in tables.datasets
            if dataset.ns_name == namespace.ns_name
        ]
        yield namespace.ns_name, len(sizes), sum(sizes), size_label(sum(sizes))


def _get_link_status(dataset, link_type, target):
    if target is None:
        return "unknown"
    if target is dataset:
        return "self"
    if not target.is_canonic:
        return "not_canonic"
    if link_type == "projection_of" and dataset.is_canonic:
        return "canonic_projection"
    if not dataset.fields or not target.fields:
        return "no_fields"
    if link_type == "sametypes_as":
        return "ok" if dataset.types == target.types else "mismatch"
    return (
        "ok"
        if set(zip(dataset.names, dataset.types))
        <= set(zip(target.names, target.types))
        else "mismatch"
    )


def validate_catalog_links(tables):
    for dataset in tables.datasets:
        for link_type in ("sametypes_as", "projection_of"):
            if (target_urn := getattr(dataset, link_type)) is not None:
                yield dataset.dataset_id, link_type, target_urn, _get_link_status(
                    dataset, link_type, tables.by_urn.get(target_urn)
                )


def _find_root(tables, dataset):
    visited = set()
    while dataset.urn not in visited:
        if dataset.is_canonic:
            return "rooted", dataset.urn, len(visited)
        visited.add(dataset.urn)
        parent_urn = (
            dataset.projection_of
            if dataset.sametypes_as is None
            else dataset.sametypes_as
        )
        if parent_urn not in tables.by_urn:
            return "unlinked" if parent_urn is None else "dangling", None, None
        dataset = tables[parent_urn]
    return "cycle", None, None


def canonic_roots(tables):
    return [
        (dataset.dataset_id, *_find_root(tables, dataset))
        for dataset in tables.datasets
    ]
