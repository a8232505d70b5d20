from types import SimpleNamespace

from tests.brute_force import sources
from tests.brute_force.tables import Descriptor
from tests.brute_force.values import (
    split_csv_record,
    fits,
    parse_json,
    term,
    typed,
    typed_text,
    build_file_urn,
)

LAYOUTS = (
    "tab-aoa tab-aoo tab-1apr tab-1opr bag objs-free json-ld tab-aoa-trans1".split()
)


def _get_load_status(namespace, urn, used_urns, file_id, is_valid):
    if urn is None or term(namespace) != namespace:
        return "bad_name"
    if urn in used_urns:
        return "duplicate"
    used_urns.add(urn)
    return "no_file" if file_id is None else "loaded" if is_valid else "bad_data"


def _count_rows_and_nulls(rows):
    return len(rows), sum(row.count(None) for row in rows)


def _iter_package_loads(tables):
    used_urns = set()
    for entry_id, _, selected_resources in sources.entries(tables):
        for resource in selected_resources:
            urn, file_id = build_file_urn(
                resource.namespace, resource.path
            ), tables.current(resource.file_path)
            status = _get_load_status(
                resource.namespace,
                urn,
                used_urns,
                file_id,
                resource.fields and resource.accepts(tables.data(file_id)),
            )
            rows = [
                split_csv_record(record.record_text)
                for record in tables.data(file_id)
                if status == "loaded"
            ]
            yield entry_id, resource, urn, status, rows


def manifest_ingest(tables):
    for entry_id, resource, urn, status, rows in _iter_package_loads(tables):
        yield entry_id, resource.position, urn, status, len(
            resource.fields
        ), *_count_rows_and_nulls(rows)


def manifest_ingest_resume(tables):
    for _, resource, urn, _, rows in _iter_package_loads(tables):
        yield from (
            (urn, row_no, list(map(typed_text, cells, resource.types)))
            for row_no, cells in enumerate(rows, 1)
        )


def csv_folder_ingest(tables):
    namespaces = {entry.entry_id: entry.entry_key for entry in tables.manifest_entries}
    used_urns = set()
    for entry_id, path, file_id, separator, urn in sorted(
        sources.csv_folder_scan(tables)
    ):
        types = [field[2] for field in sources.infer_fields(tables, file_id, separator)]
        rows = [
            split_csv_record(record.record_text, separator)
            for record in tables.data(file_id)
        ]
        status = _get_load_status(
            namespaces[entry_id],
            urn,
            used_urns,
            file_id,
            types and all(len(row) == len(types) for row in rows),
        )
        yield entry_id, path, urn, status, *(
            (",".join(types), *_count_rows_and_nulls(rows))
            if status == "loaded"
            else (None, 0, 0)
        )


def dataset_ingest(tables):
    types = "integer date datetime string string number boolean array string".split()
    rows = [
        split_csv_record(record.record_text)
        for record in tables.data(tables.current("civic/ledger/data/transfers.csv"))
    ]
    if all(len(row) == len(types) and all(map(fits, row, types)) for row in rows):
        yield from (
            (row_no, *map(typed, row, types)) for row_no, row in enumerate(rows, 1)
        )


def dataset_reload(tables):
    for resource in sources.list_resources(tables):
        file_ids = tables.deliveries.get(resource.file_path, [])
        if resource.fields and len(file_ids) > 1:
            valid_file_ids = [
                file_id
                for file_id in file_ids
                if resource.accepts(tables.data(file_id))
            ]
            row_counts = [len(tables.data(file_id)) for file_id in valid_file_ids]
            for mode, n_rows in (
                ("replace", sum(row_counts[-1:])),
                ("append", sum(row_counts)),
            ):
                yield (
                    *resource.identity,
                    mode,
                    len(valid_file_ids),
                    len(file_ids) - len(valid_file_ids),
                    ([None] + valid_file_ids)[-1],
                    n_rows,
                )


def dataset_from_query(tables):
    customers = {
        row.c_custkey: (row.c_name, row.c_mktsegment) for row in tables.customer
    }
    for row in tables.orders:
        yield (
            row.o_orderkey,
            row.o_orderdate,
            row.o_orderstatus,
            row.o_totalprice,
            *customers.get(row.o_custkey, (None, None)),
        )


def derive_catalog_entries(tables):
    for _, request in sorted(
        {request.request_id: request for request in tables.catalog_requests}.items()
    ):
        namespace = request.ns_name or ""
        normalized_name = term(request.dataset_name)
        layout = "tab-aoa" if request.layout is None else request.layout
        error_conditions = {
            "no_name": not normalized_name,
            "bad_namespace": term(namespace) != namespace,
            "bad_layout": layout not in LAYOUTS,
        }
        yield SimpleNamespace(
            request_id=request.request_id,
            sent_at=request.sent_at,
            uname=normalized_name,
            urn=(
                f"{namespace.lower()}:{normalized_name}"
                if namespace and normalized_name is not None
                else normalized_name
            ),
            layout=layout,
            descriptor=Descriptor(parse_json(request.info)),
            fault=next(
                (error for error, applies in error_conditions.items() if applies), None
            ),
        )


def catalog_derive(tables):
    used_urns = {row.urn for row in tables.dataset_meta}
    for entry in derive_catalog_entries(tables):
        status = entry.fault or (
            "duplicate" if entry.urn in used_urns else "registered"
        )
        if status == "registered":
            used_urns.add(entry.urn)
        yield entry.request_id, entry.uname, entry.urn, entry.descriptor.names, entry.descriptor.types, status


def dataset_refill(tables):
    for urn in ("geo:city_codes", "geo:city_updates"):
        yield from (("city backup", *row.values, urn) for row in tables[urn].view)
    yield from (
        ("geo:city_archive", *row.values, None)
        for row in tables["geo:city_archive"].view
    )
    for row in tables["geo:city_codes"].view:
        yield (
            "geo:city_codes" if row.extinction is None else "geo:city_archive"
        ), *row.values, None
