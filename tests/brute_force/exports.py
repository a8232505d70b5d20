from tests.brute_force import catalog, views
from tests.brute_force.values import (
    make_unique_column_names,
    compact,
    group_by,
    drop_nulls,
    term,
    total,
)


def export_csv(tables):
    return [row.values for row in tables["fiscal:payments"].view]


def export_json_arrays(tables):
    return views.get_rows_with_header(tables["geo:city_codes"])


def export_json_objects(tables):
    payments = tables["fiscal:payments"]
    return [(row.row_no, views.to_json_object(payments, row)) for row in payments.rows]


def export_query(tables):
    for payee, rows in group_by(
        tables["fiscal:payments"].view, lambda row: row.payee
    ).items():
        aggregates = (
            len(rows),
            total(row.amount for row in rows),
            max(drop_nulls(row.paid_at for row in rows), default=None),
        )
        yield from ((out_format, payee, *aggregates) for out_format in ("csv", "text"))


def export_catalog(tables):
    return [
        (summary["id"], sort_no, compact(summary))
        for sort_no, summary in enumerate(catalog.build_summary_objects(tables), 1)
    ]


def export_diagram(tables):
    for box_no, dataset in enumerate(
        sorted(tables.datasets, key=lambda dataset: dataset.dataset_id), 1
    ):
        entries = [
            "-" * (field_pos in (dataset.key_positions or []))
            + f"{column}:{field_type}"
            for field_pos, (name, column, field_type) in enumerate(
                zip(
                    dataset.names,
                    make_unique_column_names(dataset.names),
                    dataset.types,
                ),
                1,
            )
            if None not in (name, field_type)
        ]
        yield box_no, f"[{dataset.dataset_name}|{';'.join(entries)}]".replace(
            "\n", " "
        ).replace("\r", " ")


def export_packages(tables):
    for dataset in tables.datasets:
        if dataset.fields and dataset.layout in (
            "tab-aoa",
            "tab-aoo",
            "tab-1apr",
            "tab-1opr",
        ):
            urn = ":".join(
                filter(None, [dataset.ns_name.lower(), term(dataset.dataset_name)])
            )
            yield urn, 0, dataset.names, dataset.types, dataset.key_names
            yield from (
                (urn, row.row_no, row.texts, None, None) for row in dataset.rows
            )
