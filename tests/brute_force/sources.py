from collections import Counter
from itertools import zip_longest

from tests.brute_force.tables import Descriptor
from tests.brute_force.values import (
    as_list,
    normalize_column_name,
    split_csv_record,
    fits,
    drop_nulls,
    get_member,
    parse_json,
    build_file_urn,
)


class Resource(Descriptor):
    def __init__(self, package_path, position, value, package_namespace=None):
        super().__init__(value)
        self.identity = (package_path, position)
        self.position = position
        self.name, self.path, self.lang = (
            get_member(value, name) for name in ("name", "path", "lang")
        )
        self.file_path = None if self.path is None else f"{package_path}/{self.path}"
        default_namespace = (
            package_path.split("/")[0]
            if package_namespace is None
            else package_namespace
        )
        self.namespace = get_member(value, "ns") or default_namespace

    def judge(self, record):
        """Validate a CSV record and return (cells, error code, 1-based position of the first type mismatch)."""
        cells = split_csv_record(record.record_text)
        if len(cells) != len(self.types):
            return cells, "width", None
        invalid_positions = [
            field_pos
            for field_pos, (cell, field_type) in enumerate(zip(cells, self.types), 1)
            if not fits(cell, field_type)
        ]
        return (
            (cells, "type", invalid_positions[0])
            if invalid_positions
            else (cells, None, None)
        )

    def accepts(self, records):
        return not any(self.judge(record)[1] for record in records)


def _parse_package_resources(package):
    return as_list(get_member(parse_json(package.descriptor_json), "resources"))


def list_resources(tables):
    return [
        Resource(package.package_path, position, value)
        for package in tables.packages
        for position, value in enumerate(_parse_package_resources(package), 1)
    ]


def entries(tables):
    """Yield the ID, corrected resources and selected resources for each package entry in the manifest."""
    resources_by_package = {
        package.package_path: _parse_package_resources(package)
        for package in tables.packages
    }
    for entry in sorted(tables.manifest_entries, key=lambda entry: entry.entry_id):
        if entry.entry_group in ("remote", "local"):
            spec = parse_json(entry.spec)
            raw_resources = resources_by_package.get(entry.entry_key, [])
            corrections = as_list(get_member(spec, "_corrections_", "resources")) + [
                {}
            ] * len(raw_resources)
            corrected_resources = [
                Resource(
                    entry.entry_key,
                    position,
                    (value or {}) | (correction or {}),
                    get_member(spec, "_corrections_", "ns"),
                )
                for position, (value, correction) in enumerate(
                    zip(raw_resources, corrections), 1
                )
            ]
            is_selector = type(spec) is str and spec != ""
            yield (
                entry.entry_id,
                corrected_resources,
                [
                    resource
                    for resource in corrected_resources
                    if not is_selector or spec in (resource.name, resource.path)
                ],
            )


def package_scan(tables):
    return [
        (
            *resource.identity,
            resource.name,
            resource.path,
            resource.namespace,
            resource.lang,
            len(resource.fields),
        )
        for resource in list_resources(tables)
    ]


def descriptor_corrections(tables):
    for entry_id, corrected_resources, _ in entries(tables):
        for resource in corrected_resources:
            yield entry_id, resource.position, resource.name, resource.path, resource.namespace, resource.lang, resource.key_names, resource.types


def resource_filter(tables):
    for entry_id, corrected_resources, selected_resources in entries(tables):
        yield from (
            (entry_id, resource.position, "kept", resource.name, resource.path)
            for resource in selected_resources
        )
        if not selected_resources:
            yield entry_id, 0, (
                "no_match" if corrected_resources else "no_package"
            ), None, None


def csv_scan(tables):
    for resource in list_resources(tables):
        for record in (
            tables.data(tables.current(resource.file_path)) if resource.fields else []
        ):
            yield *resource.identity, record.record_no, *resource.judge(record)


def csv_header_drift(tables):
    for resource in list_resources(tables):
        header = tables.header(tables.current(resource.file_path))
        if header is None:
            continue
        expected_names = [name or "" for name in resource.names]
        for field_pos, (expected, actual) in enumerate(
            zip_longest(
                expected_names, [cell or "" for cell in split_csv_record(header)]
            ),
            1,
        ):
            if actual is None or expected is None:
                yield *resource.identity, field_pos, expected, actual, (
                    "missing" if actual is None else "extra"
                )
            elif expected != actual:
                drift = (
                    "spelling"
                    if normalize_column_name(expected) == normalize_column_name(actual)
                    else "moved" if actual in expected_names else "renamed"
                )
                yield *resource.identity, field_pos, expected, actual, drift


def csv_folder_scan(tables):
    for entry in tables.manifest_entries:
        if entry.entry_group == "local-csv":
            spec = parse_json(entry.spec)
            folder = spec if type(spec) is str else get_member(spec, "folder")
            csv_paths = [
                path
                for path in tables.deliveries
                if path.rpartition("/")[0] == folder and path.endswith(".csv")
            ]
            for path in set(drop_nulls(spec)) if isinstance(spec, list) else csv_paths:
                yield (
                    entry.entry_id,
                    path,
                    tables.current(path),
                    get_member(spec, "separator") or ",",
                    build_file_urn(entry.entry_key, path),
                )


def infer_fields(tables, file_id, separator):
    header = tables.header(file_id)
    names = [] if header is None else split_csv_record(header, separator)
    rows = [
        cells
        for record in tables.data(file_id)
        if len(cells := split_csv_record(record.record_text, separator)) == len(names)
    ]
    for index, name in enumerate(names):
        values = drop_nulls(row[index] for row in rows)
        compatible_types = [
            field_type
            for field_type in ("boolean", "number", "date", "datetime")
            if values and all(fits(v, field_type) for v in values)
        ]
        yield index + 1, name, (compatible_types + ["string"])[0], len(values)


def csv_infer_types(tables):
    for entry_id, path, file_id, separator, _ in csv_folder_scan(tables):
        yield from (
            (entry_id, path, *field)
            for field in infer_fields(tables, file_id, separator)
        )


def csv_delivery_diff(tables):
    for path, file_ids in tables.deliveries.items():
        if len(file_ids) > 1:
            previous_counts, current_counts = (
                Counter(record.record_text for record in tables.data(file_id))
                for file_id in file_ids[-2:]
            )
            yield from (
                (path, text, previous_counts[text], current_counts[text])
                for text in previous_counts | current_counts
                if previous_counts[text] != current_counts[text]
            )
