"""Expected entries in the reports produced by the queries."""

from tests.brute_force.merges import merge_replay
from tests.brute_force.places import parse_range_list
from tests.brute_force.values import as_list, get_member, parse_json


def unreadable_packages(tables):
    return [
        row.package_path
        for row in tables.packages
        if not as_list(get_member(parse_json(row.descriptor_json), "resources"))
    ]


def invalid_range_lists(tables):
    cities = tables["geo:city_codes"].view
    return [
        row.row_no
        for row in cities
        if row.postalcode_ranges and not parse_range_list(row.postalcode_ranges)
    ]


def refused_merges(tables):
    accepted_merge_ids = {row[1] for row in merge_replay(tables)}
    return [
        row.merge_id
        for row in tables.merge_requests
        if row.verb == "into" and row.merge_id not in accepted_merge_ids
    ]


def refused_conversions(tables):
    for dataset in tables.datasets:
        object_keys = {
            key
            for row in dataset.rows
            if isinstance(row.value, dict)
            for key in row.value
        }
        if dataset.layout in ("tab-aoo", "tab-1opr") and not (
            dataset.fields and object_keys <= set(dataset.names)
        ):
            yield dataset.urn


def unpublished_datasets(tables):
    tabular_layouts = ("tab-aoa", "tab-aoo", "tab-1apr", "tab-1opr")
    return [
        dataset.urn
        for dataset in tables.datasets
        if not dataset.fields or dataset.layout not in tabular_layouts
    ]
