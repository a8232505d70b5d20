import operator
from collections import Counter
from decimal import Decimal
from functools import reduce
from itertools import combinations

from tests.brute_force.values import (
    as_list,
    compact,
    fits,
    group_by,
    drop_nulls,
    get_member,
    nulls_first,
    parse_json,
    typed,
)
from tests.brute_force.views import get_key_cells

NUMERIC_TYPES = ("integer", "bigint", "year", "number", "float")
CHECKED_LAYOUTS = ("tab-aoa", "tab-1apr", "tab-aoo")


def count_bad_rows(dataset):
    if dataset.layout == "tab-aoo":
        return sum(not isinstance(row.value, dict) for row in dataset.rows)
    return sum(
        not as_list(row.value)
        for row in dataset.rows
        if dataset.layout in CHECKED_LAYOUTS
    )


def _get_structure_findings(dataset):
    if dataset.layout not in CHECKED_LAYOUTS:
        return [("99", "ERROR", 1, f"layout {dataset.layout} cannot be checked")]
    if not dataset.rows:
        return [("1.1", "ERROR", 1, "the dataset has no rows")]
    n_bad = count_bad_rows(dataset)
    expected_shape = (
        "objects" if dataset.layout == "tab-aoo" else "arrays with an element"
    )
    warning = (
        "1.2",
        "WARNING",
        n_bad,
        f"{n_bad} of {len(dataset.rows)} rows are not {expected_shape}",
    )
    return [
        ("1.1", "SUCCESS", 0, None),
        warning if n_bad else ("1.2", "SUCCESS", 0, None),
    ]


def validate_structure(tables):
    return [
        (dataset.dataset_id, code, dataset.urn, *details)
        for dataset in tables.datasets
        for code, *details in _get_structure_findings(dataset)
    ]


def validation_report(tables):
    for dataset in tables.datasets:
        items = [
            {
                "code": parse_json(code),
                "pgroup": "structure",
                "status": status,
                "message": message,
            }
            for code, status, _, message in _get_structure_findings(dataset)
        ]
        yield dataset.dataset_id, compact(items), _format_report(
            filter(_is_failure, items)
        )


def validate_primary_key(tables):
    for dataset in tables.datasets:
        for key, rows in group_by(
            dataset.rows if dataset.key_names else [],
            lambda row: tuple(get_key_cells(dataset, row)),
        ).items():
            if len(rows) > 1 and None not in key:
                yield dataset.dataset_id, rows[0].row_no, rows[-1].row_no, list(
                    key
                ), len(rows)


def validate_cell_types(tables):
    for dataset, field_pos, field_type in tables.all_fields():
        for row in dataset.rows:
            if not fits(row.texts[field_pos - 1], field_type):
                yield *row.place, field_pos, dataset.dataset_id, field_type, row.texts[
                    field_pos - 1
                ]


def validate_foreign_keys(tables):
    def count_by_key(urn, *columns):
        return Counter(
            tuple(getattr(row, column) for column in columns)
            for row in tables[urn].view
        )

    country_keys = count_by_key("ref:country_codes", "iso3166_1_alpha_2")
    for child_urn, columns, parent_keys in (
        ("ref:language_tags", ["territory"], country_keys),
        ("geo:state_codes", ["country"], country_keys),
        ("geo:city_codes", ["state"], count_by_key("geo:state_codes", "subdivision")),
        (
            "geo:city_synonyms",
            ["state", "lexlabel"],
            count_by_key("geo:city_codes", "state", "lexlabel"),
        ),
    ):
        for key, n_rows in count_by_key(child_urn, *columns).items():
            if None not in key and key not in parent_keys:
                yield child_urn, *(*key, "")[:2], n_rows


def _coalesce(value, default):
    return default if value is None else value


def _passes_rule(rule, text):
    rule_type = get_member(rule, "test")
    threshold = get_member(rule, "value")
    if text is None or (rule_type != "filled" and threshold is None):
        return False
    if rule_type == "min":
        return fits(text, "number") and typed(text, "number") >= Decimal(threshold)
    return (
        len(text) <= Decimal(threshold)
        if rule_type == "max_length"
        else rule_type == "filled"
    )


def assert_rules(tables):
    for dataset in tables.datasets:
        for position, rule in enumerate(as_list(parse_json(dataset.asserts)), 1):
            field_name = get_member(rule, "field")
            texts = (
                dataset.column(dataset.names.index(field_name) + 1)
                if field_name in drop_nulls(dataset.names)
                else [None] * len(dataset.rows)
            )
            n_failed = sum(not _passes_rule(rule, text) for text in texts)
            status = (
                "SUCCESS"
                if not n_failed
                else "WARNING" if get_member(rule, "is_warning") is True else "ERROR"
            )
            message = get_member(rule, "message_fail" if n_failed else "message")
            yield (
                dataset.dataset_id,
                position,
                get_member(rule, "code"),
                _coalesce(get_member(rule, "pgroup"), "main"),
                status,
                message,
                n_failed,
            )


def assert_view_rules(tables):
    rules = (
        (
            "1.1",
            "keys",
            "ERROR",
            "payments without an id",
            None,
            lambda row: row.payment_id is None,
        ),
        (
            "1.2",
            "keys",
            "ERROR",
            "payments without a time",
            None,
            lambda row: row.paid_at is None,
        ),
        (
            "2.1",
            "amounts",
            "WARNING",
            "negative or missing amounts",
            None,
            lambda row: _coalesce(row.amount, -1) < 0,
        ),
        (
            "2.2",
            "amounts",
            "ERROR",
            "settled payments without an amount",
            None,
            lambda row: row.settled and row.amount is None,
        ),
        (
            "3.1",
            "main",
            "ERROR",
            "payments with over 100 tags",
            "tag lists are short",
            lambda row: len(row.tags or []) > 100,
        ),
    )
    for position, (
        code,
        group,
        severity,
        failure_message,
        success_message,
        violates_rule,
    ) in enumerate(rules, 1):
        n_failed = len(list(filter(violates_rule, tables["fiscal:payments"].view)))
        yield position, code, group, *(
            (severity, failure_message) if n_failed else ("SUCCESS", success_message)
        ), n_failed


def _is_failure(item):
    return _coalesce(get_member(item, "status"), "SUCCESS").upper() != "SUCCESS"


def assert_failures(tables):
    for run in tables.assert_runs:
        for position, item in enumerate(as_list(parse_json(run.assert_list)), 1):
            if _is_failure(item):
                group, status, code, message, data = (
                    item.get(name)
                    for name in ("pgroup", "status", "code", "message", "data")
                )
                data_json = None if data is None else compact(data)
                yield run.run_id, position, run.dataset_id, _coalesce(
                    group, "main"
                ), status, code, _coalesce(message, ""), data_json


def _format_report(items):
    defaults = {"code": "", "pgroup": "main", "status": "", "message": ""}
    return "\n".join(
        "* {} of {}: {} - {}.".format(
            *(_coalesce(get_member(item, name), defaults[name]) for name in defaults)
        )
        for item in items
    )


def assert_report(tables):
    for dataset_id, runs in group_by(
        tables.assert_runs, lambda run: run.dataset_id
    ).items():
        latest_run = max(runs, key=lambda run: (nulls_first(run.ran_at), run.run_id))
        items = as_list(parse_json(latest_run.assert_list))
        yield dataset_id, latest_run.run_id, _format_report(items), _format_report(
            filter(_is_failure, items)
        )


def get_sorted_numeric_values(dataset, field_pos):
    field_type = dataset.types[field_pos - 1]
    texts = dataset.column(field_pos) if field_type in NUMERIC_TYPES else []
    return sorted(map(float, drop_nulls(typed(text, field_type) for text in texts)))


def column_profile(tables):
    for dataset, field_pos, _ in tables.all_fields():
        counts = Counter(drop_nulls(dataset.column(field_pos)))
        most_common = min(
            counts.items(), key=lambda pair: (-pair[1], pair[0]), default=(None, 0)
        )
        sorted_values = get_sorted_numeric_values(dataset, field_pos) or [None]
        stats = (
            counts.total(),
            len(dataset.rows) - counts.total(),
            len(counts),
            max(map(len, counts), default=None),
        )
        yield dataset.dataset_id, field_pos, *stats, *most_common, sorted_values[
            0
        ], sorted_values[-1]


def duplicate_datasets(tables):
    non_empty_datasets = [
        dataset for dataset in tables.datasets if dataset.fields and dataset.rows
    ]
    for group in group_by(
        non_empty_datasets,
        lambda dataset: frozenset(
            Counter(tuple(row.texts) for row in dataset.rows).items()
        ),
    ).values():
        if len(group) > 1:
            yield from (
                (
                    dataset.dataset_id,
                    dataset.urn,
                    min(other.urn for other in group),
                    len(group),
                    len(dataset.rows),
                )
                for dataset in group
            )


def join_key_discovery(tables):
    string_columns = [
        (dataset, field_pos, set(drop_nulls(dataset.column(field_pos))))
        for dataset, field_pos, field_type in tables.all_fields()
        if field_type == "string"
    ]
    parents = [
        (dataset, values)
        for dataset, field_pos, values in string_columns
        if dataset.key_positions == [field_pos]
    ]
    for child, field_pos, values in string_columns:
        for parent, parent_keys in parents if len(values) >= 5 else []:
            if parent is not child and 10 * len(values & parent_keys) >= 9 * len(
                values
            ):
                yield child.dataset_id, field_pos, parent.dataset_id, len(values), len(
                    values & parent_keys
                )


def primary_key_discovery(tables):
    for dataset in tables.datasets:
        distinct_rows = {
            tuple(row.texts) for row in dataset.rows if drop_nulls(row.texts)
        }

        def is_unique_key(*positions):
            values = {
                tuple(cells[field_pos - 1] for field_pos in positions)
                for cells in distinct_rows
            }
            return len(values) == len(distinct_rows) > 1 and not any(
                None in value for value in values
            )

        positions = range(1, len(dataset.fields) + 1)
        single_column_keys = [
            field_pos for field_pos in positions if is_unique_key(field_pos)
        ]
        column_pairs = combinations(
            [
                field_pos
                for field_pos in positions
                if field_pos not in single_column_keys
            ],
            2,
        )
        for key in [
            *zip(single_column_keys),
            *(pair for pair in column_pairs if is_unique_key(*pair)),
        ]:
            yield dataset.dataset_id, key[0], key[-1], len(distinct_rows), set(
                key
            ) == set(dataset.key_positions or [])


def sql_assert_history(tables):
    def get_failures(run):
        return list(filter(_is_failure, as_list(parse_json(run.assert_list))))

    def count_failures_by_group(run):
        return Counter(
            _coalesce(item.get("pgroup"), "main") for item in get_failures(run)
        )

    valid_runs = [
        run
        for run in tables.assert_runs
        if isinstance(parse_json(run.assert_list), list)
    ]
    for dataset_id, runs in group_by(valid_runs, lambda run: run.dataset_id).items():
        bags, latest_run = list(map(count_failures_by_group, runs)), max(
            runs, key=lambda run: (nulls_first(run.ran_at), run.run_id)
        )
        aggregates = [
            compact(dict(reduce(op, bags)))
            for op in (operator.and_, operator.or_, operator.add)
        ]
        latest_has_fewest_failures = all(
            count_failures_by_group(latest_run) <= bag for bag in bags
        )
        yield dataset_id, len(
            runs
        ), *aggregates, latest_run.run_id, latest_has_fewest_failures, _format_report(
            get_failures(latest_run)
        )
