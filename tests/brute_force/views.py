from bisect import bisect_left
from fractions import Fraction

from tests.brute_force import columns, places
from tests.brute_force.values import (
    normalize_column_name,
    compact,
    group_by,
    nulls_last,
    term,
    total,
)


def typed_view(tables):
    for row in tables["fiscal:payments"].view:
        yield row.row_no, *row.values, row.values.count(None) - row.texts.count(None)


def view_key_order(tables):
    key_columns_by_urn = {
        "fiscal:payments": ["payment_id"],
        "geo:city_codes": ["state", "lexlabel"],
        "ref:language_tags": [],
    }
    for urn, key_columns in key_columns_by_urn.items():
        sorted_rows = sorted(
            tables[urn].view,
            key=lambda row: [
                nulls_last(getattr(row, column)) for column in key_columns
            ],
        )
        yield from (
            (urn, row.row_no, sort_no) for sort_no, row in enumerate(sorted_rows, 1)
        )


def _build_lookup(view, key_column):
    index = group_by(view, lambda row: getattr(row, key_column))
    return lambda key: [] if key is None else index.get(key, [])


def dataset_join(tables):
    lookup_countries = _build_lookup(
        tables["ref:country_codes"].view, "iso3166_1_alpha_2"
    )
    return [
        (*tag.values, country.official_name_en)
        for tag in tables["ref:language_tags"].view
        for country in lookup_countries(tag.territory)
    ]


def dataset_join_multi(tables):
    lookup_countries = _build_lookup(
        tables["ref:country_codes"].view, "iso3166_1_alpha_2"
    )
    lookup_languages = _build_lookup(tables["ref:language_codes"].view, "alpha2")
    joined_rows = [
        (
            tag.lang,
            tag.defs,
            language.english and language.english[:30],
            country.official_name_en,
        )
        for tag in tables["ref:language_tags"].view
        for country in lookup_countries(tag.territory)
        for language in lookup_languages(tag.langtype)
    ]
    sorted_keys = sorted(nulls_last(row[0]) for row in joined_rows)
    return [
        (*row, bisect_left(sorted_keys, nulls_last(row[0])) + 1) for row in joined_rows
    ]


def sql_over_datasets(tables):
    payments = tables["fiscal:payments"].view
    lookup_states = _build_lookup(tables["geo:state_codes"].view, "subdivision")
    joined_rows = [
        (term(state.name), row.paid_at and row.paid_at.year, row.amount)
        for row in payments
        for state in lookup_states(row.state)
    ]
    for key, rows in group_by(joined_rows, lambda row: row[:2]).items():
        yield *key, len(rows), total(row[2] for row in rows), 100 * len(rows) / len(
            payments
        )


def dataset_select(tables):
    for lookup_type, dataset in (
        ("by_urn", tables["fiscal:budget"]),
        ("by_name", tables["census:age_counts"]),
    ):
        yield from (
            (lookup_type, *row.place, dataset.dataset_id, compact(row.value))
            for row in dataset.rows
        )


def rows_explode(tables):
    for dataset in tables.datasets:
        if dataset.layout == "tab-aoa":
            yield from (
                (*row.place, dataset.dataset_id, compact(row.value), False)
                for row in dataset.rows
            )
        else:
            error = compact(
                {"ERROR": f"JTD {dataset.layout} IS UNKNOWN OR UNDER CONSTRUCTION."}
            )
            yield from (
                (chunk.chunk_id, 0, dataset.dataset_id, error, True)
                for chunk in dataset.chunks
            )


def get_rows_with_header(dataset):
    return [(0, compact(dataset.names))] + [
        (row.row_no, compact(row.value)) for row in dataset.rows
    ]


def rows_with_header(tables):
    return [
        (dataset.dataset_id, *row)
        for dataset in tables.datasets
        if dataset.fields
        for row in get_rows_with_header(dataset)
    ]


def to_json_object(dataset, row):
    return compact(
        {
            name: cell
            for name, cell in zip(dataset.names, dataset.cells(row.value))
            if name is not None
        }
    )


def rows_as_objects(tables):
    return [
        (*row.place, dataset.dataset_id, to_json_object(dataset, row))
        for dataset in tables.datasets
        if dataset.fields
        for row in dataset.rows
    ]


def rows_pack(tables):
    for dataset in tables.datasets:
        for pack_no, start in enumerate(range(0, len(dataset.rows), 1000), 1):
            batch = [row.value for row in dataset.rows[start : start + 1000]]
            yield dataset.dataset_id, pack_no, len(batch), compact(batch)


def rows_with_metadata(tables):
    namespaces = {
        row.ns_name: (row.ns_name, row.ns_id, row.dft_lang) for row in tables.dataset_ns
    }
    for dataset in tables.datasets:
        metadata = (
            dataset.dataset_id,
            dataset.urn,
            dataset.layout,
            dataset.is_canonic,
            *namespaces[dataset.ns_name],
        )
        yield from (
            (chunk.chunk_id, *metadata, chunk.is_distrib, chunk.j)
            for chunk in dataset.chunks
        )


def get_key_cells(dataset, row):
    return [pos and row.texts[pos - 1] for pos in dataset.key_positions]


def composite_key(tables):
    for dataset in tables.datasets:
        for row in dataset.rows if dataset.key_names else []:
            key_cells = get_key_cells(dataset, row)
            yield *row.place, dataset.dataset_id, (
                None if None in key_cells else ";".join(key_cells)
            )


def canonic_union(tables):
    for canonical in tables.datasets:
        for dataset in (
            tables.datasets if canonical.is_canonic and canonical.fields else []
        ):
            if dataset is canonical or (
                dataset.sametypes_as == canonical.urn
                and dataset.types == canonical.types
            ):
                yield from (
                    (canonical.urn, *row.place, dataset.urn, row.texts)
                    for row in dataset.rows
                )


def sql_state_report(tables):
    budgets_by_state, age_counts_by_state, cities_by_state = (
        group_by(tables[urn].view, lambda row: row.state)
        for urn in ("fiscal:budget", "census:age_counts", "geo:city_codes")
    )
    row_totals = {
        row[:2]: row[2]
        for row in [*columns.slice_sum_float(tables), *columns.slice_sum_int(tables)]
    }
    for state in {*budgets_by_state, *age_counts_by_state, *cities_by_state} - {None}:
        budget, population = (
            total(row_totals[row.place] for row in rows_by_state.get(state, []))
            for rows_by_state in (budgets_by_state, age_counts_by_state)
        )
        postal_ranges = [
            places.parse_range_list(row.postalcode_ranges)
            for row in cities_by_state.get(state, [])
        ]
        coverage_pct = Fraction(
            100 * sum(map(bool, postal_ranges)), len(postal_ranges) or 1
        )
        bounds = sum(sum(postal_ranges, []), ())
        rounded_coverage = float(
            columns.round_half_away_from_zero(coverage_pct, 2)
        ), int(columns.round_half_away_from_zero(coverage_pct, 0))
        postal_span = f"[{min(bounds)} {max(bounds) - 1}]" if bounds else None
        yield state, budget, population, *rounded_coverage, postal_span, normalize_column_name(
            state
        ), columns.compute_bucket(
            state, 3, 3
        )
