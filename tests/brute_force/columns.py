import math
from fractions import Fraction

from tests.brute_force.values import (
    as_list,
    to_cell_text,
    group_by,
    drop_nulls,
    sha1_id,
    term,
    total,
    typed,
)


def _map_payments(tables, transform):
    return [(*row.place, *transform(row)) for row in tables["fiscal:payments"].view]


def _sum_slice(cells, field_type):
    values = [typed(to_cell_text(cell), field_type) for cell in drop_nulls(cells)]
    return None if None in values else sum(values, 0.0 if field_type == "float" else 0)


def slice_sum_float(tables):
    for row in tables["fiscal:budget"].rows:
        yield *row.place, _sum_slice(as_list(row.value)[3:15], "float"), _sum_slice(
            as_list(row.value)[3:6], "float"
        )


def slice_sum_int(tables):
    for row in tables["census:age_counts"].rows:
        result = _sum_slice(as_list(row.value)[2:], "integer")
        failed = result is None or not -(2**63) <= result < 2**63
        yield *row.place, None if failed else result, failed


def round_half_away_from_zero(value, digits):
    return Fraction(
        math.floor(abs(value) * 10**digits + Fraction(1, 2)), 10**digits
    ) * (1 if value > 0 else -1)


def safe_percent(tables):
    for key, rows in group_by(
        tables["fiscal:payments"].view, lambda row: (row.state, row.payee)
    ).items():
        numerator = total(row.amount for row in rows)
        denominator = total(row.planned for row in rows)
        if numerator is None or denominator is None or numerator == 0:
            yield *key, 0.0, None if None in (numerator, denominator) else 0.0, 0.0, 0
        elif denominator == 0:
            yield *key, math.inf, math.inf, math.inf, None
        else:
            exact_pct = 100 * Fraction(numerator) / Fraction(denominator)
            integer_pct = int(round_half_away_from_zero(exact_pct, 0))
            yield *key, float(exact_pct), float(exact_pct), float(
                round_half_away_from_zero(exact_pct, 2)
            ), (integer_pct if abs(integer_pct) < 2**63 else None)


def round_measures(tables):
    def round_rate(rate, digits):
        return (
            None
            if rate is None
            else float(round_half_away_from_zero(Fraction(repr(rate)), digits))
        )

    return _map_payments(
        tables, lambda row: [round_rate(row.rate, digits) for digits in (0, 2)]
    )


def hash_id(tables):
    return _map_payments(
        tables,
        lambda row: [sha1_id(row.payee) if row.payee else {"": 0}.get(row.payee)],
    )


def compute_bucket(text, digits=2, start=2):
    if not text:
        return {"": "0"}.get(text)
    candidates = [
        str(sha1_id(text))[position - 1 : position - 1 + digits]
        for position in range(start, 7)
    ]
    return next(
        (candidate for candidate in candidates if not candidate.startswith("0")), None
    )


def hash_bucket(tables):
    return _map_payments(tables, lambda row: [compute_bucket(row.payee)])


def term_normalize(tables):
    return _map_payments(tables, lambda row: [term(row.payee), term(row.memo)])


def text_preview(tables):
    return _map_payments(
        tables,
        lambda row: [row.memo[:60] + "..." if len(row.memo or "") > 60 else row.memo],
    )


def json_array_to_text(tables):
    row_per_chunk_datasets = [
        dataset for dataset in tables.datasets if dataset.layout == "tab-1apr"
    ]
    return [
        (chunk.chunk_id, dataset.dataset_id, typed(chunk.j, "array"))
        for dataset in row_per_chunk_datasets
        for chunk in dataset.chunks
    ]


def array_dedupe(tables):
    def deduplicate_tags(row):
        if row.tags is None:
            return None, None
        distinct_tags = sorted(set(drop_nulls(row.tags)))
        return distinct_tags + [None] * (None in row.tags), distinct_tags

    return _map_payments(tables, deduplicate_tags)


def array_drop_first(tables):
    return _map_payments(tables, lambda row: [row.tags and row.tags[1:]])
