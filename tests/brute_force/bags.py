import re
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

from tests.brute_force.values import (
    JsonNumber,
    compact,
    group_by,
    drop_nulls,
    nulls_first,
    parse_json,
    total,
)


def _parse_count(value):
    is_integer = isinstance(value, JsonNumber) and re.fullmatch("-?[0-9]+", value)
    return int(value) if is_integer and -(2**31) <= int(value) < 2**31 else None


def _parse_bag(text):
    value = parse_json(text)
    return (
        {element: _parse_count(count) for element, count in value.items()}
        if isinstance(value, dict)
        else None
    )


def get_distinct_bags(tables):
    return [
        SimpleNamespace(**vars(row), a=_parse_bag(row.bag_a), b=_parse_bag(row.bag_b))
        for row in {r.bag_id: r for r in tables.bags}.values()
    ]


def _group_bags(tables):
    return group_by(get_distinct_bags(tables), lambda row: row.bag_group).items()


def group_counts_by_element(bags):
    pairs_by_element = group_by(
        (pair for bag in bags for pair in (bag or {}).items()), lambda pair: pair[0]
    )
    return {
        element: [count for _, count in pairs]
        for element, pairs in pairs_by_element.items()
    }


def is_subbag(inner, outer):
    if inner is None or outer is None:
        return None
    return all(
        outer.get(element) is not None and (count is None or count <= outer[element])
        for element, count in inner.items()
    )


def bag_explode(tables):
    return [
        (row.bag_id, element, row.bag_group, count)
        for row in get_distinct_bags(tables)
        for element, count in (row.a or {}).items()
    ]


def bag_cardinality(tables):
    return [
        (row.bag_id, None if row.a is None else sum(drop_nulls(row.a.values())))
        for row in get_distinct_bags(tables)
    ]


def bag_contains(tables):
    return [
        (bag_id, group, count)
        for bag_id, element, group, count in bag_explode(tables)
        if element == "other" and count is not None
    ]


def bag_scale(tables):
    return [
        (bag_id, factor, element, count and count * factor)
        for bag_id, element, _, count in bag_explode(tables)
        for factor in (3, 0, -1)
    ]


def bag_intersect_pair(tables):
    for row in get_distinct_bags(tables):
        for element, counts in group_counts_by_element([row.a, row.b]).items():
            if len(counts) == 2:
                yield row.bag_id, element, None if None in counts else min(counts)


def bag_union_pair(tables):
    for row in get_distinct_bags(tables):
        for element, counts in group_counts_by_element([row.a, row.b]).items():
            yield row.bag_id, element, max(drop_nulls(counts), default=None), total(
                counts
            )


def bag_is_sub_pair(tables):
    return [
        (row.bag_id, is_subbag(row.a, row.b), is_subbag(row.b, row.a))
        for row in get_distinct_bags(tables)
    ]


def _iter_group_elements(tables):
    for group, rows in _group_bags(tables):
        yield from (
            (group, element, counts, len(rows))
            for element, counts in group_counts_by_element(
                row.a for row in rows
            ).items()
        )


def bag_intersect_all(tables):
    return [
        (group, element, min(drop_nulls(counts), default=None))
        for group, element, counts, n_bags in _iter_group_elements(tables)
        if len(counts) == n_bags
    ]


def bag_union_all(tables):
    return [
        (group, element, max(drop_nulls(counts), default=None))
        for group, element, counts, _ in _iter_group_elements(tables)
    ]


def bag_sum_all(tables):
    return [
        (group, element, total(counts))
        for group, element, counts, _ in _iter_group_elements(tables)
    ]


def bag_is_sub_all(tables):
    for group, rows in _group_bags(tables):
        for row in rows:
            yield row.bag_id, group, (
                None
                if row.b is None
                else all(is_subbag(row.b, other.a or {}) for other in rows)
            )


def map_merge_agg(tables):
    for group, rows in _group_bags(tables):
        sorted_rows = sorted(
            rows, key=lambda row: (nulls_first(row.seen_at), row.bag_id)
        )
        merged = {
            element: (count, row.bag_id)
            for row in sorted_rows
            for element, count in (row.a or {}).items()
        }
        yield from ((group, element, *latest) for element, latest in merged.items())


def similar_pairs(bags, threshold, min_elements):
    positive_bags = {
        bag_id: {
            element: count
            for element, count in (bag or {}).items()
            if count and count > 0
        }
        for bag_id, bag in bags.items()
    }
    candidates = sorted(
        (bag_id, bag, sum(bag.values()))
        for bag_id, bag in positive_bags.items()
        if len(bag) >= min_elements
    )
    for (id_a, bag_a, weight_a), (id_b, bag_b, weight_b) in combinations(candidates, 2):
        if not bag_a.keys().isdisjoint(bag_b):
            intersection_weight = sum(
                min(bag_a[element], bag_b[element])
                for element in bag_a.keys() & bag_b.keys()
            )
            if (
                similarity := intersection_weight
                / (weight_a + weight_b - intersection_weight)
            ) >= threshold:
                yield id_a, id_b, similarity


def bag_similar_pairs(tables):
    return similar_pairs(
        {row.bag_id: row.a for row in get_distinct_bags(tables)}, 0.8, 5
    )


def bag_from_rows(tables):
    valid_payments = [
        row
        for row in tables["fiscal:payments"].view
        if row.state is not None and row.paid_at
    ]
    for key, rows in group_by(
        valid_payments, lambda row: (row.state, row.paid_at.date().replace(day=1))
    ).items():
        bag = Counter(tag for row in rows for tag in drop_nulls(row.tags or []))
        yield *key, compact(bag), bag.total()
