import re
from functools import cache
from itertools import combinations, pairwise

from tests.brute_force.values import group_by, term


def parse_range_list(text):
    normalized = (text or "").replace("-", "")
    if not re.fullmatch(r"\[[0-9]+ [0-9]+\]( \[[0-9]+ [0-9]+\])*", normalized):
        return []
    pairs = [tuple(map(int, pair.split())) for pair in normalized[1:-1].split("] [")]
    return (
        [(first, last + 1) for first, last in pairs]
        if all(first <= last < 2**31 - 1 for first, last in pairs)
        else []
    )


def _get_city_ranges(tables):
    return [
        (row, position, *bounds)
        for row in tables["geo:city_codes"].view
        for position, bounds in enumerate(parse_range_list(row.postalcode_ranges), 1)
    ]


def ranges_parse(tables):
    return [
        (row.row_no, position, lo, hi)
        for row, position, lo, hi in _get_city_ranges(tables)
    ]


def ranges_format(tables):
    for key, ranges in group_by(
        _get_city_ranges(tables),
        lambda city_range: (city_range[0].state, city_range[0].lexlabel),
    ).items():
        yield *key, " ".join(
            f"[{lo} {hi - 1}]"
            for lo, hi in sorted(city_range[2:] for city_range in ranges)
        ), len(ranges)


def postal_range_lookup(tables):
    ranges = _get_city_ranges(tables)

    @cache
    def look_up_city(code):
        matches = [
            (hi - lo, row.row_no, row.lexlabel)
            for row, _, lo, hi in ranges
            if code is not None and lo <= code < hi
        ]
        return (
            len({match[1] for match in matches}),
            *min(matches, default=[None] * 3)[1:],
        )

    for row in tables["fiscal:payments"].view:
        digits = (row.postal_code or "").replace("-", "")
        code = int(digits) if re.fullmatch("[0-9]{1,9}", digits) else None
        yield *row.place, code, *look_up_city(code)


def postal_range_overlaps(tables):
    overlaps_by_pair = {}
    for (city_a, _, lo_a, hi_a), (city_b, _, lo_b, hi_b) in combinations(
        _get_city_ranges(tables), 2
    ):
        if lo_a < hi_b and lo_b < hi_a and city_a is not city_b:
            overlaps_by_pair.setdefault((city_a.row_no, city_b.row_no), []).append(
                (max(lo_a, lo_b), min(hi_a, hi_b))
            )
    for pair, overlaps in overlaps_by_pair.items():
        endpoints = sorted({endpoint for overlap in overlaps for endpoint in overlap})
        yield (
            *pair,
            endpoints[0],
            sum(
                end - start
                for start, end in pairwise(endpoints)
                if any(lo <= start < hi for lo, hi in overlaps)
            ),
        )


def _group_labels_by_term(view, column):
    labels = {}
    for row in view:
        if (
            row.state is not None
            and row.lexlabel is not None
            and term(getattr(row, column))
        ):
            labels.setdefault((row.state, term(getattr(row, column))), set()).add(
                row.lexlabel
            )
    return labels


def _index_names_and_synonyms(tables):
    return (
        _group_labels_by_term(tables["geo:city_codes"].view, "name"),
        _group_labels_by_term(tables["geo:city_synonyms"].view, "synonym"),
    )


def city_name_resolve(tables):
    names, synonyms = _index_names_and_synonyms(tables)
    for row in tables["fiscal:payments"].view:
        key = row.state, term(row.city)
        labels = names.get(key) or synonyms.get(key) or []
        yield (
            *row.place,
            "name" if key in names else "synonym" if labels else "none",
            len(labels),
            min(labels, default=None),
        )


def edit_distance(a, b):
    previous = range(len(b) + 1)
    for i, char_a in enumerate(a, 1):
        current = [i]
        for j, char_b in enumerate(b, 1):
            current.append(
                min(
                    previous[j] + 1,
                    current[-1] + 1,
                    previous[j - 1] + (char_a != char_b),
                )
            )
        previous = current
    return previous[-1]


def city_fuzzy_match(tables):
    names, synonyms = _index_names_and_synonyms(tables)
    names_by_state = group_by(
        {(row.state, term(row.name)) for row in tables["geo:city_codes"].view},
        lambda pair: pair[0],
    )
    for state, unmatched_name in (
        {(row.state, term(row.city)) for row in tables["fiscal:payments"].view}
        - names.keys()
        - synonyms.keys()
    ):
        if state is not None and unmatched_name:
            candidates = [
                name
                for _, name in names_by_state.get(state, [])
                if name and len(set(name) ^ set(unmatched_name)) <= 4
            ]
            matches = sorted(
                pair
                for pair in (
                    (edit_distance(unmatched_name, name), name) for name in candidates
                )
                if pair[0] <= 2
            )
            if matches:
                yield state, unmatched_name, matches[0][1], matches[0][0], sum(
                    distance == matches[0][0] for distance, _ in matches
                )


def synonym_clusters(tables):
    names, synonyms = _index_names_and_synonyms(tables)
    cities = {
        (row.state, row.lexlabel)
        for row in tables["geo:city_codes"].view
        if None not in (row.state, row.lexlabel)
    }
    cluster_by_city = {city: {city[1]} for city in cities}
    for key in names.keys() | synonyms.keys():
        state = key[0]
        merged_cluster = set().union(
            *(
                cluster_by_city.get((state, label), ())
                for label in names.get(key, set()) | synonyms.get(key, set())
            )
        )
        cluster_by_city.update(
            {(state, label): merged_cluster for label in merged_cluster}
        )
    return [
        (*city, min(labels), len(labels)) for city, labels in cluster_by_city.items()
    ]
