"""Row-level operations on bags (multisets).

A bag is a map from element to count. Counts may be zero, negative or null; an element with such a
count is still *present* as a map key, which differs from being absent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabsheaf.functions.json_text import MEMBERS_TYPE, read_json

BAG_TYPE = "map<string,bigint>"

_NULL_COUNT_SENTINEL = -(2**63)
_MAYBE_NON_INTEGER_PATTERN = r'"\s*+:\s*+(?!(?:null|-?[0-9]++)\s*+[,}])'


def empty_bag() -> Column:
    return F.create_map().cast(BAG_TYPE)


def parse_bag(text: Column) -> Column:
    """Parse a JSON object as a bag. Other text yields null, and counts that are not 32-bit integers become null."""
    # A plain cast would coerce 2.5, "2" and true to counts, so use it only where such values cannot occur.
    validated_bag = F.transform_values(
        read_json(text, MEMBERS_TYPE),
        lambda _, count: F.when(
            F.schema_of_variant(count) == "BIGINT", count.try_cast("int")
        ),
    )
    return (
        F.when(text.rlike(_MAYBE_NON_INTEGER_PATTERN), validated_bag)
        .otherwise(read_json(text, "map<string,int>"))
        .cast(BAG_TYPE)
    )


def might_contain(text: Column, element: str) -> Column:
    """Build a cheap prefilter on JSON text that matches every bag with the element as a literal or escaped key."""
    return text.contains(f'"{element}"') | text.contains("\\")


def cardinality(bag: Column) -> Column:
    """Return the sum of the bag's counts."""
    return F.aggregate(
        F.array_compact(F.map_values(bag)),
        F.lit(0).cast("bigint"),
        lambda acc, count: acc + count,
    )


def element_count(bag: Column, element: str | Column) -> Column:
    return F.try_element_at(bag, F.lit(element))


def contains(bag: Column, element: str | Column) -> Column:
    """Check whether the element has a non-null count in the bag, including zero."""
    return element_count(bag, element).isNotNull()


def scale(bag: Column, factor: int | Column) -> Column:
    return F.transform_values(bag, lambda _, count: count * factor)


def intersect(left: Column, right: Column) -> Column:
    """Return the elements present in both bags with their minimum count, which is null if either count is null."""

    def min_count(_: Column, a: Column, b: Column) -> Column:
        return F.when(a.isNotNull() & b.isNotNull(), F.least(a, b))

    zipped = F.map_zip_with(
        _fill_null_counts(left), _fill_null_counts(right), min_count
    )
    intersection = F.map_filter(zipped, lambda _, count: count.isNotNull())
    return F.transform_values(
        intersection, lambda _, count: F.when(count != _NULL_COUNT_SENTINEL, count)
    )


def union(left: Column, right: Column) -> Column:
    """Return the elements present in either bag with their maximum count. A null bag is treated as empty."""
    return F.map_zip_with(
        _coalesce_empty(left), _coalesce_empty(right), lambda _, a, b: F.greatest(a, b)
    )


def add(left: Column, right: Column) -> Column:
    """Return the elements present in either bag with their counts summed. A null bag is treated as empty."""
    return F.map_zip_with(
        _coalesce_empty(left),
        _coalesce_empty(right),
        lambda _, a, b: F.coalesce(a + b, a, b),
    )


def is_sub_bag(left: Column, right: Column) -> Column:
    """Check whether every element in `left` has an equal or greater count in `right`; null if either bag is null."""
    containment = F.map_zip_with(
        _fill_null_counts(left),
        right,
        lambda _, a, b: a.isNull() | F.coalesce(a <= b, F.lit(False)),
    )
    return F.forall(F.map_values(containment), lambda is_contained: is_contained)


def _coalesce_empty(bag: Column) -> Column:
    return F.coalesce(bag, empty_bag())


def _fill_null_counts(bag: Column) -> Column:
    """Replace null counts with a sentinel, so that a null after zipping two bags means the element is absent."""
    return F.transform_values(
        bag, lambda _, count: F.coalesce(count, F.lit(_NULL_COUNT_SENTINEL))
    )
