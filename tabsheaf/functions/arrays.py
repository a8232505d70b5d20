"""Helpers for array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabsheaf.functions.binding import let


def sorted_distinct(array: Column, ignore_nulls: bool = False) -> Column:
    """Return the distinct elements in ascending order. Null sorts last, or is dropped if `ignore_nulls` is set."""
    return F.array_sort(
        F.array_distinct(F.array_compact(array) if ignore_nulls else array)
    )


def drop_first(array: Column) -> Column:
    """Return the array without its first element."""
    return F.slice(array, 2, F.size(array))


def position_map(array: Column) -> Column:
    """Map each non-null element to the 1-based position of its last occurrence."""

    def map_last_positions(reversed_array: Column) -> Column:
        def build_entry(element: Column) -> Column:
            return F.struct(
                element,
                (
                    F.size(reversed_array)
                    + 1
                    - F.array_position(reversed_array, element)
                ).cast("int"),
            )

        return F.map_from_entries(
            F.transform(F.array_distinct(F.array_compact(reversed_array)), build_entry)
        )

    return let(F.reverse(array), map_last_positions)


def has_null(array: Column) -> Column:
    return F.exists(array, lambda element: element.isNull())


def collect_sorted_by(column: str, *, by: str) -> Column:
    """Collect a column into an array sorted by the `by` column. Use only for groups of bounded size."""
    return F.sort_array(F.collect_list(F.struct(by, column)))[column]
