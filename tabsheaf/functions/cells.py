"""Extract rows from stored chunks and cells from rows.

A row is a losslessly parsed variant (see `json_text`). A field's cell is looked up by position in
an array row and by name in an object row. *Cell text* is a string's content or any other value's
compact JSON; it is null for JSON null and for missing cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabsheaf.functions.binding import let
from tabsheaf.functions.field_types import as_float, as_integer
from tabsheaf.functions.json_text import (
    MEMBERS_TYPE,
    element_texts,
    exact_json,
    variant_to_cell_texts,
    is_object,
    parse_stored,
    unwrapped,
)
from tabsheaf.model import PACKED_LAYOUTS, SINGLE_ROW_LAYOUTS

_MAX_DIRECT_CELLS = 12


def parse_chunk_rows(chunk: Column, layout: Column) -> Column:
    """Parse a chunk's JSON text into an array of row variants; null if rows cannot be extracted."""
    return extract_chunk_rows(parse_stored(chunk), layout)


def extract_chunk_rows(parsed_chunk: Column, layout: Column) -> Column:
    """Like `parse_chunk_rows`, but for an already parsed chunk."""
    return F.when(
        layout.isin(*PACKED_LAYOUTS), parsed_chunk.try_cast("array<variant>")
    ).when(layout.isin(*SINGLE_ROW_LAYOUTS), F.array(parsed_chunk))


def parse_chunk_rows_as_json(chunk: Column, layout: Column) -> Column:
    """Like `parse_chunk_rows`, but return JSON strings, for jobs that pass rows through without inspecting them."""
    row_json = F.when(
        F.coalesce(F.try_parse_json(chunk), parse_stored(chunk)).isNull(), "null"
    ).otherwise(chunk)
    return F.when(layout.isin(*PACKED_LAYOUTS), element_texts(chunk)).when(
        layout.isin(*SINGLE_ROW_LAYOUTS), F.array(row_json)
    )


def row_json(row: Column) -> Column:
    """Serialize a row as compact JSON."""
    return F.coalesce(exact_json(row), F.lit("null"))


def _extract_fields(row: Column, field_names: Column, cell_type: str) -> Column:
    n_fields = F.size(field_names)
    padded = F.concat(
        row.try_cast(f"array<{cell_type}>"),
        F.array_repeat(F.lit(None).cast(cell_type), n_fields),
    )
    by_name = let(
        row.try_cast(f"map<string,{cell_type}>"),
        lambda members: F.transform(
            field_names, lambda name: F.try_element_at(members, name)
        ),
    )
    return F.coalesce(F.slice(padded, 1, n_fields), by_name)


def extract_field_cells(row: Column, field_names: Column) -> Column:
    """Return the cell text of each field."""
    return F.transform(_extract_fields(row, field_names, "string"), unwrapped)


def extract_field_variants(row: Column, field_names: Column) -> Column:
    """Return each field's cell as a variant, preserving its JSON type. Serialize these with `exact_json`."""
    return _extract_fields(row, field_names, "variant")


def undeclared_members(row: Column, field_names: Column) -> Column:
    """Return the members of an object row that match no declared field; null for non-object rows."""
    return F.map_filter(
        row.try_cast(MEMBERS_TYPE),
        lambda name, _: F.array_position(field_names, name) == 0,
    )


def cell_text_at(row: Column, field_names: Column, position: Column) -> Column:
    """Return the cell text at the 1-based field position given by a column; null if the position is null."""
    # Only a constant path can fetch one cell without converting the others, so use one for each of the first few.
    direct_lookups = [
        F.try_variant_get(row, f"$[{index}]", "string")
        for index in range(_MAX_DIRECT_CELLS)
    ]
    return (
        F.when(position.isNull(), None)
        .when(
            (position <= _MAX_DIRECT_CELLS) & ~is_object(row),
            unwrapped(F.elt(position, *direct_lookups)),
        )
        .otherwise(F.try_element_at(extract_field_cells(row, field_names), position))
    )


def extract_key_cells(
    row: Column, field_names: Column, key_positions: Column
) -> Column:
    """Return the cell text of each key field in a row."""
    return F.transform(
        key_positions, lambda position: cell_text_at(row, field_names, position)
    )


def _non_null_cells_in_range(row: Column, first: int, last: int | None) -> Column:
    if first < 0:
        raise ValueError(
            "cells are numbered from 0, so the first one cannot be negative"
        )
    cells = F.coalesce(variant_to_cell_texts(row), F.array())
    if last is None or last < 0:
        return F.filter(cells, lambda cell, index: cell.isNotNull() & (index >= first))
    return F.filter(
        cells, lambda cell, index: cell.isNotNull() & index.between(first, last)
    )


def slice_sum_float(row: Column, first: int = 0, last: int | None = None) -> Column:
    """Sum an array row's cells from `first` to `last` (0-based, inclusive), or to the end if `last` is omitted.

    Null and missing cells count as 0. A type mismatch makes the sum null.
    """
    return F.aggregate(
        _non_null_cells_in_range(row, first, last),
        F.lit(0.0),
        lambda acc, cell: acc + as_float(cell),
    )


def slice_sum_int(row: Column, first: int = 0, last: int | None = None) -> Column:
    """Like `slice_sum_float`, but compute an exact integer sum; also null if the final sum overflows 64 bits."""
    zero = F.lit(0).cast("decimal(38,0)")
    total = F.aggregate(
        _non_null_cells_in_range(row, first, last),
        zero,
        lambda acc, cell: acc + as_integer(cell),
    )
    return total.try_cast("bigint")
