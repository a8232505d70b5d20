"""Supported field types and their parsers for cell text.

Text is valid for a type if its parser returns non-null; otherwise it is a *type mismatch*. Leading
and trailing spaces are ignored, and null is valid for every type. An unknown or missing type is
treated as string, which accepts any text verbatim.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabsheaf.functions.binding import let
from tabsheaf.functions.json_text import (
    NUMBER_MARKER,
    exact_json,
    variant_to_cell_texts,
    json_number,
    json_scalar,
    read_exact,
)
from tabsheaf.functions.numbers import decimal_text, float_text

NUMBER_TYPE = "decimal(38,18)"

# Accepted boolean literals (case-insensitive).
TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
FALSE_VALUES = ("false", "f", "no", "n", "off", "0")

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]+)?"
EXPONENT_PATTERN = r"[eE][+-]?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *{pattern} *\z")


def as_integer(text: Column) -> Column:
    return F.when(_matches_pattern(text, INTEGER_PATTERN), text.try_cast("bigint"))


def as_year(text: Column) -> Column:
    return F.when(_matches_pattern(text, INTEGER_PATTERN), text.try_cast("int"))


def as_number(text: Column) -> Column:
    """Parse a decimal with magnitude below 1e20, rounded to 18 decimal places."""
    # Rescaling a value like '1e-999999999' would take hours, so substitute zero for values certain to round to it.
    rounds_to_zero = F.abs(text.try_cast("double")) < 1e-30
    return F.when(
        _matches_pattern(text, DECIMAL_PATTERN), text.try_cast(NUMBER_TYPE)
    ).when(
        _matches_pattern(text, DECIMAL_PATTERN + EXPONENT_PATTERN),
        F.when(rounds_to_zero, "0").otherwise(text).try_cast(NUMBER_TYPE),
    )


def as_float(text: Column) -> Column:
    """Parse a double with magnitude below 1e20. Input just below that bound is valid even if it rounds up to it."""
    value = text.try_cast("double")
    in_range = F.when(F.abs(value) < 1e20, True).otherwise(
        text.try_cast(NUMBER_TYPE).isNotNull()
    )
    return F.when(
        _matches_pattern(text, f"{DECIMAL_PATTERN}(?:{EXPONENT_PATTERN})?") & in_range,
        value,
    )


def as_boolean(text: Column) -> Column:
    is_true, is_false = (
        _matches_pattern(text, f"(?i:{'|'.join(literals)})")
        for literals in (TRUE_VALUES, FALSE_VALUES)
    )
    return F.when(is_true, True).when(is_false, False)


def as_date(text: Column) -> Column:
    return F.when(_matches_pattern(text, _DATE_PATTERN), text.try_cast("date"))


def as_datetime(text: Column) -> Column:
    return F.when(
        _matches_pattern(text, f"{_DATE_PATTERN}[T ]{_TIME_PATTERN}"),
        text.try_cast("timestamp_ntz"),
    )


def as_array(text: Column) -> Column:
    """Parse a JSON array into cell texts: strings are unquoted, nulls stay null, other values become compact JSON."""
    return variant_to_cell_texts(read_exact(text))


def as_object(text: Column, mark: str = "") -> Column:
    """Parse a JSON object as a variant. Numbers beyond the variant's 38-digit limit are stored as strings."""
    return F.when(text.rlike(r"\A\s*\{"), read_exact(text, mark))


def _to_json_literal(value: Column) -> Column:
    return value.cast("string")


def _to_iso_json(value: Column) -> Column:
    return F.concat(
        F.lit('"'), F.replace(value.cast("string"), F.lit(" "), F.lit("T")), F.lit('"')
    )


@dataclass(frozen=True)
class _FieldType:
    names: tuple[str, ...]
    read: Callable[[Column], Column]
    write_json: Callable[[Column], Column]


_FIELD_TYPES = (
    _FieldType(("integer", "bigint"), as_integer, _to_json_literal),
    _FieldType(("number",), as_number, decimal_text),
    _FieldType(("year",), as_year, _to_json_literal),
    _FieldType(("float",), as_float, lambda value: let(float_text(value), json_number)),
    _FieldType(("boolean",), as_boolean, _to_json_literal),
    _FieldType(("date",), as_date, _to_iso_json),
    _FieldType(("datetime", "timestamp"), as_datetime, _to_iso_json),
    _FieldType(("array",), as_array, F.to_json),
    _FieldType(("object",), lambda text: as_object(text, NUMBER_MARKER), exact_json),
)
_PARSERS = {
    name: field_type.read for field_type in _FIELD_TYPES for name in field_type.names
} | {"object": as_object}

CHECKED_TYPES = tuple(_PARSERS)
NUMERIC_TYPES = ("integer", "bigint", "year", "number", "float")


def cast_to_field_type(text: Column, field_type: str | None) -> Column:
    """Cast text to a type known at planning time; null on a type mismatch."""
    return _PARSERS[field_type](text) if field_type in _PARSERS else text


def _dispatch_by_type(
    field_type: Column, cases: Iterable[tuple[tuple[str, ...], Column]]
) -> Column:
    (type_names, result), *remaining_cases = cases
    case_expr = F.when(field_type.isin(*type_names), result)
    for type_names, result in remaining_cases:
        case_expr = case_expr.when(field_type.isin(*type_names), result)
    return case_expr


def is_type_mismatch(text: Column, field_type: Column) -> Column:
    """Check whether text is invalid for the type given by a column, as in multi-dataset jobs. Never returns null."""
    parse_failed = _dispatch_by_type(
        field_type, ((spec.names, spec.read(text).isNull()) for spec in _FIELD_TYPES)
    )
    return text.isNotNull() & parse_failed.otherwise(False)


def to_typed_json(text: Column, field_type: Column | str | None) -> Column:
    """Serialize a cell as JSON for storage. Null input yields 'null', and a type mismatch yields SQL null."""
    if isinstance(field_type, Column):
        cases = (
            (spec.names, spec.write_json(spec.read(text))) for spec in _FIELD_TYPES
        )
        serialized = _dispatch_by_type(field_type, cases).otherwise(json_scalar(text))
    else:
        matching_exprs = (
            spec.write_json(spec.read(text))
            for spec in _FIELD_TYPES
            if field_type in spec.names
        )
        serialized = next(matching_exprs, json_scalar(text))
    return F.when(text.isNull(), "null").otherwise(serialized)


def numeric_value(text: Column, field_type: Column) -> Column:
    """Convert a numeric field's text to a double; null for type mismatches and non-numeric types."""
    return _dispatch_by_type(
        field_type,
        (
            (spec.names, spec.read(text).cast("double"))
            for spec in _FIELD_TYPES
            if spec.names[0] in NUMERIC_TYPES
        ),
    )
