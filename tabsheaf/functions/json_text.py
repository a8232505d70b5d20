"""Column functions for parsing and serializing JSON.

Parsing uses Spark's variant type. The variant parser rejects very long strings and converts numbers of
over 38 digits to doubles, so the `exact` readers route such input through a parser with relaxed limits,
wrapping each long number in a marker-delimited string. `unwrapped` removes the markers from any text
extracted from such a value. Serialized JSON is compact: no whitespace, members sorted by name, and
numbers without an exponent or trailing fractional zeros.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabsheaf.functions.binding import let

MEMBERS_TYPE = "map<string,variant>"
# By default Spark's JSON writer drops null fields and truncates timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}
# Variant parser limits, and the `from_json` options that lift them.
_MAX_EXACT_DIGITS = 38
_MAX_NUMBER_LENGTH = 1000
_MAX_STRING_LENGTH = 20_000_000
UNLIMITED_STRING_OPTIONS = {
    "maxStringLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
TEXT_ONLY_OPTIONS = {
    **UNLIMITED_STRING_OPTIONS,
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
}
# The parser undercounts by one digit when a number spans a buffer boundary.
_REJECT_LONG_NUMBERS_OPTIONS = {
    **UNLIMITED_STRING_OPTIONS,
    "maxNumLen": str(_MAX_EXACT_DIGITS - 1),
}

# Random sentinel that does not occur in real data. It is longer than most cells, so they need no scan for it.
NUMBER_MARKER = "<exact-number-7c1f0b9e52d84a6fb3e0d47a91c6285f>"
_LONG_NUMBER_LOOKAHEAD = (
    rf"-?0?+(?:\.?[0-9]){{{_MAX_EXACT_DIGITS + 1}}}[0-9.]*+(?![eE])"
)
# Captures the text before the next unquoted long number, then that number without trailing fractional zeros.
LONG_NUMBER_PATTERN = (
    rf'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!{_LONG_NUMBER_LOOKAHEAD})[0-9.eE+-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]*[1-9])?)(?:\.?0++)?(?![0-9.]|\s*:)"
)


def _compact_value_pattern(depth: int) -> str:
    """Build a regex that matches one value in valid compact JSON, nested at most `depth` levels."""
    string_pattern = r'"(?:[^"\\]++|\\.)*+"'
    nested_pattern = ""
    for _ in range(depth):
        nested_pattern = (
            rf'|[\[{{](?:[^\[\]{{}}"\s]++|{string_pattern}{nested_pattern})*+[\]}}]'
        )
    return rf'[^,\[\]{{}}"\s]++|{string_pattern}{nested_pattern}'


def _wrap_long_numbers(text: Column, marker: str = NUMBER_MARKER) -> Column:
    return F.regexp_replace(text, LONG_NUMBER_PATTERN, f'$1"{marker}$2{marker}"')


def unwrapped(text: Column) -> Column:
    """Restore the wrapped long numbers in cell text or JSON text taken from a losslessly parsed value."""
    for delimiter in (f'"{NUMBER_MARKER}', f'{NUMBER_MARKER}"', NUMBER_MARKER):
        text = F.replace(text, F.lit(delimiter))
    return text


def parse_exact(text: Column, marker: str = NUMBER_MARKER) -> Column:
    """Parse JSON losslessly into a variant, or null if invalid. An empty marker turns long numbers into plain strings."""
    return _parse(text, marker, lambda x: x)


def _parse(text: Column, marker: str, enclose: Callable[[Column], Column]) -> Column:
    may_exceed_limits = (F.octet_length(text) > _MAX_STRING_LENGTH) | text.rlike(
        f"[.-9]{{{_MAX_EXACT_DIGITS + 1}}}"
    )
    parsed_without_limits = _parse_with_options(
        enclose(_wrap_long_numbers(text, marker)), UNLIMITED_STRING_OPTIONS
    )
    return F.when(may_exceed_limits, parsed_without_limits).otherwise(
        F.try_parse_json(enclose(text))
    )


def _parse_with_options(text: Column, options: dict[str, str]) -> Column:
    """Parse JSON into a variant via an array, since `from_json` only applies its options to nested variants."""
    return F.get(F.from_json(_enclose("[", text, "]"), "array<variant>", options), 0)


def parse_stored(text: Column) -> Column:
    """Parse like `parse_exact`, but raise an error for valid JSON that a variant cannot represent.

    Scanning for long numbers costs nearly as much as parsing. Arrays and objects therefore go
    through a parser that rejects such numbers first, and only rejected input is scanned.
    """
    fast_path = F.when(
        F.left(text, F.lit(1)).isin("[", "{"),
        _parse_with_options(text, _REJECT_LONG_NUMBERS_OPTIONS),
    )
    is_valid = F.from_json(
        _enclose('{"v":', text, ',"ends":true}'), "ends boolean", TEXT_ONLY_OPTIONS
    )["ends"]
    error_message = F.concat(
        F.lit("JSON is too large, too deep or repeats a member name: "),
        F.left(text, F.lit(60)),
    )
    return F.coalesce(
        fast_path, parse_exact(text), F.when(is_valid, F.raise_error(error_message))
    )


def exact_json(value: Column) -> Column:
    """Serialize a losslessly parsed value, or an array, map or struct of such values, to compact JSON."""
    return unwrapped(F.to_json(value, LOSSLESS_JSON_OPTIONS))


def variant_to_cell_texts(value: Column) -> Column:
    """Convert a losslessly parsed array to an array of cell strings; null for non-array values."""
    return F.transform(value.try_cast("array<string>"), unwrapped)


def array_length(text: Column) -> Column:
    """Count the elements of a JSON array without parsing them; null for any other input."""
    may_exceed_limits = (F.octet_length(text) > _MAX_NUMBER_LENGTH) & text.startswith(
        "["
    )
    raw_elements = F.from_json(
        _wrap_long_numbers(text), "array<string>", TEXT_ONLY_OPTIONS
    )
    return F.coalesce(
        F.json_array_length(text), F.when(may_exceed_limits, F.array_size(raw_elements))
    )


def element_texts(array_text: Column) -> Column:
    """Return each element of a JSON array as JSON text; null for any other input.

    Compact JSON is split with a regex, which is faster than parsing and reserializing and preserves the text.
    """
    extracted = F.regexp_extract_all(
        array_text, F.lit(rf"\G[\[,]({_compact_value_pattern(6)})")
    )
    reserialized = F.transform(
        parse_stored(array_text).try_cast("array<variant>"), exact_json
    )
    return let(
        extracted,
        lambda texts: F.when(
            F.size(texts) == array_length(array_text), texts
        ).otherwise(reserialized),
    )


def _enclose(prefix: str, text: Column, suffix: str) -> Column:
    return F.concat(F.lit(prefix), text, F.lit(suffix))


def _wrap_single_value(text: Column) -> Column:
    """Wrap `text` in an object that parses only if `text` is exactly one JSON value.

    Parsers ignore anything after the first value. However, trailing content cannot close both an
    array and an object, and a comma is caught by the array length check.
    """
    return F.when(
        F.json_array_length(_enclose("[", text, "]")) == 1, _enclose('{"v":', text, "}")
    )


def read_json(text: Column, schema: str) -> Column:
    """Parse JSON, such as a descriptor, as `schema`. Invalid JSON and parts that do not match become null."""
    return F.try_variant_get(F.try_parse_json(_wrap_single_value(text)), "$.v", schema)


def read_exact(text: Column, marker: str = NUMBER_MARKER) -> Column:
    """Parse external input like `parse_exact`, requiring exactly one value with no trailing content."""
    return F.try_variant_get(_parse(text, marker, _wrap_single_value), "$.v", "variant")


def string_value(value: Column) -> Column:
    """Extract the value of a string variant; null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object, without converting its members."""
    return value.try_cast("struct<_:boolean>").isNotNull()


def is_non_empty_array(value: Column) -> Column:
    """Check whether a variant is a JSON array with at least one element."""
    return F.try_variant_get(value, "$[0]", "variant").isNotNull()


def json_scalar(value: Column) -> Column:
    """Serialize a string, number, boolean or date/time value to JSON; null becomes 'null'."""
    return F.btrim(F.to_json(F.array(value), LOSSLESS_JSON_OPTIONS), F.lit("[]"))


def json_number(digits: Column) -> Column:
    """Format a plain decimal string as JSON, quoting it if it is too long to round-trip as a number."""
    return F.when(
        F.length(digits) > _MAX_EXACT_DIGITS, F.concat(F.lit('"'), digits, F.lit('"'))
    ).otherwise(digits)


def json_array(elements: Column) -> Column:
    """Join an array of serialized JSON values into a single JSON array string."""
    return F.concat(F.lit("["), F.array_join(elements, ",", "null"), F.lit("]"))


def json_object(**members: Column) -> Column:
    """Serialize the given members, including nulls, as a compact JSON object."""
    sorted_members = F.struct(*[members[name].alias(name) for name in sorted(members)])
    return F.to_json(sorted_members, LOSSLESS_JSON_OPTIONS)


def merge_members(members: Column, overrides: Column) -> Column:
    """Shallow-merge two `MEMBERS_TYPE` maps, treating a null map as empty. Overrides apply even if JSON null."""
    empty_map = F.create_map().cast(MEMBERS_TYPE)
    return F.map_zip_with(
        F.coalesce(members, empty_map),
        F.coalesce(overrides, empty_map),
        lambda _, old, new: F.coalesce(new, old),
    )


def set_members(text: Column, **updates: Column) -> Column:
    """Set members of a JSON object string to the given serialized JSON values."""
    overrides = F.create_map(
        *[
            part
            for name, value in updates.items()
            for part in (F.lit(name), parse_exact(value))
        ]
    )
    return exact_json(
        merge_members(parse_exact(text).try_cast(MEMBERS_TYPE), overrides)
    )
