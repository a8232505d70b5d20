"""Spark SQL equivalents of the column functions.

Spark inlines their bodies into the calling query, so they cost the same as built-in expressions.
A SQL function cannot be called inside a lambda, so shared logic is interpolated as SQL fragments.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import SparkSession

from tabsheaf.functions import assertion_lists, field_types, json_text, ranges, text
from tabsheaf.functions.bags import BAG_TYPE
from tabsheaf.functions.hashing import BUCKET_STARTS
from tabsheaf.functions.numbers import MAX_WHOLE_PERCENT, PERCENT_DIGITS


def _literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _read_json(document: str, schema: str) -> str:
    """Build SQL that parses JSON like `read_exact`, leaving long numbers wrapped in markers."""
    marker = json_text.NUMBER_MARKER
    wrapped = f"""regexp_replace({document}, {_literal(json_text.LONG_NUMBER_PATTERN)}, '$1"{marker}$2{marker}"')"""
    options = ", ".join(
        _literal(part)
        for option in json_text.UNLIMITED_STRING_OPTIONS.items()
        for part in option
    )
    value = f"""from_json('{{"v":' || json || '}}', 'v variant', map({options})).v"""
    return _let(
        "json",
        wrapped,
        f"if(json_array_length('[' || json || ']') = 1, try_cast({value} as {schema}), null)",
    )


def _unwrap_long_numbers(value: str) -> str:
    marker = json_text.NUMBER_MARKER
    return (
        f"""replace(replace(replace({value}, '"{marker}'), '{marker}"'), '{marker}')"""
    )


def _parse_cell_texts(document: str) -> str:
    return f"transform({_read_json(document, 'array<string>')}, cell -> {_unwrap_long_numbers('cell')})"


def _slice_sum(initial_value: str, pattern: str, value: str) -> str:
    cell_pattern = _literal(rf"\A *{pattern} *\z")
    return f"""if(first_cell < 0, raise_error('cells are numbered from 0'), aggregate(
        filter(
            coalesce({_parse_cell_texts("row_json")}, array()),
            (cell, n) -> cell is not null and n >= first_cell and (coalesce(last_cell, -1) < 0 or n <= last_cell)),
        {initial_value},
        (total, cell) -> total + if(cell rlike {cell_pattern}, {value}, null)))"""


def _rounded_percent(digits: str) -> str:
    """Build SQL for the exactly rounded percentage as a decimal; see `numbers._truncated_percent`."""
    dividend = f"try_cast(part as {field_types.NUMBER_TYPE})"
    scale = PERCENT_DIGITS
    one_percent, fraction_unit = (
        f"cast(to_json(cast(try_cast(whole as {field_types.NUMBER_TYPE}) as variant)) || 'e-{n}' as decimal(38,{18 + n}))"
        for n in (2, 20)
    )
    step = f"bigint(pow(10, {scale} - {digits}))"
    rounded_fraction = _let(
        "units",
        f"({dividend} % {one_percent}) div {fraction_unit}",
        f"(units + units % {step}) div {step} * {step}",
    )
    return f"""if(abs(double({dividend})) < abs(double({one_percent})) * {MAX_WHOLE_PERCENT}d,
        cast({dividend} div {one_percent} as decimal(19,0))
            + cast(cast({rounded_fraction} as decimal(19,0)) * 1e-{scale}bd as decimal(19,{scale})),
        null)"""


def _bag_fold(initial_value: str, merge_expr: str) -> str:
    return f"aggregate(bags, {initial_value}, (a, b) -> {merge_expr})"


def _parse_assertion_items(show_all: str) -> str:
    quoted = f"""regexp_replace(assert_list, {_literal(assertion_lists.NUMERIC_CODE_PATTERN)}, '$1"$2"')"""
    data_json = _unwrap_long_numbers("to_json(pair.raw.data)")
    return f"""filter(
        transform(
            zip_with(
                {_read_json(quoted, assertion_lists.ASSERTIONS_SCHEMA)},
                {_read_json("assert_list", "array<struct<data:variant>>")},
                (item, raw) -> named_struct('item', item, 'raw', raw)),
            (pair, n) -> named_struct(
                'item_pos', n + 1,
                'pgroup', coalesce(pair.item.pgroup, '{assertion_lists.DEFAULT_GROUP}'),
                'status', pair.item.status,
                'code', pair.item.code,
                'message', coalesce(pair.item.message, ''),
                'data_json', if({data_json} = 'null', null, {data_json}))),
        item -> {show_all} or upper(item.status) != 'SUCCESS')"""


_EMPTY_BAG_SQL = f"cast(map() as {BAG_TYPE})"
_BAG_INTERSECTION_SQL = """transform_values(
    map_filter(a, (e, m) -> array_contains(map_keys(b), e)),
    (e, m) -> case when m <= b[e] then m when m > b[e] then b[e] end)"""
_BAG_UNION_SQL = (
    "map_zip_with(coalesce(a, map()), coalesce(b, map()), (e, x, y) -> greatest(x, y))"
)
_BAG_SUM_SQL = "map_zip_with(coalesce(a, map()), coalesce(b, map()), (e, x, y) -> coalesce(x + y, x, y))"
_IS_SUB_BAG_SQL = (
    "forall(map_entries(a), x -> coalesce(x.value <= b[x.key], b[x.key] is not null))"
)
_SLICE_PARAMS = "row_json string, first_cell int default 0, last_cell int default null"
_ACCENT_TRANSLATE_ARGS = ", ".join(map(_literal, text.accented_and_plain_letters()))
_RANGES_WITHOUT_HYPHENS_SQL = "replace(range_list, '-')"

# Maps each function name to (parameters, body).
SQL_FUNCTIONS = {
    "normalize_term": (
        f"phrase string, word_separator string default ' ', max_length int default {text.MAX_TERM_LENGTH}, "
        f"term_separator string default {_literal(text.TERM_SEPARATOR)}",
        f"""left(lower(btrim(
                regexp_replace(
                    btrim(array_join(split(phrase, {_literal(text.TERM_BREAK_PATTERN)}), term_separator), ' ,'),
                    {_literal(text.WORD_BREAK_PATTERN)},
                    regexp_replace(word_separator, r'[\\\\$]', r'\\\\$0')),
                word_separator)), max_length)""",
    ),
    "preview": (
        f"phrase string, max_length int default {text.PREVIEW_LENGTH}",
        "if(length(phrase) > max_length, left(phrase, max_length) || '...', phrase)",
    ),
    "column_name": (
        "field_name string",
        rf"""lower(regexp_replace(
                btrim(regexp_replace(
                    replace(regexp_replace(
                        translate(coalesce(field_name, ''), {_ACCENT_TRANSLATE_ARGS}),
                        r'\p{{M}}+', ''), 'ß', 'ss'),
                    r'[^\p{{L}}\p{{Nd}}_()]+', '_'), '_'),
                '[()_]+', '_'))""",
    ),
    # Operands are declared as strings because every numeric type casts to string losslessly.
    "safe_percent": (
        "part string, whole string, digits int default null, null_as_zero boolean default true",
        f"""case when part is null or whole is null then if(null_as_zero, 0d, null)
                 when double(part) = 0 then 0d
                 when double(whole) = 0 then double('Infinity')
                 when digits between 0 and {PERCENT_DIGITS - 1} then coalesce(
                     double({_rounded_percent("digits")}),
                     round(double(part) * 100 / double(whole) * pow(10, digits)) / pow(10, digits))
                 else double(part) * 100 / double(whole) end""",
    ),
    "safe_percent_int": (
        "part string, whole string",
        f"""case when part is null or whole is null or double(part) = 0 then 0
                 when double(whole) != 0 then coalesce(
                     try_cast({_rounded_percent("0")} as bigint),
                     try_cast(round(double(part) * 100 / double(whole)) as bigint)) end""",
    ),
    "slice_sum_float": (
        _SLICE_PARAMS,
        _slice_sum(
            "0d",
            f"{field_types.DECIMAL_PATTERN}(?:{field_types.EXPONENT_PATTERN})?",
            f"if(abs(double(cell)) < 1e20 or try_cast(cell as {field_types.NUMBER_TYPE}) is not null, double(cell), null)",
        ),
    ),
    "slice_sum_int": (
        _SLICE_PARAMS,
        f"""try_cast(
                {_slice_sum("cast(0 as decimal(38,0))", field_types.INTEGER_PATTERN, "try_cast(cell as bigint)")} as bigint)""",
    ),
    "parse_ranges": (
        "range_list string",
        _let(
            "pairs",
            f"""zip_with(
                    regexp_extract_all({_RANGES_WITHOUT_HYPHENS_SQL}, {_literal(ranges.RANGE_PATTERN)}, 1),
                    regexp_extract_all({_RANGES_WITHOUT_HYPHENS_SQL}, {_literal(ranges.RANGE_PATTERN)}, 2),
                    (a, b) -> named_struct('lo', try_cast(a as int), 'hi', try_cast(b as int) + 1L))""",
            f"""if({_RANGES_WITHOUT_HYPHENS_SQL} rlike {_literal(ranges.RANGE_LIST_PATTERN)}
                       and forall(pairs, r -> r.lo < r.hi and r.hi <= {ranges.INT_MAX}),
                   cast(pairs as {ranges.RANGES_SCHEMA}), null)""",
        ),
    ),
    "format_ranges": (
        f"spans {ranges.RANGES_SCHEMA}, half_open boolean default false",
        """array_join(
               transform(spans, r -> '[' || r.lo || ' ' || if(half_open, r.hi || ')', (r.hi - 1) || ']')), ' ')""",
    ),
    "hash_id": (
        "phrase string",
        "if(phrase = '', 0, int(conv(left(sha1(phrase), 7), 16, 10)))",
    ),
    "hash_bucket": (
        f"phrase string, digits int default 2, step int default {BUCKET_STARTS[0]}",
        f"""case when digits < 1 or step not between {BUCKET_STARTS[0]} and {BUCKET_STARTS[-1]} then null
                 when phrase = '' then '0'
                 else get(filter(
                     transform(
                         sequence(step, {BUCKET_STARTS[-1]}),
                         n -> substr(conv(left(sha1(phrase), 7), 16, 10), n, digits)),
                     label -> not startswith(label, '0')), 0)
            end""",
    ),
    "json_texts": ("document string", _parse_cell_texts("document")),
    "parse_bag": (
        "document string",
        f"""transform_values(
                {_read_json("document", "map<string,variant>")},
                (e, m) -> if(schema_of_variant(m) = 'BIGINT', bigint(try_cast(m as int)), null))""",
    ),
    "bag_cardinality": (
        f"bag {BAG_TYPE}",
        "aggregate(map_values(bag), 0L, (total, m) -> total + coalesce(m, 0))",
    ),
    "bag_contains": (
        f"bag {BAG_TYPE}, element string",
        "try_element_at(bag, element) is not null",
    ),
    "bag_scale": (
        f"bag {BAG_TYPE}, factor bigint",
        "transform_values(bag, (e, m) -> m * factor)",
    ),
    "bag_intersect": (
        f"a {BAG_TYPE}, b {BAG_TYPE}",
        f"if(b is null, null, {_BAG_INTERSECTION_SQL})",
    ),
    "bag_union": (f"a {BAG_TYPE}, b {BAG_TYPE}", _BAG_UNION_SQL),
    "bag_add": (f"a {BAG_TYPE}, b {BAG_TYPE}", _BAG_SUM_SQL),
    "bag_is_sub": (
        f"a {BAG_TYPE}, b {BAG_TYPE}",
        f"if(b is null, null, {_IS_SUB_BAG_SQL})",
    ),
    # A null bag in an array of bags is treated as empty.
    "bag_intersect_all": (
        f"bags array<{BAG_TYPE}>",
        _bag_fold(f"coalesce(get(bags, 0), {_EMPTY_BAG_SQL})", _BAG_INTERSECTION_SQL),
    ),
    "bag_union_all": (
        f"bags array<{BAG_TYPE}>",
        _bag_fold(_EMPTY_BAG_SQL, _BAG_UNION_SQL),
    ),
    "bag_sum_all": (f"bags array<{BAG_TYPE}>", _bag_fold(_EMPTY_BAG_SQL, _BAG_SUM_SQL)),
    "bag_is_sub_all": (
        f"a {BAG_TYPE}, bags array<{BAG_TYPE}>",
        f"forall(bags, b -> {_IS_SUB_BAG_SQL})",
    ),
    "bag_of": (
        "elements array<string>",
        """map_from_entries(transform(
               array_distinct(filter(elements, e -> e is not null)),
               e -> struct(e, bigint(size(elements) - size(array_remove(elements, e))))))""",
    ),
    "bag_json": (
        f"bag {BAG_TYPE}",
        "to_json(map_from_entries(sort_array(map_entries(bag))))",
    ),
    "assert_items": (
        "assert_list string, show_all boolean default false",
        _parse_assertion_items("show_all"),
    ),
    "assert_report": (
        "assert_list string, show_all boolean default false, "
        f"template string default {_literal(assertion_lists.LINE_TEMPLATE)}, line_separator string default '\\n'",
        f"""coalesce(array_join(
                transform({_parse_assertion_items("show_all")}, item -> format_string(
                    template, coalesce(item.code, ''), item.pgroup, coalesce(item.status, ''), item.message)),
                line_separator), '')""",
    ),
}


def find_referenced_functions(statement: str) -> set[str]:
    return set(re.findall(r"\w+", statement.lower())) & SQL_FUNCTIONS.keys()


def register_functions(
    spark: SparkSession, names: Iterable[str] = SQL_FUNCTIONS
) -> None:
    """Register the named functions (all by default) as temporary SQL functions in this session."""
    for name in names:
        parameters, body = SQL_FUNCTIONS[name]
        spark.sql(
            f"create or replace temporary function {name}({parameters}) return {body}"
        )
