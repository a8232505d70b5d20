"""Helpers for JSON parsing, type casting and name normalization."""

import datetime
import hashlib
import json
import re
import unicodedata
from decimal import ROUND_HALF_UP, Context, Decimal

EXACT_DECIMAL_CONTEXT = Context(prec=1000)
WHITESPACE = " \t\n\r\f\v"
PUNCTUATION = '+/,;:(){}[]="'


class JsonNumber(str):
    """A JSON number stored as its original source text."""


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None


def get_member(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def as_list(value):
    return value if isinstance(value, list) else []


def format_decimal(number):
    return "0" if number == 0 else format(number.normalize(EXACT_DECIMAL_CONTEXT), "f")


def compact(value):
    if isinstance(value, JsonNumber):
        return format_decimal(Decimal(value))
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(value[key])}" for key in sorted(value))
            + "}"
        )
    return json.dumps(value, ensure_ascii=False)


def to_cell_text(value):
    return value if value is None or type(value) is str else compact(value)


def typed(text, field_type):
    """Cast `text` to `field_type`, returning None if it is null or invalid for that type."""
    if text is None:
        return None
    trimmed = text.strip(" ")
    if field_type in ("integer", "bigint", "year"):
        limit = 2**31 if field_type == "year" else 2**63
        return (
            int(trimmed)
            if re.fullmatch("[+-]?[0-9]+", trimmed) and -limit <= int(trimmed) < limit
            else None
        )
    if field_type in ("number", "float"):
        if (
            not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", trimmed)
            or Decimal(trimmed).copy_abs() >= 10**20
        ):
            return None
        return (
            float(trimmed)
            if field_type == "float"
            else Decimal(trimmed).quantize(
                Decimal("1e-18"), ROUND_HALF_UP, EXACT_DECIMAL_CONTEXT
            )
        )
    if field_type == "boolean":
        boolean_literals = dict.fromkeys(
            "true t yes y on 1".split(), True
        ) | dict.fromkeys("false f no n off 0".split(), False)
        return boolean_literals.get(trimmed.lower())
    if field_type in ("date", "datetime", "timestamp"):
        temporal_type, time_pattern = (
            (datetime.date, "")
            if field_type == "date"
            else (datetime.datetime, r"[T ]\d\d:\d\d:\d\d")
        )
        try:
            return (
                temporal_type.fromisoformat(trimmed)
                if re.fullmatch(r"\d{4}-\d\d-\d\d" + time_pattern, trimmed, re.ASCII)
                else None
            )
        except ValueError:
            return None
    if field_type == "array":
        return (
            [to_cell_text(element) for element in parse_json(text)]
            if isinstance(parse_json(text), list)
            else None
        )
    if field_type == "object":
        return parse_json(text) if isinstance(parse_json(text), dict) else None
    return text


def fits(text, field_type):
    return text is None or typed(text, field_type) is not None


def typed_text(text, field_type):
    value = typed(text, field_type)
    if isinstance(value, (Decimal, float)):
        return format_decimal(Decimal(str(value)))
    return (
        value.isoformat() if isinstance(value, datetime.date) else to_cell_text(value)
    )


def term(text):
    if text is None:
        return None
    space_pattern = f"[{WHITESPACE}]"
    escaped_punctuation = re.escape(PUNCTUATION)
    space_or_punctuation = f"[{WHITESPACE}{escaped_punctuation}]"
    text = re.sub(
        f"{space_or_punctuation}*[{escaped_punctuation}]{space_or_punctuation}*|{space_pattern}+[-–]{space_pattern}+",
        " , ",
        text,
    ).strip(" ,")
    separator_pattern = f"[{WHITESPACE}|]+"
    return (
        re.sub(f"{separator_pattern}([.']{separator_pattern})?", " ", text)
        .strip(" ")
        .lower()[:320]
    )


def strip_accents(text):
    return "".join(
        char
        for char in unicodedata.normalize("NFD", text)
        if not unicodedata.combining(char)
    ).replace("ß", "ss")


def normalize_column_name(name):
    return re.sub(
        "[()_]+", "_", re.sub(r"[^\w()]+", "_", strip_accents(name or "")).strip("_")
    ).lower()


def make_unique_column_names(names):
    unique_names = []
    for name in names:
        base_name = normalize_column_name(name) or "col"
        candidates = [base_name] + [
            f"{base_name}_{suffix}" for suffix in range(2, len(names) + 2)
        ]
        unique_names.append(
            next(candidate for candidate in candidates if candidate not in unique_names)
        )
    return unique_names


def build_file_urn(namespace, path):
    if path is None:
        return None
    stem = path.rsplit("/", 1)[-1].rsplit(".", 1)[0]
    name = re.sub("[^A-Za-z0-9_]+", "_", strip_accents(stem)).lower()
    return f"{namespace}:{name}" if namespace else name


def sha1_id(text):
    return int(hashlib.sha1(text.encode()).hexdigest()[:7], 16)


def split_csv_record(record, separator=","):
    raw_cells, in_quotes, pos = [""], False, 0
    while pos < len(record):
        if not in_quotes and record.startswith(separator, pos):
            raw_cells.append("")
            pos += len(separator)
        else:
            in_quotes ^= record[pos] == '"'
            raw_cells[-1] += record[pos]
            pos += 1
    return [
        cell[1:-1].replace('""', '"') if cell.startswith('"') else cell or None
        for cell in raw_cells
    ]


def group_by(items, key):
    groups = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups


def drop_nulls(values):
    return [value for value in values if value is not None]


def total(values):
    """Return the exact sum of the non-null values, or None if there are none."""
    result = None
    for value in drop_nulls(values):
        result = (
            value
            if result is None
            else (
                EXACT_DECIMAL_CONTEXT.add(result, value)
                if isinstance(value, Decimal)
                else result + value
            )
        )
    return result


def nulls_first(value):
    return (value is not None, value)


def nulls_last(value):
    return (value is None, value)
