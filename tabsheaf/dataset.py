"""Python representation of a dataset's catalog entry, used to plan its typed view.

Catalog-wide jobs apply the same naming rules using column expressions (`functions.names`).
"""

from __future__ import annotations

import json
import re
import unicodedata
from dataclasses import dataclass
from itertools import chain, count
from typing import Any

from pyspark.sql import Row

from tabsheaf.functions.names import UNNAMED_COLUMN, VIEW_PREFIX


class UnknownDataset(LookupError):
    """Raised when the requested URN is not in the catalog."""


@dataclass(frozen=True)
class Field:
    """A dataset field. `position` is 1-based and `column` is its name in the typed view."""

    position: int
    column: str
    name: str | None
    type: str | None
    spark_type: str | None


@dataclass(frozen=True)
class Dataset:
    """Catalog metadata for a dataset. `key` is empty unless every primary key name resolves to a field."""

    dataset_id: int
    urn: str
    layout: str
    fields: tuple[Field, ...]
    key: tuple[Field, ...]

    @classmethod
    def from_entry(cls, entry: Row) -> Dataset:
        try:
            descriptor = json.loads(entry.info or "null")
        except ValueError:
            descriptor = None
        schema = _get_typed_member(descriptor, "schema", dict)
        fields = parse_fields(descriptor)
        key_names = _get_typed_member(descriptor, "primaryKey", (str, list))
        if key_names is None:
            key_names = _get_typed_member(schema, "primaryKey", (str, list))
        key_fields = tuple(
            _find_field(name, fields)
            for name in ([key_names] if isinstance(key_names, str) else key_names or [])
        )
        return cls(
            entry.dataset_id,
            entry.urn,
            entry.layout,
            fields,
            key_fields if all(key_fields) else (),
        )

    @property
    def view_name(self) -> str:
        return VIEW_PREFIX + _replace_special_chars(self.urn, "_")


def _get_typed_member(
    obj: Any, name: str, expected_type: type | tuple[type, ...]
) -> Any:
    value = obj.get(name) if isinstance(obj, dict) else None
    return value if isinstance(value, expected_type) else None


def parse_fields(descriptor: Any) -> tuple[Field, ...]:
    """Return the fields declared in a parsed descriptor, assigning each a unique column name."""
    field_specs = (
        _get_typed_member(_get_typed_member(descriptor, "schema", dict), "fields", list)
        or []
    )
    fields: dict[str, Field] = {}
    for position, spec in enumerate(field_specs, start=1):
        name, field_type, spark_type = (
            _get_typed_member(spec, member, str)
            for member in ("name", "type", "sparkType")
        )
        base = _normalize_column_name(name) or UNNAMED_COLUMN
        column = next(
            alias
            for alias in chain([base], (f"{base}_{n}" for n in count(2)))
            if alias not in fields
        )
        fields[column] = Field(position, column, name, field_type, spark_type)
    return tuple(fields.values())


def _find_field(name: Any, fields: tuple[Field, ...]) -> Field | None:
    if not isinstance(name, str):
        return None
    exact_matches = (field for field in fields if field.name == name)
    normalized_matches = (
        field
        for field in fields
        if _normalize_column_name(field.name) == _normalize_column_name(name)
    )
    return next(chain(exact_matches, normalized_matches), None)


def _normalize_column_name(name: str | None) -> str:
    decomposed = unicodedata.normalize("NFD", name or "").replace("ß", "ss")
    unaccented = "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )
    return re.sub(
        "[()_]+", "_", _replace_special_chars(unaccented, "_()").strip("_")
    ).lower()


def _replace_special_chars(text: str, allowed_chars: str) -> str:
    """Replace each run of characters other than letters, digits and `allowed_chars` with '_'."""
    return re.sub(
        " +",
        "_",
        "".join(
            char if char.isalpha() or char.isdecimal() or char in allowed_chars else " "
            for char in text
        ),
    )
