"""Parse a dataset's descriptor, the JSON object that declares its fields and primary key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabsheaf.functions.json_text import read_json, string_value
from tabsheaf.functions.names import base_name

# `sparkType` overrides how a field is parsed, for values that no declared type can represent.
FIELDS_SCHEMA = (
    "array<struct<name:string,type:string,description:string,sparkType:string>>"
)
DESCRIPTOR_SCHEMA = (
    "struct<name:string,path:string,ns:string,lang:string,primaryKey:variant,"
    f"schema:struct<primaryKey:variant,fields:{FIELDS_SCHEMA}>>"
)


def parse_descriptor(descriptor_json: Column) -> Column:
    """Parse descriptor JSON into a `DESCRIPTOR_SCHEMA` struct in which every member is nullable."""
    return read_json(descriptor_json, DESCRIPTOR_SCHEMA)


def key_names(descriptor: Column) -> Column:
    """Return the primary key names as an array, or null if there is no key. A top-level key overrides the schema's."""

    def to_name_array(key: Column) -> Column:
        name = string_value(key)
        return F.when(name.isNotNull(), F.array(name)).otherwise(
            key.try_cast("array<string>")
        )

    names = F.coalesce(
        to_name_array(descriptor["primaryKey"]),
        to_name_array(descriptor["schema"]["primaryKey"]),
    )
    return F.when(F.size(names) > 0, names)


def field_position(field_names: Column, name: Column) -> Column:
    """Return the 1-based position of the first field with exactly this name, or null if there is none."""
    position = F.array_position(field_names, name).cast("int")
    return F.when(position > 0, position)


def key_positions(names: Column, field_names: Column) -> Column:
    """Resolve each key name to a field position by exact match, falling back to base name; null if unmatched."""
    return F.transform(
        names,
        lambda name: F.coalesce(
            field_position(field_names, name),
            field_position(F.transform(field_names, base_name), base_name(name)),
        ),
    )


def type_signature(field_types: Column) -> Column:
    """Concatenate the declared types in order; null without fields. Datasets with equal signatures may be merged."""
    return F.when(F.size(field_types) > 0, F.array_join(field_types, ",", "?"))


def exact_signature(field_types: Column) -> Column:
    """Like `type_signature`, but unambiguous for type names that contain ',' or equal '?'."""
    return F.when(F.size(field_types) > 0, F.to_json(field_types))
