"""Metadata queries that read only the catalog: fields, keys, column names and compatible datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsheaf.functions import names
from tabsheaf.functions.arrays import position_map
from tabsheaf.functions.binding import with_materialized_columns
from tabsheaf.functions.descriptors import (
    FIELDS_SCHEMA,
    key_names,
    key_positions,
    parse_descriptor,
    type_signature,
)
from tabsheaf.functions.json_text import json_object
from tabsheaf.plans.joins import with_group_totals
from tabsheaf.plans.sizing import repartition_small_scan


def parse_descriptors(df: DataFrame) -> DataFrame:
    """Parse the descriptor in `info` once, adding `descriptor`, `key_names` and the field lists.

    `fields`, `field_names` and `field_types` are empty, never null, for a dataset without fields.
    """
    fields = F.coalesce("descriptor.schema.fields", F.array().cast(FIELDS_SCHEMA))
    return with_materialized_columns(
        _repartition_catalog(df), descriptor=parse_descriptor(F.col("info"))
    ).withColumns(
        {
            "fields": fields,
            "field_names": fields["name"],
            "field_types": fields["type"],
            "key_names": key_names(F.col("descriptor")),
        }
    )


def _repartition_catalog(df: DataFrame) -> DataFrame:
    return (
        repartition_small_scan(df, "dataset_id") if "dataset_id" in df.columns else df
    )


def has_fields() -> Column:
    return F.size("field_types") > 0


def parse_descriptors_with_keys(catalog: DataFrame) -> DataFrame:
    """Apply `parse_descriptors` and add `key_positions`, the positions of the key fields."""
    return with_materialized_columns(
        parse_descriptors(catalog),
        key_positions=key_positions(F.col("key_names"), F.col("field_names")),
    )


def _explode_fields(
    parsed_catalog: DataFrame, fields: Column, *keep_cols: str
) -> DataFrame:
    exploded = parsed_catalog.select(
        "dataset_id", *keep_cols, F.posexplode(fields).alias("index", "field")
    )
    return exploded.select(
        "dataset_id", (F.col("index") + 1).alias("field_pos"), *keep_cols, "field.*"
    )


def _published_fields() -> Column:
    """Rename each field's attributes to the output names used in listings and documents, in alphabetical order."""
    return F.transform(
        "fields",
        lambda field: F.struct(
            field["description"].alias("field_desc"),
            field["name"].alias("field_name"),
            field["type"].alias("field_type"),
        ),
    )


def list_fields(catalog: DataFrame) -> DataFrame:
    """Return one row per dataset and field, with the field's declared name, type and description."""
    fields = _explode_fields(parse_descriptors(catalog), _published_fields(), "urn")
    return fields.select(
        "dataset_id", "field_pos", "urn", "field_name", "field_type", "field_desc"
    )


def build_field_documents(catalog: DataFrame) -> DataFrame:
    """Build one JSON document per dataset that has fields: `{"dataset": {id, urn}, "fields": [...]}`."""
    document = json_object(
        dataset=F.struct(F.col("dataset_id").alias("id"), "urn"),
        fields=_published_fields(),
    )
    return (
        parse_descriptors(catalog)
        .where(has_fields())
        .select("dataset_id", document.alias("doc"))
    )


def list_columns(catalog: DataFrame) -> DataFrame:
    """Return one row per dataset and field, with its SQL-safe `base_name` and its unique `column_name`."""
    name_mappings = F.zip_with(
        "field_names",
        names.column_names(F.col("field_names")),
        lambda name, column: F.struct(
            name.alias("field_name"),
            names.base_name(name).alias("base_name"),
            column.alias("column_name"),
        ),
    )
    return _explode_fields(parse_descriptors(catalog), name_mappings)


def get_field_positions(catalog: DataFrame) -> DataFrame:
    """Return the position of each distinct field name per dataset. Duplicate names use the last position."""
    positions = F.explode(position_map(F.col("field_names"))).alias(
        "field_name", "field_pos"
    )
    return parse_descriptors(catalog).select("dataset_id", positions)


def find_compatible_datasets(catalog: DataFrame) -> DataFrame:
    """Find datasets that can be merged because they declare the same field types in the same order."""
    signatures = (
        parse_descriptors(catalog)
        .where(has_fields())
        .select(
            "dataset_id",
            "urn",
            type_signature(F.col("field_types")).alias("type_signature"),
        )
    )
    grouped = with_group_totals(
        signatures,
        ["type_signature"],
        spread_by=["dataset_id"],
        n_datasets=(F.sum, F.lit(1)),
        first_urn=(F.min, F.col("urn")),
    )
    return grouped.where("n_datasets > 1")


def build_diagram_boxes(catalog: DataFrame) -> DataFrame:
    """Build a yUML box for each dataset with fields, marking key columns: '[cities|-id:integer;name:string]'."""
    return (
        parse_descriptors_with_keys(catalog)
        .where(has_fields())
        .select("dataset_id", "urn", _format_box(_box_entries()).alias("box"))
    )


def build_single_line_boxes(catalog: DataFrame) -> DataFrame:
    """Build single-line yUML boxes for a diagram file.

    Unlike `build_diagram_boxes`, this includes all datasets and omits fields that lack a name or type.
    """
    valid_entries = F.zip_with(
        _box_entries(),
        "fields",
        lambda entry, field: F.when(
            field["name"].isNotNull() & field["type"].isNotNull(), entry
        ),
    )
    return parse_descriptors_with_keys(catalog).select(
        "dataset_id", F.translate(_format_box(valid_entries), "\r\n", "  ").alias("box")
    )


def _box_entries() -> Column:
    entries = F.zip_with(
        names.column_names(F.col("field_names")),
        "field_types",
        lambda a, b: F.concat_ws(":", a, b),
    )
    return F.transform(
        entries,
        lambda entry, index: F.concat(
            F.when(F.array_contains("key_positions", index + 1), "-").otherwise(""),
            entry,
        ),
    )


def _format_box(entries: Column) -> Column:
    return F.format_string("[%s|%s]", "dataset_name", F.array_join(entries, ";"))
