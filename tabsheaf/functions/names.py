"""Naming rules for datasets, views and columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsheaf.functions.text import normalize_term, strip_accents

VIEW_PREFIX = "vw_"
RAW_PREFIX = "raw_"
UNNAMED_COLUMN = "col"


def urn(namespace: Column, name: Column) -> Column:
    """Build the URN 'namespace:name', or just the name for the default namespace ''."""
    return F.when(namespace == "", name).otherwise(
        F.concat(namespace, F.lit(":"), name)
    )


def is_valid_namespace(namespace: Column) -> Column:
    """Check whether a namespace is already in normalized form."""
    return namespace == normalize_term(namespace)


def view_name(dataset_urn: Column) -> Column:
    """The SQL name of a dataset's typed view: 'geo:city_codes' gives 'vw_geo_city_codes'."""
    return F.concat(
        F.lit(VIEW_PREFIX), F.regexp_replace(dataset_urn, r"[^\p{L}\p{Nd}_]+", "_")
    )


def name_from_path(path: Column) -> Column:
    """Derive a dataset name from a file path: 'in/Área 2 (rev).csv' becomes 'area_2_rev_'."""
    stem = F.regexp_replace(F.substring_index(path, "/", -1), r"\.[^.]*\z", "")
    return F.lower(F.regexp_replace(strip_accents(stem), r"[^A-Za-z0-9_]+", "_"))


def base_name(field_name: Column) -> Column:
    """Normalize a field name to lowercase letters, digits and '_': 'Área (km2)' becomes 'area_km2_'."""
    unaccented = strip_accents(F.coalesce(field_name, F.lit("")))
    sanitized = F.btrim(
        F.regexp_replace(unaccented, r"[^\p{L}\p{Nd}_()]+", "_"), F.lit("_")
    )
    return F.lower(F.regexp_replace(sanitized, r"[()_]+", "_"))


def column_names(field_names: Column) -> Column:
    """Map an array of field names to unique column names: the base name or 'col', plus '_2', '_3' for duplicates."""

    def append_unique_name(used_names: Column, name: Column) -> Column:
        candidates = F.transform(
            F.sequence(F.lit(2), F.size(used_names) + 1),
            lambda n: F.concat_ws("_", name, n),
        )
        unique_name = F.when(
            F.array_contains(used_names, name),
            F.array_except(candidates, used_names)[0],
        ).otherwise(name)
        return F.concat(used_names, F.array(unique_name))

    base_names = F.transform(
        field_names,
        lambda name: F.regexp_replace(base_name(name), r"\A\z", UNNAMED_COLUMN),
    )
    return F.aggregate(base_names, F.array().cast("array<string>"), append_unique_name)


def with_positional_names(df: DataFrame) -> DataFrame:
    """Rename columns by position, so that those with special characters or duplicate names can be referenced."""
    return df.toDF(*[f"column_{index}" for index in range(len(df.columns))])
