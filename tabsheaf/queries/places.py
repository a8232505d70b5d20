"""Queries that match payments to cities by postal code and by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsheaf.functions.ranges import postal_code
from tabsheaf.operators import names, ranges
from tabsheaf.operators.rows import ROW_LOCATION_COLUMNS
from tabsheaf.queries.common import CITIES, CITY_SYNONYMS, payments, write_report
from tabsheaf.store import Store

POSTAL_RANGES_COLUMN = "postalcode_ranges"


def _read_cities_with_row_numbers(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return Store.from_tables(spark, data_dir).view(
        CITIES, POSTAL_RANGES_COLUMN, *columns, extras=["row_no"]
    )


def ranges_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the cities' postal-code lists into a table of half-open ranges. Report invalid lists."""
    cities = _read_cities_with_row_numbers(spark, data_dir)
    write_report(
        ranges.find_invalid_range_lists(cities, POSTAL_RANGES_COLUMN),
        "invalid-range-lists",
    )
    return ranges.explode_ranges(cities, POSTAL_RANGES_COLUMN)


def ranges_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ranges of each city key into one sorted list."""
    cities = Store.from_tables(spark, data_dir).view(
        CITIES, "state", "lexlabel", POSTAL_RANGES_COLUMN
    )
    return ranges.collect_ranges(
        ranges.explode_ranges(cities, POSTAL_RANGES_COLUMN), ["state", "lexlabel"]
    )


def postal_range_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each payment, count the cities matching its postal code and return the one with the narrowest range."""
    postal_codes = payments(spark, data_dir, "postal_code").select(
        *ROW_LOCATION_COLUMNS, postal_code(F.col("postal_code")).alias("code")
    )
    city_ranges = ranges.explode_ranges(
        _read_cities_with_row_numbers(spark, data_dir, "lexlabel"), POSTAL_RANGES_COLUMN
    )
    return ranges.look_up_ranges(
        postal_codes, "code", city_ranges, "row_no", spread_by=ROW_LOCATION_COLUMNS
    ).select(
        *ROW_LOCATION_COLUMNS,
        "code",
        F.col("n_owners").alias("n_cities"),
        F.col("best.row_no").alias("city_row_no"),
        "best.lexlabel",
    )


def postal_range_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of cities with overlapping postal-code ranges."""
    overlaps = ranges.find_overlaps(
        ranges.explode_ranges(
            _read_cities_with_row_numbers(spark, data_dir), POSTAL_RANGES_COLUMN
        ),
        "row_no",
    )
    return overlaps.withColumnsRenamed({"owner_a": "row_no_a", "owner_b": "row_no_b"})


def _read_city_names_and_synonyms(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    store = Store.from_tables(spark, data_dir)
    return [
        store.view(dataset, "state", "lexlabel", column).toDF("scope", "label", "name")
        for dataset, column in zip(
            store.datasets(CITIES, CITY_SYNONYMS), ("name", "synonym")
        )
    ]


def _read_city_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments(spark, data_dir, "state", "city").toDF(
        *ROW_LOCATION_COLUMNS, "scope", "name"
    )


def city_name_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each payment's city to its key by name, falling back to synonyms."""
    resolved = names.resolve_names(
        _read_city_mentions(spark, data_dir),
        *_read_city_names_and_synonyms(spark, data_dir),
        spread_by=ROW_LOCATION_COLUMNS,
    )
    return resolved.select(
        *ROW_LOCATION_COLUMNS,
        "matched_by",
        "n_candidates",
        F.col("label").alias("lexlabel"),
    )


def city_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest city name, within an edit distance of two, for each spelling with no exact match."""
    suggestions = names.suggest_names(
        _read_city_mentions(spark, data_dir),
        *_read_city_names_and_synonyms(spark, data_dir),
    )
    return suggestions.withColumnsRenamed({"scope": "state", "term": "city_term"})


def synonym_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities by shared names and synonyms to find potential duplicates."""
    clusters = names.cluster_entities(*_read_city_names_and_synonyms(spark, data_dir))
    return clusters.withColumnsRenamed(
        {"scope": "state", "label": "lexlabel", "n_entities": "n_cities"}
    )
