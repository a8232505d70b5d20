"""Catalog queries: summaries, sizes, fields, keys and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsheaf.model import CATALOG
from tabsheaf.operators import catalog, links, summary
from tabsheaf.sources.tables import read_table
from tabsheaf.store import Store


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's primary key, language, layout, column count and row count."""
    return Store.from_tables(spark, data_dir).summary()


def catalog_summary_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the summary into JSON arrays of up to 1,000 objects, ordered by URN."""
    return summary.paginate_summary(catalog_summary(spark, data_dir))


def catalog_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dataset's fields with their declared types and descriptions."""
    return catalog.list_fields(read_table(spark, data_dir, CATALOG))


def catalog_fields_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one JSON document per dataset describing its fields."""
    return catalog.build_field_documents(read_table(spark, data_dir, CATALOG))


def catalog_diagram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each dataset as the text of a class diagram box."""
    return catalog.build_diagram_boxes(read_table(spark, data_dir, CATALOG))


def primary_key_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each dataset's primary key as lists of field names and positions."""
    return catalog.parse_descriptors_with_keys(
        read_table(spark, data_dir, CATALOG)
    ).select("dataset_id", "key_names", "key_positions")


def column_name_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a unique, SQL-safe column name for each field."""
    return catalog.list_columns(read_table(spark, data_dir, CATALOG))


def array_position_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each dataset's field names to their positions, for looking up cells by name."""
    return catalog.get_field_positions(read_table(spark, data_dir, CATALOG))


def merge_compatible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets with merge-compatible schemas, along with the size and first URN of their group."""
    return catalog.find_compatible_datasets(read_table(spark, data_dir, CATALOG))


def dataset_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's stored size in bytes, with a human-readable label."""
    store = Store.from_tables(spark, data_dir)
    return summary.compute_dataset_sizes(store.catalog, store.chunks)


def namespace_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each namespace's dataset count and stored size in bytes."""
    return Store.from_tables(spark, data_dir).size()


def validate_catalog_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each `sametypes_as` and `projection_of` link against the canonical dataset it references."""
    return links.check_links(read_table(spark, data_dir, CATALOG)).select(
        "dataset_id", "link_kind", "target_urn", "status"
    )


def canonic_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each dataset's chain of links to its canonical root, or report why it has none."""
    return links.canonic_roots(read_table(spark, data_dir, CATALOG))
