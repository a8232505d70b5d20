"""Queries that inspect packages, manifests and CSV files before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsheaf.operators.catalog import has_fields
from tabsheaf.plans.joins import lookup_join
from tabsheaf.plans.scratch import materialize
from tabsheaf.queries.common import write_report
from tabsheaf.sources import deliveries, packages
from tabsheaf.sources.tables import DELIVERIES, MANIFEST, PACKAGES, RECORDS, read_table

RESOURCE_KEY = ["package_path", "resource_pos"]


def package_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per package resource, with its namespace. Report unreadable descriptors."""
    descriptors = read_table(spark, data_dir, PACKAGES)
    write_report(packages.unreadable_packages(descriptors), "unreadable-packages")
    return packages.package_resources(descriptors).select(
        *RESOURCE_KEY,
        "resource_name",
        "resource_path",
        "ns_name",
        "lang",
        F.size("fields").alias("n_fields"),
    )


def descriptor_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resources of each manifest entry's package with the entry's corrections applied."""
    resources = packages.manifest_resources(
        read_table(spark, data_dir, MANIFEST), read_table(spark, data_dir, PACKAGES)
    )
    return resources.select(
        "entry_id",
        "resource_pos",
        "resource_name",
        "resource_path",
        "ns_name",
        "lang",
        "key_names",
        "field_types",
    )


def resource_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resources each manifest entry selects; an entry with none gets a row at position 0 with the reason."""
    manifest = read_table(spark, data_dir, MANIFEST)
    descriptors = read_table(spark, data_dir, PACKAGES)
    selected_resources = (
        packages.manifest_resources(manifest, descriptors)
        .where("is_selected")
        .select(
            "entry_id",
            "resource_pos",
            F.lit("kept").alias("status"),
            "resource_name",
            "resource_path",
        )
    )
    unmatched_entries = packages.fruitless_entries(manifest, descriptors).select(
        "entry_id", F.lit(0).alias("resource_pos"), "status"
    )
    return selected_resources.unionByName(unmatched_entries, allowMissingColumns=True)


def _read_delivered_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    resources = packages.package_resources(read_table(spark, data_dir, PACKAGES))
    return deliveries.with_current_delivery(
        resources, read_table(spark, data_dir, DELIVERIES), spread_by=RESOURCE_KEY
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the data records of every file with a schema into cells, flagging errors that would abort the load."""
    files = (
        _read_delivered_resources(spark, data_dir)
        .where(has_fields())
        .select(*RESOURCE_KEY, "file_id", "field_types")
    )
    validated_records = deliveries.check_records(
        deliveries.data_records(read_table(spark, data_dir, RECORDS), files)
    )
    return validated_records.select(
        *RESOURCE_KEY, "record_no", "cells", "fault", "bad_pos"
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headers that differ from their descriptors. Columns map by position, so would load under the wrong names."""
    files = _read_delivered_resources(spark, data_dir).select(
        *RESOURCE_KEY, "file_id", "field_names"
    )
    return deliveries.header_drift(read_table(spark, data_dir, RECORDS), files).drop(
        "file_id", "field_names"
    )


def csv_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the schemaless files in the manifest, each with its separator and the URN it would be assigned."""
    files = deliveries.undescribed_files(
        read_table(spark, data_dir, MANIFEST), read_table(spark, data_dir, DELIVERIES)
    )
    return files.select("entry_id", "file_path", "file_id", "sep", "urn")


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the position, name and type of every column in the schemaless files, using all their records."""
    files = materialize(csv_folder_scan(spark, data_dir))
    inferred_schemas = materialize(
        deliveries.infer_fields(read_table(spark, data_dir, RECORDS), files)
    )
    return (
        lookup_join(files, inferred_schemas, ["file_id", "sep"], spread_by=["entry_id"])
        .select("entry_id", "file_path", F.inline("fields"))
        .selectExpr(
            "entry_id",
            "file_path",
            "index + 1 as field_pos",
            "name as field_name",
            "type as field_type",
            "n_values",
        )
    )


def csv_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added or removed by the latest delivery of each file."""
    return deliveries.delivery_changes(
        read_table(spark, data_dir, DELIVERIES), read_table(spark, data_dir, RECORDS)
    )
