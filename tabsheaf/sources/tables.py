"""Input tables external to the store, read with explicit schemas."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabsheaf.model import Table

MANIFEST = Table(
    "manifest_entries",
    "entry_id bigint, entry_group string, entry_key string, spec string",
    ("entry_id",),
)
PACKAGES = Table(
    "packages", "package_path string, descriptor_json string", ("package_path",)
)
DELIVERIES = Table(
    "csv_files",
    "file_id bigint, file_path string, modified_at timestamp_ntz",
    ("file_id",),
)
RECORDS = Table(
    "csv_records",
    "file_id bigint, record_no bigint, record_text string",
    ("file_id", "record_no"),
)
CATALOG_REQUESTS = Table(
    "catalog_requests",
    "request_id bigint, sent_at timestamp_ntz, ns_name string, dataset_name string, layout string, info string",
    ("request_id",),
)
MERGE_REQUESTS = Table(
    "merge_requests",
    "merge_id bigint, verb string, source_urns array<string>, target_name string",
    ("merge_id",),
)
RENAME_REQUESTS = Table(
    "rename_requests",
    "rename_id bigint, kind string, old_name string, new_name string",
    ("rename_id",),
)
BAGS = Table(
    "bags",
    "bag_id bigint, bag_group bigint, seen_at timestamp_ntz, bag_a string, bag_b string",
    ("bag_id",),
)
ASSERT_RUNS = Table(
    "assert_runs",
    "run_id bigint, dataset_id bigint, ran_at timestamp_ntz, assert_list string",
    ("run_id",),
)


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be a single file or a folder of files."""
    return spark.read.schema(table.schema).parquet(f"{folder}/{table.name}.parquet")


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows via Arrow, so it has a known size and needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(spark_schema.names, row)) for row in rows],
            to_arrow_schema(spark_schema),
        ),
        spark_schema,
    )
