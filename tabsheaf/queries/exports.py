"""Export queries. Each one writes files, reads them back and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsheaf.jobs import export, publish
from tabsheaf.queries.common import CITIES, PAYMENTS, new_output_dir, write_report
from tabsheaf.store import Store

PAYMENTS_BY_PAYEE = """
select payee, count(*) as n_payments, sum(amount) as total_amount, max(paid_at) as last_paid_at
from vw_fiscal_payments
group by payee
"""


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the typed payments view through CSV files."""
    store = Store.from_tables(spark, data_dir)
    output_dir = export.export_dataset(
        store, PAYMENTS, new_output_dir(spark, "export"), "csv"
    )
    return export.read_csv(spark, output_dir, store.view(PAYMENTS).schema)


def export_json_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cities as one JSON array per line: the header as row 0, then the rows in stored order."""
    output_dir = export.export_dataset(
        Store.from_tables(spark, data_dir),
        CITIES,
        new_output_dir(spark, "export"),
        "json-arrays",
    )
    return export.read_exported_rows(spark, output_dir, has_header=True)


def export_json_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the payments in stored order as one JSON object per line, keyed by the original field names."""
    output_dir = export.export_dataset(
        Store.from_tables(spark, data_dir),
        PAYMENTS,
        new_output_dir(spark, "export"),
        "json-objects",
    )
    return export.read_exported_rows(spark, output_dir)


def export_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the per-payee totals through both CSV and JSON Lines, and union the results."""
    output_dir = new_output_dir(spark, "export")
    schema = export.export_query(
        Store.from_tables(spark, data_dir), PAYMENTS_BY_PAYEE, output_dir, "csv", "text"
    )
    csv_df = export.read_csv(spark, f"{output_dir}/csv", schema).select(
        F.lit("csv").alias("out_format"), "*"
    )
    json_df = export.read_json_lines(spark, f"{output_dir}/text", schema).select(
        F.lit("text").alias("out_format"), "*"
    )
    return csv_df.unionByName(json_df)


def export_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog's summary and field lists, and return the summary's JSON objects in export order."""
    output_dir = new_output_dir(spark, "export")
    export.export_catalog(Store.from_tables(spark, data_dir), output_dir)
    return export.read_exported_summary(spark, output_dir)


def export_diagram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog as class diagram text, and return the boxes in file order."""
    output_dir = new_output_dir(spark, "export")
    export.export_diagram(Store.from_tables(spark, data_dir), output_dir)
    return export.read_diagram(spark, output_dir)


def export_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all tabular datasets as data packages and return their headers and records. Skipped datasets are reported."""
    output_dir = new_output_dir(spark, "export")
    write_report(
        publish.export_packages(Store.from_tables(spark, data_dir), output_dir),
        "unpublished-datasets",
    )
    return publish.read_packages(spark, output_dir)
