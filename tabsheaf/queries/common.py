"""Dataset URNs and output location helpers shared by the queries."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tabsheaf.operators.rows import ROW_LOCATION_COLUMNS
from tabsheaf.plans.scratch import new_scratch_dir, get_checkpoint_dir
from tabsheaf.storage.files import ManagedFolder
from tabsheaf.store import Store

log = logging.getLogger("tabsheaf.queries")

REPORTS_DIR_CONF = "spark.tabsheaf.reports.dir"

PAYMENTS = "fiscal:payments"
BUDGET = "fiscal:budget"
AGE_COUNTS = "census:age_counts"
CITIES = "geo:city_codes"
CITY_UPDATES = "geo:city_updates"
CITY_ARCHIVE = "geo:city_archive"
CITY_SYNONYMS = "geo:city_synonyms"
STATES = "geo:state_codes"
LANGUAGE_TAGS = "ref:language_tags"
LANGUAGES = "ref:language_codes"
COUNTRIES = "ref:country_codes"


def new_output_dir(spark: SparkSession, label: str) -> str:
    output_dir = new_scratch_dir(spark, label).path
    log.info("writing %s to %s", label, output_dir)
    return output_dir


def new_store(spark: SparkSession) -> Store:
    return Store(spark, new_output_dir(spark, "store"))


def copy_store(spark: SparkSession, data_dir: str) -> Store:
    return Store.from_tables(spark, data_dir).copy_to(new_output_dir(spark, "store"))


def write_report(report_df: DataFrame, label: str) -> None:
    """Write a report to `<label>/<run timestamp>` under the `REPORTS_DIR_CONF` directory, or the shared default if unset."""
    spark = report_df.sparkSession
    reports_dir = (
        spark.conf.get(REPORTS_DIR_CONF, None)
        or f"{get_checkpoint_dir(spark)}/tabsheaf-reports"
    )
    output_dir = ManagedFolder(
        spark,
        f"{reports_dir}/{label}",
        datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%SZ"),
    ).path
    log.info("writing the report %s", output_dir)
    report_df.write.parquet(output_dir)


def payments(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns of the payments dataset, along with `ROW_LOCATION_COLUMNS`."""
    return Store.from_tables(spark, data_dir).view(
        PAYMENTS, *columns, extras=ROW_LOCATION_COLUMNS
    )
