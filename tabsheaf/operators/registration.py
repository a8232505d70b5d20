"""Convert dataset registration requests into catalog entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsheaf.functions import names
from tabsheaf.functions.binding import with_materialized_columns
from tabsheaf.functions.text import normalize_term
from tabsheaf.model import DEFAULT_LAYOUT, LAYOUTS
from tabsheaf.plans.joins import lookup_join, with_group_totals


def derive_entries(requests: DataFrame) -> DataFrame:
    """Fill in the default namespace and layout, and add `uname`, `urn` and any validation error as `fault`."""
    namespace = F.coalesce("ns_name", F.lit(""))
    layout = F.coalesce("layout", F.lit(DEFAULT_LAYOUT))
    uname = F.col("uname")
    validation_error = (
        F.when(F.coalesce(uname, F.lit("")) == "", "no_name")
        .when(~names.is_valid_namespace(namespace), "bad_namespace")
        .when(~layout.isin(*LAYOUTS), "bad_layout")
    )
    return with_materialized_columns(
        requests, uname=normalize_term(F.col("dataset_name"))
    ).withColumns(
        {
            "ns_name": namespace,
            "layout": layout,
            "urn": names.urn(F.lower(namespace), uname),
            "fault": validation_error,
        }
    )


def validate_registrations(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per `request_id` with its entry and `status`: a validation error, 'duplicate' or 'registered'.

    For each URN not already in the catalog, the earliest valid request is registered.
    """
    valid_id = F.when(F.col("fault").isNull(), F.col("request_id"))
    entries = with_group_totals(
        derive_entries(requests.distinct()),
        ["urn"],
        spread_by=["request_id"],
        first_valid_id=(F.min, valid_id),
    )
    existing_urns = catalog.select("urn", F.lit(True).alias("is_taken"))
    is_duplicate = F.col("is_taken") | (F.col("first_valid_id") < F.col("request_id"))
    status = F.coalesce(
        "fault", F.when(is_duplicate, "duplicate").otherwise("registered")
    )
    return (
        lookup_join(entries, existing_urns, ["urn"], "left", spread_by=["request_id"])
        .withColumn("status", status)
        .drop("fault", "first_valid_id", "is_taken")
    )
