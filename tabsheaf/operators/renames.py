"""Validate a batch of rename requests.

A request is `(rename_id, kind, old_name, new_name)`. All are validated against the current catalog, so a
name that one request would free is still taken for the others: swaps and chains need a second batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsheaf.functions import names
from tabsheaf.functions.text import normalize_term
from tabsheaf.plans.joins import lookup_join, with_group_totals
from tabsheaf.plans.scratch import materialize


def validate_renames(
    requests: DataFrame, catalog: DataFrame, namespaces: DataFrame
) -> DataFrame:
    """Add the target URN or namespace as `wanted`, and the first applicable `status` from the following.

    'unknown': the kind is invalid, or no 'dataset' or 'namespace' has the old name. 'bad_name': the new
    name is empty once normalized, the new namespace is not normalized, or the old one is the default.
    'name_taken': the target name is already in the catalog. 'repeated': an earlier request that passed
    these checks renames the same dataset or namespace. 'name_claimed': an earlier request that also
    passed the 'repeated' check has the same target name. Otherwise 'renamed'.
    """
    existing = catalog.selectExpr("'dataset' as kind", "urn as name", "ns_name").union(
        namespaces.selectExpr("'namespace'", "ns_name", "ns_name")
    )
    is_dataset = F.col("kind") == "dataset"
    term = normalize_term(F.col("new_name"))
    with_target = _join_existing(requests, existing, "old_name").withColumn(
        "wanted",
        F.when(is_dataset, names.urn(F.col("ns_name"), term)).otherwise(
            F.col("new_name")
        ),
    )
    is_well_formed = (term != "") & (
        is_dataset | ((term == F.col("new_name")) & (F.col("old_name") != ""))
    )
    status = (
        F.when(F.isnull("ns_name"), "unknown")
        .when(~F.coalesce(is_well_formed, F.lit(False)), "bad_name")
        .when(F.col("is_taken"), "name_taken")
    )
    validated = _join_existing(
        with_target, existing.selectExpr("kind", "name", "true as is_taken"), "wanted"
    )
    validated = validated.select(*requests.columns, "wanted", status.alias("status"))
    validated = _reject_duplicates(
        _reject_duplicates(validated, "old_name", "repeated"), "wanted", "name_claimed"
    )
    return validated.fillna("renamed", ["status"])


def _join_existing(requests: DataFrame, existing: DataFrame, column: str) -> DataFrame:
    name_lookup = existing.withColumnRenamed("name", column)
    return lookup_join(
        requests, name_lookup, ["kind", column], "left", spread_by=["rename_id"]
    )


def _reject_duplicates(requests: DataFrame, column: str, reason: str) -> DataFrame:
    """Reject all but the earliest of the pending requests with the same `kind` and value in `column`."""
    pending_id = F.when(F.isnull("status"), F.col("rename_id"))
    with_first_id = with_group_totals(
        materialize(requests),
        ["kind", column],
        spread_by=["rename_id"],
        first=(F.min, pending_id),
    )
    return with_first_id.withColumn(
        "status", F.coalesce("status", F.when(F.col("first") < pending_id, reason))
    ).drop("first")
