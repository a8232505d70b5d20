"""Jobs that register, rename and drop datasets in the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsheaf.functions import names
from tabsheaf.functions.text import normalize_term
from tabsheaf.model import CATALOG, NAMESPACES
from tabsheaf.operators.registration import validate_registrations, derive_entries
from tabsheaf.operators.renames import validate_renames
from tabsheaf.plans.joins import lookup_join
from tabsheaf.plans.scratch import materialize, scratch_scope
from tabsheaf.store import StoreTransaction, Store


def register_datasets(store: Store, requests: DataFrame) -> DataFrame:
    """Register valid requests as empty datasets and return the `validate_registrations` result for every request."""
    validation_results = materialize(validate_registrations(requests, store.catalog))
    with store.change() as txn:
        txn.add_datasets(
            txn.with_new_ids(
                validation_results.where("status = 'registered'"), ["request_id"]
            )
        )
    return validation_results


def add_resource_datasets(
    txn: StoreTransaction, resources: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Register an empty dataset per `(file_path, ns_name, info)` row and return the rows with their `dataset_id`.

    Dataset names combine the file name and dataset id, so one file can be the source of several datasets.
    """
    resources_with_ids = txn.with_new_ids(resources, order)
    namespace = normalize_term(F.col("ns_name"))
    name = F.concat_ws("_", names.name_from_path(F.col("file_path")), "dataset_id")
    name_columns = {
        "ns_name": namespace,
        "dataset_name": name,
        "urn": names.urn(namespace, name),
    }
    txn.add_datasets(resources_with_ids.withColumns(name_columns))
    return resources_with_ids.drop("ns_name", "info")


@scratch_scope()
def drop_datasets(store: Store, urns: DataFrame) -> None:
    """Drop the datasets listed in the `urn` column, along with their rows and views. Unknown URNs are ignored."""
    datasets_to_drop = store.catalog.join(
        urns.select("urn").distinct(), "urn", "left_semi"
    )
    with store.change() as txn:
        txn.drop_datasets(materialize(datasets_to_drop.select("dataset_id")))


def rename_dataset(store: Store, urn: str, new_name: str) -> None:
    """Rename a dataset within its namespace and update links to it, without rewriting stored rows."""
    store.dataset(urn)
    _commit_renames(
        store,
        store.catalog.where(F.col("urn") == urn).withColumn(
            "dataset_name", F.lit(new_name)
        ),
    )


def rename_namespace(store: Store, old_name: str, new_name: str) -> None:
    """Rename a namespace or merge it into an existing one. Links are updated; stored rows are not rewritten.

    A renamed namespace keeps its id and default language. The default namespace is never removed.
    """
    namespaces = store.namespaces
    if old_name and namespaces.where(F.col("ns_name") == new_name).isEmpty():
        namespaces = namespaces.replace(old_name, new_name, "ns_name")
    elif old_name and old_name != new_name:
        namespaces = namespaces.where(F.col("ns_name") != old_name)
    _commit_renames(
        store,
        store.catalog.where(F.col("ns_name") == old_name).withColumn(
            "ns_name", F.lit(new_name)
        ),
        namespaces,
    )


def apply_renames(store: Store, requests: DataFrame) -> DataFrame:
    """Apply all renames that pass `validate_renames` in one transaction and return the validation results.

    A dataset and its namespace can be renamed in the same batch. Links are updated to match.
    """
    validation_results = materialize(
        validate_renames(requests, store.catalog, store.namespaces)
    )
    accepted = validation_results.where("status = 'renamed'")
    dataset_renames = accepted.where("kind = 'dataset'").selectExpr(
        "old_name as urn", "new_name"
    )
    namespace_renames = accepted.where("kind = 'namespace'").selectExpr(
        "old_name as ns_name", "new_name as new_space"
    )

    def apply_namespace_renames(df: DataFrame, id_column: str) -> DataFrame:
        joined = lookup_join(
            df, namespace_renames, ["ns_name"], "left", spread_by=[id_column]
        )
        return joined.withColumn("ns_name", F.coalesce("new_space", "ns_name"))

    with scratch_scope():
        renamed = (
            apply_namespace_renames(
                store.catalog.join(dataset_renames, "urn", "left"), "dataset_id"
            )
            .where("new_name is not null or new_space is not null")
            .withColumn("dataset_name", F.coalesce("new_name", "dataset_name"))
        )
        _commit_renames(
            store,
            renamed.select(*store.catalog.columns),
            apply_namespace_renames(store.namespaces, "ns_id"),
        )
    return validation_results


@scratch_scope()
def _commit_renames(
    store: Store, renamed: DataFrame, namespaces: DataFrame | None = None
) -> None:
    """Commit catalog rows with a new name or namespace. Raise `ValueError` for an invalid or duplicate URN."""
    entries = materialize(derive_entries(renamed.withColumn("old_urn", F.col("urn"))))
    unchanged = store.catalog.join(entries, "dataset_id", "left_anti")
    catalog = unchanged.unionByName(entries.select(*unchanged.columns))
    duplicate_urns = (
        catalog.groupBy("urn")
        .count()
        .where("count > 1")
        .select("urn", F.lit("duplicate").alias("fault"))
    )
    if (
        violation := entries.select("urn", "fault")
        .where("fault is not null")
        .unionByName(duplicate_urns)
        .first()
    ):
        raise ValueError(f"cannot rename to {violation.urn!r}: {violation.fault}")

    for link_column in ("sametypes_as", "projection_of"):
        urn_mapping = entries.select(
            F.col("old_urn").alias(link_column), F.col("urn").alias("new_urn")
        )
        joined = lookup_join(
            catalog, urn_mapping, [link_column], "left", spread_by=["dataset_id"]
        )
        catalog = joined.withColumn(
            link_column, F.coalesce("new_urn", link_column)
        ).drop("new_urn")
    with store.change() as txn:
        txn.tables.replace(CATALOG, catalog)
        if namespaces is not None:
            txn.tables.replace(NAMESPACES, namespaces)
        txn.add_namespaces(entries)
