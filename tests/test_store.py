from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tabsheaf import Store, UnknownDataset
from tabsheaf.functions import names
from tabsheaf.jobs.catalog import (
    drop_datasets,
    register_datasets,
    rename_dataset,
    rename_namespace,
)
from tabsheaf.jobs.compact import compact_datasets
from tabsheaf.model import Table
from tabsheaf.operators.catalog import parse_descriptors_with_keys
from tabsheaf.sources.tables import CATALOG_REQUESTS, read_table
from tabsheaf.storage.versions import Transaction, VersionedTables
from tests.comparing import assert_same_rows

COUNTS_TABLE = Table("counts", "id bigint, n bigint", ("id",))


def counts(spark, *ids):
    return spark.createDataFrame([(row_id, 1) for row_id in ids], COUNTS_TABLE.schema)


def test_failed_transaction_rolls_back_and_deletes_files(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    with pytest.raises(ZeroDivisionError), tables.transaction() as transaction:
        transaction.append(COUNTS_TABLE, counts(spark, 1))
        raise ZeroDivisionError
    assert VersionedTables(spark, str(tmp_path)).read(COUNTS_TABLE).isEmpty()
    assert not list(tmp_path.rglob("*.parquet"))


def test_uncommitted_files_are_not_read_and_are_listed_as_unused(spark, tmp_path):
    uncommitted_df = Transaction(VersionedTables(spark, str(tmp_path))).append(
        COUNTS_TABLE, counts(spark, 1)
    )
    reopened = VersionedTables(spark, str(tmp_path))
    assert reopened.read(COUNTS_TABLE).isEmpty()
    assert len(reopened.unused_files()) == len(uncommitted_df.inputFiles()) > 0


def test_transaction_rewrites_only_affected_files(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path / "a b%20{c}"))
    with tables.transaction() as transaction:
        transaction.append(
            COUNTS_TABLE, counts(spark, 1, 2, 3, 4).repartitionByRange(2, "id")
        )
    original_df = tables.read(COUNTS_TABLE)
    with tables.transaction() as transaction:
        transaction.accumulate(COUNTS_TABLE, counts(spark, 4, 5))
        transaction.delete(COUNTS_TABLE, counts(spark, 3, 9).select("id"))
    assert_same_rows(tables.read(COUNTS_TABLE), [(1, 1), (2, 1), (4, 2), (5, 1)])
    assert (
        len(set(original_df.inputFiles()) & set(tables.read(COUNTS_TABLE).inputFiles()))
        == 1
    )
    assert original_df.count() == 4

    for unused_file in tables.unused_files():
        Path(unused_file.removeprefix("file:")).unlink()
    assert tables.read(COUNTS_TABLE).count() == 4


def test_loads_latest_version_and_rejects_stale_writer(spark, tmp_path):
    stale_writer = VersionedTables(spark, str(tmp_path))
    for version in range(12):
        tables = VersionedTables(spark, str(tmp_path))
        assert tables.version.number == tables.version.notes.get("n", 0) == version
        with tables.transaction() as transaction:
            transaction.notes["n"] = version + 1
    with pytest.raises(FileExistsError), stale_writer.transaction():
        pass


def test_unversioned_tables_are_read_only_and_copy_does_not_overwrite_store(
    spark, awkward_dir, store
):
    read_only_store = Store.from_tables(spark, awkward_dir)
    with pytest.raises(PermissionError), read_only_store.change():
        pass
    with pytest.raises(FileExistsError):
        read_only_store.copy_to(store.tables.folder)


def test_dataset_lookup_requires_exact_match(store):
    assert store.find("city_codes", "geo") == store.dataset("geo:city_codes")
    assert store.find("geo:city_codes", "") is None
    with pytest.raises(UnknownDataset):
        store.view("Geo:city_codes")


def test_dataset_objects_match_catalog_expressions(store):
    metadata_df = parse_descriptors_with_keys(store.catalog).select(
        "urn",
        "key_positions",
        names.view_name(F.col("urn")),
        names.column_names(F.col("field_names")),
    )
    entries = metadata_df.collect()
    for dataset, (_, positions, view_name, columns) in zip(
        store.datasets(*[entry.urn for entry in entries]), entries
    ):
        assert (dataset.view_name, [field.column for field in dataset.fields]) == (
            view_name,
            columns,
        )
        assert [field.position for field in dataset.key] == (
            positions if positions and all(positions) else []
        )


def test_strict_view_fails_only_on_type_mismatch(store):
    assert len(store.view("p2", strict=True).collect()) == 11
    with pytest.raises(PySparkException, match="column rate cannot read as float"):
        store.view("fiscal:payments", "rate", strict=True).collect()


def test_view_can_preserve_original_field_names(store):
    assert store.view("fiscal:payments", "payee", "rate", keep_names=True).columns == [
        "Payée",
        "Rate %",
    ]


def test_view_uses_single_pruned_scan_without_python_udf_or_shuffle(store, capsys):
    store.view("fiscal:payments").select("payee").explain()
    plan = capsys.readouterr().out
    assert "EqualTo(dataset_id" in plan and plan.count("parseJson") == 1
    assert "$[6]" not in plan and "Exchange" not in plan and "Python" not in plan


def test_row_numbering_does_not_shuffle_row_data(store, configure):
    # Set the threshold below the input size so that the offsets are measured before they are broadcast.
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    configure("spark.sql.adaptive.enabled", "false")
    view_df = store.view("long", extras=["row_no"])
    plan_nodes = [view_df._jdf.queryExecution().executedPlan()]
    for node in plan_nodes:
        plan_nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        assert "Exchange" not in node.nodeName() or "j" not in list(
            node.schema().names()
        )
    assert sorted(row.row_no for row in view_df.collect()) == list(range(1, 4002))


def test_sql_registers_referenced_views_and_functions(store):
    query = """
        select urn, preview(field_name, 1), (select count(*) from VW_every_type)
        from catalog_summary join catalog_fields using (urn) where n_rows > :least
    """
    assert_same_rows(store.sql(query, least=4000), [("long", "n", 17)])


def test_register_datasets_adds_entries_and_namespaces_without_modifying_existing(
    spark, store, awkward_dir
):
    catalog_df = store.catalog
    namespaces_df = store.namespaces
    register_datasets(store, read_table(spark, awkward_dir, CATALOG_REQUESTS))
    reopened = Store(spark, store.tables.folder)
    assert catalog_df.exceptAll(reopened.catalog).isEmpty()
    assert {
        row.urn[:9] for row in reopened.catalog.exceptAll(catalog_df).collect()
    } == {
        "new:towns",
        "new:tówns",
        "a , b:xxx",
    }
    assert_same_rows(
        reopened.namespaces.exceptAll(namespaces_df).select("ns_id", "ns_name"),
        [(6, "a , b"), (7, "new")],
    )
    assert (
        reopened.catalog.select("dataset_id").distinct().count()
        == catalog_df.count() + 3
    )


def test_rename_dataset_preserves_rows_and_references(store):
    rename_dataset(store, "p1", "First Pairs")
    assert store.view("first pairs").count() == 11
    assert store.catalog.where("urn = 'p2'").first().sametypes_as == "first pairs"
    with pytest.raises(ValueError, match="duplicate"):
        rename_dataset(store, "p2", "P3")


def test_rename_namespace_preserves_id_and_language(store):
    original_rows = store.namespaces.collect()
    rename_namespace(store, "geo", "places")
    assert_same_rows(
        store.namespaces,
        [
            (row[0], "places" if row[1] == "geo" else row[1], *row[2:])
            for row in original_rows
        ],
    )


def test_compaction_preserves_rows_and_order(store):
    original_df = store.view("long", extras=["row_no"])
    assert_same_rows(
        compact_datasets(store, 3000).drop("dataset_id"),
        [("long", 5), ("geo:city_codes", 4)],
    )
    assert_same_rows(store.view("long", extras=["row_no"]), original_df)
