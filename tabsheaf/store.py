"""Dataset store made up of a catalog, its namespaces and a single table holding the rows of all datasets."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsheaf.dataset import Dataset, UnknownDataset
from tabsheaf.functions import names
from tabsheaf.functions.json_text import array_length, parse_stored
from tabsheaf.functions.sql import find_referenced_functions, register_functions
from tabsheaf.model import (
    CATALOG,
    CHUNK_BYTES,
    DEFAULT_LAYOUT,
    NAMESPACES,
    STORED_CHUNKS,
)
from tabsheaf.operators import summary
from tabsheaf.operators.catalog import build_field_documents, list_fields
from tabsheaf.operators.rows import untyped_view, with_optional_chunk_columns
from tabsheaf.operators.views import typed_view
from tabsheaf.plans.numbering import with_increasing_id, with_row_number
from tabsheaf.plans.together import run_concurrently
from tabsheaf.storage.files import HadoopPath
from tabsheaf.storage.versions import Transaction, Version, VersionedTables

_TABLES = (NAMESPACES, CATALOG, STORED_CHUNKS)
_CATALOG_VIEWS = {
    NAMESPACES.name: lambda store: store.namespaces,
    CATALOG.name: lambda store: store.catalog,
    STORED_CHUNKS.name: lambda store: store.chunks,
    "catalog_summary": lambda store: store.summary(),
    "catalog_fields": lambda store: list_fields(store.catalog),
    "catalog_fields_json": lambda store: build_field_documents(store.catalog),
    "dataset_size": lambda store: summary.compute_dataset_sizes(
        store.catalog, store.chunks
    ),
    "namespace_size": lambda store: store.size(),
}


class Store:
    """A collection of datasets stored in a folder. A folder that does not exist yet is treated as an empty store."""

    def __init__(
        self, spark: SparkSession, folder: str, fixed_version: Version | None = None
    ):
        self.spark = spark
        self.tables = VersionedTables(spark, folder, fixed_version)
        self._is_read_only = fixed_version is not None
        self._urn_of_view: dict[str, str] = {}
        self._raw_views: set[str] = set()

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> Store:
        """Read a folder with `dataset_meta.parquet`, `dataset_chunks.parquet` and, optionally, `dataset_ns.parquet`.

        The returned store is read-only; use `copy_to` to get a writable copy.
        """
        has_namespaces = HadoopPath(
            spark, f"{folder}/{NAMESPACES.name}.parquet"
        ).exists()
        tables = _TABLES if has_namespaces else (CATALOG, STORED_CHUNKS)
        return cls(
            spark,
            folder,
            Version(files={table.name: [f"{table.name}.parquet"] for table in tables}),
        )

    def copy_to(self, folder: str) -> Store:
        """Create a shallow clone of this store in `folder`. The data files are shared, so no rows are copied."""
        clone = Store(self.spark, folder)
        if clone.tables.version.number:
            raise FileExistsError(f"{folder} already holds a store")
        with clone.tables.transaction() as transaction:
            for table in _TABLES:
                transaction.share(table, self.tables.files(table))
        return clone

    @property
    def namespaces(self) -> DataFrame:
        return self.tables.read(NAMESPACES)

    @property
    def catalog(self) -> DataFrame:
        return self.tables.read(CATALOG)

    @property
    def chunks(self) -> DataFrame:
        return self.tables.read(STORED_CHUNKS)

    def summary(self) -> DataFrame:
        return summary.summarize(self.catalog, self.chunks)

    def size(self) -> DataFrame:
        return summary.compute_namespace_sizes(
            self.namespaces, self.catalog, self.chunks
        )

    def find(self, name: str, namespace: str | None = None) -> Dataset | None:
        """Look up a dataset by exact URN or, if `namespace` is given, by normalized name within that namespace."""
        if namespace is None:
            condition = F.col("urn") == name
        else:
            condition = (F.col("ns_name") == namespace) & (
                F.col("urn") == names.urn(F.lit(namespace), F.lit(name))
            )
        return next(iter(self._fetch(condition)), None)

    def datasets(self, *urns: str) -> list[Dataset]:
        """Return the datasets with the given URNs, in the order requested."""
        datasets_by_urn = {
            dataset.urn: dataset for dataset in self._fetch(F.col("urn").isin(*urns))
        }
        if missing_urns := [urn for urn in urns if urn not in datasets_by_urn]:
            raise UnknownDataset(", ".join(missing_urns))
        return [datasets_by_urn[urn] for urn in urns]

    def dataset(self, urn: str) -> Dataset:
        return self.datasets(urn)[0]

    def view(self, dataset: str | Dataset, *columns: str, **options: Any) -> DataFrame:
        """Return a dataset, or the selected columns, as a typed DataFrame. `options` are passed to `typed_view`."""
        resolved_dataset = (
            self.dataset(dataset) if isinstance(dataset, str) else dataset
        )
        return typed_view(self.chunks, resolved_dataset, columns, **options)

    def create_views(self, *urns: str) -> None:
        """Register datasets as temp views named `vw_<namespace>_<name>`, refreshed whenever this store commits."""
        self._create_views(self.datasets(*urns))

    def sql(self, statement: str, **parameters: Any) -> DataFrame:
        """Run SQL that may use typed views, raw rows, the catalog views and the library's SQL functions.

        A dataset's typed view is `vw_<namespace>_<name>` and its `untyped_view` is `raw_<namespace>_<name>`.
        Only the views and functions the statement references are registered, so catalog size does not matter.
        """
        tokens = set(re.findall(r"\w+", statement.lower()))
        register_functions(self.spark, find_referenced_functions(statement))
        for name in tokens & _CATALOG_VIEWS.keys():
            _CATALOG_VIEWS[name](self).createOrReplaceTempView(name)
        typed = {token for token in tokens if token.startswith(names.VIEW_PREFIX)}
        raw_names = (token for token in tokens if token.startswith(names.RAW_PREFIX))
        raw = {
            names.VIEW_PREFIX + name.removeprefix(names.RAW_PREFIX): name
            for name in raw_names
        }
        referenced = (
            self._fetch(names.view_name(F.col("urn")).isin(*typed, *raw))
            if typed or raw
            else []
        )
        if len({dataset.view_name for dataset in referenced}) < len(referenced):
            raise ValueError(
                f"two of {[ds.urn for ds in referenced]} would both be the same view; use Store.view"
            )
        self._create_views(
            [dataset for dataset in referenced if dataset.view_name in typed]
        )
        for view_name, name in raw.items():
            if dataset := next(
                (ds for ds in referenced if ds.view_name == view_name), None
            ):
                untyped_view(self.chunks, dataset).createOrReplaceTempView(f"`{name}`")
                self._raw_views.add(name)
        return self.spark.sql(statement, args=parameters or None)

    @contextmanager
    def change(self) -> Iterator[StoreTransaction]:
        """Open a transaction that commits atomically when the block exits, or rolls back on error."""
        if self._is_read_only:
            raise PermissionError("this store is read-only; change a copy of it")
        with self.tables.transaction() as transaction:
            yield StoreTransaction(self.spark, transaction)
        self._refresh_views()

    def _fetch(self, condition: Column) -> list[Dataset]:
        return [
            Dataset.from_entry(entry)
            for entry in self.catalog.where(condition).collect()
        ]

    def _create_views(self, datasets: Sequence[Dataset]) -> None:
        for dataset in datasets:
            view_urn = self._urn_of_view.setdefault(dataset.view_name, dataset.urn)
            if view_urn != dataset.urn:
                raise ValueError(
                    f"{view_urn} and {dataset.urn} would both be {dataset.view_name}; use Store.view"
                )
            self.view(dataset).createOrReplaceTempView(f"`{dataset.view_name}`")

    def _refresh_views(self) -> None:
        stale_views, self._urn_of_view = self._urn_of_view, {}
        for name in [*stale_views, *self._raw_views]:
            self.spark.catalog.dropTempView(name)
        self._raw_views.clear()
        if stale_views:
            self._create_views(self._fetch(F.col("urn").isin(*stale_views.values())))


class StoreTransaction:
    """Write operations within one transaction. Use `tables` to modify other tables in the same commit."""

    def __init__(self, spark: SparkSession, transaction: Transaction):
        self._spark = spark
        self.tables = transaction

    def together(self, *operations: Callable[[], object]) -> None:
        """Run write operations concurrently. No two of them may modify the same table."""
        run_concurrently(self._spark, *operations)

    def last_dataset_id(self) -> int:
        """Return the highest dataset id ever assigned; the ids of dropped datasets are not reused."""
        return max(
            self.tables.notes.get("last_dataset_id", 0),
            _get_max_id(self.tables.read(CATALOG), "dataset_id"),
        )

    def with_new_ids(self, entries: DataFrame, order: Sequence[str]) -> DataFrame:
        """Assign the next available `dataset_id`s to the rows, in the given order."""
        return with_row_number(
            entries, "dataset_id", order, after=self.last_dataset_id()
        )

    def add_datasets(self, entries: DataFrame) -> None:
        """Append catalog entries, which must have `dataset_id`, `urn`, `ns_name`, `dataset_name` and `info`."""
        self.add_namespaces(self.tables.append(CATALOG, with_catalog_defaults(entries)))

    def add_namespaces(self, entries: DataFrame) -> None:
        """Register each `ns_name` in `entries` that does not exist yet."""
        current = self.tables.read(NAMESPACES)
        missing = (
            entries.select("ns_name").distinct().join(current, "ns_name", "left_anti")
        )
        if not missing.isEmpty():
            with_ids = with_increasing_id(
                missing, "ns_id", ["ns_name"], after=_get_max_id(current, "ns_id")
            )
            self.tables.append(
                NAMESPACES,
                with_ids.withColumns(
                    {"dft_lang": F.lit(None), "created": F.current_date()}
                ),
            )

    def add_chunks(self, chunks: DataFrame, order: Sequence[str]) -> None:
        """Append `(dataset_id, j)` rows after each dataset's existing chunks, in the given order.

        The sort also clusters the files by dataset, which lets a view skip the files of other
        datasets, and spreads a large dataset over as many files as it needs.
        """
        self.add_numbered_chunks(
            self.with_chunk_ids(chunks.orderBy("dataset_id", *order))
        )

    def with_chunk_ids(self, sorted_chunks: DataFrame) -> DataFrame:
        """Assign the next available `chunk_id`s to already sorted chunks, without a shuffle."""
        notes = self.tables.notes
        notes["last_chunk_id"] = notes.get("last_chunk_id") or _get_max_id(
            self.tables.read(STORED_CHUNKS), "chunk_id"
        )
        return with_increasing_id(
            sorted_chunks, "chunk_id", order=(), after=notes["last_chunk_id"]
        )

    def add_numbered_chunks(self, chunks: DataFrame) -> None:
        """Append some or all of the chunks returned by the most recent `with_chunk_ids` call."""
        j = F.col("j")
        # Parse oversized chunks so that one too large for a variant fails on write rather than in every reader.
        validated_json = F.when(
            (F.octet_length(j) <= CHUNK_BYTES) | parse_stored(j).isNotNull(), j
        ).otherwise("null")
        chunk_rows = with_optional_chunk_columns(chunks).withColumns(
            {
                "is_distrib": F.lit(True),
                "j": validated_json,
                "n_elements": array_length(j),
            }
        )
        written = self.tables.append(STORED_CHUNKS, chunk_rows)
        self.tables.notes["last_chunk_id"] = max(
            self.tables.notes["last_chunk_id"], _get_max_id(written, "chunk_id")
        )

    def empty_datasets(self, datasets: DataFrame) -> None:
        self.tables.delete(STORED_CHUNKS, datasets.select("dataset_id"))

    def drop_datasets(self, datasets: DataFrame) -> None:
        self.tables.notes["last_dataset_id"] = self.last_dataset_id()
        ids = datasets.select("dataset_id")
        self.together(
            lambda: self.tables.delete(STORED_CHUNKS, ids),
            lambda: self.tables.delete(CATALOG, ids),
        )


def with_catalog_defaults(entries: DataFrame) -> DataFrame:
    """Add any missing optional catalog columns with their default values."""
    defaults = {
        "layout": F.lit(DEFAULT_LAYOUT),
        "is_canonic": F.lit(False),
        "created": F.current_date(),
        **{
            name: F.lit(None).cast("string")
            for name in ("sametypes_as", "projection_of", "asserts")
        },
    }
    return entries.select(
        "*",
        *[
            value.alias(name)
            for name, value in defaults.items()
            if name not in entries.columns
        ],
    )


def _get_max_id(df: DataFrame, id_column: str) -> int:
    return max(
        [0]
        + [row[0] for row in df.select(id_column).orderBy(F.desc(id_column)).take(1)]
    )
