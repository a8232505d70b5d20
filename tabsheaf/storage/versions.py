"""Versioned Parquet tables in a shared folder, with atomic multi-table transactions.

A merge must move rows and delete catalog entries atomically, which plain Parquet folders do not
support. Data files are therefore immutable: a transaction writes new files, then commits a numbered
version file listing the files of every table. Readers use the latest version, so a job that fails
before committing has no visible effect. Assumes a single writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabsheaf.model import Table
from tabsheaf.plans.joins import lookup_join, prefilter_by_keys
from tabsheaf.sources.tables import create_local_dataframe
from tabsheaf.storage.files import (
    HadoopPath,
    ManagedFolder,
    path_of_uri,
    without_wildcards,
)


@dataclass(frozen=True)
class Version:
    """A snapshot of each table's file and folder paths (relative where possible), plus lightweight job metadata."""

    number: int = 0
    files: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedTables:
    """The tables in a folder as of a given version; all tables are empty if the folder has no versions."""

    def __init__(
        self, spark: SparkSession, folder: str, version: Version | None = None
    ):
        self.spark = spark
        self.folder = HadoopPath(spark, folder).path
        self.version = version or self._newest_version()

    def files(self, table: Table) -> list[str]:
        return [
            path if ":/" in path else f"{self.folder}/{path}"
            for path in self.version.files.get(table.name, [])
        ]

    def read(self, table: Table) -> DataFrame:
        return _read_files(self.spark, table, self.files(table))

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's changes on exit; if it raises, roll back by deleting the files it wrote."""
        transaction = Transaction(self)
        try:
            yield transaction
        except BaseException:
            transaction.discard()
            raise
        version = transaction.next_version()
        self._version_file(version.number).publish_text(json.dumps(asdict(version)))
        self.version = version

    def unused_files(self) -> list[str]:
        """List unreferenced data files from older versions and killed jobs, safe to delete once no reader uses them."""
        if not HadoopPath(self.spark, f"{self.folder}/data").exists():
            return []
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        data_files = map(
            path_of_uri,
            reader.load(without_wildcards(f"{self.folder}/data")).inputFiles(),
        )
        referenced_paths = {
            f"{self.folder}/{path}"
            for paths in self.version.files.values()
            for path in paths
        }
        return sorted(
            path
            for path in data_files
            if referenced_paths.isdisjoint([path, _get_parent_folder(path)])
        )

    def _version_file(self, number: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.folder}/versions/{number:012d}.json")

    def _newest_version(self) -> Version:
        """Find the latest version by exponential search in O(log n) probes, relying on contiguous version numbers."""
        latest, step = 0, 1
        while step:
            if self._version_file(latest + step).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return (
            Version(**json.loads(self._version_file(latest).read_text()))
            if latest
            else Version()
        )


class Transaction:
    """A set of changes that are written eagerly and become visible atomically on commit."""

    def __init__(self, tables: VersionedTables):
        self._tables = tables
        self._files: dict[Table, list[str]] = {}
        self._written: list[ManagedFolder] = []
        self.notes = dict(tables.version.notes)

    def read(self, table: Table) -> DataFrame:
        """Read the table, including this transaction's uncommitted changes."""
        return _read_files(self._tables.spark, table, self._files_of(table))

    def share(self, table: Table, files: Sequence[str]) -> None:
        """Add existing files to the table without copying them."""
        self._files[table] = [*self._files_of(table), *files]

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to the table and return a DataFrame over the written files."""
        spark = self._tables.spark
        folder = ManagedFolder(spark, f"{self._tables.folder}/data", table.name)
        self._written.append(folder)
        schema = StructType.fromDDL(table.schema)
        df.select(
            *[F.col(column.name).cast(column.dataType) for column in schema]
        ).write.parquet(folder.path)
        self.share(table, [folder.path])
        return _read_files(spark, table, [folder.path])

    def replace(self, table: Table, df: DataFrame) -> None:
        self._files[table] = []
        self.append(table, df)

    def take_files(self, table: Table, keys: DataFrame) -> DataFrame:
        """Remove files containing any of the keys from the table's file list and return all their rows.

        The caller appends the rows to retain (copy-on-write). Other files are not rewritten, so the
        cost scales with the size of the change rather than the size of the table.
        """
        spark = self._tables.spark
        table_paths = self._files_of(table)
        if not table_paths:
            return self.read(table)
        candidates = prefilter_by_keys(self.read(table), keys, keys.columns[0])
        key_locations = candidates.select(
            *keys.columns, F.col("_metadata.file_path").alias("_file")
        ).distinct()
        matches = (
            key_locations.join(keys, keys.columns, "left_semi")
            .select("_file")
            .distinct()
        )
        affected_files = {path_of_uri(row["_file"]) for row in matches.collect()}

        affected_folders = set(table_paths) & set(
            map(_get_parent_folder, affected_files)
        )
        paths = [
            *table_paths,
            *map(
                path_of_uri,
                _read_files(spark, table, sorted(affected_folders)).inputFiles(),
            ),
        ]
        if untracked_files := affected_files.difference(paths):
            raise ValueError(
                f"cannot rewrite {untracked_files.pop()}: it is not directly in a folder of {table.name}"
            )
        self._files[table] = [
            path
            for path in paths
            if path not in affected_files and path not in affected_folders
        ]
        return _read_files(spark, table, sorted(affected_files))

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete rows that match a row of `keys` on all of its columns."""
        previous_paths = self._files_of(table)
        affected_rows = self.take_files(table, keys)
        if self._files_of(table) != previous_paths:
            self.put_back(
                table,
                lookup_join(
                    affected_rows, keys, keys.columns, "left_anti", spread_by=table.key
                ),
            )

    def put_back(self, table: Table, df: DataFrame) -> None:
        """Append the rows retained from `take_files`, clustered so that later changes rewrite few files."""
        self.append(
            table, df.orderBy(*table.clustered_by) if table.clustered_by else df
        )

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key."""
        keys = df.select(*table.key)
        retained_rows = self.take_files(table, keys).join(
            keys, list(table.key), "left_anti"
        )
        self.append(
            table,
            retained_rows.unionByName(
                df.select(*retained_rows.columns)
            ).repartitionByRange(*table.key),
        )

    def accumulate(self, table: Table, increments: DataFrame) -> None:
        """Merge increments into an aggregate table by summing every non-key column per key."""
        affected_rows = self.take_files(table, increments.select(*table.key))
        sum_exprs = [
            F.sum(name).alias(name)
            for name in affected_rows.columns
            if name not in table.key
        ]
        totals = (
            affected_rows.unionByName(increments).groupBy(*table.key).agg(*sum_exprs)
        )
        self.append(table, totals.repartitionByRange(*table.key))

    def discard(self) -> None:
        for folder in self._written:
            folder.remove()

    def next_version(self) -> Version:
        base_version = self._tables.version
        root_prefix = f"{self._tables.folder}/"
        updated_files = {
            table.name: [path.removeprefix(root_prefix) for path in paths]
            for table, paths in self._files.items()
        }
        return Version(
            base_version.number + 1, {**base_version.files, **updated_files}, self.notes
        )

    def _files_of(self, table: Table) -> list[str]:
        return self._files[table] if table in self._files else self._tables.files(table)


def _read_files(spark: SparkSession, table: Table, paths: Sequence[str]) -> DataFrame:
    if not paths:
        return create_local_dataframe(spark, [], table.schema)
    return spark.read.schema(table.schema).parquet(*map(without_wildcards, paths))


def _get_parent_folder(path: str) -> str:
    return path.rpartition("/")[0]
