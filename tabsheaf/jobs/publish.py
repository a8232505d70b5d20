"""Export a store as standalone data packages (CSV files with JSON descriptors).

    <folder>/data/        CSV files, each with a header and consecutive rows of one dataset, in stored order
    <folder>/packages/    one JSON descriptor per file, with paths relative to <folder>

A single job writes all datasets, splitting large ones across tasks. There is at least one file per
dataset, so when pyarrow can access the folder, tasks read and write files directly to avoid listing them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsheaf.functions import names
from tabsheaf.functions.arrays import collect_sorted_by
from tabsheaf.functions.cells import extract_field_cells
from tabsheaf.functions.csv_cells import quote_cell, split_cells
from tabsheaf.functions.json_text import json_array, json_scalar, read_json, set_members
from tabsheaf.functions.numbers import quotient
from tabsheaf.functions.text import normalize_term
from tabsheaf.model import TABULAR_LAYOUTS
from tabsheaf.operators.catalog import parse_descriptors, has_fields
from tabsheaf.operators.rows import explode_rows, join_chunks_with_offsets
from tabsheaf.plans.joins import lookup_join
from tabsheaf.plans.numbering import with_prefix_sum
from tabsheaf.plans.scratch import materialize, scratch_scope
from tabsheaf.sources.text_files import read_csv_records
from tabsheaf.storage import record_files
from tabsheaf.storage.files import without_wildcards
from tabsheaf.store import Store

ROWS_PER_FILE = 500_000
# Datasets are grouped into packages by namespace and by id ranges of this size.
IDS_PER_PACKAGE = 1000


def export_packages(
    store: Store, folder: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Export every tabular dataset that has fields to a new folder, and return skipped datasets as `(urn, reason)`.

    Cells are written as text, even if they do not match their field type. Non-null cells are quoted,
    and only nulls are left empty.
    """
    is_tabular = F.col("layout").isin(*TABULAR_LAYOUTS)
    skip_reason = F.when(~is_tabular, "not_tabular").when(~has_fields(), "no_fields")
    validated = parse_descriptors(store.catalog).withColumn("reason", skip_reason)
    with scratch_scope():
        datasets = validated.where("reason is null")
        layouts = datasets.select("dataset_id", "layout", "field_names")
        records = _build_csv_records(store.chunks, layouts, rows_per_file)
        write = (
            _write_with_python
            if record_files.can_reach(store.spark, folder)
            else _write_with_spark
        )
        _write_descriptors(datasets, write(records, folder), folder)
    return validated.where("reason is not null").select("urn", "reason")


def read_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export as `(urn, row_no, cells)`.

    Header rows have `row_no` 0 and also carry their dataset's `field_types` and `key_names`.
    """
    packages = spark.read.text(without_wildcards(f"{folder}/packages"))
    resources = packages.select(
        F.explode(
            read_json(F.col("value"), "struct<resources:array<variant>>")["resources"]
        )
    )
    resources = resources.selectExpr(
        "to_json(col) as info", "variant_get(col, '$.path', 'array<string>') as paths"
    )
    urn = names.urn(F.lower("descriptor.ns"), normalize_term(F.col("descriptor.name")))
    files = materialize(
        parse_descriptors(resources)
        .withColumn("urn", urn)
        .select(
            "urn",
            "field_types",
            "key_names",
            F.posexplode("paths").alias("part", "path"),
        )
    )
    read = (
        _read_with_python if record_files.can_reach(spark, folder) else _read_with_spark
    )
    cells = split_cells(F.col("record_text"), F.lit(","))
    return read(files, folder).select(
        "urn", "row_no", cells.alias("cells"), "field_types", "key_names"
    )


def _read_with_python(files: DataFrame, folder: str) -> DataFrame:
    """Read records and number them from per-file row offsets, which avoids shuffling the rows.

    Each dataset's last file affects no offset, so only the earlier files are counted up front.
    """
    dataset_id = F.regexp_extract(
        "path", r"(-?[0-9]+)(_[0-9]+\.csv$|/part=)", 1
    ).try_cast("bigint")
    file_window = Window.partitionBy("urn").orderBy(dataset_id, "part", "path")
    files_to_count = files.withColumn(
        "is_followed", F.lead("path").over(file_window).isNotNull()
    ).where("is_followed")
    rows = record_files.read_records(files_to_count.select("path"), folder).where(
        "record_no > 0"
    )
    row_offset = F.sum("count").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    files_with_offsets = files.join(
        rows.groupBy("path").count(), "path", "left"
    ).withColumn("rows_before", row_offset)
    records = record_files.read_records(
        files_with_offsets, folder, first_only=["field_types", "key_names"]
    )
    row_no = F.when(
        F.col("record_no") > 0, F.zeroifnull("rows_before") + F.col("record_no")
    ).otherwise(0)
    return records.where("record_no > 0 or part = 0").withColumn("row_no", row_no)


def _read_with_spark(files: DataFrame, folder: str) -> DataFrame:
    records = read_csv_records(files.sparkSession, [f"{folder}/data"], recursive=True)
    records = records.withColumn("path", _relative_path(F.col("uri")))
    headers = records.where("line_no = 0").join(files.where("part = 0"), "path")
    rows = lookup_join(
        records.where("line_no > 0"),
        files.select("path", "urn"),
        ["path"],
        spread_by=["line_no"],
    )
    rows_with_position = rows.selectExpr(
        "urn", "file_start + line_no as place", "record_text"
    )
    numbered = with_prefix_sum(
        rows_with_position, "n_before", weight=F.lit(1), group=["urn"], position="place"
    )
    return numbered.select(
        "urn", (F.col("n_before") + 1).alias("row_no"), "record_text"
    ).unionByName(
        headers.select(
            "urn",
            F.col("line_no").alias("row_no"),
            "record_text",
            "field_types",
            "key_names",
        ),
        allowMissingColumns=True,
    )


def _relative_path(uri: Column) -> Column:
    return F.substring_index(uri, "/", -4)


def _format_csv_record(cells: Column) -> Column:
    return F.array_join(F.transform(cells, quote_cell), ",")


def _build_csv_records(
    chunks: DataFrame, datasets: DataFrame, rows_per_file: int
) -> DataFrame:
    """Return CSV records as `(dataset_id, part, row_no, lines)`.

    The header is row 0 of a dataset's first file and is prepended to the first row of each later file.
    """
    header = _format_csv_record(F.col("field_names"))
    row_no = F.col("row_no")
    starts_new_file = (row_no > 1) & ((row_no - 1) % rows_per_file == 0)
    lines = F.concat_ws(
        "\n",
        F.when(starts_new_file, header),
        _format_csv_record(extract_field_cells(F.col("row"), F.col("field_names"))),
    )
    rows = explode_rows(join_chunks_with_offsets(chunks, datasets))
    return (
        rows.select("dataset_id", quotient(row_no - 1, rows_per_file), row_no, lines)
        .union(datasets.select("dataset_id", F.lit(0), F.lit(0), header))
        .toDF("dataset_id", "part", "row_no", "lines")
    )


def _write_with_python(records: DataFrame, folder: str) -> DataFrame:
    """Write `data/<id bucket>/<id>_<part>.csv`, and return the files as `(dataset_id, part, path)`."""
    # An empty write creates the folder and fails if it already exists.
    records.select("part", "lines").limit(0).write.partitionBy("part").text(
        f"{folder}/data"
    )
    id_bucket = quotient(F.col("dataset_id"), IDS_PER_PACKAGE)
    path = F.format_string("data/%s/%s_%s.csv", id_bucket, "dataset_id", "part")
    return record_files.write_records(
        records, folder, ["dataset_id", "part"], path, order="row_no", text="lines"
    )


def _write_with_spark(records: DataFrame, folder: str) -> DataFrame:
    """Write one file per `data/dataset=<id>/part=<part>` partition, and return them as `(dataset_id, part, path)`."""
    (
        records.withColumnRenamed("dataset_id", "dataset")
        .repartition("dataset", "part")
        .sortWithinPartitions("dataset", "part", "row_no")
        .drop("row_no")
        .write.partitionBy("dataset", "part")
        .text(f"{folder}/data")
    )
    reader = records.sparkSession.read.option("recursiveFileLookup", True)
    listing = reader.load(without_wildcards(f"{folder}/data"), "binaryFile")
    path = _relative_path(F.col("path"))
    dataset_id, part = (
        F.regexp_extract(path, f"/{key}=(-?[0-9]+)/", 1).cast("bigint")
        for key in ("dataset", "part")
    )
    return listing.select(
        dataset_id.alias("dataset_id"), part.alias("part"), path.alias("path")
    )


def _write_descriptors(datasets: DataFrame, files: DataFrame, folder: str) -> None:
    resource = set_members(
        F.col("info"),
        ns=json_scalar(F.col("ns_name")),
        name=json_scalar(F.col("dataset_name")),
        path=F.to_json("paths"),
        mediatype=F.lit('"text/csv"'),
        dialect=F.lit('{"delimiter":","}'),
    )
    packages = (
        datasets.join(
            files.groupBy("dataset_id").agg(
                collect_sorted_by("path", by="part").alias("paths")
            ),
            "dataset_id",
        )
        .withColumn("resource", resource)
        .groupBy(
            "ns_name", quotient(F.col("dataset_id"), IDS_PER_PACKAGE).alias("number")
        )
        .agg(
            json_array(collect_sorted_by("resource", by="dataset_id")).alias(
                "resources"
            )
        )
    )
    name = json_scalar(F.concat_ws("-", F.nullif("ns_name", F.lit("")), "number"))
    descriptors = packages.select(
        F.concat(
            F.lit('{"name":'), name, F.lit(',"resources":'), "resources", F.lit("}")
        )
    )
    descriptors.write.option("maxRecordsPerFile", 1).text(f"{folder}/packages")
