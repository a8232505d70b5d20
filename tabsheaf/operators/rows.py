"""Unpack stored chunks into rows and cells, and pack rows back into documents.

All datasets are processed in one pass over the chunks, with each dataset's layout and fields
joined in as data, so the size of the query plan is independent of the number of datasets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsheaf.dataset import Dataset
from tabsheaf.functions.arrays import collect_sorted_by, position_map
from tabsheaf.functions.binding import let, with_materialized_columns
from tabsheaf.functions.cells import (
    parse_chunk_rows_as_json,
    parse_chunk_rows,
    extract_field_cells,
    extract_field_variants,
    extract_chunk_rows,
)
from tabsheaf.functions.json_text import (
    array_length,
    exact_json,
    json_array,
    json_object,
    parse_stored,
)
from tabsheaf.functions.numbers import quotient
from tabsheaf.model import (
    CHUNK_BYTES,
    OPTIONAL_CHUNK_COLUMNS,
    DEFAULT_LAYOUT,
    PACKED_LAYOUTS,
    SINGLE_ROW_LAYOUTS,
    TABULAR_LAYOUTS,
)
from tabsheaf.operators.catalog import parse_descriptors, has_fields
from tabsheaf.plans.joins import lookup_join
from tabsheaf.plans.numbering import with_prefix_sum, with_sorted_prefix_sum
from tabsheaf.plans.scratch import materialize
from tabsheaf.plans.sizing import (
    fits_broadcast,
    has_small_input,
    is_known_small,
    is_broadcast_enabled,
    repartition_small_scan,
)

# The columns that identify where a row is stored.
ROW_LOCATION_COLUMNS = ("chunk_id", "pos")
ROWS_PER_PACK = 1000
# Enough for the offsets of nearly three million chunks, or over a billion rows.
OFFSETS_BROADCAST_BYTES = 64 << 20
# The message in the error object returned instead of rows when a layout cannot be unpacked.
UNKNOWN_LAYOUT_MESSAGE = "JTD %s IS UNKNOWN OR UNDER CONSTRUCTION."


def with_optional_chunk_columns(chunks: DataFrame) -> DataFrame:
    """Add any missing optional chunk columns as nulls."""
    missing = {
        name: F.lit(None).cast(dtype)
        for name, dtype in OPTIONAL_CHUNK_COLUMNS.items()
        if name not in chunks.columns
    }
    return chunks.withColumns(missing) if missing else chunks


def join_dataset_chunks(chunks: DataFrame, datasets: DataFrame) -> DataFrame:
    """Join chunks to the given datasets. If `datasets` has a `layout`, a chunk's `own_layout` overrides it."""
    scan = repartition_small_scan(
        with_optional_chunk_columns(chunks).select(
            "chunk_id", "dataset_id", "j", *OPTIONAL_CHUNK_COLUMNS
        ),
        "chunk_id",
    )
    joined = lookup_join(scan, datasets, ["dataset_id"], spread_by=["chunk_id"])
    if "layout" in datasets.columns:
        joined = joined.withColumn("layout", F.coalesce("own_layout", "layout"))
    return joined.drop("own_layout")


def filter_dataset_chunks(chunks: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one dataset's chunks with their `layout`. Filtering on a literal lets the scan skip other datasets' files."""
    dataset_chunks = with_optional_chunk_columns(chunks).where(
        F.col("dataset_id") == dataset.dataset_id
    )
    layout = F.coalesce("own_layout", F.lit(dataset.layout))
    return dataset_chunks.select(
        "chunk_id", "dataset_id", "j", "n_elements", layout.alias("layout")
    )


def field_names_literal(dataset: Dataset) -> Column:
    return F.lit([field.name for field in dataset.fields]).cast("array<string>")


def rows_in_chunk() -> Column:
    return parse_chunk_rows(F.col("j"), F.col("layout"))


def row_texts_in_chunk() -> Column:
    return parse_chunk_rows_as_json(F.col("j"), F.col("layout"))


def chunk_element_count() -> Column:
    return F.coalesce("n_elements", array_length(F.col("j")))


def row_count(
    n_elements: Column, n_chunks: Column, layout_column: str = "layout"
) -> Column:
    """Return the row count by layout: `n_elements` for packed layouts, `n_chunks` for single-row layouts, otherwise 0."""
    layout = F.col(layout_column)
    n_rows = F.when(layout.isin(*PACKED_LAYOUTS), n_elements).when(
        layout.isin(*SINGLE_ROW_LAYOUTS), n_chunks
    )
    return F.coalesce(n_rows, F.lit(0))


def with_rows_before(
    chunks: DataFrame,
    within: tuple[str, ...] = ("dataset_id",),
    counted_from: DataFrame | None = None,
) -> DataFrame:
    """Add `rows_before`, the number of rows in earlier chunks. `counted_from` may be a cheaper form of `chunks`."""
    return _with_offset(
        chunks,
        "rows_before",
        row_count(chunk_element_count(), F.lit(1)),
        within,
        counted_from,
    )


def join_chunks_with_offsets(chunks: DataFrame, datasets: DataFrame) -> DataFrame:
    """Apply `join_dataset_chunks` and add `rows_before`. Chunk JSON is shuffled at most once, regardless of catalog size."""
    if not is_known_small(datasets):
        datasets = materialize(datasets)
    if fits_broadcast(datasets):
        return with_rows_before(join_dataset_chunks(chunks, datasets))
    chunk_counts = with_optional_chunk_columns(chunks).withColumns(
        {"n_elements": chunk_element_count(), "j": F.lit("null")}
    )
    with_offsets = with_rows_before(join_dataset_chunks(chunk_counts, datasets))
    return with_offsets.drop("j").join(chunks.select("chunk_id", "j"), "chunk_id")


def _with_offset(
    chunks: DataFrame,
    name: str,
    weight: Column,
    within: tuple[str, ...],
    counted_from: DataFrame | None = None,
) -> DataFrame:
    """Compute prefix sums of the weights in a narrow table and join them to the chunks, broadcasting if small enough."""
    weights = (chunks if counted_from is None else counted_from).select(
        *within, "chunk_id", weight.alias("weight")
    )
    if has_small_input(weights) and is_broadcast_enabled(chunks.sparkSession):
        prefix_sums = with_prefix_sum(
            weights, name, weight=F.col("weight"), group=within, position="chunk_id"
        )
        return chunks.join(
            F.broadcast(prefix_sums.select("chunk_id", name)), "chunk_id"
        )
    weights = materialize(
        weights.select(F.struct(*within).alias("owner"), "chunk_id", "weight")
    )
    prefix_sums = with_sorted_prefix_sum(
        weights, name, weight="weight", group="owner", order=["chunk_id"]
    )
    offsets = prefix_sums.select("chunk_id", name)
    can_broadcast = fits_broadcast(weights.drop("owner"), OFFSETS_BROADCAST_BYTES)
    return chunks.join(F.broadcast(offsets) if can_broadcast else offsets, "chunk_id")


def size_bucket(bytes_before: Column, n_bytes: Column) -> Column:
    """Return an increasing bucket id per `CHUNK_BYTES` range. An item that crosses a boundary gets its own bucket."""
    return quotient(bytes_before, CHUNK_BYTES) + quotient(
        bytes_before + n_bytes, CHUNK_BYTES
    )


def explode_rows(chunks: DataFrame, as_json: bool = False) -> DataFrame:
    """Explode chunks into rows, each as the variant `row` or the string `row_json`, with its `pos` in the chunk.

    After `with_rows_before`, rows also get their `row_no`.
    """
    if as_json:
        values, name = row_texts_in_chunk(), "row_json"
    else:
        chunks = chunks.withColumn(
            "parsed",
            F.when(F.col("layout").isin(*TABULAR_LAYOUTS), parse_stored(F.col("j"))),
        )
        values = extract_chunk_rows(F.col("parsed"), F.col("layout"))
        name = "row"
    rows = chunks.select("*", F.posexplode(values).alias("pos", name)).withColumn(
        "pos", F.col("pos") + 1
    )
    if "rows_before" in chunks.columns:
        rows = rows.withColumn("row_no", F.col("rows_before") + F.col("pos"))
    return rows.drop("j", "parsed", "n_elements", "rows_before")


def rows_with_cells(chunks: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return the datasets' rows with `cells`, one string per field. `datasets` must have `layout` and `field_names`."""
    rows = explode_rows(join_dataset_chunks(chunks, datasets))
    return rows.withColumn(
        "cells", extract_field_cells(F.col("row"), F.col("field_names"))
    )


def explode_field_values(chunks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return every cell of every dataset as `(dataset_id, field_pos, field_type, value)`, including null cells."""
    datasets = (
        parse_descriptors(catalog)
        .where(has_fields())
        .select("dataset_id", "layout", "field_names", "field_types")
    )
    cells = rows_with_cells(chunks, datasets).select(
        "dataset_id",
        F.posexplode(F.arrays_zip("field_types", "cells")).alias("index", "cell"),
    )
    return cells.select(
        "dataset_id",
        (F.col("index") + 1).alias("field_pos"),
        F.col("cell.field_types").alias("field_type"),
        F.col("cell.cells").alias("value"),
    )


def get_raw_rows(chunks: DataFrame, dataset: Dataset | None) -> DataFrame:
    """Return a dataset's rows as untyped JSON with their storage location, or no rows if `dataset` is None."""
    dataset_chunks = (
        filter_dataset_chunks(chunks, dataset)
        if dataset
        else chunks.limit(0).withColumn("layout", F.lit(DEFAULT_LAYOUT))
    )
    return explode_rows(dataset_chunks, as_json=True).select(
        "chunk_id", "pos", "dataset_id", "row_json"
    )


def untyped_view(chunks: DataFrame, dataset: Dataset) -> DataFrame:
    """Return a dataset's rows with their storage location, their `row_json`, and one string per field in `cells`."""
    rows = explode_rows(
        repartition_small_scan(filter_dataset_chunks(chunks, dataset), "chunk_id"),
        as_json=True,
    )
    cells = let(
        parse_stored(F.col("row_json")),
        lambda row: extract_field_cells(row, field_names_literal(dataset)),
    )
    return rows.select(*ROW_LOCATION_COLUMNS, "row_json", cells.alias("cells"))


def unpack_arrays(chunks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows of all array-of-arrays chunks as JSON. A chunk with any other layout yields one error object."""
    is_error = F.col("layout") != DEFAULT_LAYOUT
    error = json_object(ERROR=F.format_string(UNKNOWN_LAYOUT_MESSAGE, "layout"))
    json_rows = F.when(is_error, F.array(error)).otherwise(row_texts_in_chunk())
    unpacked = join_dataset_chunks(
        chunks, catalog.select("dataset_id", "layout")
    ).select(
        "chunk_id",
        "dataset_id",
        "layout",
        F.posexplode(json_rows).alias("index", "row_json"),
    )
    pos = F.when(is_error, 0).otherwise(F.col("index") + 1)
    return unpacked.select(
        "chunk_id",
        pos.alias("pos"),
        "dataset_id",
        "row_json",
        is_error.alias("is_error"),
    )


def rows_after_header(chunks: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each dataset with fields, return its field names as row 0 and its rows as JSON, numbered in stored order."""
    datasets = parse_descriptors(catalog).where(has_fields())
    rows = explode_rows(
        join_chunks_with_offsets(chunks, datasets.select("dataset_id", "layout")),
        as_json=True,
    )
    headers = datasets.select(
        "dataset_id",
        F.lit(0).alias("row_no"),
        F.to_json("field_names").alias("row_json"),
    )
    return rows.select("dataset_id", "row_no", "row_json").unionByName(headers)


def rows_as_objects(chunks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows of all datasets with fields as JSON objects keyed by the original field names.

    Values keep their JSON types. If several fields share a name, the last one is used.
    """
    members = F.sort_array(F.map_entries(position_map(F.col("field_names")))).alias(
        "members"
    )
    datasets = (
        parse_descriptors(catalog)
        .where(has_fields())
        .select("dataset_id", "layout", "field_names", members)
    )
    cells = extract_field_variants(F.col("row"), F.col("field_names"))
    values = let(
        cells,
        lambda row_cells: F.transform(
            "members.value", lambda position: row_cells[position - 1]
        ),
    )
    row_json = exact_json(F.map_from_arrays("members.key", values))
    return explode_rows(join_dataset_chunks(chunks, datasets)).select(
        *ROW_LOCATION_COLUMNS, "dataset_id", row_json.alias("row_json")
    )


def pack_rows(
    chunks: DataFrame,
    catalog: DataFrame,
    rows_per_pack: int = ROWS_PER_PACK,
    with_header: bool = False,
    split_large: bool = False,
) -> DataFrame:
    """Batch each dataset's rows, in stored order, into JSON arrays of `rows_per_pack` rows.

    With `with_header`, each array starts with the field names, which `n_rows` does not count. With
    `split_large`, a pack whose chunks span over `CHUNK_BYTES` is returned as several rows, ordered by `part`.
    Chunks are sliced at pack boundaries, so the aggregation groups slices rather than individual rows.
    """
    headers = (
        F.array(F.to_json("field_names"))
        if with_header
        else F.array().cast("array<string>")
    )
    datasets = (parse_descriptors(catalog) if with_header else catalog).select(
        "dataset_id", "layout", headers.alias("headers")
    )
    dataset_chunks = join_dataset_chunks(chunks, datasets)
    n_bytes = F.octet_length("j")
    with_offsets = with_rows_before(dataset_chunks)
    part_columns = ["part"] if split_large else []
    if split_large:
        with_offsets = _with_offset(
            with_offsets,
            "bytes_before",
            n_bytes,
            ("dataset_id",),
            counted_from=dataset_chunks,
        )
        with_offsets = with_offsets.withColumn(
            "part", size_bucket(F.col("bytes_before"), n_bytes)
        )
    non_empty = with_materialized_columns(
        with_offsets, texts=row_texts_in_chunk()
    ).where(F.size("texts") > 0)

    rows_before = F.col("rows_before")
    # Start offset of each pack that overlaps the chunk, relative to the chunk's first row; the first may be negative.
    offsets = F.sequence(
        -F.pmod(rows_before, F.lit(rows_per_pack)),
        F.size("texts") - 1,
        F.lit(rows_per_pack),
    )

    def slice_chunk(offset: Column) -> Column:
        json_rows = F.slice(
            "texts",
            F.greatest(offset, F.lit(0)) + 1,
            F.least(offset, F.lit(0)) + rows_per_pack,
        )
        pack_no = quotient(rows_before + offset, rows_per_pack) + 1
        return F.struct(
            pack_no.alias("pack_no"),
            F.size(json_rows).alias("n_rows"),
            F.array_join(json_rows, ",").alias("text"),
        )

    slices = non_empty.select(
        "dataset_id",
        *part_columns,
        "headers",
        "chunk_id",
        F.inline(F.transform(offsets, slice_chunk)),
    )
    packs = slices.groupBy("dataset_id", "pack_no", *part_columns, "headers").agg(
        F.sum("n_rows").cast("int").alias("n_rows"),
        collect_sorted_by("text", by="chunk_id").alias("texts"),
    )
    return packs.select(
        "dataset_id",
        "pack_no",
        *part_columns,
        "n_rows",
        json_array(F.concat("headers", "texts")).alias("doc"),
    )


def chunks_with_metadata(
    chunks: DataFrame, catalog: DataFrame, namespaces: DataFrame
) -> DataFrame:
    """Join each chunk to the metadata of its dataset and namespace."""
    metadata = lookup_join(
        catalog.select("dataset_id", "urn", "layout", "is_canonic", "ns_name"),
        namespaces.select("ns_name", "ns_id", "dft_lang"),
        ["ns_name"],
        spread_by=["dataset_id"],
    )
    return lookup_join(chunks, metadata, ["dataset_id"], spread_by=["chunk_id"]).select(
        "chunk_id",
        "dataset_id",
        "urn",
        "layout",
        "is_canonic",
        "ns_name",
        "ns_id",
        "dft_lang",
        "is_distrib",
        "j",
    )
