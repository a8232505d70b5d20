"""Store mutations, from merges to compaction. Each runs on a copy of the store and returns the resulting data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsheaf.functions.json_text import TEXT_ONLY_OPTIONS, variant_to_cell_texts
from tabsheaf.jobs import merge
from tabsheaf.jobs.catalog import apply_renames, drop_datasets, rename_namespace
from tabsheaf.jobs.compact import compact_datasets
from tabsheaf.jobs.convert import convert_to_arrays
from tabsheaf.jobs.upsert import upsert
from tabsheaf.operators.objects import merge_rows_by_key
from tabsheaf.operators.rows import (
    ROW_LOCATION_COLUMNS,
    join_dataset_chunks,
    explode_rows,
    join_chunks_with_offsets,
    with_rows_before,
)
from tabsheaf.operators.summary import with_row_counts
from tabsheaf.operators.validation import compute_chunk_statistics
from tabsheaf.plans.joins import lookup_join
from tabsheaf.plans.scratch import materialize
from tabsheaf.queries.common import (
    CITIES,
    CITY_ARCHIVE,
    CITY_SYNONYMS,
    CITY_UPDATES,
    log,
    copy_store,
    write_report,
)
from tabsheaf.sources.tables import MERGE_REQUESTS, RENAME_REQUESTS, read_table
from tabsheaf.store import Store


def _read_merge_requests(spark: SparkSession, data_dir: str, verb: str) -> DataFrame:
    return (
        read_table(spark, data_dir, MERGE_REQUESTS)
        .where(F.col("verb") == verb)
        .drop("verb")
    )


def merge_into(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities after three merges: a schema mismatch and a self-merge are rejected, and the last succeeds."""
    store = copy_store(spark, data_dir)
    for source_urns in (
        [CITY_ARCHIVE, CITY_SYNONYMS],
        [CITIES],
        [CITY_UPDATES, CITY_ARCHIVE],
    ):
        try:
            merge.merge_into(store, source_urns, CITIES)
        except merge.MergeRejectedError as error:
            log.warning("%s", error)
    return store.view(CITIES)


def merge_to_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the datasets created by 'new' requests, each with its source. Report rejected requests."""
    store = copy_store(spark, data_dir)
    merge_results = merge.merge_to_new(
        store, _read_merge_requests(spark, data_dir, "new")
    )
    write_report(merge_results.where("reason is not null"), "refused-merges")

    new_datasets = merge_results.where("reason is null").join(
        store.catalog, F.col("new_urn") == F.col("urn")
    )
    # All rows of a copied chunk come from one source.
    first_row = F.get(F.from_json("j", "array<array<string>>", TEXT_ONLY_OPTIONS), 0)
    source_urn = F.coalesce(F.try_element_at(first_row, F.lit(-1)), F.lit(""))
    chunks = join_dataset_chunks(
        store.chunks, new_datasets.select("dataset_id", "layout", "new_urn", "merge_id")
    )
    rows = explode_rows(
        with_rows_before(
            chunks.withColumn("source_urn", source_urn),
            within=("dataset_id", "source_urn"),
        )
    )
    return rows.select(
        "new_urn",
        "source_urn",
        F.col("row_no").alias("source_row_no"),
        "merge_id",
        variant_to_cell_texts(F.col("row")).alias("cells"),
    )


def merge_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all 'into' requests in order and return each dataset's final target. Report rejected requests."""
    store = copy_store(spark, data_dir)
    original_datasets = with_row_counts(
        store.catalog.select("dataset_id", "layout"), store.chunks
    )
    replay_result = merge.replay_merges(
        store, _read_merge_requests(spark, data_dir, "into")
    )
    write_report(replay_result.refused, "refused-merges")

    dataset_targets = materialize(
        original_datasets.join(replay_result.moves, "dataset_id", "left").withColumn(
            "target_id", F.coalesce("target_id", "dataset_id")
        )
    )
    row_counts = dataset_targets.groupBy(F.col("target_id").alias("dataset_id")).agg(
        F.sum("n_rows").alias("n_rows")
    )
    target_urns = store.catalog.select(
        F.col("dataset_id").alias("target_id"), F.col("urn").alias("final_urn")
    )
    return (
        lookup_join(
            dataset_targets.drop("n_rows"),
            target_urns,
            ["target_id"],
            spread_by=["dataset_id"],
        )
        .join(row_counts, "dataset_id", "left")
        .select("dataset_id", "merge_id", "final_urn", "n_moves", "n_rows")
        .fillna(0, ["n_moves", "n_rows"])
    )


def dataset_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the 'drop' requests and return whether each dataset is still in the catalog, with its stored row count."""
    store = copy_store(spark, data_dir)
    original_datasets = store.catalog.select("dataset_id", "urn", "layout")
    drop_datasets(
        store,
        _read_merge_requests(spark, data_dir, "drop").select(
            F.explode("source_urns").alias("urn")
        ),
    )
    remaining_datasets = store.catalog.select(
        "dataset_id", F.lit(True).alias("in_catalog")
    )
    return (
        with_row_counts(
            original_datasets.join(remaining_datasets, "dataset_id", "left"),
            store.chunks,
        )
        .select("dataset_id", "urn", "in_catalog", "n_rows")
        .fillna(False, ["in_catalog"])
    )


def dataset_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities after an upsert, each marked 'kept', 'updated' or 'inserted'. Report rejected updates."""
    store = copy_store(spark, data_dir)
    upsert_result = upsert(store, CITY_UPDATES, CITIES)
    write_report(upsert_result.rejected, "rejected-updates")
    cities = store.dataset(CITIES)
    keyed_rows = store.view(cities, extras=ROW_LOCATION_COLUMNS).withColumn(
        "key", F.array(*[field.column for field in cities.key])
    )
    rows_with_change_kind = lookup_join(
        keyed_rows,
        upsert_result.changes,
        ["key"],
        "left",
        spread_by=ROW_LOCATION_COLUMNS,
    )
    return rows_with_change_kind.drop("key", *ROW_LOCATION_COLUMNS).fillna(
        "kept", ["change_kind"]
    )


def namespace_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the namespace 'geo' to 'places' and return the catalog's URNs and dataset references."""
    store = copy_store(spark, data_dir)
    rename_namespace(store, "geo", "places")
    return store.catalog.select(
        "dataset_id", "urn", "ns_name", "sametypes_as", "projection_of"
    )


def catalog_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply valid rename requests and return the catalog's names and dataset references. Report rejected requests."""
    store = copy_store(spark, data_dir)
    rename_results = apply_renames(store, read_table(spark, data_dir, RENAME_REQUESTS))
    write_report(rename_results.where("status != 'renamed'"), "refused-renames")
    return store.catalog.select(
        "dataset_id", "urn", "ns_name", "dataset_name", "sametypes_as", "projection_of"
    )


def store_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each compacted dataset with its chunk counts before and after compaction and its final row count."""
    store = copy_store(spark, data_dir)
    compacted = compact_datasets(store)
    stats_after = compute_chunk_statistics(
        store.chunks, store.catalog.join(compacted, "dataset_id", "left_semi")
    )
    summary = compacted.join(
        stats_after.select(
            "dataset_id", F.col("n_chunks").alias("n_chunks_after"), "n_rows"
        ),
        "dataset_id",
        "left",
    )
    return summary.fillna(0)


def layout_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert object-layout datasets to arrays where lossless and return their rows, whether converted or not."""
    store = copy_store(spark, data_dir)
    conversion_results = convert_to_arrays(store)
    write_report(conversion_results.where("reason is not null"), "refused-conversions")
    datasets = materialize(
        store.catalog.join(conversion_results, "dataset_id", "left_semi").select(
            "dataset_id", "layout"
        )
    )
    rows = explode_rows(join_chunks_with_offsets(store.chunks, datasets), as_json=True)
    return rows.select("dataset_id", "row_no", "layout", "row_json")


def object_merge_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rows that share a primary key into one JSON object, for every dataset with a primary key."""
    store = Store.from_tables(spark, data_dir)
    return merge_rows_by_key(store.chunks, store.catalog)
