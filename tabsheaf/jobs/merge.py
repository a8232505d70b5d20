"""Merge datasets by moving their rows into an existing target or copying them into a new dataset."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsheaf.functions.binding import let, with_materialized_columns
from tabsheaf.functions.cells import extract_field_variants
from tabsheaf.functions.json_text import (
    array_length,
    exact_json,
    parse_exact,
    set_members,
)
from tabsheaf.operators import merges
from tabsheaf.operators.catalog import parse_descriptors
from tabsheaf.operators.rows import (
    join_dataset_chunks,
    chunk_element_count,
    row_count,
    rows_in_chunk,
)
from tabsheaf.plans.joins import lookup_join, prefilter_by_keys
from tabsheaf.plans.scratch import materialize, scratch_scope
from tabsheaf.sources.tables import create_local_dataframe
from tabsheaf.store import Store

MERGE_REQUEST_SCHEMA = "merge_id bigint, source_urns array<string>, target_name string"
SOURCE_URN_FIELD = '{"description":"The dataset that the row was copied from.","name":"source_urn","type":"string"}'


class MergeRejectedError(ValueError):
    """Raised when the datasets cannot be merged. The store is left unchanged."""


@dataclass(frozen=True)
class ReplayResult:
    """Result of replaying a merge log.

    `refused` holds the rejected requests as `(merge_id, reason)`. `moves` is the output of
    `resolve_final_targets` for the accepted requests.
    """

    refused: DataFrame
    moves: DataFrame


def plan_merge(store: Store, sources: Sequence[str], target: str) -> DataFrame:
    """Return the moves that merge the sources into the target, or raise `MergeRejectedError` if any is invalid."""
    request = create_local_dataframe(
        store.spark, [(1, list(sources), target)], MERGE_REQUEST_SCHEMA
    )
    [result] = merges.validate_moves(
        request, store.catalog.where(F.col("urn").isin(target, *sources))
    ).collect()
    if result.reason:
        raise MergeRejectedError(
            f"cannot merge {', '.join(sources) or 'nothing'} into {target}: {result.reason}"
        )
    moves = [
        (source_id, result.target_id, merge_id)
        for merge_id, source_id in enumerate(result.source_ids)
    ]
    return create_local_dataframe(
        store.spark, moves, "dataset_id bigint, target_id bigint, merge_id bigint"
    )


def merge_into(store: Store, sources: Sequence[str], target: str) -> None:
    """Append all source rows to the target and delete the sources, or raise `MergeRejectedError`."""
    _move_datasets(store, plan_merge(store, sources, target))


def replay_merges(store: Store, requests: DataFrame) -> ReplayResult:
    """Replay a log of `merge_into` requests (`MERGE_REQUEST_SCHEMA`), writing each row once to its final target."""
    validated = merges.replay_moves(requests, store.catalog)
    moves = materialize(merges.resolve_final_targets(validated.where("reason is null")))
    _move_datasets(store, moves)
    return ReplayResult(validated.select("merge_id", "reason").dropna(), moves)


def merge_to_new(store: Store, requests: DataFrame) -> DataFrame:
    """Copy each request's sources into a new dataset in the default namespace, leaving the sources intact.

    `requests` follows `MERGE_REQUEST_SCHEMA`. The new dataset uses the first source's descriptor,
    with a trailing `source_urn` field that records each row's origin.
    Returns `(merge_id, new_urn, reason)`, where `reason` is null for accepted requests.
    """
    validated = materialize(merges.validate_copies(requests, store.catalog))
    if not validated.where("reason is null").isEmpty():
        with scratch_scope(), store.change() as txn:
            accepted = txn.with_new_ids(validated.where("reason is null"), ["merge_id"])
            txn.together(
                lambda: txn.add_datasets(
                    _build_catalog_entries(accepted, store.catalog)
                ),
                lambda: txn.add_chunks(
                    materialize(_copy_source_chunks(accepted, store)),
                    ["source_pos", "chunk_id"],
                ),
            )
    return validated.select("merge_id", "new_urn", "reason")


@scratch_scope()
def copy_to_new(store: Store, sources: Sequence[str], name: str) -> str:
    """Run `merge_to_new` for one list of sources and return the new dataset's URN, or raise `MergeRejectedError`."""
    [result] = merge_to_new(
        store,
        create_local_dataframe(
            store.spark, [(1, list(sources), name)], MERGE_REQUEST_SCHEMA
        ),
    ).collect()
    if result.reason:
        raise MergeRejectedError(
            f"cannot merge {', '.join(sources) or 'nothing'} into a new {name!r}: {result.reason}"
        )
    return result.new_urn


@scratch_scope()
def _move_datasets(store: Store, moves: DataFrame) -> None:
    """Move the rows of each `dataset_id` to its `target_id`, appending to each target in `merge_id` order."""
    layouts = parse_descriptors(store.catalog).select(
        "dataset_id", "layout", "field_names"
    )
    target_columns = merges.target_shape(*map(F.col, layouts.columns))
    sources = moves.join(layouts, "dataset_id")
    targets = layouts.withColumns(target_columns).select(*target_columns)
    move_plan = materialize(
        lookup_join(sources, targets, ["target_id"], spread_by=["dataset_id"])
    )

    sort_columns = ["merge_id", "source_id", "chunk_id", "piece"]
    source_chunks = join_dataset_chunks(
        prefilter_by_keys(store.chunks, move_plan, "dataset_id"), move_plan
    )
    reshaped = merges.reshape_for_target(source_chunks)
    target_chunks = materialize(
        reshaped.select("dataset_id", *sort_columns, "j", "own_layout", "target_layout")
    )
    with store.change() as txn:
        txn.together(
            lambda: txn.drop_datasets(move_plan),
            lambda: _validate_row_counts(source_chunks, target_chunks),
        )
        txn.add_chunks(target_chunks, sort_columns)


def _validate_row_counts(source_chunks: DataFrame, target_chunks: DataFrame) -> None:
    """Check that the source and target chunks have equal row counts, since the sources are about to be deleted."""
    source_counts = source_chunks.select(
        row_count(chunk_element_count(), F.lit(1)).alias("n_rows")
    )
    target_with_layout = target_chunks.withColumn(
        "layout", F.coalesce("own_layout", "target_layout")
    )
    signed_counts = source_counts.union(
        target_with_layout.select(-row_count(array_length(F.col("j")), F.lit(1)))
    )
    if n_lost := signed_counts.agg(F.sum("n_rows")).first()[0]:
        raise MergeRejectedError(
            f"the merge would change the number of rows by {-n_lost}"
        )


def _build_catalog_entries(accepted: DataFrame, catalog: DataFrame) -> DataFrame:
    descriptors = catalog.select(F.col("dataset_id").alias("first_id"), "info")
    requests = accepted.withColumn("first_id", F.get("source_ids", 0))
    return lookup_join(
        requests, descriptors, ["first_id"], spread_by=["merge_id"]
    ).select(
        "dataset_id",
        F.col("new_urn").alias("urn"),
        F.lit("").alias("ns_name"),
        F.col("target_name").alias("dataset_name"),
        _add_source_urn_field(F.col("info")).alias("info"),
    )


def _add_source_urn_field(info: Column) -> Column:
    def append_field(schema: Column) -> Column:
        fields = F.variant_get(schema, "$.fields", "array<variant>")
        fields_json = exact_json(
            F.array_append(fields, F.parse_json(F.lit(SOURCE_URN_FIELD)))
        )
        return let(
            set_members(exact_json(schema), fields=fields_json),
            lambda text: set_members(info, schema=text),
        )

    return let(F.variant_get(parse_exact(info), "$.schema", "variant"), append_field)


def _copy_source_chunks(accepted: DataFrame, store: Store) -> DataFrame:
    """Build one array-of-arrays chunk for the new dataset from each non-empty source chunk."""
    requested_sources = accepted.selectExpr(
        "dataset_id as new_id", "posexplode(source_ids) as (source_pos, dataset_id)"
    )
    layouts = parse_descriptors(store.catalog).select(
        "dataset_id", "urn", "layout", "field_names"
    )
    sources = materialize(
        lookup_join(requested_sources, layouts, ["dataset_id"], spread_by=["new_id"])
    )

    def append_source_urn(row: Column) -> Column:
        return F.concat(
            extract_field_variants(row, F.col("field_names")),
            F.array(F.col("urn").cast("variant")),
        )

    chunks = join_dataset_chunks(
        prefilter_by_keys(store.chunks, sources, "dataset_id"), sources
    )
    return (
        with_materialized_columns(
            chunks, rows=F.transform(rows_in_chunk(), append_source_urn)
        )
        .where(F.size("rows") > 0)
        .select(
            F.col("new_id").alias("dataset_id"),
            "source_pos",
            "chunk_id",
            exact_json(F.col("rows")).alias("j"),
        )
    )
