"""Validate merge requests and reshape chunks to match their target dataset.

A request is `(merge_id, source_urns, target_name)`. Datasets can be merged if their declared types
are equal, in order; field names and layouts may differ.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsheaf.dataset import Dataset
from tabsheaf.functions.arrays import collect_sorted_by, has_null
from tabsheaf.functions.binding import let, with_materialized_columns
from tabsheaf.functions.cells import extract_field_variants, undeclared_members
from tabsheaf.functions.descriptors import exact_signature, type_signature
from tabsheaf.functions.json_text import (
    MEMBERS_TYPE,
    exact_json,
    is_object,
    json_array,
    parse_stored,
)
from tabsheaf.functions.text import normalize_term
from tabsheaf.model import (
    DEFAULT_LAYOUT,
    OBJECT_ROW_LAYOUTS,
    SINGLE_ROW_LAYOUTS,
    TABULAR_LAYOUTS,
)
from tabsheaf.operators.catalog import parse_descriptors
from tabsheaf.operators.rows import field_names_literal, row_texts_in_chunk
from tabsheaf.plans.graphs import find_terminal_nodes
from tabsheaf.plans.joins import lookup_join, with_group_totals
from tabsheaf.plans.scratch import materialize, release

# A log is replayed in blocks of 2^14 consecutive ids, each hash-partitioned into lanes by type signature.
REPLAY_BLOCK_BITS = 14
_REPLAY_LANES = 16

SignatureFunction = Callable[[Column], Column]


def _validate_participants(
    requests: DataFrame,
    participant_urns: Column,
    catalog: DataFrame,
    signature_fn: SignatureFunction,
) -> DataFrame:
    """Add the dataset ids (`party_ids`) of `participant_urns`, their `signature`, and any rejection `reason`."""
    signatures = parse_descriptors(catalog).select(
        "urn", "dataset_id", signature_fn(F.col("field_types")).alias("signature")
    )
    participants = requests.select(
        "merge_id",
        F.posexplode(F.array_distinct(participant_urns)).alias("index", "urn"),
    )
    reason = (
        F.when(F.count("dataset_id") < F.count("*"), "unknown_dataset")
        .when(F.count("signature") < F.count("*"), "no_fields")
        .when(F.min("signature") != F.max("signature"), "unlike_types")
    )
    validated = (
        lookup_join(participants, signatures, ["urn"], "left", spread_by=["merge_id"])
        .groupBy("merge_id")
        .agg(
            collect_sorted_by("dataset_id", by="index").alias("party_ids"),
            F.min("signature").alias("signature"),
            reason.alias("reason"),
        )
    )
    has_sources = F.array_size("source_urns") > 0
    return requests.join(validated, "merge_id", "left").withColumn(
        "reason", F.when(has_sources, F.col("reason")).otherwise("no_sources")
    )


def validate_moves(
    requests: DataFrame,
    catalog: DataFrame,
    signature_fn: SignatureFunction = exact_signature,
) -> DataFrame:
    """Validate each merge into an existing dataset independently: `target_id`, `source_ids` and any rejection `reason`."""
    validated = _validate_participants(
        requests, F.concat(F.array("target_name"), "source_urns"), catalog, signature_fn
    )
    return validated.select(
        "merge_id",
        "signature",
        F.get("party_ids", 0).alias("target_id"),
        F.slice("party_ids", 2, F.size("party_ids")).alias("source_ids"),
        F.when(F.array_contains("source_urns", F.col("target_name")), "self_merge")
        .otherwise(F.col("reason"))
        .alias("reason"),
    )


def validate_copies(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Validate merges into a new dataset, returning `new_urn`, `source_ids` and any rejection `reason`.

    If several otherwise valid requests use the same name, only the earliest is accepted.
    """
    validated = _validate_participants(
        requests, F.col("source_urns"), catalog, exact_signature
    ).withColumn("new_urn", normalize_term(F.col("target_name")))
    valid_id = F.when(F.col("reason").isNull(), F.col("merge_id"))
    with_first_id = with_group_totals(
        materialize(validated),
        ["new_urn"],
        spread_by=["merge_id"],
        first_valid_id=(F.min, valid_id),
    )
    existing_urns = catalog.select(
        F.col("urn").alias("new_urn"), F.lit(True).alias("is_taken")
    )
    name_reason = F.when(F.coalesce("new_urn", F.lit("")) == "", "no_name").when(
        F.col("is_taken") | (F.col("first_valid_id") < F.col("merge_id")), "name_taken"
    )
    return lookup_join(
        with_first_id, existing_urns, ["new_urn"], "left", spread_by=["merge_id"]
    ).select(
        "merge_id",
        "target_name",
        "new_urn",
        F.col("party_ids").alias("source_ids"),
        F.coalesce("reason", name_reason).alias("reason"),
    )


def replay_moves(
    requests: DataFrame, catalog: DataFrame, block_bits: int = REPLAY_BLOCK_BITS
) -> DataFrame:
    """Apply `validate_moves` to a log in which each request sees the effects of those with a smaller `merge_id`.

    A request also fails if an earlier successful one removed any of its datasets. Blocks of the log
    are replayed in parallel; a request stays pending if it depends on a pending request in an earlier
    block. Passes repeat only while each resolves at least half of the pending requests. The rest form
    a dependency chain and are replayed one block at a time, so the work stays linear in the log size.
    """
    validated = validate_moves(requests, catalog, type_signature)
    passes = [materialize(validated.withColumn("is_open", F.col("reason").isNull()))]

    def get_resolved() -> DataFrame:
        return reduce(DataFrame.unionByName, passes).where("not is_open")

    prev_n_pending = None
    while n_pending := (pending := passes[-1].where("is_open")).count():
        accepted = get_resolved().where("reason is null")
        if prev_n_pending and 2 * n_pending > prev_n_pending:
            passes += _replay_sequentially(pending, accepted, block_bits)
        else:
            passes.append(materialize(_replay_blocks(pending, accepted, block_bits)))
        prev_n_pending = n_pending
    return get_resolved().drop("is_open")


def _explode_participants(requests: DataFrame) -> DataFrame:
    return requests.select(
        "merge_id",
        F.explode(F.array_append("source_ids", F.col("target_id"))).alias("party"),
    )


def _replay_sequentially(
    pending: DataFrame, accepted: DataFrame, block_bits: int
) -> Iterator[DataFrame]:
    """Resolve one block at a time, reading only it and the accepted requests whose sources are referenced later."""
    requests = pending.unionByName(accepted)
    columns = pending.columns
    last_uses = (
        _explode_participants(pending)
        .groupBy("party")
        .agg(F.max("merge_id").alias("last_use"))
    )
    sources = requests.select("merge_id", F.explode("source_ids").alias("party"))
    referenced_sources = lookup_join(
        sources, last_uses, ["party"], spread_by=["merge_id"]
    )
    log = requests.join(
        referenced_sources.groupBy("merge_id").agg(
            F.max("last_use").alias("matters_until")
        ),
        "merge_id",
    )
    log = materialize(log.orderBy("is_open", "merge_id"))

    state = materialize(log.where("not is_open"))
    blocks = (
        pending.select(F.shiftright("merge_id", block_bits).alias("block"))
        .distinct()
        .orderBy("block")
    )
    for (block,) in blocks.toLocalIterator():
        last_id = ((block + 1) << block_bits) - 1
        block_requests = log.where(
            F.col("is_open") & F.col("merge_id").between(block << block_bits, last_id)
        )
        results = materialize(_replay_blocks(block_requests, state, block_bits))
        yield results.select(*columns)
        next_state = state.unionByName(results.where("reason is null")).where(
            F.col("matters_until") > last_id
        )
        state, prev_state = materialize(next_state), state
        release(prev_state)


def _replay_blocks(
    pending: DataFrame, accepted: DataFrame, block_bits: int
) -> DataFrame:
    """Run one replay pass, first flagging requests whose datasets were or may be removed outside their block."""
    removals = (
        pending.unionByName(accepted)
        .select("merge_id", "is_open", F.explode("source_ids").alias("party"))
        .groupBy("party")
        .agg(
            F.min(F.when(~F.col("is_open"), F.col("merge_id"))).alias("removed_by"),
            F.min(F.when(F.col("is_open"), F.col("merge_id"))).alias("claimed_by"),
        )
    )
    block = F.shiftright("merge_id", block_bits)
    conflict_flags = (
        lookup_join(
            _explode_participants(pending), removals, ["party"], spread_by=["merge_id"]
        )
        .groupBy("merge_id")
        .agg(
            (F.count_if(F.col("removed_by") < F.col("merge_id")) > 0).alias(
                "lost_before"
            ),
            (F.count_if(F.shiftright("claimed_by", block_bits) < block) > 0).alias(
                "doubted_before"
            ),
        )
    )
    columns = pending.columns

    def replay(requests: pd.DataFrame) -> pd.DataFrame:
        requests = requests.sort_values("merge_id")
        removed = set()
        possibly_removed = set()
        outcomes = []
        for request in requests.itertuples():
            datasets = {request.target_id, *request.source_ids}
            if request.lost_before or datasets & removed:
                outcomes.append(("merged_away", False))
            elif request.doubted_before or datasets & possibly_removed:
                possibly_removed.update(request.source_ids)
                outcomes.append((None, True))
            else:
                removed.update(request.source_ids)
                outcomes.append((None, False))
        requests["reason"], requests["is_open"] = zip(*outcomes)
        return requests[columns]

    lane = F.pmod(F.xxhash64("signature"), F.lit(_REPLAY_LANES))
    return (
        pending.join(conflict_flags, "merge_id")
        .groupBy(block, lane)
        .applyInPandas(replay, pending.schema)
    )


def resolve_final_targets(accepted: DataFrame) -> DataFrame:
    """For each dataset removed by an accepted move, return that `merge_id`, the final `target_id` and `n_moves`."""
    moves = accepted.select(
        "merge_id",
        F.col("target_id").alias("next"),
        F.explode("source_ids").alias("node"),
    )
    final_targets = (
        moves.select(F.col("next").alias("node"))
        .distinct()
        .join(moves.select("node"), "node", "left_anti")
    )
    paths = find_terminal_nodes(
        moves.select("node", "next").unionByName(
            final_targets, allowMissingColumns=True
        )
    )
    return moves.join(paths, "node").select(
        F.col("node").alias("dataset_id"),
        "merge_id",
        F.col("end").alias("target_id"),
        F.col("steps").cast("int").alias("n_moves"),
    )


def target_shape(
    dataset_id: Column, layout: Column, field_names: Column
) -> dict[str, Column]:
    """Build the target metadata columns for `reshape_for_target`. Rows become objects only if no cell would be lost."""
    names_are_valid_keys = ~has_null(field_names) & (
        F.array_distinct(field_names) == field_names
    )
    return {
        "target_id": dataset_id,
        "target_layout": layout,
        "target_names": field_names,
        "takes_objects": layout.isin(*OBJECT_ROW_LAYOUTS) & names_are_valid_keys,
    }


def reshape_for_target(chunks: DataFrame) -> DataFrame:
    """Convert chunks to the target's layout. Requires `layout`, `field_names` and the `target_shape` columns.

    Rows and their order are preserved, as are cell positions, JSON types and digits. A chunk may be split
    into several, numbered by `piece`. Data that the target's layout cannot represent gets an `own_layout`:
    rows merged into a document dataset, and documents or other chunks without rows merged into a table.
    """
    layout = F.col("layout")
    target_layout = F.col("target_layout")
    takes_objects = F.col("takes_objects")

    def reshape_row_json(row_json: Column) -> Column:
        may_change = row_json.startswith("{") | (
            takes_objects & row_json.startswith("[")
        )
        return F.coalesce(
            F.when(may_change, let(parse_stored(row_json), _reshape_row)), row_json
        )

    has_only_arrays = ~takes_objects & ~F.col("j").contains("{")
    matches_target = (layout == target_layout) & (
        has_only_arrays | (F.col("field_names") == F.col("target_names"))
    )
    rows = F.col("rows")
    pieces = (
        F.when(rows.isNull(), F.array("j"))
        .when(target_layout.isin(*SINGLE_ROW_LAYOUTS), rows)
        .otherwise(F.array(json_array(rows)))
    )
    layout_override = F.when(rows.isNull(), F.nullif(layout, target_layout)).when(
        ~target_layout.isin(*TABULAR_LAYOUTS), DEFAULT_LAYOUT
    )
    return (
        with_materialized_columns(
            chunks,
            rows=F.when(
                ~matches_target, F.transform(row_texts_in_chunk(), reshape_row_json)
            ),
        )
        .withColumn("own_layout", layout_override)
        .select("*", F.posexplode(pieces).alias("piece", "text"))
        .withColumns(
            {
                "source_id": F.col("dataset_id"),
                "dataset_id": F.col("target_id"),
                "j": F.col("text"),
            }
        )
    )


def reshape_arrays(chunks: DataFrame, source: Dataset, target: Dataset) -> DataFrame:
    """Apply `reshape_for_target` to JSON arrays `j` of rows that have the source's fields."""
    metadata_columns = {
        "dataset_id": F.lit(source.dataset_id),
        "layout": F.lit(DEFAULT_LAYOUT),
        "field_names": field_names_literal(source),
        **target_shape(
            F.lit(target.dataset_id), F.lit(target.layout), field_names_literal(target)
        ),
    }
    return reshape_for_target(chunks.withColumns(metadata_columns))


def _reshape_row(row: Column) -> Column:
    """Serialize a row as JSON with the target's field names and shape, or return null to leave it unchanged.

    Undeclared members are preserved. They stay members if the target accepts objects and none of its
    field names conflict; otherwise they are appended as one object after the last cell.
    """
    source_names = F.col("field_names")
    target_names = F.col("target_names")
    cells = extract_field_variants(row, source_names)

    def serialize_with_extras(extras: Column) -> Column:
        fits_object = F.coalesce(
            ~F.arrays_overlap(F.map_keys(extras), target_names),
            F.array_size(row.try_cast("array<variant>")).between(
                1, F.size(source_names)
            ),
        )
        row_map = F.map_concat(
            F.map_from_arrays(target_names, cells),
            F.coalesce(extras, F.create_map().cast(MEMBERS_TYPE)),
        )
        row_array = F.when(
            F.size(extras) > 0, F.array_append(cells, F.to_variant_object(extras))
        ).otherwise(cells)
        value = F.when(
            F.col("takes_objects") & fits_object, F.to_variant_object(row_map)
        )
        return exact_json(value.when(is_object(row), row_array.cast("variant")))

    return let(undeclared_members(row, source_names), serialize_with_extras)
