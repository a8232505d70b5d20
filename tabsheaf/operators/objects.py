"""Merge JSON objects into one, keeping the last value of each member."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsheaf.functions.arrays import position_map
from tabsheaf.functions.binding import let
from tabsheaf.functions.cells import row_json
from tabsheaf.functions.json_text import (
    MEMBERS_TYPE,
    UNLIMITED_STRING_OPTIONS,
    json_scalar,
    read_exact,
)
from tabsheaf.operators.validation import get_keyed_rows
from tabsheaf.plans.joins import lookup_join
from tabsheaf.plans.scratch import materialize

# A group with more rows than this is merged member by member, across multiple tasks.
MAX_COLLECTED_ROWS = 1000
# The same applies to a multi-row group whose total size in bytes exceeds this.
MAX_COLLECTED_BYTES = 4 << 20
# Compact JSON contains no control characters, so these are safe delimiters for members and their names.
_AFTER_MEMBER, _AFTER_NAME = "\n", "\t"


def merge_objects(
    df: DataFrame, group_keys: Sequence[str], json_column: str, order: str
) -> DataFrame:
    """Merge a column of JSON objects per group, returning `first` (the smallest `order`), `n_rows` and the `doc`.

    Each member takes its value, including JSON null, from the last object that has it. Values keep their
    type and digits, and nested values are replaced whole. Non-object input counts as a row without members.
    """
    return _merge_members(
        df, group_keys, read_exact(F.col(json_column)).try_cast(MEMBERS_TYPE), order
    )


def merge_rows_by_key(chunks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Merge each keyed dataset's rows by key, in stored order, returning `first_row_no`, `n_rows` and the `doc`.

    An array row is treated as an object that maps field names to its elements.
    """

    def cells_to_map(cells: Column) -> Column:
        positions = position_map(F.slice("field_names", 1, F.array_size(cells)))
        return F.transform_values(positions, lambda _, position: cells[position - 1])

    members = F.coalesce(
        F.col("row").try_cast(MEMBERS_TYPE),
        let(F.col("row").try_cast("array<variant>"), cells_to_map),
    )
    merged = _merge_members(
        get_keyed_rows(chunks, catalog), ["dataset_id", "key_cells"], members, "row_no"
    )
    return merged.select(
        "dataset_id", F.col("first").alias("first_row_no"), "n_rows", "doc"
    )


def _merge_members(
    df: DataFrame, group_keys: Sequence[str], members: Column, order: str
) -> DataFrame:
    """Merge members per group, shuffling each object once as a string. Only large groups are exploded and pre-aggregated."""
    member_texts = F.transform_values(
        members,
        lambda key, value: F.concat_ws(_AFTER_NAME, json_scalar(key), row_json(value)),
    )
    serialized = F.coalesce(
        F.array_join(F.sort_array(F.map_entries(member_texts))["value"], _AFTER_MEMBER),
        F.lit(""),
    )
    rows = materialize(
        df.select(
            F.struct(*group_keys).alias("group"),
            F.col(order).alias("turn"),
            serialized.alias("members"),
        )
    )
    # Groups with colliding hashes are sized together, which at worst treats a small group as large.
    rows = rows.withColumn("group_hash", F.xxhash64("group"))
    large_groups = materialize(
        rows.groupBy("group_hash")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(F.octet_length("members")).alias("n_bytes"),
        )
        .where(
            f"n_rows > {MAX_COLLECTED_ROWS} or (n_rows > 1 and n_bytes > {MAX_COLLECTED_BYTES})"
        )
        .select("group_hash")
    )
    if large_groups.isEmpty():
        merged = _merge_small_groups(rows)
    else:
        small_group_rows, large_group_rows = (
            lookup_join(rows, large_groups, ["group_hash"], how, spread_by=["turn"])
            for how in ("left_anti", "left_semi")
        )
        merged = _merge_small_groups(small_group_rows).unionByName(
            _merge_large_groups(large_group_rows)
        )
    json_body = F.replace(
        F.replace("members", F.lit(_AFTER_NAME), F.lit(":")),
        F.lit(_AFTER_MEMBER),
        F.lit(","),
    )
    return merged.select(
        "group.*",
        "first",
        "n_rows",
        F.concat(F.lit("{"), json_body, F.lit("}")).alias("doc"),
    )


def _to_member_entries(members: Column, order: Column) -> Column:
    """Parse an object's members into `(name, turn, text)` structs, so the latest entry for each name sorts last."""

    def parse_entry(text: Column) -> Column:
        quoted = F.substring_index(text, _AFTER_NAME, 1)
        unescaped = F.from_json(
            F.concat(F.lit("["), quoted, F.lit("]")),
            "array<string>",
            UNLIMITED_STRING_OPTIONS,
        )[0]
        name = F.when(quoted.contains("\\"), unescaped).otherwise(
            F.replace(quoted, F.lit('"'))
        )
        return F.struct(name.alias("name"), order.alias("turn"), text.alias("text"))

    return F.transform(F.array_remove(F.split(members, _AFTER_MEMBER), ""), parse_entry)


def _merge_small_groups(rows: DataFrame) -> DataFrame:
    def get_latest_entries(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, index: ~entry["name"].eqNullSafe(
                F.get(entries, index + 1)["name"]
            ),
        )

    # Repartition first: map-side aggregation does not reduce the data for collect_list.
    grouped = (
        rows.repartition("group")
        .groupBy("group")
        .agg(
            F.min("turn").alias("first"),
            F.count("*").alias("n_rows"),
            F.collect_list(F.struct("members", "turn")).alias("rows"),
        )
    )
    entries = F.sort_array(
        F.flatten(
            F.transform(
                "rows", lambda row: _to_member_entries(row["members"], row["turn"])
            )
        )
    )
    merged = F.array_join(let(entries, get_latest_entries)["text"], _AFTER_MEMBER)
    members = F.when(F.col("n_rows") == 1, F.col("rows")[0]["members"]).otherwise(
        merged
    )
    return grouped.select("group", "first", "n_rows", members.alias("members"))


def _merge_large_groups(rows: DataFrame) -> DataFrame:
    """Aggregate per member before the shuffle, so only a group's latest values are collected, regardless of its size."""
    # Each row also emits a sentinel entry with a null name, which is used to count the rows.
    null_string = F.lit(None).cast("string")
    sentinel = F.struct(null_string.alias("name"), "turn", null_string.alias("text"))
    latest_entries = (
        rows.select(
            "group",
            F.inline(
                F.array_append(
                    _to_member_entries(F.col("members"), F.col("turn")), sentinel
                )
            ),
        )
        .groupBy("group", "name")
        .agg(
            F.expr("max(struct(turn, text)).text as text"),
            F.min("turn").alias("first"),
            F.count("*").alias("n"),
        )
    )
    named_entries = F.collect_list(
        F.when(F.isnotnull("name"), F.struct("name", "text"))
    )
    members = F.array_join(F.sort_array(named_entries)["text"], _AFTER_MEMBER)
    return latest_entries.groupBy("group").agg(
        F.min("first").alias("first"),
        F.max("n").alias("n_rows"),
        members.alias("members"),
    )
