"""Bag (multiset) operations across the rows of a group.

Bags are exploded into `(e, m)` rows (element and count) and aggregated by group and element. This
partitions a large group by element and allows partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsheaf.functions.bags import empty_bag, is_sub_bag
from tabsheaf.plans.joins import lookup_join
from tabsheaf.plans.scratch import materialize


def explode_bags(df: DataFrame, bag: Column, *keep_cols: str) -> DataFrame:
    """Explode each bag into one `(e, m)` row per element."""
    return df.select(*keep_cols, F.explode(bag).alias("e", "m"))


def collect_bag() -> Column:
    """Aggregate `(e, m)` rows with distinct elements into one bag, ordered by element. Null elements are skipped."""
    entry = F.when(F.col("e").isNotNull(), F.struct("e", "m"))
    return F.map_from_entries(F.sort_array(F.collect_list(entry)))


def union_groups(df: DataFrame, group_cols: Sequence[str], bag: Column) -> DataFrame:
    """Return the maximum count of each element per group."""
    return (
        explode_bags(df, bag, *group_cols)
        .groupBy(*group_cols, "e")
        .agg(F.max("m").alias("m"))
    )


def sum_groups(df: DataFrame, group_cols: Sequence[str], bag: Column) -> DataFrame:
    """Return the total count of each element per group, and the number of bags containing it (`n_bags`)."""
    return (
        explode_bags(df, bag, *group_cols)
        .groupBy(*group_cols, "e")
        .agg(F.sum("m").alias("m"), F.count("*").alias("n_bags"))
    )


def intersect_groups(
    df: DataFrame, group_cols: Sequence[str], bag: Column
) -> DataFrame:
    """Return the elements present in every bag of a group, with their minimum count. Null bags count as empty."""
    keyed = df.withColumn("_group", F.struct(*group_cols))
    elements = (
        explode_bags(keyed, bag, "_group")
        .groupBy("_group", "e")
        .agg(F.min("m").alias("m"), F.count("*").alias("n_bags"))
    )
    group_sizes = keyed.groupBy("_group").agg(F.count("*").alias("n_bags"))
    return lookup_join(
        elements, group_sizes, ["_group", "n_bags"], spread_by=["e"]
    ).select("_group.*", "e", "m")


def merge_groups(
    df: DataFrame, group_cols: Sequence[str], bag: Column, order: Sequence[str]
) -> DataFrame:
    """Return each element's count and `order` columns from the last bag in the group that contains it."""
    elements = explode_bags(df, bag, *group_cols, *order)
    return (
        elements.groupBy(*group_cols, "e")
        .agg(F.max(F.struct(*order, "m")).alias("last"))
        .select(*group_cols, "e", "last.*")
    )


def with_is_subbag_of_all(
    df: DataFrame,
    group_cols: Sequence[str],
    inner: Column,
    outer: Column,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add `is_sub`: whether the row's `inner` bag is a sub-bag of every `outer` bag in its group.

    This is equivalent to checking against their intersection, which is no larger than any one of them.
    """
    keyed = df.withColumn("_key", F.struct(*group_cols))
    non_null_counts = F.map_filter(outer, lambda _, count: count.isNotNull())
    shared_elements = intersect_groups(keyed, ["_key"], non_null_counts)
    intersections = materialize(
        shared_elements.groupBy("_key").agg(collect_bag().alias("_common"))
    )
    joined = lookup_join(keyed, intersections, ["_key"], "left", spread_by=spread_by)
    return joined.withColumn(
        "is_sub", is_sub_bag(inner, F.coalesce("_common", empty_bag()))
    ).drop("_key", "_common")


def bags_from_arrays(
    df: DataFrame, group_cols: Sequence[str], elements: Column
) -> DataFrame:
    """Build one `bag` per group by counting the non-null elements of its rows' arrays.

    Elements are counted first, so only the final bag, a single value, is collected in one task.
    """
    counts = (
        df.select(*group_cols, F.explode_outer(elements).alias("e"))
        .groupBy(*group_cols, "e")
        .agg(F.count("*").alias("m"))
    )
    return counts.groupBy(*group_cols).agg(collect_bag().alias("bag"))
