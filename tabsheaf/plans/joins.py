"""Joins for skewed data, where one key may hold most of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsheaf.plans.scratch import materialize
from tabsheaf.plans.sizing import (
    fits_broadcast,
    is_known_small,
    get_max_salts,
    is_broadcast_enabled,
    plan_has_operator,
)

# Only this many of the hottest keys are salted. Any other key has under 0.01 percent of the rows.
MAX_SALTED_KEYS = 10_000
ROWS_PER_SALT = 1_000
MAX_LITERAL_KEYS = 100


def prefilter_by_keys(df: DataFrame, keys: DataFrame, key_col: str) -> DataFrame:
    """Filter `df` to the join key values in `keys` if there are few of them, so the scan can skip files."""
    values = [row[0] for row in keys.select(key_col).take(MAX_LITERAL_KEYS + 1)]
    return (
        df.where(F.col(key_col).isin(values)) if len(values) <= MAX_LITERAL_KEYS else df
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table, using a broadcast join if the lookup is small and a salted join otherwise.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'. `spread_by` names the columns hashed into
    the salt, which should vary among fact rows with the same key. `max_broadcast_bytes` overrides
    the session's broadcast threshold, unless the session disables broadcasts.
    """
    if is_broadcast_enabled(lookup.sparkSession) and is_known_small(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    if is_broadcast_enabled(lookup.sparkSession) and plan_has_operator(
        lookup, "JOIN", "AGGREGATE", "GENERATE"
    ):
        # Avoid computing the lookup twice, once for the size check and once for the join.
        lookup = materialize(lookup)
    if fits_broadcast(lookup, max_broadcast_bytes):
        return facts.join(F.broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how, spread_by=spread_by)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join with the hot keys of `left` salted across many tasks. The result is the same as a plain equi-join.

    A key is hot if its row count exceeds both `rows_per_salt` and the frequent keys' total row count
    divided by the maximum number of salts, so ordinary keys do not become hot as the table grows.
    Only the `right` rows of hot keys are replicated. `left` is read twice, once just to count its
    keys, unless `keys_from` provides a cheaper table with the same keys.
    """
    key_hash = F.xxhash64(*on)
    target_rows_per_salt = F.greatest(
        F.col("n_rows") / get_max_salts(left.sparkSession), F.lit(rows_per_salt)
    )
    hot_keys = (
        (left if keys_from is None else keys_from)
        .groupBy(key_hash.alias("_hot_key"))
        .count()
        .where(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), "_hot_key")
        .limit(MAX_SALTED_KEYS)
        .agg(
            F.collect_list(F.struct("*")).alias("keys"), F.sum("count").alias("n_rows")
        )
        .select(F.inline("keys"), target_rows_per_salt.alias("share"))
        .select(
            "_hot_key", F.ceil(F.col("count") / F.col("share")).alias("_wanted_salts")
        )
    )
    n_salts = F.coalesce("_wanted_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(
            F.broadcast(hot_keys), key_hash == F.col("_hot_key"), "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop(
            "_hot_key", "_wanted_salts"
        )

    hashed_salt = F.pmod(F.xxhash64(*spread_by), n_salts)
    exploded_salts = F.explode(F.sequence(F.lit(0).cast("bigint"), n_salts - 1))
    return (
        with_salt(left, hashed_salt)
        .join(with_salt(right, exploded_salts), [*on, "_salt"], how)
        .drop("_salt")
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    **totals: tuple[Callable[..., Column], Column],
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without sending a whole group to one task.

    Each total is a `(function, column)` pair such as `(F.min, F.col("urn"))`. The function must be
    able to merge its own partial results: min, max or sum. Null is treated as a regular key.
    """
    with_group_key = df.withColumn("_group", F.struct(*keys))
    aggregates = [
        agg_func(value).alias(name) for name, (agg_func, value) in totals.items()
    ]
    if is_known_small(df):
        return with_group_key.join(
            F.broadcast(with_group_key.groupBy("_group").agg(*aggregates)), "_group"
        ).drop("_group")

    salted = with_group_key.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), F.lit(get_max_salts(df.sparkSession)))
    )
    partial_totals = salted.groupBy("_group", "_salt").agg(*aggregates)
    group_window = Window.partitionBy("_group")
    group_totals = partial_totals.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in totals.items()
        }
    )
    return salted.join(group_totals, ["_group", "_salt"]).drop("_group", "_salt")
