"""Discover undeclared relationships between datasets: duplicates and join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsheaf.operators.catalog import (
    parse_descriptors,
    parse_descriptors_with_keys,
    has_fields,
)
from tabsheaf.operators.profiles import FIELD
from tabsheaf.operators.rows import explode_field_values, rows_with_cells
from tabsheaf.plans.joins import lookup_join, with_group_totals
from tabsheaf.plans.scratch import materialize

_HEX_DIGITS_PER_LANE = 15
_LANES = 4
_TIERS_PER_RARITY = 16


def find_duplicate_datasets(chunks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find datasets that contain the same multiset of rows, regardless of row order, chunking and layout.

    A dataset's fingerprint is the sum of its rows' SHA-256 hashes, computed in four 60-bit lanes.
    Sums are order-independent, count duplicate rows, and reduce each dataset to one row before the shuffle.
    """
    datasets = (
        parse_descriptors(catalog)
        .where(has_fields())
        .select("dataset_id", "layout", "field_names")
    )
    digests = rows_with_cells(chunks, datasets).select(
        "dataset_id", F.sha2(F.to_json("cells"), 256).alias("digest")
    )
    lanes = [
        F.conv(
            F.substring(
                "digest", 1 + lane * _HEX_DIGITS_PER_LANE, _HEX_DIGITS_PER_LANE
            ),
            16,
            10,
        ).cast("bigint")
        for lane in range(_LANES)
    ]
    fingerprints = digests.groupBy("dataset_id").agg(
        F.count("*").alias("n_rows"),
        F.array(*[F.sum(lane.cast("decimal(28,0)")) for lane in lanes]).alias(
            "fingerprint"
        ),
    )
    groups = with_group_totals(
        materialize(
            fingerprints.join(catalog.select("dataset_id", "urn"), "dataset_id")
        ),
        ["n_rows", "fingerprint"],
        spread_by=["dataset_id"],
        first_urn=(F.min, F.col("urn")),
        n_datasets=(F.sum, F.lit(1)),
    )
    return groups.where("n_datasets > 1").select(
        "dataset_id", "urn", "first_urn", "n_datasets", "n_rows"
    )


def find_join_keys(
    chunks: DataFrame, catalog: DataFrame, min_distinct: int = 5, min_percent: int = 90
) -> DataFrame:
    """Match each string column (child) to every other dataset (parent) whose string key contains most of its values.

    Joining children to parents on every value would pair everything that shares a common word.
    Prefix filtering avoids this: a parent that contains 90 percent of a child's values must contain
    at least one of any 11 percent, so candidate pairs are generated only from the values with the
    fewest parents. Each candidate is then verified with an exact count.
    """
    values = materialize(
        explode_field_values(chunks, catalog)
        .where("field_type = 'string' and value is not null")
        .select(*FIELD, "value")
        .distinct()
    )
    key_fields = (
        parse_descriptors_with_keys(catalog)
        .where(F.size("key_positions") == 1)
        .select("dataset_id", F.get("key_positions", 0).alias("field_pos"))
    )
    key_values = materialize(
        lookup_join(values, key_fields, FIELD, spread_by=["value"]).select(
            F.col("dataset_id").alias("parent_id"), "value"
        )
    )
    probes = _select_rarest_values(values, key_values, min_distinct, min_percent)
    candidates = materialize(
        lookup_join(probes, key_values, ["value"], spread_by=FIELD)
        .where("parent_id != dataset_id")
        .groupBy(*FIELD, "parent_id", "n_distinct", "hits_needed")
        .count()
        .where("count >= hits_needed")
        .select(*FIELD, "parent_id", "n_distinct")
    )
    candidate_values = lookup_join(values, candidates, FIELD, spread_by=["value"])
    return (
        lookup_join(
            candidate_values,
            key_values,
            ["parent_id", "value"],
            "left_semi",
            spread_by=FIELD,
        )
        .groupBy(*FIELD, "parent_id", "n_distinct")
        .agg(F.count("*").alias("n_found"))
        .where(F.col("n_found") * 100 >= F.col("n_distinct") * min_percent)
    )


def _select_rarest_values(
    values: DataFrame, key_values: DataFrame, min_distinct: int, min_percent: int
) -> DataFrame:
    """Select each child's rarest values, with the number of them a parent must match (`hits_needed`).

    The cutoff covers more values than a parent is allowed to miss. To avoid sorting a child's values,
    they are bucketed into at most about a thousand tiers, by the log of their parent count and then
    by hash, and whole tiers are selected.
    """
    parent_counts = key_values.groupBy("value").agg(F.count("*").alias("n_parents"))
    log_frequency = F.ceil(F.log2(F.coalesce("n_parents", F.lit(0)) + 1))
    tier = log_frequency * _TIERS_PER_RARITY + F.pmod(
        F.xxhash64("value"), F.lit(_TIERS_PER_RARITY)
    )
    tiered_values = materialize(
        lookup_join(
            values, parent_counts, ["value"], "left", spread_by=FIELD
        ).withColumn("tier", tier)
    )

    child_window = Window.partitionBy(*FIELD)
    max_missing = F.floor(F.col("n_distinct") * (100 - min_percent) / 100)
    cutoffs = (
        tiered_values.groupBy(*FIELD, "tier")
        .count()
        .withColumns(
            {
                "n_distinct": F.sum("count").over(child_window),
                "n_taken": F.sum("count").over(child_window.orderBy("tier")),
            }
        )
        .where((F.col("n_distinct") >= min_distinct) & (F.col("n_taken") > max_missing))
        .groupBy(*FIELD, "n_distinct")
        .agg(
            F.min("tier").alias("last_tier"),
            F.min(F.col("n_taken") - max_missing).alias("hits_needed"),
        )
        .where(F.col("last_tier") >= _TIERS_PER_RARITY)
    )
    matched_values = tiered_values.where("n_parents is not null")
    return lookup_join(
        matched_values, materialize(cutoffs), FIELD, spread_by=["value"]
    ).where("tier <= last_tier")
