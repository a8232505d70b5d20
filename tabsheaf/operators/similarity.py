"""Exact similarity self-join on bags (multisets), without a cross join.

The metric is weighted Jaccard similarity: intersection weight divided by union weight. With elements
sorted by ascending frequency, two bags with similarity t share an element before either has skipped
more than 1 - t of its weight (prefix filtering; Bayardo et al., "Scaling Up All Pairs Similarity
Search", 2007). Bags are therefore compared only within the buckets of their prefix elements, and a
hot bucket is split by the next element that its bags could share.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsheaf.functions.bags import cardinality, union
from tabsheaf.functions.binding import with_materialized_columns
from tabsheaf.plans.joins import lookup_join, salted_join
from tabsheaf.plans.scratch import materialize

HOT_BUCKET_SIZE = 1000
# Keep splitting hot buckets while at most this fraction of their pairs remains. Otherwise their bags are truly similar.
_REQUIRED_SHRINK_RATIO = 0.75
# Rounding tolerance for the candidate filters; only the final comparison uses the exact threshold.
_EPSILON = 1e-9


def find_similar_pairs(
    bags: DataFrame,
    threshold: float = 0.8,
    min_elements: int = 5,
    hot_bucket_size: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Return `(bag_id_a, bag_id_b, similarity)` for all pairs at or above `threshold`, smaller id first.

    `bags` holds `(bag_id, bag)` rows with distinct ids. Only elements with positive counts are used,
    and bags with fewer than `min_elements` of them are excluded. Identical bags are deduplicated by
    their content hash, `shape`, and compared once.
    """
    entries = F.sort_array(
        F.map_entries(F.map_filter("bag", lambda _, count: count > 0))
    )
    hashed_bags = materialize(
        with_materialized_columns(bags, entries=entries)
        .where(F.size("entries") >= max(min_elements, 1))
        .select(
            "bag_id",
            "entries",
            F.unhex(F.sha2(F.to_json("entries"), 224)).alias("shape"),
        )
    )
    unique_bags = hashed_bags.groupBy("shape", "entries").agg(
        F.count("*").alias("n_copies")
    )

    candidates = _find_candidate_pairs(
        _generate_bucket_keys(
            _order_elements_by_frequency(unique_bags),
            threshold - _EPSILON,
            hot_bucket_size,
        ),
        threshold - _EPSILON,
    )
    similar_pairs = _with_similarity(materialize(candidates), unique_bags).where(
        F.col("similarity") >= threshold
    )
    identical_pairs = unique_bags.where("n_copies > 1").selectExpr(
        "shape as shape_a", "shape as shape_b", "1d as similarity"
    )

    def select_bag_ids(suffix: str) -> DataFrame:
        return hashed_bags.select(
            F.col("shape").alias(f"shape_{suffix}"),
            F.col("bag_id").alias(f"id_{suffix}"),
        )

    pairs_with_id_a = materialize(
        salted_join(
            select_bag_ids("a"),
            similar_pairs.unionByName(identical_pairs),
            ["shape_a"],
            spread_by=["id_a"],
        )
    )
    return (
        salted_join(
            pairs_with_id_a,
            select_bag_ids("b"),
            ["shape_b"],
            spread_by=["id_a"],
            rows_per_salt=100,
        )
        .where("shape_a != shape_b or id_a < id_b")
        .select(
            F.least("id_a", "id_b").alias("bag_id_a"),
            F.greatest("id_a", "id_b").alias("bag_id_b"),
            "similarity",
        )
    )


def _order_elements_by_frequency(unique_bags: DataFrame) -> DataFrame:
    """Return each bag's elements with the cumulative weight `before` them, rarest first.

    Each bag ends with a sentinel row whose element is null.
    """
    elements = unique_bags.select("shape", F.inline("entries").alias("e", "m"))
    with_frequency = lookup_join(
        elements, elements.groupBy("e").count(), ["e"], spread_by=["shape"]
    )
    with_sentinel = with_frequency.unionByName(
        unique_bags.select("shape", F.lit(0).alias("m")), allowMissingColumns=True
    )
    bag_window = Window.partitionBy("shape")
    running_window = bag_window.orderBy(F.asc_nulls_last("count"), "e")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.hash("e").bitwiseAND(63)
    )
    return materialize(
        with_sentinel.select(
            "shape",
            "e",
            "m",
            (F.sum("m").over(running_window) - F.col("m")).alias("before"),
            F.sum("m").over(bag_window).alias("weight"),
            F.bit_or(F.when(F.col("e").isNotNull(), bit))
            .over(bag_window)
            .alias("bitmap"),
        )
    )


def _generate_bucket_keys(
    elements: DataFrame, threshold: float, hot_bucket_size: int
) -> DataFrame:
    """Generate a bucket `key` for each possible prefix of a bag's intersection with a similar bag.

    `skipped` is the weight of the elements that the bag skips to match that prefix.
    """

    def extend_prefixes(keys: DataFrame) -> DataFrame:
        skipped = F.col("before") - F.col("matched")
        return keys.where(
            (F.col("before") >= F.col("passed"))
            & (skipped <= (1 - threshold) * F.col("weight"))
        ).select(
            "shape",
            "weight",
            "bitmap",
            F.xxhash64("key", "e").alias("key"),
            skipped.alias("skipped"),
            (F.col("matched") + F.col("m")).alias("matched"),
            (F.col("before") + F.col("m")).alias("passed"),
        )

    keys = extend_prefixes(
        elements.withColumns({name: F.lit(0) for name in ("key", "matched", "passed")})
    )
    finalized_keys, prev_n_pairs = [], math.inf
    while True:
        hot_buckets = (
            keys.groupBy("key").count().where(F.col("count") > hot_bucket_size)
        )
        n_pairs = hot_buckets.agg(F.sum(F.pow("count", 2))).first()[0]
        if not n_pairs or n_pairs > _REQUIRED_SHRINK_RATIO * prev_n_pairs:
            break
        hot_keys = materialize(hot_buckets.select("key"))
        prev_n_pairs = n_pairs
        finalized_keys.append(
            lookup_join(keys, hot_keys, ["key"], "left_anti", spread_by=["shape"])
        )
        to_split = lookup_join(
            keys, hot_keys, ["key"], "left_semi", spread_by=["shape"]
        )
        keys = materialize(
            extend_prefixes(
                to_split.select("shape", "key", "matched", "passed").join(
                    elements, "shape"
                )
            )
        )
    return reduce(DataFrame.unionByName, finalized_keys, keys).select(
        "key", "shape", "weight", "skipped", "bitmap"
    )


def _find_candidate_pairs(keys: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs of bags that share a bucket and pass the weight and element bitmap filters."""
    a, b = (
        keys.toDF("key", *[f"{name}_{suffix}" for name in keys.columns[1:]])
        for suffix in "ab"
    )
    total_weight = F.col("weight_a") + F.col("weight_b")
    max_overlap = F.least(
        F.col("weight_a") - F.col("skipped_a"),
        F.col("weight_b") - F.col("skipped_b"),
        (total_weight - F.bit_count(F.col("bitmap_a").bitwiseXOR(F.col("bitmap_b"))))
        / 2,
    )
    return (
        salted_join(a, b, ["key"], spread_by=["shape_a"])
        .where(
            (max_overlap * (1 + threshold) >= total_weight * threshold)
            & (F.col("shape_a") < F.col("shape_b"))
        )
        .select("shape_a", "shape_b")
        .distinct()
    )


def _with_similarity(pairs: DataFrame, unique_bags: DataFrame) -> DataFrame:
    for side, other_side in ("ab", "ba"):
        contents = unique_bags.select(
            F.col("shape").alias(f"shape_{side}"),
            F.map_from_entries("entries").alias(side),
        )
        pairs = salted_join(
            pairs, contents, [f"shape_{side}"], spread_by=[f"shape_{other_side}"]
        )
    a = F.col("a")
    b = F.col("b")
    union_weight = F.col("either")
    intersection_weight = cardinality(a) + cardinality(b) - union_weight
    return with_materialized_columns(pairs, either=cardinality(union(a, b))).select(
        "shape_a", "shape_b", (intersection_weight / union_weight).alias("similarity")
    )
