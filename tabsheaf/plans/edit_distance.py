"""Exact edit distance join, without a cross join.

Two filters generate the candidates, and neither can miss a pair within k edits:

* Segments (Li et al., "Pass-Join", 2011). When a word is split into k + 1 segments, at least one is
  unchanged by the edits and shifts by at most k. This needs few keys per word, but a common suffix
  creates a hot bucket.
* Deletions (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). Deleting up to k
  characters from each word makes them equal. This needs many keys, but only similar words share one.

Small buckets are therefore joined on segment keys, and words in hot buckets fall back to deletion keys.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsheaf.plans.joins import lookup_join, salted_join
from tabsheaf.plans.scratch import materialize, materialize_all

# A bucket is hot if its word count exceeds this multiple of the estimated deletion variants of its longest word.
SKEW_FACTOR = 2.0


def edit_distance_join(
    probes: DataFrame,
    words: DataFrame,
    max_distance: int,
    skew_factor: float = SKEW_FACTOR,
) -> DataFrame:
    """Return all `(scope, term, match, distance)` matches within `max_distance` edits.

    Both inputs must hold distinct `(scope, term)` rows.
    """
    probe_keys, word_keys = materialize_all(
        _generate_probe_keys(probes, max_distance),
        _generate_segment_keys(words, max_distance),
    )
    n_deletions = F.pow(F.max(F.length("term")) + 1, max_distance) / math.factorial(
        max_distance
    )
    buckets = word_keys.groupBy("key").agg(
        (F.count("*") > skew_factor * n_deletions).alias("is_crowded")
    )
    hot_keys = materialize(buckets.where("is_crowded").select("key"))

    def join_hot_keys(keyed_terms: DataFrame, how: str) -> DataFrame:
        return lookup_join(keyed_terms, hot_keys, ["key"], how, spread_by=["term"])

    def generate_fallback_keys(keyed_terms: DataFrame) -> DataFrame:
        return _generate_deletion_keys(
            join_hot_keys(keyed_terms, "left_semi").drop("key").distinct(), max_distance
        )

    if not hot_keys.isEmpty():
        probe_keys = probe_keys.unionByName(generate_fallback_keys(probe_keys))
        word_keys = join_hot_keys(word_keys, "left_anti").unionByName(
            generate_fallback_keys(word_keys)
        )
    candidates = salted_join(
        probe_keys,
        word_keys.withColumnRenamed("term", "match"),
        ["scope", "key"],
        spread_by=["term"],
    )
    distance = F.levenshtein("term", "match", max_distance)
    return (
        candidates.select("scope", "term", "match", distance.alias("distance"))
        .where("distance >= 0")
        .distinct()
    )


def _segment_key(
    word_length: Column, segment: Column, shift: Column, max_distance: int
) -> Column:
    start, end = (
        F.floor(word_length * boundary / (max_distance + 1)).cast("int")
        for boundary in (segment, segment + 1)
    )
    return F.xxhash64(
        "scope",
        word_length,
        segment,
        F.substring("term", start + shift + 1, end - start),
    )


def _generate_segment_keys(words: DataFrame, max_distance: int) -> DataFrame:
    segments = words.withColumn(
        "segment", F.explode(F.lit(list(range(max_distance + 1))))
    )
    return segments.select(
        "scope",
        "term",
        _segment_key(F.length("term"), F.col("segment"), F.lit(0), max_distance).alias(
            "key"
        ),
    )


def _generate_probe_keys(probes: DataFrame, max_distance: int) -> DataFrame:
    """Generate the segment keys to look up for each probe.

    A matching word has some unchanged segment i, with at most i edits before it and k - i after it.
    """
    alignments = [
        F.struct(
            F.lit(prefix_delta + suffix_delta).alias("growth"),
            F.lit(segment).alias("segment"),
            F.lit(prefix_delta).alias("shift"),
        )
        for segment in range(max_distance + 1)
        for prefix_delta in range(-segment, segment + 1)
        for suffix_delta in range(segment - max_distance, max_distance - segment + 1)
    ]
    key = _segment_key(
        F.length("term") - F.col("growth"),
        F.col("segment"),
        F.col("shift"),
        max_distance,
    )
    return probes.select("*", F.inline(F.array(*alignments))).select(
        "scope", "term", key.alias("key")
    )


def _generate_deletion_keys(terms: DataFrame, max_distance: int) -> DataFrame:
    """Generate one key for each way to delete up to `max_distance` characters from a term.

    Deletions are applied left to right; a position past the end deletes nothing.
    """
    variants = terms.withColumns({"variant": F.col("term"), "cut": F.lit(1)})
    for _ in range(max_distance):
        variants = variants.withColumn(
            "cut", F.explode(F.sequence("cut", F.length("variant") + 1))
        )
        variants = variants.withColumn(
            "variant", F.overlay("variant", F.lit(""), "cut", 1)
        )
    return variants.select("scope", "term", F.xxhash64("variant").alias("key"))
