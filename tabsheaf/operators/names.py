"""Match free-text names to labelled entities, such as city names to the keys of a city list.

Lists of names and of synonyms are DataFrames `(scope, label, name)`. Names are compared as
normalized terms and only within a scope, such as a state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsheaf.functions.binding import with_materialized_columns
from tabsheaf.functions.text import normalize_term
from tabsheaf.plans.edit_distance import edit_distance_join
from tabsheaf.plans.graphs import connected_components
from tabsheaf.plans.joins import lookup_join, with_group_totals
from tabsheaf.plans.scratch import materialize

_TERM_KEY = ["scope", "term"]


def _get_valid_terms(df: DataFrame) -> DataFrame:
    normalized = with_materialized_columns(df, term=normalize_term(F.col("name")))
    return normalized.where("scope is not null and term != ''").drop("name").distinct()


def _union_names_and_synonyms(names: DataFrame, synonyms: DataFrame) -> DataFrame:
    tagged_names = names.withColumn("matched_by", F.lit("name"))
    return tagged_names.unionByName(synonyms.withColumn("matched_by", F.lit("synonym")))


def resolve_names(
    mentions: DataFrame,
    names: DataFrame,
    synonyms: DataFrame,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add `matched_by`, `n_candidates` and the smallest candidate `label` to rows that have a `scope` and a `name`.

    Synonyms are used only when no name matches. The lists are aggregated to one match per term first,
    so the join never duplicates mentions.
    """
    candidates = (
        _get_valid_terms(
            _union_names_and_synonyms(names, synonyms).where("label is not null")
        )
        .groupBy(*_TERM_KEY, "matched_by")
        .agg(F.count("*").alias("n_candidates"), F.min("label").alias("label"))
    )
    preferred = F.min_by(
        F.struct("matched_by", "n_candidates", "label"),
        F.col("matched_by") == "synonym",
    )
    term_lookup = materialize(
        candidates.groupBy(*_TERM_KEY)
        .agg(preferred.alias("answer"))
        .select(*_TERM_KEY, "answer.*")
    )
    normalized = mentions.withColumn("term", normalize_term(F.col("name")))
    joined = lookup_join(
        normalized, term_lookup, _TERM_KEY, "left", spread_by=spread_by
    )
    return joined.fillna({"matched_by": "none", "n_candidates": 0})


def suggest_names(
    mentions: DataFrame, names: DataFrame, synonyms: DataFrame, max_distance: int = 2
) -> DataFrame:
    """For each distinct term that `resolve_names` cannot match, find the `nearest_term` among the names in its scope.

    `n_nearest` counts the names at that edit `distance`. Terms with no name within `max_distance` are omitted.
    """
    known_terms = materialize(
        _get_valid_terms(_union_names_and_synonyms(names, synonyms))
    )
    resolvable = known_terms.where("label is not null").select(*_TERM_KEY).distinct()
    unresolved = _get_valid_terms(mentions.select("scope", "name").distinct()).join(
        resolvable, _TERM_KEY, "left_anti"
    )
    name_terms = known_terms.where("matched_by = 'name'").select(*_TERM_KEY).distinct()
    per_distance = (
        edit_distance_join(unresolved, name_terms, max_distance)
        .groupBy(*_TERM_KEY, "distance")
        .agg(F.min("match").alias("nearest_term"), F.count("*").alias("n_nearest"))
    )
    nearest = F.min_by(F.struct("nearest_term", "distance", "n_nearest"), "distance")
    return (
        per_distance.groupBy(*_TERM_KEY)
        .agg(nearest.alias("nearest"))
        .select(*_TERM_KEY, "nearest.*")
    )


def cluster_entities(names: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Cluster the entities in `names` that are transitively connected by shared names or synonyms.

    Returns `(scope, label, cluster_label, n_entities)`, with each cluster identified by its smallest label.
    Entities that share a term are each linked to the smallest of them rather than pairwise.
    """
    entity = F.struct("scope", "label")
    entity_terms = materialize(
        _union_names_and_synonyms(names, synonyms)
        .dropna(subset=["scope", "label"])
        .select(
            entity.alias("node"),
            "scope",
            normalize_term(F.col("name")).alias("term"),
            "matched_by",
        )
        .distinct()
    )
    entities = entity_terms.where("matched_by = 'name'").select("node").distinct()
    terms = lookup_join(
        entity_terms.where("term != ''"),
        entities,
        ["node"],
        "left_semi",
        spread_by=["term"],
    )
    with_min_node = with_group_totals(
        terms, _TERM_KEY, spread_by=["node"], smallest=(F.min, F.col("node"))
    )
    edges = with_min_node.selectExpr("node as a", "smallest as b")
    members = entities.join(connected_components(edges), "node", "left").select(
        "node.*", F.coalesce("component.label", "node.label").alias("cluster_label")
    )
    return with_group_totals(
        members,
        ["scope", "cluster_label"],
        spread_by=["label"],
        n_entities=(F.sum, F.lit(1)),
    )
