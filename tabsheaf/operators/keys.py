"""Discover candidate keys: the fields and field pairs that uniquely identify each dataset's rows.

Rows are compared by the text of their cells. All-null rows are ignored, and the rest are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsheaf.functions.arrays import has_null, sorted_distinct
from tabsheaf.functions.binding import with_materialized_columns
from tabsheaf.operators.catalog import (
    parse_descriptors,
    parse_descriptors_with_keys,
    has_fields,
)
from tabsheaf.operators.rows import rows_with_cells
from tabsheaf.plans.joins import lookup_join
from tabsheaf.plans.scratch import materialize

SAMPLE_ROWS = 2000
_DIGEST_LENGTH = 64
_CANDIDATE_KEY_COLUMNS = ["dataset_id", "first_pos", "last_pos", "n_contents"]


def discover_keys(
    chunks: DataFrame, catalog: DataFrame, trial_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Find all minimal keys of one or two non-null fields, for each dataset with at least two distinct rows.

    Each key has `first_pos` and `last_pos` (equal for a single field), the dataset's distinct row count
    `n_contents`, and `is_declared`. Most pairs are pruned by per-field counts, or by a duplicate in a
    sample of about `trial_rows` rows of a large dataset. Only the remaining pairs are checked on all rows.
    """
    distinct_rows = _get_distinct_rows(chunks, catalog)
    field_stats = _profile_non_null_fields(distinct_rows)
    single_field_keys = (
        field_stats.where("n_values = n_contents")
        .select("dataset_id", "pos", "pos", "n_contents")
        .toDF(*_CANDIDATE_KEY_COLUMNS)
    )

    pairs = materialize(
        _find_candidate_pairs(field_stats.where("n_values < n_contents"))
    )
    is_sampled = F.pmod(F.xxhash64("cells"), F.col("n_contents")) < trial_rows
    non_unique_pairs = _find_non_unique_pairs(
        distinct_rows, pairs.where(F.col("n_contents") > 4 * trial_rows), is_sampled
    )
    pairs = materialize(
        pairs.join(non_unique_pairs, _CANDIDATE_KEY_COLUMNS, "left_anti")
    )
    keys = single_field_keys.union(
        pairs.join(
            _find_non_unique_pairs(distinct_rows, pairs, F.lit(True)),
            _CANDIDATE_KEY_COLUMNS,
            "left_anti",
        )
    )

    declared_keys = parse_descriptors_with_keys(catalog).where(
        ~has_null(F.col("key_positions"))
    )
    declared_keys = declared_keys.select(
        "dataset_id", sorted_distinct(F.col("key_positions")).alias("declared")
    )
    is_declared = F.array_distinct(F.array("first_pos", "last_pos")).eqNullSafe(
        F.col("declared")
    )
    return keys.join(declared_keys, "dataset_id", "left").select(
        *_CANDIDATE_KEY_COLUMNS, is_declared.alias("is_declared")
    )


def _get_distinct_rows(chunks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return distinct `(dataset_id, cells)` rows.

    Long cells are replaced by their SHA-256 hash, since each may be copied into many pairs.
    """
    datasets = (
        parse_descriptors(catalog)
        .where(has_fields())
        .select("dataset_id", "layout", "field_names")
    )
    shortened_cells = F.transform(
        "cells",
        lambda cell: F.when(F.octet_length(cell) < _DIGEST_LENGTH, cell).otherwise(
            F.sha2(cell, 256)
        ),
    )
    rows = with_materialized_columns(
        rows_with_cells(chunks, datasets), short=shortened_cells
    ).where(F.size(F.array_compact("short")) > 0)
    return materialize(
        rows.select("dataset_id", F.col("short").alias("cells")).distinct()
    )


def _profile_non_null_fields(distinct_rows: DataFrame) -> DataFrame:
    """Return the cardinality (`n_values`) and highest value frequency (`commonest`) of each field without nulls."""
    return materialize(
        distinct_rows.select(
            "dataset_id", F.posexplode("cells").alias("index", "value")
        )
        .groupBy("dataset_id", "index", "value")
        .count()
        .groupBy("dataset_id", (F.col("index") + 1).alias("pos"))
        .agg(
            F.count("*").alias("n_values"),
            F.sum("count").alias("n_contents"),
            F.max("count").alias("commonest"),
            F.bool_or(F.isnull("value")).alias("has_null"),
        )
        .where("n_contents > 1 and not has_null")
    )


def _find_candidate_pairs(field_stats: DataFrame) -> DataFrame:
    """Find field pairs whose cardinalities are high enough to form a composite key.

    Rows that share one field's most frequent value must all differ in the other field, which
    therefore needs at least that many distinct values.
    """
    per_dataset = field_stats.groupBy("dataset_id", "n_contents").agg(
        F.collect_list(F.struct("pos", "n_values", "commonest")).alias("fields")
    )
    first = F.col("first")
    eligible_fields = F.filter(
        "fields",
        lambda last: (first.pos < last.pos)
        & (first.commonest <= last.n_values)
        & (last.commonest <= first.n_values),
    )
    pairs = per_dataset.withColumn("first", F.explode("fields")).withColumn(
        "last", F.explode(eligible_fields)
    )
    return pairs.select("dataset_id", "first.pos", "last.pos", "n_contents").toDF(
        *_CANDIDATE_KEY_COLUMNS
    )


def _find_non_unique_pairs(
    distinct_rows: DataFrame, pairs: DataFrame, row_filter: Column
) -> DataFrame:
    """Find field pairs that have duplicate values among the rows matching `row_filter`."""
    per_dataset = pairs.groupBy("dataset_id", "n_contents").agg(
        F.collect_list(F.struct(*_CANDIDATE_KEY_COLUMNS[1:3])).alias("pairs")
    )
    values = [
        F.element_at("cells", F.col(position))
        for position in _CANDIDATE_KEY_COLUMNS[1:3]
    ]
    return (
        lookup_join(distinct_rows, per_dataset, ["dataset_id"], spread_by=["cells"])
        .where(row_filter)
        .select("*", F.inline("pairs"))
        .groupBy(*_CANDIDATE_KEY_COLUMNS, *values)
        .count()
        .where("count > 1")
        .select(*_CANDIDATE_KEY_COLUMNS)
        .distinct()
    )
