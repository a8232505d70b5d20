"""Bag (multiset) operations. Results are `(e, m)` rows of element and count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsheaf.functions import bags as algebra
from tabsheaf.functions.binding import with_materialized_columns
from tabsheaf.operators import bags as groups
from tabsheaf.operators.similarity import find_similar_pairs
from tabsheaf.plans.sizing import repartition_small_scan
from tabsheaf.queries.common import payments
from tabsheaf.sources.tables import BAGS, read_table

SEARCH_ELEMENT = "other"
SCALE_FACTORS = [3, 0, -1]
GROUP_COLUMNS = ["bag_group"]


def _read_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bags table without deduplicating redelivered rows, for operations that duplicates do not affect."""
    return repartition_small_scan(read_table(spark, data_dir, BAGS), "bag_id")


def _read_distinct_bags(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return _read_bags(spark, data_dir).select("bag_id", *columns).distinct()


def _parse_bag_column(column: str) -> Column:
    return algebra.parse_bag(F.col(column))


def _with_parsed_bags(df: DataFrame) -> DataFrame:
    return with_materialized_columns(
        df, a=_parse_bag_column("bag_a"), b=_parse_bag_column("bag_b")
    )


def bag_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each bag into rows of element and count."""
    bags_df = _read_distinct_bags(spark, data_dir, "bag_group", "bag_a")
    return groups.explode_bags(
        bags_df, _parse_bag_column("bag_a"), "bag_id", "bag_group"
    ).select("bag_id", "e", "bag_group", "m")


def bag_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of each bag's counts."""
    return (
        _read_bags(spark, data_dir)
        .select(
            "bag_id", algebra.cardinality(_parse_bag_column("bag_a")).alias("total")
        )
        .distinct()
    )


def bag_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bags that contain the element 'other', with its count."""
    candidates_df = _read_bags(spark, data_dir).where(
        algebra.might_contain(F.col("bag_a"), SEARCH_ELEMENT)
    )
    matched_df = with_materialized_columns(
        candidates_df, bag=_parse_bag_column("bag_a")
    ).where(algebra.contains(F.col("bag"), SEARCH_ELEMENT))
    return matched_df.select(
        "bag_id",
        "bag_group",
        algebra.element_count(F.col("bag"), SEARCH_ELEMENT).alias("m"),
    ).distinct()


def bag_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each bag's counts by factors of 3, 0 and -1."""
    bags_df = with_materialized_columns(
        _read_distinct_bags(spark, data_dir, "bag_a"), bag=_parse_bag_column("bag_a")
    )
    scaled_bag = algebra.scale(F.col("bag"), F.col("factor"))
    return groups.explode_bags(
        bags_df.withColumn("factor", F.explode(F.lit(SCALE_FACTORS))),
        scaled_bag,
        "bag_id",
        "factor",
    )


def bag_intersect_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intersection of the two bags in each row."""
    bags_df = _read_distinct_bags(spark, data_dir, "bag_a", "bag_b")
    return groups.explode_bags(
        bags_df,
        algebra.intersect(_parse_bag_column("bag_a"), _parse_bag_column("bag_b")),
        "bag_id",
    )


def bag_union_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union and the sum of the two bags in each row as separate columns."""
    a, b = F.col("a"), F.col("b")
    union_and_sum = F.map_zip_with(
        algebra.union(a, b),
        algebra.add(a, b),
        lambda _, max_count, total_count: F.struct(
            max_count.alias("m_max"), total_count.alias("m_sum")
        ),
    )
    bags_df = _with_parsed_bags(_read_distinct_bags(spark, data_dir, "bag_a", "bag_b"))
    return groups.explode_bags(bags_df, union_and_sum, "bag_id").select(
        "bag_id", "e", "m.*"
    )


def bag_is_sub_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each of the two bags in a row is a subbag of the other."""
    a, b = F.col("a"), F.col("b")
    subbag_checks = algebra.is_sub_bag(a, b).alias("a_in_b"), algebra.is_sub_bag(
        b, a
    ).alias("b_in_a")
    return (
        _with_parsed_bags(_read_bags(spark, data_dir))
        .select("bag_id", *subbag_checks)
        .distinct()
    )


def bag_intersect_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intersection of all bags in each group."""
    return groups.intersect_groups(
        _read_bags(spark, data_dir), GROUP_COLUMNS, _parse_bag_column("bag_a")
    )


def bag_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all bags in each group."""
    return groups.union_groups(
        _read_bags(spark, data_dir), GROUP_COLUMNS, _parse_bag_column("bag_a")
    )


def bag_sum_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of all bags in each group."""
    return groups.sum_groups(
        _read_distinct_bags(spark, data_dir, "bag_group", "bag_a"),
        GROUP_COLUMNS,
        _parse_bag_column("bag_a"),
    ).drop("n_bags")


def bag_is_sub_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each row's `bag_b` is a subbag of every `bag_a` in its group."""
    flagged_df = groups.with_is_subbag_of_all(
        _read_bags(spark, data_dir),
        GROUP_COLUMNS,
        _parse_bag_column("bag_b"),
        _parse_bag_column("bag_a"),
        spread_by=["bag_id"],
    )
    return flagged_df.select("bag_id", "bag_group", "is_sub").distinct()


def map_merge_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each group's bags in timestamp order, keeping the latest count for each element."""
    merged_df = groups.merge_groups(
        _read_bags(spark, data_dir),
        GROUP_COLUMNS,
        _parse_bag_column("bag_a"),
        order=["seen_at", "bag_id"],
    )
    return merged_df.select("bag_group", "e", "m", F.col("bag_id").alias("last_bag_id"))


def bag_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs with a similarity of at least 0.8 among bags with five or more elements."""
    return find_similar_pairs(
        _read_distinct_bags(spark, data_dir, "bag_a").select(
            "bag_id", _parse_bag_column("bag_a").alias("bag")
        )
    )


def bag_from_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment tags into one bag per state and month, returned as JSON with its cardinality."""
    group_columns = ["state", "paid_month"]
    month = F.trunc(F.col("paid_at").cast("date"), "month")
    payments_df = payments(spark, data_dir, "state", "paid_at", "tags").withColumn(
        "paid_month", month
    )
    bags_df = groups.bags_from_arrays(payments_df, group_columns, F.col("tags")).dropna(
        subset=group_columns
    )
    return bags_df.select(
        *group_columns,
        F.to_json("bag").alias("bag"),
        algebra.cardinality(F.col("bag")).alias("total"),
    )
