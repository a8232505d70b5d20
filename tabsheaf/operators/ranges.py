"""Tables of half-open integer ranges `(owner, lo, hi)`, such as the postal codes of cities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsheaf.functions.ranges import format_range, parse_ranges
from tabsheaf.plans.intervals import (
    TILE_KEY,
    explode_interval_tiles,
    explode_point_tiles,
)
from tabsheaf.plans.joins import lookup_join, salted_join
from tabsheaf.plans.scratch import materialize, materialize_all
from tabsheaf.plans.sizing import repartition_small_scan


def explode_ranges(df: DataFrame, column: str) -> DataFrame:
    """Explode a column of range lists into one row per range: `range_pos`, `lo` and `hi`. Invalid lists yield no rows."""
    ranges = df.select(
        "*", F.posexplode(parse_ranges(F.col(column))).alias("range_pos", "_range")
    )
    return (
        ranges.withColumn("range_pos", F.col("range_pos") + 1)
        .select("*", "_range.*")
        .drop(column, "_range")
    )


def find_invalid_range_lists(df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose range list is non-empty and invalid."""
    return df.where((F.col(column) != "") & parse_ranges(F.col(column)).isNull())


def collect_ranges(
    ranges: DataFrame, keys: Sequence[str], half_open: bool = False
) -> DataFrame:
    """Build one ascending, unmerged range list per key. Duplicates are counted first and expanded during formatting."""

    def format_entry(entry: Column) -> Column:
        return F.repeat(
            F.concat(format_range(entry["lo"], entry["hi"], half_open), F.lit(" ")),
            entry["n"].cast("int"),
        )

    formatted_ranges = F.transform(
        F.sort_array(F.collect_list(F.struct("lo", "hi", "n"))), format_entry
    )
    return (
        ranges.groupBy(*keys, "lo", "hi")
        .agg(F.count("*").alias("n"))
        .groupBy(*keys)
        .agg(
            F.rtrim(F.array_join(formatted_ranges, "")).alias("ranges_text"),
            F.sum("n").alias("n_ranges"),
        )
    )


def _trim_overlaps(ranges: DataFrame, owner: str) -> DataFrame:
    """Trim the ranges so that each owner covers each of its codes once. An owner's ranges come from one cell."""
    preceding_window = (
        Window.partitionBy(owner)
        .orderBy("lo", "hi")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return ranges.select(
        owner, F.greatest("lo", F.max("hi").over(preceding_window)).alias("lo"), "hi"
    ).where("lo < hi")


def look_up_ranges(
    points: DataFrame,
    code: str,
    ranges: DataFrame,
    owner: str,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add `n_owners`, the number of owners with a range containing the row's code, and the `best` match in `ranges`.

    The best range is the narrowest, with ties broken by the smallest owner. Ranges are aggregated per
    tile and each distinct code is looked up once, so the join never produces individual code-range pairs.
    """
    points, ranges = materialize_all(points, ranges)
    ranges = repartition_small_scan(ranges, owner)
    candidate = F.struct(
        (F.col("hi") - F.col("lo")).alias("width"),
        owner,
        F.struct(*ranges.columns).alias("range"),
    )
    candidates = ranges.select(
        "lo", "hi", F.lit(0).alias("n_owners"), candidate.alias("best")
    )
    owners = _trim_overlaps(ranges, owner).select(
        "lo", "hi", F.lit(1).alias("n_owners")
    )
    aggregations = [F.sum("n_owners").alias("n_owners"), F.min("best").alias("best")]

    contributions = candidates.unionByName(owners, allowMissingColumns=True)
    tiles = (
        explode_interval_tiles(contributions, "lo", "hi")
        .groupBy(*TILE_KEY)
        .agg(*aggregations)
    )
    probes = explode_point_tiles(points.select(code).dropna().distinct(), code)
    code_lookup = materialize(
        salted_join(probes, tiles, TILE_KEY, spread_by=[code])
        .groupBy(code)
        .agg(*aggregations)
    )
    joined = lookup_join(
        points,
        code_lookup.withColumn("best", F.col("best.range")),
        [code],
        "left",
        spread_by=spread_by,
    )
    return joined.fillna(0, ["n_owners"])


def find_overlaps(ranges: DataFrame, owner: str) -> DataFrame:
    """Return the pairs of owners that share codes, as `owner_a` < `owner_b`, with the shared `first_code` and `n_codes`.

    Two ranges overlap if and only if one contains the other's start, so the join matches only overlapping ranges.
    """
    trimmed = repartition_small_scan(materialize(_trim_overlaps(ranges, owner)), owner)
    starts = explode_point_tiles(trimmed.toDF("later", "start", "later_hi"), "start")
    tiles = explode_interval_tiles(trimmed.toDF("earlier", "lo", "hi"), "lo", "hi")
    return (
        salted_join(starts, tiles, TILE_KEY, spread_by=["later", "start"])
        .where("lo < start or earlier < later")
        .groupBy(
            F.least("earlier", "later").alias("owner_a"),
            F.greatest("earlier", "later").alias("owner_b"),
        )
        .agg(
            F.min("start").alias("first_code"),
            F.sum(F.least("hi", "later_hi") - F.col("start")).alias("n_codes"),
        )
    )
