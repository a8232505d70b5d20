"""Point-in-interval range joins expressed as equi-joins, for non-negative 32-bit integers.

The integers are tiled at eight levels, with tile widths of 1, 16, 256, and so on. An interval is
decomposed into the largest tiles that cover it exactly, and a point lies in one tile per level. A
point is in an interval if and only if they share a tile, and they share at most one. A join on the
tile key therefore produces no false positives or duplicates, regardless of interval width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsheaf.functions.numbers import quotient

_FAN_OUT = 16
_TILE_WIDTHS = [_FAN_OUT**level for level in range(8)]

TILE_KEY = ["tile_width", "tile_no"]


def _explode_levels(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "tile_width", F.explode(F.lit(_TILE_WIDTHS).cast("array<bigint>"))
    )


def explode_point_tiles(points: DataFrame, point_col: str) -> DataFrame:
    """Explode each point into one row per level, with the `TILE_KEY` of the tile that contains it."""
    return _explode_levels(points).withColumn(
        "tile_no", quotient(F.col(point_col), F.col("tile_width"))
    )


def explode_interval_tiles(
    intervals: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Explode each half-open interval into one row per covering `TILE_KEY`, at most 30 per level."""
    width = F.col("tile_width")
    start_tile = quotient(F.col(start_col) + width - 1, width)
    end_tile = quotient(F.col(end_col), width)
    # Tiles in [inner_start, inner_end) are covered by the next level.
    inner_start = quotient(start_tile + (_FAN_OUT - 1), _FAN_OUT) * _FAN_OUT
    inner_end = quotient(end_tile, _FAN_OUT) * _FAN_OUT

    def tile_range(start: Column, stop: Column) -> Column:
        return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())

    boundary_tiles = F.concat(
        tile_range(start_tile, inner_start), tile_range(inner_end, end_tile)
    )
    tiles = F.when(inner_start < inner_end, boundary_tiles).otherwise(
        tile_range(start_tile, end_tile)
    )
    return _explode_levels(intervals).withColumn("tile_no", F.explode(tiles))
