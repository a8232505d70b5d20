"""Row numbers and running totals that never sort a whole group in one task."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tabsheaf.plans.joins import lookup_join
from tabsheaf.plans.scratch import materialize
from tabsheaf.plans.sizing import has_small_input, get_input_bytes, is_known_small

# Positions are grouped into blocks of 2^10. For large inputs, a second level groups those into blocks of 2^14.
BLOCK_BITS = (10, 14)
_SMALL_INPUT_BYTES = 256 << 20
# `monotonically_increasing_id` stores the row index in this many low bits and the partition id in the upper bits.
_INDEX_BITS = 33


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    *,
    weight: Column,
    group: Sequence[str],
    position: str,
) -> DataFrame:
    """Add the exclusive prefix sum of `weight` within each group, ordered by `position`.

    `position` must be an integer that is unique within its group, and `group` must have no nulls. Each
    block of adjacent positions is summed independently, then the block totals are summed recursively.
    """
    n_levels = (
        0
        if has_small_input(df)
        else 1 if get_input_bytes(df) <= _SMALL_INPUT_BYTES else 2
    )
    return _with_blockwise_prefix_sum(
        df, output_col, weight, group, position, BLOCK_BITS[:n_levels]
    )


def _with_blockwise_prefix_sum(
    df: DataFrame,
    output_col: str,
    weight: Column,
    group: Sequence[str],
    position: str,
    block_bits: Sequence[int],
) -> DataFrame:
    if not block_bits:
        return df.withColumn(
            output_col,
            _sum_preceding(weight, Window.partitionBy(*group).orderBy(position)),
        )

    block_col = f"_block_{len(block_bits)}"
    offset_col = f"_start_{len(block_bits)}"
    with_block = df.withColumn(block_col, F.shiftright(position, block_bits[0]))
    totals = with_block.groupBy(*group, block_col).agg(F.sum(weight).alias("_total"))
    offsets = _with_blockwise_prefix_sum(
        totals, offset_col, F.col("_total"), group, block_col, block_bits[1:]
    ).drop("_total")
    local_sums = _with_blockwise_prefix_sum(
        with_block, output_col, weight, [*group, block_col], position, ()
    )
    return (
        local_sums.join(offsets, [*group, block_col])
        .withColumn(output_col, F.col(output_col) + F.col(offset_col))
        .drop(block_col, offset_col)
    )


def index_in_partition(increasing_id: Column) -> Column:
    return increasing_id.bitwiseAND(2**_INDEX_BITS - 1)


def with_increasing_id(
    df: DataFrame, output_col: str, order: Sequence[str | Column], after: int = -1
) -> DataFrame:
    """Sort the rows and add increasing ids above `after`, possibly with gaps. Materialize the result before reuse."""
    return (df.orderBy(*order) if order else df).withColumn(
        output_col, F.monotonically_increasing_id() + (after + 1)
    )


def with_row_number(
    df: DataFrame, output_col: str, order: Sequence[str | Column], after: int = 0
) -> DataFrame:
    """Add consecutive row numbers in the given order, starting at `after` + 1.

    The sorted rows are materialized once. Only the row count of each partition is collected to the driver.
    """
    sorted_df = materialize(with_increasing_id(df, output_col, order))
    partition_id = F.shiftright(output_col, _INDEX_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))),
        initial=after + 1,
    )
    offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        partition_id
    ]
    return sorted_df.withColumn(
        output_col, offset + index_in_partition(F.col(output_col))
    )


def with_sorted_prefix_sum(
    df: DataFrame,
    output_col: str,
    *,
    weight: str,
    order: Sequence[str | Column],
    group: str | None = None,
) -> DataFrame:
    """Add the exclusive prefix sum of `weight` for an arbitrary sort `order`, within each `group` if given.

    The rows are range-partitioned, so a large group, including the null group, spans many partitions.
    Each partition is summed independently, and only the partition totals are combined. `df` is read
    twice because the range boundaries come from a sample.
    """
    partitioned = df.repartitionByRange(*filter(None, [group]), *order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(
        partitioned.withColumn("_group", F.struct(group or F.lit(0)))
    )
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.sum(weight).alias("_total"))
        .select(
            "_group",
            "_range",
            _sum_preceding(
                "_total", Window.partitionBy("_group").orderBy("_range")
            ).alias("_start"),
        )
    )
    local_sums = partitioned.withColumn(
        output_col,
        _sum_preceding(weight, Window.partitionBy("_group", "_range").orderBy(*order)),
    )
    prefix_sums = local_sums.join(offsets, ["_group", "_range"]).withColumn(
        output_col, F.col(output_col) + F.col("_start")
    )
    return prefix_sums.drop("_group", "_range", "_start")


def with_group_offset(
    counts: DataFrame, output_col: str, order: Sequence[str | Column]
) -> DataFrame:
    """Add the total row count of all preceding groups to a `groupBy().count()` result."""
    if is_known_small(counts):
        # One task is enough. The constant partition key only suppresses Spark's unpartitioned window warning.
        return counts.withColumn(
            output_col,
            _sum_preceding(
                "count", Window.partitionBy(F.col("count") < 0).orderBy(*order)
            ),
        )
    return with_sorted_prefix_sum(counts, output_col, weight="count", order=order)


def sort_with_rank(
    df: DataFrame, output_col: str, key: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Sort by `key`, nulls last, and add a rank column in which equal keys have the same rank.

    Ranks are derived from per-key counts, so the rows themselves are sorted only once. `tie_breakers`
    allow the rows of a hot key to be sorted across many tasks.
    """
    rows = materialize(df).withColumn("_key", F.struct(key))
    offsets = with_group_offset(
        rows.groupBy(key).count(), output_col, [F.asc_nulls_last(key)]
    )
    ranks = offsets.select(
        F.struct(key).alias("_key"), (F.col(output_col) + 1).alias(output_col)
    )
    ranked = lookup_join(rows, ranks, ["_key"], spread_by=tie_breakers).drop("_key")
    return ranked.orderBy(F.asc_nulls_last(key), *tie_breakers)


def _sum_preceding(weight: str | Column, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
