"""Planning decisions based on DataFrame size."""

from __future__ import annotations

import re
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

_MIN_SPLIT_BYTES = 4 << 20  # Spark does not create file splits smaller than this
_MIN_BYTES_PER_TASK = 96 << 10


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files without running a job. Non-file sources count as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(index).computeStats().sizeInBytes()))
        for index in range(sources.size())
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def has_small_input(df: DataFrame) -> bool:
    """Return whether the total size of a DataFrame's input files is within the session's broadcast threshold."""
    return get_input_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def is_broadcast_enabled(spark: SparkSession) -> bool:
    return _get_broadcast_threshold(spark) > 0


def plan_has_operator(df: DataFrame, *operators: str) -> bool:
    """Return whether the logical plan contains any of the given operators, such as 'JOIN' or 'AGGREGATE'."""
    patterns = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    plan = df._jdf.queryExecution().analyzed()
    return any(
        plan.containsPattern(patterns.withName(operator)) for operator in operators
    )


def is_known_small(df: DataFrame) -> bool:
    """Return whether a DataFrame has small input and no join that could fan out its rows."""
    return has_small_input(df) and not plan_has_operator(df, "JOIN")


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether a DataFrame fits within `max_bytes`, which defaults to the session's broadcast threshold.

    Unless `is_known_small` is true, this runs a job to estimate the uncompressed size of the rows.
    """
    if not is_broadcast_enabled(df.sparkSession) or is_known_small(df):
        return is_broadcast_enabled(df.sparkSession)
    [(n_bytes,)] = (
        df.select(F.struct("*").alias("row"))
        .agg(F.sum(_estimate_bytes(F.col("row"), df.schema)))
        .collect()
    )
    return (n_bytes or 0) <= (max_bytes or _get_broadcast_threshold(df.sparkSession))


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate how many bytes a value occupies in a row."""
    slot_bytes = F.lit(8).cast("bigint")
    if isinstance(data_type, StructType):
        return reduce(
            add,
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            slot_bytes,
        )
    if isinstance(data_type, (ArrayType, MapType, VariantType)):
        return _estimate_bytes(F.to_json(value), StringType())
    if isinstance(data_type, (StringType, BinaryType)):
        return slot_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    return slot_bytes


def get_max_salts(spark: SparkSession) -> int:
    """Return the maximum number of salts per key, enough to distribute one key evenly across all shuffle partitions."""
    shuffle_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return 4 * int(shuffle_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition a scan that has too few input splits to use all cores, ahead of expensive per-row work.

    Larger scans are returned unchanged, so this adds no shuffle at scale.
    """
    n_bytes = get_input_bytes(df)
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, n_bytes // _MIN_BYTES_PER_TASK
    )
    return (
        df.repartition(n_partitions, *partition_columns)
        if n_partitions > 2 * max(1, n_bytes // _MIN_SPLIT_BYTES)
        else df
    )
