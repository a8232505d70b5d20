"""Backfill by replaying an existing table through a streaming job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tabsheaf.plans.scratch import new_scratch_dir

MAX_BYTES_PER_BATCH = 256 << 30


def backfill(
    source_df: DataFrame, job: Callable[[DataFrame], DataStreamWriter], n_runs: int = 3
) -> None:
    """Write all rows of a Parquet table to a staging directory in `n_runs` increments, running the job after each.

    The job stops when it has caught up and restarts from its checkpoint, as a scheduled job would.
    """
    spark = source_df.sparkSession
    staging_dir = new_scratch_dir(spark, "inbox")
    hash_bucket = F.pmod(F.xxhash64("_metadata.row_index"), F.lit(n_runs))
    reader = spark.readStream.schema(source_df.schema).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    for run in range(n_runs):
        source_df.where(hash_bucket == run).write.mode("append").parquet(
            staging_dir.path
        )
        job(reader.parquet(staging_dir.path)).trigger(
            availableNow=True
        ).start().awaitTermination()
    staging_dir.remove()
