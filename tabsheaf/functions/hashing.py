"""Short hashes that are stable across runs, machines and Spark versions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid bucket start positions in the decimal id. The first digit is heavily skewed, so it is never used.
BUCKET_STARTS = range(2, 7)


def hash_id(text: Column) -> Column:
    """Return a 28-bit id from the first seven hex digits of the text's SHA-1, or 0 for ''. Collisions are possible."""
    return F.when(text == "", 0).otherwise(
        F.conv(F.substring(F.sha1(text), 1, 7), 16, 10).cast("int")
    )


def hash_bucket(text: Column, digits: int = 2, start: int = 2) -> Column:
    """Return a bucket label of up to `digits` digits from the decimal `hash_id`, with no leading zero.

    The label begins at position `start`, skipping leading zeros. It is null if all remaining valid
    start positions hold zeros, or if the arguments are out of range. An empty string maps to '0'.
    """
    if digits < 1 or start not in BUCKET_STARTS:
        return F.lit(None).cast("string")
    id_suffix = F.substr(hash_id(text).cast("string"), F.lit(start))
    label = F.substring(
        F.regexp_replace(id_suffix, rf"\A0{{0,{BUCKET_STARTS[-1] - start}}}", ""),
        1,
        digits,
    )
    return F.when(~label.startswith("0"), F.when(text == "", "0").otherwise(label))
