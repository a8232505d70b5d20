"""Parse and format integer range lists, such as the postal codes '[01000-000 05999-999] [08000-000 08499-999]'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabsheaf.functions.binding import let

RANGES_SCHEMA = "array<struct<lo:int,hi:int>>"

RANGE_PATTERN = r"\[([0-9]++) ([0-9]++)\]"
RANGE_LIST_PATTERN = rf"\A{RANGE_PATTERN}(?: {RANGE_PATTERN})*+\z"
INT_MAX = 2**31 - 1


def parse_ranges(text: Column) -> Column:
    """Parse a list of inclusive ranges into half-open ranges (`RANGES_SCHEMA`); null if any part is invalid.

    Hyphens are stripped as formatting, so bounds cannot be negative.
    """
    cleaned = F.replace(text, F.lit("-"))
    starts, ends = (
        F.regexp_extract_all(cleaned, F.lit(RANGE_PATTERN), group).try_cast(
            "array<int>"
        )
        for group in (1, 2)
    )
    bounds = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(
            start.alias("lo"), (end.cast("bigint") + 1).alias("hi")
        ),
    )

    def cast_if_valid(ranges: Column) -> Column:
        all_valid = F.forall(
            ranges, lambda r: (r["lo"] < r["hi"]) & (r["hi"] <= INT_MAX)
        )
        return F.when(all_valid, ranges.cast(RANGES_SCHEMA))

    return F.when(cleaned.rlike(RANGE_LIST_PATTERN), let(bounds, cast_if_valid))


def format_range(lo: Column, hi: Column, half_open: bool = False) -> Column:
    """Format a half-open range as inclusive '[first last]', which `parse_ranges` accepts, or as '[lo hi)'."""
    return (
        F.format_string("[%d %d)", lo, hi)
        if half_open
        else F.format_string("[%d %d]", lo, hi - 1)
    )


def postal_code(text: Column) -> Column:
    """Parse a postal code of one to nine digits, ignoring hyphens, into the integer used in range lists."""
    cleaned = F.replace(text, F.lit("-"))
    return F.when(cleaned.rlike(r"\A[0-9]{1,9}\z"), cleaned.cast("int"))
