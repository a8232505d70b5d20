"""Helpers to evaluate an expensive expression once and reuse the result.

Spark inlines an expression into every filter, branch and lambda that references it. For parsed JSON
that would mean one parse per reference, or even one per array element.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_materialized_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that downstream filters and projections reuse instead of recomputing."""
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(values)))
