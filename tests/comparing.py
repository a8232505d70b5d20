"""Assertions for comparing query results as multisets of rows and checking their schemas."""

from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_RESULT_TYPES = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_types.txt").read_text().splitlines()
)


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return tuple(sorted(map(_normalize_value, value.items())))
    return f"{value:.12g}" if isinstance(value, float) else value


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order. Floats are compared to 12 significant digits, and -0.0 differs from 0.0."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    unexpected, missing = (
        sorted(rows.elements(), key=repr)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert not (
        unexpected or missing
    ), f"{len(unexpected)} unexpected: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_result_types(query_name, result_df):
    """Assert that the result has the expected schema. Column names, order and types are part of a query's interface."""
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(_RESULT_TYPES[query_name]).simpleString()
    )
