"""Test that jobs preserve values that exceed the limits of Spark's JSON parsers. All test data is synthetic."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tabsheaf.functions.field_types import as_array, to_typed_json
from tabsheaf.functions.json_text import (
    exact_json,
    parse_exact,
    parse_stored,
    read_json,
)
from tabsheaf.jobs.merge import copy_to_new, merge_into
from tabsheaf.operators.rows import get_raw_rows, rows_as_objects
from tabsheaf.operators.validation import find_duplicate_keys, build_key_strings
from tests.awkward import descriptor
from tests.comparing import assert_same_rows
from tests.small_stores import make_store

HIGH_PRECISION_NUMBERS = [
    "1234567890" * 4,
    "1234567890" * 3 + "1234567891",
    "-0." + "7" * 39,
    "9" * 1100,
]


@pytest.fixture
def long_numbers(spark, tmp_path):
    rows = [
        f'[{number},{{"n":[{number}],"s":"\\"{number}"}}]'
        for number in HIGH_PRECISION_NUMBERS
    ]
    return make_store(
        spark,
        tmp_path,
        numbers=(
            "tab-aoa",
            descriptor("id,more", primaryKey="id"),
            [f"[{','.join(rows[:3])}]", f"[{rows[3]}]"],
        ),
        objects=("tab-1opr", descriptor("k,v"), []),
    )


def test_merges_preserve_numeric_precision(long_numbers):
    store = long_numbers
    original_rows = long_numbers.view("numbers").collect()
    assert_same_rows(
        store.view(copy_to_new(store, ["numbers"], "copy")),
        [(*row, "numbers") for row in original_rows],
    )
    merge_into(store, ["numbers"], "objects")
    stored_df = get_raw_rows(store.chunks, store.dataset("objects")).select("row_json")
    assert_same_rows(
        stored_df,
        [
            [f'{{"k":{number},"v":{nested_json}}}']
            for number, nested_json in original_rows
        ],
    )


def test_cell_json_parses_losslessly_and_requires_single_value(spark):
    cases = {
        f"[ {HIGH_PRECISION_NUMBERS[0]}, [{HIGH_PRECISION_NUMBERS[3]}], {HIGH_PRECISION_NUMBERS[2]}000, {HIGH_PRECISION_NUMBERS[0]}.00 ]": [
            HIGH_PRECISION_NUMBERS[0],
            f"[{HIGH_PRECISION_NUMBERS[3]}]",
            HIGH_PRECISION_NUMBERS[2],
            HIGH_PRECISION_NUMBERS[0],
        ],
        **dict.fromkeys(
            [
                '[1],"x":2',
                "[1]}] junk",
                "[1]} junk",
                "[1]] junk",
                "[1],2",
                "[1] [2]",
                "",
            ]
        ),
        f"[0{HIGH_PRECISION_NUMBERS[0]}]": None,
    }
    df = spark.createDataFrame([[text] for text in cases], "text string")
    text_col = F.col("text")
    rows = df.select(
        as_array(text_col),
        to_typed_json(text_col, "array"),
        read_json(text_col, "array<int>"),
    ).collect()
    assert (
        [row[0] for row in rows]
        == [row[1] and json.loads(row[1]) for row in rows]
        == list(cases.values())
    )
    assert [row[2] for row in rows[1:]] == [None] * (len(cases) - 1)
    serialized_col = to_typed_json(
        F.lit(f'{{"b": {HIGH_PRECISION_NUMBERS[3]}, "a": 1.50}}'), "object"
    )
    assert (
        spark.range(1).select(serialized_col).first()[0]
        == f'{{"a":1.5,"b":{HIGH_PRECISION_NUMBERS[3]}}}'
    )


def test_parse_stored_matches_parse_exact(spark):
    """Compare the parsers, padding inputs so that numbers of about 38 digits span the parser's buffer boundary."""
    numbers = [
        f"{prefix}{'7' * n_digits}"
        for prefix in ("", "-", "0.", "-0.0", "12.")
        for n_digits in range(34, 42)
    ]
    compact_texts = [
        f'["{"x" * padding}",{number}]'
        for number in numbers
        for padding in (0, 3960, 3975, 3994, 3995)
    ]
    edge_cases = [
        "[1] junk",
        "[1],2",
        "[1]] junk",
        "1,2",
        " [1]",
        "[1",
        "[1,[2]",
        "[01]",
        "[NaN]",
        "['a']",
        "[1,]",
        "{a:1}",
    ]
    edge_cases += [
        '["\t"]',
        '["\\q"]',
        "[1e400,1E2,-0,1.50]",
        '{"é":"😀\\ud83d\\ude00"}',
        "[]",
        "{}",
        "null",
        "",
        None,
    ]
    df = spark.createDataFrame(
        [[text] for text in compact_texts + edge_cases], "text string"
    )
    text_col = F.col("text")
    stored_results, exact_results = zip(
        *df.select(
            exact_json(parse_stored(text_col)), exact_json(parse_exact(text_col))
        ).collect()
    )
    assert (
        stored_results == exact_results
        and list(stored_results[: len(compact_texts)]) == compact_texts
    )


def test_too_deeply_nested_json_raises_instead_of_reading_as_empty(spark, tmp_path):
    deeply_nested_json = "[" * 1500 + "]" * 1500
    store = make_store(
        spark,
        tmp_path,
        deep=("tab-aoa", descriptor("a"), [f"[[1],{deeply_nested_json}]"]),
        cut=("tab-aoa", descriptor("a"), ["[[1],"]),
    )
    assert store.view("cut").collect() == []
    with pytest.raises(PySparkException, match="too deep"):
        store.view("deep").collect()
