import math
import random
import re
import struct
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tabsheaf.functions import bags, cells, hashing, names, numbers, ranges, text
from tabsheaf.functions.csv_cells import split_cells
from tabsheaf.functions.field_types import as_number
from tabsheaf.functions.json_text import element_texts
from tabsheaf.functions.sql import register_functions
from tests.brute_force import catalog, columns, values


def evaluate(spark, column_fn, inputs, data_type="string"):
    """Apply a column function to each input and return the results in input order."""
    result_df = spark.createDataFrame(
        [[value] for value in inputs], f"value {data_type}"
    ).select(column_fn(F.col("value")))
    return [row[0] for row in result_df.collect()]


def evaluate_scalar(spark, column):
    return spark.range(1).select(column).first()[0]


def make_random_texts(alphabet, count=400):
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(count)]


def test_normalize_term_matches_reference_on_random_punctuation(spark):
    texts = make_random_texts("aÉ  \t\n-–.'|,(\"_ ")
    assert evaluate(spark, text.normalize_term, texts) == list(map(values.term, texts))


def test_normalize_term_supports_custom_separators_and_max_length(spark):
    assert (
        evaluate_scalar(
            spark, text.normalize_term(F.lit(" São Paulo\n"), word_separator="_")
        )
        == "são_paulo"
    )
    assert (
        evaluate_scalar(
            spark,
            text.normalize_term(
                F.lit("A b/C d"), "$", max_length=5, term_separator="\\"
            ),
        )
        == "a$b\\c"
    )


@pytest.mark.parametrize("separator", [",", "|", "\t", "::", "\\"])
def test_split_cells_round_trips_quoted_values(spark, separator):
    rng = random.Random(2)
    texts = [None, *make_random_texts(f'ab "\n{separator}', 50)]
    rows = [rng.choices(texts, k=rng.randint(1, 4)) for _ in range(200)] + [
        ["x" * 100_000 + '"' * 50_000],
        ["a", None],
    ]

    def serialize_cell(cell):
        return (
            ""
            if cell is None
            else cell if cell.isalpha() else '"' + cell.replace('"', '""') + '"'
        )

    records = [separator.join(map(serialize_cell, row)) for row in rows]
    assert (
        evaluate(spark, lambda record: split_cells(record, F.lit(separator)), records)
        == rows
    )


def test_float_text_round_trips_without_scientific_notation(spark):
    rng = random.Random(3)
    doubles = [
        value
        for value in struct.unpack("500d", rng.randbytes(4000))
        if math.isfinite(value)
    ]
    texts = evaluate(spark, numbers.float_text, doubles, "double")
    assert list(map(float, texts)) == doubles
    assert set("".join(texts)) <= set("-.0123456789")
    short_repr_doubles = [2e23, 1e7, 1.5e-9, 0.001, 100.0]
    assert evaluate(spark, numbers.float_text, short_repr_doubles, "double") == [
        values.format_decimal(Decimal(repr(value))) for value in short_repr_doubles
    ]


def test_element_texts_preserves_precision_and_rejects_invalid_json(spark):
    elements = [
        "0." + "123456789" * 9,
        '{"b":1,"a":["\\"],"]}',
        "null",
        "[" * 5 + "]" * 5,
    ]
    deeply_nested_json = "[" * 30 + "]" * 30
    cases = {
        f"[{','.join(elements)}]": elements,
        f"[1,{deeply_nested_json}]": ["1", deeply_nested_json],
        "[ [1, 2] ]": ["[1,2]"],
        "[]": [],
    }
    cases |= dict.fromkeys(["[a]", "[[1,,2]]", "[1", "{}", '"[1]"', None])
    assert evaluate(spark, element_texts, cases) == list(cases.values())


def test_as_number_handles_extreme_exponents_without_hanging(spark):
    assert evaluate(
        spark, as_number, ["1e-999999999", "1e999999999", "0e999999999"]
    ) == [0, None, 0]


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        ("1", "3", 33.33),
        ("0", "0", 0),
        ("-1", "0", math.inf),
        (None, "5", 0),
        ("-1", "800", -0.13),
        ("0.000049999999999999", "1", 0),
        ("10049999999999.9999", "1e15", 1.0),
        (
            "1004999999999999999.999999999999999999",
            "-99999999999999999999.999999999999999999",
            -1.0,
        ),
    ],
)
def test_percent_rounds_exact_quotient(spark, part, whole, expected):
    operands = [F.lit(value).cast("decimal(38,18)") for value in (part, whole)]
    assert evaluate_scalar(spark, numbers.percent(*operands, digits=2)) == expected


def test_percentages_are_exact_across_full_decimal_range(spark):
    rng, rows = random.Random(4), []
    for _ in range(300):
        denominator = (
            rng.choice([1, -1]) * rng.randrange(1, 10 ** rng.randint(1, 33)) * 20_000
        )
        near_tie_numerator = denominator // 20_000 * rng.choice([1, 100]) * (
            2 * rng.randrange(-200, 200) + 1
        ) + rng.randint(-1, 1)
        rows.append((near_tie_numerator, denominator))
    decimals = [[Decimal(f"{n}e-18") for n in row] for row in rows]
    df = spark.createDataFrame(decimals, "a decimal(38,18), b decimal(38,18)")
    a = F.col("a")
    b = F.col("b")
    register_functions(spark, ["safe_percent", "safe_percent_int"])
    rounded = [
        [
            columns.round_half_away_from_zero(Fraction(100 * a, b), digits)
            for digits in (2, 0)
        ]
        for a, b in rows
    ]
    expected = [
        (float(decimal_percent), int(integer_percent))
        for decimal_percent, integer_percent in rounded
    ]
    assert (
        df.select(numbers.percent(a, b, 2), numbers.percent_int(a, b)).collect()
        == expected
    )
    assert (
        df.selectExpr("safe_percent(a, b, 2)", "safe_percent_int(a, b)").collect()
        == expected
    )
    assert spark.sql("select safe_percent(1, 3, 2)").first()[0] == 33.33


def test_unknown_rounding_mode_returns_nan(spark):
    assert math.isnan(
        evaluate_scalar(spark, numbers.round_decimal(F.lit(1.5), mode="hex"))
    )


def test_size_label_matches_reference_at_unit_boundaries(spark):
    sizes = [0, 2**62] + [
        10240 * 1024**exponent - 1024**exponent // 2 + offset
        for exponent in range(5)
        for offset in (-1, 0)
    ]
    assert evaluate(spark, numbers.size_label, sizes, "bigint") == list(
        map(catalog.size_label, sizes)
    )


def test_hashes_match_known_values(spark):
    assert evaluate(spark, hashing.hash_id, ["abc", "", None]) == [177837027, 0, None]
    assert evaluate(spark, hashing.hash_bucket, ["abc", "", None]) == ["77", "0", None]


@pytest.mark.parametrize(("digits", "start"), [(1, 2), (3, 4), (2, 6)])
def test_hash_bucket_options(spark, digits, start):
    words = list(map(str, range(2000)))
    expected = [columns.compute_bucket(word, digits, start) for word in words]
    assert (
        evaluate(spark, lambda word: hashing.hash_bucket(word, digits, start), words)
        == expected
    )


def test_hash_bucket_is_null_for_options_out_of_range(spark):
    assert (
        evaluate_scalar(
            spark,
            F.coalesce(
                hashing.hash_bucket(F.lit("a"), 0),
                hashing.hash_bucket(F.lit("a"), 2, 7),
            ),
        )
        is None
    )


def test_formatted_ranges_round_trip(spark):
    lo, hi = F.lit(1000000), F.lit(6000000)
    assert evaluate_scalar(spark, ranges.parse_ranges(ranges.format_range(lo, hi))) == [
        (1000000, 6000000)
    ]
    assert (
        evaluate_scalar(spark, ranges.format_range(lo, hi, half_open=True))
        == "[1000000 6000000)"
    )


def test_slice_sum_bounds(spark):
    row = F.parse_json(F.lit('[1,null,"2.5",4]'))
    sums = [
        cells.slice_sum_float(row, *bounds)
        for bounds in [(1, 2), (0, None), (0, -1), (3, 2)]
    ]
    assert evaluate_scalar(spark, F.array(*sums)) == [2.5, 7.5, 7.5, 0]
    with pytest.raises(ValueError):
        cells.slice_sum_int(row, -1)
