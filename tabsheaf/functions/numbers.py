"""Column functions for rounding, percentages and number formatting."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabsheaf.functions.binding import let

# Size label units, in powers of 1024. A unit is used while the rounded value is below the threshold.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")
SIZE_UNIT_THRESHOLD = 10240

PERCENT_DIGITS = 18
# Just below 2^63, with a margin for floating-point error when comparing doubles.
MAX_WHOLE_PERCENT = 9.22337203685477e18


def quotient(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def round_decimal(value: Column, digits: int = 0, mode: str = "dec") -> Column:
    """Round a float's shortest decimal representation half away from zero. Any mode but 'dec' returns NaN."""
    return F.round(value, digits) if mode == "dec" else F.lit(math.nan)


def percent(
    part: Column, total: Column, digits: int | None = None, null_as_zero: bool = True
) -> Column:
    """Compute 100 * part / total as a double, handling nulls and division by zero.

    A null operand returns 0 (or null), a zero part returns 0 and a zero total returns infinity. With
    `digits`, the exact quotient is rounded half away from zero.
    """
    percentage = part.cast("double") * 100 / total.cast("double")
    if digits is not None and 0 <= digits < PERCENT_DIGITS:
        percentage = F.coalesce(
            F.round(_truncated_percent(part, total), digits).cast("double"),
            F.round(percentage, digits),
        )
    return (
        F.when(part.isNull() | total.isNull(), F.lit(0.0 if null_as_zero else None))
        .when(part == 0, 0.0)
        .when(total == 0, math.inf)
        .otherwise(percentage)
    )


def percent_int(part: Column, total: Column) -> Column:
    """Return `percent` rounded to an integer; null if the result is infinite or overflows 64 bits."""
    exact = F.round(_truncated_percent(part, total))
    return F.coalesce(
        exact, F.round(percent(part, total)).try_cast("decimal(21,0)")
    ).try_cast("bigint")


def _truncated_percent(part: Column, total: Column) -> Column:
    """The exact percentage, cut after `PERCENT_DIGITS` decimals, for operands anywhere in the range of decimal(38,18).

    Decimal division rounds its result, and rounding that again can go the wrong way, whereas a cut
    quotient decides every half correctly. It is found by quotient and remainder. Moving the divisor's
    point, unlike multiplying the dividend, cannot overflow. Null if the whole part exceeds 64 bits.
    """
    dividend = part.try_cast("decimal(38,18)")
    divisor_text = decimal_text(total.try_cast("decimal(38,18)"))
    one_percent, fraction_unit = (
        F.concat(divisor_text, F.lit(f"e-{n}")).cast(f"decimal(38,{18 + n})")
        for n in (2, 20)
    )
    fraction_digits = quotient(dividend % one_percent, fraction_unit).cast(
        "decimal(18,0)"
    )
    truncated = quotient(dividend, one_percent).cast("decimal(19,0)") + (
        fraction_digits * F.lit(Decimal("1e-18"))
    ).cast("decimal(18,18)")
    return F.when(
        F.abs(dividend.cast("double"))
        < F.abs(one_percent.cast("double")) * MAX_WHOLE_PERCENT,
        truncated,
    )


def size_label(n_bytes: Column) -> Column:
    """Format a byte count as a human-readable size such as '10 kB'."""
    labels = []
    for power, unit in enumerate(SIZE_UNITS):
        rounded = F.shiftright(n_bytes.cast("bigint") + 1024**power // 2, 10 * power)
        label = F.concat(rounded.cast("string"), F.lit(f" {unit}"))
        labels.append(
            label
            if unit == SIZE_UNITS[-1]
            else F.when(rounded < SIZE_UNIT_THRESHOLD, label)
        )
    return F.coalesce(*labels)


def decimal_text(value: Column) -> Column:
    """Format a decimal in its shortest plain notation, with no exponent or trailing fractional zeros."""
    return F.to_json(value.cast("variant"))


def float_text(value: Column) -> Column:
    """Format a finite double as the shortest plain decimal string that round-trips to the same value."""
    return let(value, _format_float)


def _format_float(value: Column) -> Column:
    # Outside these bounds Spark formats doubles in scientific notation, sometimes with a redundant digit.
    uses_plain_notation = (F.abs(value) >= 1e-3) & (F.abs(value) < 1e7)
    candidates = [
        F.format_string(f"%.{decimals}e", F.abs(value)) for decimals in (14, 15, 16)
    ]
    shortest = F.coalesce(
        *[
            F.when(text.cast("double") == F.abs(value), text)
            for text in candidates[:-1]
        ],
        candidates[-1],
    )
    return (
        F.when(value == 0, "0")
        .when(uses_plain_notation, F.regexp_replace(value.cast("string"), r"\.0$", ""))
        .when(
            value.isNotNull(),
            F.concat(
                F.when(value < 0, "-").otherwise(""),
                let(shortest, _expand_scientific_notation),
            ),
        )
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    """Rewrite 'd.ddde±xx' as a plain decimal."""
    digits = F.regexp_replace(scientific, r"\.|0*e.*", "")
    n_integer_digits = F.substring_index(scientific, "e", -1).cast("int") + 1
    return (
        F.when(
            n_integer_digits <= 0,
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -n_integer_digits), digits),
        )
        .when(
            n_integer_digits >= F.length(digits), F.rpad(digits, n_integer_digits, "0")
        )
        .otherwise(F.overlay(digits, F.lit("."), n_integer_digits + 1, 0))
    )
