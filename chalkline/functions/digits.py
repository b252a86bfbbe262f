"""Arithmetic on arbitrary-length integers stored as digit strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    floor,
    greatest,
    least,
    length,
    lit,
    lpad,
    ltrim,
    regexp_replace,
    reverse,
    rint,
    split,
    try_divide,
    try_mod,
    when,
    zip_with,
)

from chalkline.functions.columns import bind_once

_MAX_DECIMAL_DIGITS = 36
_MAX_DOUBLE_DIGITS = 300
# Up to this value, the floating-point error of the estimate is below 0.5.
_MAX_ESTIMATE = 1e14


def normalize_integer_string(text: Column) -> Column:
    """Strip the plus sign and leading zeros from an integer string; return ``0`` for zero or invalid input."""
    normalized = regexp_replace(text, r"^\+?(-?)0*+", "$1")
    return when(text.rlike(r"^[+-]?0*+\d++\z"), normalized).otherwise("0")


def to_scaled_doubles(first: Column, second: Column) -> list[Column]:
    """Cast two digit strings to doubles, scaling both down by the same power of ten if needed to avoid overflow."""
    max_digits = greatest(
        *(length(ltrim(digits, lit("0"))) for digits in (first, second))
    )
    exponent = least(_MAX_DOUBLE_DIGITS - max_digits, lit(0)).cast("string")
    return [
        concat(digits, lit("e"), exponent).try_cast("double")
        for digits in (first, second)
    ]


def floor_percent(part: Column, total: Column) -> Column:
    """Compute ``floor(100 * part / total)``; null if ``total`` is 0 or either input is not a digit string.

    Values that overflow a decimal are divided as doubles, and the estimate is corrected
    by long multiplication. In that case, a result above 10 ** 14 is null.
    """
    scaled_part = concat(part, lit("00"))
    dividend, divisor = (
        number.try_cast(f"decimal({_MAX_DECIMAL_DIGITS + 2},0)")
        for number in (scaled_part, total)
    )
    # Subtract the remainder first so that the division is exact.
    decimal_quotient = try_divide(
        dividend - try_mod(dividend, divisor), divisor
    ).try_cast("decimal(38,0)")

    width = greatest(length(scaled_part), length(total))
    padded = [lpad(number, width, "0") for number in (scaled_part, total)]
    estimate = rint(
        try_divide(*(concat(lit("0."), number).try_cast("double") for number in padded))
    )

    def correct_estimate(quotient: Column) -> Column:
        digits = (
            split(reverse(number), "").try_cast("array<bigint>") for number in padded
        )
        digit_diffs = zip_with(
            *digits,
            lambda dividend_digit, divisor_digit: dividend_digit
            - quotient * divisor_digit,
        )
        carry = aggregate(
            digit_diffs,
            lit(0).cast("bigint"),
            lambda acc, diff: floor((acc + diff) / 10),
        )
        return quotient - (carry < 0).cast("int")

    return coalesce(
        decimal_quotient,
        bind_once(
            when(estimate <= _MAX_ESTIMATE, estimate.try_cast("bigint")),
            correct_estimate,
        ),
    )
