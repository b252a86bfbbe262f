"""Parsing and aggregation of readings: slash-separated percentages, one per gym area, such as ``57`` or ``40/31/9``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_and,
    coalesce,
    concat,
    floor,
    format_string,
    greatest,
    least,
    lit,
    pmod,
    raise_error,
    rint,
    signum,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    try_add,
    try_divide,
    try_mod,
    try_sum,
    when,
    zeroifnull,
)

from chalkline.functions.columns import ColumnOrName, as_column

# Possessive quantifiers keep the match iterative, so a very long reading cannot overflow the stack.
_NUMBER_PATTERN = r"-?\d++(?:\.\d++)?+"
_DECIMAL_SCALE = 24
_MAX_RESIDUAL = (1 - 1e-12) * 10.0**-_DECIMAL_SCALE

# The two values that scrapers have always emitted for a closed gym.
PLAIN_ZERO_READINGS = ("0", "0/0")


def is_number(text: ColumnOrName) -> Column:
    """Check whether the entire string is ASCII digits with an optional minus sign and fractional part."""
    return as_column(text).rlike(rf"^{_NUMBER_PATTERN}\z")


def is_valid_reading(text: ColumnOrName) -> Column:
    """Check whether the entire string is one or more slash-separated numbers."""
    return as_column(text).rlike(rf"^{_NUMBER_PATTERN}(?:/{_NUMBER_PATTERN})*+\z")


def assert_valid_reading(text: ColumnOrName, row_id: ColumnOrName) -> Column:
    """Return true for a valid reading; raise an error with the row ID and value if it is malformed or null."""
    quoted = coalesce(concat(lit("'"), text, lit("'")), lit("null"))
    message = format_string("row_id %s has the malformed reading %s", row_id, quoted)
    return when(is_valid_reading(text), True).otherwise(raise_error(message))


def is_nonzero(reading: ColumnOrName) -> Column:
    """Check whether any area has nonzero occupancy. Closed gyms and failed scrapes report all zeros."""
    return as_column(reading).rlike("[1-9]")


def is_zero_reading(text: ColumnOrName, plain_only: bool = False) -> Column:
    """Check for an all-zero reading, or with ``plain_only`` for one of ``PLAIN_ZERO_READINGS``; never null."""
    is_zero = (
        as_column(text).isin(*PLAIN_ZERO_READINGS)
        if plain_only
        else ~is_nonzero(text) & is_valid_reading(text)
    )
    return coalesce(is_zero, lit(False))


def split_reading(reading: ColumnOrName) -> Column:
    """Split a reading into an ordered array of per-area strings."""
    return split(reading, "/")


def first_number(reading: ColumnOrName) -> Column:
    """Return the first area's value, which is used as the gym's overall occupancy."""
    return substring_index(reading, "/", 1).try_cast("double")


def mean_number(reading: ColumnOrName) -> Column:
    """Return the mean value across all areas."""
    area_values = split_reading(reading).try_cast("array<double>")
    return aggregate(area_values, lit(0.0), lambda acc, x: acc + x) / size(area_values)


def parse_exact_number(number: ColumnOrName) -> Column:
    """Parse a numeric string into a struct that can be summed with enough precision to detect rounding ties.

    The fields are ``whole`` (the integer part), ``fraction`` (the first 24 decimal places) and ``rest``
    (the residual, as a double). The last two are null if the number has no such digits.
    """
    number = as_column(number)
    prefix = when(number.startswith("-"), "-0.").otherwise("0.")
    decimals = substring_index(number, ".", -1)
    fraction = concat(prefix, substring(decimals, 1, _DECIMAL_SCALE)).try_cast(
        f"decimal({_DECIMAL_SCALE + 2},{_DECIMAL_SCALE})"
    )
    residual = concat(
        prefix, substr(decimals, lit(_DECIMAL_SCALE + 1)), lit(f"e-{_DECIMAL_SCALE}")
    ).try_cast("double")
    # Clamp the residual so that a long run of nines cannot round up to one unit in the last decimal place.
    residual = greatest(least(residual, lit(_MAX_RESIDUAL)), lit(-_MAX_RESIDUAL))
    return struct(
        substring_index(number, ".", 1).try_cast("decimal(38,0)").alias("whole"),
        when(number.contains("."), fraction).alias("fraction"),
        when(number.contains("."), residual).alias("rest"),
    )


def exact_sum(exact_number: ColumnOrName) -> Column:
    """Aggregate ``parse_exact_number`` structs or partial sums by summing each field."""
    integer_part, fraction, residual = (
        as_column(exact_number)[field] for field in ("whole", "fraction", "rest")
    )
    return struct(
        when(bool_and(integer_part.isNotNull()), try_sum(integer_part)).alias("whole"),
        F.sum(fraction).cast(f"decimal(36,{_DECIMAL_SCALE})").alias("fraction"),
        F.sum(residual).alias("rest"),
    )


def rounded_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide an ``exact_sum`` by ``count`` and round to an integer, half to even.

    The result is null if ``count`` is 0 or the mean overflows a 64-bit integer.
    """
    total, count = as_column(total), as_column(count)
    remainder = try_mod(total["whole"], count)
    quotient = try_divide(total["whole"] - remainder, count).try_cast("bigint")
    decimal_remainder = remainder.cast("decimal(12,0)") + zeroifnull(total["fraction"])
    carry = floor(try_divide(decimal_remainder.cast("double"), count))
    midpoint_diff = (
        decimal_remainder - ((carry + 0.5) * count).cast("decimal(14,1)")
    ).cast("double") + zeroifnull(total["rest"])
    floor_mean = try_add(quotient, carry)
    exact_mean = try_add(
        floor_mean, (signum(midpoint_diff) + pmod(floor_mean, lit(2)) > 0).cast("int")
    )
    # Fast path: nearly all totals are small integers, for which floating-point division rounds identically.
    total_double = total["whole"].cast("double")
    is_small_integer = total["fraction"].isNull() & (F.abs(total_double) < 1e15)
    return when(
        is_small_integer, rint(try_divide(total_double, count)).cast("bigint")
    ).otherwise(exact_mean)
