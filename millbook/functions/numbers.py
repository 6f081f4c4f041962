"""Exact decimal arithmetic with HALF_UP rounding (ties round away from zero)."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    concat,
    floor,
    greatest,
    least,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    repeat,
    reverse,
    signum,
    substr,
    try_divide,
    when,
)

from millbook.functions import ColumnOrName, as_column

# Data type for a quantity times a price or rate, and for sums of such products.
PRODUCT_TYPE = "decimal(38,8)"

# Plain or scientific notation with a decimal point. Spark's cast would also accept "NaN", "1d" and hexadecimals.
# The capture groups are the integer digits, the fractional digits and the exponent.
_NUMBER_PATTERN = (
    r"\A *[+-]?(?=\.?[0-9])([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))? *\z"
)

# Enough precision for 20 times the unscaled value of a summed quantity.
_STEPS_DIGITS = 30


def or_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def sum_columns(columns: Iterable[ColumnOrName]) -> Column:
    """Sum the columns row-wise, treating nulls as 0."""
    return reduce(operator.add, map(or_zero, columns))


def positive_part(value: ColumnOrName) -> Column:
    """Return ``value`` if it is positive, otherwise 0."""
    return greatest(value, lit(0))


def negative_part(value: ColumnOrName) -> Column:
    """Return ``value`` if it is negative, otherwise 0."""
    return least(value, lit(0))


def whole(value: ColumnOrName) -> Column:
    """Round ``value`` to a bigint. A plain cast would truncate it."""
    return F.round(value).cast("bigint")


def rounded_ratio(
    dividend: ColumnOrName, divisor: ColumnOrName | int, places: int = 0
) -> Column:
    """Divide two integers or decimals, rounding once to ``places``. Return null if the divisor is 0.

    Decimal division already rounds, to as few as six places, so rounding its result can cause a double rounding error.
    Integer division avoids this. The result is a bigint if ``places`` is 0, otherwise a decimal.
    """
    dividend = as_column(dividend)
    divisor = nullif(as_column(divisor), lit(0))
    doubled = call_function("div", dividend * (2 * 10**places), divisor)
    unscaled = call_function("div", doubled, lit(2)) + doubled % 2
    return (
        (unscaled * lit(Decimal(1).scaleb(-places))).cast(f"decimal(28,{places})")
        if places
        else unscaled
    )


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the divisor is 0."""
    return normalize_negative_zero(
        try_divide(
            as_column(dividend).cast("double"), as_column(divisor).cast("double")
        )
    )


def percent(part: ColumnOrName, base: ColumnOrName) -> Column:
    """Return ``100 * part / base`` as a double, or null if ``base`` is 0."""
    return ratio(as_column(part) * 100, base)


def normalize_negative_zero(value: Column) -> Column:
    """Convert -0.0 (e.g. from ``0.0 * -3``) to 0.0 in a double column."""
    return value + 0.0


def exact_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two decimals of scale 4, returning decimal(38,8) without precision loss.

    Spark reduces the product of high-precision decimals to scale 6. Multiplying the integer and fractional parts of
    ``left`` separately keeps each product within 38 digits.
    """
    left = as_column(left).cast("decimal(28,4)")
    right = as_column(right).cast("decimal(28,4)")
    integer = floor(left)
    fraction = (left - integer).cast("decimal(4,4)")
    return (integer * right).cast("decimal(37,8)") + fraction * right


def try_parse_number(text: ColumnOrName) -> Column:
    """Parse ``text`` as a double, ignoring surrounding spaces. Return null if it is not a finite number."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_number(text: ColumnOrName) -> Column:
    """Like ``try_parse_number``, but return 0 instead of null."""
    return or_zero(try_parse_number(text))


def rounded_product(quantity: ColumnOrName, text: ColumnOrName) -> Column:
    """Multiply ``quantity`` (scale 4) by ``parse_number(text)`` exactly, then round once to a bigint.

    With doubles, 100 * 0.145 is slightly below 14.5, and a decimal type would round a long fraction before multiplying.
    The fraction is therefore multiplied digit by digit from right to left, keeping only the carry. A product too large
    for a bigint raises an overflow error.
    """
    integer, fraction, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    quantity = or_zero(quantity)
    number = parse_number(text)
    carry_type = f"decimal({_STEPS_DIGITS},0)"
    multiplier = (F.abs(quantity) * (2 * 10**4)).cast(carry_type)

    # Shift the decimal point left by 4 to offset the 10**4 factor. Zero padding beyond the carry's width has no effect.
    point_pos = length(integer) + or_zero(exponent.try_cast("int")) - 4
    left_pad = least(-point_pos, lit(_STEPS_DIGITS))
    right_pad = point_pos - length(concat(integer, fraction))
    digits = concat(
        repeat(lit("0"), left_pad), integer, fraction, repeat(lit("0"), right_pad)
    )
    int_digits = F.left(digits, point_pos)
    frac_digits = substr(digits, positive_part(point_pos) + 1)

    def update_carry(carry: Column, digit: Column) -> Column:
        return floor(
            (multiplier * digit.cast("decimal(1,0)") + carry) * lit(Decimal("0.1"))
        ).cast(carry_type)

    carry = aggregate(
        regexp_extract_all(reverse(frac_digits), lit("."), 0),
        lit(0).cast(carry_type),
        update_carry,
    )
    doubled = multiplier * concat(lit("0"), int_digits).cast("decimal(38,0)") + carry
    sign = (signum(quantity) * signum(number)).cast("bigint")
    return when(sign == 0, sign).otherwise(
        sign * whole(doubled.cast("decimal(36,0)") * lit(Decimal("0.5")))
    )
