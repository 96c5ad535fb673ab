"""Numeric parsing and percentage calculations with exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartmill.functions.text import strip

_NUMBER_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def parse_number(text: Column) -> Column:
    """Parse a numeric string as a double, allowing surrounding whitespace and exponents.

    Any other input, including NaN, returns null.
    """
    trimmed = strip(text)
    return F.when(trimmed.rlike(_NUMBER_PATTERN), trimmed.try_cast("double"))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded percentage, or null if the denominator is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def rounded_percentage(
    numerator: Column, denominator: Column, half_even: bool = False
) -> Column:
    """Return the percentage of two counts to one decimal place, rounding half up unless `half_even` is set."""
    scaled_numerator = numerator * 2000 + denominator
    tenths = integer_divide(scaled_numerator, denominator * 2)
    if half_even:
        tenths = F.when(
            scaled_numerator % (denominator * 2) == 0, tenths - tenths % 2
        ).otherwise(tenths)
    return tenths / 10.0
