"""Numeric cleaning and parsing. Missing values are always represented as null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")

# Plain decimal or scientific notation in ASCII digits, with optional spaces around it.
NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def is_infinite(value: Column) -> Column:
    """Check for positive or negative infinity. NaN and null return false."""
    return F.abs(value).eqNullSafe(INFINITY)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < INFINITY, value)


def normalize_float(value: Column) -> Column:
    """Apply `finite_or_null` and convert -0.0 to 0.0, so that equal values have the same binary representation."""
    return finite_or_null(value) + 0.0


def is_number(text: Column) -> Column:
    """Check whether the whole string is a number. Unlike a cast, this rejects 'inf', '1d' and '0x1p3'."""
    return text.rlike(NUMBER_PATTERN)


def is_integer(text: Column) -> Column:
    """Check whether the whole string is an integer that fits in 64 bits."""
    return text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def parse_number(text: Column) -> Column:
    """Parse a string to the nearest double, returning null if it is not numeric or overflows."""
    return F.when(is_number(text), finite_or_null(text.try_cast("double")))


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two row counts as decimals, since a bigint product overflows at about three billion rows."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")
