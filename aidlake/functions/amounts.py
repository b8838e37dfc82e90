"""Column expressions for parsing, validating and summing monetary amounts."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, replace, translate, when

from aidlake.functions.text import is_full_match

_DIGITS_PATTERN = "[0-9]+(?:_[0-9]+)*+"
_DECIMAL_PATTERN = rf"(?:{_DIGITS_PATTERN}(?:\.(?:{_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})(?:[eE][+-]?{_DIGITS_PATTERN})?"
_NUMBER_PATTERN = f"[+-]?(?:{_DECIMAL_PATTERN}|(?i:inf|infinity|nan))"
_DECIMAL_COMMA_PATTERN = r"-?(?:[0-9]+|[0-9]{1,3}(?:\.[0-9]{3})++),[0-9]{1,2}"


def is_number(text: Column) -> Column:
    """Check whether trimmed text is a number in decimal-point notation, infinity or NaN."""
    return is_full_match(text, _NUMBER_PATTERN)


def parse_amount(text: Column) -> Column:
    """Parse trimmed text as a double, returning 0.0 for null or unparseable text such as '1,5'."""
    number = replace(text, lit("_"), lit("")).try_cast("double")
    # A signed NaN is the only accepted format that fails the cast.
    return when(is_number(text), coalesce(number, lit(math.nan))).otherwise(0.0)


def parse_decimal_comma(text: Column) -> Column:
    """Parse decimal-comma text such as '1234,5' or '1.234,50'; return null for other text."""
    return when(
        is_full_match(text, _DECIMAL_COMMA_PATTERN),
        translate(text, ",.", ".").try_cast("double"),
    )


def is_finite(amount: Column) -> Column:
    """Check whether the amount is finite. False for NaN, which Spark orders above infinity."""
    return F.abs(amount) < math.inf


def is_positive(amount: Column) -> Column:
    """Check whether the amount is finite and greater than zero."""
    return (amount > 0) & (amount < math.inf)


def finite_or_zero(amount: Column) -> Column:
    return when(is_finite(amount), amount).otherwise(0.0)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def round_to_cents(amount: Column | str) -> Column:
    """Round euros to two decimals so floating-point summation order cannot affect comparisons."""
    return F.round(amount, 2)
