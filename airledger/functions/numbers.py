"""Parse numbers from loosely typed text and cast them to decimal types."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNSIGNED_DECIMAL = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_LEADING_NUMBER_PATTERN = (
    rf"^\p{{IsWhite_Space}}*+([+-]?(?:Infinity|{_UNSIGNED_DECIMAL}))"
)
_STRICT_NUMBER_PATTERN = rf"^[+-]?{_UNSIGNED_DECIMAL}\z"


def parse_leading_number(text: Column) -> Column:
    """Parse the longest numeric prefix, or return null: ``12.5ppm`` gives 12.5 and ``1,5`` gives 1."""
    matches = F.regexp_extract_all(text, F.lit(_LEADING_NUMBER_PATTERN), 1)
    return F.get(matches, 0).cast("double")


def parse_strict_number(text: Column) -> Column:
    """Parse the text as a double, or return null unless the entire string is a decimal number."""
    return F.when(text.rlike(_STRICT_NUMBER_PATTERN), text.try_cast("double"))


def parse_unsigned_integer(text: Column) -> Column:
    """Parse a string of ASCII digits as a bigint. Return null for any other text or on overflow."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def zero_to_null(value: Column) -> Column:
    return F.when(value != 0, value)


def positive_or_null(value: Column) -> Column:
    """Replace non-positive values with null so that aggregates ignore them."""
    return F.when(value > 0, value)


def to_decimal(value: Column, decimal_type: str) -> Column:
    """Round a double's shortest decimal form half away from zero, so 1.005 gives 1.01. Return null on overflow."""
    return value.try_cast(decimal_type)


def overflows_decimal(value: Column, decimal_type: str) -> Column:
    """Check with a single comparison whether `to_decimal` would overflow. Return null for null input."""
    precision, scale = map(int, re.findall("[0-9]+", decimal_type))
    return F.abs(value) >= (10**precision - 0.5) / 10**scale
