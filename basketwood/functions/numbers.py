"""Expressions for parsing and formatting numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII decimal with an optional sign, decimal point and exponent. The possessive quantifiers
# keep matching linear in the length of the string.
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
PADDED_NUMBER_PATTERN = rf" *+{NUMBER_PATTERN} *+"

_ANCHORED_NUMBER_PATTERN = rf"\A{PADDED_NUMBER_PATTERN}\z"
_SHORT_INTEGER_PATTERN = r"\A[0-9]{1,15}+\z"

# A number starts with a space, sign, decimal point or digit, all of which sort before the colon.
# One comparison therefore rules out nearly all non-numeric strings.
_NUMERIC_STRING_UPPER_BOUND = ":"

_MAX_SIGNIFICANT_DIGITS = 17


def is_finite(value: Column) -> Column:
    """Return true unless the value is infinite or NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def all_finite(values: Column) -> Column:
    """Return true if no element of an array is infinite or NaN."""
    return F.coalesce(
        is_finite(F.array_min(values)) & is_finite(F.array_max(values)), F.lit(True)
    )


def as_number(text: Column) -> Column:
    """Parse a string as a finite double, returning null if it isn't one.

    Leading and trailing spaces are allowed. A plain cast would also accept ``NaN``, ``Infinity``,
    ``1d`` and hexadecimal, which in a data file are far more likely to be categorical values.
    """
    value = (
        F.when(text >= _NUMERIC_STRING_UPPER_BOUND, None)
        .when(text.rlike(_SHORT_INTEGER_PATTERN), text.try_cast("long").cast("double"))
        .when(text.rlike(_ANCHORED_NUMBER_PATTERN), text.try_cast("double"))
    )
    # Checking both bounds explicitly enables subexpression elimination, so Spark parses only once.
    return F.when((value > -math.inf) & (value < math.inf), value)


def is_number(text: Column) -> Column:
    """Return whether ``as_number`` would succeed, or null for null input. Rarely needs a cast."""
    full_check = text.rlike(_ANCHORED_NUMBER_PATTERN) & is_finite(
        text.try_cast("double")
    )
    return (text < _NUMERIC_STRING_UPPER_BOUND) & (
        text.rlike(_SHORT_INTEGER_PATTERN) | full_check
    )


def six_decimals(share: Column) -> Column:
    """Format a value in [0, 1] to six decimal places, using half-even rounding."""
    return F.format_number(share, 6)


def plain_decimal(value: Column) -> Column:
    """Format a double as the shortest decimal string that round-trips, such as 35.0 or 0.0001.

    A cast to string switches to scientific notation outside 0.001 to 10^7, and on Java 17
    sometimes produces more digits than are needed.
    """
    magnitude = F.abs(value)
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(_MAX_SIGNIFICANT_DIGITS - 1)),
        lambda precision: F.printf(F.format_string("%%.%de", precision), magnitude),
    )
    shortest = F.slice(
        F.filter(candidates, lambda x: x.try_cast("double") == magnitude), 1, 1
    )
    sign = F.when(value.cast("string").startswith("-"), "-").otherwise("")
    return F.concat(sign, F.get(F.transform(shortest, _expand_scientific_notation), 0))


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.translate(F.substring_index(scientific, "e", 1), ".", "")
    point_position = F.substring_index(scientific, "e", -1).try_cast("int") + 1
    padded = F.rpad(digits, F.greatest(F.length(digits), point_position + 1), "0")
    at_least_one = F.overlay(padded, F.lit("."), point_position + 1, F.lit(0))
    below_one = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point_position), digits)
    return F.when(point_position > 0, at_least_one).otherwise(below_one)
