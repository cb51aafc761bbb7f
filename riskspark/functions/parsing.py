"""Strict parsers for string columns. Each returns null for invalid input.

Spark's casts alone are too lenient for financial data: they trim whitespace and accept `1d`,
`Infinity` or a bare year. Input is therefore validated by regex, and the cast only converts it.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"\A[+-]?\d++\z"
DECIMAL_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
# Zero, or a number with at most ten significant digits and a two-digit exponent. A double
# represents these precisely enough to check whether they are integers.
_LOW_PRECISION_NUMBER = (
    r"\A[+-]?[0.]*+(?:[eE].*+|(?:\d\.?){0,10}+[0.]*+(?:[eE][+-]?0*+\d{0,2})?)\z"
)
# An ISO 8601 date and time (capture group 1), followed by an optional UTC offset.
ISO_TIMESTAMP = (
    r"\A((?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_NUMBER) & (F.abs(number) < math.inf), number)


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer written as digits with an optional sign."""
    return F.when(text.rlike(INTEGER), text.try_cast("int"))


def parse_whole_number(text: Column) -> Column:
    """Parse a 32-bit integer in any decimal notation, such as `1`, `1.0` or `1e2`."""
    number = text.try_cast("double")
    is_whole = (
        text.rlike(DECIMAL_NUMBER)
        & text.rlike(_LOW_PRECISION_NUMBER)
        & (number == F.rint(number))
    )
    return F.when(text.isin("0", "1") | is_whole, number.try_cast("int"))


def parse_wall_clock(text: Column) -> Column:
    """Parse an ISO timestamp as `timestamp_ntz`, discarding any UTC offset without conversion."""
    return F.regexp_extract(text, ISO_TIMESTAMP, 1).try_cast("timestamp_ntz")
