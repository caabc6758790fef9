"""Parsers from string columns to typed values. Malformed input yields null and never raises an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PADDING_CHARS = " \t\r"

_JSON_INTEGER_PATTERN = r"\A-?(0|[1-9][0-9]*)\z"
_JSON_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_STARS_PATTERN = r"\A0*([1-4](\.[0-9]+)?|5(\.0+)?)\z"
_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and carriage returns."""
    return F.btrim(text, F.lit(PADDING_CHARS))


def is_blank(text: Column) -> Column:
    return strip(text) == ""


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_json_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse a JSON number that has no decimal point or exponent and fits in ``data_type``."""
    return F.when(text.rlike(_JSON_INTEGER_PATTERN), text.try_cast(data_type))


def parse_json_number(text: Column) -> Column:
    """Parse a JSON number that fits in a double."""
    return F.when(
        text.rlike(_JSON_NUMBER_PATTERN), finite_or_null(text.try_cast("double"))
    )


def parse_decimal(text: Column) -> Column:
    """Trim and parse a finite decimal number. A plain cast would also accept ``4d`` and hexadecimal."""
    stripped = strip(text)
    return F.when(
        stripped.rlike(_DECIMAL_PATTERN), finite_or_null(stripped.try_cast("double"))
    )


def parse_stars(text: Column) -> Column:
    """Trim and parse a star rating, written as a plain decimal from 1 to 5."""
    stripped = strip(text)
    return F.when(stripped.rlike(_STARS_PATTERN), stripped.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD HH:MM:SS`` string as a timestamp without time zone."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
