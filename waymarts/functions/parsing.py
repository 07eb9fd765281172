"""Parsers for manually entered text. Each returns null for invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, translate, try_reflect, when

_INTEGER = r"^\s*[+-]?\d+\s*$"
_DECIMAL = r"^\s*[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?\s*$"

# Time zone IDs that Java accepts but are not IANA names, and vice versa.
_JAVA_ONLY_ZONES = r"^([+-]|UTC?[+-]|GMT[+-](?!0$)|UT$|Z$|SystemV/)"
_IANA_ONLY_ZONES = ("EST", "HST", "MST")


def parse_integer(text: Column) -> Column:
    """Parse an integer, allowing surrounding whitespace."""
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a double that uses either a comma or a point as the decimal separator."""
    return when(text.rlike(_DECIMAL), translate(text, ",", ".").try_cast("double"))


def parse_timezone(text: Column) -> Column:
    """Parse an IANA time zone name that Spark supports. Others would fail a later conversion."""
    is_java_zone = try_reflect(lit("java.time.ZoneId"), lit("of"), text).isNotNull()
    return when(
        (is_java_zone & ~text.rlike(_JAVA_ONLY_ZONES)) | text.isin(*_IANA_ONLY_ZONES),
        text,
    )
