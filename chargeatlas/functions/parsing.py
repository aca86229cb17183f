"""Parsers for numbers, dates and timestamps. Malformed input returns null instead of raising.

Spark's casts are more lenient than the source formats: they accept ``2024`` as a date and ``1d``
as a number. Each format is therefore validated before casting. Leading and trailing spaces are
ignored, and results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, rtrim, when

from chargeatlas.functions.columns import ColumnOrName, as_column

_INTEGER = r"[+-]?\d++"
# A character check is enough: within this set, the cast accepts exactly the valid decimals.
_DECIMAL = r"[0-9.eE+-]++"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d(?:\.\d++)?"
_OFFSET = r"[+-]\d\d:\d\d"


def _matches_format(text: Column, pattern: str) -> Column:
    return (text != "") & text.rlike(rf"\A *+{pattern} *+\z")


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer that fits in ``data_type``."""
    text = as_column(text)
    return when(_matches_format(text, _INTEGER), text.try_cast(data_type))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a number with optional sign, decimal point and exponent. Its range is not checked."""
    text = as_column(text)
    return when(_matches_format(text, _DECIMAL), text.try_cast("double"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    text = as_column(text)
    return when(_matches_format(text, _DATE), text.try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp with an optional ``Z``, `` UTC`` or offset suffix, defaulting to UTC."""
    text = as_column(text)
    datetime_pattern = f"{_DATE}[ T]{_TIME}"
    return (
        when(_matches_format(text, f"{datetime_pattern}(?: UTC|Z|{_OFFSET})"), text)
        .when(_matches_format(text, datetime_pattern), concat(rtrim(text), lit("Z")))
        .try_cast("timestamp")
    )


def parse_iso_instant(text: ColumnOrName) -> Column:
    """Parse a strict ISO 8601 timestamp: no spaces, a ``T`` separator and ``Z`` or an offset."""
    text = as_column(text)
    return when(
        text.rlike(rf"\A{_DATE}T{_TIME}(?:Z|{_OFFSET})\z"), text.try_cast("timestamp")
    )
