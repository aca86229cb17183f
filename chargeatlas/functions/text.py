"""String normalization for keys, names and token lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    from_json,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract_all,
    to_json,
    trim,
    upper,
    when,
)

from chargeatlas.functions.columns import ColumnOrName, as_column

# U+3000 (ideographic space) is the highest whitespace code point in Unicode.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3000 + 1))))


def normalize_key(text: ColumnOrName) -> Column:
    """Trim spaces and convert to uppercase. Tabs and non-breaking spaces are preserved."""
    return upper(trim(text))


def strip_white_space(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is empty or only spaces; null input returns null."""
    return trim(text) == ""


def first_non_empty(*columns: ColumnOrName) -> Column:
    """Return the first non-null, non-empty string, falling back to the last column unchanged."""
    *preferred, fallback = columns
    return coalesce(*[nullif(text, lit("")) for text in preferred], fallback)


def pad_fips(code: ColumnOrName) -> Column:
    """Zero-pad a state FIPS code to two characters. Unlike ``lpad``, this never truncates."""
    return when(length(code) < 2, lpad(code, 2, "0")).otherwise(as_column(code))


def split_connectors(text: ColumnOrName) -> Column:
    """Split on whitespace, preserving order; null or blank input returns an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(r"\S+"), 0)


def join_connectors(tokens: ColumnOrName) -> Column:
    """Join a connector list into the source's space-delimited format."""
    return array_join(tokens, " ")


def connectors_to_json(tokens: ColumnOrName) -> Column:
    """Serialize a connector list to JSON for stores without an array type; null becomes ``[]``."""
    return coalesce(to_json(tokens), lit("[]"))


def connectors_from_json(text: ColumnOrName) -> Column:
    """Parse a JSON array of connectors; null or malformed input returns an empty array."""
    return coalesce(from_json(text, "array<string>"), array())
