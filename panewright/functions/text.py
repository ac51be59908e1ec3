"""Strict parsing of strings into typed values. Invalid input becomes null and never raises."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim, when

from panewright.functions.columns import ColumnOrName, as_column

# Validation regex for each type, narrowest type first. Spark's casts are more permissive: they accept
# padding, "1.5d", "NaN", "yes" or "2022-1", and would coerce such malformed input into plausible values.
VALUE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"(?i:true|false)",
}


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return true if ``text`` fully matches the regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_as(text: ColumnOrName, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``. Types not in ``VALUE_PATTERNS`` fall back to Spark's ``try_cast``."""
    text = as_column(text)
    if data_type == "string":
        return text
    if data_type not in VALUE_PATTERNS:
        return text.try_cast(data_type)
    return when(matches(text, VALUE_PATTERNS[data_type]), text.try_cast(data_type))


def safe_int(text: ColumnOrName) -> Column:
    """Parse a manually entered 32-bit integer: ``'07'`` and ``' 7 '`` become 7; ``'7.5'`` and ``'B02'`` become null."""
    return parse_as(trim(text), "int")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
