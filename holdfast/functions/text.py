"""String cleaning for padding, null placeholders and other artefacts of text exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

# Any Unicode whitespace character, including non-breaking spaces.
WHITE_SPACE = r"\p{IsWhite_Space}"

# Placeholders that export tools write for missing values.
NULL_WORDS = ("NULL", "null", "NaN", "nan", "None")


def anchored(pattern: str) -> str:
    """Anchor a pattern to the entire string. Unlike ``$``, this does not ignore a trailing newline."""
    return rf"\A(?:{pattern})\z"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(anchored(pattern))


def trimmed(text: Column) -> Column:
    """Trim leading and trailing spaces, preserving other whitespace."""
    return trim(text)


def stripped(text: Column) -> Column:
    """Strip all leading and trailing Unicode whitespace."""
    stripped_text = regexp_extract(
        text, rf"(?s)\A{WHITE_SPACE}*+(.*[^{WHITE_SPACE}])", 1
    )
    # Fast path: most values contain only printable ASCII, and checking is cheaper than copying them.
    return when(matches(text, "[!-~]*+"), text).otherwise(stripped_text)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def scrubbed(text: Column) -> Column:
    """Replace blank strings and null placeholders with null, leaving other values unchanged."""
    return when(~matches(text, "|".join([f"{WHITE_SPACE}*", *NULL_WORDS])), text)


def without_float_suffix(text: Column) -> Column:
    """Remove a single trailing ``.0`` left by storing a value in a float column."""
    return when(text.endswith(".0"), regexp_replace(text, r"\.0\z", "")).otherwise(text)
