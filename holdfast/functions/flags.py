"""Boolean flag parsing and conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from holdfast.functions.arithmetic import coalesce_zero
from holdfast.functions.columns import cast_column
from holdfast.functions.numbers import plain_number
from holdfast.functions.text import WHITE_SPACE, matches

# Accepted flag tokens (case-insensitive).
YES_TOKENS = ("1", "true", "yes", "y")
NO_TOKENS = ("0", "false", "no", "n")


def _parse_flag_token(text: Column, before: str = "", after: str = "") -> Column:
    is_no, is_yes = (
        matches(text, f"{before}(?i:{'|'.join(tokens)}){after}")
        for tokens in (NO_TOKENS, YES_TOKENS)
    )
    return when(is_no, False).when(is_yes, True)


def boolean_flag(text: Column) -> Column:
    """Parse a flag token as a boolean, allowing padding and a ``.0`` suffix. Other values become null."""
    return _parse_flag_token(
        text, before=f"{WHITE_SPACE}*+", after=rf"(?:\.0)?{WHITE_SPACE}*+"
    )


def integer_flag(text: Column) -> Column:
    """Parse a flag token as 1 or 0. Other values become null."""
    return _parse_flag_token(text).cast("int")


def numeric_flag(text: Column) -> Column:
    """Parse a flag token as 1 or 0 and any other plain number as its value, defaulting to 0."""
    return coalesce(
        _parse_flag_token(text).cast("double"), plain_number(text), lit(0.0)
    )


def indicator(condition: Column | str) -> Column:
    """Return 1 if a condition or flag is true, and 0 if it is false or null."""
    return coalesce_zero(
        cast_column(condition, "int")
        if isinstance(condition, str)
        else condition.cast("int")
    )
