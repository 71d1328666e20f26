"""Numeric string parsing.

Only plain numbers are accepted: an optional sign, digits, and an optional decimal point followed
by digits. A direct cast would also accept ``1d``, ``1e3``, ``inf`` and ``NaN``. Values that do not
match this format or that overflow the target type become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index, when
from pyspark.sql.types import DataType

from holdfast.functions.text import matches

INTEGER = r"[+-]?\d+"
PLAIN_NUMBER = rf"{INTEGER}(?:\.\d+)?"


def plain_number(text: Column, data_type: DataType | str = "double") -> Column:
    """Parse a plain number as ``data_type``. Decimal types round half away from zero."""
    return when(matches(text, PLAIN_NUMBER), text.try_cast(data_type))


def rounded_integer(text: Column) -> Column:
    """Parse a number as an integer, rounding half away from zero. Short integers skip the costly decimal cast."""
    return when(matches(text, r"[+-]?\d{1,9}"), text.cast("int")).otherwise(
        plain_number(text, "decimal(10,0)").try_cast("int")
    )


def whole_number(text: Column) -> Column:
    """Parse a whole number as an integer: ``12.0`` becomes 12, while ``12.5`` becomes null."""
    return when(
        matches(text, rf"{INTEGER}(?:\.0+)?"),
        substring_index(text, ".", 1).try_cast("int"),
    )


def rating(text: Column) -> Column:
    """Round a rating to one decimal place as recorded, then to an integer as reported (4.45 -> 4.5 -> 5)."""
    return F.round(plain_number(text, "decimal(3,1)")).cast("int")


def unless_negative(text: Column) -> Column:
    """Replace negative numeric strings with null, leaving other values unchanged."""
    return when(~(text.startswith("-") & text.rlike("[1-9]")), text)
