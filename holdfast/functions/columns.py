"""Helpers for building expressions from column names.

Expressions are built as SQL strings, which need a single call to Spark. The equivalent ``Column``
API takes a dozen calls per column, which adds up to seconds on a wide feature table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(value: float) -> str:
    """Format a number as a SQL double expression without losing precision."""
    return f"double('{float(value)!r}')"


def cast_column(name: str, data_type: str) -> Column:
    """Cast a column to ``data_type``, preserving its name."""
    return expr(f"cast({quoted(name)} as {data_type})")


def array_of(col_names: Sequence[str], data_type: str | None = None) -> Column:
    """Combine columns into an array of ``data_type``, defaulting to their common type."""
    if data_type is None:
        return expr(f"array({', '.join(map(quoted, col_names))})")
    elements = ", ".join(f"cast({quoted(name)} as {data_type})" for name in col_names)
    return expr(f"cast(array({elements}) as array<{data_type}>)")
