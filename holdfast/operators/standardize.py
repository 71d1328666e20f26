"""Parse string columns into dates, numbers and flags without shuffling or dropping rows.

A *rule* is a sequence of column transformations. Strict rules, used for type casting, tolerate
only surrounding spaces. Lenient rules, used for cleaning, also handle export artifacts from
spreadsheets and DataFrame libraries. In both cases, unparseable values become null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, DoubleType, IntegerType

from holdfast.functions import dates, flags, numbers, text
from holdfast.functions.arithmetic import as_double, coalesce_zero
from holdfast.functions.columns import cast_column

Rule = Sequence[Callable[[Column], Column]]

TRIMMED_TEXT: Rule = (text.trimmed, text.null_if_empty)
SCRUBBED_TEXT: Rule = (text.scrubbed,)
NORMALIZED_TEXT: Rule = (text.stripped, text.scrubbed, text.without_float_suffix)

STRICT_FLAG: Rule = (text.trimmed, flags.integer_flag)
LENIENT_FLAG: Rule = (flags.boolean_flag,)
NUMERIC_FLAG: Rule = (text.stripped, flags.numeric_flag)

ROUNDED_INTEGER: Rule = (text.trimmed, numbers.rounded_integer)
UNSIGNED_INTEGER: Rule = (
    text.trimmed,
    numbers.unless_negative,
    numbers.rounded_integer,
)
RATING: Rule = (text.trimmed, numbers.unless_negative, numbers.rating)
WHOLE_NUMBER: Rule = (text.stripped, numbers.whole_number)

_ANY_FORMAT: Rule = (
    text.without_float_suffix,
    dates.any_timestamp,
    dates.within_supported_years,
)
ANY_TIMESTAMP: Rule = (text.stripped, *_ANY_FORMAT)
ANY_DATE: Rule = (*ANY_TIMESTAMP, dates.day_of)
SERIAL_TIMESTAMP: Rule = (text.stripped, dates.serial_as_iso, *_ANY_FORMAT)
SERIAL_DATE: Rule = (*SERIAL_TIMESTAMP, dates.day_of)


def strict_temporal(data_type: str, *shapes: dates.DateFormat) -> Rule:
    """Build a rule that parses a ``date`` or ``timestamp_ntz`` using only the given formats."""
    return (
        text.trimmed,
        partial(dates.parse_shapes, shapes=shapes, data_type=data_type),
    )


ISO_DATE = strict_temporal("date", dates.LOOSE_ISO_DATE)
ISO_OR_US_DATE = strict_temporal("date", dates.ISO_DATE, dates.US_DATE)
ISO_OR_US_MIDNIGHT = strict_temporal("timestamp_ntz", dates.ISO_DATE, dates.US_DATE)
CLOSE_TIME = strict_temporal(
    "timestamp_ntz", dates.ISO_TIMESTAMP, dates.US_MINUTE, dates.US_DATE
)


def strict_number(data_type: DataType) -> Rule:
    """Build a rule that parses a plain numeric string and rounds it to ``data_type``."""
    if data_type == IntegerType():
        return ROUNDED_INTEGER
    return (text.trimmed, partial(numbers.plain_number, data_type=data_type))


def lenient_number(data_type: DataType) -> Rule:
    """Build a rule that strips whitespace and parses a number as ``data_type``, rejecting fractions for integers."""
    if data_type == IntegerType():
        return WHOLE_NUMBER
    return (text.stripped, partial(numbers.plain_number, data_type=data_type))


def convert(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Cast each column in ``rules`` to string and replace it with the result of its rule.

    Each step is a separate projection, so a step that references its input several times does not
    re-evaluate earlier steps. Spark still compiles all of them into a single pass over the rows.
    """
    df = df.withColumns({name: cast_column(name, "string") for name in rules})
    for step in range(max(map(len, rules.values()), default=0)):
        df = df.withColumns(
            {
                name: rule[step](col(name))
                for name, rule in rules.items()
                if step < len(rule)
            }
        )
    return df


def derive(df: DataFrame, source_column: str, rules: Mapping[str, Rule]) -> DataFrame:
    """Add one column per rule, each derived from ``source_column``."""
    return convert(df.withColumns(dict.fromkeys(rules, col(source_column))), rules)


def trim_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim surrounding spaces and replace empty strings with null."""
    return convert(df, dict.fromkeys(columns, TRIMMED_TEXT))


def scrub_null_tokens(df: DataFrame) -> DataFrame:
    """Replace whitespace-only values and exact null tokens with null in every string column."""
    return convert(
        df,
        {name: SCRUBBED_TEXT for name, data_type in df.dtypes if data_type == "string"},
    )


def normalize_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip whitespace, replace null tokens with null, then remove one trailing ``.0``."""
    return convert(df, dict.fromkeys(columns, NORMALIZED_TEXT))


def standardize_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert yes/no tokens to 1 and 0."""
    return convert(df, dict.fromkeys(columns, STRICT_FLAG))


def flags_to_boolean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert yes/no tokens to booleans, also accepting padded values, ``1.0`` and ``0.0``."""
    return convert(df, dict.fromkeys(columns, LENIENT_FLAG))


def flags_to_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_num`` with the numeric value of each token, boolean or number, defaulting to 0."""
    data_types = dict(df.dtypes)
    string_columns = [name for name in columns if data_types[name] == "string"]
    flag_exprs = {
        f"{name}_num": (
            col(name) if name in string_columns else coalesce_zero(as_double(name))
        )
        for name in columns
    }
    return convert(
        df.withColumns(flag_exprs),
        {f"{name}_num": NUMERIC_FLAG for name in string_columns},
    )


def cast_measures(df: DataFrame, data_types: Mapping[str, DataType]) -> DataFrame:
    """Cast plain numeric strings to each column's integer or decimal type, rounding half away from zero."""
    return convert(
        df, {name: strict_number(data_type) for name, data_type in data_types.items()}
    )


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse plain numeric strings as doubles."""
    return convert(df, dict.fromkeys(columns, lenient_number(DoubleType())))


def standardize_iso_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse dates in ``yyyy-M-d`` format."""
    return convert(df, dict.fromkeys(columns, ISO_DATE))


def standardize_iso_us_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse dates in ``yyyy-MM-dd`` or ``M/d/yyyy`` format."""
    return convert(df, dict.fromkeys(columns, ISO_OR_US_DATE))


def standardize_close_times(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse timestamps in ``yyyy-MM-dd HH:mm[:ss]``, ``M/d/yyyy H:mm`` or ``M/d/yyyy`` format."""
    return convert(df, dict.fromkeys(columns, CLOSE_TIME))


def standardize_any_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse timestamps from ISO, US and compact formats, Unix time and likely spreadsheet serial dates."""
    return convert(df, dict.fromkeys(columns, ANY_TIMESTAMP))


def standardize_any_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like :func:`standardize_any_timestamps`, but truncate to the date."""
    return convert(df, dict.fromkeys(columns, ANY_DATE))


def repair_serial_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse all numeric values as spreadsheet serial dates, and other values as date strings."""
    return convert(df, dict.fromkeys(columns, SERIAL_TIMESTAMP))


def repair_serial_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like :func:`repair_serial_timestamps`, but truncate to the date."""
    return convert(df, dict.fromkeys(columns, SERIAL_DATE))


def format_temporal(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Format dates and timestamps as ISO strings, and nulls as empty strings."""
    return df.withColumns({name: dates.temporal_text(col(name)) for name in columns})


def fill_numeric_nulls(df: DataFrame) -> DataFrame:
    """Fill nulls with 0 in every numeric column, preserving its type."""
    return df.fillna(0)
