"""Date and timestamp parsing.

Values are matched against a list of formats, normalised to ISO strings and cast, so invalid dates
become null. Timestamps have no time zone, and results are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    rpad,
    substring_index,
    timestamp_add,
    when,
    year,
)

from holdfast.functions.numbers import PLAIN_NUMBER
from holdfast.functions.text import WHITE_SPACE, anchored, matches


class DateFormat(NamedTuple):
    """A date format, defined by a regex and the field names of its capture groups, in order."""

    pattern: str
    groups: tuple[str, ...]

    def with_time(self, separator: str, time_pattern: str) -> DateFormat:
        return DateFormat(
            f"{self.pattern}(?:{separator})({time_pattern})", (*self.groups, "time")
        )


_YEAR = r"((?!0000)\d{4})"
_YEAR_FIRST = ("year", "month", "day")
_ANY_TIME = r"\d\d?:\d\d(?::\d\d)?"

ISO_DATE = DateFormat(rf"{_YEAR}-(\d\d)-(\d\d)", _YEAR_FIRST)
LOOSE_ISO_DATE = DateFormat(rf"{_YEAR}-(\d\d?)-(\d\d?)", _YEAR_FIRST)
SLASHED_DATE = DateFormat(rf"{_YEAR}/(\d\d)/(\d\d)", _YEAR_FIRST)
COMPACT_DATE = DateFormat(rf"{_YEAR}(\d\d)(\d\d)", _YEAR_FIRST)
US_DATE = DateFormat(rf"(\d\d?)/(\d\d?)/{_YEAR}", ("month", "day", "year"))
ISO_TIMESTAMP = ISO_DATE.with_time(" ", r"\d\d:\d\d(?::\d\d)?")
US_MINUTE = US_DATE.with_time(" ", r"\d\d?:\d\d")

LENIENT_FORMATS = (
    LOOSE_ISO_DATE,
    US_DATE,
    LOOSE_ISO_DATE.with_time(f"{WHITE_SPACE}+|T", _ANY_TIME),
    US_DATE.with_time(f"{WHITE_SPACE}+", _ANY_TIME),
    SLASHED_DATE,
    COMPACT_DATE,
)

UNIX_EPOCH = date(1970, 1, 1)
# Epoch for spreadsheet serial dates, and the range of serials treated as dates (1954 to 2064).
SERIAL_EPOCH = date(1899, 12, 30)
PLAUSIBLE_SERIAL_RANGE = (20_000, 60_000)
# Limit years to the nanosecond timestamp range so that exports load in any DataFrame library.
SUPPORTED_YEARS = (1678, 2261)

# Six integer digits cover far more than the supported years without overflowing a timestamp.
_SERIAL_TYPE = "decimal(26,20)"
_MILLIS_PER_DAY = 86_400_000


def parse_shapes(
    text: Column, shapes: Sequence[DateFormat], data_type: str = "timestamp_ntz"
) -> Column:
    """Parse text matching any format in ``shapes`` as a ``timestamp_ntz`` or ``date``.

    The formats are combined into one regex. Each ISO field concatenates the corresponding capture
    groups from all formats; only the groups of the matching format are non-empty.
    """
    pattern = "|".join(fmt.pattern for fmt in shapes)
    group_refs = dict.fromkeys(("year", "month", "day", "time"), "")
    for group_index, field in enumerate(
        (field for fmt in shapes for field in fmt.groups), start=1
    ):
        group_refs[field] += f"${group_index}"
    iso_text = regexp_replace(
        text, anchored(pattern), "{year}-{month}-{day} {time}".format(**group_refs)
    )
    normalized = when(matches(text, pattern), iso_text)
    if ISO_DATE in shapes or LOOSE_ISO_DATE in shapes:
        # Fast path: ISO dates are by far the most common format and need no normalisation.
        normalized = when(matches(text, ISO_DATE.pattern), text).otherwise(normalized)
    return normalized.try_cast(data_type)


def _from_unix_millis(millis: Column) -> Column:
    return timestamp_add(
        "MILLISECOND", millis, lit(UNIX_EPOCH.isoformat()).cast("timestamp_ntz")
    )


def _serial_as_unix_millis(serial_days: Column) -> Column:
    return (
        F.round(serial_days * _MILLIS_PER_DAY).cast("long")
        + (SERIAL_EPOCH - UNIX_EPOCH).days * _MILLIS_PER_DAY
    )


def any_timestamp(text: Column) -> Column:
    """Parse any of :data:`LENIENT_FORMATS`, Unix seconds or milliseconds, or a plausible serial date."""
    serial_days = text.try_cast(_SERIAL_TYPE)
    is_serial = matches(text, rf"(?!\d{{8}}\z){PLAIN_NUMBER}") & serial_days.between(
        *PLAUSIBLE_SERIAL_RANGE
    )
    millis = when(
        matches(text, r"\d{10}|\d{13}"), rpad(text, 13, "0").cast("long")
    ).when(is_serial, _serial_as_unix_millis(serial_days))
    return coalesce(parse_shapes(text, LENIENT_FORMATS), _from_unix_millis(millis))


def serial_as_iso(text: Column) -> Column:
    """Treat plain numbers as spreadsheet serial dates and convert them to ISO strings in whole seconds."""
    timestamp = _from_unix_millis(_serial_as_unix_millis(text.try_cast(_SERIAL_TYPE)))
    return when(matches(text, PLAIN_NUMBER), temporal_text(timestamp)).otherwise(text)


def within_supported_years(moment: Column) -> Column:
    """Return the date or timestamp, or null if it falls outside :data:`SUPPORTED_YEARS`."""
    return when(year(moment).between(*SUPPORTED_YEARS), moment)


def day_of(moment: Column) -> Column:
    """Cast a timestamp to a date."""
    return moment.cast("date")


def temporal_text(moment: Column) -> Column:
    """Format dates as ``yyyy-MM-dd``, timestamps as ``yyyy-MM-dd HH:mm:ss`` and nulls as empty strings.

    Avoids ``date_format``, which uses the session time zone and shifts timestamps in a daylight-saving gap.
    """
    return coalesce(substring_index(moment.cast("string"), ".", 1), lit(""))
