"""Convert raw string tables to the typed and clean layers. Rows are never dropped or merged."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast import schema
from holdfast.domain.rules import rated_score
from holdfast.operators import standardize
from holdfast.schema import Entity
from holdfast.sources.tables import Tables

_TYPING_BY_TYPE = {
    schema.TEXT: standardize.TRIMMED_TEXT,
    schema.FLAG: standardize.STRICT_FLAG,
    schema.DATE: standardize.ISO_OR_US_DATE,
}
# Overrides for columns whose source systems use more restrictive formats.
_TYPING_BY_COLUMN = {
    "signup_date": standardize.ISO_DATE,
    "submitted_at": standardize.ISO_OR_US_MIDNIGHT,
    "closed_at": standardize.CLOSE_TIME,
    "first_response_time_minutes": standardize.UNSIGNED_INTEGER,
    "satisfaction_score": standardize.RATING,
}
_CLEANING_BY_TYPE = {
    schema.TEXT: standardize.SCRUBBED_TEXT,
    schema.FLAG: standardize.LENIENT_FLAG,
    schema.DATE: standardize.ANY_DATE,
    schema.TIMESTAMP: standardize.ANY_TIMESTAMP,
}


def typed_table(
    entity: Entity, raw: DataFrame, **overrides: standardize.Rule
) -> DataFrame:
    """Parse a raw table with the strict rules; ``overrides`` sets the rule for individual columns."""
    column_overrides = {**_TYPING_BY_COLUMN, **overrides}
    rules = {
        name: column_overrides.get(name)
        or _TYPING_BY_TYPE.get(data_type)
        or standardize.strict_number(data_type)
        for name, data_type in entity.columns.items()
    }
    return standardize.convert(raw.select(*entity.columns), rules)


def clean_table(entity: Entity, text: DataFrame) -> DataFrame:
    """Parse exported strings with the lenient rules. For tickets, also add the analytical satisfaction score."""
    rules = {
        name: _CLEANING_BY_TYPE.get(data_type) or standardize.lenient_number(data_type)
        for name, data_type in entity.columns.items()
    }
    clean_df = standardize.convert(text.select(*entity.columns), rules)
    return (
        mask_unrated_scores(clean_df) if entity is schema.SUPPORT_TICKETS else clean_df
    )


def repaired_table(entity: Entity, text: DataFrame) -> DataFrame:
    """Convert spreadsheet serial dates in date and timestamp columns to ISO strings; other values are unchanged."""
    repaired_df = standardize.repair_serial_dates(text, entity.columns_of(schema.DATE))
    repaired_df = standardize.repair_serial_timestamps(
        repaired_df, entity.columns_of(schema.TIMESTAMP)
    )
    return standardize.format_temporal(repaired_df, entity.temporal)


def typed_tables(raw: Tables) -> Tables:
    """Parse all five tables with the strict rules."""
    return Tables(lambda entity: typed_table(entity, raw[entity]))


def clean_tables(text: Tables) -> Tables:
    """Parse all five tables with the lenient rules."""
    return Tables(lambda entity: clean_table(entity, text[entity]))


def mask_unrated_scores(tickets: DataFrame) -> DataFrame:
    """Add ``satisfaction_score_analytical``, which is null for unrated tickets so averages exclude them."""
    return tickets.withColumn("satisfaction_score_analytical", rated_score())
