"""DuckDB SQL equivalents of the cleaning jobs."""

from holdfast import schema
from holdfast.plans.ingestion_sql import PLAIN_NUMBER_PATTERN
from holdfast.schema import CHILDREN, ENTITIES, Entity

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_NULL_WORDS = "('NULL', 'null', 'NaN', 'nan', 'None')"
_TIME_PATTERN = r"\d\d?:\d\d(:\d\d)?"
_DATETIME_PATTERN = rf"\d{{4}}-\d\d?-\d\d?(({_WHITESPACE_PATTERN}+|T){_TIME_PATTERN})?|\d\d?/\d\d?/\d{{4}}({_WHITESPACE_PATTERN}+{_TIME_PATTERN})?|\d{{4}}/\d\d/\d\d|\d{{8}}"
_DATETIME_FORMATS = [
    f"{date_fmt}{time_fmt}"
    for date_fmt in ("%Y-%m-%d", "%m/%d/%Y")
    for time_fmt in ("", " %H:%M", " %H:%M:%S")
]
_DATETIME_FORMATS += ["%Y/%m/%d", "%Y%m%d"]


def _let(name: str, value: str, body: str) -> str:
    return f"list_transform([{value}], lambda {name}: {body})[1]"


def _strip_whitespace(cell: str) -> str:
    return f"regexp_replace({cell}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _normalize_text(cell: str) -> str:
    return rf"regexp_replace({_strip_whitespace(cell)}, '\.0$', '')"


def scrubbed(cell: str) -> str:
    """Return a SQL expression that replaces blank strings and null tokens with NULL."""
    return f"CASE WHEN {_strip_whitespace(cell)} <> '' AND {cell} NOT IN {_NULL_WORDS} THEN {cell} END"


def null_if_unsupported_year(expr: str) -> str:
    """Return a SQL expression that replaces dates or timestamps outside the supported year range with NULL."""
    return _let("m", expr, "CASE WHEN year(m) BETWEEN 1678 AND 2261 THEN m END")


def _parse_boolean(expr: str) -> str:
    return f"""CASE WHEN lower({expr}) IN ('1', 'true', 'yes', 'y') THEN true
        WHEN lower({expr}) IN ('0', 'false', 'no', 'n') THEN false END"""


def _number(cell: str, data_type: str, pattern: str = PLAIN_NUMBER_PATTERN) -> str:
    cast_sql = f"CASE WHEN regexp_full_match(n, '{pattern}') THEN TRY_CAST(n AS {data_type}) END"
    return _let("n", _strip_whitespace(cell), cast_sql)


def _serial(expr: str) -> str:
    return f"TIMESTAMP '1899-12-30' + to_milliseconds(round({expr}::DECIMAL(26,18) * 86400000)::BIGINT)"


def _parse_timestamp(cell: str) -> str:
    parse_sql = rf"""CASE
        WHEN regexp_full_match(v, '{_DATETIME_PATTERN}') THEN try_strptime(regexp_replace(v, '{_WHITESPACE_PATTERN}+|T', ' '), {_DATETIME_FORMATS})
        WHEN regexp_full_match(v, '\d{{10}}') THEN epoch_ms(v::BIGINT * 1000)
        WHEN regexp_full_match(v, '\d{{13}}') THEN epoch_ms(v::BIGINT)
        WHEN regexp_full_match(v, '{PLAIN_NUMBER_PATTERN}') AND TRY_CAST(v AS DOUBLE) BETWEEN 20000 AND 60000
            THEN {_serial("v")}
    END"""
    return null_if_unsupported_year(_let("v", _normalize_text(cell), parse_sql))


def _clean_table(entity: Entity) -> str:
    converters = {
        schema.TEXT: scrubbed,
        schema.FLAG: lambda cell: _parse_boolean(_normalize_text(cell)),
        schema.DATE: lambda cell: f"{_parse_timestamp(cell)}::DATE",
        schema.TIMESTAMP: _parse_timestamp,
        schema.INTEGER: lambda cell: _number(cell, "INT", r"[+-]?\d+(\.0+)?"),
        schema.MONEY: lambda cell: _number(cell, "DECIMAL(12,2)"),
        schema.HOURS: lambda cell: _number(cell, "DECIMAL(10,2)"),
    }
    select_list = ", ".join(
        f"{converters[data_type](name)} AS {name}"
        for name, data_type in entity.columns.items()
    )
    is_tickets = entity is schema.SUPPORT_TICKETS
    analytical_score_sql = (
        ", nullif(satisfaction_score, 0) AS satisfaction_score_analytical"
        if is_tickets
        else ""
    )
    return f"SELECT *{analytical_score_sql} FROM (SELECT {select_list} FROM {entity.raw_name})"


def _date_cells(entities: tuple[Entity, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {entity.key} AS record_id, {name} AS raw_value FROM {entity.raw_name}"
        for entity in entities
        for name in entity.temporal
    )


def _export_profile(entity: Entity) -> str:
    column_types = dict(entity.columns)
    if entity is schema.SUPPORT_TICKETS:
        column_types["satisfaction_score_analytical"] = schema.INTEGER
    profile_sql = " UNION ALL ".join(
        f"""SELECT '{entity.raw_name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
            count(*) - count({name}) AS null_count,
            count(DISTINCT {f"date_trunc('second', {name})" if data_type == schema.TIMESTAMP else name}) AS distinct_count,
            {f"coalesce(sum(length({name})), 0)" if data_type == schema.TEXT else "NULL"}::BIGINT AS char_count
        FROM clean"""
        for name, data_type in column_types.items()
    )
    return f"(WITH clean AS MATERIALIZED ({_clean_table(entity)}) {profile_sql})"


CLEAN_ACCOUNTS_SQL = _clean_table(schema.ACCOUNTS)
CLEAN_SUBSCRIPTIONS_SQL = _clean_table(schema.SUBSCRIPTIONS)
CLEAN_FEATURE_USAGE_SQL = _clean_table(schema.FEATURE_USAGE)
CLEAN_SUPPORT_TICKETS_SQL = _clean_table(schema.SUPPORT_TICKETS)
CLEAN_CHURN_EVENTS_SQL = _clean_table(schema.CHURN_EVENTS)

CLEAN_LAYER_EXPORT_SQL = (
    "SELECT * FROM (" + "\nUNION ALL\n".join(map(_export_profile, ENTITIES)) + ")"
)

MIXED_DATE_PARSING_SQL = f"""
SELECT *, parsed_at::DATE AS parsed_date FROM (
    SELECT *, {_parse_timestamp("raw_value")} AS parsed_at FROM (
        SELECT column_name, raw_value, count(*) AS row_count
        FROM ({_date_cells(ENTITIES)}) WHERE raw_value IS NOT NULL GROUP BY ALL))"""

UNPARSED_DATE_VALUES_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, unparsed_value)::INT AS value_rank
FROM (
    SELECT column_name, {_normalize_text("raw_value")} AS unparsed_value, count(*) AS row_count
    FROM ({_date_cells(CHILDREN)})
    WHERE {scrubbed(_strip_whitespace("raw_value"))} IS NOT NULL AND {_parse_timestamp("raw_value")} IS NULL
    GROUP BY ALL)
QUALIFY value_rank <= 20"""

SERIAL_DATE_REPAIR_SQL = f"""
SELECT column_name, record_id, coalesce(
    CASE WHEN column_name IN ('submitted_at', 'closed_at') THEN strftime(moment, '%Y-%m-%d %H:%M:%S')
        ELSE strftime(moment, '%Y-%m-%d') END, '') AS repaired_text
FROM (
    SELECT *, CASE WHEN NOT regexp_full_match(cell, '{PLAIN_NUMBER_PATTERN}') THEN {_parse_timestamp("cell")}
        WHEN abs(cell::DOUBLE) < 1e6 THEN {null_if_unsupported_year(_serial("cell"))} END AS moment
    FROM (SELECT *, {_strip_whitespace("raw_value")} AS cell FROM ({_date_cells(ENTITIES)})))"""

_FLAG_CELLS = " UNION ALL ".join(
    f"SELECT '{entity.raw_name}' AS table_name, '{name}' AS column_name, {name} AS raw_value FROM {entity.raw_name}"
    for entity in ENTITIES
    for name in entity.flags
)
FLAG_STANDARDIZATION_SQL = f"""
SELECT *, ({_parse_boolean("trim(raw_value, ' ')")})::INT AS strict_flag, {_parse_boolean(_normalize_text("raw_value"))} AS clean_flag,
    coalesce(({_parse_boolean(_strip_whitespace("raw_value"))})::DOUBLE, {_number("raw_value", "DOUBLE")}, 0) AS numeric_flag
FROM (SELECT *, count(*) AS row_count FROM ({_FLAG_CELLS}) GROUP BY ALL)"""
