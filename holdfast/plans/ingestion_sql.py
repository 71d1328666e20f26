"""DuckDB SQL equivalents of the ingestion jobs."""

from holdfast.schema import ENTITIES

PLAIN_NUMBER_PATTERN = r"[+-]?\d+(\.\d+)?"

_ISO_DATE = (r"\d{4}-\d\d-\d\d", "%Y-%m-%d")
_LOOSE_ISO_DATE = (r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d")
_ISO_MINUTE = (r"\d{4}-\d\d-\d\d \d\d:\d\d", "%Y-%m-%d %H:%M")
_ISO_SECOND = (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S")
_US_DATE = (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y")
_US_MINUTE = (r"\d\d?/\d\d?/\d{4} \d\d?:\d\d", "%m/%d/%Y %H:%M")


def _trim_text(*names: str) -> str:
    return ", ".join(f"nullif(trim({name}, ' '), '') AS {name}" for name in names)


def _cast_flags(*names: str) -> str:
    return ", ".join(
        f"""CASE WHEN lower(trim({name}, ' ')) IN ('1', 'true', 'yes', 'y') THEN 1
            WHEN lower(trim({name}, ' ')) IN ('0', 'false', 'no', 'n') THEN 0 END AS {name}"""
        for name in names
    )


def _number(name: str, data_type: str) -> str:
    trimmed = f"trim({name}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{PLAIN_NUMBER_PATTERN}') THEN TRY_CAST({trimmed} AS {data_type}) END"


def _cast_integers(*names: str) -> str:
    return ", ".join(
        f"TRY_CAST({_number(name, 'DECIMAL(18,0)')} AS INT) AS {name}" for name in names
    )


def _cast_money(*names: str) -> str:
    return ", ".join(f"{_number(name, 'DECIMAL(12,2)')} AS {name}" for name in names)


def _cast_temporal(name: str, data_type: str, *shapes: tuple[str, str]) -> str:
    trimmed = f"trim({name}, ' ')"
    cases = " ".join(
        f"WHEN regexp_full_match({trimmed}, '{pattern}') THEN try_strptime({trimmed}, '{date_format}')"
        for pattern, date_format in shapes
    )
    return f"(CASE {cases} END)::{data_type} AS {name}"


TYPED_ACCOUNTS_SQL = f"""
SELECT {_trim_text("account_id", "account_name", "industry", "country")}, {_cast_temporal("signup_date", "DATE", _LOOSE_ISO_DATE)},
    {_trim_text("referral_source", "plan_tier")}, {_cast_integers("seats")}, {_cast_flags("is_trial", "churn_flag")}
FROM raw_accounts"""

TYPED_SUBSCRIPTIONS_SQL = f"""
SELECT {_trim_text("subscription_id", "account_id")},
    {_cast_temporal("start_date", "DATE", _ISO_DATE, _US_DATE)}, {_cast_temporal("end_date", "DATE", _ISO_DATE, _US_DATE)},
    {_trim_text("plan_tier")}, {_cast_integers("seats")}, {_cast_money("mrr_amount", "arr_amount")},
    {_cast_flags("is_trial", "upgrade_flag", "downgrade_flag", "churn_flag")},
    {_trim_text("billing_frequency")}, {_cast_flags("auto_renew_flag")}
FROM raw_subscriptions"""

TYPED_FEATURE_USAGE_SQL = f"""
SELECT {_trim_text("usage_id", "subscription_id")}, {_cast_temporal("usage_date", "DATE", _ISO_DATE, _US_DATE)},
    {_trim_text("feature_name")}, {_cast_integers("usage_count", "usage_duration_secs", "error_count")}, {_cast_flags("is_beta_feature")}
FROM raw_feature_usage"""

TYPED_SUPPORT_TICKETS_SQL = f"""
SELECT {_trim_text("ticket_id", "account_id")}, {_cast_temporal("submitted_at", "TIMESTAMP", _ISO_DATE, _US_DATE)},
    {_cast_temporal("closed_at", "TIMESTAMP", _ISO_SECOND, _ISO_MINUTE, _US_MINUTE, _US_DATE)},
    {_number("resolution_time_hours", "DECIMAL(10,2)")} AS resolution_time_hours, {_trim_text("priority")},
    CASE WHEN {_number("first_response_time_minutes", "DOUBLE")} >= 0
        THEN TRY_CAST({_number("first_response_time_minutes", "DECIMAL(18,0)")} AS INT)
    END AS first_response_time_minutes,
    CASE WHEN {_number("satisfaction_score", "DOUBLE")} >= 0
        THEN ({_number("satisfaction_score", "DECIMAL(3,1)")})::INT
    END AS satisfaction_score,
    {_cast_flags("escalation_flag")}
FROM raw_support_tickets"""

TYPED_CHURN_EVENTS_SQL = f"""
SELECT {_trim_text("churn_event_id", "account_id")}, {_cast_temporal("churn_date", "DATE", _ISO_DATE, _US_DATE)},
    {_trim_text("reason_code")}, {_cast_money("refund_amount_usd")},
    {_cast_flags("preceding_upgrade_flag", "preceding_downgrade_flag", "is_reactivation")}, {_trim_text("feedback_text")}
FROM raw_churn_events"""

TYPED_TABLES = {
    "accounts": TYPED_ACCOUNTS_SQL,
    "subscriptions": TYPED_SUBSCRIPTIONS_SQL,
    "feature_usage": TYPED_FEATURE_USAGE_SQL,
    "support_tickets": TYPED_SUPPORT_TICKETS_SQL,
    "churn_events": TYPED_CHURN_EVENTS_SQL,
}

TYPED_LAYER_REFRESH_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{entity.raw_name}' AS table_name, '{name}' AS column_name, {position} AS column_position,
        count(*) AS raw_rows, count(*) AS typed_rows,
        count(*) FILTER (coalesce(trim(r.{name}, ' '), '') = '') AS blank_cells,
        count(*) FILTER (trim(r.{name}, ' ') <> '' AND t.{name} IS NULL) AS rejected_cells,
        count(t.{name}) AS filled_cells
    FROM {entity.raw_name} r POSITIONAL JOIN ({TYPED_TABLES[entity.name]}) t"""
    for entity in ENTITIES
    for position, name in enumerate(entity.columns, start=1)
)
