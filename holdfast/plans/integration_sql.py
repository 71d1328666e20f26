"""DuckDB SQL equivalents of the customer base and mart jobs."""

from holdfast import schema
from holdfast.plans import summaries_sql as summaries
from holdfast.plans.cleaning_sql import scrubbed, null_if_unsupported_year
from holdfast.plans.ingestion_sql import TYPED_TABLES
from holdfast.schema import ENTITIES, SUBSCRIPTIONS, Entity


def _flags_as_int(table: str, *flags: str) -> str:
    return ", ".join(f"({table}.{name} IS TRUE)::INT AS {name}" for name in flags)


def _numeric_copies(table: str, *names: str) -> str:
    return ", ".join(
        f"coalesce({table}.{name}::DOUBLE, 0) AS {name}_num" for name in names
    )


def _fill_nulls_with_zero(table: str, key: str, prefix: str = "") -> str:
    return rf'coalesce(COLUMNS({table}.* EXCLUDE ({key})), 0) AS "{prefix}\0"'


def _clean_typed_table(entity: Entity) -> str:
    replacements = [
        f"{scrubbed(name)} AS {name}" for name in entity.columns_of(schema.TEXT)
    ]
    replacements += [
        f"{null_if_unsupported_year(name)} AS {name}" for name in entity.temporal
    ]
    replacements += [f"{name} = 1 AS {name}" for name in entity.flags]
    return f"SELECT * REPLACE ({', '.join(replacements)}) FROM ({TYPED_TABLES[entity.name]})"


ACCOUNT_SUBSCRIPTION_BASE_SQL = """
SELECT a.account_id, account_name, industry, country, signup_date, referral_source, a.plan_tier AS initial_plan_tier,
    a.seats AS account_seats, a.is_trial::INT AS account_is_trial, a.churn_flag::INT AS account_churn_flag,
    subscription_id, start_date, end_date, s.plan_tier AS subscription_plan_tier, s.seats AS subscription_seats,
    mrr_amount, arr_amount, s.is_trial::INT AS subscription_is_trial, upgrade_flag::INT AS upgrade_flag,
    downgrade_flag::INT AS downgrade_flag, s.churn_flag::INT AS subscription_churn_flag, billing_frequency,
    auto_renew_flag::INT AS auto_renew_flag
FROM accounts a LEFT JOIN subscriptions s ON a.account_id = s.account_id"""

USAGE_WITH_PARENT_SQL = """
SELECT u.*, account_id, plan_tier FROM feature_usage u LEFT JOIN subscriptions USING (subscription_id)"""

CUSTOMER_BASE_SQL = f"""
SELECT * FROM ({ACCOUNT_SUBSCRIPTION_BASE_SQL})
LEFT JOIN ({summaries.USAGE_SUMMARY_SQL}) USING (subscription_id)
LEFT JOIN ({summaries.SUPPORT_SUMMARY_SQL}) USING (account_id)
LEFT JOIN ({summaries.CHURN_SUMMARY_SQL}) USING (account_id)"""

_TYPED_LAYER = ", ".join(f"{name} AS ({query})" for name, query in TYPED_TABLES.items())
CUSTOMER_BASE_FROM_RAW_SQL = f"WITH {_TYPED_LAYER} {CUSTOMER_BASE_SQL}"

ACCOUNT_MART_SQL = f"""
SELECT a.* REPLACE (coalesce(a.seats, 0) AS seats, {_flags_as_int("a", "is_trial", "churn_flag")}),
    {_numeric_copies("a", "churn_flag", "is_trial")},
    {_fill_nulls_with_zero("s", "account_id")}, {_fill_nulls_with_zero("u", "account_id")},
    {_fill_nulls_with_zero("t", "account_id")}, {_fill_nulls_with_zero("c", "account_id")}
FROM accounts a
LEFT JOIN ({summaries.SUBSCRIPTIONS_BY_ACCOUNT_SQL}) s ON s.account_id = a.account_id
LEFT JOIN ({summaries.USAGE_BY_ACCOUNT_SQL}) u ON u.account_id = a.account_id
LEFT JOIN ({summaries.SUPPORT_BY_ACCOUNT_SQL}) t ON t.account_id = a.account_id
LEFT JOIN ({summaries.CHURN_BY_ACCOUNT_SQL}) c ON c.account_id = a.account_id"""

CLEAN_LAYER = ", ".join(
    f"{entity.name} AS ({_clean_typed_table(entity)})" for entity in ENTITIES
)
ACCOUNT_MART_FROM_RAW_SQL = f"WITH {CLEAN_LAYER} {ACCOUNT_MART_SQL}"

SUBSCRIPTION_MART_SQL = f"""
SELECT s.* REPLACE (
        coalesce(s.seats, 0) AS seats, coalesce(mrr_amount, 0) AS mrr_amount, coalesce(arr_amount, 0) AS arr_amount,
        {_flags_as_int("s", *SUBSCRIPTIONS.flags)}),
    {_numeric_copies("s", "is_trial", "churn_flag", "upgrade_flag", "downgrade_flag", "auto_renew_flag")},
    {_numeric_copies("s", "seats", "mrr_amount", "arr_amount")},
    industry, country, referral_source, signup_date, {_fill_nulls_with_zero("u", "subscription_id")},
    {_fill_nulls_with_zero("t", "account_id", "account_")}, {_fill_nulls_with_zero("c", "account_id", "account_")},
    (s.churn_flag IS TRUE)::INT AS target_churn_subscription
FROM subscriptions s
LEFT JOIN accounts a ON a.account_id = s.account_id
LEFT JOIN ({summaries.USAGE_BY_SUBSCRIPTION_SQL}) u ON u.subscription_id = s.subscription_id
LEFT JOIN ({summaries.SUPPORT_BY_ACCOUNT_SQL}) t ON t.account_id = s.account_id
LEFT JOIN ({summaries.CHURN_BY_ACCOUNT_SQL}) c ON c.account_id = s.account_id"""
