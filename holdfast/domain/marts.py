"""Wide analytical tables: the customer base, the account mart and the subscription mart.

Child tables are aggregated before joining so that join fan-out cannot inflate measures. Join keys
must match exactly, and null keys never match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.domain import summaries
from holdfast.functions.columns import cast_column
from holdfast.functions.flags import indicator
from holdfast.operators.joins import join_children, join_lookups
from holdfast.operators.standardize import fill_numeric_nulls, flags_to_numeric
from holdfast.schema import (
    ACCOUNTS,
    CHURN_EVENTS,
    FEATURE_USAGE,
    SUBSCRIPTIONS,
    SUPPORT_TICKETS,
    Entity,
)
from holdfast.sources.tables import Tables

ACCOUNT_TARGET = "target_churn"
SUBSCRIPTION_TARGET = "target_churn_subscription"
ACCOUNT_ATTRIBUTES = ("industry", "country", "referral_source", "signup_date")
# Source child table for each summary view of the customer base.
SUMMARISED_TABLES = {
    "usage_summary": FEATURE_USAGE,
    "support_summary": SUPPORT_TICKETS,
    "churn_summary": CHURN_EVENTS,
}

# Disambiguate columns that exist in both accounts and subscriptions.
_SHARED_COLUMNS = ("plan_tier", "seats", "is_trial", "churn_flag")
_ACCOUNT_RENAMES = {
    **{name: f"account_{name}" for name in _SHARED_COLUMNS},
    "plan_tier": "initial_plan_tier",
}
_SUBSCRIPTION_RENAMES = {name: f"subscription_{name}" for name in _SHARED_COLUMNS}

# Columns that each mart also exposes as doubles, with a _num suffix.
_ACCOUNT_NUMERIC_COPIES = ("churn_flag", "is_trial")
_SUBSCRIPTION_NUMERIC_COPIES = (
    "is_trial",
    "churn_flag",
    "upgrade_flag",
    "downgrade_flag",
    "auto_renew_flag",
    "seats",
    "mrr_amount",
    "arr_amount",
)


def _with_integer_flags(entity: Entity, df: DataFrame) -> DataFrame:
    return df.withColumns({name: cast_column(name, "int") for name in entity.flags})


def _join_entity_summaries(
    tables: Tables, entity: Entity, summary_dfs: Sequence[DataFrame]
) -> DataFrame:
    return join_lookups(
        tables[entity], entity.key, summary_dfs, unique_key=tables.unique_parents
    )


def define_target(df: DataFrame, flag_col: str, label_col: str) -> DataFrame:
    """Add the 0/1 label ``label_col`` from ``flag_col``, treating a null flag as retained."""
    return df.withColumn(label_col, indicator(flag_col))


def usage_with_parent(
    usage: DataFrame, subscriptions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left join subscription ``columns`` onto the usage rows; orphan rows get nulls."""
    return join_lookups(
        usage, "subscription_id", [subscriptions.select("subscription_id", *columns)]
    )


def _join_accounts_to_subscriptions(
    accounts: DataFrame, subscriptions: DataFrame, source_tables: Tables | None = None
) -> DataFrame:
    return join_children(
        _with_integer_flags(ACCOUNTS, accounts).withColumnsRenamed(_ACCOUNT_RENAMES),
        _with_integer_flags(SUBSCRIPTIONS, subscriptions).withColumnsRenamed(
            _SUBSCRIPTION_RENAMES
        ),
        "account_id",
        key_tables=(
            (source_tables.accounts, source_tables.subscriptions)
            if source_tables
            else None
        ),
    )


def account_subscription_base(
    accounts: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Left join accounts to subscriptions: one row per pair, or a single row for an account with no subscriptions."""
    return _join_accounts_to_subscriptions(accounts, subscriptions)


def base_summaries(tables: Tables) -> dict[str, DataFrame]:
    """Return the usage, support and churn summaries for the customer base, keyed by SQL view name."""
    usage, support, churn = tables.derive(
        {
            FEATURE_USAGE: summaries.usage_summary,
            SUPPORT_TICKETS: summaries.support_summary,
            CHURN_EVENTS: summaries.churn_summary,
        }
    )
    return {"usage_summary": usage, "support_summary": support, "churn_summary": churn}


def register_temp_views(
    tables: Tables, precomputed: Mapping[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """Register the account-subscription join and the three summaries as temporary views.

    Pass the result of :func:`base_summaries` as ``precomputed`` to reuse it.
    """
    views = {
        "account_subscription_base": account_subscription_base(
            tables.accounts, tables.subscriptions
        ),
        **(precomputed or base_summaries(tables)),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def analytical_customer_base(
    tables: Tables, precomputed: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Build :func:`account_subscription_base` enriched with subscription usage and account history.

    Ticket and churn measures repeat on every row of an account, so sum them from the account mart
    instead. Measures without child rows are null. See :func:`register_temp_views` for ``precomputed``.
    """
    summary_dfs = precomputed or base_summaries(tables)
    usage = summary_dfs["usage_summary"]
    support = summary_dfs["support_summary"]
    churn = summary_dfs["churn_summary"]
    base_df = _join_accounts_to_subscriptions(
        _join_entity_summaries(tables, ACCOUNTS, [support, churn]),
        _join_entity_summaries(tables, SUBSCRIPTIONS, [usage]),
        tables,
    )
    measure_cols = [
        name for summary in (usage, support, churn) for name in summary.columns[1:]
    ]
    return base_df.select(
        *[name for name in base_df.columns if name not in measure_cols], *measure_cols
    )


def account_mart(
    tables: Tables, fill_nulls: bool = True, with_usage: bool = True
) -> DataFrame:
    """Return one row per input account row, with commercial, usage, support and churn-history measures.

    Numeric nulls, including averages, are filled with 0 unless ``fill_nulls`` is false. If
    ``with_usage`` is false, usage measures are omitted and the usage table is not read.
    """
    aggregators = {
        SUBSCRIPTIONS: summaries.subscriptions_by_account,
        FEATURE_USAGE: lambda usage: summaries.usage_by_account(
            usage, tables.subscriptions, tables.unique_parents
        ),
        SUPPORT_TICKETS: summaries.support_by_account,
        CHURN_EVENTS: summaries.churn_by_account,
    }
    if not with_usage:
        del aggregators[FEATURE_USAGE]
    summary_dfs = tables.derive(aggregators)
    joined_df = _with_integer_flags(
        ACCOUNTS, _join_entity_summaries(tables, ACCOUNTS, summary_dfs)
    )
    mart = flags_to_numeric(joined_df, _ACCOUNT_NUMERIC_COPIES).select(
        *ACCOUNTS.columns,
        *[f"{name}_num" for name in _ACCOUNT_NUMERIC_COPIES],
        *[name for summary in summary_dfs for name in summary.columns[1:]],
    )
    return fill_numeric_nulls(mart) if fill_nulls else mart


def _account_context(tables: Tables, attributes: Sequence[str]) -> DataFrame:
    """Return one row per account id, resolving duplicates by taking the minimum of each attribute."""
    if tables.unique_parents:
        return tables.accounts.select("account_id", *attributes)
    return tables.accounts.groupBy("account_id").agg(
        *[F.min(name).alias(name) for name in attributes]
    )


def subscription_mart(
    tables: Tables,
    account_attributes: Sequence[str] = ACCOUNT_ATTRIBUTES,
    fill_nulls: bool = True,
) -> DataFrame:
    """Return one row per input subscription row, with usage, account attributes, account history and the label.

    Orphan subscriptions are kept. Numeric nulls, including averages, are filled with 0 unless
    ``fill_nulls`` is false. If ``account_attributes`` is empty, the accounts table is not read.
    """
    usage, *history_dfs = tables.derive(
        {
            FEATURE_USAGE: summaries.usage_by_subscription,
            SUPPORT_TICKETS: partial(summaries.support_by_account, prefix="account_"),
            CHURN_EVENTS: partial(summaries.churn_by_account, prefix="account_"),
        }
    )
    attribute_dfs = (
        [_account_context(tables, account_attributes)] if account_attributes else []
    )
    subscription_usage_df = _join_entity_summaries(tables, SUBSCRIPTIONS, [usage])
    joined_df = join_lookups(
        subscription_usage_df,
        "account_id",
        attribute_dfs + history_dfs,
        key_table=tables.subscriptions,
    )
    mart = flags_to_numeric(
        _with_integer_flags(SUBSCRIPTIONS, joined_df), _SUBSCRIPTION_NUMERIC_COPIES
    ).select(
        *SUBSCRIPTIONS.columns,
        *[f"{name}_num" for name in _SUBSCRIPTION_NUMERIC_COPIES],
        *account_attributes,
        *[name for summary in (usage, *history_dfs) for name in summary.columns[1:]],
    )
    return define_target(
        fill_numeric_nulls(mart) if fill_nulls else mart,
        "churn_flag",
        SUBSCRIPTION_TARGET,
    )
