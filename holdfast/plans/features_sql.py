"""DuckDB SQL equivalents of the feature engineering, validation, significance testing and selection jobs."""

from holdfast.plans.integration_sql import ACCOUNT_MART_SQL, SUBSCRIPTION_MART_SQL
from holdfast.plans.reporting_sql import SUMMARY_AGGS


def _ratio(numerator: str, denominator: str) -> str:
    return f"({numerator})::DOUBLE / nullif({denominator}, 0)"


def unpivot_features(query: str, id_columns: str) -> str:
    """Return SQL that unpivots all columns of ``query`` except ``id_columns`` into ``feature`` and ``v``."""
    return f"""SELECT * FROM (SELECT {id_columns}, COLUMNS(* EXCLUDE ({id_columns}))::DOUBLE FROM ({query}))
        UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE ({id_columns}))))"""


def _history_ratios(prefix: str) -> str:
    numerators = {
        "refund_per_churn_event": "total_refund_amount_usd",
        "upgrade_before_churn_rate": "preceding_upgrade_churn_count",
        "downgrade_before_churn_rate": "preceding_downgrade_churn_count",
        "reactivation_related_churn_rate": "reactivation_related_churn_count",
    }
    denominator = prefix + "churn_event_count"
    return ", ".join(
        f"{_ratio(prefix + column, denominator)} AS {prefix}{name}"
        for name, column in numerators.items()
    )


def _feature_quality_sql(unpivoted_sql: str) -> str:
    is_rate = "regexp_matches(feature, '^error_rate_per_usage$|escalation_rate$|_churn_rate$')"
    return f"""
SELECT feature, count(*) - count(v) AS missing_count, count(*) FILTER (isinf(v)) AS infinite_count,
    count(DISTINCT round_even(v, 8)) + (missing_count > 0)::INT AS distinct_count,
    distinct_count = 1 AS is_constant, distinct_count <= 2 AS is_near_constant, {SUMMARY_AGGS},
    CASE WHEN {is_rate} THEN count(*) FILTER (v < 0) END AS below_zero_count,
    CASE WHEN {is_rate} THEN count(*) FILTER (v > 1) END AS above_one_count
FROM ({unpivoted_sql}) GROUP BY 1"""


def _two_sided_p_value(z: str) -> str:
    """Return SQL for the two-sided p-value of ``z``, using Simpson's rule because DuckDB has no ``erf``."""
    density = f"exp(-pow({z} + i / 2000, 2) / 2)"
    terms = f"[{density} * (CASE WHEN i = 0 THEN 1 ELSE 2 + 2 * (i % 2) END) FOR i IN range(20001)]"
    p_value = f"list_sum({terms}) / 6000 * sqrt(2 / pi())"
    return (
        f"CASE WHEN {z} <= 0 THEN 1 WHEN {p_value} < 1e-300 THEN 0 ELSE {p_value} END"
    )


ACCOUNT_FEATURE_TABLE_SQL = f"""
SELECT account_id, churn_flag AS target_churn,
    {_ratio("total_usage_count", "subscription_count")} AS usage_count_per_subscription,
    {_ratio("usage_event_count", "subscription_count")} AS usage_events_per_subscription,
    {_ratio("total_usage_duration_secs", "subscription_count")} AS usage_duration_per_subscription,
    {_ratio("total_usage_duration_secs", "usage_event_count")} AS usage_duration_per_event,
    {_ratio("unique_features_used", "subscription_count")} AS features_used_per_subscription,
    {_ratio("total_error_count", "total_usage_count")} AS error_rate_per_usage,
    {_ratio("total_error_count", "subscription_count")} AS error_count_per_subscription,
    {_ratio("ticket_count", "subscription_count")} AS tickets_per_subscription,
    {_ratio("escalated_ticket_count", "ticket_count")} AS escalation_rate,
    CASE WHEN ticket_count > 0 THEN avg_resolution_time_hours END AS resolution_hours_per_ticket,
    CASE WHEN ticket_count > 0 THEN avg_first_response_time_minutes END AS response_minutes_per_ticket,
    (ticket_count > 0)::INT AS has_support_tickets, (escalated_ticket_count > 0)::INT AS has_escalation,
    {_ratio("total_mrr", "subscription_count")} AS mrr_per_subscription,
    {_ratio("total_arr", "subscription_count")} AS arr_per_subscription,
    {_ratio("total_mrr", "total_seats")} AS mrr_per_seat, {_ratio("total_arr", "total_seats")} AS arr_per_seat,
    {_ratio("subscription_count", "total_seats")} AS subscriptions_per_seat,
    (trial_subscription_count > 0)::INT AS has_trial_subscription,
    (auto_renew_rate >= 0.5)::INT AS has_auto_renew_majority,
    (churn_event_count > 0)::INT AS has_churn_history, (total_refund_amount_usd > 0)::INT AS has_refund_history,
    {_history_ratios("")},
    coalesce(features_used_per_subscription + usage_count_per_subscription - error_count_per_subscription, 0)
        AS engagement_minus_friction,
    (ticket_count + escalated_ticket_count)::DOUBLE AS support_pressure_score,
    total_mrr::DOUBLE + total_arr::DOUBLE / 12 AS commercial_value_score
FROM ({ACCOUNT_MART_SQL})"""

SUBSCRIPTION_FEATURE_TABLE_SQL = f"""
SELECT subscription_id, target_churn_subscription,
    {_ratio("total_usage_count", "usage_event_count")} AS usage_count_per_event,
    {_ratio("total_usage_duration_secs", "usage_event_count")} AS usage_duration_per_event,
    {_ratio("total_error_count", "total_usage_count")} AS error_rate_per_usage,
    {_ratio("unique_features_used", "usage_event_count")} AS feature_breadth_ratio,
    {_ratio("mrr_amount", "seats")} AS mrr_per_seat, {_ratio("arr_amount", "seats")} AS arr_per_seat,
    (0 IN (mrr_amount, arr_amount))::INT AS has_zero_revenue, 1 - is_trial AS is_paid_subscription,
    account_ticket_count::DOUBLE AS account_ticket_pressure_per_subscription,
    {_ratio("account_escalated_ticket_count", "account_ticket_count")} AS account_escalation_rate,
    {_ratio("account_ticket_count", "seats")} AS account_ticket_per_seat,
    {_history_ratios("account_")}, (account_churn_event_count > 0)::INT AS has_account_churn_history,
    (total_usage_count - total_error_count)::DOUBLE AS usage_minus_errors,
    account_ticket_count::DOUBLE * total_error_count AS support_friction_interaction,
    {_ratio("is_trial", "1 + coalesce(mrr_per_seat, 0)")} AS trial_low_value_interaction
FROM ({SUBSCRIPTION_MART_SQL})"""

ACCOUNT_FEATURE_CELLS = unpivot_features(
    ACCOUNT_FEATURE_TABLE_SQL, "account_id, target_churn"
)
SUBSCRIPTION_FEATURE_CELLS = unpivot_features(
    SUBSCRIPTION_FEATURE_TABLE_SQL, "subscription_id, target_churn_subscription"
)

ACCOUNT_FEATURE_QUALITY_SQL = _feature_quality_sql(
    f"FROM ({ACCOUNT_FEATURE_CELLS}) WHERE feature NOT LIKE '%_per_ticket'"
)
SUBSCRIPTION_FEATURE_QUALITY_SQL = _feature_quality_sql(SUBSCRIPTION_FEATURE_CELLS)

MANN_WHITNEY_TESTS_SQL = f"""
WITH ranked AS (
    SELECT *, count(v) OVER (PARTITION BY feature, round_even(v, 8)) AS t,
        rank() OVER (PARTITION BY feature ORDER BY round_even(v, 8) NULLS LAST) + (t - 1) / 2 AS r
    FROM ({ACCOUNT_FEATURE_CELLS}) WHERE NOT regexp_matches(feature, '^has_|_per_ticket$')),
sums AS (
    SELECT feature, avg(v) FILTER (target_churn = 0) AS non_churn_mean, avg(v) FILTER (target_churn = 1) AS churn_mean,
        median(v) FILTER (target_churn = 0) AS non_churn_median, median(v) FILTER (target_churn = 1) AS churn_median,
        churn_mean - non_churn_mean AS mean_difference, count(v) AS n, count(v) FILTER (target_churn = 0) AS n0,
        CASE WHEN n0 < n THEN sum(r) FILTER (target_churn = 0 AND t > 0) - n0 * (n0 + 1) / 2 END AS u_statistic,
        n0 * (n - n0) / 12 * (n + 1 - sum(t * t - 1) FILTER (t > 0) / (n * (n - 1))) AS spread,
        CASE WHEN spread > 0 THEN (abs(u_statistic - n0 * (n - n0) / 2) - 0.5) / sqrt(spread)
            ELSE 0 * u_statistic END AS z
    FROM ranked GROUP BY 1)
SELECT *, (p_value < 0.05) IS TRUE AS is_significant, (mean_difference > 0) IS TRUE AS higher_in_churned
FROM (SELECT * EXCLUDE (n, n0, spread, z), {_two_sided_p_value("z")} AS p_value FROM sums)"""

CHI_SQUARE_TESTS_SQL = f"""
WITH cells AS (
    SELECT feature, count(*) AS n,
        count(*) FILTER (v = 0 AND target_churn = 0) AS a, count(*) FILTER (v = 0 AND target_churn = 1) AS b,
        count(*) FILTER (v = 1 AND target_churn = 0) AS c, count(*) FILTER (v = 1 AND target_churn = 1) AS d
    FROM ({ACCOUNT_FEATURE_CELLS}) WHERE starts_with(feature, 'has_') GROUP BY 1),
tested AS (
    SELECT feature, a AS retained_if_0, b AS churned_if_0, c AS retained_if_1, d AS churned_if_1,
        {_ratio("b", "a + b")} AS churn_rate_if_0, {_ratio("d", "c + d")} AS churn_rate_if_1,
        CASE WHEN least(a + b, c + d, a + c, b + d) > 0 THEN list_sum([
            pow(greatest(0, abs(cell[1] - cell[2]) - 0.5), 2) / cell[2]
            FOR cell IN [[a, (a + b) * (a + c) / n], [b, (a + b) * (b + d) / n],
                [c, (c + d) * (a + c) / n], [d, (c + d) * (b + d) / n]]])
        END AS chi2_stat
    FROM cells)
SELECT *, (p_value < 0.05) IS TRUE AS is_significant FROM (
    SELECT *, CASE WHEN chi2_stat IS NOT NULL THEN 1 END AS degrees_of_freedom,
        {_two_sided_p_value("sqrt(chi2_stat)")} AS p_value
    FROM tested)"""

SIGNIFICANT_FEATURES_SQL = f"""
SELECT 'mann_whitney' AS test, feature, u_statistic AS statistic, p_value, higher_in_churned
FROM ({MANN_WHITNEY_TESTS_SQL}) WHERE is_significant
UNION ALL SELECT 'chi_square', feature, chi2_stat, p_value, churn_rate_if_1 > churn_rate_if_0
FROM ({CHI_SQUARE_TESTS_SQL}) WHERE is_significant"""

_ACCOUNTS_WITH_FEATURES = f"SELECT * FROM ({ACCOUNT_MART_SQL}) JOIN ({ACCOUNT_FEATURE_TABLE_SQL}) USING (account_id)"
_CANDIDATES = f"""
SELECT * EXCLUDE (
    account_name, industry, country, signup_date, referral_source, plan_tier, churn_flag, churn_flag_num, target_churn)
FROM ({_ACCOUNTS_WITH_FEATURES})"""

ACCOUNT_MODEL_MATRIX_SQL = f"""
SELECT account_id, target_churn, COLUMNS(* EXCLUDE (account_id, target_churn))::DOUBLE
FROM ({_CANDIDATES})
JOIN (SELECT account_id, (churn_flag IS TRUE)::INT AS target_churn FROM accounts) USING (account_id)"""

SUBSCRIPTION_MODEL_MATRIX_SQL = f"""
SELECT subscription_id, target_churn_subscription, COLUMNS(* EXCLUDE (
    subscription_id, account_id, start_date, end_date, plan_tier, billing_frequency, industry, country,
    referral_source, signup_date, churn_flag, churn_flag_num, target_churn_subscription))::DOUBLE
FROM ({SUBSCRIPTION_MART_SQL}) JOIN ({SUBSCRIPTION_FEATURE_TABLE_SQL})
USING (subscription_id, target_churn_subscription)"""

_SELECTION_CTES = f"""
candidates AS MATERIALIZED ({_CANDIDATES}),
cells AS MATERIALIZED ({unpivot_features("FROM candidates", "account_id")}),
names AS (SELECT alias(COLUMNS(* EXCLUDE (account_id))) FROM candidates LIMIT 1),
screened AS (
    SELECT feature, list_position((SELECT [*COLUMNS(*)] FROM names), feature) AS feature_position,
        CASE WHEN regexp_matches(feature, 'churn|refund') THEN 'leakage'
            WHEN count(DISTINCT v) + (count(v) < count(*))::INT <= 2 THEN 'near_constant' END AS fault
    FROM cells GROUP BY 1),
usable AS (FROM cells JOIN screened USING (feature) WHERE fault IS NULL),
pairs AS (
    SELECT a.feature AS feature_1, b.feature AS feature_2, abs(nullif(corr(a.v, b.v), 'NaN')) AS abs_correlation,
        min(a.feature_position) AS first_position
    FROM usable a JOIN usable b ON a.account_id = b.account_id AND a.feature_position < b.feature_position
    GROUP BY 1, 2 HAVING abs_correlation > 0.9),
verdicts AS (
    SELECT feature, feature_position,
        coalesce(fault, CASE WHEN count(feature_1) > 0 THEN 'correlated' ELSE 'kept' END) AS verdict,
        arg_min(feature_1, first_position) AS correlated_with
    FROM screened LEFT JOIN pairs ON feature = feature_2 GROUP BY feature, feature_position, fault)"""

ACCOUNT_FEATURE_SELECTION_SQL = f"WITH {_SELECTION_CTES} SELECT * FROM verdicts"
HIGH_CORRELATION_PAIRS_SQL = (
    f"WITH {_SELECTION_CTES} SELECT * EXCLUDE (first_position) FROM pairs"
)

_RATIO = _ratio("{}", "{}")
_PRODUCT = "coalesce({}, 0) * coalesce({}, 0)"
_INTERACTIONS = {
    "tickets_per_seat": (_RATIO, "ticket_count", "total_seats"),
    "escalations_per_ticket": (_RATIO, "escalated_ticket_count", "ticket_count"),
    "errors_per_ticket": (_RATIO, "total_error_count", "ticket_count"),
    "usage_per_seat": (_RATIO, "usage_count_per_subscription", "seats"),
    "feature_breadth_per_seat": (_RATIO, "features_used_per_subscription", "seats"),
    "mrr_per_usage_unit": (_RATIO, "avg_mrr", "usage_count_per_subscription"),
    "error_support_interaction": (
        _PRODUCT,
        "error_count_per_subscription",
        "tickets_per_subscription",
    ),
    "escalation_error_interaction": (
        _PRODUCT,
        "escalation_rate",
        "error_count_per_subscription",
    ),
    "trial_low_value_interaction": (
        "{} * (1 / nullif(1 + coalesce({}, 0), 0))",
        "trial_rate",
        "mrr_per_seat",
    ),
}

_ALL_INTERACTIONS = ", ".join(
    f"{formula.format(*inputs)} AS {name}"
    for name, (formula, *inputs) in _INTERACTIONS.items()
)
ACCOUNT_INTERACTION_FEATURES_SQL = (
    f"SELECT account_id, {_ALL_INTERACTIONS} FROM ({_ACCOUNTS_WITH_FEATURES})"
)

_SELECTED_INTERACTIONS = " UNION ALL ".join(
    f"""SELECT account_id, '{name}', {formula.format(*inputs)} FROM candidates
    WHERE (SELECT count(*) FROM verdicts WHERE verdict = 'kept' AND feature IN {tuple(inputs)}) = 2"""
    for name, (formula, *inputs) in _INTERACTIONS.items()
)
_SKEW_CTES = f"""{_SELECTION_CTES},
enriched AS MATERIALIZED (
    SELECT account_id, feature, v FROM cells JOIN verdicts USING (feature) WHERE verdict = 'kept'
    UNION ALL {_SELECTED_INTERACTIONS}),
skew AS (
    SELECT feature, CASE WHEN count(v) < 3 THEN NULL WHEN min(v) = max(v) THEN 0 ELSE skewness(v) END AS original_skew,
        (original_skew > 1 AND count(*) FILTER (v >= 0) = count(*)) IS TRUE AS is_transformed,
        CASE WHEN is_transformed THEN skewness(ln(1 + abs(v))) END AS transformed_skew
    FROM enriched GROUP BY 1)"""

FEATURE_SKEW_REPORT_SQL = f"WITH {_SKEW_CTES} SELECT * FROM skew"

_CLIPPED_FEATURES = ("tickets_per_seat", "feature_breadth_per_seat")
_FLAGGED_FEATURES = ("escalation_error_interaction", "trial_low_value_interaction")
ACCOUNT_ADJUSTED_FEATURES_SQL = f"""
WITH {_SKEW_CTES},
cut AS (
    SELECT *, quantile_cont(v, 0.99) OVER (PARTITION BY feature) AS q99,
        quantile_cont(v, 0.9) OVER (PARTITION BY feature) AS q90
    FROM enriched WHERE feature IN {_CLIPPED_FEATURES + _FLAGGED_FEATURES}),
plain AS (FROM enriched WHERE feature NOT IN {_CLIPPED_FEATURES + _FLAGGED_FEATURES})
SELECT account_id, feature, v AS feature_value FROM plain
UNION ALL SELECT account_id, 'log1p_' || feature, ln(1 + abs(v))
    FROM plain JOIN skew USING (feature) WHERE is_transformed
UNION ALL SELECT account_id, feature || '_clipped', CASE WHEN v > q99 THEN q99 ELSE v END
    FROM cut WHERE feature IN {_CLIPPED_FEATURES}
UNION ALL SELECT account_id,
    CASE WHEN feature LIKE 'trial%' THEN 'has_trial_low_value_risk' ELSE 'has_high_' || feature END,
    ((v > q90) IS TRUE)::DOUBLE FROM cut WHERE feature IN {_FLAGGED_FEATURES}"""
