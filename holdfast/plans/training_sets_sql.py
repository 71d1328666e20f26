"""DuckDB SQL for the training-set jobs that do not use random sampling."""

from holdfast.plans.features_sql import (
    ACCOUNT_FEATURE_CELLS,
    SUBSCRIPTION_FEATURE_TABLE_SQL,
)

_ID_AND_LABEL_COLUMNS = "subscription_id, target_churn_subscription"
_FEATURE_COLUMNS_SQL = f"COLUMNS(* EXCLUDE ({_ID_AND_LABEL_COLUMNS}))"

IMPUTED_SCALED_FEATURES_SQL = rf"""
SELECT {_ID_AND_LABEL_COLUMNS}, count(*) OVER () / (2 * count(*) OVER (PARTITION BY target_churn_subscription)) AS class_weight,
    coalesce(({_FEATURE_COLUMNS_SQL} - avg({_FEATURE_COLUMNS_SQL}) OVER ()) / nullif(stddev_pop({_FEATURE_COLUMNS_SQL}) OVER (), 0), 0) AS "\0"
FROM (
    SELECT {_ID_AND_LABEL_COLUMNS}, coalesce({_FEATURE_COLUMNS_SQL}::DOUBLE, median({_FEATURE_COLUMNS_SQL}::DOUBLE) OVER (), 0) AS "\0"
    FROM ({SUBSCRIPTION_FEATURE_TABLE_SQL}))"""

# Brute-force nearest-neighbour search, only feasible on test-sized data.
CHURNED_ACCOUNT_NEIGHBOURS_SQL = f"""
WITH filled AS (
    SELECT * REPLACE (coalesce(v, median(v) OVER (PARTITION BY feature), 0) AS v)
    FROM ({ACCOUNT_FEATURE_CELLS}) WHERE NOT regexp_matches(feature, 'churn|refund')),
vectors AS (SELECT account_id, list(v ORDER BY feature) AS vector FROM filled WHERE target_churn = 1 GROUP BY 1),
distances AS (
    SELECT a.account_id, b.account_id AS neighbour_id, list_distance(a.vector, b.vector) AS distance
    FROM vectors a JOIN vectors b ON a.account_id <> b.account_id)
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY distance, neighbour_id)::INT AS neighbour_rank,
    neighbour_id, distance
FROM distances QUALIFY neighbour_rank <= 5"""
