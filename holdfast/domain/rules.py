"""Business rules shared by audits, reports and features. Each evaluates to null when the result is unknown."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif

MONTHS_PER_YEAR = 12
# Satisfaction score range (min, max) and the sentinel value for unrated tickets.
RATING_SCALE = (1, 5)
NOT_RATED = 0


def rated_score() -> Column:
    """Return the ticket's satisfaction score, or null if it is unrated."""
    return nullif("satisfaction_score", lit(NOT_RATED))


def expected_arr() -> Column:
    """Compute a subscription's expected ARR from its MRR."""
    return (col("mrr_amount") * MONTHS_PER_YEAR).cast("decimal(15,2)")


def arr_matches() -> Column:
    """Check whether ARR matches the expected value to the cent."""
    return col("arr_amount") == expected_arr()


def is_zero_revenue() -> Column:
    """Check whether a subscription's MRR or ARR is 0."""
    return (col("mrr_amount") == 0) | (col("arr_amount") == 0)


def is_zero_usage() -> Column:
    """Check whether a usage record's count or duration is 0."""
    return (col("usage_count") == 0) | (col("usage_duration_secs") == 0)


def is_refunded() -> Column:
    """Check whether a churn event has a positive refund amount."""
    return col("refund_amount_usd") > 0
