"""Distribution profiles for the numeric, categorical and flag columns of all five tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from holdfast.domain import summaries
from holdfast.domain.rules import is_refunded
from holdfast.operators import profiling, sketches
from holdfast.operators.quantiles import describe_values, melt_numeric
from holdfast.operators.reshape import union_labelled, with_null_row
from holdfast.operators.selection import numeric_columns
from holdfast.schema import CHURN_EVENTS, SUPPORT_TICKETS, Entity
from holdfast.sources.tables import Tables

# The quartiles, plus the two upper percentiles used as thresholds for flagging and capping features.
APPROX_PERCENTILES = (25, 50, 75, 90, 99)


def _unpivot_numeric_columns(df: DataFrame, variable_column: str) -> DataFrame:
    return melt_numeric(with_null_row(df), numeric_columns(df), name=variable_column)


def numeric_profile(tables: Tables) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each measure."""
    unpivoted_df = tables.stack(
        lambda entity, df: _unpivot_numeric_columns(
            df.select(*entity.measures), "column_name"
        )
    )
    return describe_values(unpivoted_df, ["table_name", "column_name"])


def entity_summary_profile(
    tables: Tables, adoption: DataFrame | None = None
) -> DataFrame:
    """Compute descriptive statistics for usage per subscription and for tickets and churn events per account.

    Pass ``adoption`` to reuse a precomputed feature adoption summary of the usage log.
    """
    summary_dfs = {
        "adoption": (
            summaries.feature_adoption(tables.usage) if adoption is None else adoption
        ),
        "support": summaries.summarise_support_by_account(tables.tickets),
        "churn": summaries.summarise_churn_by_account(tables.churn_events),
    }
    unpivoted_df = union_labelled(
        "summary_name",
        {
            name: _unpivot_numeric_columns(df, "measure")
            for name, df in summary_dfs.items()
        },
    )
    return describe_values(unpivoted_df, ["summary_name", "measure"])


def category_and_flag_domains(tables: Tables, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent values of each categorical and flag column."""
    return tables.stack(
        lambda entity, df: profiling.most_frequent_values(
            df, [*entity.categories, *entity.flags], k
        )
    )


def value_distributions(tables: Tables) -> DataFrame:
    """Compute value counts and percentages for categories, flags, satisfaction scores and refund status."""

    def compute_distribution(entity: Entity, df: DataFrame) -> DataFrame:
        columns = [*entity.categories, *entity.flags]
        if entity is SUPPORT_TICKETS:
            columns.append("satisfaction_score")
        if entity is CHURN_EVENTS:
            df = df.withColumn("has_refund", coalesce(is_refunded(), lit(False)))
            columns.append("has_refund")
        return profiling.value_distribution(df, columns)

    return tables.stack(compute_distribution)


def estimate_quantiles(tables: Tables) -> DataFrame:
    """Estimate the quartiles and upper percentiles of each measure using sketches."""
    return tables.stack(
        lambda entity, df: sketches.approx_quantiles(
            df, entity.measures, APPROX_PERCENTILES
        )
    )


def estimate_distinct_ids(tables: Tables) -> DataFrame:
    """Estimate the distinct count of each primary and foreign key using sketches."""
    return tables.stack(
        lambda entity, df: sketches.approx_distinct(df, entity.identifiers)
    )
