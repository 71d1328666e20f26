"""Per-account ticket and churn summaries, updated incrementally one batch at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from holdfast.domain.summaries import churn_summary, aggregate_by_key
from holdfast.functions.aggregates import count_true, row_count
from holdfast.functions.arithmetic import divide_or_null
from holdfast.operators.reshape import create_empty_df
from holdfast.runtime import materialize
from holdfast.schema import CHURN_EVENTS, SUPPORT_TICKETS
from holdfast.sources.keyed import KeyedTable
from holdfast.sources.store import Store
from holdfast.sources.tables import read_tables

_KEY = "account_id"
# Averages cannot be merged, so store the sum and non-null count instead.
_AVERAGED = (
    "resolution_time_hours",
    "first_response_time_minutes",
    "satisfaction_score",
)
# These measures are merged with max; all others are summed.
_MAXIMA = (
    "latest_churn_date",
    "any_preceding_upgrade",
    "any_preceding_downgrade",
    "any_reactivation",
)


def _summarize_delivery(tickets: DataFrame, churn_events: DataFrame) -> DataFrame:
    """Aggregate a batch to one row per account and input table, with nulls for the other table's measures."""
    support_df = aggregate_by_key(
        tickets,
        _KEY,
        ticket_count=row_count(),
        escalation_count=count_true("escalation_flag"),
        **{f"{name}_sum": F.sum(name) for name in _AVERAGED},
        **{f"{name}_values": count(name) for name in _AVERAGED},
    )
    return support_df.unionByName(
        churn_summary(churn_events.dropna(subset=_KEY)), allowMissingColumns=True
    )


class AccountHistory:
    """The support and churn summaries of the customer base, stored as mergeable partial aggregates.

    A merge reads only the new batch and the stored summary, without reprocessing earlier batches.
    The updated accounts and the batch ID are committed atomically, so an interrupted merge is
    never partially applied.
    """

    def __init__(self, store: Store, name: str = "summaries/account_history"):
        empty_tickets_df = create_empty_df(store.spark, SUPPORT_TICKETS.clean_schema)
        empty_events_df = create_empty_df(store.spark, CHURN_EVENTS.clean_schema)
        self._schema = _summarize_delivery(empty_tickets_df, empty_events_df).schema
        self._churn_measures = churn_summary(empty_events_df).columns[1:]
        self._table = KeyedTable(store, name, _KEY, self._schema)

    @property
    def deliveries(self) -> list[str]:
        """The IDs of the batches merged so far, in merge order."""
        return list(self._table.notes.get("deliveries", []))

    def merge(self, batch_id: str, tickets: DataFrame, churn_events: DataFrame) -> bool:
        """Upsert the account summaries for a batch. Skip it and return False if its ID was already merged."""
        merged_ids = self.deliveries
        if batch_id in merged_ids:
            return False
        batch_df = materialize(_summarize_delivery(tickets, churn_events))
        existing_df = self._table.read().join(batch_df, _KEY, "left_semi")
        agg_exprs = [
            (F.max if field.name in _MAXIMA else F.sum)(field.name)
            .cast(field.dataType)
            .alias(field.name)
            for field in self._schema[1:]
        ]
        self._table.upsert(
            existing_df.unionByName(batch_df).groupBy(_KEY).agg(*agg_exprs),
            deliveries=[*merged_ids, batch_id],
        )
        return True

    def read(self) -> DataFrame:
        """Return one row per account, equivalent to a full recompute over all merged batches."""
        averages = [
            divide_or_null(f"{name}_sum", f"{name}_values").alias(f"avg_{name}")
            for name in _AVERAGED
        ]
        return self._table.read().select(
            _KEY, "ticket_count", "escalation_count", *averages, *self._churn_measures
        )


def merge_account_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the tickets and churn events in ``source`` into the stored per-account history, and return it.

    The source path is used as the batch ID, so each batch must have its own directory.
    """
    history = AccountHistory(Store(spark, output))
    batch = read_tables(spark, source)
    history.merge(
        Store(spark, source).folder.path(""), batch.tickets, batch.churn_events
    )
    return history.read()
