"""Schemas of the five business entities, shared by ingestion, type casting, cleaning and auditing.

Each entity passes through three layers. *Raw* tables store every column as a string. *Typed* tables
use date and numeric types, with flags as 0/1. *Clean* tables store flags as booleans.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
FLAG = BooleanType()
INTEGER = IntegerType()
MONEY = DecimalType(12, 2)
HOURS = DecimalType(10, 2)
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_nullable_schema(columns: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable fields from column names and types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Entity:
    """A table definition in the data model.

    Attributes:
        name: the table name.
        columns: column names and their types in the clean layer; the first is the primary key.
        parent: the entity that this table references by foreign key.
        categories: low-cardinality string columns.
        period: start and end columns whose values should be in chronological order.
    """

    name: str
    columns: Mapping[str, DataType]
    parent: Entity | None = None
    categories: tuple[str, ...] = ()
    period: tuple[str, str] | None = None

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def raw_name(self) -> str:
        return f"raw_{self.name}"

    def columns_of(self, *data_types: DataType) -> list[str]:
        return [
            name for name, data_type in self.columns.items() if data_type in data_types
        ]

    @property
    def flags(self) -> list[str]:
        return self.columns_of(FLAG)

    @property
    def measures(self) -> list[str]:
        return self.columns_of(INTEGER, MONEY, HOURS)

    @property
    def temporal(self) -> list[str]:
        return self.columns_of(DATE, TIMESTAMP)

    @property
    def identifiers(self) -> list[str]:
        return [self.key, self.parent.key] if self.parent else [self.key]

    @property
    def raw_schema(self) -> StructType:
        return build_nullable_schema(dict.fromkeys(self.columns, TEXT))

    @property
    def typed_schema(self) -> StructType:
        return build_nullable_schema(
            {**self.columns, **dict.fromkeys(self.flags, INTEGER)}
        )

    @property
    def clean_schema(self) -> StructType:
        return build_nullable_schema(self.columns)


ACCOUNTS = Entity(
    "accounts",
    {
        "account_id": TEXT,
        "account_name": TEXT,
        "industry": TEXT,
        "country": TEXT,
        "signup_date": DATE,
        "referral_source": TEXT,
        "plan_tier": TEXT,
        "seats": INTEGER,
        "is_trial": FLAG,
        "churn_flag": FLAG,
    },
    categories=("industry", "country", "referral_source", "plan_tier"),
)

SUBSCRIPTIONS = Entity(
    "subscriptions",
    {
        "subscription_id": TEXT,
        "account_id": TEXT,
        "start_date": DATE,
        "end_date": DATE,
        "plan_tier": TEXT,
        "seats": INTEGER,
        "mrr_amount": MONEY,
        "arr_amount": MONEY,
        "is_trial": FLAG,
        "upgrade_flag": FLAG,
        "downgrade_flag": FLAG,
        "churn_flag": FLAG,
        "billing_frequency": TEXT,
        "auto_renew_flag": FLAG,
    },
    parent=ACCOUNTS,
    categories=("plan_tier", "billing_frequency"),
    period=("start_date", "end_date"),
)

FEATURE_USAGE = Entity(
    "feature_usage",
    {
        "usage_id": TEXT,
        "subscription_id": TEXT,
        "usage_date": DATE,
        "feature_name": TEXT,
        "usage_count": INTEGER,
        "usage_duration_secs": INTEGER,
        "error_count": INTEGER,
        "is_beta_feature": FLAG,
    },
    parent=SUBSCRIPTIONS,
)

SUPPORT_TICKETS = Entity(
    "support_tickets",
    {
        "ticket_id": TEXT,
        "account_id": TEXT,
        "submitted_at": TIMESTAMP,
        "closed_at": TIMESTAMP,
        "resolution_time_hours": HOURS,
        "priority": TEXT,
        "first_response_time_minutes": INTEGER,
        "satisfaction_score": INTEGER,
        "escalation_flag": FLAG,
    },
    parent=ACCOUNTS,
    categories=("priority",),
    period=("submitted_at", "closed_at"),
)

CHURN_EVENTS = Entity(
    "churn_events",
    {
        "churn_event_id": TEXT,
        "account_id": TEXT,
        "churn_date": DATE,
        "reason_code": TEXT,
        "refund_amount_usd": MONEY,
        "preceding_upgrade_flag": FLAG,
        "preceding_downgrade_flag": FLAG,
        "is_reactivation": FLAG,
        "feedback_text": TEXT,
    },
    parent=ACCOUNTS,
    categories=("reason_code",),
)

ENTITIES = (ACCOUNTS, SUBSCRIPTIONS, FEATURE_USAGE, SUPPORT_TICKETS, CHURN_EVENTS)
PARENTS = (ACCOUNTS, SUBSCRIPTIONS)
CHILDREN = tuple(entity for entity in ENTITIES if entity.parent)
