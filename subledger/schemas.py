"""Schemas of the raw landing tables and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


DELIVERY = [
    StructField("src_file", StringType(), True),
    StructField("line_no", LongType(), True),
    StructField("ingested_at", TimestampType(), True),
]

# Landed rows: every payload value is text, plus the delivery columns.
ACCOUNT_FIELDS = ("user_id", "email", "signup_date", "company_size", "industry")
SUB_EVENT_FIELDS = ("subscription_id", "user_id", "plan_id", "event_type", "event_date")
USAGE_FIELDS = ("event_id", "user_id", "event_type", "feature_name", "event_ts")

ACCOUNTS = StructType(_text(*ACCOUNT_FIELDS) + DELIVERY)
SUB_EVENTS = StructType(_text(*SUB_EVENT_FIELDS) + DELIVERY)
USAGE_LOG = StructType(_text(*USAGE_FIELDS) + DELIVERY)

# Warehouse tables.
DIM_USERS = StructType(
    [
        StructField("user_key", LongType(), False),
        StructField("user_id", StringType(), False),
        StructField("email", StringType(), True),
        StructField("signup_date", DateType(), True),
        StructField("company_size", StringType(), True),
        StructField("industry", StringType(), True),
        StructField("updated_at", TimestampType(), True),
    ]
)
DIM_PLANS = StructType(
    [
        StructField("plan_key", LongType(), False),
        StructField("plan_id", StringType(), False),
        StructField("plan_name", StringType(), False),
        StructField("monthly_price", MONEY, False),
    ]
)
DIM_DATES = StructType(
    [
        StructField("date_key", IntegerType(), False),
        StructField("date", DateType(), False),
        StructField("year", IntegerType(), False),
        StructField("month", IntegerType(), False),
        StructField("quarter", IntegerType(), False),
        StructField("day_of_week", StringType(), False),
    ]
)
FACTS = StructType(
    [
        StructField("sub_key", LongType(), False),
        StructField("subscription_id", StringType(), True),
        StructField("user_key", LongType(), False),
        StructField("plan_key", LongType(), False),
        StructField("date_key", IntegerType(), False),
        StructField("event_type", StringType(), False),
        StructField("mrr_amount", MONEY, False),
    ]
)
FACT_COLUMNS = [f.name for f in FACTS.fields]
DIM_USER_COLUMNS = [f.name for f in DIM_USERS.fields]

# Column length limits of the warehouse tables (characters).
LENGTH_LIMITS = {
    "dim_users": {"user_id": 50, "email": 255, "company_size": 20, "industry": 50},
    "dim_plans": {"plan_id": 20, "plan_name": 50},
    "fact_subscriptions": {"event_type": 20},
}

# Allowed values of lifecycle events.
EVENT_TYPES = ("signup", "upgrade", "downgrade", "cancel")
PLAN_IDS = ("free", "pro", "enterprise")

USAGE_TS_OK = StructField("ts_ok", BooleanType(), False)
EVENT_TS = StructField("event_ts", TimestampNTZType(), True)
