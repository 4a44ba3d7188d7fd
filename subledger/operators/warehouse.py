"""Building the warehouse: plan and date dimensions, surrogate keys, the user
upsert, key resolution and the fact append."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions import date_key
from subledger.operators.keys import max_key, sequential_ids
from subledger.schemas import DIM_USER_COLUMNS, FACT_COLUMNS, LENGTH_LIMITS

# The plan dimension: key, id, name and monthly price of each plan.
PLANS = [
    (1, "free", "Free", "0.00"),
    (2, "pro", "Pro", "29.00"),
    (3, "enterprise", "Enterprise", "99.00"),
]


def default_plans(spark: SparkSession) -> DataFrame:
    rows = ", ".join(f"({k}L, '{i}', '{n}', CAST({p} AS DECIMAL(10,2)))" for k, i, n, p in PLANS)
    return spark.sql(f"SELECT * FROM VALUES {rows} AS t(plan_key, plan_id, plan_name, monthly_price)")


def dim_plans(plans: DataFrame) -> DataFrame:
    return plans.select(
        F.col("plan_key").cast("bigint"), "plan_id", "plan_name", F.col("monthly_price").cast("decimal(10,2)")
    )


def dim_dates(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; weekday names are
    blank-padded to 9 characters."""
    days = spark.range((end - start).days + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    return days.select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.quarter("date").alias("quarter"),
        F.rpad(F.date_format("date", "EEEE"), 9, " ").alias("day_of_week"),
    )


def _date_of(key: int) -> date:
    return date(key // 10000, key // 100 % 100, key % 100)


def calendar_bounds(facts: DataFrame, start: date, end: date) -> tuple[date, date]:
    """``start``..``end`` widened to cover every fact date."""
    lo, hi = facts.agg(F.min("date_key"), F.max("date_key")).first()
    if lo is not None:
        start = min(start, _date_of(lo))
        end = max(end, _date_of(hi))
    return start, end


def assign_surrogate_keys(users: DataFrame, dim: DataFrame) -> DataFrame:
    """(user_id, user_key, is_new) for each non-null user of the batch: known users
    keep their key; new users get the next keys in file order of their row."""
    batch = users.where(F.col("user_id").isNotNull())
    known = batch.join(dim.select("user_id", "user_key"), "user_id").select(
        "user_id", "user_key", F.lit(False).alias("is_new")
    )
    new = batch.join(dim.select("user_id"), "user_id", "left_anti").select("user_id", "src_file", "line_no")
    numbered = sequential_ids(new, ["src_file", "line_no", "user_id"], "user_key", max_key(dim, "user_key"))
    return known.unionByName(numbered.select("user_id", "user_key", F.lit(True).alias("is_new")))


def _instant(ts: datetime) -> F.Column:
    """A UTC wall-clock time as a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.lit(calendar.timegm(ts.timetuple())))


def too_long() -> F.Column:
    """Why the dimension has no room for a user: ``long_<column>`` for the first value
    over its limit, null if all fit."""
    limits = LENGTH_LIMITS["dim_users"].items()
    return F.coalesce(*[F.when(F.char_length(c) > n, F.lit(f"long_{c}")) for c, n in limits])


def upsert_users(users: DataFrame, dim: DataFrame, load_ts: datetime) -> DataFrame:
    """The user dimension after merging the batch: matched users keep key and
    signup date and take email, size and industry from the batch (nulls
    included) with ``updated_at`` = load time; new users are added; nothing is
    deleted.  A user with a value that is too long is left out whole, which leaves a
    gap in the new keys."""
    batch = users.where(F.col("user_id").isNotNull())
    keys = assign_surrogate_keys(batch, dim)
    b = batch.where(too_long().isNull()).join(keys.select("user_id", "user_key"), "user_id").select(
        "user_id",
        F.col("user_key").alias("b_key"),
        F.col("email").alias("b_email"),
        F.col("signup_date").alias("b_signup"),
        F.col("company_size").alias("b_size"),
        F.col("industry").alias("b_industry"),
        F.lit(True).alias("in_batch"),
    )
    d = dim.select(*DIM_USER_COLUMNS).withColumn("in_dim", F.lit(True))
    j = d.join(b, "user_id", "full_outer")
    in_batch = F.coalesce(F.col("in_batch"), F.lit(False))
    in_dim = F.coalesce(F.col("in_dim"), F.lit(False))

    def pick(batch_col: str, dim_col: str) -> F.Column:
        return F.when(in_batch, F.col(batch_col)).otherwise(F.col(dim_col))

    return j.select(
        F.when(in_dim, F.col("user_key")).otherwise(F.col("b_key")).cast("bigint").alias("user_key"),
        "user_id",
        pick("b_email", "email").alias("email"),
        F.when(in_dim, F.col("signup_date")).otherwise(F.col("b_signup")).alias("signup_date"),
        pick("b_size", "company_size").alias("company_size"),
        pick("b_industry", "industry").alias("industry"),
        F.when(in_dim & in_batch, _instant(load_ts))
        .when(in_dim, F.col("updated_at"))
        .cast("timestamp")
        .alias("updated_at"),
    )


@dataclass
class Resolved:
    events: DataFrame  # events with user_key and plan_key
    misses: DataFrame  # one row: events without a user, without a plan


def resolve_keys(events: DataFrame, dim: DataFrame, plans: DataFrame) -> Resolved:
    """Swap user_id and plan_id for surrogate keys; events missing either are
    dropped after the misses are counted."""
    u = dim.select("user_id", "user_key").withColumn("_u", F.lit(True))
    p = plans.select("plan_id", "plan_key").withColumn("_p", F.lit(True))
    j = events.join(u, "user_id", "left").join(p, "plan_id", "left")
    misses = j.agg(
        F.count_if(F.col("_u").isNull()).cast("bigint").alias("missing_user"),
        F.count_if(F.col("_p").isNull()).cast("bigint").alias("missing_plan"),
    )
    kept = j.where(F.col("_u").isNotNull() & F.col("_p").isNotNull()).drop("_u", "_p")
    return Resolved(events=kept, misses=misses)


def new_fact_rows(resolved: DataFrame, after: F.Column | int) -> DataFrame:
    """Resolved events as fact rows with the keys that follow ``after``, in file order
    of each event's landed row."""
    return sequential_ids(resolved, ["src_file", "line_no", "subscription_id"], "sub_key", after).select(*FACT_COLUMNS)


def table_counts(users: DataFrame, plans: DataFrame, dates: DataFrame, facts: DataFrame) -> DataFrame:
    parts = [("dim_users", users), ("dim_plans", plans), ("dim_dates", dates), ("fact_subscriptions", facts)]
    out = None
    for name, df in parts:
        row = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = row if out is None else out.unionByName(row)
    return out


def account_change_log(users: DataFrame, dim: DataFrame) -> DataFrame:
    """Attribute changes the batch makes to users already in the dimension."""
    b = users.where(F.col("user_id").isNotNull())
    j = dim.select("user_id", "email", "company_size", "industry", "signup_date").alias("d").join(
        b.select("user_id", "email", "company_size", "industry", "signup_date").alias("b"), "user_id"
    )
    fields = ["email", "company_size", "industry", "signup_date"]

    def text(side: str, f: str) -> F.Column:
        c = F.col(f"{side}.{f}")
        return F.date_format(c, "yyyy-MM-dd") if f == "signup_date" else c

    changes = F.array(
        *[
            F.struct(F.lit(f).alias("field"), text("d", f).alias("old_value"), text("b", f).alias("new_value"))
            for f in fields
        ]
    )
    e = j.select("user_id", F.inline(changes))
    return e.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).orderBy("user_id", "field")
