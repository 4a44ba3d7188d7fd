"""Tables that keep what the warehouse's current state does not show: every version of a
user's attributes, each customer's months, and the plan behind each usage event."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.functions import date_key
from subledger.operators import cleaning, lifecycle
from subledger.operators.warehouse import too_long

ATTRIBUTES = ("email", "company_size", "industry")


def accepted_exports(accounts: DataFrame) -> DataFrame:
    """Cleaned export rows that a load of their file accepts: the first row per user and
    file, unless its date or the length of a value rejects it.  A file delivered twice
    counts once.  Needs ``ingested_at``."""
    rest = [c for c in accounts.columns if c not in ("src_file", "user_id", "line_no")]
    first = accounts.where("user_id IS NOT NULL").groupBy("src_file", "user_id").agg(F.min(F.struct("line_no", *rest)).alias("row"))
    return cleaning.parse_users(first.select("src_file", "user_id", "row.*"), "ingested_at").where(too_long().isNull())


def user_versions(accounts: DataFrame, dim: DataFrame) -> DataFrame:
    """Every version of each user's attributes with its period of validity.

    A user starts with their row in ``dim``, valid since ever, or with their first
    accepted export row.  An export that changes no attribute makes no version.  The
    signup date never changes.  Windows run over one row per user and exported file."""
    known = dim.select("user_id", *ATTRIBUTES, "signup_date")
    rows = accepted_exports(accounts).select(*known.columns, "ingested_at", "src_file").unionByName(known, allowMissingColumns=True)
    landed = Window.partitionBy("user_id").orderBy(F.asc_nulls_first("ingested_at"), F.asc_nulls_first("src_file"))
    now = F.struct(*ATTRIBUTES)
    before = F.lag(now).over(landed)
    rows = rows.select(
        "user_id", *ATTRIBUTES, "ingested_at", "src_file",
        F.first("signup_date").over(landed).alias("signup_date"),
        (before.isNull() | ~now.eqNullSafe(before)).alias("changed"),
    )
    return rows.where("changed").select(
        "user_id",
        F.row_number().over(landed).alias("version"),
        "email", "signup_date", "company_size", "industry",
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(landed).alias("valid_to"),
    )


def customer_months(users: DataFrame, facts: DataFrame, plans: DataFrame, usage: DataFrame, as_of: date) -> DataFrame:
    """One row per customer and month, from the month of their first fact to that of
    ``as_of``: plan and MRR at its end, MRR at its start, and product usage.

    Facts become one row per user and month first.  Each such state then fills the months
    up to the next one, so no window runs over the filled table."""
    states = lifecycle.month_states(lifecycle.facts_as_of(facts, as_of))
    closing = F.when(F.col("active"), F.col("mrr")).otherwise(0)
    opening = F.when(F.col("prev_active"), F.col("prev_mrr")).otherwise(0)
    end = F.coalesce(F.col("next_m") - 1, F.lit(as_of.year * 12 + as_of.month - 1))
    filled = states.select(
        "user_key", F.when(F.col("active"), F.col("plan_key")).alias("plan_key"), F.col("_m").alias("first_m"),
        opening.alias("opening"), closing.alias("closing"), F.explode(F.sequence("_m", end)).alias("m"),
    )
    filled = filled.select(
        "user_key", "plan_key", F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)).alias("month_start"),
        F.when(F.col("m") == F.col("first_m"), F.col("opening")).otherwise(F.col("closing")).cast("decimal(10,2)").alias("opening_mrr"),
        F.col("closing").cast("decimal(10,2)").alias("closing_mrr"),
    )
    # by day first, so that a very active user is counted in many tasks
    daily = usage.groupBy("user_id", "event_date").agg(F.count("*").alias("events"))
    monthly = daily.groupBy("user_id", F.trunc("event_date", "month").alias("month_start")).agg(
        F.sum("events").alias("usage_events"), F.count("*").alias("active_days")
    )
    months = filled.join(users.select("user_key", "user_id", "company_size", "industry"), "user_key")
    months = months.join(plans.select("plan_key", "plan_name"), "plan_key", "left").join(monthly, ["user_id", "month_start"], "left")
    return months.select(
        "user_id", "month_start", "company_size", "industry", "plan_name", "opening_mrr", "closing_mrr",
        F.coalesce("usage_events", F.lit(0)).alias("usage_events"), F.coalesce("active_days", F.lit(0)).alias("active_days"),
    )


def usage_facts(usage: DataFrame, users: DataFrame, facts: DataFrame) -> DataFrame:
    """Usage events of known users with the plan that each user had that day (null before
    their first fact and after a cancel).

    A user's plans become periods that cover all time, so one join finds both user and
    plan, and each event meets one period."""
    place = F.struct("date_key", "sub_key", "event_type", "plan_key")
    daily = lifecycle.dedup_facts(facts).groupBy("user_key", "date_key").agg(F.max(place).alias("last"))
    plan = F.when(F.col("last.event_type") != "cancel", F.col("last.plan_key")).alias("plan_key")
    start = users.select("user_key", F.lit(0).alias("since"), F.lit(None).cast("bigint").alias("plan_key"))
    periods = start.unionByName(daily.select("user_key", F.col("date_key").alias("since"), plan))
    until = F.lead("since").over(Window.partitionBy("user_key").orderBy("since"))
    periods = periods.withColumn("until", F.coalesce(until, F.lit(2**31 - 1))).join(users.select("user_key", "user_id"), "user_key")
    keyed = usage.withColumn("date_key", date_key("event_date"))
    during = (F.col("date_key") >= F.col("since")) & (F.col("date_key") < F.col("until"))
    found = keyed.join(periods.withColumnRenamed("user_id", "known_id"), (F.col("user_id") == F.col("known_id")) & during)
    return found.select("event_id", "user_key", "plan_key", "date_key", "event_type", "feature_name", "event_ts")
