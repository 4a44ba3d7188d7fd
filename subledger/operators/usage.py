"""Product-usage analytics.

Usage is the largest and most skewed input (one integration account sends a
large share of all events), so every per-user measure is pre-aggregated to one
row per user, or per (user, day), before it is joined to anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.functions import percent



def usable_events(usage: DataFrame) -> DataFrame:
    """Landed usage with a user and a time, repeated deliveries included: enough for
    counting distinct users, and it needs no shuffle."""
    usable = usage.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    return usable.select("user_id", F.to_date("event_ts").alias("event_date"))


def land_usage(usage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean landed usage: rows without a user or a parseable time are rejected
    (second frame, with ``reason``); of the rest, one row per event_id with
    event_type and feature_name trimmed and lower-cased and an ``event_date``."""
    reason = F.when(F.col("user_id").isNull(), "null_user_id").when(F.col("event_ts").isNull(), "bad_event_ts")
    tagged = usage.withColumn("reason", reason)
    rejected = tagged.where(F.col("reason").isNotNull())
    # One row per event: the first delivery in file order (copies normally share
    # their payload; the first one decides when they do not).  A rank filter of 1
    # is planned with a partial group limit before the shuffle, so an event id
    # with many copies is reduced map-side.
    first = Window.partitionBy("event_id").orderBy("src_file", "line_no")
    kept = (
        tagged.where(F.col("reason").isNull())
        .withColumn("_rn", F.row_number().over(first))
        .where(F.col("_rn") == 1)
        .select(
            "event_id",
            "user_id",
            F.lower(F.trim("event_type")).alias("event_type"),
            F.lower(F.trim("feature_name")).alias("feature_name"),
            "event_ts",
        )
        .withColumn("event_date", F.to_date("event_ts"))
    )
    return kept, rejected


def daily_active_users(usage: DataFrame) -> DataFrame:
    per_user_day = usage.groupBy("event_date", "user_id").agg(F.count(F.lit(1)).alias("n"))
    g = per_user_day.groupBy("event_date").agg(F.count(F.lit(1)).alias("active_users"), F.sum("n").alias("events"))
    return g.select("event_date", F.col("active_users").cast("bigint"), F.col("events").cast("bigint")).orderBy(
        "event_date"
    )


def approx_active_users(usage: DataFrame, rsd: float = 0.01) -> DataFrame:
    monthly = usage.groupBy(F.date_format("event_date", "yyyy-MM").alias("period")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("est_users")
    )
    overall = usage.agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("est_users")).select(
        F.lit("all").alias("period"), "est_users"
    )
    return overall.unionByName(monthly)


def approx_daily_active_users(usage: DataFrame, rsd: float = 0.01) -> DataFrame:
    return usage.groupBy("event_date").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("est_users")
    ).orderBy("event_date")


def approx_feature_reach(usage: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (
        usage.where(F.col("feature_name").isNotNull())
        .groupBy(F.trunc("event_date", "month").alias("month_start"), "feature_name")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("est_users"))
    )


def approx_usage_percentiles(usage: DataFrame, accuracy: int = 10000) -> DataFrame:
    per_user = usage.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    q = per_user.agg(
        F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy).alias("q"), F.max("n").alias("max_events")
    )
    return q.select(
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
        F.col("max_events").cast("bigint"),
    )


def feature_adoption(usage: DataFrame) -> DataFrame:
    all_users = usage.select(F.countDistinct("user_id")).scalar()
    per_user = usage.where(F.col("feature_name").isNotNull()).groupBy("feature_name", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_ts").alias("first")
    )
    g = per_user.groupBy("feature_name").agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").alias("events"), F.min("first").alias("first_seen")
    )
    return g.select(
        "feature_name",
        F.col("users").cast("bigint"),
        F.col("events").cast("bigint"),
        "first_seen",
        percent(F.col("users"), all_users).alias("adoption_pct"),
    ).orderBy(F.desc("users"), "feature_name")


def usage_sessions(usage: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions: a new one starts after more than ``gap_minutes`` without events.

    Skew-safe in two steps.  First, sessions are found within each (user, day),
    so a heavy user's history is spread over many tasks.  Then day-local
    sessions are stitched per user: a local session continues the previous one
    when it starts within the gap of its end.  A user has at most one session
    start per gap of elapsed time, so the per-user step is bounded by the
    calendar, not by the number of events."""
    gap = f"{gap_minutes} minutes"
    local = usage.groupBy("user_id", "event_date", F.session_window("event_ts", gap).alias("w")).agg(
        F.min("event_ts").alias("s_start"),
        F.max("event_ts").alias("s_end"),
        F.count(F.lit(1)).alias("events"),
        F.collect_set("feature_name").alias("features"),
    )
    by_user = Window.partitionBy("user_id").orderBy("s_start")
    prev_end = F.lag("s_end").over(by_user)
    starts = F.when(
        prev_end.isNull() | (F.col("s_start") > prev_end + F.expr(f"INTERVAL {gap_minutes} MINUTES")), 1
    ).otherwise(0)
    numbered = local.withColumn("_new", starts).withColumn(
        "_sid", F.sum("_new").over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    g = numbered.groupBy("user_id", "_sid").agg(
        F.min("s_start").alias("session_start"),
        F.max("s_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.array_distinct(F.flatten(F.collect_list("features"))).alias("_features"),
    )
    return g.select(
        "user_id", "session_start", "session_end", F.col("events").cast("bigint"),
        F.size("_features").cast("bigint").alias("distinct_features"),
    )


def dau_mau_stickiness(usage: DataFrame) -> DataFrame:
    daily = usage.groupBy("event_date").agg(F.countDistinct("user_id").alias("dau"))
    month = F.trunc("event_date", "month")
    monthly_dau = daily.groupBy(month.alias("month_start")).agg(F.sum("dau").alias("dau_sum"))
    mau = usage.groupBy(month.alias("month_start")).agg(F.countDistinct("user_id").alias("mau"))
    days = F.dayofmonth(F.last_day("month_start"))
    j = mau.join(monthly_dau, "month_start")
    return j.select(
        "month_start",
        F.col("mau").cast("bigint"),
        (F.col("dau_sum") / days).cast("double").alias("avg_dau"),
        (F.col("dau_sum") / days / F.col("mau")).cast("double").alias("stickiness"),
    ).orderBy("month_start")


def top_active_users(usage: DataFrame, k: int = 10) -> DataFrame:
    per_user = usage.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("event_date").alias("active_days"),
        F.max("event_ts").alias("last_seen"),
    )
    top = per_user.orderBy(F.desc("events"), F.asc("user_id")).limit(k)
    # ``top`` has at most k rows, so numbering it in one window is cheap.
    rank = F.row_number().over(Window.orderBy(F.desc("events"), F.asc("user_id")))
    return top.select(
        rank.cast("int").alias("rank"), "user_id", F.col("events").cast("bigint"),
        F.col("active_days").cast("bigint"), "last_seen",
    ).orderBy("rank")


def _user_plan_groups(state: DataFrame) -> DataFrame:
    """user_id -> plan group: the plan when active, 'cancelled' when cancelled."""
    return state.select(
        "user_id", F.when(F.col("status") == "active", F.col("plan_name")).otherwise("cancelled").alias("plan_group")
    )


def usage_by_plan(usage: DataFrame, state: DataFrame) -> DataFrame:
    """Usage per current plan group ('unknown' for users without state)."""
    per_user = usage.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    j = per_user.join(_user_plan_groups(state), "user_id", "left").withColumn(
        "plan_group", F.coalesce("plan_group", F.lit("unknown"))
    )
    g = j.groupBy("plan_group").agg(F.count(F.lit(1)).alias("users"), F.sum("n").alias("events"))
    from subledger.functions import exact_ratio

    return g.select(
        "plan_group", F.col("users").cast("bigint"), F.col("events").cast("bigint"),
        exact_ratio("events", "users").cast("decimal(20,2)").alias("events_per_user"),
    ).orderBy("plan_group")


def inactive_paying_users(usage: DataFrame, state: DataFrame, start, end) -> DataFrame:
    """Active paying customers with no usage dated ``start``..``end``."""
    paying = state.where((F.col("status") == "active") & (F.col("current_mrr") > 0))
    recent = usage.where(F.col("event_date").between(F.lit(start), F.lit(end))).select("user_id").distinct()
    last_seen = usage.groupBy("user_id").agg(F.max("event_ts").alias("last_seen"))
    out = paying.join(recent, "user_id", "left_anti").join(last_seen, "user_id", "left")
    return out.select("user_id", "plan_name", "current_mrr", "last_seen").orderBy("user_id")


def usage_before_cancel(usage: DataFrame, cancels: DataFrame, days: int = 30) -> DataFrame:
    """Usage of each cancelling user in the ``days`` days before the cancel."""
    per_day = usage.groupBy("user_id", "event_date").agg(F.count(F.lit(1)).alias("n"))
    c = cancels.select("subscription_id", "user_id", "plan_id", F.col("event_date").alias("cancel_date"))
    window = (F.col("event_date") >= F.date_sub("cancel_date", days)) & (F.col("event_date") <= F.date_sub(
        "cancel_date", 1))
    j = c.join(per_day, (c.user_id == per_day.user_id) & window, "left").drop(per_day.user_id)
    g = j.groupBy("subscription_id", "user_id", "plan_id", "cancel_date").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("events_30d"),
        F.count("event_date").alias("active_days_30d"),
    )
    return g.select(
        "subscription_id", "user_id", "plan_id", "cancel_date",
        F.col("events_30d").cast("bigint"), F.col("active_days_30d").cast("bigint"),
    )
