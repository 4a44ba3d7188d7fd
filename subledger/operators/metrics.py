"""Reporting metrics over the warehouse fact table.

"Live" facts are those whose event_type is not 'cancel'.  These metrics sum
events as they were recorded: a plan change adds its plan's full price and a
user who later cancelled still counts as active.  The state-based figures are
in :mod:`subledger.operators.lifecycle`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.functions import exact_ratio, month_of_key, percent

MONEY_SUM = "decimal(20,2)"


def _zero() -> F.Column:
    return F.lit(0).cast(MONEY_SUM)


def live(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("event_type") != "cancel")


def _sum_money(c) -> F.Column:
    return F.sum(c).cast(MONEY_SUM)


def _sum_when(cond, c="mrr_amount") -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col(c))), _zero()).cast(MONEY_SUM)


def active_users_mrr(facts: DataFrame) -> DataFrame:
    a = live(facts).agg(
        F.countDistinct("user_key").alias("active_users"),
        F.sum("mrr_amount").alias("_sum"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return a.select(
        F.col("active_users").cast("bigint"),
        F.col("_sum").cast(MONEY_SUM).alias("total_mrr"),
        exact_ratio("_sum", "_rows").cast(MONEY_SUM).alias("avg_revenue_per_user"),
    )


def total_mrr(facts: DataFrame) -> DataFrame:
    return live(facts).agg(_sum_money("mrr_amount").alias("total_mrr"))


def _by_plan(facts: DataFrame, plans: DataFrame) -> DataFrame:
    """Live facts per plan: distinct users, MRR and row count (one row per plan)."""
    per_key = live(facts).groupBy("plan_key").agg(
        F.countDistinct("user_key").alias("users"),
        F.sum("mrr_amount").alias("mrr"),
        F.count(F.lit(1)).alias("rows"),
    )
    # The aggregate has one row per plan key, so joining the plan names after it is cheap.
    return per_key.join(plans.select("plan_key", "plan_name"), "plan_key")


def _with_share(df: DataFrame, count_col: str, name: str) -> DataFrame:
    # One row per plan: a global window over this tiny result is safe.
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(name, percent(F.col(count_col), total))


def plan_distribution(facts: DataFrame, plans: DataFrame) -> DataFrame:
    p = _with_share(_by_plan(facts, plans), "users", "pct_of_users")
    return p.select(
        "plan_name",
        F.col("users").cast("bigint").alias("active_users"),
        "pct_of_users",
        F.col("mrr").cast(MONEY_SUM).alias("total_mrr"),
    ).orderBy(F.desc_nulls_first("total_mrr"), "plan_name")


def active_users_by_plan(facts: DataFrame, plans: DataFrame) -> DataFrame:
    return _by_plan(facts, plans).select(
        "plan_name", F.col("users").cast("bigint"), F.col("mrr").cast(MONEY_SUM).alias("mrr")
    )


def monthly_signups(facts: DataFrame) -> DataFrame:
    m = facts.where(F.col("event_type") == "signup").groupBy(month_of_key("date_key").alias("m")).agg(
        F.count(F.lit(1)).alias("new_signups")
    )
    return m.select(
        F.year("m").alias("year"),
        F.month("m").alias("month"),
        F.date_format("m", "MMM yyyy").alias("month_name"),
        F.col("new_signups").cast("bigint"),
    ).orderBy("year", "month")


def _movement_columns(signup_cond) -> list:
    et = F.col("event_type")
    new = _sum_when(signup_cond).alias("new_mrr")
    exp = _sum_when(et == "upgrade").alias("expansion_mrr")
    con = (-_sum_when(et == "downgrade")).cast(MONEY_SUM).alias("contraction_mrr")
    churn = (-_sum_when(et == "cancel")).cast(MONEY_SUM).alias("churned_mrr")
    return [new, exp, con, churn]


def _net(df: DataFrame) -> DataFrame:
    net = (F.col("new_mrr") + F.col("expansion_mrr") + F.col("contraction_mrr") + F.col("churned_mrr")).cast(MONEY_SUM)
    return df.withColumn("net_new_mrr", net)


def mrr_growth(facts: DataFrame) -> DataFrame:
    m = facts.groupBy(month_of_key("date_key").alias("m")).agg(*_movement_columns(F.col("event_type") == "signup"))
    m = _net(m)
    return m.select(
        F.year("m").alias("year"), F.month("m").alias("month"),
        "new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "net_new_mrr",
    ).orderBy("year", "month")


def plan_changes(facts: DataFrame) -> DataFrame:
    g = facts.where(F.col("event_type").isin("upgrade", "downgrade")).groupBy("event_type").agg(
        F.count(F.lit(1)).alias("event_count"), F.sum("mrr_amount").alias("_sum")
    )
    return g.select(
        "event_type",
        F.col("event_count").cast("bigint"),
        exact_ratio("_sum", "event_count").cast(MONEY_SUM).alias("avg_mrr_impact"),
    ).orderBy("event_type")


def churn_rate(facts: DataFrame) -> DataFrame:
    # Reduce to one row per user first so the two distinct counts need no Expand.
    per_user = facts.groupBy("user_key").agg(
        F.max((F.col("event_type") != "cancel").cast("int")).alias("a"),
        F.max((F.col("event_type") == "cancel").cast("int")).alias("c"),
    )
    t = per_user.agg(F.coalesce(F.sum("a"), F.lit(0)).alias("a"), F.coalesce(F.sum("c"), F.lit(0)).alias("c"))
    return t.select(
        F.col("a").cast("bigint").alias("active_users"),
        F.col("c").cast("bigint").alias("churned_users"),
        percent(F.col("c"), F.col("a") + F.col("c")).alias("churn_rate_pct"),
    )


def churn_by_plan(facts: DataFrame, plans: DataFrame) -> DataFrame:
    per_key = facts.where(F.col("event_type") == "cancel").groupBy("plan_key").agg(
        F.count(F.lit(1)).alias("churned_count"), F.sum("mrr_amount").alias("lost_mrr")
    )
    j = per_key.join(plans.select("plan_key", "plan_name"), "plan_key")
    return j.select(
        "plan_name", F.col("churned_count").cast("bigint"), F.col("lost_mrr").cast(MONEY_SUM)
    ).orderBy(F.desc_nulls_first("lost_mrr"), "plan_name")


def signup_cohorts(users: DataFrame, facts: DataFrame) -> DataFrame:
    active_keys = live(facts).select("user_key").distinct().withColumn("_active", F.lit(1))
    u = users.select("user_key", F.trunc("signup_date", "month").alias("cohort_month")).join(
        active_keys, "user_key", "left"
    )
    g = u.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"), F.count("_active").alias("still_active")
    )
    return g.select(
        "cohort_month",
        F.col("cohort_size").cast("bigint"),
        F.col("still_active").cast("bigint"),
        percent(F.col("still_active"), F.col("cohort_size")).alias("retention_rate_pct"),
    ).orderBy(F.desc_nulls_first("cohort_month"))


def _segment(users: DataFrame, facts: DataFrame, column: str) -> DataFrame:
    # Pre-aggregate live facts per user, then join the user attribute: the join
    # sees one row per user, however many facts a user has.
    per_user = live(facts).groupBy("user_key").agg(
        F.sum("mrr_amount").alias("mrr"), F.count(F.lit(1)).alias("rows")
    )
    j = per_user.join(users.select("user_key", column), "user_key")
    return j.groupBy(column).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("mrr").alias("total_mrr"), F.sum("rows").alias("rows")
    )


def mrr_by_industry(users: DataFrame, facts: DataFrame) -> DataFrame:
    g = _segment(users, facts, "industry")
    return g.select(
        "industry",
        F.col("customers").cast("bigint"),
        F.col("total_mrr").cast(MONEY_SUM),
        exact_ratio("total_mrr", "rows").cast(MONEY_SUM).alias("avg_mrr_per_customer"),
    ).orderBy(F.desc_nulls_first("total_mrr"), "industry")


def mrr_by_company_size(users: DataFrame, facts: DataFrame) -> DataFrame:
    g = _segment(users, facts, "company_size")
    return g.select(
        "company_size", F.col("customers").cast("bigint"), F.col("total_mrr").cast(MONEY_SUM)
    ).orderBy(F.desc_nulls_first("total_mrr"), "company_size")


def summary_dashboard(facts: DataFrame) -> DataFrame:
    """Five labelled headline figures from one scan of the facts."""
    et = F.col("event_type")
    per_user = facts.groupBy("user_key").agg(
        F.sum(F.when(et != "cancel", F.col("mrr_amount"))).alias("mrr"),
        F.count_if(et != "cancel").alias("live_rows"),
        F.count_if(et == "signup").alias("signups"),
        F.count_if(et == "cancel").alias("cancels"),
    )
    t = per_user.agg(
        F.sum("mrr").cast(MONEY_SUM).alias("mrr"),
        F.coalesce(F.sum("live_rows"), F.lit(0)).alias("live_rows"),
        F.count_if(F.col("live_rows") > 0).alias("active"),
        F.coalesce(F.sum("signups"), F.lit(0)).alias("signups"),
        F.coalesce(F.sum("cancels"), F.lit(0)).alias("cancels"),
    )
    rows = t.select(
        F.array(
            _labelled(1, "Total MRR", F.when(F.col("live_rows") > 0, _money_text(F.col("mrr")))),
            _labelled(2, "Active Users", F.col("active").cast("string")),
            _labelled(3, "ARPU (Avg Revenue Per User)",
                      F.when(F.col("live_rows") > 0, _money_text(exact_ratio("mrr", "live_rows")))),
            _labelled(4, "Total Signups", F.col("signups").cast("string")),
            _labelled(5, "Total Cancellations", F.col("cancels").cast("string")),
        ).alias("r")
    )
    return rows.select(F.inline("r")).orderBy("i").select("metric", "value")


def _labelled(i: int, metric: str, value) -> F.Column:
    return F.struct(F.lit(i).alias("i"), F.lit(metric).alias("metric"), value.alias("value"))


def _money_text(c) -> F.Column:
    return F.concat(F.lit("$"), c.cast(MONEY_SUM).cast("string"))


def cancellations_per_user(facts: DataFrame) -> DataFrame:
    per_user = facts.groupBy("user_key").agg(F.count_if(F.col("event_type") == "cancel").alias("c"))
    t = per_user.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("churned"), F.count(F.lit(1)).alias("total_users"))
    return t.select(
        F.col("churned").cast("bigint"),
        F.col("total_users").cast("bigint"),
        percent(F.col("churned"), F.col("total_users")).alias("churn_rate_pct"),
    )


def mrr_breakdown_by_plan(events: DataFrame) -> DataFrame:
    g = events.where(F.col("event_type") != "cancel").groupBy("plan_id").agg(
        F.count("user_id").alias("count"), F.sum("mrr_amount").alias("total_mrr")
    )
    return g.select("plan_id", F.col("count").cast("bigint"), F.col("total_mrr").cast(MONEY_SUM)).orderBy("plan_id")


def event_distribution(events: DataFrame) -> DataFrame:
    g = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))
    return g.select("event_type", F.col("count").cast("bigint")).orderBy(F.desc("count"), "event_type")


def user_journey(users: DataFrame, facts: DataFrame, plans: DataFrame, limit: int = 10) -> DataFrame:
    """Event count, first plan and plan path of the ``limit`` most recently signed-up
    users that have facts.  The top users are chosen before any per-user list is
    built, so only their histories are gathered."""
    with_facts = users.join(facts.select("user_key").distinct(), "user_key", "left_semi")
    top = with_facts.orderBy(F.desc_nulls_first("signup_date"), F.asc("user_id")).limit(limit)
    # ``top`` has at most ``limit`` rows, so broadcasting it is bounded.
    f = facts.join(F.broadcast(top.select("user_key")), "user_key", "left_semi").join(
        plans.select("plan_key", "plan_name"), "plan_key", "left"
    )
    item = F.concat(F.col("event_type"), F.lit(":"), F.col("plan_name"))
    per_user = f.groupBy("user_key").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.max(F.when(F.col("event_type") == "signup", F.col("plan_name"))).alias("initial_plan"),
        F.sort_array(F.collect_list(F.struct("date_key", "sub_key", item.alias("item")))).alias("_items"),
    )
    journey = F.array_join(F.transform("_items", lambda x: x["item"]), " → ")
    out = top.join(per_user.withColumn("journey", journey), "user_key")
    return out.select(
        "user_id", "email", "signup_date", "company_size",
        F.col("total_events").cast("bigint"), "initial_plan", "journey",
    ).orderBy(F.desc_nulls_first("signup_date"), F.asc("user_id"))


# --- metric views -------------------------------------------------------------


def vw_mrr_trend(facts: DataFrame) -> DataFrame:
    """Monthly components where new MRR counts only each user's first signup."""
    first_signup = (
        facts.where(F.col("event_type") == "signup")
        .groupBy("user_key")
        .agg(F.min(F.struct("date_key", "sub_key")).alias("_f"))
        .select(F.col("_f.sub_key").alias("sub_key"), F.lit(True).alias("_first"))
    )
    f = facts.join(first_signup, "sub_key", "left")
    g = f.groupBy(month_of_key("date_key").alias("month_start")).agg(
        *_movement_columns(F.col("_first").isNotNull()), _sum_money("mrr_amount").alias("total_mrr")
    )
    g = _net(g)
    return g.select(
        F.date_format("month_start", "yyyy-MM").alias("month_key"), "month_start",
        "new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "net_new_mrr", "total_mrr",
    ).orderBy(F.desc("month_start"))


def vw_churn_rate(facts: DataFrame) -> DataFrame:
    """Monthly churn and retention relative to users with an event on the 1st."""
    m = month_of_key("date_key")
    et = F.col("event_type")
    # One row per (user, month) with flags, so the three distinct counts become sums.
    per_user_month = facts.groupBy("user_key", m.alias("month_start")).agg(
        F.max(((F.col("date_key") % 100) == 1).cast("int")).alias("s"),
        F.max((et == "signup").cast("int")).alias("n"),
        F.max((et == "cancel").cast("int")).alias("c"),
    )
    g = per_user_month.groupBy("month_start").agg(
        F.sum("s").alias("active_start"), F.sum("n").alias("new_customers"), F.sum("c").alias("churned_customers")
    ).where(F.col("active_start") > 0)
    return g.select(
        F.date_format("month_start", "yyyy-MM").alias("month_key"),
        "month_start",
        F.col("active_start").cast("bigint"),
        F.col("new_customers").cast("bigint"),
        F.col("churned_customers").cast("bigint"),
        percent(F.col("churned_customers"), F.col("active_start")).alias("churn_rate_pct"),
        percent(F.col("active_start") - F.col("churned_customers"), F.col("active_start")).alias("retention_rate_pct"),
    ).orderBy(F.desc("month_start"))


def vw_plan_distribution(facts: DataFrame, plans: DataFrame, as_of) -> DataFrame:
    """Plan mix over live facts dated on or after ``as_of`` minus 30 days."""
    since = int((as_of - timedelta(days=30)).strftime("%Y%m%d"))
    recent = facts.where(F.col("date_key") >= since)
    p = _with_share(_by_plan(recent, plans), "users", "pct_of_total")
    return p.select(
        "plan_name",
        F.col("users").cast("bigint").alias("active_users"),
        "pct_of_total",
        F.col("mrr").cast(MONEY_SUM).alias("total_mrr"),
        exact_ratio("mrr", "rows").cast(MONEY_SUM).alias("avg_revenue_per_user"),
    ).orderBy(F.desc_nulls_first("total_mrr"), "plan_name")


def _mean(total, scale: int, count: str = "cohort_size") -> F.Column:
    total = F.col(total) if isinstance(total, str) else total
    return F.round(F.try_divide(total, F.col(count).cast("decimal(18,0)")), scale)


def vw_customer_ltv(users: DataFrame, facts: DataFrame) -> DataFrame:
    """Per signup-month cohort: revenue, active months and a 36-month estimate."""
    per_user = live(facts).groupBy("user_key").agg(
        F.sum("mrr_amount").alias("revenue"),
        F.countDistinct(F.floor(F.col("date_key") / 100)).alias("months"),
    )
    j = per_user.join(users.select("user_key", F.trunc("signup_date", "month").alias("cohort_month")), "user_key")
    monthly = F.round(F.try_divide(F.col("revenue").cast("decimal(20,2)"), F.col("months").cast("decimal(18,0)")), 6)
    g = j.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.sum("revenue").cast("decimal(20,2)").alias("rev"),
        F.sum("months").cast("decimal(20,0)").alias("mon"),
        F.sum(monthly.cast("decimal(20,6)")).cast("decimal(28,6)").alias("mv"),
    )
    return g.select(
        "cohort_month",
        F.col("cohort_size").cast("bigint"),
        _mean("rev", 2).cast(MONEY_SUM).alias("avg_revenue_per_customer"),
        _mean("mon", 1).cast("decimal(20,1)").alias("avg_months_active"),
        _mean("mv", 2).cast(MONEY_SUM).alias("avg_monthly_value"),
        _mean((F.col("rev") * 3).cast("decimal(22,2)"), 2).cast(MONEY_SUM).alias("estimated_36m_ltv"),
    ).orderBy(F.desc_nulls_first("cohort_month"))

