"""Revenue as it stands at month ends: plan mix, retention, restatement after late
facts, and conversion from the free plan.

All of them read one summary row per (user, month with facts), see
:func:`subledger.operators.lifecycle.month_states`.  A month's totals are running
sums of what changed since the month before, so no user-by-month grid is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subledger.functions import date_of_key, percent
from subledger.operators.lifecycle import (
    MONEY_SUM,
    _month_index,
    _month_index_of,
    _month_spine,
    _month_start,
    facts_as_of,
    month_states,
)

_RUNNING = (Window.unboundedPreceding, Window.currentRow)


def _money(c: Column | str) -> Column:
    return F.coalesce(c if isinstance(c, Column) else F.col(c), F.lit(0)).cast(MONEY_SUM)


def plan_mix(facts: DataFrame, plans: DataFrame, as_of) -> DataFrame:
    """Active users and MRR per plan and month end, also of plans that nobody is on."""
    f = facts_as_of(facts, as_of)
    active = month_states(f).where("active")
    starts = active.select("plan_key", "_m", F.lit(1).alias("users"), "mrr")
    ends = active.where("next_m IS NOT NULL").select(
        "plan_key", F.col("next_m").alias("_m"), F.lit(-1).alias("users"), (-F.col("mrr")).alias("mrr")
    )
    changes = starts.unionByName(ends).groupBy("plan_key", "_m").agg(F.sum("users").alias("users"), F.sum("mrr").alias("mrr"))
    first = f.select(F.min(_month_index(F.col("date_key")))).scalar()
    months = F.explode(F.sequence(first, F.lit(_month_index_of(as_of)))).alias("_m")
    grid = plans.select("plan_key", "plan_name", months).join(changes, ["plan_key", "_m"], "left")
    upto = Window.partitionBy("plan_key").orderBy("_m").rowsBetween(*_RUNNING)
    g = grid.select(
        "_m", "plan_name",
        F.coalesce(F.sum("users").over(upto), F.lit(0)).alias("active_users"),
        _money(F.sum("mrr").over(upto)).alias("mrr"),
    )
    return g.select(
        _month_start(F.col("_m")).alias("month_start"), "plan_name", "active_users", "mrr",
        percent("active_users", F.sum("active_users").over(Window.partitionBy("_m"))).alias("pct_of_users"),
    ).orderBy("month_start", "plan_name")


def _month_changes(facts: DataFrame) -> DataFrame:
    """Per month with facts, how users' MRR at its end differs from that a month
    earlier: in all (``net``), and among those active then by kind of change."""
    was_active = F.coalesce("prev_active", F.lit(False))
    before = F.when(was_active, F.col("prev_mrr")).otherwise(0)
    delta = F.when(F.col("active"), F.col("mrr")).otherwise(0) - before
    stays = was_active & F.col("active")
    return month_states(facts).groupBy("_m").agg(
        F.sum(delta).alias("net"),
        F.sum(F.when(stays & (delta > 0), delta)).alias("expansion_mrr"),
        F.sum(F.when(stays & (delta < 0), delta)).alias("contraction_mrr"),
        F.sum(F.when(was_active & ~F.col("active"), delta)).alias("churned_mrr"),
    )


def net_revenue_retention(facts: DataFrame, as_of) -> DataFrame:
    """Opening MRR of each month's customers and what became of it by the month's end."""
    f = facts_as_of(facts, as_of)
    g = _month_spine(f, as_of).join(_month_changes(f), "_m", "left")
    # One row per month: a running sum over all of them is small.
    before = Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    kinds = ("expansion_mrr", "contraction_mrr", "churned_mrr")
    g = g.select("_m", _money(F.sum("net").over(before)).alias("opening_mrr"), *[_money(k).alias(k) for k in kinds])
    g = g.withColumn("retained_mrr", sum((F.col(k) for k in kinds), F.col("opening_mrr")).cast(MONEY_SUM))
    ratio = F.try_divide((100 * F.col("retained_mrr")).cast(MONEY_SUM), F.col("opening_mrr").cast("decimal(16,2)"))
    return g.select(
        _month_start(F.col("_m")).alias("month_start"), "opening_mrr", *kinds, "retained_mrr",
        F.round(ratio, 2).cast(MONEY_SUM).alias("nrr_pct"),
    ).orderBy("month_start")


def restatement(facts: DataFrame, late: DataFrame, as_of) -> DataFrame:
    """Closing MRR per reported month without and with the ``late`` facts.

    Late facts from before the first reported month count in its closing MRR;
    those after ``as_of`` change nothing."""
    f = facts_as_of(facts, as_of)
    late = late.select(*facts.columns).where(F.col("date_key") <= int(as_of.strftime("%Y%m%d")))
    spine = _month_spine(f, as_of)
    first = spine.select(F.min("_m")).scalar()
    restated = _month_changes(f.unionByName(late)).groupBy(F.greatest("_m", first).alias("_m")).agg(F.sum("net").alias("restated"))
    added = late.groupBy(_month_index(F.col("date_key")).alias("_m")).agg(F.count(F.lit(1)).alias("late_facts"))
    g = spine.join(_month_changes(f).select("_m", "net"), "_m", "left").join(restated, "_m", "left").join(added, "_m", "left")
    upto = Window.orderBy("_m").rowsBetween(*_RUNNING)
    g = g.select(
        _month_start(F.col("_m")).alias("month_start"),
        _money(F.sum("net").over(upto)).alias("reported_mrr"),
        _money(F.sum("restated").over(upto)).alias("restated_mrr"),
        F.coalesce("late_facts", F.lit(0)).alias("late_facts"),
    )
    difference = (F.col("restated_mrr") - F.col("reported_mrr")).cast(MONEY_SUM).alias("difference")
    return g.select("month_start", "reported_mrr", "restated_mrr", difference, "late_facts").orderBy("month_start")


def free_to_paid_conversion(facts: DataFrame, plans: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Users whose first signup is on the free plan, per month of it, and how many of
    them later pay, ever and within ``days``; that share is null until it is final."""
    f = facts_as_of(facts, as_of)
    place = F.struct("date_key", "sub_key")
    starts = f.where("event_type = 'signup'").groupBy("user_key").agg(F.min(F.struct("date_key", "sub_key", "plan_key")).alias("s"))
    free = starts.join(plans.where("plan_id = 'free'").select(F.col("plan_key").alias("free_key")), F.col("s.plan_key") == F.col("free_key"))
    free = free.select("user_key", F.struct("s.date_key", "s.sub_key").alias("start"))
    paid = f.where("mrr_amount > 0").select("user_key", place.alias("at")).join(free, "user_key").where("at > start")
    paid = paid.groupBy("user_key").agg(date_of_key(F.min("at.date_key")).alias("paid"))
    begun = date_of_key(F.col("start.date_key"))
    g = free.join(paid, "user_key", "left").groupBy(F.trunc(begun, "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("free_signups"),
        F.count("paid").alias("converted_users"),
        F.count_if(F.datediff("paid", begun) <= days).alias(f"converted_{days}d"),
    )
    final = F.date_add(F.last_day("cohort_month"), days) <= F.lit(as_of)
    share = F.when(final, percent(f"converted_{days}d", "free_signups")).alias(f"conversion_{days}d_pct")
    return g.select("*", share).orderBy("cohort_month")
