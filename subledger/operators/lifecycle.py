"""Customer lifecycle state from the fact table.

A user's state at a moment is their latest fact on or before it, ordered by
(date_key, sub_key); the user is active when that fact is not a cancel, and
their MRR is its amount.  These operators give true current MRR, MRR bridges,
churn among customers active at a month's start, lifetime value, cohort
retention, reactivations, plan transitions and tenure survival.

Scale: nothing is ordered over a user's whole history in one task.  Facts are
first reduced to one summary row per (user, month), which a map-side partial
aggregate builds however hot a user is; per-user windows then run over those
month summaries only, whose number per user is bounded by the calendar.
Month-level counts use +1/-1 change rows and a running sum over the month
spine, so no per-user-month grid is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subledger.functions import exact_ratio, percent

MONEY_SUM = "decimal(20,2)"


def _key(d) -> int:
    return int(d.strftime("%Y%m%d"))


def _month_index(date_key: Column) -> Column:
    """Months since year 0 of an integer YYYYMMDD key."""
    return (F.floor(date_key / 10000) * 12 + F.floor(date_key / 100) % 100 - 1).cast("int")


def _month_start(index: Column) -> Column:
    return F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1))


def _month_index_of(d) -> int:
    return d.year * 12 + d.month - 1


def dedup_facts(facts: DataFrame) -> DataFrame:
    """Drop facts loaded twice: per non-null subscription_id keep the smallest
    sub_key; facts without an id are all kept."""
    cols = facts.columns
    rest = [c for c in cols if c not in ("subscription_id", "sub_key")]
    with_id = (
        facts.where(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id")
        .agg(F.min(F.struct("sub_key", *rest)).alias("_k"))
        .select("subscription_id", "_k.*")
        .select(*cols)
    )
    return with_id.unionByName(facts.where(F.col("subscription_id").isNull()))


def facts_as_of(facts: DataFrame, as_of) -> DataFrame:
    """Deduplicated facts dated on or before ``as_of``."""
    return dedup_facts(facts).where(F.col("date_key") <= _key(as_of))


def latest_per_user(facts: DataFrame) -> DataFrame:
    """Per user: the latest fact and the first and last fact dates and count."""
    return facts.groupBy("user_key").agg(
        F.max(F.struct("date_key", "sub_key", "event_type", "mrr_amount", "plan_key")).alias("last"),
        F.min("date_key").alias("first_key"),
        F.count(F.lit(1)).alias("event_count"),
    )


def current_mrr(facts: DataFrame, as_of) -> DataFrame:
    latest = latest_per_user(facts_as_of(facts, as_of))
    cancelled = F.col("last.event_type") == "cancel"
    t = latest.agg(
        F.count_if(~cancelled).alias("active_users"),
        F.sum(F.when(~cancelled, F.col("last.mrr_amount"))).alias("current_mrr"),
        F.count_if(cancelled).alias("cancelled_users"),
    )
    return t.select(
        F.col("active_users").cast("bigint"),
        F.col("current_mrr").cast(MONEY_SUM),
        F.col("cancelled_users").cast("bigint"),
    )


def user_current_state(users: DataFrame, facts: DataFrame, plans: DataFrame, as_of) -> DataFrame:
    """One row per user with facts up to ``as_of``: status, plan, MRR, first and
    last event dates and event count."""
    from subledger.functions import date_of_key

    latest = latest_per_user(facts_as_of(facts, as_of))
    cancelled = F.col("last.event_type") == "cancel"
    s = latest.select(
        "user_key",
        F.when(cancelled, "cancelled").otherwise("active").alias("status"),
        F.col("last.plan_key").alias("plan_key"),
        F.col("last.mrr_amount").cast("decimal(10,2)").alias("current_mrr"),
        date_of_key(F.col("first_key")).alias("first_event_date"),
        date_of_key(F.col("last.date_key")).alias("last_event_date"),
        F.col("event_count").cast("bigint"),
    )
    s = s.join(plans.select("plan_key", "plan_name", "plan_id"), "plan_key", "left")
    s = s.join(users.select("user_key", "user_id"), "user_key")
    return s.select(
        "user_id", "status", "plan_name", "current_mrr", "first_event_date", "last_event_date", "event_count",
        "plan_id", "user_key",
    )


def with_previous_fact(facts: DataFrame) -> DataFrame:
    """Add ``prev``: the user's previous fact (event_type, mrr_amount, plan_key) in
    (date_key, sub_key) order, null for their first fact.

    Ordered within (user, month); the first fact of a month takes the last fact
    of the user's latest earlier month, found over month summaries."""
    f = facts.withColumn("_m", _month_index(F.col("date_key")))
    item = F.struct("event_type", "mrr_amount", "plan_key")
    in_month = Window.partitionBy("user_key", "_m").orderBy("date_key", "sub_key")
    f = f.withColumn("_prev_in_month", F.lag(item).over(in_month))
    month_last = facts.groupBy("user_key", _month_index(F.col("date_key")).alias("_m")).agg(
        F.max(F.struct("date_key", "sub_key", "event_type", "mrr_amount", "plan_key")).alias("_last")
    )
    by_month = Window.partitionBy("user_key").orderBy("_m")
    prev_month = month_last.select(
        "user_key", "_m", F.lag("_last").over(by_month).alias("_pm")
    )
    f = f.join(prev_month, ["user_key", "_m"], "left")
    from_prev_month = F.when(
        F.col("_pm").isNotNull(),
        F.struct(
            F.col("_pm.event_type").alias("event_type"),
            F.col("_pm.mrr_amount").alias("mrr_amount"),
            F.col("_pm.plan_key").alias("plan_key"),
        ),
    )
    return f.withColumn("prev", F.coalesce("_prev_in_month", from_prev_month)).drop("_m", "_prev_in_month", "_pm")


def _mrr_after(event_type: Column, amount: Column) -> Column:
    return F.when(event_type == "cancel", F.lit(0).cast("decimal(10,2)")).otherwise(amount)


def _month_spine(facts: DataFrame, as_of) -> DataFrame:
    """One row per month index from the first fact's month to ``as_of``'s month."""
    last = _month_index_of(as_of)
    first = facts.agg(F.min(_month_index(F.col("date_key"))).alias("first"))
    return first.where(F.col("first").isNotNull()).select(
        F.explode(F.sequence(F.col("first"), F.greatest(F.col("first"), F.lit(last)))).alias("_m")
    )


def mrr_bridge(facts: DataFrame, as_of) -> DataFrame:
    """Monthly opening MRR, true deltas by movement type, and closing MRR."""
    f = with_previous_fact(facts_as_of(facts, as_of))
    before = F.when(F.col("prev").isNull(), F.lit(0).cast("decimal(10,2)")).otherwise(
        _mrr_after(F.col("prev.event_type"), F.col("prev.mrr_amount"))
    )
    delta = (_mrr_after(F.col("event_type"), F.col("mrr_amount")) - before).alias("delta")
    et = F.col("event_type")
    monthly = f.select(_month_index(F.col("date_key")).alias("_m"), et, delta).groupBy("_m").agg(
        *[
            F.coalesce(F.sum(F.when(et == t, F.col("delta"))), F.lit(0)).cast(MONEY_SUM).alias(n)
            for t, n in (("signup", "new_mrr"), ("upgrade", "expansion_mrr"), ("downgrade", "contraction_mrr"),
                         ("cancel", "churned_mrr"))
        ]
    )
    spine = _month_spine(facts_as_of(facts, as_of), as_of)
    months = spine.join(monthly, "_m", "left").na.fill(0, ["new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr"])
    net = F.col("new_mrr") + F.col("expansion_mrr") + F.col("contraction_mrr") + F.col("churned_mrr")
    # The spine has one row per month, so a running sum over it is small.
    running = Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = months.withColumn("closing_mrr", F.sum(net).over(running).cast(MONEY_SUM))
    return months.select(
        _month_start(F.col("_m")).alias("month_start"),
        (F.col("closing_mrr") - net).cast(MONEY_SUM).alias("opening_mrr"),
        F.col("new_mrr").cast(MONEY_SUM),
        F.col("expansion_mrr").cast(MONEY_SUM),
        F.col("contraction_mrr").cast(MONEY_SUM),
        F.col("churned_mrr").cast(MONEY_SUM),
        "closing_mrr",
    ).orderBy("month_start")


def month_states(facts: DataFrame) -> DataFrame:
    """One row per (user, month with facts): the state at the month's end
    (``active``, ``mrr``, ``plan_key``), whether the month has a cancel, the month of the user's
    next summary (``next_m``, null if none) and the previous summary's state."""
    m = _month_index(F.col("date_key"))
    s = facts.groupBy("user_key", m.alias("_m")).agg(
        F.max(F.struct("date_key", "sub_key", "event_type", "mrr_amount", "plan_key")).alias("_last"),
        F.max((F.col("event_type") == "cancel").cast("int")).alias("has_cancel"),
    )
    w = Window.partitionBy("user_key").orderBy("_m")
    active = F.col("_last.event_type") != "cancel"
    return s.select(
        "user_key",
        "_m",
        active.alias("active"),
        F.col("_last.mrr_amount").alias("mrr"),
        F.col("_last.plan_key").alias("plan_key"),
        (F.col("has_cancel") == 1).alias("has_cancel"),
        F.lead("_m").over(w).alias("next_m"),
        F.lag(active).over(w).alias("prev_active"),
        F.lag("_last.mrr_amount").over(w).alias("prev_mrr"),
    )


def _active_changes(states: DataFrame, *keys: str) -> DataFrame:
    """+1 when an active stretch starts, -1 at the month it ends."""
    starts = states.where("active").select(*keys, "_m", F.lit(1).alias("d"))
    ends = states.where(F.col("active") & F.col("next_m").isNotNull()).select(
        *keys, F.col("next_m").alias("_m"), F.lit(-1).alias("d")
    )
    return starts.unionByName(ends).groupBy(*keys, "_m").agg(F.sum("d").alias("d"))


def monthly_churn(facts: DataFrame, as_of) -> DataFrame:
    """Per month: users active at the previous month's end, and how many of them
    cancelled within the month."""
    f = facts_as_of(facts, as_of)
    states = month_states(f)
    changes = _active_changes(states)
    churned = states.where(F.col("has_cancel") & F.coalesce(F.col("prev_active"), F.lit(False))).groupBy("_m").agg(
        F.count(F.lit(1)).alias("churned")
    )
    spine = _month_spine(f, as_of)
    g = spine.join(changes, "_m", "left").join(churned, "_m", "left").na.fill(0, ["d", "churned"])
    running = Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    g = g.withColumn("active_end", F.sum("d").over(running))
    g = g.withColumn("active_at_open", F.coalesce(F.lag("active_end").over(Window.orderBy("_m")), F.lit(0)))
    return g.select(
        _month_start(F.col("_m")).alias("month_start"),
        F.col("active_at_open").cast("bigint"),
        F.col("churned").cast("bigint"),
        percent(F.col("churned"), F.col("active_at_open")).alias("churn_rate_pct"),
    ).orderBy("month_start")


def lifetime_value(facts: DataFrame, as_of) -> DataFrame:
    """Active customer-months, their MRR, and lifetime value per customer."""
    last = _month_index_of(as_of)
    states = month_states(facts_as_of(facts, as_of)).where("active")
    end = F.least(F.coalesce(F.col("next_m"), F.lit(last + 1)), F.lit(last + 1))
    covered = states.select("user_key", (end - F.col("_m")).alias("months"), "mrr")
    per_user = covered.groupBy("user_key").agg(
        F.sum("months").alias("months"), F.sum(F.col("mrr") * F.col("months")).alias("value")
    )
    t = per_user.agg(
        F.coalesce(F.sum("months"), F.lit(0)).alias("customer_months"),
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY_SUM).alias("total_value"),
    )
    return t.select(
        F.col("customer_months").cast("bigint"),
        F.col("customers").cast("bigint"),
        "total_value",
        exact_ratio("total_value", "customer_months").cast(MONEY_SUM).alias("avg_mrr_per_customer_month"),
        exact_ratio("customer_months", "customers").cast(MONEY_SUM).alias("avg_active_months"),
        exact_ratio("total_value", "customers").cast(MONEY_SUM).alias("ltv"),
    )


def cohort_retention_matrix(facts: DataFrame, as_of) -> DataFrame:
    """Share of each first-signup cohort active at the end of each later month."""
    last = _month_index_of(as_of)
    f = facts_as_of(facts, as_of)
    cohorts = f.where(F.col("event_type") == "signup").groupBy("user_key").agg(
        F.min(_month_index(F.col("date_key"))).alias("cohort")
    )
    states = month_states(f).join(cohorts, "user_key")
    changes = _active_changes(states, "cohort")
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    # The grid is cohorts x months: small, bounded by the calendar.
    grid = _cohort_grid(sizes, changes, last)
    g = grid.join(changes, ["cohort", "_m"], "left").na.fill(0, ["d"])
    running = Window.partitionBy("cohort").orderBy("_m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    g = g.withColumn("active_users", F.sum("d").over(running)).where(F.col("_m") >= F.col("cohort"))
    return g.select(
        _month_start(F.col("cohort")).alias("cohort_month"),
        (F.col("_m") - F.col("cohort")).cast("int").alias("months_since"),
        F.col("cohort_size").cast("bigint"),
        F.col("active_users").cast("bigint"),
        percent(F.col("active_users"), F.col("cohort_size")).alias("retention_pct"),
    ).orderBy("cohort_month", "months_since")


def _cohort_grid(sizes: DataFrame, changes: DataFrame, last: int) -> DataFrame:
    """Every (cohort, month) from the cohort's earliest change to ``last``."""
    first_change = changes.groupBy("cohort").agg(F.min("_m").alias("lo"))
    return sizes.join(first_change, "cohort", "left").select(
        "cohort",
        "cohort_size",
        F.explode(F.sequence(F.least(F.coalesce("lo", "cohort"), F.col("cohort")), F.lit(last))).alias("_m"),
    )


def reactivations(facts: DataFrame) -> DataFrame:
    """Per month: signups whose previous fact of the same user is a cancel."""
    f = with_previous_fact(dedup_facts(facts))
    r = f.where((F.col("event_type") == "signup") & (F.col("prev.event_type") == "cancel"))
    g = r.groupBy(_month_index(F.col("date_key")).alias("_m")).agg(
        F.count(F.lit(1)).alias("reactivations"),
        F.countDistinct("user_key").alias("reactivated_users"),
        F.sum("mrr_amount").cast(MONEY_SUM).alias("reactivated_mrr"),
    )
    return g.select(
        _month_start(F.col("_m")).alias("month_start"),
        F.col("reactivations").cast("bigint"),
        F.col("reactivated_users").cast("bigint"),
        "reactivated_mrr",
    ).orderBy("month_start")


def plan_transition_matrix(facts: DataFrame, plans: DataFrame) -> DataFrame:
    """Moves between plan states ('none' first, 'cancelled', or a plan id)."""
    f = with_previous_fact(dedup_facts(facts))
    ids = plans.select("plan_key", "plan_id")
    prev_ids = ids.select(F.col("plan_key").alias("_pk"), F.col("plan_id").alias("_prev_plan"))
    f = f.join(ids, "plan_key", "left").join(prev_ids, F.col("prev.plan_key") == F.col("_pk"), "left")
    to_state = F.when(F.col("event_type") == "cancel", "cancelled").otherwise(F.col("plan_id"))
    from_state = (
        F.when(F.col("prev").isNull(), "none")
        .when(F.col("prev.event_type") == "cancel", "cancelled")
        .otherwise(F.col("_prev_plan"))
    )
    g = f.groupBy(from_state.alias("from_state"), to_state.alias("to_state")).agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("user_key").alias("users")
    )
    return g.select(
        "from_state", "to_state", F.col("transitions").cast("bigint"), F.col("users").cast("bigint")
    ).orderBy("from_state", "to_state")


def tenure_survival_curve(facts: DataFrame, as_of) -> DataFrame:
    """Kaplan-Meier survival of days from first signup to first cancel after it."""
    from subledger.functions import date_of_key

    f = facts_as_of(facts, as_of).select("user_key", "event_type", date_of_key(F.col("date_key")).alias("d"))
    starts = f.where(F.col("event_type") == "signup").groupBy("user_key").agg(F.min("d").alias("start"))
    cancels = f.where(F.col("event_type") == "cancel").join(starts, "user_key").where(F.col("d") >= F.col("start"))
    first_cancel = cancels.groupBy("user_key").agg(F.min("d").alias("end"))
    u = starts.join(first_cancel, "user_key", "left").select(
        F.datediff(F.coalesce("end", F.lit(as_of)), F.col("start")).alias("days"),
        F.col("end").isNotNull().cast("int").alias("event"),
    )
    # One row per distinct duration: bounded by the calendar, so global windows are small.
    per_day = u.groupBy("days").agg(F.count(F.lit(1)).alias("n"), F.sum("event").alias("cancels"))
    after = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_day = per_day.withColumn("at_risk", F.sum("n").over(after)).where(F.col("cancels") > 0)
    factor = 1.0 - F.col("cancels").cast("double") / F.col("at_risk").cast("double")
    upto = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_day = per_day.withColumn("_factors", F.collect_list(factor).over(upto))
    survival = F.aggregate("_factors", F.lit(1.0), lambda acc, x: acc * x)
    return per_day.select(
        F.col("days").cast("int"),
        F.col("at_risk").cast("bigint"),
        F.col("cancels").cast("bigint"),
        survival.alias("survival"),
    ).orderBy("days")
