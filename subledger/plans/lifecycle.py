"""State-based lifecycle jobs over the warehouse snapshot, taken on the
snapshot's last day unless another ``as_of`` is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subledger.config import DEFAULT, RunConfig
from subledger.operators import lifecycle as lc
from subledger.operators import forecast, month_end
from subledger.plans.warehouse import facts_to_append
from subledger.sources.tables import read_warehouse


def current_mrr(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """True current MRR from each user's latest fact on the snapshot day."""
    return lc.current_mrr(read_warehouse(spark, tables_dir).facts, config.snapshot_as_of)


def user_current_state(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Status, plan, MRR and activity span per customer on the snapshot day."""
    w = read_warehouse(spark, tables_dir)
    s = lc.user_current_state(w.users, w.facts, w.plans, config.snapshot_as_of)
    return s.select("user_id", "status", "plan_name", "current_mrr", "first_event_date", "last_event_date",
                    "event_count")


def mrr_bridge(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Monthly opening MRR, true deltas and closing MRR up to the snapshot day."""
    return lc.mrr_bridge(read_warehouse(spark, tables_dir).facts, config.snapshot_as_of)


def monthly_churn(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Monthly churn among customers active at the month's start."""
    return lc.monthly_churn(read_warehouse(spark, tables_dir).facts, config.snapshot_as_of)


def lifetime_value(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Mean MRR per active customer-month times mean active months."""
    return lc.lifetime_value(read_warehouse(spark, tables_dir).facts, config.snapshot_as_of)


def cohort_retention_matrix(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Share of each first-signup cohort active at each later month's end."""
    return lc.cohort_retention_matrix(read_warehouse(spark, tables_dir).facts, config.snapshot_as_of)


def tenure_survival_curve(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Kaplan-Meier survival from first signup to first cancel."""
    return lc.tenure_survival_curve(read_warehouse(spark, tables_dir).facts, config.snapshot_as_of)


def reactivations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly signups that follow a cancel of the same user."""
    return lc.reactivations(read_warehouse(spark, tables_dir).facts)


def plan_transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between plan states over all customer histories."""
    w = read_warehouse(spark, tables_dir)
    return lc.plan_transition_matrix(w.facts, w.plans)


def plan_mrr_month_end(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Active customers and MRR per plan at every month's end: how the plan mix moves."""
    w = read_warehouse(spark, tables_dir)
    return month_end.plan_mix(w.facts, w.plans, config.snapshot_as_of)


def net_revenue_retention(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """What customers active at a month's start pay at its end, relative to their opening MRR."""
    return month_end.net_revenue_retention(read_warehouse(spark, tables_dir).facts, config.snapshot_as_of)


def free_to_paid_conversion(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Per signup month, customers who started free and moved to a paid plan, ever and within 90 days."""
    w = read_warehouse(spark, tables_dir)
    return month_end.free_to_paid_conversion(w.facts, w.plans, config.snapshot_as_of)


def mrr_restatement(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """How events that landed after a month was reported change its closing MRR."""
    late = facts_to_append(spark, tables_dir, config)
    return month_end.restatement(read_warehouse(spark, tables_dir).facts, late, config.snapshot_as_of)


def forecast_customer_value(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """What each active customer will probably pay over the next twelve months."""
    return forecast.customer_value(read_warehouse(spark, tables_dir).facts, config.forecast_as_of)
