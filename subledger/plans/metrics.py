"""Reporting metrics over the warehouse tables, and the metric views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subledger.config import DEFAULT, RunConfig
from subledger.operators import metrics as m
from subledger.sources.tables import read_warehouse


def active_users_mrr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users, MRR and MRR per live fact row."""
    return m.active_users_mrr(read_warehouse(spark, tables_dir).facts)


def total_mrr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MRR summed over every non-cancel fact."""
    return m.total_mrr(read_warehouse(spark, tables_dir).facts)


def plan_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users and MRR per plan with each plan's share of users."""
    w = read_warehouse(spark, tables_dir)
    return m.plan_distribution(w.facts, w.plans)


def active_users_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users and MRR per plan over non-cancel facts."""
    w = read_warehouse(spark, tables_dir)
    return m.active_users_by_plan(w.facts, w.plans)


def monthly_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signup facts per calendar month."""
    return m.monthly_signups(read_warehouse(spark, tables_dir).facts)


def mrr_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly MRR movement: new, expansion, contraction, churn and net."""
    return m.mrr_growth(read_warehouse(spark, tables_dir).facts)


def user_journey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event count, first plan and plan path of the ten latest signed-up users."""
    w = read_warehouse(spark, tables_dir)
    return m.user_journey(w.users, w.facts, w.plans)


def plan_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upgrades and downgrades with the mean price moved to."""
    return m.plan_changes(read_warehouse(spark, tables_dir).facts)


def churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn from users with any live fact and users with any cancel."""
    return m.churn_rate(read_warehouse(spark, tables_dir).facts)


def churn_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancels per plan left, with their recorded MRR."""
    w = read_warehouse(spark, tables_dir)
    return m.churn_by_plan(w.facts, w.plans)


def signup_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per signup month and the share with any live fact."""
    w = read_warehouse(spark, tables_dir)
    return m.signup_cohorts(w.users, w.facts)


def mrr_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live MRR per industry, mean taken per fact row."""
    w = read_warehouse(spark, tables_dir)
    return m.mrr_by_industry(w.users, w.facts)


def mrr_by_company_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live MRR and customers per company size."""
    w = read_warehouse(spark, tables_dir)
    return m.mrr_by_company_size(w.users, w.facts)


def summary_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five headline figures as labelled text rows."""
    return m.summary_dashboard(read_warehouse(spark, tables_dir).facts)


def cancellations_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancel facts per hundred distinct users."""
    return m.cancellations_per_user(read_warehouse(spark, tables_dir).facts)


# --- views: each is also registered under its name so SQL can query it -------


def _register(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


def vw_mrr_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly MRR components counting only first signups as new; registered as a view."""
    return _register(m.vw_mrr_trend(read_warehouse(spark, tables_dir).facts), "vw_mrr_trend")


def vw_churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly churn and retention against users active on the 1st; registered as a view."""
    return _register(m.vw_churn_rate(read_warehouse(spark, tables_dir).facts), "vw_churn_rate")


def vw_plan_distribution(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Plan mix over the last 30 days before the load day; registered as a view."""
    w = read_warehouse(spark, tables_dir)
    return _register(m.vw_plan_distribution(w.facts, w.plans, config.load_day), "vw_plan_distribution")


def vw_customer_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per signup cohort: revenue, active months and a 36-month estimate; registered as a view."""
    w = read_warehouse(spark, tables_dir)
    return _register(m.vw_customer_ltv(w.users, w.facts), "vw_customer_ltv")
