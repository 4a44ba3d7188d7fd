"""Report export and database round trip."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.config import DEFAULT, RunConfig, run_folder
from subledger.plans import batch, lifecycle, metrics
from subledger.sources import sinks, tables

# The metrics and views a report contains, by folder name.
REPORT_METRICS = {
    "active_users_mrr": metrics.active_users_mrr,
    "plan_distribution": metrics.plan_distribution,
    "monthly_signups": metrics.monthly_signups,
    "mrr_growth": metrics.mrr_growth,
    "user_journey": metrics.user_journey,
    "plan_changes": metrics.plan_changes,
    "churn_rate": metrics.churn_rate,
    "churn_by_plan": metrics.churn_by_plan,
    "signup_cohorts": metrics.signup_cohorts,
    "mrr_by_industry": metrics.mrr_by_industry,
    "mrr_by_company_size": metrics.mrr_by_company_size,
    "summary_dashboard": metrics.summary_dashboard,
    "total_mrr": metrics.total_mrr,
    "active_users_by_plan": metrics.active_users_by_plan,
    "cancellations_per_user": metrics.cancellations_per_user,
    "vw_mrr_trend": metrics.vw_mrr_trend,
    "vw_churn_rate": metrics.vw_churn_rate,
    "vw_plan_distribution": metrics.vw_plan_distribution,
    "vw_customer_ltv": metrics.vw_customer_ltv,
    "mrr_breakdown_by_plan": batch.mrr_breakdown_by_plan,
    "event_distribution": batch.event_distribution,
    "current_mrr": lifecycle.current_mrr,
    "mrr_bridge": lifecycle.mrr_bridge,
    "monthly_churn": lifecycle.monthly_churn,
    "lifetime_value": lifecycle.lifetime_value,
    "reactivations": lifecycle.reactivations,
    "plan_transition_matrix": lifecycle.plan_transition_matrix,
    "cohort_retention_matrix": lifecycle.cohort_retention_matrix,
    "tenure_survival_curve": lifecycle.tenure_survival_curve,
    "net_revenue_retention": lifecycle.net_revenue_retention,
    "plan_mrr_month_end": lifecycle.plan_mrr_month_end,
}


def metrics_report_export(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT,
                          out_dir: str | None = None) -> DataFrame:
    """Write every metric as CSV into ``report_<date>/<metric>/``; one row per
    metric with the number of rows written."""
    root = f"{out_dir or run_folder(spark, 'reports')}/report_{config.report_date.isoformat()}"
    counts = []
    for name, job in REPORT_METRICS.items():
        path = f"{root}/{name}"
        sinks.write_csv_report(job(spark, tables_dir), path)
        written = spark.read.option("header", True).csv(path)
        counts.append(written.agg(F.count(F.lit(1)).cast("bigint").alias("rows_written"))
                      .select(F.lit(name).alias("metric"), "rows_written"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def warehouse_jdbc_roundtrip(spark: SparkSession, tables_dir: str, url: str | None = None,
                             table: str = "DIM_USERS") -> DataFrame:
    """Write the user dimension to a relational table, replacing its content, and
    read it back.  Without a ``url`` an in-process, in-memory database of this
    session is used (no server, no port)."""
    props = {}
    if url is None:
        url = f"jdbc:derby:memory:subledger_{uuid.uuid4().hex};create=true"
        props = {"driver": DERBY_DRIVER}
    users = tables.read_table(spark, tables_dir, "account_dim")
    sinks.write_jdbc(users, url, table, props)
    back = sinks.read_jdbc(spark, url, table, props)
    return back.select(
        F.col("user_key").cast("bigint"), "user_id", "email", F.col("signup_date").cast("date"),
        "company_size", "industry", F.col("updated_at").cast("timestamp"),
    )
