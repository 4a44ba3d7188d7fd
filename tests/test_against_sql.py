"""Each job against its expected-result SQL, on the small scales and on the odd tables
(nulls, repeated rows and repeated keys)."""

import pytest

from subledger.plans import batch, batch_sql, metrics, metrics_sql
from tests.oracle import assert_same, duck

CASES = [
    # name, job, expected-result SQL, ordered
    ("read_accounts_csv", batch.read_accounts_csv, batch_sql.READ_ACCOUNTS_CSV, False),
    ("read_sub_events_json", batch.read_sub_events_json, batch_sql.READ_SUB_EVENTS_JSON, False),
    ("read_usage_log_json", batch.read_usage_log_json, batch_sql.READ_USAGE_LOG_JSON, False),
    ("clean_users", batch.clean_users, batch_sql.CLEAN_USERS, False),
    ("clean_subscriptions", batch.clean_subscriptions, batch_sql.CLEAN_SUBSCRIPTIONS, False),
    ("price_events", batch.price_events, batch_sql.PRICE_EVENTS, False),
    ("add_date_key", batch.add_date_key, batch_sql.ADD_DATE_KEY, False),
    ("drop_orphans", batch.drop_orphans, batch_sql.DROP_ORPHANS, False),
    ("transform_batch", batch.transform_batch, batch_sql.TRANSFORM_BATCH, False),
    ("mrr_breakdown_by_plan", batch.mrr_breakdown_by_plan, batch_sql.MRR_BREAKDOWN_BY_PLAN, False),
    ("event_distribution", batch.event_distribution, batch_sql.EVENT_DISTRIBUTION, False),
    ("quarantine_bad_rows", batch.quarantine_bad_rows, batch_sql.QUARANTINE_BAD_ROWS, False),
    ("load_reconciliation", batch.load_reconciliation, batch_sql.LOAD_RECONCILIATION, False),
    ("late_arrival_report", batch.late_arrival_report, batch_sql.LATE_ARRIVAL_REPORT, True),
    ("data_quality_report", batch.data_quality_report, batch_sql.DATA_QUALITY_REPORT, False),
    ("check_nulls", batch.check_nulls, batch_sql.CHECK_NULLS, False),
    ("check_date_range", batch.check_date_range, batch_sql.CHECK_DATE_RANGE, False),
    ("check_duplicates", batch.check_duplicates, batch_sql.CHECK_DUPLICATES, False),
    ("check_allowed_values", batch.check_allowed_values, batch_sql.CHECK_ALLOWED_VALUES, False),
    ("validate_users", batch.validate_users, batch_sql.VALIDATE_USERS, False),
    ("validate_subscriptions", batch.validate_subscriptions, batch_sql.VALIDATE_SUBSCRIPTIONS, False),
    ("validate_batch", batch.validate_batch, batch_sql.VALIDATE_BATCH, False),
    ("active_users_mrr", metrics.active_users_mrr, metrics_sql.ACTIVE_USERS_MRR, False),
    ("total_mrr", metrics.total_mrr, metrics_sql.TOTAL_MRR, False),
    ("plan_distribution", metrics.plan_distribution, metrics_sql.PLAN_DISTRIBUTION, False),
    ("active_users_by_plan", metrics.active_users_by_plan, metrics_sql.ACTIVE_USERS_BY_PLAN, False),
    ("monthly_signups", metrics.monthly_signups, metrics_sql.MONTHLY_SIGNUPS, True),
    ("mrr_growth", metrics.mrr_growth, metrics_sql.MRR_GROWTH, True),
    ("user_journey", metrics.user_journey, metrics_sql.USER_JOURNEY, True),
    ("plan_changes", metrics.plan_changes, metrics_sql.PLAN_CHANGES, False),
    ("churn_rate", metrics.churn_rate, metrics_sql.CHURN_RATE, False),
    ("churn_by_plan", metrics.churn_by_plan, metrics_sql.CHURN_BY_PLAN, False),
    ("signup_cohorts", metrics.signup_cohorts, metrics_sql.SIGNUP_COHORTS, True),
    ("mrr_by_industry", metrics.mrr_by_industry, metrics_sql.MRR_BY_INDUSTRY, False),
    ("mrr_by_company_size", metrics.mrr_by_company_size, metrics_sql.MRR_BY_COMPANY_SIZE, False),
    ("summary_dashboard", metrics.summary_dashboard, metrics_sql.SUMMARY_DASHBOARD, True),
    ("cancellations_per_user", metrics.cancellations_per_user, metrics_sql.CANCELLATIONS_PER_USER, False),
    ("vw_mrr_trend", metrics.vw_mrr_trend, metrics_sql.VW_MRR_TREND, True),
    ("vw_churn_rate", metrics.vw_churn_rate, metrics_sql.VW_CHURN_RATE, True),
    ("vw_plan_distribution", metrics.vw_plan_distribution, metrics_sql.VW_PLAN_DISTRIBUTION, False),
    ("vw_customer_ltv", metrics.vw_customer_ltv, metrics_sql.VW_CUSTOMER_LTV, True),
]

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, scale, name, job, sql, ordered):
    tables_dir = f"{data_dir}/{scale}"
    assert_same(job(spark, tables_dir), duck(tables_dir), sql, ordered)
