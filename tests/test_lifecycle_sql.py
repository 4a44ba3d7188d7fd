"""Lifecycle jobs against direct expected-result SQL."""

import pytest

from subledger.plans import lifecycle, lifecycle_sql, warehouse
from tests.oracle import assert_same, duck

CASES = [
    ("current_mrr", lifecycle.current_mrr, lifecycle_sql.CURRENT_MRR, False),
    ("user_current_state", lifecycle.user_current_state, lifecycle_sql.USER_CURRENT_STATE, False),
    ("mrr_bridge", lifecycle.mrr_bridge, lifecycle_sql.MRR_BRIDGE, True),
    ("monthly_churn", lifecycle.monthly_churn, lifecycle_sql.MONTHLY_CHURN, True),
    ("lifetime_value", lifecycle.lifetime_value, lifecycle_sql.LIFETIME_VALUE, False),
    ("cohort_retention_matrix", lifecycle.cohort_retention_matrix, lifecycle_sql.COHORT_RETENTION_MATRIX, True),
    ("reactivations", lifecycle.reactivations, lifecycle_sql.REACTIVATIONS, True),
    ("plan_transition_matrix", lifecycle.plan_transition_matrix, lifecycle_sql.PLAN_TRANSITION_MATRIX, False),
    ("tenure_survival_curve", lifecycle.tenure_survival_curve, lifecycle_sql.TENURE_SURVIVAL_CURVE, True),
    ("plan_mrr_month_end", lifecycle.plan_mrr_month_end, lifecycle_sql.PLAN_MRR_MONTH_END, True),
    ("net_revenue_retention", lifecycle.net_revenue_retention, lifecycle_sql.NET_REVENUE_RETENTION, True),
    ("free_to_paid_conversion", lifecycle.free_to_paid_conversion, lifecycle_sql.FREE_TO_PAID_CONVERSION, True),
    ("dedup_facts", warehouse.dedup_facts, lifecycle_sql.DEDUP_FACTS, False),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_lifecycle_matches_sql(spark, data_dir, scale, name, job, sql, ordered):
    tables_dir = f"{data_dir}/{scale}"
    assert_same(job(spark, tables_dir), duck(tables_dir), sql, ordered)
