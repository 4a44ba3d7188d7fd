"""Usage jobs against expected-result SQL; approximate ones within their stated error."""

import pytest

from subledger.plans import usage, usage_sql
from tests.oracle import assert_same, duck

CASES = [
    ("usage_landing", usage.usage_landing, usage_sql.USAGE_LANDING, False),
    ("daily_active_users", usage.daily_active_users, usage_sql.DAILY_ACTIVE_USERS, True),
    ("feature_adoption", usage.feature_adoption, usage_sql.FEATURE_ADOPTION, False),
    ("usage_sessions", usage.usage_sessions, usage_sql.USAGE_SESSIONS, False),
    ("dau_mau_stickiness", usage.dau_mau_stickiness, usage_sql.DAU_MAU_STICKINESS, True),
    ("top_active_users", usage.top_active_users, usage_sql.TOP_ACTIVE_USERS, True),
    ("usage_by_plan", usage.usage_by_plan, usage_sql.USAGE_BY_PLAN, False),
    ("inactive_paying_users", usage.inactive_paying_users, usage_sql.INACTIVE_PAYING_USERS, False),
    ("usage_before_cancel", usage.usage_before_cancel, usage_sql.USAGE_BEFORE_CANCEL, False),
]

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_usage_matches_sql(spark, data_dir, scale, name, job, sql, ordered):
    tables_dir = f"{data_dir}/{scale}"
    assert_same(job(spark, tables_dir), duck(tables_dir), sql, ordered)


def _exact(con, sql):
    return {r[0]: r[1] for r in con.sql(usage_sql.LANDED + sql).fetchall()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_counts_within_five_percent(spark, data_dir, scale):
    tables_dir = f"{data_dir}/{scale}"
    con = duck(tables_dir)
    checks = [
        (usage.approx_active_users(spark, tables_dir),
         " SELECT strftime(event_date, '%Y-%m'), count(DISTINCT user_id) FROM ul GROUP BY 1"
         " UNION ALL SELECT 'all', count(DISTINCT user_id) FROM ul"),
        (usage.approx_daily_active_users(spark, tables_dir),
         " SELECT event_date, count(DISTINCT user_id) FROM ul GROUP BY 1"),
    ]
    for df, sql in checks:
        exact = _exact(con, sql)
        got = {r[0]: r[1] for r in df.collect()}
        assert set(got) == set(exact)
        for k, v in exact.items():
            assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)
    reach = usage.approx_feature_reach(spark, tables_dir).collect()
    exact = {
        (r[0], r[1]): r[2]
        for r in con.sql(usage_sql.LANDED + " SELECT CAST(date_trunc('month', event_date) AS DATE), feature_name, "
                         "count(DISTINCT user_id) FROM ul WHERE feature_name IS NOT NULL GROUP BY 1, 2").fetchall()
    }
    assert {(r[0], r[1]) for r in reach} == set(exact)
    for r in reach:
        assert abs(r[2] - exact[(r[0], r[1])]) <= 0.05 * exact[(r[0], r[1])]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_usage_percentiles_rank_tolerance(spark, data_dir, scale):
    import math

    tables_dir = f"{data_dir}/{scale}"
    counts = sorted(r[0] for r in duck(tables_dir).sql(usage_sql.LANDED + " SELECT count(*) FROM ul GROUP BY user_id")
                    .fetchall())
    n = len(counts)
    row = usage.approx_usage_percentiles(spark, tables_dir).collect()[0]
    for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        target = math.ceil(q * n)
        lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
        assert got in counts[lo - 1:hi], (q, got)
    assert row.max_events == counts[-1]
