"""Expected-result SQL (DuckDB dialect) for the warehouse metrics and views, over
``account_dim``, ``sub_facts`` and ``plan_catalog``.  Ratios round exactly
half away from zero in integer arithmetic on scaled values."""


def _round_ratio(num: str, den: str, scale: int = 2, mult: int = 1) -> str:
    """Exact ``mult * num / den`` rounded half away from zero; ``num`` has at most
    2 decimals and may be negative."""
    n = f"CAST(round(({num}) * 100) AS HUGEINT) * {mult} * {10 ** scale}"
    d = f"CAST({den} AS HUGEINT) * 100"
    q = f"((2 * abs({n}) + {d}) // (2 * {d})) * sign({n})"
    return f"CASE WHEN {den} = 0 THEN NULL ELSE CAST({q} AS DECIMAL(38,0)) / {10 ** scale} END"


def pct(num: str, den: str) -> str:
    return f"CAST({_round_ratio(num, den, 2, 100)} AS DECIMAL(10,2))"


def money_ratio(num: str, den: str) -> str:
    return f"CAST({_round_ratio(num, den, 2)} AS DECIMAL(20,2))"


_MONTH = "make_date(CAST(date_key // 10000 AS INTEGER), CAST(date_key // 100 % 100 AS INTEGER), 1)"

ACTIVE_USERS_MRR = f"""
SELECT count(DISTINCT user_key) AS active_users, CAST(sum(mrr_amount) AS DECIMAL(20,2)) AS total_mrr,
       {money_ratio('sum(mrr_amount)', 'count(*)')} AS avg_revenue_per_user
FROM sub_facts WHERE event_type <> 'cancel'"""

TOTAL_MRR = """SELECT CAST(sum(mrr_amount) AS DECIMAL(20,2)) AS total_mrr FROM sub_facts WHERE event_type <> 'cancel'"""

_BY_PLAN = """
WITH g AS (
  SELECT p.plan_name, count(DISTINCT f.user_key) AS users, CAST(sum(f.mrr_amount) AS DECIMAL(20,2)) AS mrr,
         count(*) AS n
  FROM sub_facts f JOIN plan_catalog p USING (plan_key) WHERE f.event_type <> 'cancel' GROUP BY p.plan_name)"""

PLAN_DISTRIBUTION = _BY_PLAN + f"""
SELECT plan_name, users AS active_users, {pct('users', '(SELECT sum(users) FROM g)')} AS pct_of_users,
       mrr AS total_mrr
FROM g ORDER BY total_mrr DESC"""

ACTIVE_USERS_BY_PLAN = _BY_PLAN + """
SELECT plan_name, users, mrr FROM g"""

MONTHLY_SIGNUPS = f"""
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, strftime(m, '%b %Y') AS month_name,
       count(*) AS new_signups
FROM (SELECT {_MONTH} AS m FROM sub_facts WHERE event_type = 'signup') GROUP BY m ORDER BY m"""

MRR_GROWTH = f"""
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
  CAST(coalesce(sum(mrr_amount) FILTER (WHERE event_type = 'signup'), 0) AS DECIMAL(20,2)) AS new_mrr,
  CAST(coalesce(sum(mrr_amount) FILTER (WHERE event_type = 'upgrade'), 0) AS DECIMAL(20,2)) AS expansion_mrr,
  CAST(-coalesce(sum(mrr_amount) FILTER (WHERE event_type = 'downgrade'), 0) AS DECIMAL(20,2)) AS contraction_mrr,
  CAST(-coalesce(sum(mrr_amount) FILTER (WHERE event_type = 'cancel'), 0) AS DECIMAL(20,2)) AS churned_mrr,
  CAST(coalesce(sum(mrr_amount) FILTER (WHERE event_type = 'signup'), 0)
     + coalesce(sum(mrr_amount) FILTER (WHERE event_type = 'upgrade'), 0)
     - coalesce(sum(mrr_amount) FILTER (WHERE event_type = 'downgrade'), 0)
     - coalesce(sum(mrr_amount) FILTER (WHERE event_type = 'cancel'), 0) AS DECIMAL(20,2)) AS net_new_mrr
FROM (SELECT *, {_MONTH} AS m FROM sub_facts) GROUP BY m ORDER BY m"""

USER_JOURNEY = """
WITH top AS (
  SELECT * FROM account_dim u WHERE EXISTS (SELECT 1 FROM sub_facts f WHERE f.user_key = u.user_key)
  ORDER BY signup_date DESC NULLS FIRST, user_id LIMIT 10),
j AS (
  SELECT f.user_key, count(*) AS total_events,
         max(p.plan_name) FILTER (WHERE f.event_type = 'signup') AS initial_plan,
         string_agg(f.event_type || ':' || p.plan_name, ' → ' ORDER BY f.date_key, f.sub_key) AS journey
  FROM sub_facts f JOIN plan_catalog p USING (plan_key) WHERE f.user_key IN (SELECT user_key FROM top)
  GROUP BY f.user_key)
SELECT t.user_id, t.email, t.signup_date, t.company_size, j.total_events, j.initial_plan, j.journey
FROM top t JOIN j USING (user_key) ORDER BY t.signup_date DESC NULLS FIRST, t.user_id"""

PLAN_CHANGES = f"""
SELECT event_type, count(*) AS event_count, {money_ratio('sum(mrr_amount)', 'count(*)')} AS avg_mrr_impact
FROM sub_facts WHERE event_type IN ('upgrade', 'downgrade') GROUP BY event_type"""

CHURN_RATE = f"""
WITH t AS (
  SELECT count(DISTINCT user_key) FILTER (WHERE event_type <> 'cancel') AS a,
         count(DISTINCT user_key) FILTER (WHERE event_type = 'cancel') AS c FROM sub_facts)
SELECT a AS active_users, c AS churned_users, {pct('c', '(a + c)')} AS churn_rate_pct FROM t"""

CHURN_BY_PLAN = """
SELECT p.plan_name, count(*) AS churned_count, CAST(sum(f.mrr_amount) AS DECIMAL(20,2)) AS lost_mrr
FROM sub_facts f JOIN plan_catalog p USING (plan_key) WHERE f.event_type = 'cancel'
GROUP BY p.plan_name ORDER BY lost_mrr DESC"""

SIGNUP_COHORTS = f"""
WITH g AS (
  SELECT CAST(date_trunc('month', u.signup_date) AS DATE) AS cohort_month, count(*) AS cohort_size,
         count(*) FILTER (WHERE u.user_key IN (SELECT user_key FROM sub_facts WHERE event_type <> 'cancel'))
           AS still_active
  FROM account_dim u GROUP BY 1)
SELECT cohort_month, cohort_size, still_active, {pct('still_active', 'cohort_size')} AS retention_rate_pct
FROM g ORDER BY cohort_month DESC NULLS FIRST"""

MRR_BY_INDUSTRY = f"""
WITH g AS (
  SELECT u.industry, count(DISTINCT f.user_key) AS customers, CAST(sum(f.mrr_amount) AS DECIMAL(20,2)) AS total_mrr,
         count(*) AS n
  FROM sub_facts f JOIN account_dim u USING (user_key) WHERE f.event_type <> 'cancel' GROUP BY u.industry)
SELECT industry, customers, total_mrr, {money_ratio('total_mrr', 'n')} AS avg_mrr_per_customer
FROM g ORDER BY total_mrr DESC"""

MRR_BY_COMPANY_SIZE = """
SELECT u.company_size, count(DISTINCT f.user_key) AS customers, CAST(sum(f.mrr_amount) AS DECIMAL(20,2)) AS total_mrr
FROM sub_facts f JOIN account_dim u USING (user_key) WHERE f.event_type <> 'cancel'
GROUP BY u.company_size ORDER BY total_mrr DESC"""

SUMMARY_DASHBOARD = f"""
WITH t AS (
  SELECT CAST(sum(mrr_amount) FILTER (WHERE event_type <> 'cancel') AS DECIMAL(20,2)) AS mrr,
         count(*) FILTER (WHERE event_type <> 'cancel') AS n,
         count(DISTINCT user_key) FILTER (WHERE event_type <> 'cancel') AS active,
         count(*) FILTER (WHERE event_type = 'signup') AS signups,
         count(*) FILTER (WHERE event_type = 'cancel') AS cancels FROM sub_facts)
SELECT 'Total MRR' AS metric, CASE WHEN n > 0 THEN '$' || CAST(mrr AS VARCHAR) END AS value FROM t
UNION ALL SELECT 'Active Users', CAST(active AS VARCHAR) FROM t
UNION ALL SELECT 'ARPU (Avg Revenue Per User)',
  CASE WHEN n > 0 THEN '$' || CAST({money_ratio('mrr', 'n')} AS VARCHAR) END FROM t
UNION ALL SELECT 'Total Signups', CAST(signups AS VARCHAR) FROM t
UNION ALL SELECT 'Total Cancellations', CAST(cancels AS VARCHAR) FROM t"""

CANCELLATIONS_PER_USER = f"""
WITH t AS (SELECT count(*) FILTER (WHERE event_type = 'cancel') AS c, count(DISTINCT user_key) AS u FROM sub_facts)
SELECT c AS churned, u AS total_users, {pct('c', 'u')} AS churn_rate_pct FROM t"""

VW_MRR_TREND = f"""
WITH first_signup AS (
  SELECT arg_min(sub_key, (date_key, sub_key)) AS sub_key FROM sub_facts WHERE event_type = 'signup' GROUP BY user_key),
f AS (SELECT *, {_MONTH} AS m, sub_key IN (SELECT sub_key FROM first_signup) AS is_first FROM sub_facts),
g AS (
  SELECT m,
    CAST(coalesce(sum(mrr_amount) FILTER (WHERE event_type = 'signup' AND is_first), 0) AS DECIMAL(20,2)) AS new_mrr,
    CAST(coalesce(sum(mrr_amount) FILTER (WHERE event_type = 'upgrade'), 0) AS DECIMAL(20,2)) AS expansion_mrr,
    CAST(-coalesce(sum(mrr_amount) FILTER (WHERE event_type = 'downgrade'), 0) AS DECIMAL(20,2)) AS contraction_mrr,
    CAST(-coalesce(sum(mrr_amount) FILTER (WHERE event_type = 'cancel'), 0) AS DECIMAL(20,2)) AS churned_mrr,
    CAST(sum(mrr_amount) AS DECIMAL(20,2)) AS total_mrr
  FROM f GROUP BY m)
SELECT strftime(m, '%Y-%m') AS month_key, m AS month_start, new_mrr, expansion_mrr, contraction_mrr, churned_mrr,
       CAST(new_mrr + expansion_mrr + contraction_mrr + churned_mrr AS DECIMAL(20,2)) AS net_new_mrr, total_mrr
FROM g ORDER BY m DESC"""

VW_CHURN_RATE = f"""
WITH g AS (
  SELECT {_MONTH} AS m,
    count(DISTINCT user_key) FILTER (WHERE date_key % 100 = 1) AS active_start,
    count(DISTINCT user_key) FILTER (WHERE event_type = 'signup') AS new_customers,
    count(DISTINCT user_key) FILTER (WHERE event_type = 'cancel') AS churned_customers
  FROM sub_facts GROUP BY 1)
SELECT strftime(m, '%Y-%m') AS month_key, m AS month_start, active_start, new_customers, churned_customers,
       {pct('churned_customers', 'active_start')} AS churn_rate_pct,
       {pct('(active_start - churned_customers)', 'active_start')} AS retention_rate_pct
FROM g WHERE active_start > 0 ORDER BY m DESC"""

VW_PLAN_DISTRIBUTION = f"""
WITH g AS (
  SELECT p.plan_name, count(DISTINCT f.user_key) AS users, CAST(sum(f.mrr_amount) AS DECIMAL(20,2)) AS mrr,
         count(*) AS n
  FROM sub_facts f JOIN plan_catalog p USING (plan_key)
  WHERE f.event_type <> 'cancel' AND f.date_key >= 20250601 GROUP BY p.plan_name)
SELECT plan_name, users AS active_users, {pct('users', '(SELECT sum(users) FROM g)')} AS pct_of_total,
       mrr AS total_mrr, {money_ratio('mrr', 'n')} AS avg_revenue_per_user
FROM g ORDER BY total_mrr DESC"""

VW_CUSTOMER_LTV = """
WITH pu AS (
  SELECT user_key, sum(mrr_amount) AS revenue, count(DISTINCT date_key // 100) AS months
  FROM sub_facts WHERE event_type <> 'cancel' GROUP BY user_key),
j AS (
  SELECT CAST(date_trunc('month', u.signup_date) AS DATE) AS cohort_month, pu.revenue, pu.months,
         -- revenue / months rounded half up to 6 places, in integers
         CAST((2 * CAST(round(pu.revenue * 100) AS HUGEINT) * 10000 + pu.months) // (2 * pu.months) AS HUGEINT)
           AS mv6
  FROM pu JOIN account_dim u USING (user_key)),
g AS (
  SELECT cohort_month, count(*) AS k, CAST(round(sum(revenue) * 100) AS HUGEINT) AS rev100,
         sum(months) AS mon, sum(mv6) AS mv6 FROM j GROUP BY 1)
SELECT cohort_month, k AS cohort_size,
  CAST(CAST((2 * rev100 + k) // (2 * k) AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2)) AS avg_revenue_per_customer,
  CAST(CAST((2 * mon * 10 + k) // (2 * k) AS DECIMAL(38,0)) / 10 AS DECIMAL(20,1)) AS avg_months_active,
  CAST(CAST((2 * mv6 + k * 10000) // (2 * k * 10000) AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2)) AS avg_monthly_value,
  CAST(CAST((2 * rev100 * 3 + k) // (2 * k) AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2)) AS estimated_36m_ltv
FROM g ORDER BY cohort_month DESC NULLS FIRST"""
