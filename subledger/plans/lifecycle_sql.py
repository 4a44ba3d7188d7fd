"""Expected-result SQL (DuckDB dialect) for the lifecycle jobs, written the direct
way: per-user windows and a full user x month grid.  As of 2025-06-30."""

from subledger.plans.metrics_sql import pct

_FACTS = """
WITH dd AS (
  SELECT * FROM sub_facts WHERE subscription_id IS NULL
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY sub_key) AS rn
    FROM sub_facts WHERE subscription_id IS NOT NULL) WHERE rn = 1),
f AS (
  SELECT *, make_date(CAST(date_key // 10000 AS INTEGER), CAST(date_key // 100 % 100 AS INTEGER),
                      CAST(date_key % 100 AS INTEGER)) AS d
  FROM dd WHERE date_key <= 20250630)"""

# Month ends from the first fact's month to June 2025; June's "end" is the as-of day.
_GRID = _FACTS + """,
months AS (
  SELECT CAST(m AS DATE) AS month_start,
         least(CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE), DATE '2025-06-30') AS month_end
  FROM generate_series((SELECT date_trunc('month', min(d)) FROM f), DATE '2025-06-01', INTERVAL 1 MONTH) t(m)),
st AS (
  SELECT u.user_key, m.month_start, m.month_end,
         (SELECT arg_max(x.event_type, (x.date_key, x.sub_key)) FROM f x
          WHERE x.user_key = u.user_key AND x.d <= m.month_end) AS last_type,
         (SELECT arg_max(x.mrr_amount, (x.date_key, x.sub_key)) FROM f x
          WHERE x.user_key = u.user_key AND x.d <= m.month_end) AS last_mrr,
         (SELECT arg_max(x.plan_key, (x.date_key, x.sub_key)) FROM f x
          WHERE x.user_key = u.user_key AND x.d <= m.month_end) AS last_plan
  FROM (SELECT DISTINCT user_key FROM f) u CROSS JOIN months m)"""

DEDUP_FACTS = _FACTS.replace("WHERE date_key <= 20250630", "") + """
SELECT sub_key, subscription_id, user_key, plan_key, date_key, event_type, mrr_amount FROM dd"""

CURRENT_MRR = _FACTS + """,
l AS (SELECT user_key, arg_max(event_type, (date_key, sub_key)) AS t, arg_max(mrr_amount, (date_key, sub_key)) AS a
      FROM f GROUP BY user_key)
SELECT count(*) FILTER (WHERE t <> 'cancel') AS active_users,
       CAST(sum(a) FILTER (WHERE t <> 'cancel') AS DECIMAL(20,2)) AS current_mrr,
       count(*) FILTER (WHERE t = 'cancel') AS cancelled_users FROM l"""

# Current state per user, as the CTE ``st`` (user_id, status, plan_name, current_mrr, ...).
STATE_CTES = _FACTS + """,
l AS (SELECT user_key, arg_max(event_type, (date_key, sub_key)) AS t, arg_max(mrr_amount, (date_key, sub_key)) AS a,
             arg_max(plan_key, (date_key, sub_key)) AS pk, min(d) AS first_d, max(d) AS last_d, count(*) AS n
      FROM f GROUP BY user_key),
st AS (
  SELECT u.user_id, CASE WHEN t = 'cancel' THEN 'cancelled' ELSE 'active' END AS status, p.plan_name,
         CAST(a AS DECIMAL(10,2)) AS current_mrr, first_d AS first_event_date, last_d AS last_event_date,
         n AS event_count
  FROM l JOIN account_dim u USING (user_key) LEFT JOIN plan_catalog p ON p.plan_key = l.pk)"""

USER_CURRENT_STATE = STATE_CTES + """
SELECT * FROM st"""

MRR_BRIDGE = _FACTS + """,
seq AS (
  SELECT *, CASE WHEN event_type = 'cancel' THEN 0 ELSE mrr_amount END AS after,
         lag(CASE WHEN event_type = 'cancel' THEN 0 ELSE mrr_amount END, 1, 0)
           OVER (PARTITION BY user_key ORDER BY date_key, sub_key) AS before
  FROM f),
months AS (
  SELECT CAST(m AS DATE) AS month_start
  FROM generate_series((SELECT date_trunc('month', min(d)) FROM f), DATE '2025-06-01', INTERVAL 1 MONTH) t(m)),
g AS (
  SELECT m.month_start,
    coalesce(sum(after - before) FILTER (WHERE event_type = 'signup'), 0) AS n,
    coalesce(sum(after - before) FILTER (WHERE event_type = 'upgrade'), 0) AS e,
    coalesce(sum(after - before) FILTER (WHERE event_type = 'downgrade'), 0) AS c,
    coalesce(sum(after - before) FILTER (WHERE event_type = 'cancel'), 0) AS x
  FROM months m LEFT JOIN seq s ON date_trunc('month', s.d) = m.month_start GROUP BY m.month_start)
SELECT month_start,
  CAST(sum(n + e + c + x) OVER (ORDER BY month_start) - (n + e + c + x) AS DECIMAL(20,2)) AS opening_mrr,
  CAST(n AS DECIMAL(20,2)) AS new_mrr, CAST(e AS DECIMAL(20,2)) AS expansion_mrr,
  CAST(c AS DECIMAL(20,2)) AS contraction_mrr, CAST(x AS DECIMAL(20,2)) AS churned_mrr,
  CAST(sum(n + e + c + x) OVER (ORDER BY month_start) AS DECIMAL(20,2)) AS closing_mrr
FROM g ORDER BY month_start"""

MONTHLY_CHURN = _GRID + f""",
j AS (
  SELECT s.month_start,
    (SELECT p.last_type FROM st p WHERE p.user_key = s.user_key
       AND p.month_start = s.month_start - INTERVAL 1 MONTH) AS open_type,
    EXISTS (SELECT 1 FROM f x WHERE x.user_key = s.user_key AND x.event_type = 'cancel'
              AND date_trunc('month', x.d) = s.month_start) AS cancelled
  FROM st s),
g AS (
  SELECT month_start, count(*) FILTER (WHERE open_type IS NOT NULL AND open_type <> 'cancel') AS a,
         count(*) FILTER (WHERE open_type IS NOT NULL AND open_type <> 'cancel' AND cancelled) AS c
  FROM j GROUP BY month_start)
SELECT month_start, a AS active_at_open, c AS churned, {pct('c', 'a')} AS churn_rate_pct FROM g ORDER BY month_start"""

LIFETIME_VALUE = _GRID + """,
act AS (SELECT * FROM st WHERE last_type IS NOT NULL AND last_type <> 'cancel'),
t AS (SELECT count(*) AS cm, count(DISTINCT user_key) AS k, CAST(coalesce(sum(last_mrr), 0) AS DECIMAL(20,2)) AS v
      FROM act)
SELECT cm AS customer_months, k AS customers, v AS total_value,
  CASE WHEN cm = 0 THEN NULL ELSE CAST((2 * CAST(v * 100 AS HUGEINT) + cm) // (2 * cm) AS DECIMAL(38,0)) / 100 END
    ::DECIMAL(20,2) AS avg_mrr_per_customer_month,
  CASE WHEN k = 0 THEN NULL ELSE CAST((2 * cm * 100 + k) // (2 * k) AS DECIMAL(38,0)) / 100 END
    ::DECIMAL(20,2) AS avg_active_months,
  CASE WHEN k = 0 THEN NULL ELSE CAST((2 * CAST(v * 100 AS HUGEINT) + k) // (2 * k) AS DECIMAL(38,0)) / 100 END
    ::DECIMAL(20,2) AS ltv
FROM t"""

COHORT_RETENTION_MATRIX = _GRID + f""",
coh AS (SELECT user_key, CAST(date_trunc('month', min(d)) AS DATE) AS cohort_month FROM f
        WHERE event_type = 'signup' GROUP BY user_key),
g AS (
  SELECT c.cohort_month, s.month_start, count(*) AS size,
         count(*) FILTER (WHERE s.last_type IS NOT NULL AND s.last_type <> 'cancel') AS act
  FROM coh c JOIN st s USING (user_key) WHERE s.month_start >= c.cohort_month GROUP BY ALL)
SELECT cohort_month, CAST(datediff('month', cohort_month, month_start) AS INTEGER) AS months_since,
       size AS cohort_size, act AS active_users, {pct('act', 'size')} AS retention_pct
FROM g ORDER BY 1, 2"""

REACTIVATIONS = DEDUP_FACTS.split("SELECT sub_key, subscription_id")[0] + """,
s AS (SELECT *, lag(event_type) OVER (PARTITION BY user_key ORDER BY date_key, sub_key) AS prev FROM dd)
SELECT make_date(CAST(date_key // 10000 AS INTEGER), CAST(date_key // 100 % 100 AS INTEGER), 1) AS month_start,
       count(*) AS reactivations, count(DISTINCT user_key) AS reactivated_users,
       CAST(sum(mrr_amount) AS DECIMAL(20,2)) AS reactivated_mrr
FROM s WHERE event_type = 'signup' AND prev = 'cancel' GROUP BY 1 ORDER BY 1"""

PLAN_TRANSITION_MATRIX = DEDUP_FACTS.split("SELECT sub_key, subscription_id")[0] + """,
s AS (
  SELECT user_key, CASE WHEN event_type = 'cancel' THEN 'cancelled' ELSE p.plan_id END AS st, date_key, sub_key
  FROM dd JOIN plan_catalog p USING (plan_key)),
t AS (SELECT *, lag(st, 1, 'none') OVER (PARTITION BY user_key ORDER BY date_key, sub_key) AS prev FROM s)
SELECT prev AS from_state, st AS to_state, count(*) AS transitions, count(DISTINCT user_key) AS users
FROM t GROUP BY ALL"""

TENURE_SURVIVAL_CURVE = _FACTS + """,
s AS (SELECT user_key, min(d) AS start FROM f WHERE event_type = 'signup' GROUP BY user_key),
c AS (SELECT s.user_key, min(f.d) AS e FROM s JOIN f ON f.user_key = s.user_key AND f.event_type = 'cancel'
      AND f.d >= s.start GROUP BY s.user_key),
u AS (SELECT CAST(coalesce(c.e, DATE '2025-06-30') - s.start AS INTEGER) AS days, c.e IS NOT NULL AS ev
      FROM s LEFT JOIN c USING (user_key)),
g AS (SELECT days, count(*) FILTER (WHERE ev) AS cancels,
             (SELECT count(*) FROM u u2 WHERE u2.days >= u.days) AS at_risk FROM u GROUP BY days)
SELECT days, at_risk, cancels,
  (SELECT product(1.0 - CAST(g2.cancels AS DOUBLE) / g2.at_risk) FROM g g2 WHERE g2.cancels > 0 AND g2.days <= g.days)
    AS survival
FROM g WHERE cancels > 0 ORDER BY days"""

PLAN_MRR_MONTH_END = _GRID + f""",
g AS (
  SELECT m.month_start, p.plan_name, count(st.user_key) AS n, coalesce(sum(st.last_mrr), 0) AS mrr
  FROM months m CROSS JOIN plan_catalog p
  LEFT JOIN st ON st.month_start = m.month_start AND st.last_plan = p.plan_key AND st.last_type <> 'cancel'
  GROUP BY ALL)
SELECT month_start, plan_name, n AS active_users, CAST(mrr AS DECIMAL(20,2)) AS mrr,
       {pct("n", "(sum(n) OVER (PARTITION BY month_start))")} AS pct_of_users
FROM g ORDER BY month_start, plan_name"""

NET_REVENUE_RETENTION = _GRID + """,
pair AS (
  SELECT b.month_start, coalesce(a.last_mrr, 0) AS opening,
         CASE WHEN b.last_type = 'cancel' THEN NULL ELSE b.last_mrr END AS closing
  FROM st b JOIN st a ON a.user_key = b.user_key AND a.month_start = b.month_start - INTERVAL 1 MONTH
  WHERE a.last_type <> 'cancel'),
g AS (
  SELECT m.month_start, coalesce(sum(opening), 0) AS o,
         coalesce(sum(greatest(closing - opening, 0)) FILTER (WHERE closing IS NOT NULL), 0) AS e,
         coalesce(sum(least(closing - opening, 0)) FILTER (WHERE closing IS NOT NULL), 0) AS c,
         coalesce(-sum(opening) FILTER (WHERE closing IS NULL), 0) AS x
  FROM months m LEFT JOIN pair USING (month_start) GROUP BY m.month_start)
SELECT month_start, CAST(o AS DECIMAL(20,2)) AS opening_mrr, CAST(e AS DECIMAL(20,2)) AS expansion_mrr,
       CAST(c AS DECIMAL(20,2)) AS contraction_mrr, CAST(x AS DECIMAL(20,2)) AS churned_mrr,
       CAST(o + e + c + x AS DECIMAL(20,2)) AS retained_mrr,
       CASE WHEN o > 0 THEN CAST(round(CAST(100 * (o + e + c + x) AS DOUBLE) / CAST(o AS DOUBLE) + 1e-9, 2) AS DECIMAL(20,2)) END AS nrr_pct
FROM g ORDER BY month_start"""

FREE_TO_PAID_CONVERSION = _FACTS + f""",
s AS (
  SELECT * FROM f WHERE event_type = 'signup'
  QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY date_key, sub_key) = 1),
free AS (SELECT s.* FROM s JOIN plan_catalog p USING (plan_key) WHERE p.plan_id = 'free'),
c AS (
  SELECT free.user_key, date_trunc('month', free.d) AS cohort_month, free.d,
         (SELECT min(x.d) FROM f x WHERE x.user_key = free.user_key AND x.mrr_amount > 0
          AND (x.date_key > free.date_key OR (x.date_key = free.date_key AND x.sub_key > free.sub_key))) AS paid
  FROM free),
g AS (
  SELECT CAST(cohort_month AS DATE) AS cohort_month, count(*) AS free_signups, count(paid) AS converted_users,
         count(*) FILTER (WHERE paid <= d + 90) AS converted_90d
  FROM c GROUP BY 1)
SELECT *, CASE WHEN last_day(cohort_month) + 90 <= DATE '2025-06-30' THEN {pct("converted_90d", "free_signups")} END
  AS conversion_90d_pct
FROM g ORDER BY cohort_month"""
