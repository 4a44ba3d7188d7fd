"""Expected-result SQL (DuckDB dialect) for the usage jobs over ``usage_log``."""

from subledger.plans.lifecycle_sql import STATE_CTES
from subledger.plans.metrics_sql import money_ratio, pct

LANDED = """
WITH parsed AS (
  SELECT *, CASE
      WHEN regexp_full_match(event_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(event_ts, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(event_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
        THEN try_strptime(event_ts, '%Y-%m-%dT%H:%M:%SZ') END AS ts
  FROM usage_log),
ul AS (
  SELECT event_id, user_id, lower(trim(event_type)) AS event_type, lower(trim(feature_name)) AS feature_name,
         ts AS event_ts, CAST(ts AS DATE) AS event_date
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY src_file, line_no) AS rn
        FROM parsed WHERE user_id IS NOT NULL AND ts IS NOT NULL) WHERE rn = 1)"""

USAGE_LANDING = LANDED + """
SELECT event_id, user_id, event_type, feature_name, event_ts, event_date FROM ul"""

DAILY_ACTIVE_USERS = LANDED + """
SELECT event_date, count(DISTINCT user_id) AS active_users, count(*) AS events FROM ul GROUP BY 1 ORDER BY 1"""

FEATURE_ADOPTION = LANDED + f"""
SELECT feature_name, count(DISTINCT user_id) AS users, count(*) AS events, min(event_ts) AS first_seen,
       {pct('count(DISTINCT user_id)', '(SELECT count(DISTINCT user_id) FROM ul)')} AS adoption_pct
FROM ul WHERE feature_name IS NOT NULL GROUP BY 1"""

USAGE_SESSIONS = LANDED + """,
s AS (
  SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS new_session
  FROM ul WINDOW w AS (PARTITION BY user_id ORDER BY event_ts)),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY event_ts
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM s)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       count(DISTINCT feature_name) AS distinct_features
FROM n GROUP BY user_id, sid"""

DAU_MAU_STICKINESS = LANDED + """,
d AS (SELECT event_date, count(DISTINCT user_id) AS dau FROM ul GROUP BY 1),
m AS (SELECT CAST(date_trunc('month', event_date) AS DATE) AS month_start, count(DISTINCT user_id) AS mau
      FROM ul GROUP BY 1),
a AS (SELECT CAST(date_trunc('month', event_date) AS DATE) AS month_start, sum(dau) AS s FROM d GROUP BY 1)
SELECT month_start, mau, s / day(last_day(month_start)) AS avg_dau, s / day(last_day(month_start)) / mau AS stickiness
FROM m JOIN a USING (month_start) ORDER BY 1"""

TOP_ACTIVE_USERS = LANDED + """,
p AS (SELECT user_id, count(*) AS events, count(DISTINCT event_date) AS active_days, max(event_ts) AS last_seen
      FROM ul GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, events, active_days,
       last_seen
FROM p ORDER BY events DESC, user_id LIMIT 10"""

USAGE_BY_PLAN = LANDED + "," + STATE_CTES.split("WITH ", 1)[1] + f""",
g AS (
  SELECT coalesce(CASE WHEN st.status = 'active' THEN st.plan_name WHEN st.status = 'cancelled' THEN 'cancelled' END,
                  'unknown') AS plan_group, ul.user_id
  FROM ul LEFT JOIN st ON st.user_id = ul.user_id)
SELECT plan_group, count(DISTINCT user_id) AS users, count(*) AS events,
       {money_ratio('count(*)', 'count(DISTINCT user_id)')} AS events_per_user
FROM g GROUP BY 1"""

USAGE_BEFORE_CANCEL = LANDED + """,
ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY src_file, line_no) AS rn FROM sub_events)
  WHERE rn = 1),
c AS (
  SELECT subscription_id, user_id, plan_id, CAST(try_strptime(event_date, '%Y-%m-%d') AS DATE) AS cancel_date
  FROM ev
  WHERE regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(event_date, '%Y-%m-%d') IS NOT NULL
    AND event_type = 'cancel' AND plan_id IN ('free', 'pro', 'enterprise'))
SELECT c.subscription_id, c.user_id, c.plan_id, c.cancel_date, count(ul.event_id) AS events_30d,
       count(DISTINCT ul.event_date) AS active_days_30d
FROM c LEFT JOIN ul ON ul.user_id = c.user_id AND ul.event_date BETWEEN c.cancel_date - 30 AND c.cancel_date - 1
WHERE c.cancel_date BETWEEN DATE '2025-07-31' AND DATE '2025-11-30'
GROUP BY ALL"""

INACTIVE_PAYING_USERS = LANDED + "," + STATE_CTES.split("WITH ", 1)[1] + """
SELECT st.user_id, st.plan_name, st.current_mrr, (SELECT max(event_ts) FROM ul WHERE ul.user_id = st.user_id) AS last_seen
FROM st WHERE st.status = 'active' AND st.current_mrr > 0
  AND st.user_id NOT IN (SELECT user_id FROM ul WHERE event_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30')"""
