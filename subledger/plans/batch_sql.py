"""Expected-result SQL (DuckDB dialect) for the batch jobs, over the landed tables
registered as views under their table names.  Tests compare each job with
its SQL."""

# Missing-value tokens of CSV exports, as an SQL list.
_NA = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)


def _na(c: str) -> str:
    return f"CASE WHEN {c} IN ({_NA}) THEN NULL ELSE {c} END AS {c}"


def _strict(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
    )


ACCOUNTS_CTE = f"""acc AS (
  SELECT {_na('user_id')}, {_na('email')}, {_na('signup_date')}, {_na('company_size')}, {_na('industry')},
         src_file, line_no
  FROM accounts)"""

USERS_CTE = ACCOUNTS_CTE + f""",
acc_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY src_file, line_no) AS rn FROM acc) WHERE rn = 1),
cu AS (
  SELECT user_id, lower(email) AS email, {_strict('signup_date')} AS signup_date,
         coalesce(company_size, 'unknown') AS company_size, coalesce(industry, 'unknown') AS industry,
         src_file, line_no
  FROM acc_first
  WHERE signup_date IS NULL OR {_strict('signup_date')} IS NOT NULL)"""

EVENTS_CTE = f"""ev_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY src_file, line_no) AS rn FROM sub_events)
  WHERE rn = 1),
cs AS (
  SELECT subscription_id, user_id, plan_id, event_type, {_strict('event_date')} AS event_date, src_file, line_no
  FROM ev_first
  WHERE {_strict('event_date')} IS NOT NULL
    AND event_type IN ('signup', 'upgrade', 'downgrade', 'cancel')
    AND plan_id IN ('free', 'pro', 'enterprise'))"""

BATCH_CTE = f"""WITH {USERS_CTE},
{EVENTS_CTE},
priced AS (
  SELECT cs.*, CAST(CASE WHEN event_type = 'cancel' THEN 0 ELSE p.monthly_price END AS DECIMAL(10,2)) AS mrr_amount,
         CAST(year(event_date) * 10000 + month(event_date) * 100 + day(event_date) AS INTEGER) AS date_key
  FROM cs LEFT JOIN plan_catalog p USING (plan_id)),
tb AS (SELECT * FROM priced WHERE user_id IN (SELECT user_id FROM cu WHERE user_id IS NOT NULL))"""

READ_ACCOUNTS_CSV = f"""WITH {ACCOUNTS_CTE} SELECT * FROM acc"""

READ_SUB_EVENTS_JSON = """SELECT subscription_id, user_id, plan_id, event_type, event_date, src_file, line_no FROM sub_events"""

READ_USAGE_LOG_JSON = """
SELECT event_id, user_id, event_type, feature_name, ts AS event_ts, ts IS NOT NULL AS ts_ok, src_file, line_no
FROM (
  SELECT *, CASE
      WHEN regexp_full_match(event_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(event_ts, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(event_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
        THEN try_strptime(event_ts, '%Y-%m-%dT%H:%M:%SZ') END AS ts
  FROM usage_log)"""

DEDUP_KEEP_FIRST = f"""WITH {USERS_CTE}
SELECT *, (SELECT count(*) FROM acc) - (SELECT count(*) FROM acc_first) AS removed FROM acc_first"""

CLEAN_USERS = f"""WITH {USERS_CTE} SELECT * FROM cu"""

CLEAN_SUBSCRIPTIONS = f"""WITH {EVENTS_CTE} SELECT * FROM cs"""

PRICE_EVENTS = BATCH_CTE + """
SELECT subscription_id, user_id, plan_id, event_type, event_date, mrr_amount FROM priced"""

ADD_DATE_KEY = BATCH_CTE + """
SELECT 'event' AS source, subscription_id AS id, event_date AS date, date_key FROM priced
UNION ALL
SELECT 'user', user_id, signup_date,
       CAST(year(signup_date) * 10000 + month(signup_date) * 100 + day(signup_date) AS INTEGER) FROM cu"""

DROP_ORPHANS = BATCH_CTE + """
SELECT subscription_id, user_id, plan_id, event_type, event_date,
       (SELECT count(*) FROM cs) - (SELECT count(*) FROM tb) AS dropped
FROM tb"""

TRANSFORM_BATCH = BATCH_CTE + """
SELECT subscription_id, user_id, plan_id, event_type, event_date, date_key, mrr_amount, src_file, line_no FROM tb"""

MRR_BREAKDOWN_BY_PLAN = BATCH_CTE + """
SELECT plan_id, count(user_id) AS count, CAST(sum(mrr_amount) AS DECIMAL(20,2)) AS total_mrr
FROM tb WHERE event_type <> 'cancel' GROUP BY plan_id"""

EVENT_DISTRIBUTION = BATCH_CTE + """
SELECT event_type, count(*) AS count FROM tb GROUP BY event_type ORDER BY count DESC"""

# One row per raw event row (copies numbered) with its first rejecting reason.
_EVENT_REASONS = BATCH_CTE + """,
raw AS (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY src_file, line_no) AS rn FROM sub_events),
why AS (
  SELECT src_file, line_no, subscription_id,
    CASE WHEN rn > 1 THEN 'duplicate_id'
         WHEN """ + _strict("event_date") + """ IS NULL THEN 'bad_date'
         WHEN event_type IS NULL OR event_type NOT IN ('signup', 'upgrade', 'downgrade', 'cancel') THEN 'bad_event_type'
         WHEN plan_id IS NULL OR plan_id NOT IN ('free', 'pro', 'enterprise') THEN 'bad_plan'
         WHEN user_id IS NULL OR user_id NOT IN (SELECT user_id FROM cu WHERE user_id IS NOT NULL) THEN 'orphan_user'
    END AS reason
  FROM raw)"""

QUARANTINE_BAD_ROWS = _EVENT_REASONS + """
SELECT src_file, line_no, subscription_id, reason FROM why WHERE reason IS NOT NULL"""

LOAD_RECONCILIATION = _EVENT_REASONS + """,
acc_n AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY src_file, line_no) AS rn FROM acc),
acc_out AS (
  SELECT CASE WHEN rn > 1 THEN 'duplicate_id'
              WHEN signup_date IS NOT NULL AND """ + _strict("signup_date") + """ IS NULL THEN 'bad_date'
              WHEN user_id IS NULL THEN 'null_id'
              ELSE 'loaded' END AS outcome
  FROM acc_n)
SELECT 'sub_events' AS table_name, coalesce(reason, 'loaded') AS outcome, count(*) AS row_count FROM why GROUP BY ALL
UNION ALL
SELECT 'accounts', outcome, count(*) FROM acc_out GROUP BY ALL"""

LATE_ARRIVAL_REPORT = """
WITH r AS (
  SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS landing,
         """ + _strict("event_date") + """ AS d FROM sub_events)
SELECT strftime(landing, '%Y-%m') AS landing_month, count(*) AS rows_landed,
       count(*) FILTER (WHERE landing - d > 7) AS late_rows, CAST(max(landing - d) AS INTEGER) AS max_delay_days
FROM r GROUP BY 1 ORDER BY 1"""

CHECK_NULLS = f"""WITH {ACCOUNTS_CTE}
SELECT 'accounts' AS table_name, 'nulls' AS check_name, c AS column_name, n AS violations FROM (
  SELECT count(*) FILTER (WHERE user_id IS NULL) AS user_id, count(*) FILTER (WHERE email IS NULL) AS email,
         count(*) FILTER (WHERE signup_date IS NULL) AS signup_date,
         count(*) FILTER (WHERE company_size IS NULL) AS company_size,
         count(*) FILTER (WHERE industry IS NULL) AS industry FROM acc) UNPIVOT (n FOR c IN (COLUMNS(*)))
UNION ALL
SELECT 'sub_events', 'nulls', c, n FROM (
  SELECT count(*) FILTER (WHERE subscription_id IS NULL) AS subscription_id,
         count(*) FILTER (WHERE user_id IS NULL) AS user_id, count(*) FILTER (WHERE plan_id IS NULL) AS plan_id,
         count(*) FILTER (WHERE event_type IS NULL) AS event_type,
         count(*) FILTER (WHERE event_date IS NULL) AS event_date FROM sub_events) UNPIVOT (n FOR c IN (COLUMNS(*)))
UNION ALL
SELECT 'usage_log', 'nulls', c, n FROM (
  SELECT count(*) FILTER (WHERE event_id IS NULL) AS event_id, count(*) FILTER (WHERE user_id IS NULL) AS user_id,
         count(*) FILTER (WHERE event_type IS NULL) AS event_type,
         count(*) FILTER (WHERE feature_name IS NULL) AS feature_name,
         count(*) FILTER (WHERE event_ts IS NULL) AS event_ts FROM usage_log) UNPIVOT (n FOR c IN (COLUMNS(*)))"""

CHECK_DATE_RANGE = """
SELECT 'sub_events' AS table_name, 'event_date' AS column_name, 'before_min' AS check_name,
       count(*) FILTER (WHERE """ + _strict("event_date") + """ < DATE '2023-01-01') AS violations FROM sub_events
UNION ALL
SELECT 'sub_events', 'event_date', 'after_max',
       count(*) FILTER (WHERE """ + _strict("event_date") + """ > DATE '2025-12-01') FROM sub_events"""

CHECK_DUPLICATES = f"""WITH {ACCOUNTS_CTE},
d AS (
  SELECT 'accounts' AS table_name, 'user_id' AS column_name, n FROM (SELECT count(*) AS n FROM acc GROUP BY user_id)
  UNION ALL SELECT 'sub_events', 'subscription_id', n FROM (SELECT count(*) AS n FROM sub_events GROUP BY subscription_id)
  UNION ALL SELECT 'usage_log', 'event_id', n FROM (SELECT count(*) AS n FROM usage_log GROUP BY event_id))
SELECT table_name, column_name, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS violations,
       count(*) FILTER (WHERE n > 1) AS duplicate_keys
FROM d GROUP BY ALL"""

CHECK_ALLOWED_VALUES = """
SELECT 'sub_events' AS table_name, 'event_type' AS column_name,
  count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('signup', 'upgrade', 'downgrade', 'cancel')) AS violations
FROM sub_events
UNION ALL
SELECT 'sub_events', 'plan_id',
  count(*) FILTER (WHERE plan_id IS NULL OR plan_id NOT IN ('free', 'pro', 'enterprise')) FROM sub_events"""

VALIDATE_USERS = f"""WITH {ACCOUNTS_CTE}
SELECT 'users' AS table_name, 'nulls' AS check_name, 'user_id' AS column_name,
       count(*) FILTER (WHERE user_id IS NULL) AS violations FROM acc
UNION ALL SELECT 'users', 'nulls', 'email', count(*) FILTER (WHERE email IS NULL) FROM acc
UNION ALL SELECT 'users', 'duplicates', 'user_id', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM acc GROUP BY user_id)"""

VALIDATE_SUBSCRIPTIONS = """
SELECT 'subscriptions' AS table_name, 'nulls' AS check_name, c AS column_name, n AS violations FROM (
  SELECT count(*) FILTER (WHERE subscription_id IS NULL) AS subscription_id,
         count(*) FILTER (WHERE user_id IS NULL) AS user_id, count(*) FILTER (WHERE plan_id IS NULL) AS plan_id,
         count(*) FILTER (WHERE event_type IS NULL) AS event_type,
         count(*) FILTER (WHERE event_date IS NULL) AS event_date FROM sub_events) UNPIVOT (n FOR c IN (COLUMNS(*)))
UNION ALL SELECT 'subscriptions', 'duplicates', 'subscription_id', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM sub_events GROUP BY subscription_id)
UNION ALL SELECT 'subscriptions', 'invalid_values', 'event_type',
  count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('signup', 'upgrade', 'downgrade', 'cancel'))
  FROM sub_events"""

VALIDATE_BATCH = BATCH_CTE + """
SELECT 'null_user_id' AS check_name, count(*) FILTER (WHERE user_id IS NULL) AS violations FROM cu
UNION ALL SELECT 'null_subscription_id', count(*) FILTER (WHERE subscription_id IS NULL) FROM cs
UNION ALL SELECT 'orphan_user_ids', count(DISTINCT user_id) FROM cs
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM cu WHERE user_id IS NOT NULL)
UNION ALL SELECT 'future_events', count(*) FILTER (WHERE event_date > DATE '2025-12-01') FROM cs"""

DATA_QUALITY_REPORT = """
WITH a AS (
  SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day,
         row_number() OVER (PARTITION BY user_id ORDER BY src_file, line_no, ingested_at) AS rn FROM accounts),
e AS (
  SELECT *, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day,
         row_number() OVER (PARTITION BY subscription_id ORDER BY src_file, line_no, ingested_at) AS rn
  FROM sub_events),
v AS (
  SELECT 'accounts' AS table_name, day, 'duplicate_id' AS rule, rn > 1 AS bad FROM a
  UNION ALL SELECT 'sub_events', day, 'duplicate_id', rn > 1 FROM e
  UNION ALL SELECT 'sub_events', day, 'unknown_user', user_id IS NULL OR NOT EXISTS (
    SELECT 1 FROM (SELECT user_id FROM accounts UNION SELECT user_id FROM account_dim) k WHERE k.user_id = e.user_id)
    FROM e
  UNION ALL SELECT 'sub_events', day, 'future_date', coalesce(
    regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(event_date AS DATE) > day, false) FROM e
  UNION ALL SELECT 'sub_events', day, 'bad_plan', coalesce(plan_id NOT IN ('free', 'pro', 'enterprise'), true) FROM e
  UNION ALL SELECT 'sub_events', day, 'bad_event_type',
    coalesce(event_type NOT IN ('signup', 'upgrade', 'downgrade', 'cancel'), true) FROM e)
SELECT table_name, day AS landing_date, rule, count(*) AS rows_landed, count(*) FILTER (WHERE bad) AS violations,
       CAST(round(CAST(100 * count(*) FILTER (WHERE bad) AS DOUBLE) / count(*) + 1e-9, 2) AS DECIMAL(10,2)) AS violation_pct
FROM v GROUP BY ALL"""

USER_DIMENSION_HISTORY = f"""WITH exported AS (
  SELECT {_na('user_id')}, {_na('email')}, {_na('signup_date')}, {_na('company_size')}, {_na('industry')},
         src_file, line_no, ingested_at
  FROM accounts),
first_in_file AS (
  SELECT * FROM exported WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY src_file, user_id ORDER BY line_no) = 1),
cleaned AS (
  SELECT user_id, lower(email) AS email, {_strict('signup_date')} AS day, coalesce(company_size, 'unknown') AS company_size,
         coalesce(industry, 'unknown') AS industry, ingested_at, src_file
  FROM first_in_file
  WHERE signup_date IS NULL OR {_strict('signup_date')} IS NOT NULL),
states AS (
  SELECT * FROM cleaned
  WHERE length(user_id) <= 50 AND coalesce(length(email), 0) <= 255 AND length(company_size) <= 20 AND length(industry) <= 50
  UNION ALL
  SELECT user_id, email, signup_date, company_size, industry, NULL, NULL FROM account_dim),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ingested_at NULLS FIRST, src_file NULLS FIRST) AS n FROM states),
changes AS (
  SELECT b.* FROM numbered b LEFT JOIN numbered a ON a.user_id = b.user_id AND a.n = b.n - 1
  WHERE a.n IS NULL OR a.email IS DISTINCT FROM b.email OR a.company_size IS DISTINCT FROM b.company_size
     OR a.industry IS DISTINCT FROM b.industry)
SELECT c.user_id, CAST(row_number() OVER w AS INTEGER) AS version, c.email, f.day AS signup_date, c.company_size, c.industry,
       c.ingested_at AS valid_from, lead(c.ingested_at) OVER w AS valid_to
FROM changes c JOIN numbered f ON f.user_id = c.user_id AND f.n = 1
WINDOW w AS (PARTITION BY c.user_id ORDER BY c.n)"""
