"""User versions, customer months and usage facts."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from subledger.operators import history
from subledger.plans import batch_sql, lifecycle, usage, warehouse
from subledger.sources import tables
from tests.oracle import assert_same, duck

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_user_versions_match_sql(spark, data_dir, scale):
    d = f"{data_dir}/{scale}"
    assert_same(warehouse.user_dimension_history(spark, d), duck(d), batch_sql.USER_DIMENSION_HISTORY)


@pytest.mark.parametrize("scale", SCALES)
def test_customer_months_add_up_to_restated_revenue(spark, data_dir, scale):
    d = f"{data_dir}/{scale}"
    usage.customer_month_table(spark, d, view=f"months_{scale.replace('.', '_')}")
    table = spark.table(f"months_{scale.replace('.', '_')}")
    sums = {r.month_start: r.mrr for r in table.groupBy("month_start").agg(F.sum("closing_mrr").alias("mrr")).collect()}
    restated = lifecycle.mrr_restatement(spark, d).collect()
    assert restated and all(sums[r.month_start] == r.restated_mrr for r in restated)
    assert table.select("user_id", "month_start").distinct().count() == table.count()
    assert max(sums) == dt.date(2025, 11, 1)


def _facts(spark):
    # made up for the test: U1 starts free, pays from 10 March, cancels in May; key 9 was loaded twice
    return spark.sql("""SELECT * FROM VALUES
        (1L, 'A', 1L, 1L, 20250105, 'signup', 0.00BD), (2L, 'B', 1L, 2L, 20250310, 'upgrade', 29.00BD),
        (3L, 'C', 1L, 2L, 20250520, 'cancel', 0.00BD), (9L, 'B', 1L, 2L, 20250310, 'upgrade', 29.00BD)
        AS t(sub_key, subscription_id, user_key, plan_key, date_key, event_type, mrr_amount)""")


def _usage(spark):
    # made up for the test
    return spark.sql("""SELECT id AS event_id, user AS user_id, 'click' AS event_type, 'export' AS feature_name,
        CAST(day AS TIMESTAMP_NTZ) AS event_ts, CAST(day AS DATE) AS event_date FROM VALUES
        ('E1', 'U1', '2025-01-04'), ('E2', 'U1', '2025-03-09'), ('E3', 'U1', '2025-03-10'), ('E4', 'U1', '2025-03-10'),
        ('E5', 'U1', '2025-05-20'), ('E6', 'u1', '2025-03-10') AS t(id, user, day)""")


USERS = "SELECT 1L AS user_key, 'U1' AS user_id, 'small' AS company_size, 'Retail' AS industry"


def test_usage_takes_the_plan_of_its_day(spark):
    found = history.usage_facts(_usage(spark), spark.sql(USERS), _facts(spark)).collect()
    assert {r.event_id: r.plan_key for r in found} == {"E1": None, "E2": 1, "E3": 2, "E4": 2, "E5": None}


def test_months_after_a_cancel_stay(spark):
    plans = spark.sql("SELECT * FROM VALUES (1L, 'Free'), (2L, 'Pro') AS t(plan_key, plan_name)")
    table = history.customer_months(spark.sql(USERS), _facts(spark), plans, _usage(spark), dt.date(2025, 6, 30))
    got = [(r.month_start.month, r.plan_name, int(r.opening_mrr), int(r.closing_mrr), r.usage_events, r.active_days)
           for r in table.orderBy("month_start").collect()]
    assert got == [(1, "Free", 0, 0, 1, 1), (2, "Free", 0, 0, 0, 0), (3, "Pro", 0, 29, 3, 2),
                   (4, "Pro", 29, 29, 0, 0), (5, None, 29, 0, 1, 1), (6, None, 0, 0, 0, 0)]
