"""The revenue forecast against a simulation, and against what customers then paid."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from subledger.operators import forecast
from subledger.operators.lifecycle import facts_as_of
from subledger.plans import lifecycle

AS_OF = dt.date(2024, 6, 30)


def test_expected_revenue_follows_the_observed_odds():
    # half of the customers on plan 2 cancel after each month, and stay away
    counts = [(2, n, 0, 2**20 >> n) for n in range(1, 20)] + [(0, 15, None, 10**6)]
    value = forecast.expected_revenue(counts, {2: 100.0}, 12)
    assert abs(value[2, 0] - 100) < 1 and value[0, 0] == 0
    assert forecast.expected_revenue([(1, 5, None, 10)], {1: 30.0}, 12)[1, 3] == 360


def test_forecast_beats_twelve_times_the_current_price(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    got = {r.user_key: r for r in lifecycle.forecast_customer_value(spark, tables_dir).collect()}
    facts = spark.read.parquet(f"{tables_dir}/sub_facts.parquet")
    history = {}
    for r in facts_as_of(facts, dt.date(2025, 6, 30)).orderBy("date_key", "sub_key").collect():
        history.setdefault(r.user_key, []).append((r.date_key, 0 if r.event_type == "cancel" else float(r.mrr_amount), r.event_type))
    ends = [202407 + i if i < 6 else 202495 + i for i in range(12)]
    now = {u: [f for f in fs if f[0] <= 20240630] for u, fs in history.items()}
    active = {u: fs[-1][1] for u, fs in now.items() if fs and fs[-1][2] != "cancel"}
    assert {u: float(r.current_mrr) for u, r in got.items()} == active
    actual = {u: sum([f[1] for f in history[u] if f[0] // 100 <= m][-1] for m in ends) for u in active}
    miss = np.array([[r.predicted_revenue - actual[u], 12 * active[u] - actual[u]] for u, r in got.items()])
    forecast_error, simple_error = np.sqrt((miss**2).mean(axis=0))
    assert forecast_error < simple_error
    assert all(0 <= r.predicted_revenue <= 1188 for r in got.values())


def test_later_facts_change_nothing(spark, data_dir):
    facts = spark.read.parquet(f"{data_dir}/sf0.001/sub_facts.parquet")
    known = facts.where(F.col("date_key") <= 20240630)
    assert sorted(forecast.customer_value(facts, AS_OF).collect()) == sorted(forecast.customer_value(known, AS_OF).collect())
    assert forecast.customer_value(facts.where("false"), AS_OF).count() == 0
