"""Expected revenue per customer, learned from how plan states followed each other.

A customer's history is a chain of states: a plan, or cancelled, each lasting some
months.  How often a state ends after a given number of months, and what follows it,
gives the odds of every later month.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.operators.lifecycle import _month_index_of, facts_as_of, month_states

CANCELLED = 0  # stands beside the plan keys
TRUST = 50.0  # customer-months for which a state's overall odds count at each age


def _states(facts: DataFrame, as_of) -> DataFrame:
    """Per user and state: when it began, how many months it has lasted, what followed
    (null: nothing yet).  A month with facts that keep the plan begins a new state."""
    state = F.when(F.col("active"), F.col("plan_key")).otherwise(F.lit(CANCELLED))
    s = month_states(facts_as_of(facts, as_of)).withColumn("state", state)
    after = s.select("user_key", F.col("_m").alias("next_m"), F.col("state").alias("next_state"))
    months = F.coalesce("next_m", F.lit(_month_index_of(as_of))) - F.col("_m")
    return s.join(after, ["user_key", "next_m"], "left").select("user_key", "active", "mrr", "state", "next_state", months.alias("months"))


def expected_revenue(counts: list, prices: dict[int, float], horizon: int) -> dict[tuple[int, int], float]:
    """Expected sum of the next ``horizon`` month-end prices by (state, months in it).

    ``counts``: rows (state, months, next_state or None, users)."""
    states = sorted({CANCELLED, *prices})
    place = {s: i for i, s in enumerate(states)}
    price = np.array([prices.get(s, 0.0) for s in states])
    ages = max((r[1] for r in counts), default=0) + horizon + 1
    at_risk, moved = np.zeros((len(states), ages)), np.zeros((len(states), ages, len(states)))
    for state, months, following, users in counts:
        at_risk[place[state], :months] += users
        if following is not None:
            moved[place[state], months - 1, place[following]] += users
    overall = moved.sum(axis=1) / np.maximum(at_risk.sum(axis=1), 1)[:, None]
    odds = (moved + TRUST * overall[:, None, :]) / (at_risk + TRUST)[:, :, None]
    stays = 1 - odds.sum(axis=2)
    value = np.zeros((len(states), ages))
    for _ in range(horizon):
        older = np.concatenate([value[:, 1:], value[:, -1:]], axis=1)
        value = odds @ (price + value[:, 0]) + stays * (price[:, None] + older)
    return {(s, age): float(value[place[s], age]) for s in states for age in range(ages)}


def customer_value(facts: DataFrame, as_of, horizon: int = 12) -> DataFrame:
    """Forecast revenue of each customer active on ``as_of``: user_key, current_mrr,
    predicted_revenue over the next ``horizon`` months.  Later facts play no part.

    Only counts per state and length, one row for each at most, reach the driver."""
    states = _states(facts, as_of)
    counts = states.groupBy("state", "months", "next_state").count().collect()
    prices = {r.state: float(r.price) for r in states.where("active").groupBy("state").agg(F.max("mrr").alias("price")).collect()}
    table = [(s, age, value) for (s, age), value in expected_revenue([tuple(r) for r in counts], prices, horizon).items()]
    expected = facts.sparkSession.createDataFrame(table, "state long, months int, predicted_revenue double")
    now = states.where("active AND next_state IS NULL")
    return now.join(expected, ["state", "months"]).select("user_key", F.col("mrr").cast("decimal(10,2)").alias("current_mrr"), "predicted_revenue")
