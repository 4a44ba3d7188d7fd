"""Column expressions on small rows built here, odd values included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from subledger.functions import date_key, date_of_key, exact_ratio, null_na_tokens, parse_event_ts, percent, strict_date


def test_strict_date(spark):
    rows = ["2024-01-15", "2024-1-15", "2024-02-30", "2024/01/15", " 2024-01-15", "20245-01-15", "", None]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = [r.d for r in df.select(strict_date("s").alias("d")).collect()]
    assert got == [dt.date(2024, 1, 15)] + [None] * 7


def test_event_time_layouts(spark):
    rows = ["2025-07-01 10:00:00", "2025-07-01T10:00:00Z", "2025-07-01T10:00:00", "01/07/2025 10:00",
            "2025-07-01 10:00:60", "2025-02-29 10:00:00", None]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = [r.t for r in df.select(parse_event_ts("s").alias("t")).collect()]
    assert got == [dt.datetime(2025, 7, 1, 10), dt.datetime(2025, 7, 1, 10), None, None, None, None, None]


def test_date_keys_round_trip(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 15),), (None,)], "d date")
    r = df.select(date_key("d").alias("k"), date_of_key(date_key("d")).alias("back")).collect()
    assert (r[0].k, r[0].back) == (20240115, dt.date(2024, 1, 15))
    assert (r[1].k, r[1].back) == (None, None)
    bad = spark.createDataFrame([(20240230,)], "k int").select(date_of_key("k").alias("d")).first().d
    assert bad is None


def test_missing_value_tokens_are_exact(spark):
    rows = ["N/A", "n/a", "NONE", "None", " ", "", "nan", "NaN ", None, "x"]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = [r.v for r in df.select(null_na_tokens("s").alias("v")).collect()]
    assert got == [None, None, "NONE", None, " ", None, None, "NaN ", None, "x"]


def test_ratios_round_once_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("100.00"), 20001), (Decimal("23.00"), 160), (Decimal("1.00"), 0)],
                               "n decimal(20,2), d long")
    got = [r.r for r in df.select(exact_ratio("n", "d").alias("r")).collect()]
    assert got == [Decimal("0.00"), Decimal("0.14"), None]
    p = spark.createDataFrame([(23, 160), (-1, 8), (1, 20001)], "n long, d long")
    got = [r.p for r in p.select(percent(F.col("n"), F.col("d")).alias("p")).collect()]
    assert got == [Decimal("14.38"), Decimal("-12.50"), Decimal("0.00")]
