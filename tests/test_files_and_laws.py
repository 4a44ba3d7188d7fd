"""Readers of landed files, and the laws the warehouse jobs must keep."""

import csv
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from subledger.config import RunConfig
from subledger.plans import batch, lifecycle, warehouse


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="subledger-case-")


def test_reconciliation_accounts_for_every_row(spark, data_dir):
    d = f"{data_dir}/odd"
    rec = {(r.table_name, r.outcome): r.row_count for r in batch.load_reconciliation(spark, d).collect()}
    n_events = spark.read.parquet(f"{d}/sub_events.parquet").count()
    n_users = spark.read.parquet(f"{d}/accounts.parquet").count()
    assert sum(v for (t, _), v in rec.items() if t == "sub_events") == n_events
    assert sum(v for (t, _), v in rec.items() if t == "accounts") == n_users
    assert rec[("sub_events", "loaded")] == batch.transform_batch(spark, d).count()


def test_cleaning_sets_rejected_rows_aside(spark, data_dir, scratch):
    d = f"{data_dir}/odd"
    counts = {(r.table_name, r.outcome): r.row_count for r in batch.load_reconciliation(spark, d).collect()}

    def aside(folder):
        return {r.reason: r["count"] for r in spark.read.parquet(folder).groupBy("reason").count().collect()}

    users = {o: n for (t, o), n in counts.items() if t == "accounts" and o not in ("loaded", "null_id")}
    batch.clean_users(spark, d, f"{scratch}/users")
    assert aside(f"{scratch}/users") == users and "bad_date" in users and "duplicate_id" in users
    batch.clean_subscriptions(spark, d, f"{scratch}/events")
    batch.transform_batch(spark, d, out_dir=f"{scratch}/batch")
    events = {o: n for (t, o), n in counts.items() if t == "sub_events" and o != "loaded"}
    assert aside(f"{scratch}/batch/quarantine/subscriptions") == events
    assert aside(f"{scratch}/events") == {o: n for o, n in events.items() if o != "orphan_user"}
    assert spark.read.parquet(f"{scratch}/batch/users").count() == batch.clean_users(spark, d).count()
    assert spark.read.parquet(f"{scratch}/batch/report").count() == 4


def test_bridge_closes_at_current_mrr(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    last = lifecycle.mrr_bridge(spark, d).orderBy(F.desc("month_start")).first()
    assert last.closing_mrr == lifecycle.current_mrr(spark, d).first().current_mrr


def test_incremental_load_numbers_new_facts_after_existing_ones(spark, data_dir, scratch):
    d = f"{data_dir}/sf0.001"
    store = os.path.join(scratch, "wh")
    first = warehouse.warehouse_incremental_load(spark, d, warehouse_dir=store)
    n_first = first.count()
    assert n_first > 0
    keys = first.agg(F.min("sub_key"), F.max("sub_key")).first()
    existing = spark.read.parquet(f"{d}/sub_facts.parquet").agg(F.max("sub_key")).first()[0]
    assert keys[0] == existing + 1 and keys[1] == existing + n_first
    assert first.select("subscription_id").distinct().count() == n_first


def test_full_refresh_numbers_keys_from_one(spark, data_dir, scratch):
    d = f"{data_dir}/sf0.001"
    facts = warehouse.warehouse_full_refresh(spark, d, warehouse_dir=os.path.join(scratch, "wh"))
    n = facts.count()
    assert sorted(r.sub_key for r in facts.select("sub_key").collect()) == list(range(1, n + 1))
    assert n == batch.transform_batch(spark, d).count()


def test_surrogate_keys_keep_existing_and_extend_densely(spark, data_dir):
    d = f"{data_dir}/odd"
    keys = warehouse.assign_surrogate_keys(spark, d)
    dim = spark.read.parquet(f"{d}/account_dim.parquet")
    m = dim.agg(F.max("user_key")).first()[0]
    known = keys.where(~F.col("is_new")).join(dim.select("user_id", F.col("user_key").alias("k")), "user_id")
    assert known.where(F.col("k") != F.col("user_key")).count() == 0
    new = sorted(r.user_key for r in keys.where("is_new").collect())
    assert new == list(range(m + 1, m + 1 + len(new)))
    assert keys.select("user_id").distinct().count() == keys.count()


def test_upsert_overwrites_attributes_but_keeps_key_and_signup(spark, data_dir, scratch):
    d = f"{data_dir}/odd"
    dim = warehouse.upsert_users(spark, d, RunConfig(), warehouse_dir=os.path.join(scratch, "wh"))
    before = spark.read.parquet(f"{d}/account_dim.parquet")
    j = before.alias("b").join(dim.alias("a"), "user_id")
    assert j.where(F.col("a.user_key") != F.col("b.user_key")).count() == 0
    assert j.where(~F.col("a.signup_date").eqNullSafe(F.col("b.signup_date"))).count() == 0
    assert dim.count() >= before.count()
    assert dim.select("user_id").distinct().count() == dim.count()


def test_report_export_writes_one_csv_folder_per_metric(spark, data_dir, scratch):
    import glob

    from subledger.plans import reports

    d = f"{data_dir}/sf0.001"
    out = reports.metrics_report_export(spark, d, RunConfig(), out_dir=scratch)
    counts = {r.metric: r.rows_written for r in out.collect()}
    assert set(counts) == set(reports.REPORT_METRICS)
    root = os.path.join(scratch, "report_2025-12-01")
    for name, n in counts.items():
        parts = glob.glob(os.path.join(root, name, "part-*.csv"))
        lines = [ln for p in parts for ln in open(p, encoding="utf-8").read().splitlines()]
        header = open(parts[0], encoding="utf-8").readline().strip()
        assert header.split(",")[0] == reports.REPORT_METRICS[name](spark, d).columns[0]
        assert len(lines) - len(parts) == n
    total = [
        ln for p in glob.glob(os.path.join(root, "total_mrr", "part-*.csv"))
        for ln in open(p, encoding="utf-8").read().splitlines()[1:]
    ]
    import re

    assert len(total) == 1 and re.fullmatch(r"[0-9]+\.[0-9]{2}", total[0])


def test_jdbc_round_trip_returns_the_dimension_unchanged(spark, data_dir):
    from subledger.plans import reports
    from tests.oracle import rows_of_df

    d = f"{data_dir}/odd"
    back = reports.warehouse_jdbc_roundtrip(spark, d)
    original = spark.read.parquet(f"{d}/account_dim.parquet").select(*back.columns)
    assert sorted(rows_of_df(back), key=str) == sorted(rows_of_df(original), key=str)


def test_create_then_clear_keeps_plans_and_dates(spark, data_dir, scratch):
    d = f"{data_dir}/sf0.001"
    store = os.path.join(scratch, "wh")
    created = {r.table_name: r.row_count for r in warehouse.create_warehouse(spark, d, warehouse_dir=store).collect()}
    assert created == {"dim_users": 0, "dim_plans": 3, "dim_dates": 1461, "fact_subscriptions": 0}
    cleared = {r.table_name: r.row_count for r in warehouse.clear_warehouse(spark, d, warehouse_dir=store).collect()}
    assert cleared == created


def test_missing_columns_are_all_named(spark):
    from subledger.operators import quality

    inputs = {"accounts": spark.range(1).toDF("user_id"), "sub_events": spark.range(1).toDF("user_id")}
    with pytest.raises(quality.MissingColumnsError) as failure:
        quality.require_all_columns(inputs)
    assert all(c in str(failure.value) for c in ("accounts.email", "accounts.signup_date", "sub_events.plan_id"))


def _small_tables(spark, folder):
    """Write a tiny, constraint-clean set of tables (made up for the test)."""
    import datetime as dt
    from decimal import Decimal

    ts = dt.datetime(2025, 7, 2, 22, 30)
    spark.createDataFrame(
        [("U1", "A@x.test", "2025-07-01", "small", "Retail", "users_export_20250702_0000.csv", 1, ts),
         ("U2", "b@x.test", "2025-07-02", None, "N/A", "users_export_20250702_0000.csv", 2, ts),
         ("U2", "dup@x.test", "2025-07-02", "large", "Retail", "users_export_20250702_0000.csv", 3, ts),
         ("U9", "old@x.test", "2024-01-01", "medium", "Legal", "users_export_20250702_0000.csv", 4, ts)],
        "user_id string, email string, signup_date string, company_size string, industry string, "
        "src_file string, line_no long, ingested_at timestamp",
    ).write.parquet(f"{folder}/accounts.parquet")
    spark.createDataFrame(
        [("S10", "U1", "pro", "signup", "2025-07-01", "subscriptions_20250702_0000.json", 1, ts),
         ("S11", "U2", "free", "signup", "2025-07-02", "subscriptions_20250702_0000.json", 2, ts),
         ("S12", "U8", "pro", "upgrade", "2025-07-02", "subscriptions_20250702_0000.json", 3, ts),
         ("S1", "U9", "pro", "signup", "2024-01-01", "subscriptions_20250702_0000.json", 4, ts),
         ("S13", "U3", "pro", "signup", "2025-07-02", "subscriptions_20250702_0000.json", 5, ts)],
        "subscription_id string, user_id string, plan_id string, event_type string, event_date string, "
        "src_file string, line_no long, ingested_at timestamp",
    ).write.parquet(f"{folder}/sub_events.parquet")
    spark.createDataFrame(
        [(1, "U9", "old@x.test", dt.date(2024, 1, 1), "medium", "Legal", None),
         (2, "U8", "u8@x.test", dt.date(2024, 2, 1), "small", "Retail", None)],
        "user_key long, user_id string, email string, signup_date date, company_size string, industry string, "
        "updated_at timestamp",
    ).write.parquet(f"{folder}/account_dim.parquet")
    spark.createDataFrame(
        [(1, "S1", 1, 2, 20240101, "signup", Decimal("29.00")), (2, None, 2, 1, 20240201, "signup", Decimal("0.00"))],
        "sub_key long, subscription_id string, user_key long, plan_key long, date_key int, event_type string, "
        "mrr_amount decimal(10,2)",
    ).write.parquet(f"{folder}/sub_facts.parquet")
    spark.createDataFrame(
        [(1, "free", "Free", Decimal("0.00")), (2, "pro", "Pro", Decimal("29.00")),
         (3, "enterprise", "Enterprise", Decimal("99.00"))],
        "plan_key long, plan_id string, plan_name string, monthly_price decimal(10,2)",
    ).write.parquet(f"{folder}/plan_catalog.parquet")
