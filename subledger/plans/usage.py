"""Product-usage jobs over the landed usage log."""

from __future__ import annotations

import logging
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.config import DEFAULT, RunConfig, run_folder
from subledger.operators import churn_model, cleaning, history, lifecycle
from subledger.operators import usage as u
from subledger.operators import warehouse as wh
from subledger.plans import warehouse
from subledger.sources import tables

log = logging.getLogger(__name__)


def landed_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned, deduplicated usage events every usage job works on."""
    kept, _ = u.land_usage(tables.read_usage(spark, tables_dir))
    return kept


def usage_landing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean usage partitioned by event day, and rejected rows with a reason."""
    kept, rejected = u.land_usage(tables.read_usage(spark, tables_dir))
    out_dir = out_dir or run_folder(spark, "usage_landing")
    # Each day's rows meet in one task, or in a few for a very large day, so that a day
    # folder gets few files.  Unlike time ranges, this needs no sample of the rows, which
    # would remove the repeated deliveries twice.
    kept.hint("rebalance", "event_date").write.mode("errorifexists").partitionBy("event_date").parquet(f"{out_dir}/events")
    rejected.write.mode("errorifexists").partitionBy("reason").parquet(f"{out_dir}/quarantine")
    landed = spark.read.schema(kept.schema).parquet(f"{out_dir}/events")
    return landed.select("event_id", "user_id", "event_type", "feature_name", "event_ts", "event_date")


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users and events per day."""
    return u.daily_active_users(landed_usage(spark, tables_dir))


def approx_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users overall and per month."""
    return u.approx_active_users(u.usable_events(tables.read_usage(spark, tables_dir)))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per day."""
    return u.approx_daily_active_users(u.usable_events(tables.read_usage(spark, tables_dir)))


def approx_feature_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per feature per month."""
    return u.approx_feature_reach(landed_usage(spark, tables_dir))


def approx_usage_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of events per user and the exact maximum."""
    return u.approx_usage_percentiles(landed_usage(spark, tables_dir))


def feature_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, events, first use and adoption share per feature."""
    return u.feature_adoption(landed_usage(spark, tables_dir))


def usage_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage split into sessions by 30 minutes of inactivity."""
    return u.usage_sessions(landed_usage(spark, tables_dir))


def dau_mau_stickiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average daily over monthly active users per month."""
    return u.dau_mau_stickiness(landed_usage(spark, tables_dir))


def top_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users with the most usage events."""
    return u.top_active_users(landed_usage(spark, tables_dir))


def _state(spark: SparkSession, tables_dir: str, config: RunConfig) -> DataFrame:
    w = tables.read_warehouse(spark, tables_dir)
    return lifecycle.user_current_state(w.users, w.facts, w.plans, config.snapshot_as_of)


def usage_by_plan(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Usage per current plan group of the user."""
    return u.usage_by_plan(landed_usage(spark, tables_dir), _state(spark, tables_dir, config))


def inactive_paying_users(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Paying customers without usage in the recent window."""
    return u.inactive_paying_users(
        landed_usage(spark, tables_dir), _state(spark, tables_dir, config),
        config.recent_usage_start, config.recent_usage_end,
    )


def usage_before_cancel(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Usage in the 30 days before each cancel of the landed batch."""
    events = cleaning.clean_subscriptions(tables.read_sub_events(spark, tables_dir))
    cancels = events.where(
        (F.col("event_type") == "cancel")
        & F.col("event_date").between(F.lit(config.cancel_window_start), F.lit(config.cancel_window_end))
    )
    return u.usage_before_cancel(landed_usage(spark, tables_dir), cancels)


def _saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` computed once, into a new folder, and read from there."""
    path = run_folder(df.sparkSession, job)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def churn_features(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """What the churn model learns from, and the current customers to score: the
    warehouse with the landed batch added, as of a month into the batch and as of its
    last day.

    Both are written down, as learning reads them several times; so is the usage they
    describe, from which repeated deliveries are then removed once."""
    days = config.snapshot_as_of + timedelta(days=churn_model.FEATURE_DAYS), config.batch_as_of
    users, facts = warehouse.after_batch(spark, tables_dir, config)
    plans = tables.read_table(spark, tables_dir, "plan_catalog")
    events = cleaning.clean_subscriptions(tables.read_sub_events(spark, tables_dir))
    cancels = events.where(F.col("event_type") == "cancel")
    recent = reduce(or_, [churn_model.described_by("event_date", day) for day in days])
    usage = _saved(landed_usage(spark, tables_dir).where(recent).select("user_id", "event_date", "feature_name"), "churn_usage")

    def on(day) -> DataFrame:
        state = lifecycle.user_current_state(users, facts, plans, day)
        features = churn_model.build_features(state, lifecycle.facts_as_of(facts, day), usage, cancels, day)
        return _saved(features, "churn_features")

    return on(days[0]), on(days[1])


def churn_risk_model(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Churn scores of the customers who pay at the end of the batch, from their plan
    history and latest 30 days of usage."""
    return churn_model.train_and_score(*churn_features(spark, tables_dir, config)).scores


def usage_fact_load(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT,
                    warehouse_dir: str | None = None) -> DataFrame:
    """Load the batch into the warehouse, then its usage as the table ``fact_usage``, and
    return that table.

    Events loaded earlier are left out, so a repeated load adds nothing.  Events of unknown
    users are counted in the log and skipped; a later load takes them once their user is
    known."""
    store = warehouse.open_warehouse(spark, tables_dir, config, warehouse_dir)
    warehouse.warehouse_incremental_load(spark, tables_dir, config, store.root)
    usage, users = usage_landing(spark, tables_dir), store.read("dim_users")
    before = store.folders("fact_usage")
    if before:
        usage = usage.join(store.read("fact_usage").select("event_id"), "event_id", "left_anti")
    found = history.usage_facts(usage, users, store.read("fact_subscriptions"))
    # clustered by day, so that queries on some days read few files
    path = store.stage("fact_usage", found.hint("rebalance", "date_key"))
    added = spark.read.schema(found.schema).parquet(path)
    # each event of a known user became one fact
    log.info("usage events of unknown users: %d", usage.count() - added.count())
    if not added.isEmpty():
        calendar = store.read("dim_dates").agg(F.min("date"), F.max("date")).first()
        dates = store.stage("dim_dates", wh.dim_dates(spark, *wh.calendar_bounds(added, *calendar)))
        store.publish({"fact_usage": [*before, path], "dim_dates": dates}, "usage_fact_load")
    return store.read("fact_usage") if store.folders("fact_usage") else added


def customer_month_table(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT,
                         out_dir: str | None = None, view: str = "customer_months") -> DataFrame:
    """Write each customer's plan, revenue and usage per month, up to the last full day,
    and publish it to SQL as ``view``, which a later run points to its own result."""
    users, facts = warehouse.after_batch(spark, tables_dir, config)
    plans, last_day = tables.read_table(spark, tables_dir, "plan_catalog"), config.batch_as_of - timedelta(days=1)
    months = history.customer_months(users, facts, plans, landed_usage(spark, tables_dir), last_day)
    path = out_dir or run_folder(spark, "customer_months")
    months.repartitionByRange("month_start", "user_id").write.mode("errorifexists").parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`")
    return spark.table(view)
