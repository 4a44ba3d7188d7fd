"""Streaming current MRR per plan from landed subscription-event files.

A user's state is their latest event by event date, from the warehouse or the
stream; on equal dates a streamed event beats the warehouse, and a later one
in stream order beats an earlier one.  That rule is a maximum over
``(event_date, from_stream, ingested_at, src_file, line_no)``, which is
associative, so each micro-batch only merges its own best event per user into
the state and the result does not depend on how files are batched.
Streamed events are cleaned like a batch: the first copy of a subscription id
in stream order decides, then dates, types and plans are checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger import schemas
from subledger.functions import strict_date
from subledger.operators.common import null_safe_in
from subledger.streaming.common import (
    FILES_PER_BATCH,
    file_stream,
    maybe_compact,
    read_batches,
    read_state,
    run_available,
    write_batch,
)

STATE = ("user_id string, best struct<event_date: date, from_stream: int, ingested_at: timestamp, "
         "src_file: string, line_no: bigint, event_type: string, plan_id: string>")
ORDER = ["ingested_at", "src_file", "line_no"]


def initial_state(state: DataFrame) -> DataFrame:
    """Per-user state from the warehouse (a user_current_state frame)."""
    return state.select(
        "user_id",
        F.struct(
            F.col("last_event_date").alias("event_date"),
            F.lit(0).alias("from_stream"),
            F.lit(None).cast("timestamp").alias("ingested_at"),
            F.lit(None).cast("string").alias("src_file"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.when(F.col("status") == "cancelled", "cancel").otherwise("active").alias("event_type"),
            F.col("plan_id"),
        ).alias("best"),
    )


def _totals(state: DataFrame, plans: DataFrame) -> DataFrame:
    current = state.groupBy("user_id").agg(F.max("best").alias("best"))
    active = current.where(F.col("best.event_type") != "cancel").select(F.col("best.plan_id").alias("plan_id"))
    prices = plans.select("plan_id", "monthly_price")
    return active.join(prices, "plan_id", "left").groupBy("plan_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_users"),
        F.sum("monthly_price").cast("decimal(20,2)").alias("mrr"),
    )


def current_mrr_stream(spark: SparkSession, landing_dir: str, work_dir: str, warehouse_state: DataFrame,
                       plans: DataFrame, files_per_batch: int = FILES_PER_BATCH) -> None:
    init_path = f"{work_dir}/initial_state"
    try:
        spark.read.parquet(init_path)
    except Exception:
        initial_state(warehouse_state).write.mode("overwrite").parquet(init_path)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        seen = read_state(spark, f"{work_dir}/seen", "subscription_id string", batch_id)
        first = (
            df.groupBy("subscription_id")
            .agg(F.min(F.struct(*ORDER, "user_id", "plan_id", "event_type", "event_date")).alias("f"))
            .select("subscription_id", "f.*")
        )
        # null ids form one group, in every batch
        first = first.join(seen.toDF("seen_id"), F.col("subscription_id").eqNullSafe(F.col("seen_id")), "left_anti")
        d = strict_date("event_date")
        valid = first.where(
            d.isNotNull()
            & null_safe_in(F.col("event_type"), schemas.EVENT_TYPES)
            & null_safe_in(F.col("plan_id"), schemas.PLAN_IDS)
            & F.col("user_id").isNotNull()
        )
        best = valid.groupBy("user_id").agg(
            F.max(F.struct(d.alias("event_date"), F.lit(1).alias("from_stream"), *ORDER, "event_type", "plan_id"))
            .alias("best")
        )
        write_batch(first.select("subscription_id"), f"{work_dir}/seen", batch_id)
        write_batch(best, f"{work_dir}/state", batch_id)
        state = spark.read.parquet(init_path).unionByName(read_state(spark, f"{work_dir}/state", STATE, batch_id + 1))
        write_batch(_totals(state, plans), f"{work_dir}/totals", batch_id)
        maybe_compact(spark, f"{work_dir}/seen", "subscription_id string", batch_id)
        maybe_compact(spark, f"{work_dir}/state", STATE, batch_id, _best_per_user)

    stream = file_stream(spark, landing_dir, schemas.SUB_EVENTS, files_per_batch=files_per_batch)
    run_available(stream.writeStream.foreachBatch(per_batch), f"{work_dir}/_checkpoint")


def _best_per_user(state: DataFrame) -> DataFrame:
    return state.groupBy("user_id").agg(F.max("best").alias("best"))


def current_mrr_by_plan(spark: SparkSession, work_dir: str) -> DataFrame:
    """The per-plan totals after the latest processed batch."""
    totals = read_batches(spark, f"{work_dir}/totals", "plan_id string, active_users long, mrr decimal(20,2)")
    last = totals.agg(F.max("batch_id")).first()[0]
    return totals.where(F.col("batch_id") == last).drop("batch_id").orderBy("plan_id")
