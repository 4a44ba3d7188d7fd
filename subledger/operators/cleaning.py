"""Cleaning of a landed batch: keep-first deduplication, parsing, pricing,
date keys, orphan removal, and the reasons rows are rejected."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions import date_key, strict_date
from subledger.operators.common import keep_first, null_safe_in, row_count
from subledger.schemas import EVENT_TYPES, PLAN_IDS

USER_COLUMNS = ["user_id", "email", "signup_date", "company_size", "industry", "src_file", "line_no"]
EVENT_COLUMNS = ["subscription_id", "user_id", "plan_id", "event_type", "event_date", "src_file", "line_no"]


def dedup_keep_first(accounts: DataFrame) -> DataFrame:
    """First row in file order per ``user_id``, with ``removed`` = rows dropped."""
    kept = keep_first(accounts, "user_id")
    removed = row_count(accounts) - row_count(kept)
    return kept.withColumn("removed", removed.cast("bigint"))


def _users_after_dedup(accounts: DataFrame) -> DataFrame:
    return keep_first(accounts, "user_id").withColumn("_date", strict_date("signup_date"))


def clean_users(accounts: DataFrame) -> DataFrame:
    """Dimension-ready users: keep-first per user_id, then :func:`parse_users`.  Keeps
    ``_rid`` when the input has it."""
    return parse_users(keep_first(accounts, "user_id"), *[c for c in ("_rid",) if c in accounts.columns])


def parse_users(accounts: DataFrame, *keep: str) -> DataFrame:
    """Strict signup date (rows whose date does not parse are dropped), lower-cased email,
    ``unknown`` for a missing size or industry; also the columns named in ``keep``."""
    d = accounts.withColumn("_date", strict_date("signup_date"))
    d = d.where(F.col("signup_date").isNull() | F.col("_date").isNotNull())
    return d.select(
        "user_id",
        F.lower("email").alias("email"),
        F.col("_date").alias("signup_date"),
        F.coalesce("company_size", F.lit("unknown")).alias("company_size"),
        F.coalesce("industry", F.lit("unknown")).alias("industry"),
        "src_file",
        "line_no",
        *keep,
    )


def user_outcomes(accounts: DataFrame) -> DataFrame:
    """Every landed user row with its outcome: ``duplicate_id``, ``bad_date``,
    ``null_id`` or ``loaded``.  Needs ``_rid``."""
    first = _users_after_dedup(accounts).select("_rid", "_date", "signup_date", "user_id")
    flagged = accounts.join(
        first.select("_rid", F.lit(True).alias("_is_first"), F.col("_date")), "_rid", "left"
    )
    outcome = (
        F.when(F.col("_is_first").isNull(), "duplicate_id")
        .when(F.col("signup_date").isNotNull() & F.col("_date").isNull(), "bad_date")
        .when(F.col("user_id").isNull(), "null_id")
        .otherwise("loaded")
    )
    return flagged.withColumn("outcome", outcome).drop("_is_first", "_date")


def _events_after_dedup(sub_events: DataFrame) -> DataFrame:
    return keep_first(sub_events, "subscription_id").withColumn("_date", strict_date("event_date"))


def clean_subscriptions(sub_events: DataFrame) -> DataFrame:
    """Keep-first per subscription_id, then drop unparseable dates, then keep only
    known event types and plans (exact match).  Keeps ``_rid`` when present."""
    d = _events_after_dedup(sub_events)
    d = d.where(F.col("_date").isNotNull())
    d = d.where(null_safe_in(F.col("event_type"), EVENT_TYPES) & null_safe_in(F.col("plan_id"), PLAN_IDS))
    extra = [c for c in ("_rid",) if c in sub_events.columns]
    return d.select(
        "subscription_id", "user_id", "plan_id", "event_type", F.col("_date").alias("event_date"),
        "src_file", "line_no", *extra,
    )


def price_events(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Add ``mrr_amount``: the full monthly price of the event's plan, 0.00 for a cancel.

    ``plans`` is a small dimension; the caller decides whether it is broadcast."""
    prices = plans.select("plan_id", F.col("monthly_price").alias("_price"))
    priced = events.join(prices, "plan_id", "left")
    amount = F.when(F.col("event_type") == "cancel", F.lit(0).cast("decimal(10,2)")).otherwise(F.col("_price"))
    return priced.withColumn("mrr_amount", amount.cast("decimal(10,2)")).select(*events.columns, "mrr_amount")


def add_date_key(df: DataFrame, date_column: str) -> DataFrame:
    """Add the integer ``YYYYMMDD`` key of ``date_column`` as ``date_key``."""
    return df.withColumn("date_key", date_key(date_column))


def drop_orphans(events: DataFrame, users: DataFrame) -> DataFrame:
    """Events whose user_id is among ``users``' user ids (null ids never match)."""
    ids = users.select("user_id").where(F.col("user_id").isNotNull())
    return events.join(ids, "user_id", "left_semi").select(*events.columns)


def event_rejections(sub_events: DataFrame, known_user_ids: DataFrame | None = None) -> DataFrame:
    """Every landed event row with ``reason``, the first rule that rejects it, or
    null when the row is loaded.  Needs ``_rid``.  ``known_user_ids`` holds the
    user ids that make an event's user known; without it, users are not checked."""
    first = _events_after_dedup(sub_events).select("_rid", F.lit(True).alias("_is_first"), "_date")
    flagged = sub_events.join(first, "_rid", "left")
    if known_user_ids is None:
        flagged = flagged.withColumn("_known", F.lit(True))
    else:
        ids = known_user_ids.select("user_id").where(F.col("user_id").isNotNull()).distinct()
        flagged = flagged.join(ids.withColumn("_known", F.lit(True)), "user_id", "left")
    reason = (
        F.when(F.col("_is_first").isNull(), "duplicate_id")
        .when(F.col("_date").isNull(), "bad_date")
        .when(~null_safe_in(F.col("event_type"), EVENT_TYPES), "bad_event_type")
        .when(~null_safe_in(F.col("plan_id"), PLAN_IDS), "bad_plan")
        .when(F.col("_known").isNull(), "orphan_user")
    )
    return flagged.withColumn("reason", reason).drop("_is_first", "_date", "_known")


@dataclass
class CleanBatch:
    """A cleaned, priced and keyed batch."""

    users: DataFrame  # clean users with date_key of their signup date
    events: DataFrame  # kept events, priced and keyed
    report: DataFrame  # validation report (check_name, violations)


def transform_batch(accounts: DataFrame, sub_events: DataFrame, plans: DataFrame, as_of, extra_user_ids=None) -> CleanBatch:
    """Clean users and events, price and key events, report, and keep only events
    whose user is in this batch (or in ``extra_user_ids`` when given)."""
    from subledger.operators.quality import validate_batch

    users = clean_users(accounts)
    events = clean_subscriptions(sub_events)
    report = validate_batch(users, events, as_of)
    priced = add_date_key(price_events(events, plans), "event_date")
    known = users.select("user_id")
    if extra_user_ids is not None:
        known = known.unionByName(extra_user_ids.select("user_id"))
    kept = drop_orphans(priced, known)
    return CleanBatch(users=add_date_key(users, "signup_date"), events=kept, report=report)
