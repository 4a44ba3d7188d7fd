"""Jobs over one landed batch: reading, cleaning, checking and reconciling the
raw user export and subscription events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.config import DEFAULT, RunConfig, run_folder
from subledger.operators import cleaning, quality
from subledger.operators.common import row_count
from subledger.sources import tables


def _plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "plan_catalog")


def read_accounts_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed user-export rows as text, missing-value tokens turned into nulls."""
    return tables.landed_accounts(tables.read_table(spark, tables_dir, "accounts"))


def read_sub_events_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed subscription-event rows, values untouched."""
    return tables.landed_sub_events(tables.read_table(spark, tables_dir, "sub_events"))


def read_usage_log_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed usage rows with the event time parsed."""
    return tables.read_usage(spark, tables_dir)


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First user-export row in file order per user id, with the number removed."""
    accounts = tables.landed_accounts(tables.read_table(spark, tables_dir, "accounts"))
    return cleaning.dedup_keep_first(accounts)


def _set_aside(rows: DataFrame, reason: str, folder: str) -> None:
    """Write rows with a ``reason`` to quarantine, one folder per reason."""
    rejected = rows.where(F.col(reason).isNotNull() & (F.col(reason) != "loaded")).drop("_rid")
    rejected.withColumnRenamed(reason, "reason").write.mode("errorifexists").partitionBy("reason").parquet(folder)


def clean_users(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Dimension-ready users of the landed export: first row per user id, strict signup date, normalised text.

    Repeated rows and those with a bad date go to quarantine, by reason."""
    accounts = tables.read_accounts(spark, tables_dir)
    _set_aside(cleaning.user_outcomes(accounts).where("outcome != 'null_id'"), "outcome", quarantine_dir or run_folder(spark, "quarantine"))
    return cleaning.clean_users(accounts).drop("_rid")


def clean_subscriptions(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Landed events: first row per subscription id, strict event date, known event types and plans only.

    All others go to quarantine, by reason."""
    events = tables.read_sub_events(spark, tables_dir)
    _set_aside(cleaning.event_rejections(events), "reason", quarantine_dir or run_folder(spark, "quarantine"))
    return cleaning.clean_subscriptions(events).drop("_rid")


def price_events(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Cleaned events with their monthly recurring revenue: the plan's full price, 0.00 for a cancel."""
    events = cleaning.clean_subscriptions(tables.read_sub_events(spark, tables_dir))
    priced = cleaning.price_events(events, _plans(spark, tables_dir))
    return priced.select("subscription_id", "user_id", "plan_id", "event_type", "event_date", "mrr_amount")


def add_date_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date keys of cleaned events and cleaned users, side by side."""
    events = cleaning.clean_subscriptions(tables.read_sub_events(spark, tables_dir))
    users = cleaning.clean_users(tables.read_accounts(spark, tables_dir))
    e = cleaning.add_date_key(events, "event_date").select(
        F.lit("event").alias("source"), F.col("subscription_id").alias("id"), F.col("event_date").alias("date"), "date_key"
    )
    u = cleaning.add_date_key(users, "signup_date").select(
        F.lit("user").alias("source"), F.col("user_id").alias("id"), F.col("signup_date").alias("date"), "date_key"
    )
    return e.unionByName(u)


def drop_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned events whose user is among this batch's cleaned users, with the number dropped."""
    events = cleaning.clean_subscriptions(tables.read_sub_events(spark, tables_dir)).drop("_rid")
    users = cleaning.clean_users(tables.read_accounts(spark, tables_dir))
    kept = cleaning.drop_orphans(events, users)
    dropped = row_count(events) - row_count(kept)
    return kept.select(
        "subscription_id", "user_id", "plan_id", "event_type", "event_date", dropped.cast("bigint").alias("dropped")
    )


def batch(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> cleaning.CleanBatch:
    """The cleaned, priced and keyed batch of the landed tables."""
    return cleaning.transform_batch(
        tables.read_accounts(spark, tables_dir),
        tables.read_sub_events(spark, tables_dir),
        _plans(spark, tables_dir),
        config.batch_as_of,
    )


def transform_batch(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Kept events of the landed batch, priced and keyed, with their raw position.

    Writes the rest of the batch to ``out_dir``: ``users`` (cleaned, with the date key of
    their signup), ``report`` (checks of the batch) and ``quarantine`` (rejected rows of
    both kinds, by reason)."""
    out_dir = out_dir or run_folder(spark, "batch")
    accounts, events = tables.read_accounts(spark, tables_dir), tables.read_sub_events(spark, tables_dir)
    b = cleaning.transform_batch(accounts, events, _plans(spark, tables_dir), config.batch_as_of)
    b.users.drop("_rid").write.mode("errorifexists").parquet(f"{out_dir}/users")
    b.report.write.mode("errorifexists").parquet(f"{out_dir}/report")
    _set_aside(cleaning.user_outcomes(accounts).where("outcome != 'null_id'"), "outcome", f"{out_dir}/quarantine/users")
    _set_aside(cleaning.event_rejections(events, b.users), "reason", f"{out_dir}/quarantine/subscriptions")
    return b.events.select(
        "subscription_id", "user_id", "plan_id", "event_type", "event_date", "date_key", "mrr_amount",
        "src_file", "line_no",
    )


def mrr_breakdown_by_plan(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Before loading: non-cancel events with a user and their MRR per plan."""
    from subledger.operators.metrics import mrr_breakdown_by_plan as breakdown

    return breakdown(batch(spark, tables_dir, config).events)


def event_distribution(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Before loading: events per event type, most frequent first."""
    from subledger.operators.metrics import event_distribution as distribution

    return distribution(batch(spark, tables_dir, config).events)


def event_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed event row with the first rule that rejects it (null: loaded)."""
    sub_events = tables.read_sub_events(spark, tables_dir)
    users = cleaning.clean_users(tables.read_accounts(spark, tables_dir))
    return cleaning.event_rejections(sub_events, users)


def quarantine_bad_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected landed event rows with their reason, also written to a quarantine folder."""
    rejected = event_rejections(spark, tables_dir).where(F.col("reason").isNotNull()).select(
        "src_file", "line_no", "subscription_id", "reason"
    )
    out_dir = out_dir or run_folder(spark, "quarantine")
    rejected.write.mode("errorifexists").partitionBy("reason").parquet(out_dir)
    return spark.read.schema(rejected.schema).parquet(out_dir).select("src_file", "line_no", "subscription_id", "reason")


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row of both raw tables counted as loaded or by rejection reason."""
    events = event_rejections(spark, tables_dir).select(
        F.lit("sub_events").alias("table_name"), F.coalesce("reason", F.lit("loaded")).alias("outcome")
    )
    users = cleaning.user_outcomes(tables.read_accounts(spark, tables_dir)).select(
        F.lit("accounts").alias("table_name"), "outcome"
    )
    g = events.unionByName(users).groupBy("table_name", "outcome").agg(F.count(F.lit(1)).alias("row_count"))
    return g.select("table_name", "outcome", F.col("row_count").cast("bigint")).orderBy("table_name", "outcome")


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late subscription events land, per landing month."""
    from subledger.functions import strict_date

    raw = tables.read_table(spark, tables_dir, "sub_events")
    # UTC calendar day of the landing instant, whatever the session time zone.
    landing = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("ingested_at")) / 86400).cast("int"))
    delay = F.datediff(landing, strict_date("event_date"))
    g = raw.groupBy(F.date_format(landing, "yyyy-MM").alias("landing_month")).agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_if(delay > 7).alias("late_rows"),
        F.max(delay).alias("max_delay_days"),
    )
    return g.select(
        "landing_month", F.col("rows_landed").cast("bigint"), F.col("late_rows").cast("bigint"),
        F.col("max_delay_days").cast("int"),
    ).orderBy("landing_month")


# --- checks ------------------------------------------------------------------


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which required columns each raw input carries; fails if any is missing,
    naming them all."""
    accounts = read_accounts_csv(spark, tables_dir)
    sub_events = read_sub_events_json(spark, tables_dir)
    inputs = {"accounts": accounts, "sub_events": sub_events}
    quality.require_all_columns(inputs)
    return quality.required_columns_report(spark, inputs)


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day, how many delivered rows break each data-quality rule."""
    return quality.landing_report(
        *(tables.read_table(spark, tables_dir, name) for name in ("accounts", "sub_events", "account_dim"))
    )


def check_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of every source column of the three raw inputs."""
    from subledger.schemas import ACCOUNT_FIELDS, SUB_EVENT_FIELDS

    usage = tables.read_table(spark, tables_dir, "usage_log")
    return (
        quality.null_counts(read_accounts_csv(spark, tables_dir), ACCOUNT_FIELDS, "accounts")
        .unionByName(quality.null_counts(read_sub_events_json(spark, tables_dir), SUB_EVENT_FIELDS, "sub_events"))
        .unionByName(
            quality.null_counts(usage, ("event_id", "user_id", "event_type", "feature_name", "event_ts"), "usage_log")
        )
    )


def check_date_range(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Events dated before the calendar start or after the batch day."""
    counts = quality.date_range_counts(
        read_sub_events_json(spark, tables_dir), "event_date", config.calendar_start, config.batch_as_of
    )
    return counts.select(
        F.lit("sub_events").alias("table_name"), F.lit("event_date").alias("column_name"), "check_name", "violations"
    )


def check_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose identifier occurs more than once, per raw input."""
    parts = [
        ("accounts", "user_id", read_accounts_csv(spark, tables_dir)),
        ("sub_events", "subscription_id", read_sub_events_json(spark, tables_dir)),
        ("usage_log", "event_id", tables.read_table(spark, tables_dir, "usage_log")),
    ]
    out = None
    for table, column, df in parts:
        row = quality.duplicate_counts(df.select(column), column).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "violations", "duplicate_keys"
        )
        out = row if out is None else out.unionByName(row)
    return out


def check_allowed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose type or plan is outside the allowed values."""
    from subledger.schemas import EVENT_TYPES, PLAN_IDS

    counts = quality.allowed_value_counts(
        read_sub_events_json(spark, tables_dir), {"event_type": EVENT_TYPES, "plan_id": PLAN_IDS}
    )
    return counts.select(F.lit("sub_events").alias("table_name"), "column_name", "violations")


def validate_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user export's rule set: null ids and emails, duplicated ids."""
    return quality.validate_users(read_accounts_csv(spark, tables_dir))


def validate_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event rule set: nulls, duplicated ids, unknown event types."""
    return quality.validate_subscriptions(read_sub_events_json(spark, tables_dir))


def validate_batch(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Checks of the cleaned batch (reports only)."""
    return batch(spark, tables_dir, config).report
