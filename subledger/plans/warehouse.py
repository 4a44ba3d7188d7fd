"""Warehouse load jobs: dimensions, upsert, key resolution, fact append, full
and incremental loads, clearing, counts and verification.

A job works on the warehouse in a snapshot store.  An empty store starts from the
``account_dim``, ``plan_catalog`` and ``sub_facts`` tables of ``tables_dir``, which
its first snapshot names where they lie.  Writes go to new folders and are published
together after the constraint checks pass (see :mod:`subledger.store`); an append
checks its own rows only.  Batch loads leave a report beside the tables, see
:func:`load_report`, and the rows they reject in ``quarantine``.
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.config import DEFAULT, RunConfig, run_folder
from subledger.functions import date_of_key
from subledger.operators import cleaning, history, lifecycle, quality
from subledger.operators import warehouse as wh
from subledger.operators.keys import sequential_ids
from subledger.schemas import ACCOUNTS, DIM_USER_COLUMNS, DIM_USERS, FACT_COLUMNS, FACTS, SUB_EVENTS, USAGE_LOG
from subledger.sources import files, tables
from subledger.store import TABLES, SnapshotStore

log = logging.getLogger(__name__)


def _store(spark: SparkSession, warehouse_dir: str | None) -> SnapshotStore:
    return SnapshotStore(spark, warehouse_dir or run_folder(spark, "warehouse"))


def open_warehouse(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT,
                   warehouse_dir: str | None = None) -> SnapshotStore:
    """The warehouse of a store, started from the tables of ``tables_dir`` if it has none.

    Those tables are not copied, so they must stay as long as the warehouse uses them."""
    store = _store(spark, warehouse_dir)
    if store.current() is None:
        w = tables.read_warehouse(spark, tables_dir)
        start, end = wh.calendar_bounds(w.facts, config.calendar_start, config.calendar_end)
        store.publish(
            {
                "dim_users": tables.table_path(tables_dir, "account_dim"),
                "dim_plans": store.stage("dim_plans", wh.dim_plans(w.plans)),
                "dim_dates": store.stage("dim_dates", wh.dim_dates(spark, start, end)),
                "fact_subscriptions": tables.table_path(tables_dir, "sub_facts"),
            },
            "start", {"fact_subscriptions": w.facts.agg(F.max("sub_key")).first()[0] or 0},
        )
    return store


def publish_checked(store: SnapshotStore, note: str, added_facts: DataFrame | None = None,
             **new: DataFrame | str | list[str]) -> dict[str, DataFrame]:
    """Stage the new tables (or take the folders that make one up) and check the
    constraints of what would be published.

    Facts are checked if they are replaced, or else those in ``added_facts``: users
    never lose their key, so older facts stay valid.  Only a clean snapshot is
    published; otherwise the current snapshot stays as it was, the violations are
    logged, and the staged tables are returned so that the caller can inspect or
    repair them."""
    spark = store.spark
    staged = {name: store.stage(name, df) if isinstance(df, DataFrame) else df for name, df in new.items()}
    cur = store.current()
    paths = {**(cur["tables"] if cur else {}), **staged}
    read = {name: spark.read.parquet(*([path] if isinstance(path, str) else path)) for name, path in paths.items() if path}
    lo, hi = read["dim_dates"].agg(F.min("date"), F.max("date")).first()
    top = None
    if added_facts is not None or "fact_subscriptions" not in staged:
        top = cur["top_keys"].get("fact_subscriptions")
        facts = added_facts if added_facts is not None else spark.createDataFrame([], FACTS)
    else:
        facts = read["fact_subscriptions"]
    report = quality.constraint_violations(read["dim_users"], read["dim_plans"], facts, lo, hi, after=top)
    try:
        quality.assert_constraints(report)
    except quality.ConstraintViolation as exc:
        log.warning("%s not published: %s", note, exc)
        return read
    store.publish(staged, note, {"fact_subscriptions": facts.agg(F.max("sub_key")).first()[0] or top or 0})
    return read


def _quarantine(store: SnapshotStore, load_id: str, accounts: DataFrame, merged: DataFrame | None = None,
                events: DataFrame | None = None, known_users: DataFrame | None = None) -> None:
    """Write down the rows that a load rejects, with the first reason that does.

    ``merged``: the cleaned users, if those that are too long for the dimension are
    rejected.  ``events`` are checked against the ids of ``known_users``."""
    rejected = cleaning.user_outcomes(accounts).where("outcome != 'loaded'").withColumnRenamed("outcome", "reason").drop("_rid")
    if merged is not None:
        long = merged.where(F.col("user_id").isNotNull()).withColumn("reason", wh.too_long()).where("reason IS NOT NULL")
        long = long.withColumn("signup_date", F.col("signup_date").cast("string"))
        rejected = rejected.unionByName(long.select(*rejected.columns))
    rejected.write.mode("errorifexists").parquet(f"{store.root}/quarantine/users/load_id={load_id}")
    if events is not None:
        rejected = cleaning.event_rejections(events, known_users).where("reason IS NOT NULL").drop("_rid")
        rejected.write.mode("errorifexists").parquet(f"{store.root}/quarantine/subscriptions/load_id={load_id}")


def quarantine(spark: SparkSession, warehouse_dir: str, kind: str) -> DataFrame:
    """Rows of ``kind`` (users or subscriptions) that loads rejected: load_id, the row as
    it landed (a user too long for the dimension: as cleaned), and the reason."""
    return spark.read.parquet(f"{warehouse_dir.rstrip('/')}/quarantine/{kind}")


def _keep_report(store: SnapshotStore, load_id: str, before: dict | None, inputs: dict[str, DataFrame],
                 batch: cleaning.CleanBatch, misses: DataFrame, read: dict[str, DataFrame]) -> None:
    """Write down what a load read, found and left behind (see :func:`load_report`)."""
    now = store.current()
    published = now is not None and (before is None or now["seq"] > before["seq"])

    def part(step: str, df: DataFrame, *names: str) -> DataFrame:
        value = df.columns[-1]
        return df.select(F.lit(step).alias("step"), F.concat_ws(".", *names).alias("item"), F.col(value).cast("decimal(20,2)").alias("value"))

    def columns(step: str, one_row: DataFrame) -> DataFrame:
        same = one_row.select(*[F.col(c).cast("decimal(20,2)").alias(c) for c in one_row.columns])
        return part(step, same.unpivot([], same.columns, "item", "value"), "item")

    parts = [
        *(columns("rows_read", df.agg(F.count(F.lit(1)).alias(kind))) for kind, df in inputs.items()),
        part("validate_users", quality.validate_users(inputs["users"]), "check_name", "column_name"),
        part("validate_subscriptions", quality.validate_subscriptions(inputs["subscriptions"]), "check_name", "column_name"),
        part("validate_batch", batch.report, "check_name"),
        columns("resolve_keys", misses),
        part("row_counts", wh.table_counts(*(read[t] for t in TABLES)), "table_name"),
        columns("verify_warehouse", quality.verify_warehouse(read["dim_users"], read["fact_subscriptions"])),
        columns("published", store.spark.range(1).select(F.lit(int(published)).alias("published"))),
    ]
    report = reduce(DataFrame.unionByName, parts)
    report.coalesce(1).write.mode("errorifexists").parquet(f"{store.root}/load_report/load_id={load_id}")


def load_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Reports of all batch loads into a warehouse: load_id, step, item, value.

    Steps: rows_read per input, the three validation reports, events that
    resolve_keys could not place, row_counts and verify_warehouse of the loaded
    tables, and whether they were published (1) or refused (0)."""
    return spark.read.parquet(f"{warehouse_dir.rstrip('/')}/load_report")


def dim_dates(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """The date dimension: every day of the calendar, widened to reach all facts."""
    facts = tables.read_table(spark, tables_dir, "sub_facts")
    return wh.dim_dates(spark, *wh.calendar_bounds(facts, config.calendar_start, config.calendar_end))


def dim_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plan dimension."""
    return wh.dim_plans(tables.read_table(spark, tables_dir, "plan_catalog"))


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate keys for the batch's users: existing keys kept, new ones appended in file order."""
    users = cleaning.clean_users(tables.read_accounts(spark, tables_dir))
    return wh.assign_surrogate_keys(users, tables.read_table(spark, tables_dir, "account_dim"))


def user_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each user's attributes, which the dimension overwrites."""
    accounts = tables.landed_accounts(tables.read_table(spark, tables_dir, "accounts"), keep=("ingested_at",))
    return history.user_versions(accounts, tables.read_table(spark, tables_dir, "account_dim"))


def account_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute changes the export makes to users already in the dimension."""
    users = cleaning.clean_users(tables.read_accounts(spark, tables_dir))
    return wh.account_change_log(users, tables.read_table(spark, tables_dir, "account_dim"))


def upsert_users(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT,
                 warehouse_dir: str | None = None) -> DataFrame:
    """Merge the batch's users into the dimension and publish it as a new snapshot."""
    store = open_warehouse(spark, tables_dir, config, warehouse_dir)
    accounts = tables.read_accounts(spark, tables_dir)
    users = cleaning.clean_users(accounts)
    _quarantine(store, uuid.uuid4().hex, accounts, merged=users)
    return publish_checked(store, "upsert_users", dim_users=wh.upsert_users(users, store.read("dim_users"), config.load_ts))["dim_users"]


def _clean_batch(inputs: dict[str, DataFrame], w: tables.Warehouse, config: RunConfig, incremental: bool) -> cleaning.CleanBatch:
    """The cleaned batch; an incremental load keeps events of users loaded earlier, and
    drops events that are loaded already."""
    known = w.users if incremental else None
    b = cleaning.transform_batch(inputs["users"], inputs["subscriptions"], w.plans, config.batch_as_of, extra_user_ids=known)
    if incremental:
        loaded = w.facts.select("subscription_id").where(F.col("subscription_id").isNotNull())
        b.events = b.events.join(loaded, "subscription_id", "left_anti")
    return b


def resolve_keys(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Batch events with user and plan surrogate keys; misses are counted, logged and
    dropped."""
    w = tables.read_warehouse(spark, tables_dir)
    b = _clean_batch(_landed(spark, tables_dir), w, config, incremental=False)
    found = wh.resolve_keys(b.events, wh.upsert_users(b.users, w.users, config.load_ts), w.plans)
    log.info("events without a match: %s", found.misses.first().asDict())
    return found.events.select("subscription_id", "user_key", "plan_key", "date_key", "event_type", "mrr_amount")


def after_batch(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Users and facts as an incremental load of the batch would leave them; writes
    nothing."""
    w = tables.read_warehouse(spark, tables_dir)
    users = cleaning.clean_users(tables.read_accounts(spark, tables_dir))
    facts = w.facts.select(*FACT_COLUMNS).unionByName(facts_to_append(spark, tables_dir, config))
    return wh.upsert_users(users, w.users, config.load_ts), facts


def facts_to_append(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """The facts that an incremental load of the batch would append; writes nothing."""
    w = tables.read_warehouse(spark, tables_dir)
    b = _clean_batch(_landed(spark, tables_dir), w, config, incremental=True)
    found = wh.resolve_keys(b.events, wh.upsert_users(b.users, w.users, config.load_ts), w.plans)
    return wh.new_fact_rows(found.events, wh.max_key(w.facts, "sub_key"))


def _file_names(inputs: dict[str, DataFrame]) -> DataFrame:
    """The landed files that rows come from: kind, src_file."""
    names = [df.select(F.lit(kind).alias("kind"), "src_file").distinct() for kind, df in inputs.items()]
    return reduce(DataFrame.unionByName, names)


def _load(store: SnapshotStore, inputs: dict[str, DataFrame], config: RunConfig, incremental: bool) -> DataFrame:
    """Clean landed rows (``users``, ``subscriptions`` and perhaps ``usage``), upsert
    users, append facts and publish both; returns the new facts.

    The warehouse keeps the names of the files it holds.  An incremental load takes
    only rows of other files, and without any it changes nothing."""
    spark, before, load_id = store.spark, store.current(), uuid.uuid4().hex
    found = _file_names(inputs)
    known = store.folders("loaded_files")
    if known:
        found = found.join(store.read("loaded_files"), ["kind", "src_file"], "left_anti")
    taken = store.stage("loaded_files", found)
    if incremental and known:
        new = spark.read.schema(found.schema).parquet(taken)
        if new.isEmpty():
            return spark.createDataFrame([], FACTS)
        inputs = {k: df.join(new.where(F.col("kind") == k).select("src_file"), "src_file", "left_semi") for k, df in inputs.items()}

    w = tables.Warehouse(*(store.read(t) for t in ("dim_users", "dim_plans", "fact_subscriptions")))
    b = _clean_batch(inputs, w, config, incremental)
    dim_path = store.stage("dim_users", wh.upsert_users(b.users, w.users, config.load_ts))
    dim = spark.read.parquet(dim_path)
    resolved = wh.resolve_keys(b.events, dim, w.plans)
    new_rows = wh.new_fact_rows(resolved.events, before["top_keys"]["fact_subscriptions"])
    new_path = store.stage("fact_subscriptions", new_rows)
    new_rows = spark.read.schema(new_rows.schema).parquet(new_path)

    placed = dim if incremental else dim.join(b.users.select("user_id"), "user_id", "left_semi")
    _quarantine(store, load_id, inputs["users"], b.users, inputs["subscriptions"], placed)
    calendar = store.read("dim_dates").agg(F.min("date"), F.max("date")).first()
    read = publish_checked(
        store, "incremental_load" if incremental else "load", new_rows, dim_users=dim_path,
        dim_dates=wh.dim_dates(spark, *wh.calendar_bounds(new_rows, *calendar)),
        fact_subscriptions=[*store.folders("fact_subscriptions"), new_path], loaded_files=[*known, taken],
    )
    _keep_report(store, load_id, before, inputs, b, resolved.misses, read)
    return new_rows


def _landed(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {"users": tables.read_accounts(spark, tables_dir), "subscriptions": tables.read_sub_events(spark, tables_dir)}


def warehouse_load(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT,
                   warehouse_dir: str | None = None) -> DataFrame:
    """Whole batch load; returns the row counts of the published tables."""
    store = open_warehouse(spark, tables_dir, config, warehouse_dir)
    _load(store, _landed(spark, tables_dir) | {"usage": tables.read_usage(spark, tables_dir)}, config, incremental=False)
    return wh.table_counts(*(store.read(t) for t in TABLES))


def warehouse_incremental_load(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT,
                               warehouse_dir: str | None = None) -> DataFrame:
    """Load that skips files and events already loaded and keeps events of earlier
    users; returns only the appended facts."""
    store = open_warehouse(spark, tables_dir, config, warehouse_dir)
    return _load(store, _landed(spark, tables_dir), config, incremental=True)


def append_facts(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT,
                 warehouse_dir: str | None = None) -> DataFrame:
    """The fact table after appending the batch (reruns append again)."""
    store = open_warehouse(spark, tables_dir, config, warehouse_dir)
    _load(store, _landed(spark, tables_dir), config, incremental=False)
    return store.read("fact_subscriptions")


def dedup_facts(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT,
                warehouse_dir: str | None = None) -> DataFrame:
    """Remove facts that a repeated load added again, and publish the repaired table."""
    store = open_warehouse(spark, tables_dir, config, warehouse_dir)
    return publish_checked(store, "dedup_facts", fact_subscriptions=lifecycle.dedup_facts(store.read("fact_subscriptions")))["fact_subscriptions"]


def warehouse_full_refresh(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT,
                           warehouse_dir: str | None = None) -> DataFrame:
    """Replace users and facts with the landed batch, keys restarting at 1."""
    store = open_warehouse(spark, tables_dir, config, warehouse_dir)
    landed = _landed(spark, tables_dir)
    b = cleaning.transform_batch(*landed.values(), store.read("dim_plans"), config.batch_as_of)
    return _replace_all(store, b, landed, "full_refresh")[0]["fact_subscriptions"]


def _replace_all(store: SnapshotStore, b: cleaning.CleanBatch, inputs: dict[str, DataFrame],
                 note: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Publish the users and facts of a batch in place of all others; also the
    counts of events without a user or plan.  The calendar stays, and only grows if
    the new facts need it.  Usage facts go, as user keys change."""
    users = b.users.where(F.col("user_id").isNotNull())
    dim = sequential_ids(users, ["src_file", "line_no", "user_id"], "user_key", 0).withColumn(
        "updated_at", F.lit(None).cast("timestamp")
    ).select(*DIM_USER_COLUMNS)
    dim_path = store.stage("dim_users", dim)
    resolved = wh.resolve_keys(b.events, store.spark.read.parquet(dim_path), store.read("dim_plans"))
    facts = wh.new_fact_rows(resolved.events, 0)
    calendar = store.read("dim_dates").agg(F.min("date"), F.max("date")).first()
    dates = wh.dim_dates(store.spark, *wh.calendar_bounds(facts, *calendar))
    read = publish_checked(store, note, dim_users=dim_path, dim_dates=dates, fact_subscriptions=facts, loaded_files=_file_names(inputs),
                           fact_usage=[])
    return read, resolved.misses


def _parsed(store: SnapshotStore, name: str, rows: DataFrame) -> DataFrame:
    """Export files are parsed once; all checks read the rows as parquet."""
    return store.spark.read.schema(rows.schema).parquet(store.stage(f"landed_{name}", rows))


def load_export_files(spark: SparkSession, users_csv: str, events_json: str, usage_json: str, plans: DataFrame,
                      config: RunConfig = DEFAULT, warehouse_dir: str | None = None) -> DataFrame:
    """Load a new warehouse from export files: users as CSV with a header,
    subscription and usage events as JSON arrays.

    Creates the warehouse with its plans and calendar, cleans and numbers the rows as
    a full refresh does, and publishes users and facts together or, if they break a
    constraint, neither.  Rejected rows go to ``quarantine`` with a reason and the
    load's figures to ``load_report`` under ``warehouse_dir``.  Returns the loaded
    facts with the attributes of their users."""
    store = _store(spark, warehouse_dir)
    if store.current() is not None:
        raise ValueError(f"{store.root} already holds a warehouse")
    _create(store, wh.dim_plans(plans), config)
    accounts = tables.with_row_tag(_parsed(store, "users", files.read_accounts_csv(spark, users_csv)))
    events = tables.with_row_tag(_parsed(store, "subscriptions", files.read_sub_events_json(spark, events_json, multi_line=True)))
    usage = _parsed(store, "usage", files.read_usage_json(spark, usage_json, multi_line=True))
    b = cleaning.transform_batch(accounts, events, store.read("dim_plans"), config.batch_as_of)

    created, load_id = store.current(), uuid.uuid4().hex
    inputs = {"users": accounts, "subscriptions": events, "usage": usage}
    _quarantine(store, load_id, accounts, events=events, known_users=b.users)
    read, misses = _replace_all(store, b, inputs, "load_export_files")
    _keep_report(store, load_id, created, inputs, b, misses, read)
    facts = read["fact_subscriptions"].join(read["dim_users"], "user_key").join(read["dim_plans"], "plan_key")
    return facts.select(
        "sub_key", "subscription_id", "user_id", "email", "signup_date", "company_size", "industry", "plan_id",
        "event_type", date_of_key("date_key").alias("event_date"), "mrr_amount",
    )


def load_new_files(spark: SparkSession, users_csv: str, events_json: str, usage_json: str, warehouse_dir: str,
                   config: RunConfig = DEFAULT) -> DataFrame:
    """Scheduled load: take the export files that no earlier run loaded into an existing
    warehouse, by the rules of an incremental load.

    Paths may be folders or patterns that name all files that ever arrived.  Known users
    keep their key and signup date.  A run without new files changes nothing.  Returns
    the appended facts."""
    store = SnapshotStore(spark, warehouse_dir)
    if store.current() is None:
        raise ValueError(f"{store.root} holds no warehouse")

    def arrived(kind: str, path: str) -> list[str]:
        """Paths of the new files; only their names are read."""
        listed = spark.read.format("binaryFile").load(path).select("path", F.col("_metadata.file_name").alias("src_file"))
        if store.folders("loaded_files"):
            known = store.read("loaded_files").where(F.col("kind") == kind)
            listed = listed.join(known, "src_file", "left_anti")
        return [r.path for r in listed.select("path").collect()]

    new = {kind: arrived(kind, path) for kind, path in (("users", users_csv), ("subscriptions", events_json), ("usage", usage_json))}
    if not any(new.values()):
        return spark.createDataFrame([], FACTS)
    readers = {
        "users": (lambda paths: files.read_accounts_csv(spark, paths), tables.landed_accounts, ACCOUNTS),
        "subscriptions": (lambda paths: files.read_sub_events_json(spark, paths, multi_line=True), tables.landed_sub_events, SUB_EVENTS),
        "usage": (lambda paths: files.read_usage_json(spark, paths, multi_line=True), tables.landed_usage, USAGE_LOG),
    }
    inputs = {}
    for kind, (read, landed, schema) in readers.items():
        rows = read(new[kind]) if new[kind] else landed(spark.createDataFrame([], schema))
        inputs[kind] = tables.with_row_tag(_parsed(store, kind, rows))
    return _load(store, inputs, config, incremental=True)


def create_warehouse(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT,
                     warehouse_dir: str | None = None) -> DataFrame:
    """Create an empty warehouse: plans from the plan catalogue, the calendar,
    and empty user and fact tables, published as the first snapshot; returns
    the table counts."""
    plans = wh.dim_plans(tables.read_table(spark, tables_dir, "plan_catalog"))
    read = _create(_store(spark, warehouse_dir), plans, config)
    return wh.table_counts(*(read[t] for t in TABLES))


def _create(store: SnapshotStore, plans: DataFrame, config: RunConfig) -> dict[str, DataFrame]:
    spark = store.spark
    return publish_checked(store, "create", dim_users=spark.createDataFrame([], DIM_USERS), dim_plans=plans,
                    dim_dates=wh.dim_dates(spark, config.calendar_start, config.calendar_end),
                    fact_subscriptions=spark.createDataFrame([], FACTS))


def clear_warehouse(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT,
                    warehouse_dir: str | None = None) -> DataFrame:
    """Publish empty user and fact tables together; plans and dates stay."""
    store = open_warehouse(spark, tables_dir, config, warehouse_dir)
    publish_checked(store, "clear", dim_users=spark.createDataFrame([], DIM_USERS), fact_subscriptions=spark.createDataFrame([], FACTS), fact_usage=[])
    return wh.table_counts(*(store.read(t) for t in TABLES))


def table_counts(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Row counts of the warehouse tables."""
    w = tables.read_warehouse(spark, tables_dir)
    dates = wh.dim_dates(spark, config.calendar_start, config.calendar_end)
    return wh.table_counts(w.users, w.plans, dates, w.facts)


def verify_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts without a user, and active users and MRR."""
    w = tables.read_warehouse(spark, tables_dir)
    return quality.verify_warehouse(w.users, w.facts)


def check_constraints(spark: SparkSession, tables_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Key, foreign-key, date and length constraint report of the warehouse."""
    w = tables.read_warehouse(spark, tables_dir)
    report = quality.constraint_violations(w.users, w.plans, w.facts, config.calendar_start, config.calendar_end)
    named = {"dim_users": "account_dim", "dim_plans": "plan_catalog", "fact_subscriptions": "sub_facts"}
    return report.replace(named, subset=["table_name"])
