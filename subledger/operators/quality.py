"""Data-quality checks.  Each returns one row per check with its violation count
(zero included), so ``where(violations > 0)`` is the list of issues."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions import date_of_key, percent, strict_date
from subledger.operators.common import null_safe_in
from subledger.schemas import EVENT_TYPES, LENGTH_LIMITS, PLAN_IDS

REQUIRED_COLUMNS = {
    "accounts": ("user_id", "email", "signup_date"),
    "sub_events": ("subscription_id", "user_id", "plan_id", "event_type", "event_date"),
}


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns its cleaning needs."""


def required_columns_report(spark, tables: dict[str, DataFrame], required=None) -> DataFrame:
    """One row per required (table, column): is it present?"""
    required = required or REQUIRED_COLUMNS
    rows = [(t, c, c in tables[t].columns) for t, cols in required.items() for c in cols]
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def require_all_columns(tables: dict[str, DataFrame], required=None) -> None:
    """Fail naming every missing column of every table."""
    required = required or REQUIRED_COLUMNS
    missing = [f"{t}.{c}" for t, cols in required.items() for c in cols if c not in tables[t].columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")


def require_columns(df: DataFrame, columns, table_name: str) -> None:
    """Fail naming every column of ``columns`` that ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table_name} is missing required columns: {', '.join(missing)}")


def _unpivot(one_row: DataFrame, names: list[str], label_cols: list[str], value: str = "violations") -> DataFrame:
    """Turn a one-row aggregate into one row per aggregate column."""
    long = one_row.unpivot([], names, "_which", value)
    exprs = [F.split("_which", "\\|").getItem(i).alias(k) for i, k in enumerate(label_cols)]
    return long.select(*exprs, F.col(value).cast("bigint").alias(value))


def null_counts(df: DataFrame, columns, table_name: str, check_name: str = "nulls") -> DataFrame:
    """Null count per column, in one pass."""
    names = [f"{table_name}|{check_name}|{c}" for c in columns]
    aggs = [F.count_if(F.col(c).isNull()).alias(n) for c, n in zip(columns, names)]
    return _unpivot(df.agg(*aggs), names, ["table_name", "check_name", "column_name"])


def duplicate_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` value occurs more than once (nulls one group), and the
    number of such values: one row (violations, duplicate_keys)."""
    groups = df.groupBy(column).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"),
        F.count(F.lit(1)).cast("bigint").alias("duplicate_keys"),
    )


def date_range_counts(df: DataFrame, column: str, min_date=None, max_date=None) -> DataFrame:
    """Rows with a strict date before ``min_date`` and after ``max_date``."""
    d = strict_date(column)
    lo = F.count_if(d < F.lit(min_date)) if min_date is not None else F.lit(0)
    hi = F.count_if(d > F.lit(max_date)) if max_date is not None else F.lit(0)
    one = df.agg(lo.alias("before_min"), hi.alias("after_max"))
    return one.unpivot([], ["before_min", "after_max"], "check_name", "violations").select(
        "check_name", F.col("violations").cast("bigint")
    )


def allowed_value_counts(df: DataFrame, allowed: dict[str, tuple]) -> DataFrame:
    """Rows whose value is not exactly one of the allowed values (null included)."""
    names = list(allowed)
    one = df.agg(*[F.count_if(~null_safe_in(F.col(c), allowed[c])).alias(c) for c in names])
    return one.unpivot([], names, "column_name", "violations").select(
        "column_name", F.col("violations").cast("bigint")
    )


def validate_users(accounts: DataFrame) -> DataFrame:
    """Nulls in user_id and email, and duplicated user ids."""
    require_columns(accounts, REQUIRED_COLUMNS["accounts"], "users")
    one = accounts.agg(
        F.count_if(F.col("user_id").isNull()).alias("nulls|user_id"),
        F.count_if(F.col("email").isNull()).alias("nulls|email"),
    )
    nulls = one.unpivot([], ["nulls|user_id", "nulls|email"], "k", "violations")
    dups = duplicate_counts(accounts, "user_id").select(F.lit("duplicates|user_id").alias("k"), "violations")
    both = nulls.unionByName(dups)
    return both.select(
        F.lit("users").alias("table_name"),
        F.split("k", "\\|").getItem(0).alias("check_name"),
        F.split("k", "\\|").getItem(1).alias("column_name"),
        F.col("violations").cast("bigint"),
    )


def validate_subscriptions(sub_events: DataFrame) -> DataFrame:
    """Nulls in the five event columns, duplicated ids, unknown event types."""
    cols = REQUIRED_COLUMNS["sub_events"]
    require_columns(sub_events, cols, "subscriptions")
    one = sub_events.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"nulls|{c}") for c in cols],
        F.count_if(~null_safe_in(F.col("event_type"), EVENT_TYPES)).alias("invalid_values|event_type"),
    )
    names = [f"nulls|{c}" for c in cols] + ["invalid_values|event_type"]
    long = one.unpivot([], names, "k", "violations")
    dups = duplicate_counts(sub_events, "subscription_id").select(
        F.lit("duplicates|subscription_id").alias("k"), "violations"
    )
    both = long.unionByName(dups)
    return both.select(
        F.lit("subscriptions").alias("table_name"),
        F.split("k", "\\|").getItem(0).alias("check_name"),
        F.split("k", "\\|").getItem(1).alias("column_name"),
        F.col("violations").cast("bigint"),
    )


def validate_batch(users: DataFrame, events: DataFrame, as_of) -> DataFrame:
    """Checks of a cleaned batch; reports only, removes nothing."""
    u = users.agg(F.count_if(F.col("user_id").isNull()).alias("null_user_id"))
    e = events.agg(
        F.count_if(F.col("subscription_id").isNull()).alias("null_subscription_id"),
        F.count_if(F.col("event_date") > F.lit(as_of)).alias("future_events"),
    )
    orphan_ids = (
        events.select("user_id").where(F.col("user_id").isNotNull()).distinct()
        .join(users.select("user_id").where(F.col("user_id").isNotNull()), "user_id", "left_anti")
    )
    o = orphan_ids.agg(F.count(F.lit(1)).alias("orphan_user_ids"))
    rows = (
        u.unpivot([], ["null_user_id"], "check_name", "violations")
        .unionByName(e.unpivot([], ["null_subscription_id"], "check_name", "violations"))
        .unionByName(o.unpivot([], ["orphan_user_ids"], "check_name", "violations"))
        .unionByName(e.unpivot([], ["future_events"], "check_name", "violations"))
    )
    return rows.select("check_name", F.col("violations").cast("bigint"))


def verify_warehouse(users: DataFrame, facts: DataFrame) -> DataFrame:
    """Facts without a user, and active users and MRR over non-cancel facts."""
    orphan = facts.join(users.select("user_key"), "user_key", "left_anti").agg(
        F.count(F.lit(1)).cast("bigint").alias("orphan_facts")
    )
    live = facts.where(F.col("event_type") != "cancel").agg(
        F.countDistinct("user_key").cast("bigint").alias("active_users"),
        F.sum("mrr_amount").cast("decimal(20,2)").alias("total_mrr"),
    )
    return _one_row_pair(orphan, live)


def _one_row_pair(a: DataFrame, b: DataFrame) -> DataFrame:
    """Columns of two one-row frames side by side, as scalar subqueries."""
    return a.select(*[F.col(c) for c in a.columns], *[b.select(c).scalar().alias(c) for c in b.columns])


def constraint_violations(users: DataFrame, plans: DataFrame, facts: DataFrame, calendar_start, calendar_end,
                          after: int | None = None) -> DataFrame:
    """Key, foreign-key, date and length constraints of the warehouse tables.

    ``facts`` may hold the rows of an append alone.  ``after`` is then the largest
    ``sub_key`` before it: a new key up to it may be taken and counts as a violation."""

    def repeated(df: DataFrame, key: str, name: str, nulls: bool, taken: int | None = None) -> DataFrame:
        """Rows whose key occurs more than once (or, with ``nulls``, is missing)."""
        groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        bad = (F.col(key).isNotNull() & (F.col("n") > 1)) | (F.col(key).isNull() & F.lit(nulls))
        if taken is not None:
            bad |= F.coalesce(F.col(key) <= taken, F.lit(False))
        return groups.agg(F.sum(F.when(bad, F.col("n")).otherwise(0)).alias(name))

    def too_long(table: str) -> list[F.Column]:
        return [F.count_if(F.char_length(c) > n).alias(f"len_{c}") for c, n in LENGTH_LIMITS[table].items()]

    def known(df: DataFrame, key: str) -> DataFrame:
        return df.select(key).where(F.col(key).isNotNull()).distinct().withColumn(f"_{key}", F.lit(True))

    lo, hi = int(calendar_start.strftime("%Y%m%d")), int(calendar_end.strftime("%Y%m%d"))
    dk = F.col("date_key")
    placed = facts.join(known(users, "user_key"), "user_key", "left").join(known(plans, "plan_key"), "plan_key", "left")
    references = placed.agg(
        F.count_if(F.col("user_key").isNotNull() & F.col("_user_key").isNull()).alias("fk_user_key"),
        F.count_if(F.col("plan_key").isNotNull() & F.col("_plan_key").isNull()).alias("fk_plan_key"),
        F.count_if(dk.isNotNull() & ((dk < lo) | (dk > hi) | date_of_key(dk).isNull())).alias("fk_date_key"),
        *too_long("fact_subscriptions"),
    )
    parts = [
        ("dim_users", repeated(users, "user_key", "pk_user_key", nulls=True)),
        ("dim_users", repeated(users, "user_id", "unique_user_id", nulls=False)),
        ("dim_users", users.agg(*too_long("dim_users"))),
        ("dim_plans", repeated(plans, "plan_key", "pk_plan_key", nulls=True)),
        ("dim_plans", repeated(plans, "plan_id", "unique_plan_id", nulls=False)),
        ("dim_plans", plans.agg(*too_long("dim_plans"))),
        ("fact_subscriptions", repeated(facts, "sub_key", "pk_sub_key", nulls=True, taken=after)),
        ("fact_subscriptions", references),
    ]
    rows = [
        one.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in one.columns])
        .unpivot([], one.columns, "constraint_name", "violations")
        .select(F.lit(table).alias("table_name"), "constraint_name", "violations")
        for table, one in parts
    ]
    return reduce(DataFrame.unionByName, rows)


class ConstraintViolation(RuntimeError):
    """Raised when a warehouse write would break a table constraint."""


def assert_constraints(report: DataFrame) -> None:
    """Refuse a write whose constraint report has any violation."""
    bad = report.where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.constraint_name}={r.violations}" for r in bad)
        raise ConstraintViolation(f"warehouse constraints violated: {detail}")


def landing_report(accounts: DataFrame, sub_events: DataFrame, known_users: DataFrame) -> DataFrame:
    """Rows landed per UTC day and how many of them break each rule, zeros included.

    The first row in file order of an id is no duplicate, and all others are, so a
    day's duplicates are its rows less the ids that first landed on it.  Rows are
    counted per id before any join or final grouping, which keeps a hot id small."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))
    accounts, sub_events = accounts.withColumn("landing_date", day), sub_events.withColumn("landing_date", day)

    def report(rows: DataFrame, table: str, key: str, broken: dict[str, F.Column], *extra: DataFrame) -> DataFrame:
        rules = ["duplicate_id", *broken, *(c for df in extra for c in df.columns if c != "landing_date")]
        daily = rows.groupBy("landing_date").agg(
            F.count(F.lit(1)).alias("rows_landed"), F.count(F.lit(1)).alias("duplicate_id"),
            *[F.count_if(bad).alias(rule) for rule, bad in broken.items()],
        )
        first = rows.groupBy(key).agg(F.min(F.struct("src_file", "line_no", "landing_date")).alias("first"))
        first = first.groupBy(F.col("first.landing_date").alias("landing_date")).agg((-F.count(F.lit(1))).alias("duplicate_id"))
        for part in (first, *extra):
            daily = daily.unionByName(part, allowMissingColumns=True)
        daily = daily.groupBy("landing_date").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_landed", *rules)])
        return daily.unpivot(["landing_date", "rows_landed"], rules, "rule", "violations").select(
            F.lit(table).alias("table_name"), "landing_date", "rule", "rows_landed", "violations",
            percent("violations", "rows_landed").alias("violation_pct"),
        )

    known = accounts.select("user_id").unionByName(known_users.select("user_id")).where("user_id IS NOT NULL").distinct()
    by_user = sub_events.groupBy("user_id", "landing_date").agg(F.count(F.lit(1)).alias("n"))
    unknown = by_user.join(known, "user_id", "left_anti").groupBy("landing_date").agg(F.sum("n").alias("unknown_user"))
    broken = {
        "future_date": strict_date("event_date") > F.col("landing_date"),
        "bad_plan": ~null_safe_in(F.col("plan_id"), PLAN_IDS),
        "bad_event_type": ~null_safe_in(F.col("event_type"), EVENT_TYPES),
    }
    return report(accounts, "accounts", "user_id", {}).unionByName(
        report(sub_events, "sub_events", "subscription_id", broken, unknown)
    )
