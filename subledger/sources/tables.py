"""Readers for tables stored as parquet under one folder (``<dir>/<name>.parquet``).

Raw landing tables carry their delivery position (``src_file``, ``line_no``).
Readers of the raw lifecycle tables add ``_rid``, the row's place in the stored
files, so that whole repeated rows (a file delivered twice) can be told apart when
they have to be counted one by one, also when two scans of the table are joined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger import schemas
from subledger.functions import null_na_tokens, parse_event_ts

ROW_TAG = "_rid"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def with_row_tag(df: DataFrame) -> DataFrame:
    """Add ``_rid``, the file and place of each row of a parquet scan: the same in
    every scan, however it is split among tasks."""
    return df.withColumn(ROW_TAG, F.struct("_metadata.file_path", "_metadata.row_index"))


def landed_accounts(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Landed user-export rows: text payload with missing-value tokens nulled."""
    payload = [null_na_tokens(F.col(c).cast("string")).alias(c) for c in schemas.ACCOUNT_FIELDS if c in df.columns]
    return df.select(*payload, F.col("src_file"), F.col("line_no").cast("bigint"), *keep)


def landed_sub_events(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Landed subscription-event rows, values untouched."""
    payload = [F.col(c).cast("string").alias(c) for c in schemas.SUB_EVENT_FIELDS if c in df.columns]
    return df.select(*payload, F.col("src_file"), F.col("line_no").cast("bigint"), *keep)


def landed_usage(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Landed usage rows with ``event_ts`` parsed to wall-clock UTC and ``ts_ok``
    (plus the columns named in ``keep``)."""
    ts = parse_event_ts(F.col("event_ts"))
    return df.select(
        "event_id",
        "user_id",
        "event_type",
        "feature_name",
        ts.alias("event_ts"),
        ts.isNotNull().alias("ts_ok"),
        "src_file",
        F.col("line_no").cast("bigint"),
        *keep,
    )


def read_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_accounts(with_row_tag(read_table(spark, tables_dir, "accounts")), keep=(ROW_TAG,))


def read_sub_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_sub_events(with_row_tag(read_table(spark, tables_dir, "sub_events")), keep=(ROW_TAG,))


def read_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_usage(read_table(spark, tables_dir, "usage_log"))


@dataclass
class Warehouse:
    """The four warehouse tables (dates are generated, see ``operators.warehouse``)."""

    users: DataFrame
    plans: DataFrame
    facts: DataFrame


def read_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse(
        users=read_table(spark, tables_dir, "account_dim"),
        plans=read_table(spark, tables_dir, "plan_catalog"),
        facts=read_table(spark, tables_dir, "sub_facts"),
    )
