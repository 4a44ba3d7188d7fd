"""Run parameters and the shared work folder.

Every date that a job depends on is a parameter; nothing reads the wall clock
unless asked to.  ``DEFAULT`` holds the parameters of the bundled data set:
raw files landed from 2025-07-01 up to "today" 2025-12-01, and a warehouse
snapshot that ends on 2025-06-30 and was loaded on 2025-07-01.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class RunConfig:
    # "today" of a landed batch: events after it are future-dated
    batch_as_of: date = date(2025, 12, 1)
    # last day covered by the warehouse snapshot; state metrics are taken on it
    snapshot_as_of: date = date(2025, 6, 30)
    # the day the warehouse snapshot was loaded (the "today" of its views)
    load_day: date = date(2025, 7, 1)
    # day of the revenue forecast: a year before the snapshot ends, so that it can be judged
    forecast_as_of: date = date(2024, 6, 30)
    # timestamp written on users overwritten by an upsert
    load_ts: datetime = datetime(2025, 12, 1, 0, 0, 0)
    # calendar dimension bounds
    calendar_start: date = date(2023, 1, 1)
    calendar_end: date = date(2026, 12, 31)
    # window of "recent" usage for the inactive-payer list (inclusive)
    recent_usage_start: date = date(2025, 11, 1)
    recent_usage_end: date = date(2025, 11, 30)
    # cancels whose pre-cancel usage is profiled (inclusive)
    cancel_window_start: date = date(2025, 7, 31)
    cancel_window_end: date = date(2025, 11, 30)
    # name of the dated report folder
    report_date: date = date(2025, 12, 1)
    extra: dict = field(default_factory=dict)


DEFAULT = RunConfig()


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: the cluster's ``spark.checkpoint.dir``.

    Only a local session without that setting gets a fresh temporary folder,
    which is then also registered as its checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="subledger-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/subledger/{job}/{uuid.uuid4().hex}"
