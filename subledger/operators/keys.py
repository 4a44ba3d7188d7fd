"""Dense surrogate keys in a global order, without a single-task window.

Rows are range-partitioned and sorted by the order columns; each row's index
within its partition comes from ``monotonically_increasing_id`` (partition
index in the upper bits, position in the lower 33 bits).  The sorted rows are
checkpointed so that numbering is fixed even if a task is re-run, and a
per-partition count (one row per partition, broadcast) gives each partition's
offset.  This is a distributed zip-with-index over the DataFrame API.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subledger.config import work_root

_LOW_BITS = (1 << 33) - 1


def sequential_ids(df: DataFrame, order: list[str], name: str, after: Column | int = 0) -> DataFrame:
    """Add ``name`` = after + 1, after + 2, ... in ascending ``order``."""
    work_root(df.sparkSession)  # makes sure a checkpoint folder is set
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_mid", 33)
    local = F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    sizes = ordered.groupBy(part.alias("_p")).agg((F.max(local) + 1).alias("_n"))
    # One row per partition: a global window over it is tiny.
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    start = after if isinstance(after, Column) else F.lit(after)
    numbered = ordered.join(F.broadcast(offsets.select("_p", "_off")), part == F.col("_p"))
    key = (start.cast("bigint") + F.col("_off") + local + 1).cast("bigint")
    return numbered.withColumn(name, key).drop("_mid", "_p", "_off")


def max_key(df: DataFrame, column: str) -> Column:
    """The largest value of ``column`` (0 for an empty table), as a scalar subquery."""
    return F.coalesce(df.select(F.max(column)).scalar(), F.lit(0)).cast("bigint")
