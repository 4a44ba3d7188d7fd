"""Small helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILE_ORDER = ("src_file", "line_no", "_rid")


def keep_first(df: DataFrame, key: str, order: tuple[str, ...] = FILE_ORDER) -> DataFrame:
    """One row per value of ``key`` (all nulls form one group): the row that comes
    first in ``order``.

    An aggregate of ``min(struct(order..., rest...))`` rather than a window, so a
    hot key is reduced map-side before the shuffle.
    """
    order = tuple(c for c in order if c in df.columns)
    rest = [c for c in df.columns if c != key and c not in order]
    first = F.min(F.struct(*order, *rest)).alias("_first")
    return df.groupBy(key).agg(first).select(key, "_first.*").select(*df.columns)


def row_count(df: DataFrame) -> Column:
    """The number of rows of ``df`` as a scalar-subquery column."""
    return df.select(F.count(F.lit(1))).scalar()


def null_safe_in(c: Column, values) -> Column:
    """``c`` is exactly one of ``values``; null is not."""
    return F.coalesce(c.isin(*values), F.lit(False))
