"""Hard negatives: vectors of other labels that score close below a positive.

Every anchor has a few positives, and each positive asks for the best negatives
within a window that ends at its own score.  The windows overlap.  The positives'
scores, as upper limits, cut the range of scores into disjoint slots instead; the
best ``k`` of each slot are kept, block by block and then over all blocks.  Merged
from the lowest slot upwards, the slots give the best ``k`` below every limit, so
that no vector is ranked once per window.

All vectors meet all anchors in blocks of bounded size, as matrix products.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subledger.llm.common import saved

SCALE = 256
_FOUND = "anchor_id bigint, slot int, vec_id bigint, score bigint"


def labelled_vectors(vectors: DataFrame) -> DataFrame:
    """Rows that take part: vec_id, label, v (components as whole numbers) and size.
    Those with a null label or vector, or a null or non-finite component, do not."""
    v = F.col("v")
    plain = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(v, lambda x: F.floor(x * SCALE).cast("double"))
    return plain.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & v.isNotNull() & finite).select(
        "vec_id", "label", whole.alias("v"), F.size("v").alias("size")
    )


def _products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond 64 bits take the limit."""
    if np.abs(anchors).max(initial=0) * np.abs(vectors).max(initial=0) * anchors.shape[1] < 2**53:
        return (anchors @ vectors.T).astype(np.int64)
    whole = [[int(x) for x in row] for row in anchors.tolist()]
    other = [[int(x) for x in row] for row in vectors.tolist()]
    top = 2**63 - 1
    return np.array([[max(-top, min(top, sum(map(int.__mul__, a, b)))) for b in other] for a in whole], np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _meet(vectors: DataFrame, anchors: DataFrame, blocks: tuple[int, int], choose: Callable) -> DataFrame:
    """Let every anchor score every vector of its size, one pair of blocks per task.

    ``choose`` gets an anchor's row, the other vectors' labels, ids and scores, and
    yields (slot, places of the vectors to keep)."""
    rows, columns = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks)
    across = vectors.withColumn("vb", F.pmod(F.xxhash64("vec_id"), F.lit(blocks[0])).cast("int")).withColumn("ab", columns)
    down = anchors.withColumn("ab", F.pmod(F.xxhash64("vec_id"), F.lit(blocks[1])).cast("int")).withColumn("vb", rows)

    def work(some: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = [np.zeros((4, 0), np.int64)]
        if len(some) and len(asking):
            ids, labels = some["vec_id"].to_numpy(), some["label"].to_numpy()
            matrix = np.stack(some["v"].to_list())
            for at in range(0, len(asking), 256):
                part = asking.iloc[at : at + 256]
                scores = _products(np.stack(part["v"].to_list()), matrix)
                for anchor, row in zip(part.itertuples(), scores):
                    for slot, places in choose(anchor, labels, ids, row):
                        fixed = np.full((2, len(places)), [[anchor.vec_id], [slot]])
                        out.append(np.concatenate([fixed, [ids[places], row[places]]]))
        return pd.DataFrame(np.concatenate(out, axis=1).T, columns=["anchor_id", "slot", "vec_id", "score"])

    keys = "size", "vb", "ab"
    return across.groupBy(*keys).cogroup(down.groupBy(*keys)).applyInPandas(work, _FOUND)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, *, k: int = 5, positives: int = 5, least_percent: int = 80,
    block: tuple[int, int] = (8192, 8192),
) -> DataFrame:
    """The ``k`` best negatives for each anchor and positive.

    ``vectors`` and ``anchors`` come from :func:`labelled_vectors`; anchors are rows
    of ``vectors``.  A score is the inner product with the anchor; higher ones come
    first, ties by smaller vec_id.  An anchor's positives are its first
    ``positives`` other vectors of its label, its negatives those of other labels
    that score from ``least_percent`` of the positive's score up to that score.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score; a positive without negatives has no row.  Vectors of different
    sizes do not meet, and repeated rows count once.  ``block``: about how many
    vectors, and how many anchors, meet in one task.
    """
    vectors, anchors = saved(vectors.distinct(), "labelled_vectors"), saved(anchors.distinct(), "anchors")
    blocks = tuple(max(1, -(-df.count() // n)) for df, n in zip((vectors, anchors), block))

    def same_label(anchor, labels: np.ndarray, ids: np.ndarray, scores: np.ndarray):
        at = np.flatnonzero((labels == anchor.label) & (ids != anchor.vec_id))
        yield 0, at[_best(scores[at], ids[at], positives)]

    chosen = saved(_ranked(_meet(vectors, anchors, blocks, same_label), positives), "positives")
    limits = chosen.groupBy("anchor_id").agg(F.sort_array(F.collect_list("score"), asc=False).alias("limits"))
    asking = saved(anchors.join(limits, anchors["vec_id"] == limits["anchor_id"]).drop("anchor_id"), "anchor_limits")

    def other_labels(anchor, labels: np.ndarray, ids: np.ndarray, scores: np.ndarray):
        # slot i lies between the next lower limit (excluded) and limit i (included)
        at = np.flatnonzero((labels != anchor.label) & (scores <= anchor.limits[0]))
        slots = len(anchor.limits) - 1 - np.searchsorted(anchor.limits[::-1], scores[at], side="left")
        for slot in np.unique(slots):
            mine = at[slots == slot]
            yield slot, mine[_best(scores[mine], ids[mine], k)]

    kept = _ranked(_meet(vectors, asking, blocks, other_labels), k)
    negative = F.struct((-F.col("score")).alias("down"), "vec_id")
    slots = kept.groupBy("anchor_id", "slot").agg(F.sort_array(F.collect_list(negative)).alias("best"))
    slots = slots.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "best"))).alias("slots"))

    def merged(below: Column, slot: Column) -> Column:
        """Add the best ``k`` up to limit ``slot`` to the lists for the lower limits."""
        here = F.coalesce(F.try_element_at("slots", slot), F.array().cast(kind))
        both = F.concat(here, F.coalesce(F.get(below, F.lit(0)), F.array().cast(kind)))
        return F.concat(F.array(F.slice(F.array_sort(both), 1, k)), below)

    kind = "array<struct<down: bigint, vec_id: bigint>>"
    upwards = F.sequence(F.lit(positives - 1), F.lit(0), F.lit(-1)) if positives > 1 else F.array(F.lit(0))
    windows = slots.select("anchor_id", F.posexplode(F.aggregate(upwards, F.array().cast(f"array<{kind}>"), merged)).alias("slot", "best"))
    asked = chosen.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    out = asked.join(windows, ["anchor_id", "slot"]).select("*", F.posexplode("best").alias("at", "negative"))
    out = out.withColumn("negative_score", -F.col("negative.down"))
    wide = {c: F.col(c).cast("decimal(20,0)") for c in ("positive_score", "negative_score")}
    enough = least_percent * wide["positive_score"] <= 100 * wide["negative_score"]
    return out.where(enough & (F.col("negative_score") <= F.col("positive_score"))).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"), "positive_score", "negative_score"
    )
