"""Approximate nearest neighbours on sharded small-world graphs.

Vectors are dealt into shards of bounded size.  A shard's graph is hierarchical:
each vector reaches a random highest level, and on every level it is tied to
near vectors that were inserted before it, which gives early ones far links.
Neighbours are stored as flat arrays.  A search descends from the top level and
keeps a bounded list of the best vectors seen on the lowest; the results of all
shards are merged.

Within a shard, the vectors that an insertion could meet are compared in blocks
of matrix products instead of by walking the unfinished graph.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subledger.llm.common import saved

LINKS = 16  # per vector and level; twice as many on the lowest


def _spread(order: np.ndarray, near: np.ndarray, unit: np.ndarray, links: int) -> np.ndarray:
    """Of each row's candidates, nearest first, keep those that are nearer to the
    vector than to any kept one, then fill up with the nearest.  -1: none."""
    chosen = np.zeros(order.shape, bool)
    vectors = unit[np.maximum(order, 0)]
    blocked = order < 0
    for k in range(order.shape[1]):
        take = ~blocked[:, k] & (chosen.sum(axis=1) < links)
        chosen[take, k] = True
        likeness = np.einsum("rcd,rd->rc", vectors, vectors[:, k])
        blocked |= take[:, None] & (likeness > near)
    rank = np.where(order < 0, 2, np.where(chosen, 0, 1))
    at = np.argsort(rank, axis=1, kind="stable")[:, :links]
    return np.take_along_axis(order, at, axis=1)


@dataclass
class Graph:
    unit: np.ndarray  # vectors of length 1, in order of insertion
    levels: list[np.ndarray]  # members of each level, from the lowest
    links: list[np.ndarray]  # per level: members x neighbours, as vector numbers; -1: none

    @classmethod
    def build(cls, unit: np.ndarray, seed: int = 0, block: int = 512) -> Graph:
        n = len(unit)
        height = (-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(LINKS)).astype(int)
        levels, links = [], []
        for level in range(int(height.max(initial=0)) + 1):
            here = np.flatnonzero(height >= level)
            width = LINKS * (2 if level == 0 else 1)
            vectors, back = unit[here], [[] for _ in here]
            ahead = np.full((len(here), LINKS), -1)
            for a in range(0, len(here), block):
                b = min(a + block, len(here))
                likeness = vectors[a:b] @ vectors[:b].T
                likeness[np.arange(b) >= np.arange(a, b)[:, None]] = -np.inf  # only vectors inserted before
                k = min(3 * LINKS, b)
                near = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
                score = np.take_along_axis(likeness, near, axis=1)
                by = np.argsort(-score, axis=1)
                near, score = np.take_along_axis(near, by, axis=1), np.take_along_axis(score, by, axis=1)
                kept = _spread(np.where(np.isfinite(score), near, -1), score, vectors, LINKS)
                ahead[a:b, : kept.shape[1]] = kept
            source, target = np.repeat(np.arange(len(here)), LINKS), ahead.ravel()
            for s, t in zip(source[target >= 0].tolist(), target[target >= 0].tolist()):
                back[t].append(s)
            # a vector that many later ones tied themselves to keeps a varied choice
            most = max((len(x) for x in back), default=0) + LINKS
            table = np.full((len(here), width), -1)
            for a in range(0, len(here), block):
                rows = range(a, min(a + block, len(here)))
                wide = max(len(back[r]) for r in rows) + LINKS if most else LINKS
                both = np.full((len(rows), max(wide, width)), -1)
                both[:, :LINKS] = ahead[a : a + len(rows)]
                for i, r in enumerate(rows):
                    both[i, LINKS : LINKS + len(back[r])] = back[r]
                score = np.where(both >= 0, np.einsum("rcd,rd->rc", vectors[both], vectors[a : a + len(rows)]), -np.inf)
                by = np.argsort(-score, axis=1)[:, : 6 * LINKS]
                both, score = np.take_along_axis(both, by, axis=1), np.take_along_axis(score, by, axis=1)
                kept = _spread(np.where(np.isfinite(score), both, -1), score, vectors, width)
                table[a : a + len(rows), : kept.shape[1]] = kept
            levels.append(here)
            links.append(np.where(table >= 0, here[table], -1).astype(np.int32))
        return cls(unit, levels, links)

    def arrays(self) -> dict[str, np.ndarray]:
        """The graph as flat arrays, one pair per level."""
        levels = {f"level{i}": x for i, x in enumerate(self.levels)}
        return levels | {f"links{i}": x for i, x in enumerate(self.links)}

    @classmethod
    def load(cls, unit: np.ndarray, arrays: dict[str, np.ndarray]) -> Graph:
        levels = sum(name.startswith("level") for name in arrays)
        return cls(unit, [arrays[f"level{i}"] for i in range(levels)], [arrays[f"links{i}"] for i in range(levels)])

    def search(self, queries: np.ndarray, effort: int) -> np.ndarray:
        """The ``effort`` best vectors found for each query, best first; -1: none."""
        q, rows = len(queries), np.arange(len(queries))
        best = np.zeros(q, np.int64)
        if len(self.levels[-1]):
            best[:] = self.levels[-1][0]
        for level in range(len(self.levels) - 1, 0, -1):
            place = np.full(len(self.unit), -1)
            place[self.levels[level]] = np.arange(len(self.levels[level]))
            score = np.einsum("qd,qd->q", queries, self.unit[best])
            while True:
                near = self.links[level][place[best]]
                likeness = np.where(near >= 0, np.einsum("qcd,qd->qc", self.unit[near], queries), -np.inf)
                k = likeness.argmax(axis=1)
                better = likeness[rows, k] > score
                if not better.any():
                    break
                best[better], score[better] = near[rows, k][better], likeness[rows, k][better]
        seen = np.zeros((q, len(self.unit)), bool)
        seen[rows, best] = True
        found, open_ = np.full((q, effort), -1), np.zeros((q, effort), bool)
        score = np.full((q, effort), -np.inf)
        found[:, 0], open_[:, 0], score[:, 0] = best, True, np.einsum("qd,qd->q", queries, self.unit[best])
        while len(active := np.flatnonzero(open_.any(axis=1))):
            k = np.where(open_[active], score[active], -np.inf).argmax(axis=1)
            open_[active, k] = False
            near = self.links[0][found[active, k]]
            fresh = (near >= 0) & ~seen[active[:, None], near]
            r, c = np.nonzero(fresh)
            seen[active[r], near[r, c]] = True
            likeness = np.full(near.shape, -np.inf)
            likeness[r, c] = np.einsum("nd,nd->n", self.unit[near[r, c]], queries[active[r]])
            score2 = np.concatenate([score[active], likeness], axis=1)
            by = np.argsort(-score2, axis=1)[:, :effort]
            score[active] = np.take_along_axis(score2, by, axis=1)
            found[active] = np.take_along_axis(np.concatenate([found[active], np.where(fresh, near, -1)], axis=1), by, axis=1)
            open_[active] = np.take_along_axis(np.concatenate([open_[active], fresh], axis=1), by, axis=1)
        return found


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors with a direction, as doubles: vec_id, v."""
    v = F.col("v")
    plain = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return plain.where(F.col("vec_id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))


def _directions(column: pd.Series) -> np.ndarray:
    """Vectors scaled to length 1, by way of their largest component so that tiny
    and huge ones stay exact."""
    matrix = np.stack(column.to_list()).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _each(n: int) -> Column:
    """One row for each number below ``n``."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))


def build_index(vectors: DataFrame, k: int = 5, shard_size: int = 8192) -> DataFrame:
    """Write one graph per shard (and dimension) of about ``shard_size`` distinct
    vectors.  Returns shard, shards (their number), graph (flat arrays in
    ``numpy.savez`` format).

    Of equal vectors only the first ``k + 1`` ids can be among a query's ``k``
    nearest, so only those are kept beside the vector.
    """
    equal = Window.partitionBy("v").orderBy("vec_id")
    first = _usable(vectors).distinct().withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= k + 1)
    distinct = saved(first.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct_vectors")
    shards = max(1, -(-distinct.count() // shard_size))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        unit, ids = _directions(rows["v"]), rows["ids"].to_list()
        bounds = np.concatenate([[0], np.cumsum([len(i) for i in ids])])
        np.savez(out := io.BytesIO(), unit=unit, ids=np.concatenate(ids), bounds=bounds, **Graph.build(unit.astype(np.float32)).arrays())
        return pd.DataFrame({"shard": [key[0]], "shards": [shards], "graph": [out.getvalue()]})

    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("v"), F.lit(shards)))
    return saved(dealt.groupBy("shard", F.size("v")).applyInPandas(build, "shard bigint, shards bigint, graph binary"), "vector_graphs")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, effort: int = 96, query_block: int = 2048) -> DataFrame:
    """The ``k`` nearest vectors by cosine for each query, from all shards.

    ``vectors`` and ``queries``: vec_id, embedding.  Vectors that are null, zero or
    hold null or non-finite components take no part, and vectors of another
    dimension than the query's are not compared with it.  A query is not its own
    neighbour.  Returns query_id, rank (from 1), vec_id, score; ties go to the
    smaller vec_id.

    Queries meet the shards in blocks; a block and a shard are one task's work.
    """
    index = build_index(vectors, k)
    asked = saved(_usable(queries).distinct(), "query_vectors")
    shards = index.agg(F.max("shards")).first()[0] or 1
    blocks = max(1, -(-asked.count() // query_block))
    stored = index.withColumn("block", _each(blocks))
    wanted = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn("shard", _each(shards))

    def search(graphs: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for raw in graphs["graph"]:
            arrays = dict(np.load(io.BytesIO(raw)))
            unit, ids, bounds = arrays.pop("unit"), arrays.pop("ids").tolist(), arrays.pop("bounds").tolist()
            same = some[some["v"].map(len) == unit.shape[1]]
            if not len(same):
                continue
            aim = _directions(same["v"])
            found = Graph.load(unit.astype(np.float32), arrays).search(aim.astype(np.float32), min(effort, len(unit)))
            score = np.einsum("qcd,qd->qc", unit[found], aim)
            for q, near, likeness in zip(same["vec_id"].tolist(), found.tolist(), score.tolist()):
                best = [(-s, i) for at, s in zip(near, likeness) if at >= 0 for i in ids[bounds[at] : bounds[at + 1]] if i != q]
                rows += [(q, i, -s) for s, i in sorted(best)[:k]]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    pairs = stored.groupBy("shard", "block").cogroup(wanted.groupBy("shard", "block"))
    found = pairs.applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
