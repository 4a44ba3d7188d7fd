"""Near-duplicate documents by fast similarity sketching.

A document is the set of its word shingles.  Its sketch has a fixed number of
coordinates.  In each round all shingles are thrown into the coordinates by a new
hash function, and the smallest value stays; earlier rounds win.  Rounds go on
until every coordinate is filled, at the latest by the rounds that fill one each.
Two sketches agree in a share of coordinates close to the similarity of the sets.

Documents that agree in a band of coordinates are candidates, and each link is
confirmed on the full sets.  A large group of copies is not compared pair by pair.
One of its documents leads it and meets all others.  If that leaves up to ``TOGETHER``
documents undecided, one task compares them.  In a larger group, two documents that are linked
although the leader does not link both must differ from it in the same shingles, and
in enough of them that one is among the rarer half of either's differences.  Only
documents that meet in such a shingle are looked at further, again with a leader.  What
``LEADER_ROUNDS`` rounds leave over are documents that share a passage but little else;
they are compared in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.llm.bytetext import SPACE, Texts, by_slice, mix, texts_of
from subledger.llm.common import saved, whole_texts
from subledger.llm.components import components

COORDINATES = 252
_EMPTY = np.uint64(2**64 - 1)
_LOW = np.uint64(2**32 - 1)
TOGETHER = 256  # documents whose full sets one task may hold
LEADER_ROUNDS = 3
NO_ID = -(1 << 63)  # stands for a missing doc_id


def band_rows(least_percent: int, miss: float = 1e-5) -> int:
    """Most coordinates per band that miss a pair at the threshold with a
    probability of at most ``miss``."""
    s = least_percent / 100
    fits = [r for r in range(1, 33) if (1 - s**r) ** (COORDINATES // r) <= miss]
    return max(fits, default=1)


def shingle_sets(texts: Texts, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; A-Z count as a-z.  A text with
    fewer words than a shingle has one shingle, a text without words none."""
    texts = texts.lower()
    start, end, owner = texts.words(~SPACE)
    hashes = texts.hashes(start, end)
    count = np.bincount(owner, minlength=len(texts))
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    total = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        total += hashes[k : k + len(total)] * factors[k]
    total = mix(total)
    first = np.cumsum(count) - count
    out = []
    for at, n in zip(first.tolist(), count.tolist()):
        if n >= words:
            out.append(np.unique(total[at : at + n - words + 1]))
        elif n:
            out.append(mix((hashes[at : at + n] * factors[:n]).sum(keepdims=True) + np.uint64(n)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of coordinates per set; an empty set leaves them all empty."""
    t = COORDINATES
    out = np.full((len(sets), t), _EMPTY)
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * t):
        if not len(items):
            break
        hashes = mix(items ^ mix(np.array([turn + 1], np.uint64)))
        place = ((hashes >> np.uint64(32)) * np.uint64(t) >> np.uint64(32)).astype(np.int64) if turn < t else turn - t
        np.minimum.at(out.reshape(-1), owner * t + place, np.uint64(turn << 32) | (hashes & _LOW))
        open_ = (out == _EMPTY).any(axis=1)[owner]
        if not open_.all():
            items, owner = items[open_], owner[open_]
    return out


def _profiles(docs: DataFrame, words: int, rows: int) -> DataFrame:
    """Per document: size of its set, the SHA-256 digest of the set, and its bands."""
    bands = COORDINATES // rows
    factors = mix(np.arange(100, 100 + rows, dtype=np.uint64)) | np.uint64(1)
    kind = pa.list_(pa.int64())

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(texts_of(batch["text"]), words)
        sketch = sketches(sets)[:, : bands * rows].reshape(len(sets), bands, rows)
        keys = mix((sketch * factors).sum(axis=2) ^ mix(np.arange(1, bands + 1, dtype=np.uint64))).view(np.int64)
        full = np.array([len(s) for s in sets], np.int64)
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum((full > 0) * bands)]), pa.int32()), pa.array(keys[full > 0].reshape(-1))
        )
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(full), pa.array([hashlib.sha256(s).digest() for s in sets], pa.binary()), lists.cast(kind)],
            ["doc_id", "n_shingles", "digest", "bands"],
        )

    schema = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>"
    return docs.mapInArrow(by_slice(work), schema)


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(texts_of(batch["text"]), words)
        bounds = pa.array(np.concatenate([[0], np.cumsum([len(s) for s in sets])]), pa.int32())
        lists = pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(sets).view(np.int64)))
        return pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc", "shingles"])

    return docs.mapInArrow(by_slice(work), "doc bigint, shingles array<bigint>")


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (doc, leader) with their shingles ``x`` and ``y``."""
    left = sets.select("doc", F.col("shingles").alias("x"))
    right = sets.select(F.col("doc").alias("leader"), F.col("shingles").alias("y"))
    return pairs.join(left, "doc").join(right, "leader")


def _components(nodes: DataFrame, labels: DataFrame | None) -> DataFrame:
    """``nodes`` with the component of each ``doc``; without links, a document is its own."""
    if labels is None:
        return nodes.withColumn("component", F.col("doc"))
    found = nodes.join(labels.withColumnRenamed("node", "doc"), "doc", "left")
    return found.withColumn("component", F.coalesce("component", "doc"))


def _stars(labels: DataFrame) -> DataFrame:
    """The fewest links that connect the components of ``labels``: a, b."""
    return labels.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))


def _links_within(least_percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Tie all linked documents of one small group together: a, b."""

    def work(group: pd.DataFrame) -> pd.DataFrame:
        docs, sizes = group["doc"].to_numpy(), group["shingles"].map(len).to_numpy()
        owner = np.repeat(np.arange(len(docs)), sizes)
        _, number, times = np.unique(np.concatenate(group["shingles"].to_list()), return_inverse=True, return_counts=True)
        column = np.cumsum(times > 1)[number] - 1
        shared = times[number] > 1
        order = np.argsort(column[shared], kind="stable")
        owner, column = owner[shared][order], column[shared][order]
        common = np.zeros((len(docs), len(docs)))
        for at in range(0, int(column.max(initial=-1)) + 1, 4096):
            a, b = np.searchsorted(column, [at, at + 4096])
            has = np.zeros((len(docs), 4096), np.float32)
            has[owner[a:b], column[a:b] - at] = 1
            common += has @ has.T
        linked = 100 * common >= least_percent * (sizes[:, None] + sizes - common)
        np.fill_diagonal(linked, True)
        first, before = np.arange(len(docs)), None
        while before is None or (first != before).any():
            before, first = first, np.where(linked, first, len(docs)).min(axis=1)
        tied = first != np.arange(len(docs))
        return pd.DataFrame({"a": docs[tied], "b": docs[first[tied]]})

    return work


def _undecided(checked: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """Where documents that met a leader may still meet each other: in shingles by which
    both differ from it.

    Let two sets x and y have at most ``c * (|x| + |y|)`` differences if they are linked,
    and let ``d`` be the number of differences between x and the leader's set z.  If x is
    linked to some y that z is not linked to, they share more than ``(d - c * (|x| -
    |z|)) / 2`` of their differences from z.  So one of these is among the first ``reach``
    of x, whatever the order; rare ones come first.  Documents search by those, and are
    found by all their differences unless the leader is linked to them."""
    c = (100 - least_percent) / (100 + least_percent)
    both = _with_sets(checked, sets).withColumn("d", F.size("x") + F.size("y") - 2 * F.col("common"))
    reach = F.col("d") - F.floor((F.col("d") - c * (F.size("x") - F.size("y"))) / 2 - 1e-6)
    differences = F.concat(F.array_except("x", "y"), F.array_except("y", "x"))
    found = both.select("group", "doc", "weight", "linked", "d", reach.alias("reach"), differences.alias("differences"))
    found = saved(found, "differences")
    each = found.select("group", "doc", F.explode("differences").alias("shingle"))
    common = saved(each.groupBy("group", "shingle").agg(F.count("*").alias("times")).where("times > 1"), "common_differences")
    mine = Window.partitionBy("group", "doc")
    shared = each.join(common, ["group", "shingle"]).select(
        "*", F.count("*").over(mine).alias("shared"), F.row_number().over(mine.orderBy("times", "shingle")).alias("place")
    )
    shared = shared.join(found.drop("differences"), ["group", "doc"])
    # differences that no other document has come before all shared ones
    shared = saved(shared.withColumn("seeks", F.col("d") - F.col("shared") + F.col("place") <= F.col("reach")), "shared_differences")
    # two documents that the leader is not linked to search for each other both
    sought = shared.where("seeks AND linked").select("group", "shingle").distinct()
    held = shared.where("NOT seeks AND NOT linked").join(sought, ["group", "shingle"], "left_semi")
    shared = shared.where("seeks").unionByName(held)
    return shared.select(F.xxhash64("group", "shingle").alias("bucket"), "group", "doc", "weight", "seeks")


def _links(placed: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame | None:
    """Enough links (a, b) to connect all linked documents that share a bucket.

    ``placed``: bucket, group (buckets of one group may have a common leader), doc,
    weight (the heaviest leads) and seeks; only pairs with a seeking document count."""
    links, labels, left = None, None, LEADER_ROUNDS
    while True:
        now = saved(_components(placed, labels), "bucket_components")
        rank = F.struct("seeks", "weight", (-F.col("doc")).alias("first"))
        led = now.groupBy("bucket").agg(
            F.min("component").alias("lo"), F.max("component").alias("hi"), F.max_by("doc", rank).alias("leader"), F.count_if("seeks").alias("seeking")
        )
        led = saved(led.where("lo != hi AND seeking > 0").select("bucket", "leader", "seeking"), "leaders")
        if led.isEmpty():
            return links
        met = now.join(led, "bucket").where("doc != leader").withColumn("group", F.xxhash64("group", "leader"))
        met = met.groupBy("group", "doc", "leader").agg(F.first("weight").alias("weight"), F.max(F.col("seeking") > 1).alias("more"))
        both = _with_sets(met, sets).withColumn("common", F.size(F.array_intersect("x", "y")).cast("bigint"))
        linked = 100 * F.col("common") >= least_percent * (F.size("x") + F.size("y") - F.col("common"))
        checked = saved(both.select(*met.columns, "common", linked.alias("linked")), "checked_pairs")
        found = checked.where("linked").select(F.col("doc").alias("a"), F.col("leader").alias("b"))
        links = found if links is None else links.unionByName(found)
        labels = saved(components(links), "components")
        links = _stars(labels)
        # groups in which no leader has connected all documents
        rest = _components(checked.where("more"), labels)
        split = rest.groupBy("group").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("size")).where("lo != hi")
        rest = saved(rest.drop("component").join(saved(split.select("group", "size"), "split_groups"), "group"), "undecided")
        left -= 1
        now = rest if left == 0 else rest.where(F.col("size") <= TOGETHER)
        # a group that is too large for one task is dealt into parts, and each pair of parts is a task
        parts = F.when(F.col("size") <= TOGETHER, 1).otherwise(F.ceil(F.col("size") * 2 / TOGETHER))
        now = now.withColumn("part", F.pmod(F.xxhash64("doc"), parts)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
        now = now.select("group", F.least("part", "other").alias("lo"), F.greatest("part", "other").alias("hi"), "doc")
        now = now.join(sets.select("doc", "shingles"), "doc").groupBy("group", "lo", "hi")
        links = links.unionByName(saved(now.applyInPandas(_links_within(least_percent), "a bigint, b bigint"), "group_links"))
        if left == 0:
            return links
        rest = rest.where(F.col("size") > TOGETHER)
        if rest.isEmpty():
            return links
        labels = saved(components(links), "components")
        links = _stars(labels)
        # from here on only these documents meet
        ids = rest.select(F.explode(F.array("doc", "leader")).alias("doc")).distinct()
        sets = saved(sets.join(ids, "doc", "left_semi"), "undecided_sets")
        placed = _undecided(rest, sets, least_percent)


def near_duplicates(docs: DataFrame, words: int = 5, least_percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have ``100 * intersection >= least_percent
    * union`` and number the connected components.

    Returns a row per row of ``docs``: doc_id, n_shingles, component_id (smallest
    doc_id reachable), kept (doc_id = component_id).  Null, empty and blank texts
    are linked with nothing.  Rows that share a doc_id are one document, with all
    the links of its texts; so are rows without one.
    """
    texts = whole_texts(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    profile = saved(_profiles(texts, words, band_rows(least_percent)), "sketches")

    # documents with equal sets are linked; one of them stands for all
    same = profile.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    same = saved(same.where("copies > 1").drop("copies"), "equal_sets")
    members = profile.select("doc_id", "n_shingles", "digest").join(same, "digest", "left")
    members = saved(members.select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")), "set_members")
    copies = members.where("doc_id != first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))

    alone = profile.join(same, "digest", "left").where("first_id IS NULL OR doc_id = first_id")
    bucket = Window.partitionBy("bucket")
    placed = alone.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("doc")).select(
        "*", F.min("doc").over(bucket).alias("lo"), F.max("doc").over(bucket).alias("hi"), F.count("*").over(bucket).alias("size")
    )
    placed = saved(placed.where("lo != hi").select("bucket", "doc", "size").distinct(), "bucket_members")
    weights = saved(placed.groupBy("doc").agg(F.sum("size").alias("weight")), "candidate_ids")
    placed = placed.join(weights, "doc").select("bucket", F.lit(0).cast("bigint").alias("group"), "doc", "weight", F.lit(True).alias("seeks"))
    sets = saved(_full_sets(texts.join(weights.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi"), words), "full_sets")
    links = _links(placed, sets, least_percent)

    edges = copies if links is None else links.unionByName(copies)
    groups = saved(components(edges), "components").select(F.col("node").alias("doc_id"), F.col("component").alias("component_id"))
    result = members.join(groups, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return result.select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"),
        "n_shingles",
        F.nullif("component_id", F.lit(NO_ID)).alias("component_id"),
        (F.col("doc_id") == F.col("component_id")).alias("kept"),
    )
