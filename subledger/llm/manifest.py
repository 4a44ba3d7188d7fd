"""Merkle manifest of a dataset, by butterfly exchange.

Rows are leaves.  The leaves of one source form a tree in which every ``FAN``
neighbours have one parent, and the roots of all sources form one more tree.

A tree is cut into blocks of neighbouring leaves, and each block is hashed by one
task.  Blocks then swap roots round by round: in each round
a block asks its aligned group of ``FAN`` subtrees for the two roots that it lacks
and hashes the parent itself.  All blocks below a parent do the same work, but
after the last round every block holds the tree's root and all hashes that prove
it, so nothing has to be sent down again.
"""

from __future__ import annotations

import hashlib
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.llm.common import saved
from subledger.operators.keys import sequential_ids

FAN = 3
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# the hashes beside a node on each level of its way up: those before it, and those behind it
_PATH = "array<struct<before string, after string>>"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_hash(values: list[Column | str]) -> Column:
    """SHA-256 over the values' text, each with its length in bytes before it; ``-``
    stands for null, so that it differs from an empty text."""
    parts = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _levels(nodes: list[str], least: int) -> list[list[str]]:
    """A block's nodes level by level, up to one node, with at least ``least`` levels
    of parents."""
    levels = [nodes]
    while len(levels[-1]) > 1 or len(levels) <= least:
        last = levels[-1]
        levels.append([_hash("".join(last[i : i + FAN])) for i in range(0, len(last), FAN)])
    return levels


def exchange(blocks: DataFrame) -> DataFrame:
    """Swap roots within every tree until each block knows the root.

    ``blocks``: tree, place (from 0, without gaps), blocks (their number in the
    tree), node.  Returns tree, place, root and path, the hashes beside the block's
    ancestors from the lowest level up.
    """
    state = saved(blocks.withColumn("path", F.array().cast(_PATH)), "exchange_round")
    most = state.agg(F.max("blocks")).first()[0] or 1
    width = 1  # blocks below each of the nodes that are swapped
    while width < most:
        own, nodes = F.floor(F.col("place") / width), F.ceil(F.col("blocks") / width)
        first = own - own % FAN
        group = F.sequence(first, F.least(first + FAN - 1, nodes - 1))
        # every block of a subtree holds its root; requests are spread over those that exist
        start = F.col("peer") * width
        asked = state.withColumn("peer", F.explode(group)).withColumn("own", own)
        asked = asked.withColumn("ask", start + (F.col("place") % width) % F.least(F.lit(width), F.col("blocks") - start))
        held = state.select("tree", F.col("place").alias("ask"), F.col("node").alias("peer_node"))
        got = asked.select("tree", "place", "own", "peer", "ask").join(held, ["tree", "ask"])
        met = got.groupBy("tree", "place", "own").agg(F.sort_array(F.collect_list(F.struct("peer", "peer_node"))).alias("peers"))

        def side(keep) -> Column:
            return F.array_join(F.transform(F.filter("peers", keep), lambda p: p["peer_node"]), "")

        level = F.struct(side(lambda p: p["peer"] < F.col("own")).alias("before"), side(lambda p: p["peer"] > F.col("own")).alias("after"))
        met = met.select("tree", "place", F.sha2(side(lambda p: F.lit(True)), 256).alias("parent"), level.alias("level"))
        swapped = state.where(F.col("blocks") > width).join(met, ["tree", "place"])
        swapped = swapped.select("tree", "place", "blocks", F.col("parent").alias("node"), F.concat("path", F.array("level")).alias("path"))
        state = saved(swapped.unionByName(state.where(F.col("blocks") <= width)), "exchange_round")
        width *= FAN
    return state.select("tree", "place", F.col("node").alias("root"), "path")


def _fold(node: str, path: list[tuple[str, str]]) -> str:
    for before, after in path:
        node = _hash(before + node + after)
    return node


def manifest(docs: DataFrame, block_levels: int = 6) -> DataFrame:
    """Prove every row of ``docs`` (doc_id, source, lang, n_chars, text).

    Returns a row per row: doc_id, source, leaf, subroot (of its source), root,
    proof_sha256 (hash over all hashes beside its way to the root), folded_root (the
    root that follows from the row's suspect leaf and the proof) and verified (whether
    that is the root).

    ``docs`` may hold a column ``suspect_leaf``, the leaf hash of a row as another
    copy of the data has it; without it a row is compared with itself.  Null values
    have a hash of their own.  Sources are ordered bytewise, null first; leaves by
    doc_id, and rows that share one by their hash, so repeated rows all have a place.
    A block has ``FAN ** block_levels`` leaves.
    """
    leaf = leaf_hash(list(LEAF_COLUMNS))
    other = F.col("suspect_leaf") if "suspect_leaf" in docs.columns else leaf
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "source", leaf.alias("leaf"), other.alias("suspect"))
    rows = sequential_ids(rows, ["source", "doc_id", "leaf"], "nth")

    sources = rows.groupBy("source").agg(F.min("nth").alias("first"), F.count("*").alias("leaves"))
    sources = saved(sequential_ids(sources, ["source"], "tree"), "manifest_sources")
    size = FAN**block_levels
    here = rows.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    here = here.withColumn("place", F.floor((F.col("nth") - F.col("first")) / size))
    here = saved(here.select("tree", "place", "nth", "leaves", "doc_id", "leaf", "suspect"), "manifest_leaves")

    def levels(block: pd.DataFrame) -> list[list[str]]:
        return _levels(block["leaf"].to_list(), 0 if block["leaves"].iloc[0] <= size else block_levels)

    def block_root(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        leaves = int(block["leaves"].iloc[0])
        top = levels(block.sort_values("nth"))[-1][0]
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "blocks": [-(-leaves // size)], "node": [top]})

    roots = here.select("tree", "place", "nth", "leaves", "leaf").groupBy("tree", "place")
    in_source = exchange(roots.applyInPandas(block_root, "tree bigint, place bigint, blocks bigint, node string"))
    in_source = saved(in_source.withColumnRenamed("root", "subroot"), "source_paths")

    total = F.lit(sources.count()).cast("bigint")
    tops = in_source.where("place = 0").select(F.lit(0).cast("bigint").alias("tree"), (F.col("tree") - 1).alias("place"), total.alias("blocks"), F.col("subroot").alias("node"))
    above = exchange(tops).select((F.col("place") + 1).alias("tree"), "root", F.col("path").alias("upper"))
    paths = in_source.join(above, "tree").select("tree", "place", "subroot", "root", F.concat("path", "upper").alias("path"))

    def prove(block: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        block, up = block.sort_values("nth"), known.iloc[0]
        below = levels(block)[:-1]
        upper = [(p["before"], p["after"]) for p in up["path"]]
        proofs, folded = [], []
        for at, suspect in enumerate(block["suspect"]):
            path = []
            for nodes in below:
                first = at - at % FAN
                path.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + FAN])))
                at //= FAN
            path += upper
            proofs.append(_hash("".join(chain.from_iterable(path))))
            folded.append(_fold(suspect, path))
        out = block[["tree", "doc_id", "leaf"]].assign(subroot=up["subroot"], root=up["root"], proof_sha256=proofs, folded_root=folded)
        return out.assign(verified=out["folded_root"] == out["root"])

    proven = here.groupBy("tree", "place").cogroup(paths.groupBy("tree", "place")).applyInPandas(
        prove, "tree bigint, doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    )
    return proven.join(sources.select("tree", "source"), "tree").select(
        "doc_id", "source", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )
