"""The manifest against hashing whole trees in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from subledger.llm import manifest


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row):
    parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row]
    return _hash("".join(parts))


def _proofs(nodes):
    """Root, and for each node the hashes beside its way up, level by level."""
    at, beside = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            first = i - i % 3
            beside[leaf].append((nodes[first:i], nodes[i + 1 : first + 3]))
        nodes = [_hash("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        at = [i // 3 for i in at]
    return nodes[0], beside


def _expected(rows):
    """doc_id -> leaf, subroot, root, hash of the proof, and the way up."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        mine = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0], _leaf(r)))
        trees.append((mine, *_proofs([_leaf(r) for r in mine])))
    root, upper = _proofs([t[1] for t in trees])
    out = []
    for (mine, subroot, beside), top in zip(trees, upper):
        for row, path in zip(mine, beside):
            path = path + top
            out.append((row, _leaf(row), subroot, root, _hash("".join(h for a, b in path for h in a + b)), path))
    return out


@pytest.mark.parametrize("levels", [1, 6])
def test_proofs_match_whole_trees(spark, levels):
    sizes = {"big": 100, "three": 3, "one": 1, "ten": 10, "é": 4, None: 2, "": 28}
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            n += 1
            rows.append((n * 7 % 1000, source, None if n % 5 == 0 else "en", None if n % 4 == 0 else n, None if n % 6 == 0 else f"tëxt\n{n % 9}"))
    rows += [rows[0], (None, "ten", None, None, None), (5000, "big", "de", 2, "")]  # a repeated row and a row without an id
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    changed = F.replace("text", F.lit("\n"), F.lit(""))
    docs = docs.withColumn("suspect_leaf", manifest.leaf_hash(["doc_id", "source", "lang", "n_chars", changed])).withColumn("tree", F.lit(1))
    got = sorted((str(tuple(r)) for r in manifest.manifest(docs.repartition(5), levels).collect()))
    want = []
    for row, leaf, subroot, root, proof, path in _expected(rows):
        node = _leaf((*row[:4], None if row[4] is None else row[4].replace("\n", "")))
        for before, after in path:
            node = _hash("".join([*before, node, *after]))
        want.append(str((row[0], row[1], leaf, subroot, root, proof, node, node == root)))
    assert got == sorted(want)


def test_small_tables(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    assert manifest.manifest(spark.createDataFrame([], schema)).count() == 0
    only = manifest.manifest(spark.createDataFrame([(1, None, None, None, None)], schema)).first()
    assert only.leaf == only.subroot == only.root and only.proof_sha256 == _hash("") and only.verified
