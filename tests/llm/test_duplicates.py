"""Exact and near deduplication against plain Python over small invented texts."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from subledger.llm import exact, near
from subledger.llm.components import components

COLUMNS = "doc_id long, text string, size string, component string"  # two names that the operators use as well


@pytest.mark.parametrize("hashes", [None, 7])
def test_equal_texts_follow_the_rule(spark, monkeypatch, hashes):
    if hashes:  # different blocks then share a hash
        monkeypatch.setattr(exact, "_hash", lambda by: F.pmod(F.xxhash64(*by), F.lit(hashes)))
    monkeypatch.setattr(exact, "BLOCK", 8)  # so that short texts go through several levels of names
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab é\n") for _ in range(rng.choice([0, 3, 9, 40, 70]))) for _ in range(60)]
    texts += [None, "", " \t", "ab" * 30, "ab " * 30, "ab" * 29 + "ba", "b" + "ab" * 29 + "a"] + texts[:20]
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in exact.equal_texts(spark.createDataFrame(rows, COLUMNS)).collect()}
    groups: dict[str, list] = {}
    for i, t, *_ in rows:
        groups.setdefault(re.sub("[ \t-\r]", "", t or ""), []).append((-len(t or ""), i))
    for norm, members in groups.items():
        for _, i in members:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(members)[1], len(members), i == min(members)[1])
            assert got[i].text_sha256 == hashlib.sha256(norm.encode()).hexdigest()
    kept = exact.distinct_texts(spark.createDataFrame(rows, COLUMNS))
    assert kept.columns == ["doc_id", "text", "size", "component"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(m)[1] for m in groups.values())


def test_repeated_rows_and_missing_ids_keep_one(spark):
    rows = [(1, "a b", "x", "y")] * 3 + [(None, "a b", "x", "y"), (None, "c", "x", "y"), (2, "c", "x", "y")]
    kept = exact.distinct_texts(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, "a b"), (2, "c")]


def _brute(texts, words, percent):
    sets = {}
    for i, t in texts:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, words, percent):
    rng = random.Random(words)
    base = [[rng.choice("alpha beta gamma delta epsilon zeta eta".split()) + str(rng.randrange(40)) for _ in range(n)] for n in (30, 80, 200)]
    texts = [None, "", "  ", "One two", "one TWO", "one"]
    for words_ in base:
        for _ in range(25):
            copy = list(words_)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(999)}"
            texts.append(" ".join(copy))
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    got = near.near_duplicates(spark.createDataFrame(rows, COLUMNS), words, percent).collect()
    want = _brute(list(enumerate(texts)), words, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


@pytest.mark.parametrize("together", [4, 256])
def test_a_large_group_of_near_copies(spark, monkeypatch, together):
    monkeypatch.setattr(near, "TOGETHER", together)
    # copies of one text at all distances from it, some of them copied again, so that many
    # are linked only to each other
    rng = random.Random(8)
    first = [f"w{i}" for i in range(120)]
    copies = [first]
    for _ in range(260):
        copy = list(rng.choice(copies) if rng.random() < 0.3 else first)
        for _ in range(rng.randrange(9)):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randrange(2)] = [f"new{rng.randrange(10**6)}"] * rng.randrange(2)
        copies.append(copy)
    rows = [(i, " ".join(c), "x", "y") for i, c in enumerate(copies)]
    got = near.near_duplicates(spark.createDataFrame(rows, COLUMNS), 3, 85).collect()
    want = _brute([r[:2] for r in rows], 3, 85)
    assert len({c for _, c in want.values()}) > 20
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_full_sets_are_made_once_and_rows_of_one_id_keep_all_links(spark, monkeypatch):
    made, full_sets = [], near._full_sets
    monkeypatch.setattr(near, "_full_sets", lambda *args: made.append(1) or full_sets(*args))
    words = [f"w{i}" for i in range(100)]
    rows = [(1, "one text of its own"), (5, "one text of its own"), (5, " ".join(words)), (7, " ".join([*words, "more"]))]
    got = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (5, 1), (5, 1), (7, 1)]
    assert len(made) == 1


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}
