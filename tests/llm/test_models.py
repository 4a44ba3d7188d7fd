"""Learned operators: held-out accuracy, and defined results for odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from subledger.llm import language, mixing, quality, toxicity
from subledger.llm.common import held_out

ODD = [(None, None, None, None), (9001, "", None, None), (9002, "  \n", "en", "1"), (9003, "123 %%", None, "0"), (9004, "Ωμέγα 中文", None, None), (9005, "word " * 50_000, "en", "1")]
SCHEMA = "doc_id long, text string, lang string, label string"


@pytest.fixture(scope="module")
def docs(spark):
    """Invented prose: two made-up languages, and made-up insults in texts labelled 1."""
    rng = random.Random(5)
    stems = {"en": "the and ing tion er on at".split(), "de": "sch ung ein keit ver ich zu".split()}
    rows = []
    for i in range(900):
        lang = rng.choice(["en", "en", "de"])
        words = ["".join(rng.choices(stems[lang], k=rng.randrange(1, 4))) for _ in range(rng.randrange(20, 90))]
        toxic = rng.random() < 0.25
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["grubnork", "flomwit"]))
        rows.append((i, " ".join(words) + ".", lang, str(int(toxic))))
    return spark.createDataFrame(rows + ODD, SCHEMA).withColumn("score", F.lit("clash")).cache()


def test_languages_of_held_out_texts(docs):
    found = language.identify(docs, language.train(docs)).join(docs.select("doc_id", "lang", "text"), "doc_id")
    rows = found.where(held_out() & (F.col("doc_id") < 9000)).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98
    odd = {r.doc_id: r for r in found.where("doc_id >= 9000").collect()}
    assert [odd[i].lang_pred for i in (9001, 9002, 9003)] == ["und"] * 3
    assert odd[9004].lang_pred in ("en", "de") and all(0 <= r.score <= 1 for r in odd.values())


def test_suffix_automaton_accepts_exactly_the_substrings():
    text = [random.Random(2).randrange(3) for _ in range(40)]
    moves = language.suffix_automaton(text)
    subs = {tuple(text[a:b]) for a in range(40) for b in range(a, 41)}

    def accepts(word):
        state = 0
        for symbol in word:
            state = moves[state].get(symbol)
            if state is None:
                return False
        return True

    assert all(accepts(s) for s in subs)
    assert not any(accepts(s + (x,)) for s in subs for x in range(3) if s + (x,) not in subs)


def test_toxic_spans_of_held_out_texts(docs):
    model = toxicity.train(docs, docs.select("doc_id", "label"))
    tagged = toxicity.tag_rows(docs.drop("score"), model).select("doc.*", "score", "spans")
    rows = tagged.where(held_out() | F.col("doc_id").isNull() | (F.col("doc_id") > 9000)).collect()
    for r in rows:
        if r.doc_id is not None and r.doc_id < 9000:
            assert (r.score >= 0.5) == (r.label == "1")
            words = [r.text[s.start : s.end] for s in r.spans]
            assert words == [w for w in r.text.rstrip(".").split() if w in ("grubnork", "flomwit")]
        else:
            assert 0 <= r.score <= 0.5 and r.spans == []


def test_chain_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    evidence, move = rng.normal(size=6), np.exp(rng.normal(size=(2, 2)))
    got, moves = toxicity.forward_backward(evidence, np.array([0, 2]), np.array([2, 4]), move)
    want, pairs = np.zeros(6), np.zeros((2, 2))
    for a, b in [(0, 2), (2, 6)]:
        weights, total = [], 0
        for bits in np.ndindex(*(2,) * (b - a)):
            w = np.exp(sum(evidence[a + i] for i, x in enumerate(bits) if x)) * np.prod([move[x, y] for x, y in zip(bits, bits[1:])])
            weights.append((bits, w))
            total += w
        for bits, w in weights:
            want[a:b] += np.array(bits) * w / total
            for x, y in zip(bits, bits[1:]):
                pairs[x, y] += w / total
    assert np.allclose(got, want) and np.allclose(moves, pairs)


def test_quality_learns_and_scores_odd_rows(docs):
    labels = docs.select("doc_id", (F.col("lang") == "de").cast("int").alias("label"))
    rows = quality.score_quality(docs, quality.train(docs, labels)).join(docs.select("doc_id", "lang"), "doc_id").where(held_out()).collect()
    assert np.mean([(r.score >= 0.5) == (r.lang == "de") for r in rows if r.doc_id < 9000]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_mixing_reaches_the_target_shares(docs):
    model = mixing.train(docs)
    classified = mixing.classify(docs, model)
    mix = mixing.fit(classified, model.classes, {"en": 0.5, "de": 0.5})
    assert mix.missed <= 1e-3
    rows = mixing.mixed(classified, mix).select("doc.doc_id", "tokens", "domain", "rate", "copies").collect()
    assert len(rows) == docs.count() and all(r.rate >= 0 for r in rows)
    whole = sum(r.tokens for r in rows)
    for name in ("en", "de"):
        assert abs(sum(r.tokens * r.rate for r in rows if r.domain == name) / whole - 0.5) < 0.02
    assert mixing.mix_documents(docs, {"en": 0.5, "de": 0.5}).columns == docs.columns
