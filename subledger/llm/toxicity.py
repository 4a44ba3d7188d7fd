"""Finding toxic spans with a linear-chain conditional random field.

Every word is tagged toxic or not.  Its evidence comes from the word itself, its
stem (beginnings of several lengths) and its ending; the chain lets neighbours
support each other.
Forward-backward marginals give each word's probability; they add up to a score
of the document and to the offending offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subledger.llm.bytetext import LETTER, Texts, by_slice, texts_of
from subledger.llm.common import fit_sample

_TAGS = "score double, spans array<struct<start: bigint, end: bigint, score: double>>"
_STOP = np.zeros(256, bool)
_STOP[list(b".!?\n")] = True
STEMS = (5, 6, 7)  # bytes


@dataclass
class Chains:
    """Words of many texts, in chains that follow sentences."""

    start: np.ndarray  # bytes of each word
    end: np.ndarray
    text: np.ndarray  # text of each word
    features: np.ndarray  # hashes, features x words; the last is the ending
    begin: np.ndarray  # first word of each chain
    length: np.ndarray


def chains_of(texts: Texts) -> Chains:
    texts = texts.lower()
    start, end, owner = texts.words(LETTER)
    parts = [(start, end), *((start, np.minimum(start + n, end)) for n in STEMS), (np.maximum(end - 4, start), end)]
    features = np.stack([texts.hashes(*part) ^ np.uint64(kind << 40) for kind, part in enumerate(parts)])
    stops = np.concatenate([[0], np.cumsum(_STOP[texts.data])])[start]
    opens = np.ones(len(start), bool)
    opens[1:] = (stops[1:] != stops[:-1]) | (owner[1:] != owner[:-1])
    begin = np.flatnonzero(opens)
    return Chains(start, end, owner, features, begin, np.diff([*begin, len(start)]))


def chains_of_all(texts: list[str], block: int = 256) -> Chains:
    """The chains of many texts, a block at a time to save memory."""
    parts, words = [], 0
    for at in range(0, len(texts), block):
        part = chains_of(texts_of(pa.array(texts[at : at + block], pa.string())))
        parts.append((part.start, part.end, part.text + at, part.features, part.begin + words, part.length))
        words += len(part.start)
    return Chains(*(np.concatenate(x, axis=-1) for x in zip(*parts)))


def forward_backward(evidence: np.ndarray, begin: np.ndarray, length: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginal probability of "toxic" per word, and the expected number of each
    move between neighbours.

    ``evidence`` is the log odds that a word itself gives; ``move[a, b]`` the
    weight of going from tag a to tag b.  All chains advance together.
    """
    order = np.argsort(-length, kind="stable")
    begin, length = begin[order], length[order]
    odds = np.exp(np.clip(evidence, -30, 30))
    ahead, behind = np.ones((len(evidence), 2)), np.ones((len(evidence), 2))
    ahead[begin, 1] = odds[begin]
    ahead[begin] /= ahead[begin].sum(axis=1, keepdims=True)
    longest = int(length[0]) if len(length) else 0
    running = np.searchsorted(-length, -np.arange(longest + 1), side="left")  # chains longer than t
    for t in range(1, longest):
        at = begin[: running[t]] + t
        step = ahead[at - 1] @ move
        step[:, 1] *= odds[at]
        ahead[at] = step / step.sum(axis=1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        at = begin[: running[t]] + t
        step = behind[at].copy()
        step[:, 1] *= odds[at]
        step = step @ move.T
        behind[at - 1] = step / step.sum(axis=1, keepdims=True)
    both = ahead * behind
    inner = np.ones(len(evidence), bool)
    inner[begin] = False
    to = np.flatnonzero(inner)
    after = behind[to] * np.stack([np.ones(len(to)), odds[to]], axis=1)
    weight = ((ahead[to - 1] @ move) * after).sum(axis=1)
    return both[:, 1] / both.sum(axis=1), move * (ahead[to - 1].T @ (after / weight[:, None]))


def label_words(chains: Chains, toxic: np.ndarray) -> np.ndarray:
    """Which words are toxic, from document labels alone.

    A word of a toxic document is, if it or one of its stems marks toxic
    documents: at least half of the documents with it are toxic, and a
    likelihood-ratio test, corrected for the number of forms tested, rules out
    that it is spread over toxic and clean documents alike.
    """
    base = toxic.mean() if len(toxic) else 0.0
    if not 0 < base < 1:
        return np.zeros(len(chains.text), bool)
    out = np.zeros(len(chains.text), bool)
    for forms in chains.features[:-1]:
        form, number = np.unique(forms, return_inverse=True)
        pair = np.unique(number * len(toxic) + chains.text)  # each form once per document
        n = np.bincount(pair // len(toxic), minlength=len(form))
        k = np.bincount(pair // len(toxic), toxic[pair % len(toxic)], len(form))
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.nan_to_num(k * np.log(k / (n * base))) + np.nan_to_num((n - k) * np.log((n - k) / (n * (1 - base))))
        marks = (2 * k >= n) & (k > base * n) & (ratio > np.log(100 * len(form)))
        out |= marks[number]
    return out & toxic[chains.text]


@dataclass
class ToxicityModel:
    weights: np.ndarray  # evidence per feature
    bias: float
    move: np.ndarray
    scale: tuple[float, float]  # from summed marginals to a document's log odds
    bits: int

    def tag(self, chains: Chains) -> np.ndarray:
        """Marginal probability of each word."""
        evidence = np.full(len(chains.start), self.bias)
        for feature in chains.features:
            evidence += self.weights[(feature >> np.uint64(64 - self.bits)).astype(np.int64)]
        return forward_backward(evidence, chains.begin, chains.length, self.move)[0]

    def mass(self, texts: int, chains: Chains, marginal: np.ndarray) -> np.ndarray:
        """Toxic evidence of each text; squares keep many faint doubts from adding up."""
        return np.log1p(np.bincount(chains.text, marginal**2, texts))

    def score(self, mass: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.scale[0] * mass + self.scale[1])))


def fit(sample: list[tuple[str, str]], *, bits: int = 18, epochs: int = 12, rate: float = 0.5) -> ToxicityModel:
    """Train on (label, text) pairs, label "1" meaning toxic.

    Words are labelled by ``label_words`` within toxic documents.  Weights follow
    the gradient of the chains' log-likelihood (Adagrad), then the document score
    is calibrated on the same sample.  Without any pair, every text scores 0.
    """
    target = np.array([label == "1" for label, _ in sample], bool)
    if not len(target):
        return ToxicityModel(np.zeros(1 << bits, np.float32), -4.0, np.ones((2, 2)), (0.0, -np.inf), bits)
    chains = chains_of_all([text for _, text in sample])
    gold = label_words(chains, target).astype(float)
    table = np.zeros(1 << bits)
    model = ToxicityModel(table, -4.0, np.ones((2, 2)), (1.0, 0.0), bits)
    seen = (chains.features >> np.uint64(64 - bits)).astype(np.int32)
    rows = np.flatnonzero(np.bincount(seen.ravel(), minlength=1 << bits))
    number = np.zeros(1 << bits, np.int32)
    number[rows] = np.arange(len(rows))
    seen = number[seen]
    weight, pace = np.zeros(len(rows)), np.full(len(rows), 1e-8)
    move, move_pace = np.zeros((2, 2)), np.full((2, 2), 1e-8)
    inner = np.ones(len(gold), bool)
    inner[chains.begin] = False
    to = np.flatnonzero(inner)
    tags = gold.astype(int)
    moves = np.bincount(2 * tags[to - 1] + tags[to], minlength=4).reshape(2, 2)
    for _ in range(epochs if gold.any() else 0):
        p, expected = forward_backward(sum(weight[s] for s in seen) + model.bias, chains.begin, chains.length, np.exp(move))
        step = sum(np.bincount(s, gold - p, len(rows)) for s in seen) - 0.01 * weight
        pace += step**2
        weight += rate * step / np.sqrt(pace)
        step = moves - expected - 0.01 * move
        move_pace += step**2
        move += 0.1 * step / np.sqrt(move_pace)
    table[rows] = weight
    model.weights, model.move = table.astype(np.float32), np.exp(move)
    model.scale = _calibrate(model.mass(len(target), chains, model.tag(chains)), target)
    return model


def _calibrate(mass: np.ndarray, target: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the document label on its toxic evidence."""
    x, w = np.stack([mass, np.ones(len(mass))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        w += np.clip(np.linalg.solve(curve, x.T @ (target - p) - 0.1 * w), -2, 2)
    return float(max(w[0], 0.0)), float(w[1])


def train(docs: DataFrame, labels: DataFrame, rows: int = 2000) -> ToxicityModel:
    """Learn from about ``rows`` labelled documents.  ``labels``: doc_id and label (1:
    toxic)."""
    return fit(fit_sample(docs, labels, rows))


def tag_rows(docs: DataFrame, model: ToxicityModel, span_at: float = 0.5) -> DataFrame:
    """Score the whole text of every row of ``docs``.

    Returns the row as ``doc``, with score (0 to 1) and spans: its words with a
    marginal of ``span_at`` or more, as (start, end, score) in characters.  A text
    without words, or null, has the score of no evidence.
    """
    schema = T.StructType([T.StructField("doc", docs.schema), *T.StructType.fromDDL(_TAGS).fields])
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = texts_of(batch["text"])
        chains = chains_of(texts)
        marginal = model.tag(chains)
        spans: list[list] = [[] for _ in range(len(texts))]
        hit = np.flatnonzero(marginal >= span_at)
        if len(hit):
            owner = chains.text[hit]
            chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])  # characters before each byte
            start, end = (chars[x[hit]] - chars[texts.bounds[owner]] for x in (chains.start, chains.end))
            for text, a, b, p in zip(owner.tolist(), start.tolist(), end.tolist(), marginal[hit].tolist()):
                spans[text].append({"start": a, "end": b, "score": p})
        score = model.score(model.mass(len(texts), chains, marginal))
        return pa.RecordBatch.from_arrays([batch["doc"], pa.array(score), pa.array(spans, span)], ["doc", "score", "spans"])

    whole = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    return whole.mapInArrow(by_slice(work), schema)
