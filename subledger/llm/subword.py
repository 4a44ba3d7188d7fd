"""A text classifier on learned subword embeddings.

Words and byte n-grams are hashed to rows of an embedding table; a word that
repeats the one before it counts as one more, special word.  A text is the mean of its rows, and a softmax layer turns the mean into class probabilities.
Both layers are trained by stochastic gradient descent in numpy.  As the layers
are linear, a trained model is stored as one table of class scores per feature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from subledger.llm.bytetext import SPACE, Texts

GRAMS = (3, 4)


def _features(texts: Texts, bits: int):
    """Positions and table rows of all features, one kind after the other."""
    start, end, owner = texts.words(~SPACE)
    words = texts.hashes(start, end)
    yield start, (words >> np.uint64(64 - bits)).astype(np.int64)
    again = start[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])]
    yield again, np.zeros(len(again), np.int64)
    for n in GRAMS:
        hashes, valid = texts.gram_hashes(n)
        at = np.flatnonzero(valid)
        yield at, (hashes[at] >> np.uint64(64 - bits)).astype(np.int64)


@dataclass
class SubwordModel:
    classes: list[str]
    scores: np.ndarray  # features x classes
    bias: np.ndarray
    bits: int

    def predict(self, texts: Texts) -> np.ndarray:
        """Class probabilities of each text; those of an empty one follow the bias."""
        total, count = np.zeros((len(texts), len(self.classes))), np.zeros(len(texts))
        for at, row in _features(texts, self.bits):
            count += np.diff(np.searchsorted(at, texts.bounds))
            for k in range(len(self.classes)):
                total[:, k] += texts.sums(at, self.scores[k][row])
        return softmax(total / np.maximum(count, 1)[:, None] + self.bias)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True, initial=-np.inf))
    return e / e.sum(axis=-1, keepdims=True)


def fit(sample: list[tuple[str, str]], *, bits: int = 17, width: int = 8, epochs: int = 6, rate: float = 0.5, seed: int = 0) -> SubwordModel:
    """Train on (label, text) pairs; texts without a feature are left out.  Without any
    pair the model knows no class."""
    classes = sorted({label for label, _ in sample})
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / width, 1 / width, (1 << bits, width)).astype(np.float32)
    weights, bias = np.zeros((width, len(classes)), np.float32), np.zeros(len(classes), np.float32)
    rows = []
    for label, text in sample:
        raw = np.frombuffer(text.encode(), np.uint8)
        found = np.concatenate([r for _, r in _features(Texts(raw, np.array([0, len(raw)])), bits)])
        if len(found):
            row, times = np.unique(found, return_counts=True)
            rows.append((classes.index(label), row.astype(np.int32), (times / times.sum()).astype(np.float32)))
    steps, step = epochs * len(rows), 0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)).tolist():
            target, row, share = rows[i]
            vectors = table[row]
            mean = share @ vectors
            error = -softmax(mean @ weights + bias)
            error[target] += 1
            pace = np.float32(rate * (1 - step / steps))
            # a feature's gradient is scaled by its share of the text; the factor undoes the long mean
            table[row] = vectors + (pace * 20 * share)[:, None] * (weights @ error)
            weights += pace * np.outer(mean, error)
            bias += pace * np.float32(0.02) * error
            step += 1
    return SubwordModel(classes, np.ascontiguousarray((table @ weights).T), bias.astype(np.float64), bits)
