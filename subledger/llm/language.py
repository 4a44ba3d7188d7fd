"""Language identification by cross-parsing.

For each language a suffix automaton holds a sample of labelled text.  A text is
parsed from left to right into the longest phrases that occur in the sample; the
language that needs the fewest phrases, each weighted by what it takes to name a
place in its sample, describes the text best.

The automata are stored as dense tables, and many stretches of text walk through
them side by side.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.llm.bytetext import by_slice
from subledger.llm.common import fit_sample, held_out, whole_texts
from subledger.llm.subword import softmax

GAP, PAD = 0x20, 0  # anything but letters; behind the end.  Letters are their UTF-8 bytes
_LETTER = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
STRETCH = 512  # bytes that are parsed in one go
RUN_UP = 96  # bytes by which a later stretch overlaps the one before, to find its phrases again
UNKNOWN = "und"


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring; state 0 is the start."""
    moves, link, longest = [{}], [-1], [0]
    last = 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        at, last = last, new
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at < 0:
            continue
        target = moves[at][symbol]
        if longest[target] != longest[at] + 1:
            copy = len(moves)
            moves.append(dict(moves[target]))
            link.append(link[target])
            longest.append(longest[at] + 1)
            link[target] = copy
            while at >= 0 and moves[at].get(symbol) == target:
                moves[at][symbol] = copy
                at = link[at]
            target = copy
        link[new] = target
    return moves


@dataclass
class LanguageModel:
    languages: list[str]
    tables: list[np.ndarray]  # per language, next state by state and byte; 0: no such phrase
    costs: np.ndarray  # bits that name a place in each sample

    @staticmethod
    def symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all texts, runs of gaps as one, and the bounds of each text."""
        low = [f" {t.lower()} " for t in texts]  # words at the ends are whole words too
        points = np.frombuffer("".join(low).encode("utf-32-le", "surrogatepass"), np.uint32)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in low])]).astype(np.int64)
        letter = _LETTER[points]
        keep = letter.copy()
        keep[1:] |= letter[:-1]  # of a run of gaps, the first
        keep[bounds[:-1]] = True
        points = np.where(letter, points, GAP)
        width = np.where(keep, 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF), 0)
        found = np.frombuffer(points[keep].astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        return found, np.concatenate([[0], np.cumsum(width)])[bounds]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and confidence of each text."""
        found, bounds = self.symbols(texts)
        sizes = np.diff(bounds)
        step = STRETCH - RUN_UP
        stretches = 1 + np.maximum(0, -(-(sizes - STRETCH) // step))
        owner = np.repeat(np.arange(len(texts)), stretches)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        start = bounds[owner] + nth * step
        first = (nth == 0).astype(np.int32)
        at = start[:, None] + np.arange(STRETCH)
        grid = np.where(at < bounds[owner + 1][:, None], found[np.minimum(at, max(0, len(found) - 1))], PAD) if len(owner) else np.zeros((0, STRETCH), np.uint8)
        grid = np.ascontiguousarray(grid.T).astype(np.int32)
        bits = np.zeros((len(texts), len(self.languages)))
        for k, table in enumerate(self.tables):
            phrases = first.copy()
            flat, width, state = table.ravel(), table.shape[1], np.zeros(len(owner), np.int32)
            for place, symbol in enumerate(grid):
                state = flat[state * width + symbol].astype(np.int32)
                ended = np.flatnonzero(state == 0)
                phrases[ended] += 1 if place >= RUN_UP else first[ended]
                state[ended] = flat[symbol[ended]]  # the next phrase begins with this symbol
            bits[:, k] = np.bincount(owner, phrases, len(texts)) * self.costs[k]
        shares = softmax(-bits * np.log(2) / 4)  # phrases are not independent: temper the odds
        letters = np.concatenate([[0], np.cumsum(found != GAP)])
        known = (letters[bounds[1:]] > letters[bounds[:-1]]) & (len(self.languages) > 0)
        best = shares.argmax(axis=1) if self.languages else np.zeros(len(texts), int)
        return (
            [self.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), known.tolist())],
            np.where(known, shares.max(axis=1, initial=0.0), 0.0),
        )


def fit(sample: list[tuple[str, str]], size: int = 30_000) -> LanguageModel:
    """Build an automaton over whole texts of each language, up to ``size`` bytes in all.
    A language with longer texts only is known by the beginning of its shortest.
    ``sample``: (language, text) pairs."""
    if size > 32_000:
        raise ValueError("states of an automaton must fit 16 bits")
    by_language: dict[str, list[str]] = defaultdict(list)
    for language, text in sample:
        by_language[language].append(text.lower())
    languages = sorted(by_language)
    model = LanguageModel(languages, [], np.zeros(len(languages)))
    for k, language in enumerate(languages):
        parts, room = [], size
        for text in by_language[language]:
            symbols, _ = model.symbols([text])
            if len(symbols) <= room:
                parts.append(symbols)
                room -= len(symbols)
        symbols = np.concatenate(parts) if parts else model.symbols([min(by_language[language], key=len)])[0][:size]
        moves = suffix_automaton(symbols.tolist())
        table = np.zeros((len(moves) + 1, 256), np.uint16)
        for state, move in enumerate(moves):
            table[state, list(move)] = list(move.values())
        table[:, PAD] = len(moves)  # a last state that is never left
        table[len(moves)] = len(moves)
        model.tables.append(table)
        model.costs[k] = np.log2(len(symbols) + 2)
    return model


def train(docs: DataFrame, rows_per_language: int = 100) -> LanguageModel:
    """Learn every non-null value of ``lang`` from about ``rows_per_language``
    documents each."""
    labels = docs.select("doc_id", docs["lang"].alias("label"))
    languages = labels.where(F.col("label").isNotNull() & ~held_out()).select("label").distinct().count()
    return fit(fit_sample(docs, labels, rows_per_language * max(1, languages), balanced=True))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text: doc_id, lang_pred, score (0 to 1).
    A text that is null or has no letter gets ``und`` and a score of 0."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, scores = model.predict(batch["text"].to_pylist())
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return whole_texts(docs).mapInArrow(by_slice(work), "doc_id bigint, lang_pred string, score double")
