"""The main text of web pages, by minimum cuts.

A page's blocks of text are the nodes of a graph.  How much a block looks like the
article, or like a menu or an advert, is its capacity to one of two terminals;
neighbouring blocks, and blocks with a common parent element, hold on to each other
the more the nearer they lie in the markup.  The smallest cut between the terminals
separates the article from everything else.

The look of a block is scored by a logistic classifier.  Pages whose markup names the
article and the rest are its labelled data; its weights start from stated ones, which
also serve where no page does so.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.llm.bytetext import slices
from subledger.llm.html_blocks import Block, blocks

# log-odds that a block is part of the article, before any page is seen: in general,
# per doubling of its length, for its share of link text, a sentence's end, a
# paragraph, a heading and a list item
FIRST_WEIGHTS = np.array([-3.0, 0.5, -5.0, 1.0, 1.0, 0.5, -1.0])
TRUST = 5.0  # how many blocks these weights count for
MOST_BY_LOOK = 3.0
BY_MARKUP = 6.0  # log-odds if the markup tells
HOLD = 1.5  # capacity between blocks of one element

_KINDS = {"p": 1, "li": 3, **{f"h{n}": 2 for n in range(1, 7)}}
_ENDS = tuple(".!?…:。！？")
_CLOSERS = "\"'”’»)]"


def _look(block: Block) -> int:
    """A block's features as one number: length in doublings, quarters of link text,
    whether it ends like a sentence, and kind of element."""
    ends = block.text.rstrip(_CLOSERS).endswith(_ENDS)
    return ((len(block.text).bit_length() * 5 + 4 * block.linked // len(block.text)) * 2 + ends) * 4 + _KINDS.get(block.tag, 0)


def _features(looks: np.ndarray) -> np.ndarray:
    kind, rest = looks % 4, looks // 4
    ends, rest = rest % 2, rest // 2
    columns = [np.ones(len(looks)), rest // 5, rest % 5 / 4, ends, kind == 1, kind == 2, kind == 3]
    return np.stack(columns, axis=1).astype(float)


def train(pages: DataFrame, most_pages: int = 2000) -> np.ndarray:
    """Learn the classifier's weights from about ``most_pages`` pages (page_id, html),
    chosen by a hash of the id.  Only counts per combination of features, of which
    there are under 2,000, reach the Spark driver."""
    share = most_pages / max(1, pages.count())
    some = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30))).select("html")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [b for html in batch["html"].to_pylist() for b in blocks(html or "") if b.place]
            yield pa.RecordBatch.from_pydict({
                "look": pa.array([_look(b) for b in found], pa.int32()), "article": pa.array([b.place > 0 for b in found], pa.bool_()),
            })

    counts = some.mapInArrow(work, "look int, article boolean").groupBy("look").agg(F.count_if("article"), F.count("*")).collect()
    looks, article, total = np.array(counts, float).reshape(-1, 3).T
    return _fit(_features(looks.astype(int)), article, total)


def _fit(x: np.ndarray, article: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Weights of greatest posterior probability, by Newton's method."""
    weights = FIRST_WEIGHTS.copy()
    for _ in range(25):
        share = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (article - total * share) - TRUST * (weights - FIRST_WEIGHTS)
        bend = (x * (total * share * (1 - share))[:, None]).T @ x + TRUST * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return weights


def minimum_cut(scores: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source.

    A positive score is a node's capacity from the source, a negative one its
    capacity to the sink; ``ties`` are (node, node, capacity) in both directions.
    Flow is sent from node to node until no surplus reaches a node that lacks some;
    the nodes that such a surplus does reach are then closed, as nothing can leave
    them any more.
    """
    rest = list(scores)
    edges: list[list[int]] = [[] for _ in scores]
    to: list[int] = []
    room: list[float] = []
    for a, b, capacity in ties:
        edges[a].append(len(to))
        edges[b].append(len(to) + 1)
        to += [b, a]
        room += [capacity, capacity]
    closed = [False] * len(scores)
    for start in range(len(scores)):
        while rest[start] > 0 and not closed[start]:
            came, queue, goal = {start: -1}, [start], -1
            for node in queue:
                if rest[node] < 0:
                    goal = node
                    break
                for e in edges[node]:
                    if room[e] > 0 and to[e] not in came and not closed[to[e]]:
                        came[to[e]] = e
                        queue.append(to[e])
            if goal < 0:
                for node in queue:
                    closed[node] = True
                break
            way, node = [], goal
            while node != start:
                way.append(came[node])
                node = to[came[node] ^ 1]
            flow = min(rest[start], -rest[goal], *(room[e] for e in way))
            rest[start] -= flow
            rest[goal] += flow
            for e in way:
                room[e] -= flow
                room[e ^ 1] += flow
    return closed


def main_text(html: str, weights: np.ndarray) -> str:
    """The article's blocks, joined by line ends; empty if there are none."""
    found = blocks(html)
    if not found:
        return ""
    look = np.clip(_features(np.array([_look(b) for b in found])) @ weights, -MOST_BY_LOOK, MOST_BY_LOOK)
    named = any(b.place > 0 for b in found)  # then what lies elsewhere is hardly the article
    scores = [s + BY_MARKUP * (b.place or -0.75 * named) for s, b in zip(look.tolist(), found)]
    ties, last = [], {}
    for i, block in enumerate(found):
        if i:
            ties.append((i - 1, i, HOLD / (1 + block.far)))
        if last.get(block.group, i) < i - 1:
            ties.append((last[block.group], i, HOLD / 2))
        last[block.group] = i
    return "\n".join(b.text for b, kept in zip(found, minimum_cut(scores, ties)) if kept)


def extract(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Main text of every page (page_id, url, html): page_id, url, text, n_chars.

    A null, empty or blank page has an empty text.  Every row gives one row, repeated
    ones too."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(html or "", weights) for html in part["html"].to_pylist()]
                sizes = pa.array([len(t) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html")
    return rows.mapInArrow(work, "page_id bigint, url string, text string, n_chars bigint")
