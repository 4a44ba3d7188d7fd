"""Packing documents into training sequences of a fixed length.

Documents are encoded and cut into pieces no longer than a sequence.  Pieces
are dealt into randomised groups; each group is packed on its own by first-fit
decreasing, which finds the first sequence with enough room through a
tournament tree of the room left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.llm.common import whole_texts
from subledger.llm.tokens import encoder

_PIECES = "doc_id bigint, start bigint, doc_tokens bigint, ids binary"


class RoomTree:
    """Room left in each sequence; the winner of a match has more room."""

    def __init__(self, sequences: int, length: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.room = [length] * (2 * self.leaves)

    def put(self, size: int) -> int:
        """Place ``size`` ids in the first sequence that has room; its number."""
        room, at = self.room, 1
        while at < self.leaves:
            at *= 2
            if room[at] < size:
                at += 1
        sequence = at - self.leaves
        room[at] -= size
        while at > 1:
            at //= 2
            a, b = room[2 * at], room[2 * at + 1]
            room[at] = a if a > b else b
        return sequence


def first_fit_decreasing(sizes: np.ndarray, length: int) -> np.ndarray:
    """Sequence number of each piece (sizes from 1 to ``length``)."""
    tree, out = RoomTree(len(sizes), length), np.zeros(len(sizes), np.int64)
    for piece in np.argsort(-sizes, kind="stable").tolist():
        out[piece] = tree.put(int(sizes[piece]))
    return out


def encode_pieces(docs: DataFrame, spec: str, end_id: int, length: int) -> DataFrame:
    """Encode whole texts, end each document with ``end_id`` and cut it into
    pieces of at most ``length`` ids."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = encoder(spec)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], codec.encode(batch["text"], end_id)):
                for start in range(0, len(ids), length):
                    rows.append((doc_id, start, len(ids), ids[start : start + length].tobytes()))
                if len(rows) >= 4096:
                    yield pd.DataFrame(rows, columns=["doc_id", "start", "doc_tokens", "ids"])
                    rows = []
            yield pd.DataFrame(rows, columns=["doc_id", "start", "doc_tokens", "ids"])

    return whole_texts(docs).mapInPandas(cut, _PIECES)


def pack(docs: DataFrame, spec: str, end_id: int, length: int = 1024, group_pieces: int = 16_384) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` ids.

    Returns a row per piece: doc_id, start (ids of its document before it),
    doc_tokens (ids of its document), ids (little-endian unsigned 32-bit),
    sequence_id, offset (its place in the sequence; pieces of a sequence leave
    no gap).  Null texts count as empty: such a document is its end id alone.

    ``group_pieces`` bounds what a task holds at a time.  Groups follow a hash
    of document and position, so that no source or size prevails in one.
    """
    narrow = encoder(spec).dtype

    def place(group: pd.DataFrame, first_sequence: int) -> pd.DataFrame:
        sizes = group["ids"].map(len).to_numpy(np.int64) // narrow.itemsize
        sequence = first_fit_decreasing(sizes, length)
        order = np.argsort(sequence, kind="stable")
        group, sizes, sequence = group.iloc[order], sizes[order], sequence[order]
        before = np.cumsum(sizes) - sizes
        opens = np.concatenate([[True], sequence[1:] != sequence[:-1]])
        return group.assign(
            ids=[np.frombuffer(x, narrow).astype("<u4").tobytes() for x in group["ids"]],
            sequence_id=sequence + first_sequence,
            offset=before - np.repeat(before[opens], np.diff([*np.flatnonzero(opens), len(sizes)])),
        )

    def pack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        next_id = TaskContext.get().partitionId() << 40
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= group_pieces:
                packed = place(pd.concat(held), next_id)
                next_id, held = int(packed["sequence_id"].max()) + 1, []
                for at in range(0, len(packed), 4096):
                    yield packed.iloc[at : at + 4096]
        if held and sum(map(len, held)):
            yield place(pd.concat(held), next_id)

    deal = F.xxhash64("doc_id", "start", "doc_tokens")
    dealt = encode_pieces(docs, spec, end_id, length).repartition(deal).sortWithinPartitions(deal, "ids")
    return dealt.mapInPandas(pack_partition, f"{_PIECES}, sequence_id bigint, offset bigint")
