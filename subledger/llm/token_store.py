"""Token files with constant-time access by document key.

A corpus is written as shards in ascending key order.  A shard holds the raw
ids of its documents, one after the other, and behind them an index: a minimal
perfect hash from each key to a slot, and per slot a fingerprint of the key and
the place of its documents.  Keys themselves are not stored.

Shard layout: ids | index arrays (``numpy.save`` format) | length of the index
as an unsigned 64-bit integer.  All numbers are little-endian.
"""

from __future__ import annotations

import io
import struct
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.config import run_folder
from subledger.llm.common import saved, whole_texts
from subledger.llm.tokens import encoder, ids_crc32

NULL_KEY = -(1 << 63)  # documents without a key are stored under this one
_MAX_LEVELS = 64


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit finaliser of splitmix, seeded."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 1) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys.

    Level by level, every key that is alone at its place of a bit array stays
    there and the others move on to the next, smaller array.  A key's slot is
    the number of set bits before its own.
    """

    sizes: np.ndarray  # bits of each level
    bits: np.ndarray  # all levels, as packed bits
    before: np.ndarray  # set bits before each 64-bit block

    @classmethod
    def build(cls, keys: np.ndarray, gamma: float = 2.0) -> PerfectHash:
        levels, left = [], keys
        while len(left):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("keys of a perfect hash must be distinct")
            size = max(64, int(len(left) * gamma))
            place = (_mix(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[place]]
        bits = np.concatenate(levels) if levels else np.zeros(0, bool)
        packed = np.packbits(np.pad(bits, (0, -len(bits) % 64)), bitorder="little")
        ones = np.bitwise_count(packed.view(np.uint64)).astype(np.int64)
        return cls(np.array([len(x) for x in levels], np.int64), packed, np.cumsum(ones) - ones)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1, or any slot, for a key that was not built in."""
        out, words, base = np.full(len(keys), -1, np.int64), self.bits.view(np.uint64), 0
        todo = np.arange(len(keys))
        for level, size in enumerate(self.sizes.tolist()):
            place = (_mix(keys[todo], level) % np.uint64(size)).astype(np.int64) + base
            block, bit = place >> 6, (place & 63).astype(np.uint64)
            hit = (words[block] >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(words[block] & ((np.uint64(1) << bit) - np.uint64(1))).astype(np.int64)
            out[todo[hit]] = (self.before[block] + below)[hit]
            todo, base = todo[~hit], base + size
        return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


class Shard:
    """Reader of one shard."""

    def __init__(self, path: str):
        files, name = fs.FileSystem.from_uri(path)
        self.file = files.open_input_file(name)
        end = self.file.size()
        (size,) = struct.unpack("<Q", self.file.read_at(8, end - 8))
        index = np.load(io.BytesIO(self.file.read_at(size, end - 8 - size)))
        self.hash = PerfectHash(index["sizes"], index["bits"], index["before"])
        self.prints, self.first, self.starts = index["prints"], index["first"], index["starts"]
        self.dtype = np.dtype(str(index["dtype"]))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key the range [from, to) of its documents in the shard;
        an empty range if the stored fingerprint tells that it is not here."""
        slot = self.hash.slots(keys)
        known = slot >= 0
        known[known] = self.prints[slot[known]] == _fingerprints(keys[known])
        slot = np.where(known, slot, 0)
        return np.where(known, self.first[slot, 0], 0), np.where(known, self.first[slot, 1], 0)

    def ids(self, document: int) -> np.ndarray:
        """All ids of one document of the shard."""
        start, end = self.starts[document : document + 2].tolist()
        return np.frombuffer(self.file.read_at((end - start) * self.dtype.itemsize, start * self.dtype.itemsize), self.dtype)


def _write_shard(path: str, batches: Iterator[pd.DataFrame], spec: str, end_id: int) -> tuple | None:
    """Write documents that come in key order; returns the shard's manifest row."""
    keys, lengths, out, codec = [], [], None, encoder(spec)
    for batch in batches:
        if len(batch) and out is None:
            files, name = fs.FileSystem.from_uri(path)
            files.create_dir(name.rpartition("/")[0], recursive=True)
            out = files.open_output_stream(name)
        keys.append(batch["key"].to_numpy(np.int64))
        for ids in codec.encode(batch["text"], end_id):
            lengths.append(len(ids))
            out.write(ids.tobytes())
    if out is None:
        return None
    keys = np.concatenate(keys)
    starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    distinct, first, copies = np.unique(keys, return_index=True, return_counts=True)
    table = PerfectHash.build(distinct)
    slot = table.slots(distinct)
    prints, place = np.zeros(len(distinct), np.uint32), np.zeros((len(distinct), 2), np.int64)
    prints[slot], place[slot] = _fingerprints(distinct), np.stack([first, first + copies], axis=1)
    np.savez(
        index := io.BytesIO(), sizes=table.sizes, bits=table.bits, before=table.before,
        prints=prints, first=place, starts=starts, dtype=codec.dtype.str,
    )
    out.write(index.getvalue())
    out.write(struct.pack("<Q", len(index.getvalue())))
    out.close()
    return path, int(keys[0]), len(keys), int(starts[-1])


def write_token_store(docs: DataFrame, spec: str, end_id: int) -> DataFrame:
    """Encode whole texts and write them as shards in ascending ``doc_id`` order.

    ``spec`` is the content of a tokenizers JSON file; ``end_id`` follows every
    document.  Null texts are empty, null ids count as ``NULL_KEY``, and rows
    that repeat an id are all kept, next to each other.  Returns the manifest,
    one row per shard: path, first_key, documents, ids.

    A task that is run again writes a new file, and the manifest names the one
    whose task succeeded.
    """
    folder = run_folder(docs.sparkSession, "token_store")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = _write_shard(f"{folder}/{uuid.uuid4().hex}.ids", batches, spec, end_id)
        yield pd.DataFrame([row] if row else [], columns=["path", "first_key", "documents", "ids"])

    keyed = whole_texts(docs).select(F.coalesce("doc_id", F.lit(NULL_KEY)).alias("key"), "text")
    ordered = keyed.repartitionByRange("key").sortWithinPartitions("key", F.xxhash64("text"))
    return saved(
        ordered.mapInPandas(write, "path string, first_key bigint, documents bigint, ids bigint"), "token_manifest"
    )


def read_token_store(manifest: DataFrame, keys: DataFrame) -> DataFrame:
    """Look up every distinct ``doc_id`` of ``keys`` and read its documents.

    Returns a row per stored document: doc_id, start (ids of all documents
    before it), n_tokens, ids_crc32 of its ids as little-endian unsigned 32-bit
    integers.  Keys that are not stored give no row.  The manifest (one row per
    shard) is held by the Spark driver and sent to the tasks.
    """
    shards = sorted((r.first_key, r.path, r.ids) for r in manifest.collect())
    firsts = [s[0] for s in shards]
    bases = np.concatenate([[0], np.cumsum([s[2] for s in shards])]).astype(np.int64).tolist()
    paths = [s[1] for s in shards]

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = [bisect_right(firsts, k) - 1 for k in batch["key"].tolist()]
            yield batch.assign(shard=np.array(at, np.int64))

    def read(batch: pd.DataFrame) -> pd.DataFrame:
        at = int(batch["shard"].iloc[0])
        rows = []
        if at >= 0:
            shard, keys = Shard(paths[at]), np.sort(batch["key"].to_numpy(np.int64))
            for key, a, b in zip(keys.tolist(), *(x.tolist() for x in shard.find(keys))):
                for document in range(a, b):
                    ids = shard.ids(document)
                    start = bases[at] + int(shard.starts[document])
                    rows.append((None if key == NULL_KEY else key, start, len(ids), ids_crc32(ids)))
        return pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"]).astype({"doc_id": "Int64"})

    wanted = keys.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_KEY)).alias("key")).distinct()
    routed = wanted.mapInPandas(route, "key bigint, shard bigint")
    # keys are small, so Spark would read all shards in one task
    return routed.repartition(max(1, len(shards)), "shard").groupBy("shard").applyInPandas(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
