"""Web archives and the audit of their replicas.

Pages are written as WARC files of compressed records, with an index that says
where each record lies.  To audit two replicas, every record's bytes are hashed,
and so are, level by level, runs of neighbouring hashes, up to one root per file.
Where the roots of a file differ, only the branches that differ are followed
down, to the damaged records.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.config import run_folder
from subledger.llm.common import saved

FAN = 32  # children of a node


def warc_record(url: str | None, payload: bytes, captured: str) -> bytes:
    """One compressed WARC record; the same page always gives the same bytes."""
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{url}#{hashlib.sha256(payload).hexdigest()}")
    head = (
        f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nWARC-Date: {captured}\r\n"
        f"WARC-Target-URI: {url or 'about:blank'}\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return gzip.compress(head.encode() + payload + b"\r\n\r\n", compresslevel=3, mtime=0)


def write_archive(pages: DataFrame, captured: str = "2025-01-01T00:00:00Z") -> tuple[str, DataFrame]:
    """Write every page (page_id, url, html; null html: empty) as a record.

    Returns the archive's folder and its index: file, place (number in the file),
    page_id, start and size in bytes.  Only files that the index names belong to
    the archive; a task that is run again writes a new one.
    """
    folder = run_folder(pages.sparkSession, "archive")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, out, place, start = f"{uuid.uuid4().hex}.warc.gz", None, 0, 0
        for batch in batches:
            rows = []
            for page, url, html in zip(batch["page_id"], batch["url"], batch["html"]):
                if out is None:
                    files, path = fs.FileSystem.from_uri(folder)
                    files.create_dir(path, recursive=True)
                    out = files.open_output_stream(f"{path}/{name}", compression=None)
                record = warc_record(url, html.encode(), captured)
                out.write(record)
                rows.append((name, place, page, start, len(record)))
                place, start = place + 1, start + len(record)
            yield pd.DataFrame(rows, columns=["file", "place", "page_id", "start", "size"]).astype({"page_id": "Int64"})
        if out is not None:
            out.close()

    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    schema = "file string, place bigint, page_id bigint, start bigint, size bigint"
    return folder, saved(rows.mapInPandas(write, schema), "archive_index")


def record_hashes(index: DataFrame, folder: str) -> DataFrame:
    """SHA-256 of each record's bytes in one replica: file, place, hash.  What the
    replica lacks, in part or whole, is hashed as far as it goes; bytes behind
    the last record count as one more."""

    def read(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        files, path = fs.FileSystem.from_uri(f"{folder}/{rows['file'].iloc[0]}")
        found = files.get_file_info(path).type == fs.FileType.File
        hashes = []
        if found:
            with files.open_input_stream(path, compression=None) as stream:
                hashes = [hashlib.sha256(stream.read(size)).digest() for size in rows["size"].tolist()]
                rest, more = hashlib.sha256(), 0
                while chunk := stream.read(1 << 20):
                    rest.update(chunk)
                    more += len(chunk)
            if more:
                rows = pd.concat([rows, rows.tail(1).assign(place=rows["place"].max() + 1)])
                hashes.append(rest.digest())
        return rows[["file", "place"]].assign(hash=hashes or [b""] * len(rows))

    files = max(1, index.select("file").distinct().count())  # the index is small, the files are not
    return saved(index.select("file", "place", "size").repartition(files, "file").groupBy("file").applyInPandas(read, "file string, place bigint, hash binary"), "record_hashes")


def hash_tree(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """All levels from the leaves up; a node hashes its children in order."""
    tree = [leaves]
    for _ in range(levels):
        inner = F.array_sort(F.collect_list(F.struct("place", F.hex("hash").alias("hash"))))
        up = tree[-1].groupBy("file", F.floor(F.col("place") / FAN).alias("up")).agg(inner.alias("inner"))
        up = up.select("file", F.col("up").alias("place"), F.unhex(F.sha2(F.concat_ws(",", "inner.hash").cast("binary"), 256)).alias("hash"))
        tree.append(saved(up, "hash_tree"))
    return tree


def audit(index: DataFrame, first: str, second: str) -> DataFrame:
    """Records whose bytes differ between two replicas of an archive.

    ``first`` and ``second`` are the replicas' folders.  Returns file, place,
    page_id, start, size and both hashes; bytes behind a file's last record are
    reported with a null page_id, start and size.  Whether a replica lacks a file
    shows as hashes that are empty.
    """
    one, two = record_hashes(index, first), record_hashes(index, second)
    most = max(one.agg(F.max("place")).first()[0] or 0, two.agg(F.max("place")).first()[0] or 0)
    levels = 0
    while FAN**levels <= most:
        levels += 1
    branches = None
    for a, b in zip(reversed(hash_tree(one, levels)), reversed(hash_tree(two, levels))):
        if branches is not None:
            a, b = (x.withColumn("up", F.floor(F.col("place") / FAN)).join(branches, ["file", "up"], "left_semi").drop("up") for x in (a, b))
        both = a.withColumnRenamed("hash", "hash_first").join(b.withColumnRenamed("hash", "hash_second"), ["file", "place"], "full")
        differ = saved(both.where(~F.col("hash_first").eqNullSafe(F.col("hash_second"))), "differing_branches")
        branches = differ.select("file", F.col("place").alias("up"))
    return differ.join(index, ["file", "place"], "left").select(
        "file", "place", "page_id", "start", "size", F.lower(F.hex("hash_first")).alias("hash_first"), F.lower(F.hex("hash_second")).alias("hash_second")
    )
