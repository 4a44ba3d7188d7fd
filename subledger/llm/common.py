"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.config import run_folder


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the cluster's shared folder and read it back.

    Cuts the lineage: what follows neither computes ``df`` again nor depends on
    the executors that computed it.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone (null text: empty), whatever else ``docs`` carries."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the quarter of documents that no model may learn labels from."""
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(col.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_sample(
    docs: DataFrame, labels: DataFrame, rows: int, balanced: bool = False
) -> list[tuple[str, str]]:
    """About ``rows`` labelled texts, whole, for fitting a model on the Spark driver, as
    (label, text).

    ``labels`` holds ``doc_id`` and ``label``; held-out documents and null labels
    are left out.  ``balanced`` takes as many rows of each class as there are.
    Which rows are taken depends on a hash of ``doc_id`` alone.
    """
    known = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("label").cast("string").alias("label"))
    known = known.where(F.col("label").isNotNull() & ~held_out())
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.lit(min(1.0, rows / max(1, sum(counts.values()))))
    for label, n in counts.items() if balanced else ():
        share = F.when(F.col("label") == label, F.lit(min(1.0, rows / len(counts) / n))).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30) < share)
    texts = whole_texts(docs).join(F.broadcast(chosen), "doc_id")
    found = texts.select("doc_id", "label", "text").collect()
    return [(r["label"], r["text"]) for r in sorted(found)]
