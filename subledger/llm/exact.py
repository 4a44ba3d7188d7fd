"""Exact deduplication by deterministic block naming.

White space is removed, and a text is cut into blocks of a fixed size.  Distinct
blocks are sorted and named by integers; then neighbouring names are paired, the
distinct pairs are named in turn, and so on until one name is left per text.
Texts of one length have the same name if and only if they are equal: no hash
decides it.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.llm.common import saved, whole_texts

BLOCK = 8192  # code points
_ROW = ["row_hash", "row_id"]


def normalised(text: str | Column) -> Column:
    """The text without the characters 0x20 and 0x09 to 0x0D."""
    out = F.col(text) if isinstance(text, str) else text
    for char in " \n\t\r\x0b\x0c":
        out = F.replace(out, F.lit(char), F.lit(""))
    return out


def _row_keys() -> list[Column]:
    doc_id = F.col("doc_id").cast("bigint")
    row_hash = F.xxhash64(doc_id, F.coalesce("text", F.lit("")))
    return [row_hash.alias("row_hash"), F.coalesce(doc_id, F.lit(-1)).alias("row_id")]


def _with_rows(docs: DataFrame) -> DataFrame:
    """Each text normalised, with what identifies its row: rows that repeat both
    id and text share it."""
    texts = whole_texts(docs).withColumn("norm", normalised("text"))
    return texts.select(*_row_keys(), "doc_id", "text", "norm")


def _hash(by: list[str]) -> Column:
    return F.xxhash64(*by)


def _named(rows: DataFrame, by: list[str]) -> DataFrame:
    """Replace the columns ``by`` with ``name``, the integer of their distinct value.

    Distinct values are brought together once, sorted and numbered.  The numbers are
    written down, so that a task that is run again cannot give other ones, and find their
    rows by a hash of the value.  Where two values have one hash, they are numbered apart
    and matched by the values themselves."""

    def ranks(values: DataFrame) -> DataFrame:
        values = values.select(*by).distinct().sortWithinPartitions(*by)
        return values.withColumn("name", F.monotonically_increasing_id()).withColumn("hash", _hash(by))

    hashed = rows.withColumn("hash", _hash(by))
    names = saved(ranks(rows).select("hash", "name"), "block_names")
    unclear = saved(names.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").select("hash"), "shared_hashes")
    if unclear.isEmpty():
        return saved(hashed.drop(*by).join(names, "hash").drop("hash"), "named_blocks")
    apart = saved(hashed.join(unclear, "hash", "left_semi").drop("hash"), "unclear_blocks")
    renamed = saved(ranks(apart).select(*by, (-1 - F.col("name")).alias("name")), "block_names")
    clear = hashed.drop(*by).join(names.join(unclear, "hash", "left_anti"), "hash").drop("hash")
    return saved(clear.unionByName(apart.join(renamed, by).drop(*by)), "named_blocks")


def name_texts(texts: DataFrame) -> DataFrame:
    """One name per text.  ``texts``: identifying columns and ``norm``.  Returns the
    identifying columns, ``size`` and ``name``; texts are equal if both agree.  An empty
    text has the name 0."""
    blocks = F.regexp_extract_all("norm", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    cut = texts.where("norm != ''").select(*_ROW, F.char_length("norm").alias("size"), F.posexplode(blocks).alias("place", "block"))
    rows = _named(cut, ["block"])
    done = rows.where(F.col("size") <= BLOCK)
    longest = rows.agg(F.max("size")).first()[0] or 0
    span = BLOCK
    while span < longest:
        half = F.col("place") % 2
        # -2**63 stands for a missing right half: no value has that name
        pairs = (
            rows.where(F.col("size") > span)
            .groupBy(*_ROW, "size", F.floor(F.col("place") / 2).alias("place"))
            .agg(F.max(F.when(half == 0, F.col("name"))).alias("a"), F.coalesce(F.max(F.when(half == 1, F.col("name"))), F.lit(-(1 << 63))).alias("b"))
        )
        rows = _named(saved(pairs, "block_pairs"), ["a", "b"])
        done = done.unionByName(rows.where(F.col("size") <= 2 * span))
        span *= 2
    empty = texts.where("norm = ''").select(*_ROW, F.lit(0).alias("size"), F.lit(0).cast("bigint").alias("name"))
    return done.select(*_ROW, "size", "name").unionByName(empty)


def _groups(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the row that stays of its group: doc_id, row keys, sha,
    keep_id, keep_hash and group_size."""
    rows = _with_rows(docs)
    names = name_texts(rows.select(*_ROW, "norm")).distinct()
    profile = rows.select(*_ROW, "doc_id", F.char_length("text").alias("points"), F.unhex(F.sha2("norm", 256)).alias("sha"))
    named = saved(profile.join(names, _ROW), "text_names")
    order = F.struct((-F.col("points")).alias("points"), F.col("doc_id").isNull().alias("unknown"), "doc_id", "row_hash")
    groups = named.groupBy("size", "name").agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
    groups = groups.select("size", "name", F.col("best.doc_id").alias("keep_id"), F.col("best.row_hash").alias("keep_hash"), "group_size")
    return named.join(saved(groups, "text_groups"), ["size", "name"])


def _stays() -> Column:
    return (F.col("row_hash") == F.col("keep_hash")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))


def equal_texts(docs: DataFrame) -> DataFrame:
    """Group equal texts and choose the row that stays.

    Texts are equal if they are after deleting the characters 0x20 and 0x09 to
    0x0D; null counts as empty.  The row with the most code points in its original
    text stays, among those the smallest doc_id.  Returns a row per row of
    ``docs``: doc_id, keep_id, group_size, kept, text_sha256 (of the normalised
    text).  Rows that repeat both id and text all count, and all say the same.
    """
    return _groups(docs).select(
        "doc_id",
        "keep_id",
        "group_size",
        _stays().alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def distinct_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.  Of rows that repeat
    both id and text, any one does."""
    dropped = saved(_groups(docs).where(~_stays()).select(*_ROW).distinct(), "dropped_rows")
    whole = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), *_row_keys())
    return whole.join(dropped, _ROW, "left_anti").dropDuplicates(_ROW).select("doc.*")
