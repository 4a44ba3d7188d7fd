"""Corpus jobs over the tables of a folder.

Each job takes ``(spark, tables_dir)``, where the folder holds ``documents``,
``labels``, ``embeddings`` and so on as ``<name>.parquet``, applies one operator
of this package to the whole table and returns one row per document, piece or
match.  Tokenizer files are looked up in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm import exact, language, main_text, mixing, near, neighbours, packing, quality, token_store, toxicity
from subledger.llm.common import held_out
from subledger.llm.tokens import read_spec
from subledger.sources.tables import read_table

STORE_TOKENIZER, STORE_END_ID = "word_bpe_49k.json", 2
PACK_TOKENIZER, PACK_END_ID, SEQUENCE_LENGTH = "byte_bpe_50k.json", 0, 1024
# share of the tokens that each language gets in a mix
TARGET_SHARES = {"en": 0.55, "de": 0.18, "fr": 0.16, "es": 0.11}
TOXIC_AT = 0.3  # score from which a document counts as toxic


def _tokenizer(name: str) -> str:
    return read_spec(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read each back by its key."""
    docs = read_table(spark, tables_dir, "documents")
    manifest = token_store.write_token_store(docs, _tokenizer(STORE_TOKENIZER), STORE_END_ID)
    return token_store.read_token_store(manifest, docs)


def pack_tokenizer() -> str:
    return _tokenizer(PACK_TOKENIZER)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    return packed_digest(packing.pack(docs, pack_tokenizer(), PACK_END_ID, SEQUENCE_LENGTH))


def packed_digest(packed: DataFrame) -> DataFrame:
    return packed.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled three quarters."""
    docs = read_table(spark, tables_dir, "documents")
    found = language.identify(docs, language.train(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays."""
    return exact.equal_texts(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str, keep_at: float = 0.7) -> DataFrame:
    """Probability that each document is of good quality."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(docs, quality.train(docs, labels))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= keep_at).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, tables_dir: str, reject_at: float = TOXIC_AT) -> DataFrame:
    """Probability that each document is toxic, and where its toxic words are."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    tagged = toxicity.tag_rows(docs.select("doc_id", "text"), toxicity.train(docs, labels)).select("doc.doc_id", "score", "spans")
    return tagged.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= reject_at).cast("int").alias("predicted"), "spans"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near.near_duplicates(read_table(spark, tables_dir, "documents"), words=3, least_percent=85)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors for every fiftieth row of ``embeddings``."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document goes into a mix with the target shares of languages."""
    docs = read_table(spark, tables_dir, "documents")
    model = mixing.train(docs)
    classified = mixing.classify(docs, model, keep=["doc_id"])
    mix = mixing.fit(classified, model.classes, TARGET_SHARES)
    return mixing.mixed(classified, mix).select("doc.doc_id", "domain", "tokens", "rate", "copies")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    return main_text.extract(pages, main_text.train(pages))
