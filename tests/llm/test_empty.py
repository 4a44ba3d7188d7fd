"""Empty tables give empty results, and tables without labels teach nothing."""

import os

import pytest

import corpus_pipeline
from subledger.llm import exact, fixity, jobs, language, near, neighbours, packing, quality, token_store, toxicity
from subledger.llm.tokens import read_spec

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("rows", [[], [(1, "no labels", None, None, 9), (2, None, None, None, None)]])
def test_tables_without_labels(spark, tmp_path, rows):
    docs = spark.createDataFrame(rows, DOCUMENTS)
    labels = spark.createDataFrame([], "doc_id long, label int")
    spec = read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    n = len(rows)
    assert [r.lang_pred for r in language.identify(docs, language.train(docs)).collect()] == ["und"] * n
    assert [r.score for r in quality.score_quality(docs, quality.train(docs, labels)).collect()] == [0.0] * n
    assert [r.score for r in toxicity.tag_rows(docs, toxicity.train(docs, labels)).collect()] == [0.0] * n
    assert exact.equal_texts(docs).count() == exact.distinct_texts(docs).count() == near.near_duplicates(docs).count() == n
    assert packing.pack(docs, spec, 0).count() == n
    assert token_store.read_token_store(token_store.write_token_store(docs, spec, 2), docs).count() == n
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert [r.copies for r in jobs.mixing_rates(spark, str(tmp_path)).collect()] == [1] * n


def test_empty_vectors_and_pages(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert neighbours.nearest(vectors, vectors).count() == 0
    folder, index = fixity.write_archive(spark.createDataFrame([], "page_id long, url string, html string"))
    assert fixity.audit(index, folder, folder).count() == 0


def test_every_pipeline_stage(spark, tmp_path):
    """Invented texts: a toxic word, exact copies, near copies and two languages."""
    words = {"en": "the storm left boats on dry sand".split(), "de": "der sturm warf boote ans ufer".split()}
    rows = [(i, " ".join(f"{w}{i * 7 % (k + 5)}" for k, w in enumerate(words[lang] * 6)), lang, "s", 1) for i in range(120) for lang in [("en", "de")[i % 2]]]
    rows = [(i, f"{t} grubnork flomwit" if i % 3 == 0 else t, *rest) for i, t, *rest in rows]
    copy = " ".join(f"word{i}" for i in range(200))
    rows += [(1000, copy, "en", "s", 1), (1001, copy + "\n", "en", "s", 1), (1002, copy + " more", "en", "s", 1), (1003, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def run(name, some):
        return stages[name](spark, some, str(tmp_path))

    clean = run("toxicity", docs)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r[0] for r in rows if r[0] >= 1000 or r[0] % 3}
    copies = docs.where("doc_id >= 1000")
    assert {r.doc_id for r in run("exact_dedup", copies).collect()} == {1001, 1002, 1003}
    assert {r.doc_id for r in run("near_dedup", copies).collect()} == {1000, 1003}
    mixed = run("mixing", docs)
    assert mixed.columns == docs.columns and 0 < mixed.count() < 2 * len(rows)
    assert {r.doc_id for r in run("packing", copies).collect()} == {1000, 1001, 1002, 1003}
