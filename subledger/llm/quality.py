"""Document quality from supervised subword embeddings."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from subledger.llm import subword
from subledger.llm.bytetext import by_slice, texts_of
from subledger.llm.common import fit_sample, whole_texts


def train(docs: DataFrame, labels: DataFrame, rows: int = 2000) -> subword.SubwordModel:
    """Learn from about ``rows`` labelled documents.  ``labels``: doc_id and label (1:
    good)."""
    return subword.fit(fit_sample(docs, labels, rows))


def score_quality(docs: DataFrame, model: subword.SubwordModel, good: str = "1") -> DataFrame:
    """Probability of the class ``good`` for every whole text: doc_id, score.
    Null and empty texts get the share of that class in the labelled sample.  A model
    that never saw the class scores 0."""
    column = model.classes.index(good) if good in model.classes else None

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = texts_of(batch["text"])
        score = [0.0] * len(texts) if column is None else model.predict(texts)[:, column]
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score, pa.float64())], ["doc_id", "score"])

    return whole_texts(docs).mapInArrow(by_slice(work), "doc_id bigint, score double")
