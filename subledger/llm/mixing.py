"""Mixing a corpus to target shares of its domains, with soft membership.

A classifier learned from labelled documents says how likely each document
belongs to each domain.  Every document then gets a rate, how often it goes into
the mix.  The rates are the nonnegative least-squares fit of the expected tokens
per domain to their targets, found by projected gradient steps from a rate of 1.

A step is one number per domain, and a document's rate follows from its own
probabilities and the steps so far.  So an iteration is one distributed sum, and
no rates have to be stored or sent around.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subledger.llm import subword
from subledger.llm.bytetext import SPACE, by_slice, texts_of
from subledger.llm.common import fit_sample, saved


@dataclass
class Mix:
    domains: list[str]
    steps: list[list[float]]
    missed: float = 0.0  # largest part of a domain's target that the steps still miss

    def rate(self, shares: Column) -> Column:
        """A document's rate, from its domain probabilities."""
        rate = F.lit(1.0)
        for step in self.steps:
            move = reduce(lambda a, b: a + b, (shares[k] * F.lit(g) for k, g in enumerate(step)))
            rate = F.greatest(F.lit(0.0), rate - move)
        return rate


def train(docs: DataFrame, domain: str = "lang", rows: int = 2000) -> subword.SubwordModel:
    """Learn the domains that the column ``domain`` names from about ``rows``
    documents."""
    return subword.fit(fit_sample(docs, docs.select("doc_id", F.col(domain).alias("label")), rows, balanced=True), epochs=3)


def classify(docs: DataFrame, model: subword.SubwordModel, keep: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` as ``doc`` (its columns ``keep``, or all), with chance (from 0
    to 1, by a hash of id and text), tokens (words between white space) and shares
    (probability of each domain).  Written down, as every step of the fit reads it."""
    keep = keep or docs.columns
    schema = T.StructType([T.StructField("doc", docs.select(*keep).schema), T.StructField("chance", T.DoubleType()), T.StructField("tokens", T.LongType()), T.StructField("shares", T.ArrayType(T.DoubleType()))])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = texts_of(batch["text"])
        tokens = np.bincount(texts.words(~SPACE)[2], minlength=len(texts))
        shares = model.predict(texts)
        bounds = pa.array(np.arange(len(texts) + 1) * shares.shape[1], pa.int32())
        lists = pa.ListArray.from_arrays(bounds, pa.array(shares.reshape(-1)))
        return pa.RecordBatch.from_arrays([batch["doc"], batch["chance"], pa.array(tokens), lists], ["doc", "chance", "tokens", "shares"])

    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    whole = docs.select(F.struct(*(docs[c] for c in keep)).alias("doc"), chance.alias("chance"), F.coalesce("text", F.lit("")).alias("text"))
    return saved(whole.mapInArrow(by_slice(work), schema), "domain_shares")


def fit(classified: DataFrame, domains: list[str], weights: dict[str, float], tolerance: float = 1e-3, most_steps: int = 50) -> Mix:
    """Find the steps that bring each domain to its weight of all tokens.

    The total stays as it is.  A domain without a weight keeps its tokens, and
    weights are relative to what is left.  Domains without tokens cannot be
    reached and are left out.  If ``most_steps`` do not suffice, ``missed`` of the result
    says what is left.
    """
    mix = Mix(domains, [])
    if not domains:
        return mix
    known = classified.select("tokens", "shares").where("tokens > 0")

    def totals() -> np.ndarray:
        part = F.col("tokens") * mix.rate(F.col("shares"))
        row = known.agg(*(F.sum(part * F.col("shares")[k]) for k in range(len(domains)))).first()
        return np.array([x or 0.0 for x in row])

    natural = now = totals()
    named = np.array([weights.get(c, 0.0) if n > 0 else 0.0 for c, n in zip(domains, natural)])
    target = natural.copy()
    if named.sum() > 0:
        free = named > 0
        target[free] = named[free] / named.sum() * natural[free].sum()
    reach = natural > 0
    while True:
        mix.missed = float((np.abs(now - target)[reach] / np.maximum(target[reach], 1e-9)).max(initial=0.0))
        if mix.missed <= tolerance or len(mix.steps) >= most_steps:
            return mix
        mix.steps.append(np.divide(now - target, natural, out=np.zeros(len(now)), where=reach).tolist())
        now = totals()


def mixed(classified: DataFrame, mix: Mix) -> DataFrame:
    """``doc`` with tokens, domain (the likeliest), rate and copies: how often the
    document goes into the mix.  The part of a rate below one decides by a hash of
    the document.  Texts without words have a copy each."""
    rate = F.when(F.col("tokens") > 0, mix.rate(F.col("shares"))).otherwise(F.lit(1.0))
    names = F.array(*(F.lit(c) for c in mix.domains)).cast("array<string>")
    return classified.withColumn("rate", rate).select(
        "doc",
        "tokens",
        F.element_at(names, F.array_position("shares", F.array_max("shares")).cast("int")).alias("domain"),
        "rate",
        (F.floor("rate") + (F.col("chance") < F.col("rate") - F.floor("rate")).cast("int")).cast("int").alias("copies"),
    )


def mix_documents(docs: DataFrame, weights: dict[str, float], domain: str = "lang") -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as its rate says.

    Without any labelled document there is nothing to mix by, and ``docs`` comes
    back as it is.
    """
    if docs.where(F.col(domain).isNotNull()).isEmpty():
        return docs
    model = train(docs, domain)
    classified = classify(docs, model)
    repeated = mixed(classified, fit(classified, model.classes, weights)).where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("doc.*")
