"""Toxicity classifier from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: unlabelled text holds toxic
documents too, in the share ``prior``. The risk of calling negatives positive
is therefore estimated as the unlabelled loss less ``prior`` times the loss
that positives would give, and kept from going below zero, which is where a
flexible model would start to fit the unlabelled positives as negatives. The
model is linear over the presence of words that confirmed toxic documents
hold more often than unlabelled ones, fitted in numpy on a bounded sample.

A document's score sums the weights of its distinct words, over its whole
text, so long documents are judged like short ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm.labelled import labelled_sample, sigmoid
from barkeep.llm.tables import id_bucket, read_table

WORD = re.compile(r"\w+")


def words_in(text: str | None) -> set[str]:
    """The distinct lower-case words of a text, and their stems: prefixes of 3 to 8 letters, marked with a dash."""
    words = set(WORD.findall(text.lower())) if text else set()
    return words | {w[:n] + "-" for w in words for n in range(3, min(len(w), 9))}


def telling_words(counts: DataFrame, n_p: int, n_u: int, prior: float, most: int = 300, least: float = 4.5) -> list[str]:
    """The ``most`` words that set positives apart best.

    ``counts`` has the texts with each ``word`` among ``n_p`` positives (``p``)
    and ``n_u`` unlabelled ones (``u``). A word needs a share in positives that
    lies ``least`` standard errors above its share in all text, and a text with
    it has to be toxic in seven cases of ten: ``prior`` times the ratio of the
    shares is that likelihood.
    """
    in_p, in_u = F.col("p") / n_p, F.col("u") / n_u
    pooled = (F.col("p") + F.col("u") + 1) / (n_p + n_u + 2)
    z = (in_p - in_u) / F.sqrt(pooled * (1 - pooled) * (1 / n_p + 1 / n_u))
    best = counts.where((F.col("p") > 1) & (prior * in_p >= 0.7 * in_u)).select("word", z.alias("z")).where(F.col("z") >= least)
    return [r.word for r in best.orderBy(F.desc("z"), "word").limit(most).collect()]


def presence(docs: list[list[int]], width: int) -> np.ndarray:
    """A row per text with 1 at the places of its words, and at the last place for the offset."""
    out = np.zeros((len(docs), width + 1), dtype=np.float32)
    out[:, -1] = 1
    for row, places in enumerate(docs):
        out[row, places] = 1
    return out


def fit_nnpu(positive: np.ndarray, unlabelled: np.ndarray, prior: float, *, steps: int = 400, rate: float = 0.05,
             ridge: float = 0.1) -> np.ndarray:
    """Weights that minimise the non-negative risk with logistic loss, by Adam over the whole sample."""
    w = np.zeros(positive.shape[1], dtype=np.float32)
    w[-1] = np.log(prior / (1 - prior))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        zp, zu = positive @ w, unlabelled @ w
        negative_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        as_negative = unlabelled.T @ sigmoid(zu) / len(zu) - prior * (positive.T @ sigmoid(zp)) / len(zp)
        if negative_risk >= 0:
            gradient = as_negative - prior * (positive.T @ sigmoid(-zp)) / len(zp)
        else:
            gradient = -as_negative  # climb back instead of fitting on
        gradient = gradient + ridge / len(zp) * np.append(w[:-1], np.float32(0))
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


class ToxicityModel:
    """Word weights and the offset."""

    def __init__(self, vocabulary: list[str], positive: list[list[int]], unlabelled: list[list[int]], prior: float):
        """``positive`` and ``unlabelled`` give the places in ``vocabulary`` of the words of each text."""
        w = fit_nnpu(presence(positive, len(vocabulary)), presence(unlabelled, len(vocabulary)), prior)
        self.weights, self.offset = dict(zip(vocabulary, w[:-1].tolist(), strict=True)), float(w[-1])

    def score(self, texts: list[str | None]) -> np.ndarray:
        known = self.weights.keys()
        return sigmoid(np.array([self.offset + sum(self.weights[w] for w in words_in(t) & known) for t in texts]))


def _word_counts(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in rows:
        for at in range(0, len(batch), 500):
            some = batch.iloc[at:at + 500]
            p, u = (Counter(w for t in some["text"][some["kind"] == kind] for w in words_in(t)) for kind in (1, 0))
            words = list(p.keys() | u.keys())
            yield pd.DataFrame({"word": words, "p": [p[w] for w in words], "u": [u[w] for w in words]})


def fitted_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, *, positives: int = 5000, unlabelled: int = 15000,
                    doc_id: str = "doc_id", text: str = "text") -> ToxicityModel | None:
    """Fit on at most ``positives`` confirmed toxic and ``unlabelled`` other documents of the usable ids.

    The prior is the share of toxic labels among the usable ones. None without
    a confirmed toxic document.
    """
    known = labels.where(usable & F.col("toxic").isNotNull())
    n, toxic = known.agg(F.count("*"), F.sum(F.col("toxic").cast("int"))).first()
    if not toxic:
        return None
    confirmed = labelled_sample(docs, labels.where(F.col("toxic") == 1), "toxic", usable, positives, doc_id=doc_id, text=text)
    ids = docs.where(usable).select(F.col(doc_id).alias("any_id")).orderBy(F.xxhash64(F.lit(3), "any_id"), "any_id").limit(unlabelled)
    others = docs.select(F.col(doc_id).alias("any_id"), text).join(F.broadcast(ids.distinct()), "any_id")
    sample = confirmed.select("text", F.lit(1).alias("kind")).unionAll(others.select(text, F.lit(0)))
    counts = sample.mapInPandas(_word_counts, "word string, p long, u long").groupBy("word").agg(F.sum("p").alias("p"), F.sum("u").alias("u"))
    sizes = {r.kind: r["count"] for r in sample.groupBy("kind").count().collect()}
    if len(sizes) < 2:
        return None
    prior = float(np.clip(toxic / n, 0.001, 0.9))
    vocabulary = telling_words(counts, sizes[1], sizes[0], prior)
    place = {w: i for i, w in enumerate(vocabulary)}

    def places(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            yield pd.DataFrame({"places": [[place[w] for w in words_in(t) & place.keys()] for t in batch["text"]], "kind": batch["kind"]})

    found = sample.mapInPandas(places, "places array<int>, kind int").collect()
    return ToxicityModel(vocabulary, [r.places for r in found if r.kind], [r.places for r in found if not r.kind], prior)


def with_toxicity(docs: DataFrame, model: ToxicityModel | None, *, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability that each row's whole text is toxic.

    Null texts count as empty; without a model every score is 0.
    """
    if model is None:
        return docs.withColumn(score, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(list(texts)))

    return docs.withColumn(score, toxicity(F.col(text)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of all ``documents``, learned from three quarters of the ids; the rest are held out."""
    docs = read_table(spark, folder, "documents")
    held_out = id_bucket("doc_id", 4) == 2
    model = fitted_toxicity(docs, read_table(spark, folder, "labels"), ~held_out)
    scored = with_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
