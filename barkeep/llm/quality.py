"""Quality classifier by compression.

Two zstandard dictionaries are trained, one from good and one from bad
labelled text. Text compresses better with the dictionary of its own kind, so
the difference of the two compressed sizes over their sum tells them apart.
Texts are compressed in pieces, so that the dictionary matters as much at the
end of a long text as at its start, and whole texts are read. A logistic
regression on the differences and the compressed share (texts that repeat
themselves shrink to little with either dictionary) turns them into a score.

The dictionaries come from one half of a bounded sample of labelled documents
(``per_class``), the regression from the other half. The fitted model is under
a megabyte; every document is scored where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm.labelled import Calibration, labelled_sample
from barkeep.llm.tables import id_bucket, read_table

PIECE = 1000
DICTIONARY_BYTES = 64 << 10
LEVEL = 3


def pieces(text: bytes) -> list[bytes]:
    return [text[i:i + PIECE] for i in range(0, len(text), PIECE)] or [b""]


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for text like ``samples``; samples too few to train on are used as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join(samples)[-DICTIONARY_BYTES:].ljust(8, b" ")


class QualityModel:
    """Both dictionaries and the calibration; can be pickled."""

    def __init__(self, good: bytes, bad: bytes, calibration: Calibration | None = None):
        self.good, self.bad, self.calibration = good, bad, calibration

    def __getstate__(self):
        return self.good, self.bad, self.calibration

    def __setstate__(self, state):
        self.good, self.bad, self.calibration = state

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        if not hasattr(self, "_ready"):
            self._ready = []
            for content in (self.good, self.bad):
                trained = zstandard.ZstdCompressionDict(content)
                trained.precompute_compress(level=LEVEL)
                self._ready.append(zstandard.ZstdCompressor(
                    level=LEVEL, dict_data=trained, write_content_size=False, write_dict_id=False))
        return self._ready

    def features(self, texts: list[bytes]) -> np.ndarray:
        """Per text: size difference overall and at its worst piece, compressed share overall and at the least."""
        good, bad = (c.compress for c in self._compressors())
        out = np.empty((len(texts), 5))
        for row, text in enumerate(texts):
            sizes = np.array([(len(good(p)), len(bad(p)), len(p) + 20) for p in pieces(text)], dtype=float)
            g, b, n = sizes.sum(axis=0)
            differences = (sizes[:, 1] - sizes[:, 0]) / (sizes[:, 0] + sizes[:, 1])
            share = g / n
            out[row] = (b - g) / (b + g), differences.min(), share, (sizes[:, 0] / sizes[:, 2]).min(), 1 / np.sqrt(n)
        return out

    def score(self, texts: list[bytes]) -> np.ndarray:
        if not texts:
            return np.empty(0)
        return self.calibration.score(self.features(texts))


def _sampled_pieces(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Up to 16 pieces of each text, evenly spaced over the whole of it."""
    for batch in rows:
        found = [(piece, y) for text, y in zip(batch["text"], batch["y"], strict=True)
                 for piece in (lambda p: p[:: max(1, -(-len(p) // 16))])(pieces(text.encode()))]
        yield pd.DataFrame(found, columns=["piece", "y"])


def fit_quality(sample: DataFrame) -> QualityModel | None:
    """Fit on the (``text``, ``y``) rows of a bounded sample; None without both classes."""
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    gathered = sample.where(half == 0).mapInPandas(_sampled_pieces, "piece binary, y int").collect()
    by_class = [[bytes(r.piece) for r in gathered if r.y == y] for y in (0, 1)]
    if not all(by_class):
        return None
    model = QualityModel(train_dictionary(by_class[1]), train_dictionary(by_class[0]))

    def measure(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            features = model.features([t.encode() for t in batch["text"]])
            yield pd.DataFrame({"features": list(features), "y": batch["y"]})

    measured = sample.where(half == 1).mapInPandas(measure, "features array<double>, y int").collect()
    if len({r.y for r in measured}) < 2:
        return None
    model.calibration = Calibration(np.array([r.features for r in measured]), np.array([r.y for r in measured]))
    return model


def with_quality(docs: DataFrame, model: QualityModel | None, *, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 for each row's whole text.

    Null texts count as empty; without a model every score is 0.5.
    """
    if model is None:
        return docs.withColumn(score, F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = shared.value
        for texts in batches:
            yield pd.Series(fitted.score([t.encode() if t else b"" for t in texts]))

    return docs.withColumn(score, quality(F.col(text)))


def fitted_quality(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = 6000) -> QualityModel | None:
    return fit_quality(labelled_sample(docs, labels, "quality", usable, per_class))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of all ``documents``, learned from the labels of two thirds of the ids; the rest are held out."""
    docs = read_table(spark, folder, "documents")
    held_out = id_bucket("doc_id", 3) == 1
    model = fitted_quality(docs, read_table(spark, folder, "labels"), ~held_out)
    scored = with_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
