"""Importance resampling: draw the documents that read most like a target corpus.

A text's features are its runs of one to three words, hashed into buckets. A
bucket's gain says how much more often it is hit in the target than in the
documents, on a log scale; a document's weight is the sum of its features'
gains. Adding Gumbel noise to the weights and taking the highest sums draws
without replacement, in proportion to the weights.

Words are cut once, by a tokenizers splitter that needs no training, and each
document's buckets are written to a table: the histogram and the weights both
read it. Counts, gains and draws cover all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm.tables import read_table
from barkeep.operators.keys import ordered_ids
from barkeep.session import cut_lineage, new_work_dir

#: What lies between words of a lower-cased text, whose bytes are read as characters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

BUCKETS = 10_000
LONGEST = 3
SEED = 42

#: Tasks that add up the histograms of all partitions.
ADDERS = 32

Batches = Iterator[pa.RecordBatch]


def _bucketed(texts: DataFrame) -> DataFrame:
    """Replace column ``text`` by ``n_words`` and ``buckets``, two bytes for each feature of the text."""

    def run(batches: Batches) -> Batches:
        from tokenizers import Regex, pre_tokenizers

        splitter = pre_tokenizers.Split(Regex(BETWEEN_WORDS), "removed")
        for batch in batches:
            n_words, buckets = [], []
            for text in batch["text"]:
                data = (text.as_py() or "").encode().lower()  # only A-Z change
                words = [data[start:end] for _, (start, end) in splitter.pre_tokenize_str(data.decode("latin-1"))]
                crcs = found = list(map(crc32, words))
                spaced = [b" " + word for word in words]
                for k in range(1, LONGEST):  # a longer window goes on from the checksum of the shorter one
                    found = list(map(crc32, spaced[k:], found))
                    crcs = crcs + found
                n_words.append(len(words))
                buckets.append((np.array(crcs, dtype=np.uint32) % BUCKETS).astype(np.uint16).tobytes())
            rest = [batch[c] for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(n_words, pa.int64()), pa.array(buckets, pa.binary())], names)

    others = texts.drop("text")
    names = [*others.columns, "n_words", "buckets"]
    schema = others.schema.add("n_words", "long").add("buckets", "binary")
    return texts.mapInArrow(run, schema)


def _numbers(column: pa.Array, kind: type) -> Iterator[np.ndarray]:
    return (np.frombuffer(value.as_buffer(), dtype=kind) for value in column)


def _added(column: str, kind: type) -> Callable[[Batches], Batches]:
    """A task's histogram, from the buckets of its rows or from other histograms."""

    def run(batches: Batches) -> Batches:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for numbers in _numbers(batch[column], kind):
                total += numbers if kind is np.int64 else np.bincount(numbers, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    return run


def histogram(bucketed: DataFrame) -> np.ndarray:
    """How often each bucket is hit; the partitions' counts are added by tasks, so few reach the driver."""
    counts = bucketed.select("buckets").mapInArrow(_added("buckets", np.uint16), "counts binary")
    sums = counts.repartition(ADDERS).mapInArrow(_added("counts", np.int64), "counts binary").collect()
    return sum((np.frombuffer(row.counts, dtype=np.int64) for row in sums), np.zeros(BUCKETS, dtype=np.int64))


def gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    s_all, t_all = int(docs.sum()), int(target.sum())
    return np.array([
        floor(1000 * log(float((t + 1) * (s_all + BUCKETS)) / float((s + 1) * (t_all + BUCKETS))))
        for s, t in zip(docs.tolist(), target.tolist(), strict=True)
    ], dtype=np.int64)


def _weighed(bucketed: DataFrame, gain: np.ndarray) -> DataFrame:
    """Replace ``buckets`` by ``n_features`` and ``weight``."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            weights = [(len(hit), int(gain[hit].sum())) for hit in _numbers(batch["buckets"], np.uint16)]
            sums = np.array(weights, dtype=np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], *map(pa.array, sums)], [*names, "n_features", "weight"])

    others = bucketed.drop("buckets")
    names = others.columns
    return bucketed.mapInArrow(run, others.schema.add("n_features", "long").add("weight", "long"))


def importance_ranks(
    docs: DataFrame, target: DataFrame, *, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
    percent: int = 5, least_words: int = 20,
) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``rank`` numbers the drawn documents by falling score, ties by rising id;
    the others have none. Drawn are ``percent`` in a hundred of the documents
    with ``least_words`` words or more. A text that is null or has no words
    has no features and weight 0; without a target, common features weigh
    least. Repeated rows are drawn one by one; a null id counts as empty text
    for the noise.
    """
    spark = docs.sparkSession
    landed = new_work_dir(spark, "buckets")
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_key"), F.col(text).alias("text"))
    _bucketed(texts).write.parquet(landed)
    bucketed = spark.read.parquet(landed)
    wanted = histogram(_bucketed(target.select(F.col(target_text).alias("text"))))

    name = F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = cut_lineage(_weighed(bucketed, gains(histogram(bucketed), wanted)).withColumn("score", F.col("weight") + noise))

    candidate = F.col("n_words") >= least_words
    drawn = scored.where(candidate).count() * percent // 100
    ranked = ordered_ids(scored.where(candidate).withColumn("_fall", -F.col("score")), "rank", ["_fall", "doc_id"], ["_fall"])
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    columns = ["doc_id", "text_key", "n_features", "weight", "score"]
    return ranked.select(*columns, rank.alias("rank")).unionAll(
        scored.where(~candidate).select(*columns, F.lit(None).cast("long").alias("rank")))


def resampled(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents, with their columns as they are.

    Takes the options of ``importance_ranks``. Rows with the same id and text
    stay or go together.
    """
    doc_id, text = options.get("doc_id", "doc_id"), options.get("text", "text")
    drawn = importance_ranks(docs, target, **options).where("rank is not null")
    ids = drawn.select(*[F.col(c).alias(f"__drawn_{c}") for c in ("doc_id", "text_key")]).distinct()
    same = docs[doc_id].eqNullSafe(ids["__drawn_doc_id"]) & (F.xxhash64(docs[text]) == ids["__drawn_text_key"])
    return docs.join(ids, same, "left_semi")


def resampling_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` weighed by their likeness to ``benchmark``, and the twentieth part that is drawn."""
    ranks = importance_ranks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return ranks.drop("text_key")
