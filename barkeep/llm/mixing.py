"""Mixing sources to target weights by Poisson replication.

A source that should make up more of the corpus than it does is repeated, one
that should make up less is thinned out. The mean number of copies of a
document is the target size of its source over the size it has. Each document
draws its own number of copies from the Poisson distribution with that mean,
by inverting the distribution at a uniform number hashed from the document and
the seed: no state is shared, and a retried task draws the same numbers. The
copies are then dealt to partitions and ordered by another hash, which
shuffles the corpus as a whole.

Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm.tables import read_table
from barkeep.session import cut_lineage

#: The weights table is broadcast up to this many sources; beyond, it is joined by a shuffle.
BROADCAST_SOURCES = 200_000


def source_rates(docs: DataFrame, *, source: str = "source", text: str = "text", temperature: float = 0.5,
                 weights: dict[str, float] | None = None, epochs: float = 1.0) -> DataFrame:
    """Mean number of copies (``rate``) for each source; sizes are counted in bytes over all documents.

    Without ``weights`` a source's target share is its size to the power
    ``temperature``, normalised: 1 keeps the mix, 0 makes all sources equal.
    With ``weights`` shares are in proportion to them; sources not named get
    none. The result is ``epochs`` times as large as the corpus on average.
    A null source is a source of its own. Empty sources have rate ``epochs``.
    """
    sizes = docs.groupBy(F.col(source).alias("mix_source")).agg(
        F.sum(F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("double")).alias("size"))
    if weights is None:
        wanted = F.when(F.col("size") > 0, F.pow("size", F.lit(temperature))).otherwise(0.0)
    else:
        wanted = F.lit(0.0)
        for name, weight in weights.items():
            wanted = F.when(F.col("mix_source") == name, F.lit(float(weight))).otherwise(wanted)
    sizes = sizes.withColumn("wanted", F.when(F.col("size") > 0, wanted).otherwise(0.0))
    totals = sizes.agg(F.sum("size").alias("all_size"), F.sum("wanted").alias("all_wanted"))
    share = F.col("wanted") / F.col("all_wanted")
    rate = F.when(F.col("size") > 0, share * F.col("all_size") * epochs / F.col("size")).otherwise(epochs)
    return sizes.crossJoin(F.broadcast(totals)).select("mix_source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """The cumulative probabilities P(X <= 0), P(X <= 1), ... up to where they reach 1 in double precision.

    Summed from logarithms, so a large rate does not underflow.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("logp"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("steps"))

    def step(acc: Column, k: Column) -> Column:
        logp = acc["logp"] + F.log(rate) - F.log(k)
        total = acc["total"] + F.exp(logp)
        return F.struct(logp.alias("logp"), total.alias("total"), F.array_append(acc["steps"], total).alias("steps"))

    steps = F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: acc["steps"])
    return F.when(rate > 0, steps).otherwise(F.array(F.lit(1.0)))


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) hashed from ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17,
                copy_column: str | None = None, **mix) -> DataFrame:
    """``docs`` with each row repeated to meet its source's target weight, in shuffled order.

    Rows keep their columns; ``copy_column`` adds the copy's number from 1.
    Rows that share id and text draw the same number. Null ids, texts and
    sources are values like any other. Takes the options of ``source_rates``.
    """
    rates = cut_lineage(source_rates(docs, source=source, text=text, **mix)
                        .select("mix_source", poisson_steps(F.col("rate")).alias("mix_steps")))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    # A row travels as one column, so its names may be any.
    rows = docs.select(F.struct("*").alias("doc"), F.col(source).alias("doc_source"), F.col(doc_id).alias("key_id"),
                       F.xxhash64(F.col(text)).alias("key_text"))
    key = [F.col("key_id"), F.col("key_text")]
    copies = F.size(F.filter("mix_steps", lambda p: p <= uniform(F.lit(seed), *key)))
    drawn = (
        rows.join(rates, F.col("doc_source").eqNullSafe(F.col("mix_source")))
        .withColumn("mix_copies", copies)
        .where("mix_copies > 0")
        .withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies"))))
        .select("doc", "mix_copy", F.xxhash64(F.lit(seed + 1), *key, F.col("mix_copy")).alias("mix_place"))
    )
    shuffled = drawn.repartition("mix_place").sortWithinPartitions("mix_place")
    return shuffled.select("doc.*", *([F.col("mix_copy").alias(copy_column)] if copy_column else []))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` mixed so that each source's share goes with the square root of its size."""
    return mix_sources(read_table(spark, folder, "documents"), copy_column="copy")
