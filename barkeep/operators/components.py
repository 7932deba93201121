"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.session import cut_lineage


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(``node``, ``component``) for every node with an edge; the component is its smallest node.

    Alternates two steps until the edges no longer change: every node hands its
    larger neighbours to its smallest one, then its smaller ones too. The depth
    of the graph shrinks by a factor each round, so chains take a number of
    rounds in proportion to the logarithm of their length. Minima are
    aggregated before they are joined back; no node's neighbours are collected.
    Edges with a null end are ignored.
    """
    high, low = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    pairs = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).select(high, low).distinct()
    pairs = cut_lineage(pairs)
    state = _fingerprint(pairs)
    while True:
        both = pairs.unionAll(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = cut_lineage(small.unionAll(least.select("u", F.col("m").alias("v"))).distinct())
        before, state = state, _fingerprint(pairs)
        if state == before:
            break
    leaves = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return leaves.unionAll(pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _fingerprint(pairs: DataFrame) -> tuple:
    mixed = F.xxhash64("u", "v")
    return tuple(pairs.agg(F.count("*"), F.sum(F.shiftright(mixed, 20)), F.bit_xor(mixed)).first())
