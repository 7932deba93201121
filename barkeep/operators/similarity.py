"""Pairs of drinks with nearly the same ingredient sets.

Neither method joins drinks on every shared ingredient: a common ingredient
(say, ice in a quarter of all drinks) would make that join quadratic.

* Exact: common parts. Two sets of given sizes with Jaccard >= t share at least
  ``o = t/(1+t) * (|x|+|y|)`` names. The first ``k`` names that they share lie
  among the first ``|x| - o + k`` of each, so both sets list all choices of
  ``k`` names from there, for each size that a partner can have, and meet on
  equal ones. For recipes ``k`` is ``o``: then nearly all that meet are similar,
  and the work grows with the drinks and the pairs found, however few names there are.
* Approximate: MinHash with banding. ``bands * rows`` min-hashes per set; two
  sets become candidates when all ``rows`` hashes of some band agree, which is
  likely only for very similar sets. Where the names' hashed marks differ in more
  places than the names of similar sets could, a pair is dropped as it is met.
  The others are verified exactly too, so every reported Jaccard is exact.

Both methods first collapse drinks with the same set onto one representative
(the smallest id), so a recipe copied many times does not fill one candidate
group; its copies are paired with Jaccard 1 and expanded onto every pair found
between representatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import combinations
from math import ceil, comb, floor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.session import cut_lineage

EPS = 1e-9
#: Most choices of common names that a set lists for one size of its partners.
CHOICES = 500


def _sets(basket_df: DataFrame, min_size: int) -> DataFrame:
    return basket_df.where(F.size("items") >= min_size).select("drink_id", "items", F.size("items").alias("n"))


def _collapse(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Representatives of the distinct sets, and ``(drink_id, rep)`` for every drink.

    The representative is a grouped ``min`` (partially aggregated, so a very
    common set is reduced before the shuffle); items arrays are sorted, so
    equal sets are equal arrays.
    """
    reps = sets.groupBy("items", "n").agg(F.min("drink_id").alias("rep"))
    members = sets.join(reps.select("items", "rep"), "items").select("drink_id", "rep")
    return reps.select(F.col("rep").alias("drink_id"), "items", "n"), members


def _expand(rep_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs of drinks from pairs of representatives, plus copies of one set."""
    ma = members.select(F.col("rep").alias("drink_a"), F.col("drink_id").alias("__x"))
    mb = members.select(F.col("rep").alias("drink_b"), F.col("drink_id").alias("__y"))
    across = rep_pairs.join(ma, "drink_a").join(mb, "drink_b").select(
        F.least("__x", "__y").alias("drink_a"), F.greatest("__x", "__y").alias("drink_b"), "jaccard"
    )
    ca = members.select("rep", F.col("drink_id").alias("drink_a"))
    cb = members.select("rep", F.col("drink_id").alias("drink_b"))
    copies = ca.join(cb, "rep").where(F.col("drink_a") < F.col("drink_b")).select(
        "drink_a", "drink_b", F.lit(1.0).alias("jaccard")
    )
    return across.unionByName(copies)


def _verify(candidates: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    a = sets.select(F.col("drink_id").alias("drink_a"), F.col("items").alias("__ia"))
    b = sets.select(F.col("drink_id").alias("drink_b"), F.col("items").alias("__ib"))
    pairs = candidates.join(a, "drink_a").join(b, "drink_b")
    inter = F.size(F.array_intersect("__ia", "__ib"))
    union = F.size(F.array_union("__ia", "__ib"))
    scored = pairs.select("drink_a", "drink_b", (inter / union).alias("jaccard"))
    return scored.where(F.col("jaccard") >= F.lit(threshold))


@lru_cache(maxsize=None)
def _partners(n: int, threshold: float) -> list[tuple[int, int, int]]:
    """Per size that a similar, different set can have: the size, how many names to choose, and from how many."""
    found = []
    for other in range(ceil(n * threshold - EPS), floor(n / threshold + EPS) + 1):
        larger = max(n, other)
        shared = ceil(threshold / (1 + threshold) * (n + other) - EPS)
        if shared > min(n, other) or shared == larger:
            continue
        k = shared
        while k > 1 and comb(larger - shared + k, k) > CHOICES:
            k -= 1
        found.append((other, k, n - shared + k))
    return found


def similar_candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of different ``sets`` (sorted ``items``) that hold all with Jaccard >= ``threshold``, and few others."""

    def list_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                rows = []
                for drink_id, items in zip(*(c.to_pylist() for c in some.columns), strict=True):
                    n = len(items)
                    for other, k, first in _partners(n, threshold):
                        sizes = f"{min(n, other)} {max(n, other)}"
                        for names in combinations(items[:first], k):
                            part = blake2b("\n".join((sizes, *names)).encode(), digest_size=8).digest()
                            rows.append((drink_id, int.from_bytes(part, "big", signed=True), n <= other, n >= other))
                if rows:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], ["drink_id", "part", "smaller", "larger"])

    parts = sets.select("drink_id", "items").mapInArrow(list_parts, "drink_id long, part long, smaller boolean, larger boolean")
    parts = cut_lineage(parts)
    a = parts.where("smaller").select(F.col("drink_id").alias("__a"), "part", F.col("larger").alias("__same"))
    b = parts.where("larger").select(F.col("drink_id").alias("__b"), "part")
    met = a.join(b, "part").where(~F.col("__same") | (F.col("__a") < F.col("__b")))
    return met.select(F.least("__a", "__b").alias("drink_a"), F.greatest("__a", "__b").alias("drink_b")).distinct()


def similar_exact(basket_df: DataFrame, threshold: float = 0.8, min_size: int = 3) -> DataFrame:
    """All pairs ``drink_a < drink_b`` with exact Jaccard >= ``threshold``."""
    sets, members = _collapse(_sets(basket_df, min_size))
    return _expand(_verify(similar_candidates(sets, threshold), sets, threshold), members)


def minhash_signatures(sets: DataFrame, n_hashes: int, seed: int = 17) -> DataFrame:
    """Add ``sig``: for each of ``n_hashes`` seeded hash functions, the minimum over the set."""
    sig = F.transform(
        F.sequence(F.lit(0), F.lit(n_hashes - 1)),
        lambda i: F.array_min(F.transform("items", lambda x: F.xxhash64(i + F.lit(seed), x))),
    )
    return sets.withColumn("sig", sig)


def similar_minhash(
    basket_df: DataFrame, threshold: float = 0.8, min_size: int = 3, bands: int = 8, rows: int = 4, seed: int = 17
) -> DataFrame:
    """Pairs found by MinHash banding, reported with their exact Jaccard (>= ``threshold``).

    With 8 bands of 4 rows a pair at Jaccard 0.8 is found with probability
    1 - (1 - 0.8**4)**8, about 0.985.
    """
    sets, members = _collapse(_sets(basket_df, min_size))
    signed = minhash_signatures(sets, bands * rows, seed)
    band_keys = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda j: F.struct(j.alias("band"), F.xxhash64(F.slice("sig", j * rows + 1, rows)).alias("bucket")),
    )
    marks = F.expr("aggregate(items, 0L, (marks, x) -> marks ^ shiftleft(1L, cast(pmod(xxhash64(x), 64) AS int)))")
    buckets = signed.select("drink_id", "n", marks.alias("marks"), F.explode(band_keys).alias("k"))
    a = buckets.select(F.col("drink_id").alias("drink_a"), F.col("n").alias("__na"), F.col("marks").alias("__ma"), "k.band", "k.bucket")
    b = buckets.select(F.col("drink_id").alias("drink_b"), F.col("n").alias("__nb"), F.col("marks").alias("__mb"), "k.band", "k.bucket")
    # each name that only one set has changes one mark, so similar sets differ in few
    apart = F.bit_count(F.col("__ma").bitwiseXOR(F.col("__mb")))
    most = (F.col("__na") + F.col("__nb")) * F.lit((1 - threshold) / (1 + threshold)) + F.lit(EPS)
    candidates = (
        a.join(b, ["band", "bucket"]).where((F.col("drink_a") < F.col("drink_b")) & (apart <= most))
        .select("drink_a", "drink_b").distinct()
    )
    return _expand(_verify(candidates, sets, threshold), members)
