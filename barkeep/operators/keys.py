"""Key operators: first-wins per key and dense ids in a given order.

Dense ids without a global sort. A single ``row_number`` over the whole data
would run in one task, and ``monotonically_increasing_id`` is neither dense nor
stable under recomputation. Instead rows are cut into buckets by values that
are a prefix of the order (for a feed: request time, request and position
block). Each bucket is small and contiguous in the order, so ids are the
prefix sum of the bucket counts before it plus a ``row_number`` inside it. The
bucket table has one row per bucket, a small fraction of the data, but on a
large feed still far too many rows for one task; its prefix sum is itself
computed in parallel (see ``_bucket_offsets``). The result is deterministic,
so a retried task or a rerun gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from barkeep.session import cut_lineage

DEFAULT_BLOCK = 4096


def first_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Keep per ``key`` the row that comes first by ``order``.

    Written as an aggregation (``min_by``) rather than a window: the partial
    aggregate runs before the shuffle, so a key holding a large share of the
    rows is reduced on the map side instead of landing in one task.
    """
    cols = df.columns
    payload = F.struct(*[F.col(c) for c in cols])
    winner = df.groupBy(*key).agg(F.min_by(payload, F.struct(*[F.col(c) for c in order])).alias("__w"))
    return winner.select("__w.*")


def ordered_ids(
    df: DataFrame,
    id_col: str,
    order: list[str],
    bucket: list[Column | str],
    start: int | Column = 1,
) -> DataFrame:
    """Number the rows of ``df`` densely from ``start`` in ``order``.

    ``bucket`` must be expressions whose values are constant on contiguous runs
    of ``order`` (for instance a prefix of it, or an integer column divided by a
    block size). ``order`` must be unique per row.
    """
    names = [f"__b{i}" for i in range(len(bucket))]
    keyed = df.select("*", *[(F.col(b) if isinstance(b, str) else b).alias(n) for b, n in zip(bucket, names)])
    counts = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("__n"))
    offsets = _bucket_offsets(counts, names)
    within = Window.partitionBy(*names).orderBy(*order)
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = keyed.join(offsets, names).withColumn(
        id_col, (start_col - 1 + F.col("__off") + F.row_number().over(within)).cast("bigint")
    )
    return numbered.drop(*names, "__off")


def _bucket_offsets(counts: DataFrame, names: list[str]) -> DataFrame:
    """Exclusive prefix sum of ``__n`` over the buckets ``names``, in parallel.

    The bucket table is cut into contiguous key ranges (``repartitionByRange``)
    and reliably checkpointed together with its range number, so the ranges
    stay the same if a later stage is recomputed after a lost executor. Each
    range is summed, the per-range totals (one row per range, as many as the
    shuffle partitions) get their own prefix sum, and a running sum inside each
    range adds the rest. No step holds more than one range in a task.
    """
    spark = counts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(counts.repartitionByRange(parts, *names).withColumn("__r", F.spark_partition_id()))
    totals = ranged.groupBy("__r").agg(F.sum("__n").alias("__rn"))
    earlier = Window.orderBy("__r").rowsBetween(Window.unboundedPreceding, -1)
    range_off = totals.select("__r", F.coalesce(F.sum("__rn").over(earlier), F.lit(0)).alias("__roff"))
    inside = Window.partitionBy("__r").orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(F.broadcast(range_off), "__r").select(
        *names, (F.col("__roff") + F.coalesce(F.sum("__n").over(inside), F.lit(0))).alias("__off")
    )


def feed_buckets(block: int = DEFAULT_BLOCK) -> list[Column]:
    """Bucket expressions for feed order (fetched_at, source_seq, source_pos)."""
    return [F.col("fetched_at"), F.col("source_seq"), F.floor(F.col("source_pos") / block)]


def orphan_audit(drinks: DataFrame, ingredients: DataFrame, measurements: DataFrame) -> DataFrame:
    """Bridge rows whose drink or ingredient is missing from the stored tables.

    A null drink id is not a missing drink. Both parent tables are reduced to
    their key column, so the joins carry only ids.
    """
    d = drinks.select(F.col("drink_id").alias("__d"), F.lit(True).alias("__has_d")).distinct()
    i = ingredients.select(F.col("ingredient_id").alias("__i"), F.lit(True).alias("__has_i")).distinct()
    m = measurements.select("measurement_id", "drink_id", "ingredient_id")
    joined = m.join(d, m.drink_id == d.__d, "left").join(i, m.ingredient_id == i.__i, "left")
    no_drink = F.col("drink_id").isNotNull() & F.col("__has_d").isNull()
    no_ing = F.col("__has_i").isNull()
    missing = (
        F.when(no_drink & no_ing, "both").when(no_drink, "drink").when(no_ing, "ingredient")
    )
    return joined.where(no_drink | no_ing).select(
        "measurement_id", "drink_id", "ingredient_id", missing.alias("missing")
    )
