"""The versions that the feed delivered of each drink.

A version is a run of fetches with the same content. Runs are found on a narrow
table (id, place in the feed, digest of the content) that is sorted into ranges,
not grouped by drink: a drink that was fetched very often is spread over several
ranges. One row per range carries over what the next one needs to go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkeep.operators.records import RECORD_KEY, distinct_records, german_text_filter, with_drink_id
from barkeep.schema import DEFAULT_SPEC, RECORD_FIELDS, FeedSpec
from barkeep.session import cut_lineage


def numbered_runs(rows: DataFrame, key: str, order: list[str], content: str, out: str = "run") -> DataFrame:
    """Number the runs of equal ``content`` within each ``key``, from 1 in ``order``, which is unique within the key."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(rows.repartitionByRange(parts, key, *order).withColumn("__range", F.spark_partition_id()))
    here, ranges = F.struct(key, content), Window.orderBy("__range")

    ends = ranged.groupBy("__range").agg(F.max_by(here, F.struct(key, *order)).alias("__last"))
    ends = ends.withColumn("__carried", F.lag("__last").over(ranges))
    before = F.lag(here).over(Window.partitionBy("__range").orderBy(key, *order))
    marked = ranged.join(F.broadcast(ends), "__range").withColumn("__before", F.coalesce(before, "__carried"))
    marked = marked.withColumn("__new", (~here.eqNullSafe(F.col("__before"))).cast("long"))

    # Only a range's last key can go on in the next range; how many runs it has had by then is added there.
    tails = marked.where(F.col(key) == F.col(f"__last.{key}")).groupBy("__range", F.col(key).alias("__key")).agg(F.sum("__new").alias("__n"))
    so_far = F.struct("__key", F.sum("__n").over(Window.partitionBy("__key").orderBy("__range")).alias("n"))
    tails = tails.select("__range", so_far.alias("__runs")).select("__range", F.lag("__runs").over(ranges).alias("__earlier"))
    earlier = F.when(F.col("__earlier.__key") == F.col(key), F.col("__earlier.n")).otherwise(0)
    inside = F.sum("__new").over(Window.partitionBy("__range", key).orderBy(*order))
    return marked.join(F.broadcast(tails), "__range").withColumn(out, inside + earlier).select(*rows.columns, out)


def drink_version_history(feed: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per version of each drink, with the period in which it was current and what changed.

    A fetch with the same content as the one before belongs to its version; a
    return to older content is a new one. ``changed_fields`` names the fields
    that differ from the version before, in record order. Rows landed twice
    count once; rows that the load can't use are left out.
    """
    fields = [f for f in RECORD_FIELDS if f != spec.id_field]
    order = list(spec.order)
    usable = with_drink_id(distinct_records(german_text_filter(feed, spec)), spec).where(F.col("drink_id").isNotNull())
    content = F.sha2(F.to_json(F.struct(*fields)), 256)  # null fields are left out, so they differ from empty ones
    runs = numbered_runs(usable.select("drink_id", *order, content.alias("content")), "drink_id", order, "content", "version")
    versions = runs.groupBy("drink_id", "version").agg(F.min(F.struct(*order)).alias("first"), F.count("*").alias("n_fetches"))
    versions = versions.select("drink_id", F.col("version").cast("int").alias("version"), "n_fetches", "first.*")
    texts = distinct_records(german_text_filter(feed, spec)).select(*RECORD_KEY, *fields)
    whole = cut_lineage(versions.join(texts, RECORD_KEY))

    before = whole.select("drink_id", (F.col("version") + 1).alias("version"), F.struct(*fields).alias("__before"))
    after = whole.select("drink_id", (F.col("version") - 1).alias("version"), F.col("fetched_at").alias("valid_to"))
    changed = F.array_compact(F.array(*[F.when(~F.col(f).eqNullSafe(F.col(f"__before.{f}")), F.lit(f)) for f in fields]))
    return whole.join(before, ["drink_id", "version"], "left").join(after, ["drink_id", "version"], "left").select(
        "drink_id",
        "version",
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
        "n_fetches",
        F.col("strDrink").alias("drink_name"),
        F.when(F.col("version") > 1, changed).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    )
