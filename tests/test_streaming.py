"""Streaming jobs: input lands in scrambled order across restarts; results equal batch answers."""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from barkeep.functions.measures import with_conversion
from barkeep.operators import records
from barkeep.plans.load import responses_as_feed
from barkeep.schema import RECIPE_FEED
from barkeep.streaming import feed_streams as fs
from compare import normalise

N_PARTS = 4


def land_parts(spark, df, key, landing, staging):
    """Write ``df`` as N_PARTS single files, split on ``key``, and return them latest-first."""
    parts = []
    for k in range(N_PARTS):
        out = os.path.join(staging, f"part{k}")
        df.where(F.pmod(F.col(key), F.lit(N_PARTS)) == k).coalesce(1).write.parquet(out)
        parts.append(glob.glob(os.path.join(out, "*.parquet"))[0])
    return list(reversed(parts))


def drop_in(files, landing):
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(landing, f"{os.path.basename(os.path.dirname(f))}-{i}.parquet"))


@pytest.fixture()
def dirs():
    base = tempfile.mkdtemp(prefix="barkeep-stream-", dir="/tmp")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    return base, landing


def run_twice(spark, landing, parts, schema, start, root):
    """First run sees half of the files, the restart sees the rest."""
    drop_in(parts[:2], landing)
    fs.wait(start(fs.read_stream(spark, landing, schema, files_per_batch=1), root))
    drop_in(parts[2:], landing)
    fs.wait(start(fs.read_stream(spark, landing, schema, files_per_batch=1), root))


# The feed spans 30 days of fetch times, so a 31-day lateness drops nothing.
LATENESS = [None, "31 days"]


@pytest.mark.parametrize("lateness", LATENESS)
def test_ingredient_counts_across_restart(spark, sf001, dirs, lateness):
    base, landing = dirs
    feed = spark.read.schema(RECIPE_FEED).parquet(os.path.join(sf001, "recipe_feed.parquet"))
    parts = land_parts(spark, feed, "source_seq", landing, os.path.join(base, "staging"))
    root = os.path.join(base, "out")

    def start(stream, out):
        return fs.start_ingredient_counts(stream, out, lateness=lateness)

    run_twice(spark, landing, parts, RECIPE_FEED, start, root)
    got = fs.ingredient_counts(spark, root)
    slots = records.slot_unpivot(records.distinct_records(feed), records.RECORD_KEY)
    want = slots.groupBy("ingredient_name").agg(
        F.count(F.lit(1)).alias("n_slots"), F.count_distinct(*records.RECORD_KEY).alias("n_records")
    )
    assert normalise(got.collect()) == normalise(want.collect())


@pytest.mark.parametrize("lateness", LATENESS)
def test_hourly_counts_across_restart(spark, sf001, dirs, lateness):
    base, landing = dirs
    feed = spark.read.schema(RECIPE_FEED).parquet(os.path.join(sf001, "recipe_feed.parquet"))
    parts = land_parts(spark, feed, "source_pos", landing, os.path.join(base, "staging"))
    root = os.path.join(base, "out")

    def start(stream, out):
        return fs.start_hourly_counts(stream, out, lateness=lateness)

    run_twice(spark, landing, parts, RECIPE_FEED, start, root)
    got = fs.hourly_counts(spark, root)
    want = feed.groupBy(F.window("fetched_at", "1 hour").start.alias("window_start")).agg(
        F.count_distinct("source_seq", "source_pos").alias("n_records"),
        F.count_distinct("source_seq").alias("n_requests"),
        F.count_distinct("search_key").alias("n_keys"),
    )
    assert normalise(got.collect()) == normalise(want.collect())


@pytest.mark.parametrize("lateness", LATENESS)
def test_measure_conversion_across_restart(spark, sf001, dirs, lateness):
    base, landing = dirs
    feed = spark.read.schema(RECIPE_FEED).parquet(os.path.join(sf001, "recipe_feed.parquet"))
    parts = land_parts(spark, feed, "source_seq", landing, os.path.join(base, "staging"))
    root = os.path.join(base, "out")

    def start(stream, out):
        return fs.start_measure_conversion(stream, out, lateness=lateness)

    run_twice(spark, landing, parts, RECIPE_FEED, start, root)
    got = spark.read.parquet(os.path.join(root, "rows"))
    slots = records.slot_unpivot(records.distinct_records(feed), [*records.RECORD_KEY, "idDrink"])
    want = with_conversion(slots, "measure", "measurement").select(
        *records.RECORD_KEY, "slot", "idDrink", "ingredient_name", F.col("measure").alias("original_measurement"),
        "measurement",
    )
    assert got.count() == got.select(*records.RECORD_KEY, "slot").distinct().count()
    assert normalise(got.collect()) == normalise(want.collect())


def test_hourly_counts_ignore_rows_later_than_the_lateness(spark, sf001, dirs):
    base, landing = dirs
    feed = spark.read.schema(RECIPE_FEED).parquet(os.path.join(sf001, "recipe_feed.parquet"))
    recent = feed.where(F.dayofmonth("fetched_at") >= 29)
    old = feed.where(F.dayofmonth("fetched_at") <= 2)
    staging = os.path.join(base, "staging")
    files = []
    for name, part in [("recent", recent), ("old", old)]:
        part.coalesce(1).write.parquet(os.path.join(staging, name))
        files.append(glob.glob(os.path.join(staging, name, "*.parquet"))[0])
    root = os.path.join(base, "out")
    for f in files:
        drop_in([f], landing)
        stream = fs.read_stream(spark, landing, RECIPE_FEED, files_per_batch=1)
        fs.wait(fs.start_hourly_counts(stream, root, lateness="1 hour"))
    got = fs.hourly_counts(spark, root)
    want = recent.groupBy(F.window("fetched_at", "1 hour").start.alias("window_start")).agg(
        F.count_distinct("source_seq", "source_pos").alias("n_records"),
        F.count_distinct("source_seq").alias("n_requests"),
        F.count_distinct("search_key").alias("n_keys"),
    )
    assert old.count() > 0
    assert normalise(got.collect()) == normalise(want.collect())


def test_a_stream_reads_a_table_of_part_files(spark, sf001, scratch_dir):
    from barkeep import jobs

    feed = spark.read.parquet(f"{sf001}/recipe_feed.parquet")
    feed.repartition(3).write.parquet(f"{scratch_dir}/recipe_feed.parquet")
    parts, single = (jobs.stream_hourly_fetch_counts(spark, f) for f in (scratch_dir, sf001))
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, single.collect()))
