"""The load, its resume, the load from responses, and table maintenance."""

import os

from pyspark.sql import functions as F

from barkeep.operators import entities, records
from barkeep.plans import load
from barkeep.sources.tables import read_feed, read_responses
from compare import normalise

TABLES = ["drinks", "ingredients", "measurements", "rejects"]


def tables(spark, root):
    return {t: normalise(spark.read.parquet(f"{root}/{t}").collect()) for t in TABLES}


def test_load_writes_the_operator_tables(spark, sf001, scratch_dir):
    feed = read_feed(spark, sf001)
    root = os.path.join(scratch_dir, "load")
    load.run_load(spark, feed, root)
    kept = records.kept_records(feed)
    slots = entities.kept_slots(kept)
    dictionary = entities.ingredient_dictionary(slots)
    assert tables(spark, root)["drinks"] == normalise(entities.drink_entities(kept).collect())
    assert tables(spark, root)["ingredients"] == normalise(dictionary.collect())
    assert tables(spark, root)["measurements"] == normalise(entities.measurement_bridge(slots, dictionary).collect())
    counts = load.load_counts(spark, root).first()
    assert counts.n_rejected == records.first_wins_rejects(feed).count()


def test_ids_are_dense_and_independent_of_partitioning(spark, sf001, scratch_dir):
    feed = read_feed(spark, sf001)
    a, b = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "b")
    load.run_load(spark, feed, a)
    load.run_load(spark, feed.repartition(7, "idDrink"), b)
    assert tables(spark, a) == tables(spark, b)
    for t, col in [("ingredients", "ingredient_id"), ("measurements", "measurement_id")]:
        ids = spark.read.parquet(f"{a}/{t}").agg(F.min(col), F.max(col), F.count(col), F.count_distinct(col)).first()
        assert ids[0] == 1 and ids[1] == ids[2] == ids[3]


def test_reload_and_resume_give_one_run_tables(spark, sf001, scratch_dir):
    feed = read_feed(spark, sf001)
    once, resumed = os.path.join(scratch_dir, "once"), os.path.join(scratch_dir, "resumed")
    load.run_load(spark, feed, once)
    load.run_load(spark, feed, once)
    load.run_load(spark, feed, resumed, steps=["records", "rejects", "drinks"])
    assert load.finished_steps(spark, resumed, load.input_fingerprint(feed)) == {"records", "rejects", "drinks"}
    assert load.finished_steps(spark, resumed, "some other input") == set()
    load.run_load(spark, feed, resumed, resume=True)
    assert tables(spark, once) == tables(spark, resumed)


def test_load_from_responses_counts(spark, sf001, scratch_dir):
    responses = read_responses(spark, sf001)
    root = os.path.join(scratch_dir, "responses")
    counts = load.load_from_responses(spark, responses, root, database="barkeep_test_responses").first()
    assert counts.n_drinks == spark.table("barkeep_test_responses.drinks").count()
    failed = responses.where(F.col("status").isNull() | (F.col("status") != 200)).count()
    assert counts.n_rejected >= failed


def test_a_replaced_feed_file_is_loaded_afresh(spark, data_root, tmp_path):
    """The file keeps its name; only its size and time tell that it is another one."""
    whole = read_feed(spark, os.path.join(data_root, "sf0.001"))
    loaded = []
    for part in ["source_seq % 2 = 0", "true", "true"]:
        whole.where(part).toPandas().to_parquet(tmp_path / "recipe_feed.parquet", coerce_timestamps="us")
        spark.catalog.refreshByPath(str(tmp_path))
        load.run_load(spark, read_feed(spark, str(tmp_path)), str(tmp_path / "load"), resume=True)
        loaded.append(spark.read.parquet(str(tmp_path / "load" / "drinks")).count())
    assert loaded[0] < loaded[1] == loaded[2] == load.records.kept_records(whole).count()
    same = [load.input_fingerprint(read_feed(spark, str(tmp_path))) for _ in range(2)]
    assert same[0] == same[1] != load.input_fingerprint(read_feed(spark, os.path.join(data_root, "sf0.001")))
