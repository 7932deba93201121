"""Held-out checks of the models: the alcohol label must be learnt well, the category no worse than a constant guess."""

import os

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import functions as F

from barkeep import jobs
from barkeep.functions.text import fold_name, strip_ws
from barkeep.operators import baskets, learn, records
from barkeep.operators.learn import ALCOHOL_LABELS
from barkeep.sources.tables import Store, read_feed


def test_alcoholic_classifier_accuracy(spark, sf001):
    pred = jobs.alcoholic_classifier(spark, sf001)
    kept = records.kept_records(read_feed(spark, sf001))
    truth = kept.select("drink_id", F.lower(strip_ws("strAlcoholic")).alias("truth"))
    truth = truth.where(F.col("truth").isin(ALCOHOL_LABELS))
    joined = pred.join(truth, "drink_id")
    stats = joined.agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("predicted") == F.col("truth")).cast("int")).alias("ok")).first()
    assert pred.select("drink_id").distinct().count() == pred.count()
    assert stats.n > 100
    assert stats.ok / stats.n >= 0.90


def test_category_classifier_predicts_known_categories(spark, sf001):
    pred = jobs.category_classifier(spark, sf001)
    drinks = spark.read.parquet(os.path.join(sf001, "stored_drinks.parquet"))
    known = {r.c for r in drinks.select(F.lower(strip_ws("category")).alias("c")).distinct().collect()}
    rows = pred.collect()
    assert rows and len({r.drink_id for r in rows}) == len(rows)
    assert {r.predicted for r in rows} <= known


def test_recipe_clusters_cover_every_basket(spark, sf001):
    out = jobs.recipe_clusters(spark, sf001)
    assert out.select("drink_id").distinct().count() == out.count()
    assert out.where(F.col("cluster").isNull()).count() == 0


def test_recipe_clusters_group_similar_recipes(spark, sf001):
    out = jobs.recipe_clusters(spark, sf001).select("drink_id", "cluster")
    stored = Store.from_folder(spark, sf001)
    joined = out.join(baskets.baskets(stored.drinks, stored.measurements, stored.ingredients), "drink_id")
    counts = CountVectorizer(inputCol="items", outputCol="__c", binary=True).fit(joined).transform(joined)
    vectors = Normalizer(inputCol="__c", outputCol="features").transform(counts)
    arbitrary = vectors.withColumn("arbitrary", (F.abs(F.xxhash64("drink_id")) % 8).cast("int"))
    score = ClusteringEvaluator(featuresCol="features", predictionCol="cluster").evaluate(vectors)
    chance = ClusteringEvaluator(featuresCol="features", predictionCol="arbitrary").evaluate(arbitrary)
    assert score > chance + 0.05
    split = joined.groupBy("items").agg(F.count_distinct("cluster").alias("k")).where("k > 1")
    assert split.count() == 0


def test_category_model_is_no_worse_than_the_majority_class_on_held_out_drinks(spark, sf001):
    s = Store.from_folder(spark, sf001)
    stored = baskets.baskets(s.drinks, s.measurements, s.ingredients)
    drinks = learn.with_empty_items(s.drinks.select("drink_id", "category", "glass", "instructions"), stored)
    data = drinks.select(
        "drink_id",
        fold_name("category").alias("label_text"),
        learn.category_tokens("items", "glass", "instructions").alias("tokens"),
    ).where(F.col("label_text").isNotNull() & (F.col("label_text") != ""))
    held = F.xxhash64("drink_id") % 5 == 0
    train, test = data.where(~held), data.where(held)
    model = learn.category_classifier(train)
    predicted = learn.predict_labels(model, test)
    accuracy = predicted.agg(F.avg((F.col("predicted") == F.col("label_text")).cast("double"))).first()[0]
    majority = train.groupBy("label_text").count().orderBy(F.desc("count"), "label_text").first().label_text
    baseline = test.agg(F.avg((F.col("label_text") == majority).cast("double"))).first()[0]
    assert test.count() > 100
    assert accuracy >= baseline - 0.02
