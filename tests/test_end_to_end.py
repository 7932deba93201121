"""A small built feed, loaded end to end, with the load report's questions and bad input."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barkeep.operators import questions
from barkeep.plans import load
from barkeep.schema import RECIPE_FEED

FETCHED = dt.datetime(2026, 1, 5, 10, 0, 0)

# Recipes made up for the test: (id, name, German text, alcohol label, [(ingredient, measure), ...]).
RECIPES = [
    ("1", "Amber Sour", "x", "Alcoholic", [("Blended whiskey", "2 oz"), ("Lemon", "Juice of 1/2"), ("Sugar", "1 tsp ")]),
    ("2", "Bare Juice", "x", "Alcoholic", [("Whisky", "1 shot"), ("Lemon juice", "1 oz")]),
    ("3", "Copper Pair", "x", "Alcoholic", [("Whisky", "1 oz"), ("Blended whiskey", "1 oz")]),
    ("4", "Dry Trio", "x", "Non alcoholic", [("Whisky", "1 oz"), ("Blended whiskey", "1 oz"), ("LEMON", "1")]),
    ("5", "Ember", "x", "Alcoholic", [("Sambuca", "1 1/2 cl ")]),
    ("6", "Ember", "x", "Alcoholic", [("Sambuca", "1/2 oz")]),
    ("7", "Flare", "x", "Alcoholic", [("Sambuca", "1 oz")]),
    ("8", "Guess", "x", "Alcoholic", [("Black Sambuca", "about 40 g")]),
    ("9", "Hidden", None, "Alcoholic", [("Whisky", "1 oz"), ("Lemon", "1"), ("Mint", "1")]),
    ("10", "Idle", "", "Alcoholic", [("Sambuca", "1 cl")]),
    ("11", "Jump", "x", "Alcoholic", [("Sugar", "1 cup"), (None, None), ("Sambuca", "1 cl")]),
    ("12", "Kitchen Sink", "x", "Alcoholic", [("Sugar", None), ("Ice", None), ("Soda", ""), ("Sambuca", None)]),
    ("13", "Lone", " ", "Alcoholic", []),
]


def _row(pos, drink_id, name, german, label, slots, date=None, seq=1):
    record = {f.name: None for f in RECIPE_FEED.fields}
    record.update(source_seq=seq, source_pos=pos, search_key="a", fetched_at=FETCHED, idDrink=drink_id,
                  strDrink=name, strInstructionsDE=german, strAlcoholic=label, dateModified=date)
    for i, (ingredient, measure) in enumerate(slots, start=1):
        record[f"strIngredient{i}"] = ingredient
        record[f"strMeasure{i}"] = measure
    return tuple(record[f.name] for f in RECIPE_FEED.fields)


def _feed(spark, recipes=RECIPES, extra=()):
    rows = [_row(pos, *r) for pos, r in enumerate(recipes)] + list(extra)
    return spark.createDataFrame(rows, RECIPE_FEED)


def _tables(spark, root):
    return tuple(spark.read.parquet(f"{root}/{t}") for t in ["drinks", "ingredients", "measurements"])


def _names(df):
    return sorted(r.drink_name for r in df.collect())


@pytest.mark.parametrize("parts", [1, 5])
def test_feed_loads_and_answers(spark, scratch_dir, parts):
    root = os.path.join(scratch_dir, "load")
    load.run_load(spark, _feed(spark).repartition(parts), root)
    counts = load.load_counts(spark, root).first()
    assert (counts.n_drinks, counts.n_ingredients, counts.n_measurements, counts.n_rejected) == (11, 10, 19, 0)
    d, i, m = _tables(spark, root)
    dictionary = [r.ingredient_name for r in i.orderBy("ingredient_id").collect()]
    assert dictionary == ["Blended whiskey", "Lemon", "Sugar", "Whisky", "Lemon juice", "LEMON", "Sambuca",
                          "Black Sambuca", "Ice", "Soda"]
    assert [r.ingredient_id for r in i.orderBy("ingredient_id").collect()] == list(range(1, 11))
    assert sorted(r.measurement_id for r in m.collect()) == list(range(1, 20))
    assert _names(questions.containing_all(d, m, i)) == ["Amber Sour", "Dry Trio"]
    assert _names(questions.matching_exactly(d, m, i)) == ["Amber Sour", "Copper Pair"]
    assert _names(questions.within_quantity(d, m, i)) == ["Ember", "Guess"]
    assert _names(questions.most_components(d, m)) == ["Amber Sour", "Dry Trio"]
    grams = {r.original_measurement: r.measurement for r in m.collect()}
    assert grams["1 1/2 cl "] == "15.00 g" and grams["1/2 oz"] == "14.15 g" and grams["about 40 g"] == "about 40 g"


def test_quantity_bound_is_inclusive(spark, scratch_dir):
    root = os.path.join(scratch_dir, "load")
    without_six = [r for r in RECIPES if r[0] != "6"]
    load.run_load(spark, _feed(spark, without_six), root)
    d, i, m = _tables(spark, root)
    assert _names(questions.within_quantity(d, m, i)) == ["Ember", "Guess"]


def test_bad_input_and_reload(spark, scratch_dir):
    root = os.path.join(scratch_dir, "load")
    extra = [
        _row(20, "1", "Amber Again", "x", "Alcoholic", [("Gin", "1 oz")], seq=2),
        _row(21, None, "No Id", "x", "Alcoholic", [("Gin", "1 oz")], seq=2),
        _row(22, "abc", "Bad Id", "x", "Alcoholic", [("Gin", "1 oz")], seq=2),
        _row(23, "30", "Full House", "x", "Alcoholic", [(f"Item {k}", "1 oz") for k in range(15)], seq=2),
        _row(24, "31", "Someday", "x", "Alcoholic", [("Gin", "1 oz")], date="soon", seq=2),
    ]
    feed = _feed(spark, extra=extra)
    load.run_load(spark, feed, root)
    first = load.load_counts(spark, root).first()
    assert first.n_rejected == 3
    d, i, m = _tables(spark, root)
    assert d.where("drink_id = 1").first().drink_name == "Amber Sour"
    assert m.where("drink_id = 1").count() == 3
    assert m.where("drink_id = 30").count() == 15
    assert d.where("drink_id = 31").first().date_modified is None
    assert i.where(F.col("ingredient_name") == "Gin").count() == 1
    reasons = sorted(r.reason for r in spark.read.parquet(f"{root}/rejects").collect())
    assert reasons == ["bad_id", "bad_id", "duplicate_id"]
    load.run_load(spark, feed, root)
    assert load.load_counts(spark, root).first() == first


def test_empty_feed(spark, scratch_dir):
    root = os.path.join(scratch_dir, "load")
    load.run_load(spark, _feed(spark, recipes=[]), root)
    counts = load.load_counts(spark, root).first()
    assert (counts.n_drinks, counts.n_ingredients, counts.n_measurements, counts.n_rejected) == (0, 0, 0, 0)
    d, i, m = _tables(spark, root)
    for answer in [questions.containing_all(d, m, i), questions.matching_exactly(d, m, i),
                   questions.within_quantity(d, m, i), questions.most_components(d, m)]:
        assert answer.count() == 0


def test_validation_writes_quarantined_and_passed_partitions(spark, scratch_dir):
    root = os.path.join(scratch_dir, "validation")
    extra = [_row(20, "1", "Amber Again", "x", "Alcoholic", [("Gin", "1 oz")], seq=2)]
    quarantined = load.validate_feed(spark, _feed(spark, extra=extra), root)
    problems = {r.idDrink: r.problems for r in quarantined.collect()}
    assert problems == {"9": ["missing_german_text"], "10": ["missing_german_text"], "11": ["slot_gap"],
                        "1": ["duplicate_id"]}
    passed = spark.read.parquet(f"{root}/records/status=passed")
    assert passed.count() == len(RECIPES) + 1 - len(problems)
    assert load.validate_feed(spark, _feed(spark, recipes=[]), os.path.join(scratch_dir, "empty")).count() == 0
