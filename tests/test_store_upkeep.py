"""Stored tables after a merge and a repair against plain Python, and commits that stop halfway."""

import os
from collections import Counter, defaultdict
from datetime import datetime

import pytest

import plain
from barkeep import jobs
from barkeep.functions.measures import with_conversion
from barkeep.operators.repair import first_periods, repair_tables
from barkeep.sources.tables import Store


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _date(text):
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if plain.DATE.fullmatch(text or "") else None
    except ValueError:
        return None


def test_repair(spark, folder):
    stored = Store.from_folder(spark, folder)
    fold = lambda name: " ".join(name.split()).lower()
    first = {}
    for r in sorted(stored.ingredients.collect()):
        first.setdefault(fold(r.ingredient_name), r)
    kept = {r.ingredient_id: first[fold(r.ingredient_name)] for r in stored.ingredients.collect()}
    drinks = {r.drink_id for r in stored.drinks.collect()}
    by_drink = defaultdict(list)
    for r in sorted(stored.measurements.collect(), key=lambda r: r.measurement_id):
        by_drink[r.drink_id].append(r)
    want = []
    for drink_id, lines in by_drink.items():
        if drink_id in drinks:
            row = [((kept[r.ingredient_id].ingredient_id if r.ingredient_id in kept else r.ingredient_id), r.original_measurement) for r in lines]
            length = next(n for n in range(1, len(row) + 1) if len(row) % n == 0 and row[:n] * (len(row) // n) == row)
            want += [(r.measurement_id, drink_id, i, kept[i].ingredient_name if i in kept else None, text)
                     for r, (i, text) in list(zip(lines, row, strict=True))[:length]]
    got = jobs.repair_stored_tables(spark, folder)
    fresh = with_conversion(got.drop("measurement"), "original_measurement").select(*got.columns)
    assert got.exceptAll(fresh).isEmpty()
    assert sorted(tuple(r) for r in got.drop("measurement").collect()) == sorted(want, key=lambda r: r[0])

    once = repair_tables(stored)
    twice = repair_tables(Store(stored.drinks, once.ingredients, once.measurements))
    assert twice.quarantine.isEmpty()
    for a, b in [(once.ingredients, twice.ingredients), (once.measurements, twice.measurements)]:
        assert Counter(a.collect()) == Counter(b.collect())


def test_shortest_repeated_sequence(spark):
    rows = {"abab": 2, "aaaa": 1, "aba": 3, "a": 1, "abcabcabc": 3, "aabaab": 3, "abcdabce": 8, "-a-a": 2, "---": 1}
    lines = [(key, i, None if c == "-" else c) for key, n in rows.items() for i, c in enumerate(key)]
    kept = first_periods(spark.createDataFrame(lines, "key string, at int, what string"), "key", "at", ["what"])
    assert Counter(r.key for r in kept.collect()) == rows
