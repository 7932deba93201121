"""Approximate aggregates stay within their stated error of the exact answer."""

import math
import os
from collections import defaultdict

import pytest

from barkeep import jobs
from barkeep.operators.reports import converted_lines, known_lines
from compare import duckdb_rows

EXACT_NAMES = """
SELECT d.category, count(DISTINCT i.ingredient_name) FROM stored_drinks d
JOIN stored_measurements m ON d.drink_id = m.drink_id JOIN stored_ingredients i ON i.ingredient_id = m.ingredient_id
GROUP BY d.category
"""


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    exact = dict(duckdb_rows(folder, EXACT_NAMES)[1])
    got = {r.category: r.approx_names for r in jobs.approx_distinct_ingredients(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_grams_quantiles_rank_error(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    lines = spark.read.parquet(os.path.join(folder, "stored_measurements.parquet"))
    drinks = spark.read.parquet(os.path.join(folder, "stored_drinks.parquet"))
    values = defaultdict(list)
    for r in converted_lines(known_lines(drinks, lines)).where("__grams IS NOT NULL").select("ingredient_id", "__grams").collect():
        values[r.ingredient_id].append(r["__grams"])
    rows = jobs.grams_quantiles(spark, folder).collect()
    assert {r.ingredient_id for r in rows} == set(values)
    for r in rows:
        v = sorted(values[r.ingredient_id])
        n = len(v)
        assert r.n == n
        for q, got in [(0.5, r.p50), (0.9, r.p90)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
