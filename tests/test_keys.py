"""Dense ordered ids, first-per-key and row repetition against brute force on small built inputs."""

import random

import pytest
from pyspark.sql import functions as F

from barkeep.operators.keys import first_per_key, ordered_ids
from barkeep.operators.records import repeat_rows


def _rows(n_requests, seed):
    rng = random.Random(seed)
    rows = []
    for seq in range(n_requests):
        fetched = rng.choice([100, 100, 200, 300])
        # Uneven request sizes, including empty requests and one large one.
        size = rng.choice([0, 1, 2, 3, 40]) if seq != 3 else 300
        for pos in range(size):
            rows.append((fetched, seq, pos, f"r{seq}-{pos}"))
    return rows


@pytest.mark.parametrize("parts", ["1", "3", "8"])
def test_ordered_ids_match_a_global_row_number(spark, parts):
    rows = _rows(60, seed=7)
    df = spark.createDataFrame(rows, "fetched_at int, source_seq int, source_pos int, tag string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        buckets = [F.col("fetched_at"), F.col("source_seq"), F.floor(F.col("source_pos") / 16)]
        got = ordered_ids(df, "rid", ["fetched_at", "source_seq", "source_pos"], buckets, start=5)
        got = {r.tag: r.rid for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    expected = {row[3]: i + 5 for i, row in enumerate(sorted(rows, key=lambda r: (r[0], r[1], r[2])))}
    assert got == expected


def test_ordered_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "fetched_at int, source_seq int, source_pos int")
    out = ordered_ids(df, "rid", ["fetched_at", "source_seq", "source_pos"], ["fetched_at", "source_seq"])
    assert out.collect() == []


def test_first_per_key_keeps_the_earliest_row_per_key(spark):
    rows = [("a", 3, "x"), ("a", 1, "y"), ("b", 2, "z"), ("a", 2, None), (None, 5, "n"), (None, 4, "m")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    got = sorted(first_per_key(df, ["k"], ["o"]).collect(), key=lambda r: (r.k is None, r.k))
    assert [(r.k, r.o, r.v) for r in got] == [("a", 1, "y"), ("b", 2, "z"), (None, 4, "m")]


def test_repeat_rows_splits_large_counts(spark):
    rows = [("a", 0), ("b", 1), ("c", 7), ("d", 25), (None, 3)]
    df = spark.createDataFrame(rows, "k string, n long")
    got = sorted((r.k or "") for r in repeat_rows(df, "n", chunk=4).collect())
    want = sorted((k or "") for k, n in rows for _ in range(n))
    assert got == want
