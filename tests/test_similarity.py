"""Similarity operators on small built baskets with copies, near copies and tiny sets."""

import itertools
import math
import random

import pytest

from barkeep.operators.similarity import similar_candidates, similar_exact, similar_minhash


def _baskets():
    base = ["gin", "lime", "sugar", "soda", "mint"]
    rows = []
    # Ten copies of one recipe: every pair of them has Jaccard 1.
    rows += [(i, sorted(base)) for i in range(1, 11)]
    # Near copies (5 of 6 shared names gives 5/6), a different recipe, small sets.
    rows.append((20, sorted(base + ["ice"])))
    rows.append((21, sorted(base[:4] + ["ice"])))
    rows.append((22, sorted(["rum", "cola", "lime"])))
    rows.append((23, sorted(["rum", "cola", "lime"])))
    rows.append((24, sorted(["rum", "cola"])))
    rows.append((25, []))
    return rows


def _brute(rows, threshold=0.8, min_size=3):
    sets = {d: set(items) for d, items in rows if len(items) >= min_size}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            out[(a, b)] = j
    return out


def test_exact_pairs_with_copies(spark):
    rows = _baskets()
    df = spark.createDataFrame(rows, "drink_id bigint, items array<string>")
    got = {(r.drink_a, r.drink_b): r.jaccard for r in similar_exact(df).collect()}
    want = _brute(rows)
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k]) for k in want)


def test_minhash_reports_each_pair_once_with_exact_jaccard(spark):
    rows = _baskets()
    df = spark.createDataFrame(rows, "drink_id bigint, items array<string>")
    out = similar_minhash(df).collect()
    got = {(r.drink_a, r.drink_b): r.jaccard for r in out}
    assert len(got) == len(out)
    sets = dict(rows)
    for (a, b), j in got.items():
        truth = len(set(sets[a]) & set(sets[b])) / len(set(sets[a]) | set(sets[b]))
        assert a < b and math.isclose(j, truth) and truth >= 0.6
    want = _brute(rows)
    assert len(set(got) & set(want)) >= 0.9 * len(want)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_exact_pairs_on_random_sets(spark, threshold):
    rng = random.Random(11)
    vocab = [f"n{k}" for k in range(30)]
    weights = [1.0 / (k + 1) for k in range(30)]
    base = [sorted(set(rng.choices(vocab, weights, k=rng.randint(3, 9)))) for _ in range(25)]
    rows = []
    for d in range(160):
        items = set(rng.choice(base))
        if rng.random() < 0.6:
            items.add(rng.choice(vocab))
        if rng.random() < 0.3 and len(items) > 1:
            items.discard(rng.choice(sorted(items)))
        rows.append((d, sorted(items)))
    df = spark.createDataFrame(rows, "drink_id bigint, items array<string>")
    got = {(r.drink_a, r.drink_b): r.jaccard for r in similar_exact(df, threshold=threshold).collect()}
    want = _brute(rows, threshold=threshold)
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k]) for k in want)


def test_few_names_bring_few_pairs_together(spark):
    """Made-up sets of four out of 20 names: hundreds hold each name, but only sets with a fifth name are similar to others."""
    rows = [(i, sorted(f"n{k}" for k in names)) for i, names in enumerate(itertools.combinations(range(20), 4)) if i % 4 == 0]
    rows += [(10_000 + i, sorted([*names, "ice"])) for i, names in rows[:50]]
    found = similar_candidates(spark.createDataFrame(rows, "drink_id bigint, items array<string>"), 0.8)
    assert {(r.drink_a, r.drink_b) for r in found.collect()} == set(_brute(rows))


def test_candidates_of_sets_of_all_sizes(spark):
    rng = random.Random(5)
    rows = []
    for i in range(150):
        names = rng.sample(range(60), rng.randint(3, 45))
        rows += [(3 * i, names), (3 * i + 1, names[1:]), (3 * i + 2, names[rng.randint(1, 5):] + [70 + i])]
    rows = [(i, sorted({f"n{k}" for k in names})) for i, names in rows]
    got = similar_exact(spark.createDataFrame(rows, "drink_id bigint, items array<string>"))
    assert {(r.drink_a, r.drink_b) for r in got.collect()} == set(_brute(rows))
