"""Basket analytics against brute-force computations in plain Python."""

import itertools
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from barkeep import jobs
from compare import duckdb_rows

WS = r"[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

BASKET_SQL = """
SELECT d.drink_id, i.ingredient_name
FROM stored_drinks d JOIN stored_measurements m ON d.drink_id = m.drink_id
JOIN stored_ingredients i ON i.ingredient_id = m.ingredient_id
"""


def fold(name):
    name = re.sub(f"^{WS}+|{WS}+$", "", name)
    return re.sub(f"{WS}+", " ", name).lower()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    _, rows = duckdb_rows(folder, BASKET_SQL)
    baskets = defaultdict(set)
    for drink_id, name in rows:
        baskets[drink_id].add(fold(name))
    return folder, dict(baskets)


def brute_itemsets(baskets, min_support):
    n = len(baskets)
    need = math.ceil(min_support * n)
    counts = Counter()
    frequent = {}
    level = [frozenset([x]) for x in {x for b in baskets.values() for x in b}]
    while level:
        counts = Counter()
        for b in baskets.values():
            for s in level:
                if s <= b:
                    counts[s] += 1
        kept = {s: c for s, c in counts.items() if c >= need}
        frequent.update(kept)
        keys = list(kept)
        level = list({a | b for a, b in itertools.combinations(keys, 2) if len(a | b) == len(a) + 1})
    return frequent, n


def test_frequent_itemsets(spark, case):
    folder, baskets = case
    frequent, n = brute_itemsets(baskets, 0.01)
    got = {tuple(r.items): (r.n_baskets, r.support) for r in jobs.ingredient_frequent_itemsets(spark, folder).collect()}
    want = {tuple(sorted(s)): (c, c / n) for s, c in frequent.items()}
    assert set(got) == set(want)
    for k, (c, sup) in want.items():
        assert got[k][0] == c and math.isclose(got[k][1], sup, rel_tol=1e-12)


def test_association_rules(spark, case):
    folder, baskets = case
    frequent, n = brute_itemsets(baskets, 0.01)
    want = {}
    for s, c in frequent.items():
        for item in s:
            ante = s - {item}
            if ante and c / frequent[ante] >= 0.2:
                conf = c / frequent[ante]
                want[(tuple(sorted(ante)), item)] = (c / n, conf, conf / (frequent[frozenset([item])] / n))
    got = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift)
           for r in jobs.ingredient_association_rules(spark, folder).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got[k], v))


def test_components(spark, case):
    folder, baskets = case
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for b in baskets.values():
        items = sorted(b)
        for x in items:
            find(x)
        for x in items[1:]:
            ra, rb = find(items[0]), find(x)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in parent:
        groups[find(x)].append(x)
    want = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r.ingredient: (r.component, r.component_size) for r in jobs.ingredient_components(spark, folder).collect()}
    assert got == want


def test_rank(spark, case):
    folder, baskets = case
    nodes = sorted({x for b in baskets.values() for x in b})
    idx = {x: i for i, x in enumerate(nodes)}
    m = len(nodes)
    w = np.zeros((m, m))
    for b in baskets.values():
        for a, c in itertools.permutations(b, 2):
            w[idx[a], idx[c]] += 1
    out = w.sum(axis=1)
    score = np.full(m, 1.0 / m)
    for _ in range(1000):
        spread = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 0.0)
        dangling = score[out == 0].sum()
        new = 0.15 / m + 0.85 * (score @ spread + dangling / m)
        if np.abs(new - score).sum() < 1e-15:
            score = new
            break
        score = new
    got = {r.ingredient: r.score for r in jobs.ingredient_rank(spark, folder).collect()}
    assert set(got) == set(nodes)
    for x in nodes:
        assert math.isclose(got[x], score[idx[x]], rel_tol=1e-3)


def exact_pairs(baskets, threshold=0.8, min_size=3):
    sets = {k: v for k, v in baskets.items() if len(v) >= min_size}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            out[(a, b)] = j
    return out


def test_similar_exact(spark, case):
    folder, baskets = case
    want = exact_pairs(baskets)
    got = {(r.drink_a, r.drink_b): r.jaccard for r in jobs.similar_recipes_exact(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k]) for k in want)


def test_similar_minhash(spark, case):
    folder, baskets = case
    exact = exact_pairs(baskets)
    rows = jobs.similar_recipes_minhash(spark, folder).collect()
    got = {(r.drink_a, r.drink_b): r.jaccard for r in rows}
    assert len(got) == len(rows)
    sets = {k: v for k, v in baskets.items() if len(v) >= 3}
    for (a, b), j in got.items():
        truth = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        assert math.isclose(j, truth) and truth >= 0.6
    if exact:
        assert len(set(got) & set(exact)) >= 0.9 * len(exact)
