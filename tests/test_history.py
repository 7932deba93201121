"""Versions of drinks against a plain walk through the feed, with drinks spread over several ranges."""

import os
from collections import defaultdict

import pytest

import plain
from barkeep import jobs
from barkeep.operators.history import drink_version_history
from barkeep.sources.tables import read_feed


def _expected(rows):
    seen = defaultdict(list)
    for r in plain.records(rows):
        if plain.drink_id(r) is not None:
            seen[plain.drink_id(r)].append(r)
    out = []
    for drink_id, fetches in seen.items():
        versions, before = [], None
        for r in fetches:
            now = plain.content(r)
            if now != before:
                changed = [f for f in now if before and now[f] != before[f]]
                versions.append([drink_id, len(versions) + 1, r["fetched_at"], None, 0, r["strDrink"], changed])
                if before:
                    versions[-2][3] = r["fetched_at"]
            versions[-1][4] += 1
            before = now
        out += versions
    return sorted(out)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_versions(spark, data_root, name):
    folder = os.path.join(data_root, name)
    got = jobs.drink_version_history(spark, folder)
    assert sorted(map(list, got.collect())) == _expected(read_feed(spark, folder).collect())


def test_a_drink_fetched_most_often(spark, sf001):
    """Two drinks hold all rows, so their runs cross every range; content comes back and null differs from empty."""
    feed = read_feed(spark, sf001)
    record = feed.where("strInstructionsDE != ''").first().asDict()
    tags = [None, None, "", "a", "a", "a", None]
    rows = [{**record, "source_seq": i, "source_pos": 0, "idDrink": str(i % 2), "strTags": tags[i // 7 % 7]} for i in range(400)]
    made = spark.createDataFrame([tuple(r[c] for c in feed.columns) for r in rows], feed.schema)
    want = _expected(made.collect())
    assert len(want) == 50
    assert sorted(map(list, drink_version_history(made).collect())) == want
