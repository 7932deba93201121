"""Importance resampling of small made-up texts against a plain computation."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from barkeep.llm import resample


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _buckets(text):
    w = _words(text)
    runs = [" ".join(w[i:i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1)]
    return Counter(zlib.crc32(r.encode()) % 10_000 for r in runs)


def test_weights_scores_and_draws(spark):
    rng = random.Random(3)
    say = lambda n: "".join(rng.choice(["red", "Fox", "ÉTÉ", "x1", "and", "ß", "İs"]) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n))
    texts = [None, "", "?!", "one", say(20_000), *[say(rng.randrange(60)) for _ in range(200)]]
    rows = [(i, t, 1, 2) for i, t in enumerate(texts)] + [(7, texts[7], 1, 2), (7, texts[8], 1, 2), (None, say(30), 1, 2)]
    items = [("a", "the red fox and the été"), ("b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank int, buckets int")
    target = spark.createDataFrame(items, "item_id string, text string")

    s, t = Counter(), Counter()
    for r in rows:
        s.update(_buckets(r[1]))
    for i in items:
        t.update(_buckets(i[1]))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    want = []
    for doc_id, text, *_ in rows:
        hits = _buckets(text)
        weight = sum(gain(b) * n for b, n in hits.items())
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append((doc_id, hits.total(), weight, score, len(_words(text)) >= 20))
    order = sorted((-r[3], r[0] or -1) for r in want if r[4])
    drawn = order[:5 * len(order) // 100]
    got = resample.importance_ranks(docs, target).collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == Counter(r[:4] for r in want)
    assert [(-r.score, r.doc_id or -1) for r in sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])] == drawn
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, len(drawn) + 1))

    left = resample.resampled(docs, target)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {None if i == -1 else i for _, i in drawn}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c " * 40)], "doc_id long, text string")
    assert resample.importance_ranks(none, some).count() == 0
    assert [r["rank"] for r in resample.importance_ranks(some, none, percent=100).collect()] == [1]
