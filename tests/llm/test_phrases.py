"""Phrase mining on made-up texts against a plain count, with the words spread over few and many containers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from barkeep.llm import phrases


def expected(rows, least, top):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(5):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - max(k, 1) + 1))
    out = []
    for lang, f in counts.items():
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inside = {longer[i:j] for longer in frequent for i in range(len(longer)) for j in range(i + 2, len(longer) + 1)
                  if j - i < len(longer) and 100 * f[longer] >= 80 * f[longer[i:j]]}
        found = []
        for p in set(frequent) - inside:
            score, _, l, r = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, f[()], -score) for i, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("container_bytes, room", [(8 << 20, 600_000), (2000, 500)])
def test_collocations(spark, monkeypatch, container_bytes, room):
    monkeypatch.setattr(phrases, "CONTAINER_BYTES", container_bytes)
    monkeypatch.setattr(phrases, "ROOM", room)
    rng = random.Random(5)
    words = ["the", "Of", "red", "Ünter", "x\x00y", "a-b", "fox", "İ", "and", "so", "on", "new"]
    say = lambda n: "".join(rng.choice(words[:3] * 4 + words) + rng.choice([" ", " ", " ", "\t ", ", ", ".\n"]) for _ in range(n))
    texts = [None, "", " \t", "...", "one", say(9000), *[say(rng.randrange(80)) + " new york city hall tonight" for _ in range(150)]]
    rows = [(i, t, ["en", "de", None, "en"][i % 4], i) for i, t in enumerate(texts)] + [(9, texts[9], "en", 9)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n long")
    for top in (2000, 7):
        got = phrases.collocations(docs, least=10, top=top).collect()
        assert sorted(map(tuple, got)) == expected(rows, 10, top)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_windows_stay_within_pieces():
    ids = phrases.WordIds()
    text = "a b c. d e\tF g  h\n\n" * 30
    for piece in (1 << 20, 10):
        found = np.concatenate(list(phrases.windows_of(text, ids, piece)))
        spelled = [tuple(ids.spelled[i] for i in row if i) for row in found.tolist()]
        assert spelled == [tuple(p[i:i + 4]) for p in [[*"abc"], [*"defgh"]] * 30 for i in range(len(p))]
