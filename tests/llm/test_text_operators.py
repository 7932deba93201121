"""The text operators against brute force on small made-up texts, nulls, repeated rows and empty tables included."""

import hashlib
import random
import re
import zlib
from collections import Counter
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barkeep.llm import chunks, decontaminate, jaccard, mixing, packing, quality, repeats, toxicity, vectors
from barkeep.session import checkpoint_root

DOCS = "doc_id long, text string, source string, n int, items string, words string, row int"


def made_up_texts(n, seed=1):
    """Random words with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    say = lambda k: " ".join(rng.choice(vocabulary) for _ in range(k))
    passage = say(60)
    texts = [say(rng.randint(1, 120)) for _ in range(n)]
    for i in range(0, n, 5):
        texts[i] = texts[i + 1] if i % 2 else texts[i][:40] + passage + texts[i][40:]
    words = say(80).split()
    for i in range(3, n, 7):
        changed = list(words)
        for _ in range(rng.randint(0, 3)):
            changed[rng.randrange(80)] = "new" + str(rng.randrange(99))
        texts[i] = " ".join(changed)
    return [None, "", " \n", "Same", "same", passage * 20, *texts, texts[0], texts[0]]


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts(60)
    rows = [(i if i != 9 else None, t, "ab"[i % 2] if i % 5 else None, i, "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[12]], DOCS)


@pytest.mark.parametrize("most", [repeats.BLOCK // 4, 0])
def test_repeated_strings(docs, most):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[i:i + 200] for _, t in rows for i in range(len(t) - 199))
    want = Counter()
    for doc_id, t in rows:
        gone = np.zeros(len(t), dtype=bool)
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = True
        want[doc_id, len(t), hashlib.sha256(np.frombuffer(t, np.uint8)[~gone].tobytes()).hexdigest()] += 1
    got = repeats.remove_repeats(docs, most=most).select("doc_id", "n_bytes", F.sha2("kept", 256))
    assert Counter(map(tuple, got.collect())) == want


def test_line_shared_in_very_many_surroundings(spark):
    """One made-up line in 12,000 texts; only the last two also share what follows it."""
    rng = random.Random(6)
    noise = lambda n: rng.randbytes(n // 2).hex()
    line = "-" + noise(148) + "-"
    texts = [noise(160) + line + noise(160) for _ in range(12_000)]
    texts[-2:] = [noise(160) + before + line + "=" * 60 + after + noise(100) for before, after in ("xy", "yx")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: list(r.removed) for r in repeats.remove_repeats(docs).where(F.size("removed") > 0).collect()}
    assert got == {11_998: [161, 371], 11_999: [161, 371]}


def test_many_copies_do_not_make_an_anchor_large(spark, monkeypatch):
    """Made-up text in 300 copies is searched once, so its windows need not be counted one by one."""
    text = random.Random(9).randbytes(300).hex()
    docs = spark.createDataFrame([(i, text) for i in range(300)], "doc_id long, text string")
    monkeypatch.setattr(repeats, "repeated_windows", lambda *_: pytest.fail("windows counted one by one"))
    got = repeats.remove_repeats(docs, most=5000).collect()
    assert len(got) == 300 and all(list(r.removed) == [0, 600] for r in got)


def test_repeated_spans_travel_as_hashes(spark):
    """Made-up texts in two copies each: what is written on the way stays well below the texts themselves."""
    rng = random.Random(12)
    texts = [rng.randbytes(5000).hex() for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts * 2)), "doc_id long, text string")
    work = Path(checkpoint_root(spark).removeprefix("file:"), "barkeep-work")
    written = lambda: sum(f.stat().st_size for f in work.glob("repeat-*/*.parquet"))
    before = written()
    assert repeats.remove_repeats(docs).where("size(removed) = 2 and removed[1] = 10000").count() == 200
    assert written() - before < 2 * 10_000 * 100 / 4


def test_too_large_block_is_an_error():
    with pytest.raises(ValueError, match="symbols in a block"):
        repeats.sorted_suffixes(np.zeros(repeats.BLOCK + 1, dtype=np.uint16), 4)


@pytest.mark.parametrize("length", [3, 6])
def test_interval_expansion(length):
    rng = random.Random(length)
    for _ in range(60):
        spans = list({bytes(rng.choice(b"ab") for _ in range(rng.randint(length, 30))) for _ in range(5)})
        copies = np.array([rng.randint(1, 2) for _ in spans])
        seen = Counter()
        for s, n in zip(spans, copies, strict=True):
            seen.update({k: v * n for k, v in Counter(s[i:i + length] for i in range(len(s) - length + 1)).items()})
        for s, found in zip(spans, repeats.repeated_ranges(spans, copies, length), strict=True):
            want = {j for i in range(len(s) - length + 1) if seen[s[i:i + length]] > 1 for j in range(i, i + length)}
            assert {j for a, b in found for j in range(a, b)} == want


@pytest.mark.parametrize("broadcast_bytes", [64 << 20, 2000])
def test_contamination(spark, docs, broadcast_bytes):
    rows = docs.collect()
    long = rows[20].text.split()
    items = [(1, " ".join(long[5:30]).upper()), (2, " ".join(long[3:9])), (3, None), (4, "?!"), (None, "same"), (5, "none of these words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = Counter()
    for r in rows:
        words, hit, found = cut(r.text), set(), set()
        for item, text in items:
            w = cut(text)
            for window in {tuple(w[i:i + 10]) for i in range(max(1, len(w) - 9))} if w else ():
                for i in range(len(words) - len(window) + 1):
                    if tuple(words[i:i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        found |= {str(item)} if item is not None else set()
        want[r.doc_id, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)] += 1
    got = decontaminate.contamination_report(docs, benchmark, broadcast_bytes=broadcast_bytes)
    assert Counter(map(tuple, got.collect())) == want
    clean = decontaminate.clean_documents(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(n for k, n in want.items() if not k[-1])


def test_packed_tokens_round_trip(docs, spark):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = ["a  b", "a \nb", "don't  stop.\n\n\nNow,then", "x ² 10½ ‘’", "tab\t here", " lead", "trail "]
    odd += [f"end{before}{newlines * chr(10)}{after}" for newlines in range(1, 6) for before in ("", ".", " ", "\t", "\r") for after in ("Foo", "7", " x", "")]
    odd += ["one<|endoftext|>two", "one \n\n<|endoftext|>  two, three\n\nfour", "<|endoftext|>", "<|endoftext |>"]  # made up for the test
    encoder = packing.PieceEncoder(tokenizer.to_str())
    for text, ids in zip(odd, encoder.encode(odd), strict=True):
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    got = sorted(packing.packed_documents(docs).collect(), key=lambda r: r.start)
    want = Counter((r.doc_id, zlib.crc32(np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()))
                   for r in docs.collect())
    assert Counter((r.doc_id, r.ids_crc32) for r in got) == want
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got][:-1]]).tolist()
    assert [r.doc_id or -1 for r in got] == sorted(r.doc_id or -1 for r in got)


def test_memory_of_known_pieces_is_bounded(monkeypatch):
    """Made-up words that never return, around one that does."""
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    monkeypatch.setattr(packing.PieceEncoder, "KEPT", 50)
    encoder = packing.PieceEncoder(tokenizer.to_str())
    for i in range(0, 2000, 20):
        text = " ".join(f"again {'x' * (i % 90)}{k}." for k in range(i, i + 20))
        assert encoder.encode([text])[0].tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert len(encoder.known) + len(encoder.old) < 200
        assert max(map(len, encoder.known)) <= packing.PieceEncoder.SHORT


def test_texts_are_encoded_in_short_runs():
    texts = pa.array(["a" * 30, None, "b" * 50, "c" * 500, "", "d"])
    assert [*packing.short_runs(texts, 100)] == [(0, 3), (3, 1), (4, 2)]


def test_numbers_round_trip():
    numbers = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 7], dtype=np.uint32)
    for n in range(len(numbers) + 1):
        assert packing.decode_numbers(*packing.encode_numbers(numbers[:n]), n).tolist() == numbers[:n].tolist()


def test_mixing(spark, docs):
    rates = np.array([0.3, 2.0, 900.0])
    steps = spark.createDataFrame([(float(r),) for r in rates], "r double").select(mixing.poisson_steps(F.col("r"))).collect()
    means = [sum(1 - p for p in row[0]) for row in steps]  # the sum of P(X > k) is the mean
    assert np.allclose(means, rates, rtol=1e-6)
    many = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"),
                                     F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    mixed = mixing.mix_sources(many, weights={"small": 1, "large": 1})
    share = mixed.where("source = 'small'").count() / mixed.count()
    assert abs(share - 0.5) < 0.02 and mixed.columns == many.columns
    assert Counter(map(tuple, mixing.mix_sources(docs).collect())) == Counter(map(tuple, mixing.mix_sources(docs).collect()))


@pytest.mark.parametrize("share, words", [(Fraction(9, 10), 3), (Fraction(4, 5), 5), (Fraction(1, 2), 2)])
def test_shingle_groups(docs, share, words):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    sets = []
    for r in rows:
        w = (r.text or "").encode().lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = {r.doc_id: r.doc_id for r in rows}
    for _ in rows:
        for a, x in zip(rows, sets, strict=True):
            for b, y in zip(rows, sets, strict=True):
                if x and y and len(x & y) >= share * len(x | y):
                    group[a.doc_id] = min(group[a.doc_id], group[b.doc_id])
        if all(group[g] == g for g in group.values()):
            break
    got = jaccard.shingle_groups(docs.where("doc_id is not null"), share=share, words=words).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter((r.doc_id, group[r.doc_id]) for r in rows)
    if words == 5:
        left = jaccard.first_of_groups(docs.where("doc_id is not null"))
        assert sorted(r.doc_id for r in left.collect()) == sorted(k for k, g in group.items() if k == g)


@pytest.mark.parametrize("share", [Fraction(4, 5), Fraction(9, 10)])
def test_linked_small_sets_are_routed_together(share):
    """One shingle more or less, in sets of random made-up hashes."""
    rng = np.random.default_rng(1)
    threshold = jaccard.Threshold(share)

    for size in range(int(1 / (1 - share)), 60):
        for _ in range(300):
            larger = np.unique(rng.integers(1, 1 << 64, size, dtype=np.uint64))
            smaller = np.delete(larger, rng.integers(len(larger)))
            assert len(np.intersect1d(threshold.keys(larger), threshold.keys(smaller)))


@pytest.mark.parametrize("share", [Fraction(4, 5), Fraction(9, 10)])
def test_sets_at_the_very_similarity_are_routed_together(share):
    """Random made-up hashes; each pair differs in as many as it may, on both sides."""
    rng = np.random.default_rng(2)
    threshold = jaccard.Threshold(share)
    for _ in range(3000):
        union = rng.permutation(np.unique(rng.integers(1, 1 << 64, int(rng.integers(10, 800)), dtype=np.uint64)))
        lacking = len(union) - -(-share.numerator * len(union) // share.denominator)
        cut = rng.integers(lacking + 1)
        one, other = np.sort(union[cut:]), np.sort(np.delete(union, np.s_[cut:lacking]))
        assert not lacking or len(np.intersect1d(threshold.keys(one), threshold.keys(other)))


def test_half_equal_texts_hardly_meet(spark):
    """Made-up texts in a ring, each half equal to the next one: a few meet by chance, but they form no block."""
    half = [" ".join(f"w{i}x{k}" for k in range(100)) for i in range(60)]
    docs = spark.createDataFrame([(i, f"{half[i - 1]} {half[i]}") for i in range(60)], "doc_id long, text string")
    assert jaccard._meetings(docs, jaccard.Threshold(Fraction(9, 10)), 3).count() <= 3


def test_only_near_copies_are_compared(spark):
    """Made-up texts: a shared passage, a third of the text, brings nobody together, however many share it."""
    own = [[f"w{i}x{k}" for k in range(200)] for i in range(30)]
    texts = [" ".join(w + [f"shared{k}" for k in range(100)]) for w in own]
    rows = [*enumerate(texts), *((100 + i, t + " end") for i, t in enumerate(texts[:3]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert jaccard._meetings(docs, jaccard.Threshold(Fraction(9, 10)), 3).distinct().count() == 3


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    one, other, third = (" ".join(f"{w}{i}" for i in range(40)) for w in "abc")
    rows = [(3, one), (7, one + " more"), (7, other), (7, other), (8, third), (9, None), (9, None), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("copy_id", F.lit(1))
    left = jaccard.first_of_groups(docs).select("doc_id", "text").collect()
    assert Counter(map(tuple, left)) == Counter([(3, one), (7, other), (8, third), (9, None), (9, None), (None, one)])


def test_columns_may_have_any_name(spark):
    """Columns named like those that the operators add on the way come back as they were."""
    names = ["mix_source", "mix_steps", "mix_copies", "mix_copy", "mix_place", "doc", "rate", "hit_id", "hit_key", "doc_source"]
    rows = spark.createDataFrame([(i, "some words of a text", "web") for i in range(50)], "doc_id long, text string, source string")
    rows = rows.select("*", *[F.lit(name).alias(name) for name in names])
    items = spark.createDataFrame([(1, "nothing of that kind")], "item_id long, text string")
    for found in (mixing.mix_sources(rows), decontaminate.clean_documents(rows, items)):
        assert found.columns == rows.columns
        assert {row[3:] for row in map(tuple, found.collect())} == {tuple(names)}


def test_null_texts_have_no_words_without_ansi_mode(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        docs = spark.createDataFrame([(1, None), (2, "two words")], "doc_id long, text string")
        items = spark.createDataFrame([(1, "two words"), (2, None)], "item_id long, text string")
        got = decontaminate.contamination_report(docs, items).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert sorted((r.doc_id, r.n_words, r.n_hit) for r in got) == [(1, 0, 0), (2, 2, 2)]


def test_vectors_of_different_lengths_are_not_linked(spark):
    rows = [(1, [1.0, 2.0, 3.0], 0), (2, [1.0, 2.0, 3.01], 0), (3, [1.0, 2.0, 3.0, 0.0], 0), (4, [1.0, 2.0, 3.01, 0.0], 0), (5, [2.0], 0)]
    got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5)}


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((20, 16))
    near = np.repeat(base, 6, axis=0) + 0.03 * rng.standard_normal((120, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(near)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, rows[0][1], None), (204, [None] * 16, 0), (205, rows[0][1], 0)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    good = [*rows, odd[-1]]
    x = np.array([r[1] for r in good])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = (x @ x.T >= 0.98) & np.equal.outer([r[2] for r in good], [r[2] for r in good])
    reach = np.linalg.matrix_power(linked.astype(float), 8) > 0
    want = {r[0]: (int(linked[i].sum()) - 1, good[int(np.flatnonzero(reach[i])[0])][0]) for i, r in enumerate(good)}
    assert got == {**want, **{i: (0, i) for i in range(200, 205)}}


def test_chunks_survive_insertions(spark):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = text(600)
    rows = [(1, text(300) + passage + text(200)), (2, text(77) + passage), (3, text(900)), (4, None), (5, "")]
    got = {r.doc_id: r.repeated for r in chunks.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(got) == {1, 2}
    assert 300 <= got[1][0] <= 420 and 780 <= got[1][1] <= 900


def test_all_shared_passages_above_the_stated_length_are_found(spark):
    """Random letters with one passage per pair of documents, at any place and in any surroundings."""
    rng = random.Random(4)

    def letters(n):
        return "".join(rng.choice("etaoin shrdlu") for _ in range(n))

    least = 150 + chunks.HASHED + 2 * chunks.REACH
    rows, places = [], {}
    for pair in range(400):
        passage = letters(least + rng.randrange(20))
        for doc_id in (2 * pair, 2 * pair + 1):
            before = letters(rng.randrange(300))
            places[doc_id] = len(before), len(before) + len(passage)
            rows.append((doc_id, before + passage + letters(rng.randrange(300))))
    found = chunks.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    for row in found:
        start, end = places[row.doc_id]
        assert start - 8 <= row.repeated[0] <= start + chunks.HASHED + chunks.REACH
        assert end - chunks.REACH <= row.repeated[-1] <= end + 8


def test_each_passage_is_kept_once(spark):
    """A passage that one text holds twice and two others once, one of them with the same id."""
    rng = random.Random(6)
    passage, *rest = ("".join(rng.choice("etaoin shrdlu") for _ in range(n)) for n in (400, 200, 200, 200, 200))
    rows = [(7, rest[0] + passage), (3, passage + rest[1] + passage), (7, rest[2] + passage + rest[3])]
    got = chunks.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, len(r.repeated), len(r.later)) for r in got) == [(3, 4, 2), (7, 2, 2), (7, 2, 2)]
    assert next(r.later[0] for r in got if r.doc_id == 3) >= 600


def test_shared_passages_of_odd_texts(spark):
    """Short copies, a text that repeats itself, empty and null texts, and a short text that is part of a longer one."""
    rows = [(1, "a short note"), (2, "a short note"), (3, "another note"), (4, "-" * 5000), (5, ""), (6, None), (7, ""),
            (8, "x" + "".join(map(str, range(300)))), (None, "a short note")]
    got = {r.doc_id: r for r in chunks.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(got) == {None, 1, 2, 4}
    assert got[1].repeated == [0, 12] and len(got[4].repeated) == 2
    assert sorted(len(got[i].later) for i in (None, 1, 2)) == [0, 2, 2]
    assert len(chunks.chunk_ends(b"-" * 5000)) < 300


def test_classifiers_on_held_out_texts(spark):
    """Made-up labels: bad texts are full of marks, toxic ones hold one of two made-up insults."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("aeiourstlnm") for _ in range(6)) for _ in range(500)]
    rows, labels = [], []
    for i in range(900):
        words = [rng.choice(vocabulary) for _ in range(60)]
        good, toxic = int(i % 3 > 0), int(i % 5 == 0)
        if toxic:
            words[rng.randrange(60)] = rng.choice(["zorkface", "blimhead"])
        rows.append((i, " ".join(words) if good else " | ".join(w + "***" for w in words)))
        labels.append((i, good, toxic))
    docs, known = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for fit, score, column, least in [(quality.fitted_quality, quality.with_quality, "quality", 0.5),
                                      (toxicity.fitted_toxicity, toxicity.with_toxicity, "toxic", 0.3)]:
        model = fit(docs, known, F.col("doc_id") < 600)
        held = score(docs.where("doc_id >= 600"), model).join(known, "doc_id").collect()
        assert np.mean([(r.score >= least) == bool(r[column]) for r in held]) > 0.95
        assert fit(docs, known.limit(0), F.lit(True)) is None
        assert score(docs.limit(2), None).count() == 2
        empty = score(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
        assert all(0 <= r.score <= 1 for r in empty)
