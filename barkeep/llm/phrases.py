"""Phrase mining: word sequences that occur together more often than their parts suggest.

All sequences of up to ``LONGEST`` words are counted by the windows that start
at each word: how often a phrase occurs is the sum over the windows that begin
with it. The windows go into a trie over word ids that is kept shallow: only
prefixes with a large share of all windows are inner nodes, everything below
them lies in hash containers. A task that has filled its room spills its
largest containers as sorted runs. Spark brings the runs of one container
together, where they are merged and summed, prefix by prefix.

The inner nodes are found on a sample of the texts and shared by all tasks.
They only decide where windows are counted, so that no very frequent word or
phrase fills a task of its own; every text is counted whole.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barkeep.llm.tables import read_table
from barkeep.session import cut_lineage

LONGEST = 4

#: Text counted in one container, in bytes, and the windows that a task holds before it spills.
CONTAINER_BYTES = 8 << 20
ROOM = 600_000

#: Documents in the sample for the inner nodes, and the least share of its windows that makes one.
SAMPLE = 2_000
LEAST_SHARE = 1 / 20_000

#: Punctuation and line ends close a piece of text, and no phrase crosses them; blanks and tabs part words.
PIECE_ENDS = b".,;:!?\x0A\x0B\x0C\x0D"
TO_WORDS = bytes.maketrans(PIECE_ENDS + b"\t", b"\n" * len(PIECE_ENDS) + b" ")

END, NOTHING = 0, 1
RUNS = "lang string, container long, windows binary, counts binary, words array<string>"
COUNTED = "lang string, phrase array<long>, n long, word string"


class WordIds(dict):
    """64-bit ids of words, the same in every task, and the way back."""

    def __init__(self):
        super().__init__({b"\n": END, b"": NOTHING})
        self.spelled = {}

    def __missing__(self, word: bytes) -> int:
        number = int.from_bytes(blake2b(word, digest_size=8).digest(), "big") | 2
        self.spelled[number] = word.decode()
        self[word] = number
        return number


def windows_of(text: str, ids: WordIds, piece: int = 1 << 20) -> Iterator[np.ndarray]:
    """For each word of the text, the ids of it and the words after it in its piece, filled up with END."""
    data = text.encode().lower().translate(TO_WORDS)  # lower() changes A-Z only
    start = 0
    while start < len(data):
        stop = data.find(b"\n", start + piece) + 1 or len(data)
        words = data[start:stop].replace(b"\n", b" \n ").split(b" ")
        row = np.fromiter(map(ids.__getitem__, words), dtype=np.uint64, count=len(words))
        row = np.concatenate([row[row != NOTHING], np.zeros(LONGEST, dtype=np.uint64)])
        windows = np.lib.stride_tricks.sliding_window_view(row, LONGEST)
        windows = windows[windows[:, 0] != END].copy()
        for k in range(1, LONGEST):
            windows[windows[:, k - 1] == END, k] = END
        yield windows
        start = stop


def prefixes(windows: np.ndarray) -> Iterator[np.ndarray]:
    """A hash of each window's first word, then of its first two, and so on."""
    prefix = np.zeros(len(windows), dtype=np.uint64)
    for k in range(LONGEST):
        prefix = prefix * np.uint64(0x9E3779B97F4A7C15) + windows[:, k]
        yield prefix ^ (prefix >> np.uint64(29))


def containers_of(windows: np.ndarray, inner: np.ndarray, containers: int) -> np.ndarray:
    """The container of each window: its shortest prefix that is no inner node decides."""
    open_, leaf = np.ones(len(windows), dtype=bool), None
    for prefix in prefixes(windows):
        leaf = prefix if leaf is None else np.where(open_, prefix, leaf)
        open_ &= np.isin(prefix, inner)
    return (leaf % np.uint64(containers)).astype(np.int64)


class Trie:
    """The hash containers of one task."""

    def __init__(self, inner: np.ndarray, containers: int):
        self.inner, self.n_containers = inner, containers
        self.ids = WordIds()
        self.containers: dict[tuple[str, int], Counter] = defaultdict(Counter)
        self.size = 0

    def add(self, lang: str, text: str) -> None:
        for windows in windows_of(text, self.ids):
            where = containers_of(windows, self.inner, self.n_containers)
            order = np.argsort(where, kind="stable")
            keys = windows[order].view(f"V{8 * LONGEST}").ravel().tolist()
            found, starts = np.unique(where[order], return_index=True)
            for number, start, stop in zip(found.tolist(), starts.tolist(), [*starts[1:].tolist(), len(keys)], strict=True):
                container = self.containers[lang, number]
                self.size -= len(container)
                container.update(keys[start:stop])
                self.size += len(container)

    def spill(self, left: int = 0) -> Iterator[dict]:
        """Empty the largest containers until ``left`` windows remain, each as a sorted run."""
        for key in sorted(self.containers, key=lambda k: -len(self.containers[k])):
            if self.size <= left:
                break
            container = self.containers.pop(key)
            self.size -= len(container)
            windows = np.frombuffer(b"".join(container), dtype=np.uint64).reshape(-1, LONGEST)
            counts = np.fromiter(container.values(), dtype=np.uint32, count=len(container))
            order = np.lexsort(windows.T[::-1])
            columns = np.ascontiguousarray(windows[order].T)
            first = columns[0]
            words = first[np.flatnonzero(np.diff(first, prepend=np.uint64(0)))]
            yield {"lang": key[0], "container": key[1], "windows": zstandard.compress(columns.tobytes(), 1),
                   "counts": zstandard.compress(counts[order].tobytes(), 1), "words": [self.ids.spelled[w] for w in words.tolist()]}
        if not self.containers:
            self.ids = WordIds()


def _runs(texts: DataFrame, inner: np.ndarray, containers: int, room: int) -> DataFrame:
    """The sorted runs of all containers, from (``lang``, ``text``)."""
    schema = pa.schema([("lang", pa.string()), ("container", pa.int64()), ("windows", pa.binary()), ("counts", pa.binary()),
                        ("words", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(inner, containers)
        send = lambda runs: (pa.RecordBatch.from_pylist([r], schema) for r in runs)
        for batch in batches:
            waiting, size = defaultdict(list), 0
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                waiting[lang].append(text.as_py())
                size += len(waiting[lang][-1])
                if size > 1 << 20:  # many short texts are counted together, parted by line ends
                    for language, found in waiting.items():
                        trie.add(language, "\n".join(found))
                    waiting, size = defaultdict(list), 0
                    if trie.size > room:
                        yield from send(trie.spill(room // 2 if len(trie.ids) < room else 0))
            for language, found in waiting.items():
                trie.add(language, "\n".join(found))
        yield from send(trie.spill())

    return texts.mapInArrow(run, RUNS)


def _merged(runs: DataFrame, inner: np.ndarray, least: int) -> DataFrame:
    """The phrases that occur at least ``least`` times, their parts in other containers still to be added.

    The empty phrase counts all words. ``word`` spells phrases of one word.
    """

    def merge(table: pa.Table) -> pa.Table:
        read = lambda column, kind: [np.frombuffer(zstandard.decompress(v.as_py()), dtype=kind) for v in table[column]]
        windows = np.concatenate([w.reshape(LONGEST, -1) for w in read("windows", np.uint64)], axis=1)
        counts = np.concatenate(read("counts", np.uint32)).astype(np.int64)
        spelled = {}
        for first, words in zip(read("windows", np.uint64), table["words"], strict=True):
            column = first[:len(first) // LONGEST]
            spelled |= zip(column[np.flatnonzero(np.diff(column, prepend=np.uint64(0)))].tolist(), words.as_py(), strict=True)
        order = np.lexsort(windows[::-1])
        windows, counts = windows[:, order], counts[order]
        found = [(np.zeros((1, 0), dtype=np.int64), counts.sum(keepdims=True), [None])]
        new = np.zeros(len(counts), dtype=bool)
        new[0] = True
        for k, prefix in enumerate(prefixes(windows.T)):
            new[1:] |= windows[k, 1:] != windows[k, :-1]
            starts = np.flatnonzero(new)
            sums = np.add.reduceat(counts, starts)
            kept = (windows[k, starts] != END) & ((sums >= least) | np.isin(prefix[starts], inner))
            phrases = windows[:k + 1, starts[kept]].T.astype(np.int64)
            found.append((phrases, sums[kept], [spelled[w] for w in windows[0, starts[kept]].tolist()] if k == 0 else [None] * len(phrases)))
        lengths = np.concatenate([np.full(len(p), p.shape[1]) for p, _, _ in found])
        flat = pa.array(np.concatenate([p.ravel() for p, _, _ in found]), pa.int64())
        return pa.table({
            "lang": pa.array([table["lang"][0].as_py()] * len(lengths), pa.string()),
            "phrase": pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), flat),
            "n": np.concatenate([n for _, n, _ in found]),
            "word": pa.array([w for _, _, words in found for w in words], pa.string()),
        })

    return runs.groupBy("lang", "container").applyInArrow(merge, COUNTED)


def _inner_nodes(texts: DataFrame, fraction: float, containers: int) -> np.ndarray:
    """Hashes of the prefixes with so many of a sample's windows that they would overfill a container."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds()
        for batch in batches:
            for text in batch["text"]:
                for windows in windows_of(text.as_py(), ids):
                    found, n = np.unique(np.concatenate([np.zeros(len(windows), np.uint64), *list(prefixes(windows))[:-1]]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n)], ["prefix", "n"])

    counts = cut_lineage(texts.sample(fraction, 1).select("text").mapInArrow(count, "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n")))
    total = counts.where("prefix = 0").agg(F.sum("n")).first()[0] or 0
    share = max(1 / (4 * containers), LEAST_SHARE)
    hot = counts.where((F.col("prefix") != 0) & (F.col("n") > share * total)).select("prefix").collect()
    return np.array([r.prefix for r in hot], dtype=np.int64).astype(np.uint64)


def phrase_counts(docs: DataFrame, *, text: str = "text", lang: str = "lang", least: int = 30) -> DataFrame:
    """How often each phrase of up to four words occurs, per language, for those with at least ``least`` occurrences.

    Returns ``lang``, ``phrase`` (word ids), ``n`` and, for single words,
    ``word``. The empty phrase has the number of all words. A null language
    counts as ``und``, a null text as empty.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text")).where("text != ''")
    n_texts, size = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    containers = max(1, ceil((size or 0) / CONTAINER_BYTES))
    inner = _inner_nodes(texts, min(1.0, SAMPLE / max(n_texts, 1)), containers)
    parts = _merged(_runs(texts, inner, containers, ROOM), inner, least)
    whole = parts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.max("word").alias("word"))
    return whole.where((F.col("n") >= least) | (F.size("phrase") == 0))


def _parts_within(phrase: Column) -> Column:
    """All phrases of two words or more inside a longer one."""
    size = F.size(phrase)
    return F.flatten(F.transform(
        F.sequence(F.lit(2), size - 1),
        lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.slice(phrase, at, n))))


def collocations(docs: DataFrame, *, text: str = "text", lang: str = "lang", least: int = 30, within: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, by how closely their words keep together.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two
    parts do, cut where the score (millionths of the Dice coefficient) is
    lowest, and ``n`` the number of words of the language. A phrase is left
    out if ``within`` percent of its occurrences lie in one longer phrase.
    Ties go to the more frequent, then to the alphabetically first phrase.
    """
    counts = cut_lineage(phrase_counts(docs, text=text, lang=lang, least=least))
    phrases = counts.where(F.size("phrase") > 1).select("lang", "phrase", F.col("n").alias("a"))
    longer = phrases.where(F.size("phrase") > 2).select("lang", F.explode(_parts_within(F.col("phrase"))).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    free = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("longest").isNull() | (F.col("longest") * 100 < F.col("a") * within)).drop("longest")

    k, size = F.col("k"), F.size("phrase")
    cuts = free.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*", F.slice("phrase", F.lit(1), k).alias("left"), F.slice("phrase", k + 1, size - k).alias("right"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("(2000000 * cast(a as decimal(20))) div (cast(l as decimal(20)) + r)")
    scored = (
        cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    # A phrase beyond the first scores of its language can't come back; only ties at the limit need their words to be told apart.
    by_score = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    best = scored.withColumn("place", F.rank().over(by_score)).where(F.col("place") <= top).drop("place")

    words = counts.where(F.size("phrase") == 1).select("lang", F.col("phrase")[0].alias("id"), "word")
    spelled = (
        best.select("lang", "phrase", F.posexplode("phrase").alias("at", "id")).join(words, ["lang", "id"])
        .groupBy("lang", "phrase").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    )
    totals = counts.where(F.size("phrase") == 0).select("lang", "n")
    by_place = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        best.join(spelled, ["lang", "phrase"]).join(totals, "lang")
        .select("lang", F.concat_ws(" ", "words.word").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
        .withColumn("rank", F.row_number().over(by_place).cast("long")).where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of ``documents`` per language."""
    return collocations(read_table(spark, folder, "documents"))
