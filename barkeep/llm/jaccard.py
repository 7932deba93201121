"""Documents whose word shingles overlap by a Jaccard similarity, as connected groups.

Equal shingle sets are one set from the start. For the others:

1. **Routing.** The range of hashes is cut into bands. Sets that reach the
   similarity differ in few shingles, so they are equal in most bands. Each set
   is looked up by its fullest bands, as many as its partners can differ in and
   one more, which leaves every linked pair one in common (a prefix filter).
   An equal band means several equal shingles from all over the text: documents
   that only share a passage or common phrases don't meet, at any size of the
   corpus. Sets that meet are put in the same block: every link lies in a block.
2. **T-occurrence search** inside a block. To reach the similarity, a partner
   has to occur in at least T of a set's inverted lists. The longest T-1 lists
   are set aside. The short ones are merged, which gives the candidates, and
   the long ones are only probed for these by binary search (DivideSkip).
   Partners already known to be connected are not searched again.
3. Links found in different tasks are joined into components.

Blocks beyond ``BLOCK_SHINGLES`` are cut into chunks, and each pair of chunks is
a task of bounded size, so a group of copies of any size is never in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from barkeep.llm.tables import landed_ids, read_table
from barkeep.operators.components import connected_components
from barkeep.session import new_work_dir

BLOCK_SHINGLES = 3_000_000
#: Bands for each shingle that linked sets may differ in, and the ratio between the numbers of bands in use.
SPARE_BANDS, BAND_STEP = 1.25, 1.5


def mixed(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one shingle, none without words."""
    found = text.encode().lower().split() if text else []
    h = np.fromiter(map(xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    if not len(h):
        return h
    runs = max(1, len(h) - words + 1)
    out = np.full(runs, min(len(h), words), dtype=np.uint64)
    for i in range(min(words, len(h))):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + h[i:i + runs])
    return np.unique(out)


class Threshold:
    """Bounds on sets with Jaccard similarity of at least ``share``."""

    def __init__(self, share: Fraction):
        self.share = share

    def overlap(self, a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray | int:
        """Least number of common shingles of sets with ``a`` and ``b`` shingles."""
        p, q = self.share.numerator, self.share.denominator
        return -(-p * (a + b) // (p + q))

    def difference(self, total: int) -> int:
        """Most shingles that only one of two linked sets has, if they have ``total`` shingles, common ones twice."""
        p, q = self.share.numerator, self.share.denominator
        return total * (q - p) // (q + p)

    def step(self, larger: int) -> int:
        """Which number of bands serves pairs whose larger set has ``larger`` shingles."""
        return ceil(log(SPARE_BANDS * self.difference(2 * larger) + 1, BAND_STEP))

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Hashes of the bands to look for partners by; linked sets that are not equal have one in common.

        ``shingles`` are sorted.
        """
        size = len(shingles)
        largest = int(size / self.share)
        most = self.difference(size + largest)
        if not most:
            return shingles[:0]
        sums = np.append(np.uint64(0), np.cumsum(mixed(shingles)))
        found = []
        for step in range(self.step(size), self.step(largest) + 1):
            n = ceil(BAND_STEP**step) + 1
            starts = np.searchsorted(shingles, np.arange(n, dtype=np.uint64) * np.uint64(2**64 // n))
            ends = np.append(starts[1:], size)
            hashed = mixed(sums[ends] - sums[starts] + mixed(np.arange(n, dtype=np.uint64) + np.uint64(n << 32)))
            found.append(hashed[np.lexsort((hashed, starts - ends))[:most + 1]])
        return np.concatenate(found)


def search_links(ids: np.ndarray, sets: list[np.ndarray], threshold: Threshold, chunk: np.ndarray | None = None) -> list[tuple]:
    """Links that connect ``sets`` as all their links together would.

    With ``chunk``, only links between different chunks are wanted.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets = ids[order], [sets[i] for i in order]
    chunk = chunk[order] if chunk is not None else None
    sizes = np.array([len(s) for s in sets])
    m = len(sets)
    owner = np.repeat(np.arange(m), sizes)
    _, lists = np.unique(np.concatenate(sets), return_inverse=True)
    postings = np.sort(lists.astype(np.int64) * m + owner)  # the lists one after another, each sorted
    starts = np.searchsorted(postings, np.arange(lists.max() + 2) * m)
    lengths = np.diff(starts)
    ends = np.cumsum(sizes)
    label = np.arange(m)
    links = []
    for x in range(1, m):
        n = sizes[x]
        smallest = np.searchsorted(sizes, ceil(threshold.share * int(n)))
        if smallest >= x:
            continue
        own = lists[ends[x] - n:ends[x]]
        if np.count_nonzero(lengths[own] > 1) < threshold.overlap(int(n), int(sizes[smallest])):
            continue
        own = own[np.argsort(lengths[own], kind="stable")]
        long = int(threshold.overlap(int(n), int(sizes[smallest]))) - 1
        short, long = own[: n - long], own[n - long:]
        merged = np.concatenate([postings[starts[i]:starts[i + 1]] for i in short]) % m
        merged = merged[(merged >= smallest) & (merged < x)]
        merged = merged[label[merged] != label[x]]
        if chunk is not None:
            merged = merged[chunk[merged] != chunk[x]]
        candidates, counts = np.unique(merged, return_counts=True)
        for at in range(0, len(candidates), 256):
            some, overlap = candidates[at:at + 256], counts[at:at + 256]
            open_ = label[some] != label[x]
            some, overlap = some[open_], overlap[open_]
            probe = long[:, None] * m + some
            place = np.minimum(np.searchsorted(postings, probe), len(postings) - 1)
            overlap = overlap + (postings[place] == probe).sum(axis=0)
            for y in some[overlap >= threshold.overlap(int(n), sizes[some])]:
                if label[y] != label[x]:
                    links.append((ids[x], ids[y]))
                    label[label == label[y]] = label[x]
    return links


def shingle_groups(docs: DataFrame, *, share: Fraction = Fraction(4, 5), words: int = 5, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Per row ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Two documents are linked if the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``share``. Texts without words, nulls
    included, have no shingles and no links. Rows that share an id are told
    apart by their texts. A null id takes part through the other documents with
    an equal set; without one its component is null.
    """
    return _grouped(docs, share, words, doc_id, text).select("doc_id", "n_shingles", "component_id")


def _grouped(docs: DataFrame, share: Fraction, words: int, doc_id: str, text: str) -> DataFrame:
    """Each row's ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``group``, a number for its component."""
    threshold = Threshold(share)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = _described(rows.withColumn("text_key", F.xxhash64("text")), words)
    sets = described.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    first = sets.where("first_id is not null").select(F.col("first_id").alias("doc_id"), "set_id", "n_shingles")
    blocks = connected_components(_meetings(rows.where("doc_id is not null"), threshold, words), "set_id", "hub")
    merged = connected_components(_block_links(rows, first, blocks, threshold, words), "a", "b")
    grouped = sets.join(merged, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "first_id", F.coalesce("component", "set_id").alias("group"))
    least = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    found = described.join(grouped.join(least, "group").select("set_id", "group", "component_id"), "set_id", "left")
    return found.withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))


def _shingle_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Up to 500 rows at a time with the shingle sets of their texts, the second column."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            some = batch.slice(at, 500)
            yield some, [shingle_set(t, words) for t in some.column(1).to_pylist()]


def _set_ids(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([xxh3_64_intdigest(s.tobytes()) for s in sets], pa.uint64()).view(pa.int64())


def _described(rows: DataFrame, words: int) -> DataFrame:
    """Each row's ids, and the id and size of its shingle set, computed once."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, sets in _shingle_sets(batches, words):
            yield pa.RecordBatch.from_arrays(
                [some.column(0), some.column(2), pa.array([len(s) for s in sets], pa.int64()), _set_ids(sets)],
                ["doc_id", "text_key", "n_shingles", "set_id"])

    landed = new_work_dir(rows.sparkSession, "shingle-sets")
    rows.mapInArrow(describe, "doc_id long, text_key long, n_shingles long, set_id long").write.parquet(landed)
    return rows.sparkSession.read.parquet(landed)


def _meetings(rows: DataFrame, threshold: Threshold, words: int) -> DataFrame:
    """(``set_id``, ``hub``): sets that share one of their fullest bands, each with the smallest of them."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies are looked up once
        for _, sets in _shingle_sets(batches, words):
            new = {i: s for i, s in zip(_set_ids(sets).to_pylist(), sets) if len(s) and i not in seen}
            seen.update(new)
            if new:
                keys = [threshold.keys(s) for s in new.values()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(np.array([*new], dtype=np.int64), [len(k) for k in keys]))],
                    ["key", "set_id"])

    hub = F.min("set_id").over(Window.partitionBy("key").orderBy("set_id"))  # one exchange finds and hands out the smallest id
    return rows.mapInArrow(look_up, "key long, set_id long").withColumn("hub", hub).where("hub < set_id").select("set_id", "hub")


def _block_links(rows: DataFrame, first: DataFrame, blocks: DataFrame, threshold: Threshold, words: int) -> DataFrame:
    """(``a``, ``b``) links between the sets of each block."""
    placed = first.join(blocks.select(F.col("node").alias("set_id"), F.col("component").alias("block")), "set_id")
    chunks = placed.groupBy("block").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("chunks"))
    placed = placed.join(chunks, "block").withColumn("chunk", F.pmod(F.xxhash64("set_id"), F.col("chunks")).cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.struct(
        F.least("chunk", other).alias("low"), F.greatest("chunk", other).alias("high")))
    texts = rows.join(landed_ids(placed.select("doc_id", "set_id", "block", "chunk", "chunks")), "doc_id")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch["text"]]
            right = np.array([xxh3_64_intdigest(s.tobytes()) for s in sets], dtype=np.uint64).view(np.int64) == batch["set_id"]
            yield batch.drop(columns=["doc_id", "text"]).assign(shingles=[s.tobytes() for s in sets])[right]

    ready = texts.select("doc_id", "text", "set_id", "block", "chunk", "chunks").mapInPandas(
        hashed, "set_id long, block long, chunk int, chunks int, shingles binary")

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_id")
        sets = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]]
        apart = group["chunk"].to_numpy() if group["chunk"].nunique() > 1 else None
        return pd.DataFrame(search_links(group["set_id"].to_numpy(), sets, threshold, apart), columns=["a", "b"])

    dealt = ready.withColumn("pair", F.explode(pairs)).select("set_id", "block", "chunk", "pair", "shingles")
    return dealt.groupBy("block", "pair").applyInPandas(search, "a long, b long")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` that share nine tenths of their three-word shingles."""
    return shingle_groups(read_table(spark, folder, "documents"), share=Fraction(9, 10), words=3)


def first_of_groups(docs: DataFrame, *, share: Fraction = Fraction(4, 5), words: int = 5, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; columns stay as they are.

    Rows that share an id but not their text are judged apart; of equal ones in
    a group, one stays. Documents without words or without an id all stay.
    Links are those of ``shingle_groups``.
    """
    found = _grouped(docs, share, words, doc_id, text).where("doc_id is not null and n_shingles > 0")
    rows = found.groupBy("group", "doc_id", "text_key").agg(F.count("*").alias("n_rows"))
    first = rows.groupBy("group").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    rows = rows.join(first, "group").select(
        F.col("doc_id").alias("copy_id"), F.col("text_key").alias("copy_text"), "n_rows",
        (F.struct("doc_id", "text_key") != F.col("first")).alias("later"))
    copies = landed_ids(rows.where("later or n_rows > 1"))
    same = (docs[doc_id].cast("long") == copies["copy_id"]) & (F.xxhash64(docs[text]) == copies["copy_text"])
    repeated = docs.join(copies.where("not later"), same, "left_semi").dropDuplicates([doc_id, text])
    return docs.join(copies, same, "left_anti").unionAll(repeated)
