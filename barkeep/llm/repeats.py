"""Removal of long byte strings that occur more than once in the corpus.

Every byte covered by a string of ``length`` bytes that also starts somewhere
else goes. The strings are found on a Burrows-Wheeler transform:

1. **Routing.** Among the ``ANCHOR``-byte strings inside a window of ``length``
   bytes, the one with the smallest hash is the window's anchor. Equal windows
   have equal anchors, so windows are compared only with those of the same
   anchor, and anchors that occur once (most of them) settle theirs. The
   windows of one anchor are neighbours; together they make a *span* of text.
   Spans travel as hashes. One that occurs twice goes as a whole; only where an
   anchor also has single spans are texts cut and compared, equal spans once. An anchor with more text than a
   block may hold, such as a line common to many documents, is not searched as
   one: its windows are routed again, by a digest of all their bytes, so that
   only equal windows meet and counting them is enough.
2. **Search.** The spans of many anchors are put in a block of bounded size,
   and its transform is built. Starting from the empty string, intervals of the
   transform are extended backwards by one byte at a time, breadth first. A
   boundary between two suffixes is reached first by the shortest string that
   tells them apart, so common prefixes come out by increasing length. The
   expansion stops at ``length``: the suffixes not separated by then share at
   least that many bytes.
3. The places go back to the documents and are cut out.

A window never reaches over the end of a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from barkeep.llm.jaccard import mixed
from barkeep.llm.tables import read_table
from barkeep.session import cut_lineage, new_work_dir

ANCHOR = 64
#: Symbols of a block; three numbers below it fit in 63 bits.
BLOCK = 1 << 21
MULTIPLIER = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, base, dtype=np.uint64)))


class Anchors:
    """Finds the anchors of texts; keeps the powers it needs."""

    def __init__(self, length: int):
        self.length, self.up, self.down = length, _powers(MULTIPLIER, 1 << 12), _powers(INVERSE, 1 << 12)

    def hashes(self, data: np.ndarray, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from each place."""
        n = len(data)
        if n >= len(self.up):
            self.up, self.down = _powers(MULTIPLIER, 2 * n), _powers(INVERSE, 2 * n)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTES[data] * self.up[:n])])
        return mixed((sums[size:] - sums[:-size]) * self.down[: n - size + 1])

    def spans(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor hash, first window and number of windows of each span, in order."""
        windows = len(text) - self.length + 1
        if windows < 1:
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        grams = self.hashes(np.frombuffer(text, dtype=np.uint8), ANCHOR)
        last = np.uint64(0xFFFFFFFF)
        ranked = (grams >> np.uint64(32) << np.uint64(32)) | (last - np.arange(len(grams), dtype=np.uint64))
        at = (last - (sliding_minimum(ranked, self.length - ANCHOR + 1) & last)).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        return grams[at[first]], first, np.diff(first, append=windows)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbours."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1:n])


def sorted_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes in the order of their first ``depth`` symbols, by prefix doubling."""
    n = len(symbols)
    if n > BLOCK:
        raise ValueError(f"{n} symbols in a block that holds {BLOCK}")
    bits = np.uint64(21)
    place = np.arange(n, dtype=np.uint64)
    padded = np.concatenate([symbols.astype(np.uint64), np.zeros(3, dtype=np.uint64)])
    head = padded[:n] << np.uint64(27) | padded[1:n + 1] << np.uint64(18) | padded[2:n + 2] << np.uint64(9) | padded[3:n + 3]
    known = 4
    while True:
        order = np.sort(head << bits | place)
        starts = (order & np.uint64((1 << 21) - 1)).astype(np.int64)
        if known >= depth:
            return starts
        tied = order >> bits
        rank = np.zeros(n + known, dtype=np.uint64)
        rank[starts] = np.cumsum(np.diff(tied, prepend=tied[:1]) != 0).astype(np.uint64)
        head = rank[:n] << bits | rank[known:known + n]
        known *= 2


def shared_prefixes(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted suffixes, and for each whether it shares ``length`` symbols with the one before.

    Interval expansion on the Burrows-Wheeler transform of ``symbols``.
    """
    n = len(symbols)
    starts = sorted_suffixes(symbols, length)
    transform = symbols[starts - 1]
    by_symbol = np.argsort(transform, kind="stable")
    step = np.empty(n, dtype=np.int64)  # where a suffix goes when the symbol before it is added
    step[by_symbol] = np.arange(n)
    same = transform[by_symbol[1:]] == transform[by_symbol[:-1]]
    before, after = np.full(n, -1), np.full(n, n)  # nearest places with the same symbol
    before[by_symbol[1:][same]] = by_symbol[:-1][same]
    after[by_symbol[:-1][same]] = by_symbol[1:][same]
    apart = np.zeros(n + 1, dtype=bool)
    apart[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = high - low
        shift = np.repeat(low - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        inside = np.arange(len(shift)) + shift
        new_low = np.sort(step[inside[before[inside] < np.repeat(low, sizes)]])
        new_high = np.sort(step[inside[after[inside] >= np.repeat(high, sizes)]]) + 1
        fresh = ~apart[new_high]
        if new_low[0] == 0 and len(low) == 1 and low[0] == 0 and high[0] == n:
            fresh[-1] = True  # the last interval ends where the text does
        low, high = new_low[fresh], new_high[fresh]
        apart[high] = True
        if not len(low):
            break
    return starts, ~apart[:n]


def repeated_ranges(spans: list[bytes], copies: np.ndarray, length: int) -> list[list[tuple[int, int]]]:
    """Per span the byte ranges covered by strings of ``length`` bytes that occur at least twice.

    ``copies`` is the number of places that each span stands for.
    """
    sizes = np.array([len(s) for s in spans])
    ends = np.cumsum(sizes + 1)
    symbols = np.zeros(ends[-1], dtype=np.uint16)
    inside = np.ones(ends[-1], dtype=bool)
    inside[ends - 1] = False
    symbols[inside] = np.frombuffer(b"".join(spans), dtype=np.uint8).astype(np.uint16) + 1  # 0 ends a span
    starts, joined = shared_prefixes(symbols, length)
    group = np.cumsum(~joined) - 1
    owner = np.repeat(np.arange(len(spans)), sizes + 1)
    places = np.bincount(group, weights=copies[owner[starts]])
    repeated = np.zeros(len(symbols), dtype=bool)
    repeated[starts] = places[group] > 1
    repeated &= np.arange(len(symbols)) + length < ends[owner]
    edge = np.diff(repeated.astype(np.int8), prepend=0, append=0)
    out: list[list[tuple[int, int]]] = [[] for _ in spans]
    for first, past in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1), strict=True):
        begin = ends[owner[first]] - sizes[owner[first]] - 1
        out[owner[first]].append((int(first - begin), int(past - 1 - begin + length)))
    return out


PLACE = "anchor long, span_key long, text_key long, first int, size int"
SPAN = "block long, anchor long, span_key long, copies long, text_key long, first int, span binary"
FOUND = "text_key long, ranges array<long>"


def span_places(texts: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``span_key`` (hash of its bytes), ``text_key``, ``first`` byte and ``size`` of every span."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Anchors(length)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                keys, values = (column.to_pylist() for column in batch.slice(at, 200).columns)
                found = []
                for key, value in zip(keys, values, strict=True):
                    text = value.encode()
                    anchor, first, windows = finder.spans(text)
                    last = first + windows + length - 1
                    digests = map(xxh3_64_intdigest, [text[a:b] for a, b in zip(first.tolist(), last.tolist(), strict=True)])
                    found.append((anchor.view(np.int64), np.fromiter(digests, dtype=np.uint64, count=len(first)).view(np.int64),
                                  np.full(len(first), key), first.astype(np.int32), (last - first).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                                 ["anchor", "span_key", "text_key", "first", "size"])

    return texts.select("text_key", "text").mapInArrow(places, PLACE)


def compared_places(places: DataFrame) -> DataFrame:
    """Spans that are repeated as a whole, once per text, and ``searched`` ones, one place each.

    A span with ``copies`` needs no search: all its bytes go. A single one is
    searched if its anchor has other spans, and these are searched with it.
    """
    anchor, equal = Window.partitionBy("anchor"), Window.partitionBy("anchor", "span_key")
    in_order = equal.orderBy("text_key", "first")
    place = F.struct("text_key", "first")
    counted = places.repartition("anchor").select(
        "*", F.count("*").over(equal).alias("copies"), F.lag(place).over(in_order).alias("before"))
    compared = counted.select(
        "*", (F.min("copies").over(anchor) == 1) & (F.min("span_key").over(anchor) < F.max("span_key").over(anchor)) & F.col("before").isNull())
    return (compared.toDF(*counted.columns, "searched")
            .where(F.col("searched") | (F.col("copies") > 1) & ~F.col("before").eqNullSafe(place)).drop("before"))


def repeated_windows(spans: DataFrame, length: int) -> DataFrame:
    """(``text_key``, ``ranges``) as from a block search, by counting equal windows; for anchors of any size."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 200):
                some = batch.iloc[begin:begin + 200]
                n = some["span"].map(len).to_numpy() - length + 1
                yield pd.DataFrame({
                    "text_key": np.repeat(some["text_key"].to_numpy(), n), "copies": np.repeat(some["copies"].to_numpy(), n),
                    "at": np.repeat(some["first"].to_numpy(), n) + np.concatenate([np.arange(k) for k in n]),
                    "window": [blake2b(span[i:i + length], digest_size=16).digest() for span, k in zip(some["span"], n, strict=True)
                               for i in range(k)]})

    def covered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = [merged_ranges(np.column_stack([at, at + length])).ravel() for at in batch["places"]]
            yield pd.DataFrame({"text_key": batch["text_key"], "ranges": runs})

    windows = spans.select("text_key", "first", "span", "copies").mapInPandas(
        digests, "text_key long, copies long, at long, window binary")
    place = F.struct("text_key", "at")
    repeated = cut_lineage(windows.groupBy("window").agg(F.min(place).alias("a"), F.max(place).alias("b"), F.max("copies").alias("copies"))
                           .where("a < b or copies > 1").select("window"))
    places = windows.where("copies = 1").join(repeated, "window").groupBy("text_key").agg(F.collect_list("at").alias("places"))
    return places.mapInPandas(covered, FOUND)


def repeated_spans(docs: DataFrame, length: int = 200, *, most: int = BLOCK // 4) -> DataFrame:
    """(``text_key``, ``ranges``): the covered byte ranges of each different text, possibly overlapping.

    ``docs`` has ``doc_id``, ``text_key`` and ``text``; each row is a separate
    place. Texts without a repeated string have no row.
    The windows of anchors with more than ``most`` symbols of different text are counted one by one.
    """
    spark = docs.sparkSession
    target = new_work_dir(spark, "repeat-places")
    places = span_places(docs.where(F.octet_length("text") >= length), length)
    compared_places(places).write.option("compression", "zstd").parquet(target)
    compared = spark.read.parquet(target)
    searched = compared.where("searched")
    sizes = cut_lineage(searched.groupBy("anchor").agg(F.sum(F.col("size") + 1).alias("size")))
    size = sizes.agg(F.sum("size")).first()[0] or 0
    large = sizes.where(F.col("size") > most).select("anchor")
    any_large = not large.isEmpty()
    blocks = max(1, size // (BLOCK // 4))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # of equal texts one is cut
        for batch in batches:
            new = [i for i, key in enumerate(batch["text_key"].to_pylist()) if not (key in seen or seen.add(key))]
            for at in range(0, len(new), 1000):
                some = batch.take(pa.array(new[at:at + 1000]))
                texts = [text.encode() for text in some["text"].to_pylist()]
                *rows, first, size = some["wanted"].flatten().flatten()
                owner = np.repeat(np.arange(len(texts)), some["wanted"].value_lengths())
                spans = [texts[i][a:a + n] for i, a, n in zip(owner.tolist(), first.to_pylist(), size.to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*rows, some["text_key"].take(pa.array(owner)), first, pa.array(spans, pa.binary())],
                    ["block", "anchor", "span_key", "copies", "text_key", "first", "span"])

    def spans_of(some: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64("anchor"), F.lit(blocks)).alias("block")
        wanted = some.groupBy("text_key").agg(
            F.collect_list(F.struct(block, "anchor", "span_key", "copies", "first", "size")).alias("wanted"))
        # All columns of ``docs`` are kept, so that its rows are shuffled once for this join and the caller's.
        return docs.join(wanted, "text_key").select("doc_id", "text_key", "text", "wanted").mapInArrow(cut, SPAN)

    def search(group: pd.DataFrame) -> pd.DataFrame:
        """Blocks stay below BLOCK symbols: an anchor's spans are kept together, others start a new block."""
        group = group.drop_duplicates("span_key").sort_values("anchor", kind="stable")
        sizes = group["span"].map(len).to_numpy() + 1
        last_of_anchor = group["anchor"].to_numpy() != np.append(group["anchor"].to_numpy()[1:], 0)
        ranges, begin, held = [], 0, 0
        for i, (n, last) in enumerate(zip(sizes, last_of_anchor, strict=True)):
            held += n
            if i + 1 == len(sizes) or (last and held > BLOCK // 4):
                some = group.iloc[begin:i + 1]
                ranges += repeated_ranges(list(some["span"]), some["copies"].to_numpy(), length)
                begin, held = i + 1, 0
        flat = [[place + first for pair in found for place in pair] for found, first in zip(ranges, group["first"], strict=True)]
        return pd.DataFrame({"text_key": group["text_key"].to_numpy(), "ranges": flat})[group["copies"].to_numpy() == 1]

    in_blocks = searched.join(F.broadcast(large), "anchor", "left_anti") if any_large else searched
    found = spans_of(in_blocks).groupBy("block").applyInPandas(search, FOUND).where(F.size("ranges") > 0)
    if any_large:
        found = found.unionAll(repeated_windows(spans_of(searched.join(F.broadcast(large), "anchor", "left_semi")), length))
    whole = compared.where("copies > 1").select("text_key", F.array("first", F.col("first") + F.col("size")).cast("array<long>").alias("ranges"))
    return whole.unionAll(found).groupBy("text_key").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))


def merged_ranges(flat: np.ndarray) -> np.ndarray:
    """Maximal runs (start, end) of the union of ranges given as start, end, start, end, ..."""
    pairs = np.asarray(flat, dtype=np.int64).reshape(-1, 2)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    upto = np.maximum.accumulate(pairs[:, 1])
    first = np.append(True, pairs[1:, 0] > upto[:-1])
    return np.column_stack([pairs[first, 0], upto[np.append(np.flatnonzero(first)[1:] - 1, len(pairs) - 1)]])


def remove_repeats(docs: DataFrame, length: int = 200, *, most: int = BLOCK // 4, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Per row ``doc_id``, ``n_bytes``, the ``removed`` runs (start, end, ...) and the bytes left, ``kept``.

    Texts count as UTF-8 bytes, null as empty; what is left may end inside a
    character. All copies of a string go, the first one too. Rows may repeat.
    ``most`` is as in ``repeated_spans``.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    plain = plain.withColumn("text_key", F.xxhash64("text"))
    ranges = repeated_spans(plain, length, most=most)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            removed, kept, sizes = [], [], []
            for value, flat in zip(batch["text"], batch["ranges"], strict=True):
                data = value.encode()
                runs = merged_ranges(flat) if flat is not None else np.zeros((0, 2), dtype=np.int64)
                edges = [0, *runs.ravel().tolist(), len(data)]
                removed.append(runs.ravel())
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                sizes.append(len(data))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_bytes": sizes, "removed": removed, "kept": kept})

    return plain.join(ranges, "text_key", "left").select("doc_id", "text", "ranges").mapInPandas(
        cut, "doc_id long, n_bytes long, removed array<long>, kept binary")


def removed_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What goes from each of the ``documents`` when strings of 200 bytes that occur twice are removed."""
    n_spans = F.size("removed") / 2
    total = F.aggregate(F.sequence(F.lit(0), F.size("removed") - 1), F.lit(0).cast("long"),
                        lambda acc, i: acc + F.when(i % 2 == 1, F.get("removed", i)).otherwise(-F.get("removed", i)))
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", F.when(n_spans > 0, total).otherwise(0).cast("long").alias("n_removed"),
        n_spans.cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
