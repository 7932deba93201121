"""Repeated passages found by content-defined chunking.

Every place of a text has a rolling hash of its last ``HASHED`` bytes (a gear
hash: shift, then add a random number for the next byte). A text is cut at each
place that has the smallest hash of some ``REACH`` neighbouring places. Cuts
depend on the bytes around them only, so text inserted or removed in front of a
passage shifts its chunks but does not change them, and no chunk is longer than
``REACH``: a repeated passage gives the same chunks in every document, apart
from at most ``HASHED + REACH`` bytes at its start and ``REACH`` at its end.

Chunks are compared by digest. A passage counts as repeated from ``least`` bytes
of neighbouring repeated chunks, which leaves common short lines alone. So each
repeated passage of ``least + HASHED + 2 * REACH`` bytes is found. Texts shorter
than ``least`` are not cut, but compared with each other as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from barkeep.llm.tables import read_table
from barkeep.session import cut_lineage

HASHED = 8
REACH = 48
GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(data: bytes) -> np.ndarray:
    """Ends of the chunks of ``data``; the last is its length."""
    h = GEAR[np.frombuffer(data, dtype=np.uint8)]
    for width in (1, 2, 4):  # the hash of 2, 4, 8 bytes from two halves
        h[width:] += h[:-width] << np.uint32(width)
    if len(h) < REACH:
        return np.array([len(data)])
    least = h.astype(np.uint64) << np.uint64(32) | np.arange(len(h), dtype=np.uint64)  # of equal hashes the first place
    width = 1
    while width < REACH:  # the smallest of 2, 4 ... REACH places from two that overlap at the end
        step = min(width, REACH - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    cuts = thinned(np.unique(least & np.uint64(0xFFFFFFFF)).astype(np.int64), h) + 1
    return cuts if cuts[-1] == len(data) else np.append(cuts, len(data))


def thinned(places: np.ndarray, h: np.ndarray) -> np.ndarray:
    """``places`` with at most one in half a ``REACH`` where a text repeats itself, as in a line of dashes."""
    again = np.append(False, (np.diff(places) < REACH // 2) & (np.diff(h[places].astype(np.int64)) == 0))
    start = places[np.maximum.accumulate(np.where(again, 0, np.arange(len(places))))]
    step = (places - start) // (REACH // 2)
    return places[~again | (step != np.roll(step, 1))]


def chunk_digests(data: bytes, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Ends and digests of the chunks; a text below ``least`` bytes is one chunk that only equals such texts."""
    if len(data) < least:
        ends, digests = np.array([len(data)]), [xxh3_64_intdigest(data, seed=1)]
    else:
        ends = chunk_ends(data)
        digests = [xxh3_64_intdigest(data[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
    return ends, np.array(digests, dtype=np.uint64).view(np.int64)


def long_runs(places: np.ndarray, ends: np.ndarray, least: int) -> np.ndarray:
    """Start and end bytes, flattened, of runs of neighbouring chunks ``places`` with at least ``least`` bytes.

    A whole text is a run at any length.
    """
    places = np.unique(places)
    first = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    last = np.append(first[1:], len(places)) - 1
    starts = np.append(0, ends)[places[first]]
    upto = ends[places[last]]
    return np.column_stack([starts, upto])[upto - starts >= min(least, ends[-1])].ravel()


def repeated_passages(docs: DataFrame, *, least: int = 150, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents with passages that also occur elsewhere, in another document or in the same one.

    Returns ``doc_id``, ``n_bytes``, ``repeated`` (start and end byte of each
    passage, flattened) and ``later`` (the same for what is left after the first
    place of every chunk, by id and position, is kept: remove these runs to
    keep each passage once). Null and empty texts have none.
    """
    rows = docs.where(F.octet_length(F.col(text)) > 0).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ends, digests, again = [], [], []
            for value in batch["text"]:
                at, found = chunk_digests(value.encode(), least)
                ends.append(at)
                digests.append(found)
                again.append(np.ones(len(found), dtype=bool))
                again[-1][np.unique(found, return_index=True)[1]] = False
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "ends": ends, "digests": digests, "again": again})

    chunked = rows.mapInPandas(cut, "doc_id long, ends array<int>, digests array<long>, again array<boolean>")
    chunked = cut_lineage(chunked.withColumn("row", F.monotonically_increasing_id()))  # numbered once, then read back
    chunks = chunked.select("doc_id", "row", F.posexplode(F.arrays_zip("digests", "again")).alias("place", "chunk")).select(
        "doc_id", "row", "place", F.col("chunk.digests").alias("digest"), F.col("chunk.again").alias("again"))
    # ``again`` marks what a text has said before, so the first text settles the first place and no place is shuffled here
    shared = chunks.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "row")).alias("first")).where("n > 1")
    later = (F.col("row") != F.col("first.row")) | F.col("again")
    found = chunks.join(shared, "digest").groupBy("row").agg(
        F.collect_list("place").alias("places"), F.collect_list(F.when(later, F.col("place"))).alias("later_places"))

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"),
                "n_bytes": [int(e[-1]) for e in batch["ends"]],
                "repeated": [long_runs(p, e, least) for p, e in zip(batch["places"], batch["ends"], strict=True)],
                "later": [long_runs(p, e, least) if len(p) else p for p, e in zip(batch["later_places"], batch["ends"], strict=True)],
            })

    placed = chunked.select("row", "doc_id", "ends").join(found, "row").select("doc_id", "ends", "places", "later_places")
    return placed.mapInPandas(runs, "doc_id long, n_bytes long, repeated array<long>, later array<long>").where(F.size("repeated") > 0)


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` that share passages with others, and where."""
    return repeated_passages(read_table(spark, folder, "documents"))
