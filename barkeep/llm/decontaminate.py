"""Benchmark decontamination: which words of a document repeat a passage of a benchmark item.

An item is cut into windows of ``window`` consecutive words (a shorter item is
one window). A document holds a window when all its words occur there in a
row. Finding them is a set-containment join with a prefix filter:

1. The words of a window are ordered by rarity in the documents. Containment
   needs every word, so a window can only occur where its rarest word does:
   that one word is the prefix, and the only one joined.
2. The rarest word's place in the window fixes where the window would start.
   Starts before the document's first word, or too close to its end, are
   dropped (positional and length bound).
3. What is left is compared word for word.

The windows are the small side. They are joined by broadcast in slices of at
most ``broadcast_bytes``, so a benchmark of any size works without moving the
documents. Everything is DataFrame expressions.
"""

from __future__ import annotations

from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm.tables import landed_ids, read_table
from barkeep.session import cut_lineage

#: Words are runs of digits, lower-case letters and anything beyond ASCII; this is what lies between them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: The same before lower-casing, for counting.
BETWEEN_ANY_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text in order, A-Z lower-cased; null for a null text."""
    return F.array_remove(F.split(F.translate(text, ascii_uppercase, ascii_lowercase), BETWEEN_WORDS), "")


def item_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """Distinct windows (``tokens``) with the ids of the items that hold them (``items``).

    An item without words has no window. Items without an id still make
    windows, but are not listed.
    """
    n = F.size("words")
    starts = F.sequence(F.lit(1), F.greatest(n - window + 1, F.lit(1)))
    return (
        items.select(F.col(item_id).cast("string").alias("item"), words_of(F.col(text)).alias("words"))
        .where(n > 0)
        .select("item", "words", F.explode(starts).alias("at"))
        .groupBy(F.slice("words", F.col("at"), F.lit(window)).alias("tokens"))
        .agg(F.collect_set("item").alias("items"))
    )


def _slices(small: DataFrame, size: Column, broadcast_bytes: int) -> list[DataFrame]:
    """``small`` cut into as many parts as keep each below ``broadcast_bytes``."""
    total = small.agg(F.sum(size)).first()[0] or 0
    parts = max(1, ceil(total / broadcast_bytes))
    if parts == 1:
        return [small]
    return [small.where(F.pmod(F.xxhash64(*small.columns), F.lit(parts)) == p) for p in range(parts)]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out


def _with_rarest(windows: DataFrame, docs: DataFrame, broadcast_bytes: int) -> DataFrame:
    """Add each window's rarest word over all documents (``rare``) and its 0-based place (``offset``)."""
    vocabulary = cut_lineage(windows.select(F.explode("tokens").alias("word")).distinct())
    spoken = docs.select(F.explode_outer("words").alias("word"))
    counts = _union([
        spoken.join(F.broadcast(part), "word").groupBy("word").agg(F.count("*").alias("uses"))
        for part in _slices(vocabulary, F.octet_length("word") + 32, broadcast_bytes)
    ])
    placed = windows.select("tokens", "items", F.posexplode("tokens").alias("offset", "word"))
    return (
        placed.join(counts, "word", "left")
        .groupBy("tokens")
        .agg(
            F.first("items").alias("items"),
            F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word", "offset")).alias("pick"),
        )
        .where("pick.uses > 0")  # a word that no document has rules its windows out
        .select("tokens", "items", F.col("pick.word").alias("rare"), F.col("pick.offset").alias("offset"))
    )


def benchmark_spans(
    docs: DataFrame,
    items: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Every occurrence of a benchmark window in a document.

    Returns ``doc_id``, ``text_key`` (hash of the text, which tells apart rows
    that share an id), ``start`` and ``n`` (0-based first word and number of
    words) and ``items`` (ids of the items with that window). Null texts and
    texts without words have no occurrence; repeated rows repeat theirs.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_key"),
                       words_of(F.col(text)).alias("words"))
    windows = cut_lineage(item_windows(items, item_id, item_text, window))
    prefixes = cut_lineage(_with_rarest(windows, docs, broadcast_bytes))
    size = F.octet_length(F.concat_ws("", "tokens")) + 24 * F.size("tokens") + 40 * F.size("items") + 100
    # The outer form spares the filter on the array that Spark adds for the inner one, which cuts the text again.
    spoken = docs.select("doc_id", "text_key", "words", F.posexplode_outer("words").alias("pos", "rare"))
    start, n = F.col("pos") - F.col("offset"), F.size("tokens")
    return _union([
        spoken.join(F.broadcast(part), "rare")
        .where((start >= 0) & (start + n <= F.size("words")))
        .where(F.slice("words", start + 1, n) == F.col("tokens"))
        .select("doc_id", "text_key", start.alias("start"), n.alias("n"), "items")
        for part in _slices(prefixes, size, broadcast_bytes)
    ])


def _covered(spans: Column) -> Column:
    """Number of places inside any of the (start, end) spans."""
    step = lambda acc, s: F.struct(
        (acc["total"] + F.greatest(s["end"] - F.greatest(s["start"], acc["upto"]), F.lit(0))).alias("total"),
        F.greatest(acc["upto"], s["end"]).alias("upto"),
    )
    zero = F.struct(F.lit(0).alias("total"), F.lit(0).alias("upto"))
    return F.aggregate(F.array_sort(spans), zero, step, lambda acc: acc["total"].cast("long"))


def contamination_report(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """One row per document row: its words, those inside a benchmark window, and the items concerned.

    ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of the sorted item
    ids, comma-joined) and ``contaminated``. A null text has no words. Takes
    the options of ``benchmark_spans``.
    """
    doc_id, text = options.get("doc_id", "doc_id"), options.get("text", "text")
    hits = (
        benchmark_spans(docs, items, **options)
        .groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"))
        .agg(
            _covered(F.collect_set(F.struct("start", (F.col("start") + F.col("n")).alias("end")))).alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(F.col(text)).alias("text_key"),
        F.greatest(F.size(F.array_remove(F.split(F.col(text), BETWEEN_ANY_WORDS), "")), F.lit(0)).cast("long").alias("n_words"),
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    found = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(found).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", found), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def clean_documents(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark window, with their columns as they are."""
    doc_id, text = options.get("doc_id", "doc_id"), options.get("text", "text")
    hits = landed_ids(benchmark_spans(docs, items, **options).select(
        F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).distinct())
    same = docs[doc_id].eqNullSafe(hits["hit_id"]) & (F.xxhash64(docs[text]) == hits["hit_key"])
    return docs.join(hits, same, "left_anti")


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """The contamination report of ``documents`` against ``benchmark``."""
    return contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
