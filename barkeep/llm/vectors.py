"""Near-duplicate embeddings, found with spherical-cap filters.

A filter is a direction with a cap around it; a vector passes it if it lies in
the cap. The cap is as wide as it takes for each vector to pass ``PASSED``
filters. Vectors that point almost the same way pass almost the same ones, so
only vectors with a filter in common are compared. Filters come from a structured
random product code: the space is rotated at random and cut into four blocks,
each with its own ``WORDS`` random directions, and every combination of one
direction per block is a filter. A vector's filters are then decoded from the
4 x WORDS block products, without looking at each of the WORDS**4 filters.

Vectors equal in every component are one from the start. Groups at one filter
are compared in chunks of bounded size, and a pair counts only at the first
filter that it has in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm.tables import read_table
from barkeep.operators.components import connected_components
from barkeep.session import cut_lineage

WORDS = 16
PASSED = 16
CHUNK = 1500
#: Rows of one comparing task, about.
TASK_ROWS = 20_000


class ProductCode:
    """Filters for vectors of ``size`` components."""

    def __init__(self, size: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.padded = -(-size // 4) * 4
        self.turn = np.linalg.qr(rng.standard_normal((self.padded, self.padded)))[0][:size]
        words = rng.standard_normal((4, WORDS, self.padded // 4))
        self.words = words / np.linalg.norm(words, axis=2, keepdims=True)

    def filters(self, x: np.ndarray) -> np.ndarray:
        """Per row the sorted numbers of the filters it passes.

        The best combinations of all four blocks are made of the best of the
        first two and the best of the last two.
        """
        blocks = (x @ self.turn).reshape(len(x), 4, -1)
        products = np.einsum("nbd,bwd->nbw", blocks, self.words)
        halves = [(products[:, b, :, None] + products[:, b + 1, None, :]).reshape(len(x), -1) for b in (0, 2)]
        best = [np.argpartition(-half, PASSED - 1, axis=1)[:, :PASSED] for half in halves]
        left, right = (np.take_along_axis(half, at, axis=1) for half, at in zip(halves, best, strict=True))
        sums = (left[:, :, None] + right[:, None, :]).reshape(len(x), -1)
        top = np.argpartition(-sums, PASSED - 1, axis=1)[:, :PASSED]
        i, j = (np.take_along_axis(at, place, axis=1) for at, place in zip(best, (top // PASSED, top % PASSED), strict=True))
        return np.sort(i * WORDS**2 + j, axis=1)


def compare(x: np.ndarray, filters: np.ndarray, here: int, copies: np.ndarray, chunk: np.ndarray, least: float) -> tuple:
    """Links among the vectors at one filter: the copies that each links to here for the first time, and local components."""
    n = len(x)
    linked = x @ x.T >= least
    if chunk.min() != chunk.max():
        linked &= chunk[:, None] != chunk
    np.fill_diagonal(linked, False)
    label = np.arange(n)
    if not linked.any():
        return np.zeros(n, dtype=np.int64), label
    earlier = filters < here
    numbers, column = np.unique(filters[earlier], return_inverse=True)
    passed = np.zeros((n, len(numbers)), dtype=np.float32)
    passed[np.nonzero(earlier)[0], column] = 1
    first = linked & (passed @ passed.T == 0)
    while True:
        nearest = np.minimum(label, np.where(linked, label, n).min(axis=1))
        nearest = nearest[nearest]
        if (nearest == label).all():
            return first @ copies, label
        label = nearest


def near_vectors(vectors: DataFrame, *, least: float = 0.98, vec_id: str = "vec_id", embedding: str = "embedding",
                 label: str = "label") -> DataFrame:
    """Per row ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors with the same label are linked if their cosine is at least
    ``least``. Vectors without a label, without components, with a null or
    non-finite one, or of length zero are linked with nothing. Components are
    named by their smallest id, whose row is the one ``kept``. Vectors with
    different numbers of components are not linked.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"),
                          F.col(label).alias("label")).withColumn("same", F.xxhash64("embedding"))
    usable = (
        F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("embedding", lambda v: v != 0)
    )
    distinct = cut_lineage(rows.where(F.coalesce(usable, F.lit(False))).groupBy("label", "same").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes: dict[int, ProductCode] = {}
        for batch in batches:
            for size, alike in batch.groupby(batch["embedding"].map(len)):
                x = np.stack(alike["embedding"])
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                if size not in codes:
                    codes[size] = ProductCode(size)
                yield alike.drop(columns="embedding").assign(unit=[v.tobytes() for v in x], filters=list(codes[size].filters(x)))

    decoded = cut_lineage(distinct.select("vec_id", "label", "copies", "embedding").mapInPandas(
        decode, f"vec_id long, label {rows.schema['label'].dataType.simpleString()}, copies long, unit binary, filters array<int>"))
    first = F.octet_length("unit").cast("long") * WORDS**4  # each number of components has its own filters
    passed = F.explode(F.transform("filters", lambda number: first + number)).alias("filter")
    placed = decoded.select("vec_id", "label", passed)
    groups = placed.groupBy("label", "filter").agg(F.count("*").alias("n")).where("n > 1").select(
        "label", "filter", F.ceil(F.col("n") / CHUNK).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("vec_id"), F.col("chunks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.struct(
        F.least("chunk", other).alias("low"), F.greatest("chunk", other).alias("high")))
    members = (
        decoded.select("*", passed).join(groups, ["label", "filter"])
        .withColumn("chunk", chunk).withColumn("pair", F.explode(pairs))
        .select("vec_id", "label", "filter", "pair.low", "pair.high", "chunk", "copies", "unit", "filters")
    )

    def search(task: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, here, _, _), group in task.groupby(["label", "filter", "low", "high"], sort=False):
            ids = group["vec_id"].to_numpy()
            x = np.frombuffer(b"".join(group["unit"]), dtype=np.float64).reshape(len(group), -1)
            links, root = compare(x, np.stack(group["filters"]), here % WORDS**4, group["copies"].to_numpy(), group["chunk"].to_numpy(), least)
            some = (links > 0) | (root != np.arange(len(ids)))
            out.append(np.column_stack([ids, links, ids[root]])[some])
        return pd.DataFrame(np.concatenate(out), columns=["vec_id", "links", "root"])

    tasks = max(1, distinct.count() * PASSED // TASK_ROWS)
    task = F.pmod(F.xxhash64("label", "filter", "low", "high"), F.lit(tasks))
    found = cut_lineage(members.withColumn("task", task).groupBy("task").applyInPandas(search, "vec_id long, links long, root long"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    merged = connected_components(found, "vec_id", "root")
    result = distinct.select("label", "same", "vec_id", "copies").join(links, "vec_id", "left").join(
        merged, F.col("vec_id") == F.col("node"), "left").select(
        "label", "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
    good = rows.select("vec_id", "same", F.when(usable, F.col("label")).alias("label"))
    component = F.coalesce("component_id", "vec_id")
    return good.join(result, ["label", "same"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all ``embeddings`` with equal labels."""
    return near_vectors(read_table(spark, folder, "embeddings"))
