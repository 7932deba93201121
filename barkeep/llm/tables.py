"""Reading the corpus tables, and the id buckets that split labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.session import cut_lineage

#: Tables of ids are broadcast up to this many rows, about 50 MB.
BROADCAST_IDS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_bucket(doc_id: str, buckets: int) -> Column:
    """crc32 of the id as text, modulo ``buckets``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % buckets


def landed_ids(ids: DataFrame) -> DataFrame:
    """A narrow table computed once and counted, to be broadcast if it is small and joined by a shuffle if not."""
    ids = cut_lineage(ids)
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
