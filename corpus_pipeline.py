"""From raw documents to packed training tokens, in five stages.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables
``documents``, ``labels`` and ``benchmark``. Its result is written before the
next stage reads it, so a stage that fails can run again from what is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm.decontaminate import clean_documents
from barkeep.llm.jaccard import first_of_groups
from barkeep.llm.mixing import mix_sources
from barkeep.llm.packing import packed_documents
from barkeep.llm.quality import fitted_quality, with_quality
from barkeep.llm.tables import read_table
from barkeep.session import new_work_dir


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    model = fitted_quality(docs, read_table(spark, folder, "labels"), F.lit(True))
    rows = docs.select(F.struct("*").alias("doc"), "text")  # a row's columns may have any names, that of the score too
    return with_quality(rows, model).where("score >= 0.5").select("doc.*")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return first_of_groups(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return clean_documents(docs, read_table(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned out so that each source's share goes with the square root of its size."""
    return mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids in packed blocks, with a row for each document read back."""
    return packed_documents(docs)


STAGES = [
    ("quality", good_quality),
    ("near copies", one_of_each),
    ("benchmark", without_benchmark),
    ("mixing", mixed),
    ("tokens", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage, applied to ``documents`` through all the others."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        written = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
