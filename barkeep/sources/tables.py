"""Reading the landed feed, raw responses and stored tables with declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barkeep.schema import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema (no inference)."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "recipe_feed")


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_responses")


@dataclass
class Store:
    """The three normalised tables of one load."""

    drinks: DataFrame
    ingredients: DataFrame
    measurements: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, prefix: str = "stored_") -> "Store":
        return cls(
            drinks=read_table(spark, folder, f"{prefix}drinks"),
            ingredients=read_table(spark, folder, f"{prefix}ingredients"),
            measurements=read_table(spark, folder, f"{prefix}measurements"),
        )
