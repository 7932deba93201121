"""Normalisation of kept feed records into drinks, ingredients and measurements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkeep.functions.measures import with_conversion
from barkeep.functions.text import parse_timestamp
from barkeep.operators.keys import DEFAULT_BLOCK, feed_buckets, ordered_ids
from barkeep.operators.records import slot_unpivot
from barkeep.schema import DEFAULT_SPEC, FeedSpec


def drink_entities(kept: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """The typed drinks row of each kept record (``kept`` carries ``drink_id``)."""
    return kept.select(
        F.col("drink_id").cast("bigint").alias("drink_id"),
        *[F.col(src).alias(dst) for src, dst in spec.field_map],
        parse_timestamp(spec.date_field).alias("date_modified"),
    )


def kept_slots(kept: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Loaded slots of kept records with the record order and drink id."""
    return slot_unpivot(kept, list(spec.order) + ["drink_id"], spec)


def _first_seen(slots: DataFrame, spec: FeedSpec) -> DataFrame:
    order = list(spec.order) + ["slot"]
    first = slots.groupBy("ingredient_name").agg(F.min(F.struct(*order)).alias("__first"))
    return first.select("ingredient_name", *[F.col(f"__first.{c}").alias(c) for c in order])


def ingredient_dictionary(
    slots: DataFrame,
    spec: FeedSpec = DEFAULT_SPEC,
    start: int | Column = 1,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Dense ids for the distinct names of ``slots`` in first-seen order.

    Names are compared exactly. The first sighting of each name is found with
    a grouped ``min`` (partial aggregation absorbs frequent names), then the
    names are numbered by that sighting.
    """
    first = _first_seen(slots, spec)
    order = list(spec.order) + ["slot"]
    numbered = ordered_ids(first, "ingredient_id", order, feed_buckets(block), start)
    return numbered.select("ingredient_id", "ingredient_name")


def measurement_bridge(
    slots: DataFrame,
    dictionary: DataFrame,
    spec: FeedSpec = DEFAULT_SPEC,
    start: int | Column = 1,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """One bridge row per loaded slot, numbered in record order then slot.

    The dictionary lookup is an equi-join on the exact name; adaptive execution
    broadcasts the dictionary when its measured size is small.
    """
    order = list(spec.order) + ["slot"]
    numbered = ordered_ids(slots, "measurement_id", order, feed_buckets(block), start)
    looked_up = numbered.join(dictionary, "ingredient_name", "left")
    converted = with_conversion(looked_up, "measure")
    return converted.select(
        "measurement_id",
        F.col("drink_id").cast("bigint").alias("drink_id"),
        "ingredient_id",
        "measurement",
        F.col("measure").alias("original_measurement"),
    )
