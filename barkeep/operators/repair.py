"""Cleaning stored tables: spelling variants, lines loaded several times, lines without a drink, old conversions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkeep.functions.measures import with_conversion
from barkeep.functions.text import fold_name
from barkeep.schema import MEASUREMENTS
from barkeep.session import cut_lineage
from barkeep.sources.tables import Store


@dataclass
class Repaired:
    ingredients: DataFrame
    measurements: DataFrame
    quarantine: DataFrame


def first_periods(rows: DataFrame, key: str, order: str, content: list[str]) -> DataFrame:
    """Of each key's rows in ``order``, those of the shortest sequence that makes up the whole by repetition.

    A sequence that doesn't repeat stays whole. Every length that divides the
    number of rows is tried: it fits if the rows at the same place in all its
    repetitions are equal. That takes the least and the greatest row of each
    place, so no sequence is collected.
    """
    placed = cut_lineage(rows.withColumn("__at", F.row_number().over(Window.partitionBy(key).orderBy(order)) - 1))
    row = F.struct(*content)
    size = F.col("__n")
    small = F.filter(F.sequence(F.lit(1), F.floor(F.sqrt(size)).cast("int")), lambda d: size % d == 0)
    lengths = F.array_distinct(F.concat(small, F.transform(small, lambda d: (size / d).cast("int"))))
    tried = placed.groupBy(key).agg(F.count("*").cast("int").alias("__n")).where(size > 1).select(
        key, F.explode(lengths).alias("__length"))
    places = (
        placed.join(tried, key)
        .groupBy(key, "__length", (F.col("__at") % F.col("__length")).alias("__place"))
        .agg(F.min(row).eqNullSafe(F.max(row)).alias("__same"))
    )
    fitting = places.groupBy(key, "__length").agg(F.bool_and("__same").alias("__fits")).where("__fits")
    shortest = fitting.groupBy(key).agg(F.min("__length").alias("__length"))
    kept = placed.join(shortest, key, "left").where(F.col("__length").isNull() | (F.col("__at") < F.col("__length")))
    return kept.select(*rows.columns)


def repair_tables(store: Store) -> Repaired:
    """The stored dictionary and lines as a careful load would have left them.

    Names that differ in case or spacing only become one entry, the one with
    the smallest id, and lines follow it. Lines without a stored drink go to
    quarantine. Of lines that were loaded several times the first load stays.
    Amounts are converted anew from their original text. Repairing repaired
    tables changes nothing.
    """
    names = store.ingredients.select("ingredient_id", "ingredient_name", fold_name("ingredient_name").alias("__name"))
    least = names.groupBy("__name").agg(F.min("ingredient_id").alias("__kept"))
    entries = cut_lineage(names.join(least, "__name").select("ingredient_id", "ingredient_name", "__kept"))
    ingredients = entries.where(F.col("ingredient_id") == F.col("__kept")).drop("__kept")

    drinks = store.drinks.select("drink_id")
    quarantine = store.measurements.join(drinks, "drink_id", "left_anti")
    lines = store.measurements.join(drinks, "drink_id", "left_semi").join(
        entries.select("ingredient_id", "__kept"), "ingredient_id", "left"
    ).withColumn("ingredient_id", F.coalesce("__kept", "ingredient_id"))
    lines = first_periods(lines.drop("__kept", "measurement"), "drink_id", "measurement_id", ["ingredient_id", "original_measurement"])
    columns = [f.name for f in MEASUREMENTS.fields]
    return Repaired(ingredients, with_conversion(lines, "original_measurement").select(*columns), quarantine.select(*columns))
