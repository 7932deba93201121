"""Questions over the three normalised tables.

Patterns are SQL ``LIKE`` patterns matched with letter case ignored
(``ilike``). Every question is one logical plan; where a question asks for
"the largest" the maximum is computed as a one-row aggregate and joined back
on equality, so no window runs over all rows in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.functions.measures import gram_text_value, is_gram_text


def joined_lines(drinks: DataFrame, measurements: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Drinks inner-joined to their bridge rows and ingredients; orphans drop out."""
    return measurements.join(drinks, "drink_id").join(ingredients, "ingredient_id")


def table_counts(drinks: DataFrame, ingredients: DataFrame, measurements: DataFrame) -> DataFrame:
    """Row counts of the three tables in one row, from one pass over each."""
    tagged = (
        drinks.select(F.lit(0).alias("__t"))
        .unionByName(ingredients.select(F.lit(1).alias("__t")))
        .unionByName(measurements.select(F.lit(2).alias("__t")))
    )
    return tagged.agg(
        *[
            F.count(F.when(F.col("__t") == i, F.lit(1))).alias(name)
            for i, name in enumerate(["n_drinks", "n_ingredients", "n_measurements"])
        ]
    )


def recipe_lines(drinks: DataFrame, measurements: DataFrame, ingredients: DataFrame) -> DataFrame:
    lines = joined_lines(drinks, measurements, ingredients)
    return lines.select(
        "measurement_id", "drink_id", "drink_name", "ingredient_name", "measurement", "original_measurement"
    )


def containing_all(
    drinks: DataFrame,
    measurements: DataFrame,
    ingredients: DataFrame,
    a_pattern: str = "%emon",
    b_pattern: str = "%hisk%",
) -> DataFrame:
    """Distinct names of drinks with a line matching each pattern (one line may match both).

    The patterns are tested once per dictionary entry, not once per line; the
    bridge is joined only to the matching ids (a small table), flagged per
    drink in one grouped pass with two ``bool_or`` flags instead of a self-join
    over every pair of lines, and only qualifying drinks are looked up by name.
    """
    names = F.col("ingredient_name")
    matching = ingredients.select(
        "ingredient_id", names.ilike(a_pattern).alias("__a"), names.ilike(b_pattern).alias("__b")
    ).where(F.col("__a") | F.col("__b"))
    flags = (
        measurements.select("drink_id", "ingredient_id")
        .join(matching, "ingredient_id")
        .groupBy("drink_id")
        .agg(F.bool_or("__a").alias("__a"), F.bool_or("__b").alias("__b"))
    )
    qualifying = flags.where(F.col("__a") & F.col("__b")).select("drink_id")
    return drinks.select("drink_id", "drink_name").join(qualifying, "drink_id", "left_semi").select("drink_name").distinct()


def matching_exactly(
    drinks: DataFrame,
    measurements: DataFrame,
    ingredients: DataFrame,
    a_pattern: str = "%emon",
    b_pattern: str = "%hisk%",
    n: int = 2,
) -> DataFrame:
    """Names whose lines matching either pattern use exactly ``n`` distinct ingredient names.

    Drinks sharing a name are pooled; names are compared exactly.
    """
    lines = joined_lines(drinks, measurements, ingredients)
    matching = lines.where(F.col("ingredient_name").ilike(a_pattern) | F.col("ingredient_name").ilike(b_pattern))
    pairs = matching.select("drink_name", "ingredient_name").distinct()
    return pairs.groupBy("drink_name").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") == n).select("drink_name")


def measure_numeric(measurements: DataFrame) -> DataFrame:
    """The number of each gram-text measurement, read as the quantity question reads it."""
    return measurements.where(is_gram_text("measurement")).select(
        "measurement_id", "measurement", gram_text_value("measurement").alias("grams")
    )


def within_quantity(
    drinks: DataFrame,
    measurements: DataFrame,
    ingredients: DataFrame,
    pattern: str = "%ambuca%",
    max_grams: float = 15,
) -> DataFrame:
    """Distinct names of drinks with a matching line of at most ``max_grams`` grams.

    Filters on the bridge rows and the dictionary run before the joins.
    """
    m = measurements.where(is_gram_text("measurement") & (gram_text_value("measurement") <= F.lit(max_grams)))
    i = ingredients.where(F.col("ingredient_name").ilike(pattern))
    lines = m.join(i, "ingredient_id").join(drinks, "drink_id")
    return lines.select("drink_name").distinct()


def component_counts(drinks: DataFrame, measurements: DataFrame) -> DataFrame:
    """Non-null measurement lines per stored drink, zero included.

    Lines are counted per drink before the join, so the join carries one row
    per drink instead of one per line.
    """
    per_drink = measurements.groupBy("drink_id").agg(F.count("measurement").alias("__n"))
    joined = drinks.select("drink_id", "drink_name").join(per_drink, "drink_id", "left")
    return joined.select("drink_id", "drink_name", F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("n"))


def top_ties(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` equals its maximum, all ties kept.

    The maximum is a one-row aggregate joined back on equality: one row is a
    proven size bound for the broadcast.
    """
    best = df.agg(F.max(value).alias("__max"))
    return df.join(F.broadcast(best), F.col(value) == F.col("__max")).drop("__max")


def most_components(drinks: DataFrame, measurements: DataFrame) -> DataFrame:
    """Drinks with the most non-null measurement lines; ties kept, ids not merged by name."""
    return top_ties(component_counts(drinks, measurements), "n")


def ingredient_pairs(
    drinks: DataFrame,
    measurements: DataFrame,
    ingredients: DataFrame,
    a_pattern: str = "%emon",
    b_pattern: str = "%hisk%",
) -> DataFrame:
    """Pairs of lines of one drink: the first matching ``a_pattern``, the second ``b_pattern``.

    Each side is filtered before the join, so only matching lines meet.
    """
    lines = joined_lines(drinks, measurements, ingredients).select(
        "drink_id", "drink_name", "measurement_id", "ingredient_name"
    )
    a = lines.where(F.col("ingredient_name").ilike(a_pattern)).select(
        "drink_id", "drink_name", F.col("measurement_id").alias("a_measurement_id"),
        F.col("ingredient_name").alias("a_ingredient"),
    )
    b = lines.where(F.col("ingredient_name").ilike(b_pattern)).select(
        "drink_id", F.col("measurement_id").alias("b_measurement_id"), F.col("ingredient_name").alias("b_ingredient")
    )
    return a.join(b, "drink_id").select(
        "drink_id", "drink_name", "a_measurement_id", "a_ingredient", "b_measurement_id", "b_ingredient"
    )


def drinks_by_name_pattern(
    spark: SparkSession, drinks: DataFrame, name_pattern: str = "%sour%", category: str | None = None
) -> DataFrame:
    """Look drinks up through SQL with bound parameters.

    The values are bound, never spliced into the text, so quotes or ``%`` in
    a category are literal.
    """
    query = "SELECT drink_id, drink_name, category FROM {drinks} WHERE drink_name ILIKE :name_pattern"
    args = {"name_pattern": name_pattern}
    if category is not None:
        query += " AND category = :category"
        args["category"] = category
    return spark.sql(query, args=args, drinks=drinks)
