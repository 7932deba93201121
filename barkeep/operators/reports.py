"""Reports over the stored drinks, ingredients and measurements.

Aggregations run before joins wherever the answer allows it. Rankings of a whole
table find the limit on counts per value; those within groups use ``rank``
windows that Spark plans with a partial group limit, so only the candidates for
the top ranks reach the final sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkeep.functions.measures import with_conversion, with_conversion_by_text
from barkeep.functions.text import fold_name, is_blank, split_tags, strip_ws
from barkeep.operators.questions import joined_lines
from barkeep.schema import DEFAULT_SPEC, FeedSpec
from barkeep.session import cut_lineage
from barkeep.sources.tables import Store

LANGUAGES = [
    ("en", "instructions"),
    ("de", "instructions_de"),
    ("es", "instructions_es"),
    ("it", "instructions_it"),
]

# Ingredients a simple home bar holds, used as the default pantry.
DEFAULT_PANTRY = [
    "lemon", "lemon juice", "sugar", "sugar syrup", "ice", "soda water", "gin", "vodka",
    "lime juice", "mint", "tonic water", "whisky",
]


def known_lines(drinks: DataFrame, measurements: DataFrame) -> DataFrame:
    """Bridge rows whose drink exists (null or unknown drink ids dropped)."""
    return measurements.join(drinks.select("drink_id"), "drink_id", "left_semi")


def instruction_language_coverage(drinks: DataFrame) -> DataFrame:
    """Share of drinks with preparation text per language, from one pass."""
    counts = drinks.agg(
        F.count(F.lit(1)).alias("__all"),
        *[F.count(F.when(~is_blank(c), F.lit(1))).alias(f"__{lang}") for lang, c in LANGUAGES],
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(lang).alias("language"), F.col(f"__{lang}").alias("n_with_text")) for lang, _ in LANGUAGES])
    )
    per_lang = counts.select("__all", rows.alias("r")).select("__all", "r.*")
    share = F.when(F.col("__all") > 0, F.col("n_with_text") / F.col("__all")).otherwise(F.lit(0.0))
    return per_lang.select("language", F.col("n_with_text").cast("bigint"), share.alias("share"))


def tag_counts(drinks: DataFrame) -> DataFrame:
    """Drinks per tag; tags are split on commas, trimmed, and counted once per drink."""
    tags = drinks.where(F.col("tags").isNotNull()).select("drink_id", F.explode(split_tags("tags")).alias("tag"))
    return tags.groupBy("tag").agg(F.count_distinct("drink_id").alias("n_drinks"))


def modified_per_month(drinks: DataFrame) -> DataFrame:
    month = F.trunc(F.col("date_modified").cast("date"), "month")
    return (
        drinks.where(F.col("date_modified").isNotNull())
        .groupBy(month.alias("month"))
        .agg(F.count(F.lit(1)).alias("n_drinks"))
    )


def with_top_ranks(rows: DataFrame, value: str, k: int) -> DataFrame:
    """The rows with the ``k`` greatest values, every tie kept, with their ``rank``; rows without a value have none.

    Each of the first ``k`` ranks belongs to one of the ``k`` greatest distinct
    values, so those and their counts decide. The rows themselves are only
    filtered, and no task has to hold all rows with the same value.
    """
    greatest = rows.where(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("__n")).orderBy(F.desc(value)).limit(k)
    above = F.sum("__n").over(Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1))
    ranks = greatest.select(value, (F.coalesce(above, F.lit(0)) + 1).cast("int").alias("rank")).where(F.col("rank") <= k)
    return rows.join(F.broadcast(ranks), value)


def latest_modified_drinks(drinks: DataFrame, k: int = 20) -> DataFrame:
    """Drinks with fewer than ``k`` drinks modified strictly later; boundary ties kept."""
    return with_top_ranks(drinks, "date_modified", k).select("drink_id", "drink_name", "date_modified")


def category_summary(drinks: DataFrame) -> DataFrame:
    return drinks.groupBy("category", "is_alcoholic").agg(F.count(F.lit(1)).alias("n_drinks"))


def category_glass_counts(drinks: DataFrame) -> DataFrame:
    """Drinks per folded (category, glass) and their share of the folded category."""
    folded = drinks.select(
        F.lower(strip_ws("category")).alias("category"), F.lower(strip_ws("glass")).alias("glass")
    )
    counts = folded.groupBy("category", "glass").agg(F.count(F.lit(1)).alias("n_drinks"))
    per_cat = Window.partitionBy("category")
    return counts.withColumn("share", F.col("n_drinks") / F.sum("n_drinks").over(per_cat))


def duplicate_drink_names(drinks: DataFrame) -> DataFrame:
    named = drinks.where(F.col("drink_name").isNotNull())
    groups = named.groupBy("drink_name").agg(
        F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("drink_id")).alias("drink_ids")
    )
    return groups.where(F.col("n_ids") >= 2)


def fold_text(c) -> F.Column:
    """Trim, collapse white space and lower-case a free text."""
    return fold_name(c)


def duplicate_instructions(drinks: DataFrame) -> DataFrame:
    """Drinks whose folded English instructions are shared, with the group's smallest id.

    Group statistics are aggregated first (partial aggregation absorbs a very
    common text) and joined back on the folded text.
    """
    folded = drinks.select("drink_id", fold_text("instructions").alias("__text")).where(
        F.col("__text").isNotNull() & (F.col("__text") != "")
    )
    groups = folded.groupBy("__text").agg(
        F.min("drink_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")
    ).where(F.col("group_size") >= 2)
    return folded.join(groups, "__text").select("drink_id", "group_id", "group_size")


def ingredient_name_variants(ingredients: DataFrame) -> DataFrame:
    normal = ingredients.select("ingredient_id", "ingredient_name", fold_name("ingredient_name").alias("normal_name"))
    groups = normal.groupBy("normal_name").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.array_sort(F.collect_list(F.struct("ingredient_id", "ingredient_name"))).alias("__v"),
    )
    return groups.where(F.col("n_variants") >= 2).select(
        "normal_name",
        "n_variants",
        F.transform("__v", lambda v: v["ingredient_id"]).alias("ingredient_ids"),
        F.transform("__v", lambda v: v["ingredient_name"]).alias("names"),
    )


def ingredient_usage(drinks: DataFrame, measurements: DataFrame, ingredients: DataFrame) -> DataFrame:
    lines = known_lines(drinks, measurements)
    usage = lines.groupBy("ingredient_id").agg(
        F.count_distinct("drink_id").alias("n_drinks"), F.count(F.lit(1)).alias("n_lines")
    )
    names = ingredients.select("ingredient_id", "ingredient_name")
    return usage.join(names, "ingredient_id", "left").select("ingredient_id", "ingredient_name", "n_drinks", "n_lines")


def top_ingredients(drinks: DataFrame, measurements: DataFrame, ingredients: DataFrame, k: int = 10) -> DataFrame:
    usage = cut_lineage(ingredient_usage(drinks, measurements, ingredients))
    return with_top_ranks(usage, "n_drinks", k).select("rank", "ingredient_id", "ingredient_name", "n_drinks")


def top_ingredients_per_category(
    drinks: DataFrame, measurements: DataFrame, ingredients: DataFrame, k: int = 3
) -> DataFrame:
    lines = joined_lines(drinks, measurements, ingredients)
    usage = lines.groupBy("category", "ingredient_id", "ingredient_name").agg(
        F.count_distinct("drink_id").alias("n_drinks")
    )
    w = Window.partitionBy("category").orderBy(F.col("n_drinks").desc())
    ranked = usage.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("category", "rank", "ingredient_id", "ingredient_name", "n_drinks")


def _drink_ingredients(drinks: DataFrame, measurements: DataFrame, label: str) -> DataFrame:
    """Distinct (drink, ingredient) pairs of joined lines with the drink's folded ``label`` column.

    The bridge is reduced to distinct id pairs before the drink attribute is
    joined, so a drink that lists one ingredient twice counts once.
    """
    pairs = measurements.select("drink_id", "ingredient_id").where(F.col("ingredient_id").isNotNull()).distinct()
    attrs = drinks.select("drink_id", fold_name(label).alias(label))
    return pairs.join(attrs, "drink_id")


def ingredient_alcohol_share(drinks: DataFrame, measurements: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Per ingredient: drinks using it, how many are labelled alcoholic or non alcoholic, and the share.

    Labels are folded (trimmed, white space collapsed, lower-cased), so
    ``Alcoholic`` and ``alcoholic`` are one label. Ingredients whose drinks are
    almost all alcoholic are the ones that make a drink alcoholic.
    """
    pairs = _drink_ingredients(drinks, measurements, "is_alcoholic")
    counts = pairs.groupBy("ingredient_id").agg(
        F.count(F.lit(1)).alias("n_drinks"),
        F.count(F.when(F.col("is_alcoholic") == "alcoholic", F.lit(1))).alias("n_alcoholic"),
        F.count(F.when(F.col("is_alcoholic") == "non alcoholic", F.lit(1))).alias("n_non_alcoholic"),
    )
    named = counts.join(ingredients.select("ingredient_id", "ingredient_name"), "ingredient_id")
    return named.select(
        "ingredient_id",
        "ingredient_name",
        "n_drinks",
        "n_alcoholic",
        "n_non_alcoholic",
        (F.col("n_alcoholic") / F.col("n_drinks")).alias("alcoholic_share"),
    )


def category_ingredient_lift(
    drinks: DataFrame, measurements: DataFrame, ingredients: DataFrame, min_drinks: int = 5
) -> DataFrame:
    """Signature ingredients of each folded category.

    ``lift`` is the share of the category's drinks that use the ingredient over
    the share of all drinks that use it (drinks with a category and joined
    lines). Ingredients used by fewer than ``min_drinks`` such drinks are left
    out, since their lift is noise. Every count is aggregated separately and
    the small per-category and per-ingredient totals are joined to the
    (category, ingredient) counts; the overall total is a one-row broadcast.
    """
    pairs = _drink_ingredients(drinks, measurements, "category").join(
        ingredients.select("ingredient_id", "ingredient_name"), "ingredient_id"
    ).where(F.col("category").isNotNull())
    per_cell = pairs.groupBy("category", "ingredient_id", "ingredient_name").agg(F.count(F.lit(1)).alias("n_drinks"))
    per_ing = pairs.groupBy("ingredient_id").agg(F.count(F.lit(1)).alias("n_ingredient_drinks"))
    drinks_seen = pairs.select("drink_id", "category").distinct()
    per_cat = drinks_seen.groupBy("category").agg(F.count(F.lit(1)).alias("n_category_drinks"))
    total = drinks_seen.agg(F.count(F.lit(1)).alias("__all")).withColumn("__k", F.lit(0))
    joined = (
        per_cell.join(per_ing.where(F.col("n_ingredient_drinks") >= min_drinks), "ingredient_id")
        .join(per_cat, "category")
        .withColumn("__k", F.lit(0))
        .join(F.broadcast(total), "__k")
    )
    lift = (F.col("n_drinks") / F.col("n_category_drinks")) / (F.col("n_ingredient_drinks") / F.col("__all"))
    return joined.select(
        "category",
        "ingredient_id",
        "ingredient_name",
        "n_drinks",
        "n_category_drinks",
        "n_ingredient_drinks",
        lift.alias("lift"),
    )


def ordered_pairs(items: F.Column) -> F.Column:
    """All pairs (x, y) with x before y of an array; the array is one recipe's items."""
    return F.flatten(
        F.transform(
            items,
            lambda x, i: F.transform(
                F.slice(items, i + 2, F.greatest(F.size(items) - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("a"), y.alias("b")),
            ),
        )
    )


def ingredient_cooccurrence(drinks: DataFrame, measurements: DataFrame) -> DataFrame:
    """Drinks per unordered pair of different ingredient ids.

    Each drink's distinct ids become one sorted array (one shuffle by drink);
    its pairs are generated from that array and counted (one shuffle by pair).
    """
    lines = known_lines(drinks, measurements).where(F.col("ingredient_id").isNotNull())
    per_drink = lines.groupBy("drink_id").agg(F.array_sort(F.collect_set("ingredient_id")).alias("__ids"))
    pairs = per_drink.select(F.explode(ordered_pairs(F.col("__ids"))).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("ingredient_a"), F.col("p.b").alias("ingredient_b")).agg(
        F.count(F.lit(1)).alias("n_drinks")
    )


def converted_lines(lines: DataFrame) -> DataFrame:
    """Add ``__unit`` and ``__grams`` (the printed number) for the original measure."""
    return with_conversion(lines, "original_measurement", "__converted", unit_out="__unit", grams_out="__grams")


def converted_lines_by_text(lines: DataFrame) -> DataFrame:
    """:func:`converted_lines` for many lines: each distinct text is converted once."""
    return with_conversion_by_text(
        lines, "original_measurement", "__converted", unit_out="__unit", grams_out="__grams"
    )


def grams_per_ingredient(drinks: DataFrame, measurements: DataFrame, ingredients: DataFrame) -> DataFrame:
    lines = converted_lines_by_text(known_lines(drinks, measurements)).where(F.col("__grams").isNotNull())
    stats = lines.groupBy("ingredient_id").agg(
        F.count(F.lit(1)).alias("n_converted"),
        F.sum("__grams").alias("total_grams"),
        F.avg("__grams").alias("avg_grams"),
        F.min("__grams").alias("min_grams"),
        F.max("__grams").alias("max_grams"),
    )
    return stats.join(ingredients.select("ingredient_id", "ingredient_name"), "ingredient_id", "left").select(
        "ingredient_id", "ingredient_name", "n_converted", "total_grams", "avg_grams", "min_grams", "max_grams"
    )


def grams_quantiles(drinks: DataFrame, measurements: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of converted grams per ingredient.

    ``percentile_approx`` keeps a bounded sketch per group and returns values
    that occur in the data, with rank error about ``n / accuracy``.
    """
    lines = converted_lines_by_text(known_lines(drinks, measurements)).where(F.col("__grams").isNotNull())
    q = F.percentile_approx("__grams", [0.5, 0.9], accuracy)
    return lines.groupBy("ingredient_id").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "ingredient_id", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")
    )


def recipe_total_grams(drinks: DataFrame, measurements: DataFrame) -> DataFrame:
    lines = converted_lines_by_text(measurements.where(F.col("original_measurement").isNotNull()))
    per_drink = lines.groupBy("drink_id").agg(
        F.count(F.col("__grams")).alias("__conv"),
        F.count(F.when(F.col("__grams").isNull(), F.lit(1))).alias("__unconv"),
        F.sum("__grams").alias("total_grams"),
    )
    joined = drinks.select("drink_id", "drink_name").join(per_drink, "drink_id", "left")
    return joined.select(
        "drink_id",
        "drink_name",
        F.coalesce("__conv", F.lit(0)).cast("bigint").alias("n_converted"),
        F.coalesce("__unconv", F.lit(0)).cast("bigint").alias("n_unconverted"),
        "total_grams",
    )


def unconverted_measures(measurements: DataFrame) -> DataFrame:
    """Measure texts that conversion leaves unchanged, with their row counts.

    Texts are counted first and converted once per distinct text.
    """
    texts = measurements.where(F.col("original_measurement").isNotNull()).groupBy("original_measurement").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return converted_lines(texts).where(F.col("__grams").isNull()).select("original_measurement", "n_rows")


def unit_usage(measurements: DataFrame) -> DataFrame:
    texts = measurements.where(F.col("original_measurement").isNotNull()).groupBy("original_measurement").agg(
        F.count(F.lit(1)).alias("__n")
    )
    units = converted_lines(texts).select(F.coalesce("__unit", F.lit("none")).alias("unit"), "__n")
    return units.groupBy("unit").agg(F.sum("__n").cast("bigint").alias("n_rows"))


def measure_to_grams(feed: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Every distinct slot measure text of the feed, its conversion and its uses.

    All numbered measure columns of every row are counted per text first, so
    the conversion runs once per distinct text.
    """
    measures = feed.select(F.explode(F.array(*[F.col(c) for c in spec.measure_fields()])).alias("original"))
    counted = measures.groupBy("original").agg(F.count(F.lit(1)).alias("uses"))
    converted = with_conversion(counted, "original", "converted")
    return converted.select(
        "original",
        "converted",
        (~F.col("converted").eqNullSafe(F.col("original"))).alias("converted_flag"),
        "uses",
    )


def recipes_excluding(
    drinks: DataFrame, measurements: DataFrame, ingredients: DataFrame, pattern: str = "%vodka%"
) -> DataFrame:
    """Drinks with joined lines, none of whose ingredient names match ``pattern``.

    The pattern is tested once per dictionary entry; lines are counted and
    flagged per drink over ids only, and names are attached afterwards.
    """
    flags = ingredients.select("ingredient_id", F.col("ingredient_name").ilike(pattern).alias("__hit"))
    per_drink = (
        measurements.select("drink_id", "ingredient_id")
        .join(flags, "ingredient_id")
        .groupBy("drink_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.bool_or("__hit").alias("__hit"))
    )
    kept = per_drink.where(~F.col("__hit"))
    return drinks.select("drink_id", "drink_name").join(kept, "drink_id").select("drink_id", "drink_name", "n_lines")


def _pantry_lines(measurements: DataFrame, ingredients: DataFrame, pantry: list[str] | None) -> DataFrame:
    """(``drink_id``, folded name ``__norm``, ``__in``) per line; both are null for an unknown ingredient."""
    pantry = DEFAULT_PANTRY if pantry is None else pantry
    spark = ingredients.sparkSession
    wanted = spark.createDataFrame([(p,) for p in pantry], "name string").select(fold_name("name").alias("__norm"))
    names = ingredients.select("ingredient_id", fold_name("ingredient_name").alias("__norm"))
    flagged = names.join(F.broadcast(wanted.distinct().withColumn("__in", F.lit(True))), "__norm", "left")
    return measurements.select("drink_id", "ingredient_id").join(flagged, "ingredient_id", "left")


def recipes_from_pantry(
    drinks: DataFrame, measurements: DataFrame, ingredients: DataFrame, pantry: list[str] | None = None
) -> DataFrame:
    """Drinks whose every line is a known ingredient whose folded name is in the pantry."""
    per_drink = _pantry_lines(measurements, ingredients, pantry).groupBy("drink_id").agg(
        F.bool_and(F.coalesce(F.col("__in"), F.lit(False))).alias("__ok"),
        F.count_distinct("__norm").alias("n_distinct"),
    )
    makeable = per_drink.where("__ok")
    return drinks.select("drink_id", "drink_name").join(makeable, "drink_id").select("drink_id", "drink_name", "n_distinct")


def pantry_next_purchase(
    drinks: DataFrame, measurements: DataFrame, ingredients: DataFrame, pantry: list[str] | None = None
) -> DataFrame:
    """For each ingredient that is the only one missing for some drinks, how many drinks it would make possible.

    A drink lacks exactly one ingredient if its smallest and its largest
    missing name are the same, so no list of names is kept per drink. A line
    with an unknown ingredient rules its drink out.
    """
    missing = F.when(F.col("__in").isNull(), F.col("__norm"))
    per_drink = _pantry_lines(measurements, ingredients, pantry).groupBy("drink_id").agg(
        F.min(missing).alias("ingredient"), F.max(missing).alias("__last"), F.bool_and(F.col("__norm").isNotNull()).alias("__known")
    )
    one_away = per_drink.where(F.col("__known") & (F.col("ingredient") == F.col("__last")))
    stored = one_away.join(drinks.select("drink_id"), "drink_id", "left_semi")
    return stored.groupBy("ingredient").agg(F.count("*").alias("n_drinks"))


def approx_distinct_ingredients(
    drinks: DataFrame, measurements: DataFrame, ingredients: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct ingredient names per category (HyperLogLog++, bounded state)."""
    lines = joined_lines(drinks, measurements, ingredients)
    return lines.groupBy("category").agg(
        F.approx_count_distinct("ingredient_name", rsd).cast("double").alias("approx_names")
    )


def numbered_lines(store: Store) -> DataFrame:
    """The lines of every stored drink, numbered from 1 in the order of their ids."""
    lines = known_lines(store.drinks, store.measurements).join(store.ingredients, "ingredient_id", "left")
    line = F.row_number().over(Window.partitionBy("drink_id").orderBy("measurement_id"))
    return lines.select("drink_id", line.alias("line"), "ingredient_name", "original_measurement", "measurement")


def recipe_documents(drinks: DataFrame, measurements: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Each drink as one nested document with its lines in measurement-id order."""
    lines = measurements.join(drinks.select("drink_id"), "drink_id", "left_semi").join(
        ingredients.select("ingredient_id", "ingredient_name"), "ingredient_id", "left"
    )
    per_drink = lines.groupBy("drink_id").agg(
        F.array_sort(
            F.collect_list(F.struct("measurement_id", "ingredient_name", "original_measurement", "measurement"))
        ).alias("__lines")
    )
    docs = drinks.select("drink_id", "drink_name", "category", "is_alcoholic", "glass").join(
        per_drink, "drink_id", "left"
    )
    empty = F.array().cast("array<struct<measurement_id:bigint,ingredient_name:string,original_measurement:string,measurement:string>>")
    lines_col = F.coalesce(F.col("__lines"), empty)
    return docs.select(
        "drink_id",
        "drink_name",
        "category",
        "is_alcoholic",
        "glass",
        F.transform(lines_col, lambda s: s["ingredient_name"]).alias("ingredients"),
        F.transform(lines_col, lambda s: s["original_measurement"]).alias("measures"),
        F.transform(lines_col, lambda s: s["measurement"]).alias("measurements"),
    )


def write_recipe_documents(documents: DataFrame, path: str) -> None:
    """Write documents as JSON files partitioned by category."""
    documents.write.mode("overwrite").partitionBy("category").json(path)
