"""Ingredient baskets: frequent itemsets, rules, graph components and centrality.

A basket is the set of folded ingredient names (trimmed, white space
collapsed, lower-cased) of one stored drink with joined rows.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.functions.text import fold_name
from barkeep.operators.questions import joined_lines
from barkeep.operators.reports import ordered_pairs
from barkeep.operators.components import connected_components
from barkeep.session import cut_lineage


def baskets(drinks: DataFrame, measurements: DataFrame, ingredients: DataFrame) -> DataFrame:
    """``(drink_id, items)`` with the sorted distinct folded names of each drink."""
    lines = joined_lines(drinks, measurements, ingredients)
    return lines.groupBy("drink_id").agg(
        F.array_sort(F.collect_set(fold_name("ingredient_name"))).alias("items")
    )


def _fp_model(basket_df: DataFrame, min_support: float, min_confidence: float):
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    return fp.fit(basket_df.select("items"))


def frequent_itemsets(basket_df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every item set in at least ``min_support`` of the baskets, of any size.

    Parallel FP-Growth: items are ranked by frequency, conditional trees are
    grown per item group on the executors, so no basket list is gathered.
    """
    n = basket_df.count()
    model = _fp_model(basket_df, min_support, 1.0)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.col("freq").cast("bigint").alias("n_baskets"),
        (F.col("freq") / F.lit(float(n))).alias("support") if n else F.lit(0.0).alias("support"),
    )


def association_rules(basket_df: DataFrame, min_support: float = 0.01, min_confidence: float = 0.2) -> DataFrame:
    """Rules ``antecedent -> consequent`` with support, confidence and lift."""
    model = _fp_model(basket_df, min_support, min_confidence)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "support",
        "confidence",
        "lift",
    )


def ingredient_components(basket_df: DataFrame) -> DataFrame:
    """Each name with the smallest name of its co-occurrence component and the component size.

    A star per basket, from its smallest name to the others, connects the same
    names as all pairs would, with one edge per name instead of one per pair.
    """
    nodes = basket_df.select(F.explode("items").alias("ingredient")).distinct()
    star = basket_df.select(F.col("items")[0].alias("a"), F.explode("items").alias("b"))
    found = connected_components(star, "a", "b")
    labels = cut_lineage(nodes.join(found, F.col("ingredient") == F.col("node"), "left").select(
        "ingredient", F.coalesce("component", "ingredient").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("ingredient", "component", "component_size")


def cooccurrence_weights(basket_df: DataFrame) -> DataFrame:
    """``(a, b, weight)``: baskets holding both names, both directions, a != b."""
    pairs = basket_df.select(F.explode(ordered_pairs(F.col("items"))).alias("p"))
    w = pairs.groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(F.count(F.lit(1)).alias("weight"))
    return w.unionByName(w.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))


def ingredient_rank(
    basket_df: DataFrame, damping: float = 0.85, tol: float = 1e-5
) -> DataFrame:
    """Weighted PageRank of names in the co-occurrence graph (scores sum to 1).

    Power iteration as joins and aggregations: each node spreads its score
    over its edges in proportion to their weight; nodes without edges spread
    evenly over all nodes. Each round's scores are checkpointed, since the next
    round uses them several times. It ends when no score changes by more than
    the share ``tol`` of itself.
    """
    nodes = cut_lineage(basket_df.select(F.explode("items").alias("node")).distinct())
    m = nodes.count()
    if m == 0:
        return nodes.select(F.col("node").alias("ingredient"), F.lit(0.0).alias("score"))
    w = cooccurrence_weights(basket_df)
    out_w = w.groupBy("a").agg(F.sum("weight").alias("out_weight"))
    edges = cut_lineage(w.join(out_w, "a").select("a", "b", (F.col("weight") / F.col("out_weight")).alias("p")))
    has_out = out_w.select(F.col("a").alias("node"), F.lit(True).alias("__out"))
    scores = cut_lineage(nodes.join(has_out, "node", "left").select(
        "node", F.col("__out").isNotNull().alias("__out"), F.lit(1.0 / m).alias("score")
    ))
    base = (1.0 - damping) / m
    while True:
        contrib = edges.join(scores.select(F.col("node").alias("a"), "score"), "a").groupBy("b").agg(
            F.sum(F.col("p") * F.col("score")).alias("__c")
        )
        dangling = scores.where(~F.col("__out")).agg(F.coalesce(F.sum("score"), F.lit(0.0)).alias("__d"))
        # One-row aggregate joined on a constant key: a proven broadcast size.
        new = (
            scores.join(contrib, scores.node == contrib.b, "left")
            .withColumn("__k", F.lit(0))
            .join(F.broadcast(dangling.withColumn("__k", F.lit(0))), "__k")
            .select(
                "node",
                "__out",
                (F.lit(base) + F.lit(damping) * (F.coalesce("__c", F.lit(0.0)) + F.col("__d") / F.lit(float(m)))).alias(
                    "score"
                ),
                F.col("score").alias("__prev"),
            )
        )
        new = cut_lineage(new)
        change = new.agg(F.max(F.abs(F.col("score") - F.col("__prev")) / F.col("score"))).first()[0]
        scores = new.drop("__prev")
        if change <= tol:
            break
    return scores.select(F.col("node").alias("ingredient"), "score")
