"""Models over ingredient profiles: alcohol label, category and recipe clusters.

Features are token arrays built with SQL expressions (folded ingredient names,
plus glass and instruction words for the category); Spark ML turns them into
sparse vectors and trains distributed models. Trained pipelines are saved so a
later run can score new records without retraining.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.functions.text import fold_name, strip_ws
from barkeep.operators.entities import kept_slots
from barkeep.schema import DEFAULT_SPEC, FeedSpec
from barkeep.session import cut_lineage

ALCOHOL_LABELS = ["alcoholic", "non alcoholic", "optional alcohol"]


def feed_baskets(kept: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """``(drink_id, items)`` of kept feed records from the slots the load reads."""
    slots = kept_slots(kept, spec)
    return slots.groupBy("drink_id").agg(F.array_sort(F.collect_set(fold_name("ingredient_name"))).alias("items"))


def with_empty_items(records: DataFrame, basket_df: DataFrame) -> DataFrame:
    """Join baskets onto records; records without slots get an empty item list."""
    joined = records.join(basket_df, "drink_id", "left")
    return joined.withColumn("items", F.coalesce("items", F.array().cast("array<string>")))


def _fit_and_save(pipeline: Pipeline, train: DataFrame, path: str | None) -> PipelineModel:
    model = pipeline.fit(train)
    if path:
        model.write().overwrite().save(path)
    return model


@dataclass
class LabelModel:
    """A fitted feature-and-classifier pipeline plus the label index it predicts into."""

    labels: list[str]
    pipeline: PipelineModel

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(i, t) for i, t in enumerate(self.labels)], "index int, label string").coalesce(
            1
        ).write.mode("overwrite").parquet(f"{path}/labels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LabelModel":
        labels = [r.label for r in spark.read.parquet(f"{path}/labels").orderBy("index").collect()]
        return cls(labels, PipelineModel.load(f"{path}/pipeline"))


def _fit_labelled(stages: list, train: DataFrame, model_path: str | None) -> LabelModel:
    indexer = StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="skip").fit(train)
    model = LabelModel(list(indexer.labels), Pipeline(stages=stages).fit(indexer.transform(train)))
    if model_path:
        model.save(model_path)
    return model


def kind_words(items) -> F.Column:
    """The last word of each name, which names its kind: ``denbru gin`` -> ``gin``."""
    return F.array_distinct(F.transform(items, lambda x: F.element_at(F.split(x, " "), -1)))


@dataclass
class NoisyOrModel:
    """P(alcoholic | kinds) = 1 - (1 - leak) * prod over kinds of (1 - p[kind]).

    A drink is alcoholic when any of its ingredients makes it so, which a
    linear model over ingredients cannot express: frequent mixers would pull
    a drink with one spirit towards 'non alcoholic'. Fitted by EM, each step a
    join and two aggregations, so the work is spread over the executors.
    """

    probabilities: DataFrame
    leak: float

    def save(self, path: str) -> None:
        self.probabilities.write.mode("overwrite").parquet(f"{path}/kinds")
        spark = self.probabilities.sparkSession
        spark.createDataFrame([(self.leak,)], "leak double").coalesce(1).write.mode("overwrite").parquet(f"{path}/leak")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NoisyOrModel":
        return cls(spark.read.parquet(f"{path}/kinds"), spark.read.parquet(f"{path}/leak").first().leak)

    def predict(self, records: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``p_alcoholic`` and ``predicted`` ('alcoholic' or 'non alcoholic') from ``items``."""
        kinds = records.select("drink_id", F.explode_outer(kind_words("items")).alias("kind"))
        scored = kinds.join(self.probabilities, "kind", "left").groupBy("drink_id").agg(
            F.sum(F.log1p(-F.coalesce("p", F.lit(0.0)))).alias("__lq")
        )
        p_alc = F.lit(1.0) - F.exp("__lq") * F.lit(1.0 - self.leak)
        out = records.join(scored.select("drink_id", p_alc.alias("p_alcoholic")), "drink_id", "left")
        return out.withColumn(
            "predicted", F.when(F.col("p_alcoholic") >= threshold, "alcoholic").otherwise("non alcoholic")
        )


def fit_noisy_or(train: DataFrame, iterations: int = 30, model_path: str | None = None) -> NoisyOrModel:
    """Fit the noisy-OR model on ``drink_id``, ``items`` and ``label_text``.

    Drinks labelled 'alcoholic' or 'optional alcohol' count as positive. EM:
    the expected share of a positive drink explained by kind ``k`` is
    ``p[k] / P(positive)``; ``p[k]`` becomes the mean of that share over the
    drinks holding ``k``. Both steps are checkpointed so lineage stays flat.
    """
    y = (F.col("label_text") != "non alcoholic").cast("double")
    pairs = cut_lineage(train.select("drink_id", y.alias("y"), F.explode(kind_words("items")).alias("kind")))
    drinks = cut_lineage(train.select("drink_id", y.alias("y")))
    n_kind = pairs.groupBy("kind").agg(F.count(F.lit(1)).alias("__n"))
    p = cut_lineage(n_kind.select("kind", F.lit(0.5).alias("p")))
    leak = 0.1
    for _ in range(iterations):
        per = pairs.join(p, "kind").groupBy("drink_id").agg(F.sum(F.log1p(-F.col("p"))).alias("__lq"))
        per = cut_lineage(drinks.join(per, "drink_id", "left").select(
            "drink_id",
            (F.col("y") / (F.lit(1.0) - F.exp(F.coalesce("__lq", F.lit(0.0))) * F.lit(1.0 - leak))).alias("__inv"),
        ))
        share = pairs.join(per, "drink_id").groupBy("kind").agg(F.sum("__inv").alias("__s"))
        p = cut_lineage(p.join(share, "kind").join(n_kind, "kind").select(
            "kind", F.least(F.greatest(F.col("p") * F.col("__s") / F.col("__n"), F.lit(1e-6)), F.lit(1 - 1e-6)).alias("p")
        ))
        mean_inv = per.agg(F.avg("__inv")).first()[0] or 0.0
        leak = min(max(leak * mean_inv, 1e-6), 0.99)
    model = NoisyOrModel(p, leak)
    if model_path:
        model.save(model_path)
    return model


def alcohol_classifier(train: DataFrame, model_path: str | None = None) -> NoisyOrModel:
    """The alcohol-label model: noisy-OR over ingredient kinds."""
    return fit_noisy_or(train, model_path=model_path)


def predict_labels(model: LabelModel, records: DataFrame) -> DataFrame:
    """Add ``predicted``: the label text of the model's prediction."""
    scored = model.pipeline.transform(records)
    to_text = IndexToString(inputCol="prediction", outputCol="predicted", labels=model.labels)
    return to_text.transform(scored)


def alcohol_training_set(stored_baskets: DataFrame, drinks: DataFrame) -> DataFrame:
    label = F.lower(strip_ws("is_alcoholic"))
    labelled = drinks.select("drink_id", label.alias("label_text")).where(F.col("label_text").isin(ALCOHOL_LABELS))
    return labelled.join(stored_baskets, "drink_id")


def category_tokens(items: str, glass: str, instructions: str) -> F.Column:
    """One token list: ingredient names, the folded glass and instruction words."""
    words = F.filter(F.split(F.lower(F.coalesce(F.col(instructions), F.lit(""))), r"[^\p{L}\p{N}]+"),
                     lambda w: F.length(w) > 2)
    return F.concat(
        F.transform(items, lambda x: F.concat(F.lit("i:"), x)),
        F.array(F.concat(F.lit("g:"), F.coalesce(fold_name(glass), F.lit("")))),
        F.transform(words, lambda w: F.concat(F.lit("w:"), w)),
    )


def category_classifier(train: DataFrame, model_path: str | None = None, vocab_size: int = 1 << 16) -> LabelModel:
    """Multinomial logistic regression on ingredient, glass and instruction tokens.

    ``train`` has ``tokens`` and ``label_text`` (the folded category). The
    regularisation is chosen on a held-out fifth of ``train`` by accuracy
    (``TrainValidationSplit``): where the tokens say little about the
    category, strong regularisation wins and the model falls back to the
    class priors instead of fitting noise.
    """
    vectorize = CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=vocab_size, minDF=2.0, binary=True)
    lr = LogisticRegression(maxIter=50, family="multinomial")
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.1, 0.5, 2.0, 10.0, 50.0]).build()
    # The vocabulary is part of the validated estimator, so it is learnt from the training part only.
    select = TrainValidationSplit(
        estimator=Pipeline(stages=[vectorize, lr]),
        estimatorParamMaps=grid,
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        trainRatio=0.8,
        seed=7,
    )
    return _fit_labelled([select], train, model_path)


def recipe_clusters(basket_df: DataFrame, k: int = 8, seed: int = 7, model_path: str | None = None, width: int = 1 << 16) -> DataFrame:
    """K-means on L2-normalised binary ingredient vectors; adds ``cluster``.

    Names are hashed to ``width`` features, so none is left out and no
    vocabulary has to fit on the driver; two names rarely share a feature.
    """
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="items", outputCol="__counts", binary=True, numFeatures=width),
            Normalizer(inputCol="__counts", outputCol="features", p=2.0),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=30),
        ]
    )
    model = _fit_and_save(pipeline, basket_df, model_path)
    return model.transform(basket_df).drop("__counts", "features")
