"""Models over user tag profiles: click propensity and audience segments.

Users are described by their merged tag weights.  Each user's tags become a hashed
sparse vector (``HashingTF``; a tag of weight w counts ceil(log2(1 + w)) times, so one
very heavy tag does not drown the rest).  Training runs on Spark ML, whose optimisers
aggregate gradients across partitions; no user data is collected to the driver.  The
per-user feature table is checkpointed once, so the optimiser's passes, the held-out
evaluation and the scoring read it instead of re-deriving it from the log.

- Click propensity: logistic regression on (user, outcome) rows weighted by the user's
  logged clicks (label 1) and non-clicked impressions (label 0), so the prediction
  estimates the chance that the user's next impression is clicked.
- Segments: k-means on the L2-normalised vectors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.session import checkpoint_root

# Hashed feature space; k-means centres are dense, so its cost grows with this size.
NUM_FEATURES = 1 << 18

# Training ends when it has converged; reaching this many iterations first is an error.
MAX_ITERATIONS = 1000


def tag_documents(weights: DataFrame) -> DataFrame:
    """``(user_id, terms)``: each tag repeated by the log2 of its weight."""
    reps = F.greatest(F.ceil(F.log2(F.col("weight") + 1)), F.lit(1)).cast("int")
    per_tag = weights.where(F.col("tag").isNotNull()) \
        .select("user_id", F.array_repeat(F.col("tag"), reps).alias("r"))
    return per_tag.groupBy("user_id").agg(F.flatten(F.collect_list("r")).alias("terms"))


def click_outcomes(events: DataFrame) -> DataFrame:
    """``(user_id, impressions, clicks)`` from events carrying a ``user_id``."""
    eff = F.col("iseffective") == 1
    return events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_if((F.col("requestmode") == 2) & eff).alias("impressions"),
        F.count_if((F.col("requestmode") == 3) & eff).alias("clicks"))


def _hashing(num_features: int = NUM_FEATURES) -> HashingTF:
    return HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features)


def _converged(iterations: int) -> None:
    if iterations >= MAX_ITERATIONS:
        raise RuntimeError(f"training did not converge in {MAX_ITERATIONS} iterations")


def train_click_model(docs: DataFrame, outcomes: DataFrame, holdout: float = 0.2,
                      seed: int = 7, reg: float = 0.01,
                      num_features: int = NUM_FEATURES) -> tuple[PipelineModel, DataFrame, float]:
    """Fits the propensity model on a hash-selected share of users.

    Returns the model, per-user scores ``(user_id, impressions, clicks,
    click_probability, held_out)`` and the area under the ROC curve on held-out users.
    """
    users = docs.join(outcomes, "user_id").where((F.col("impressions") + F.col("clicks")) > 0)
    users = users.withColumn(
        "held_out", (F.abs(F.xxhash64("user_id", F.lit(seed))) % 1000) < int(holdout * 1000))
    checkpoint_root(users.sparkSession)
    users = users.checkpoint()
    pos = users.select("*", F.lit(1.0).alias("label"), F.col("clicks").cast("double").alias("w"))
    neg = users.select("*", F.lit(0.0).alias("label"),
                       F.greatest(F.col("impressions") - F.col("clicks"), F.lit(0))
                       .cast("double").alias("w"))
    samples = pos.unionByName(neg).where(F.col("w") > 0)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="w",
                            regParam=reg, maxIter=MAX_ITERATIONS, tol=1e-5)
    model = Pipeline(stages=[_hashing(num_features), lr]).fit(samples.where(~F.col("held_out")))
    _converged(model.stages[-1].summary.totalIterations)
    test = model.transform(samples.where(F.col("held_out")))
    auc = BinaryClassificationEvaluator(labelCol="label", weightCol="w",
                                        rawPredictionCol="rawPrediction").evaluate(test)
    scored = model.transform(users).select(
        "user_id", "impressions", "clicks",
        vector_to_array("probability")[1].alias("click_probability"), "held_out")
    return model, scored, auc


def user_segments(docs: DataFrame, k: int = 8, seed: int = 7,
                  num_features: int = NUM_FEATURES) -> tuple[PipelineModel, DataFrame]:
    """Clusters users by their normalised tag vectors; returns ``(user_id, segment)``."""
    pipeline = Pipeline(stages=[_hashing(num_features), Normalizer(inputCol="features", outputCol="norm"),
                                KMeans(featuresCol="norm", predictionCol="segment", k=k,
                                       seed=seed, maxIter=MAX_ITERATIONS)])
    checkpoint_root(docs.sparkSession)
    docs = docs.checkpoint()
    model = pipeline.fit(docs)
    _converged(model.stages[-1].summary.numIter)
    return model, model.transform(docs).select("user_id", F.col("segment").cast("int"))
