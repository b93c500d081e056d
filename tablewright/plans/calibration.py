"""Turn the scores of a model trained on balanced classes into probabilities.

Balancing the classes makes class 1 look more frequent than it is.  A monotone
regression on rows that were not used for training maps each score to the share
of class 1 among rows with such scores.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.keyed_draw import keyed_uniform
from tablewright.operators import features, models
from tablewright.plans.classification import CATEGORICAL, KEY, LABEL, NUMERIC, SEED, balance, read_labelled, spread_by_key, store_split
from tablewright.session import work_path

#: Shares of the rows for training and for calibration; the rest is for testing.
SHARES = (0.6, 0.2)


def calibrate(scored: DataFrame, label: str, score: str = "score"):
    """A model that adds ``probability`` to rows with a score; a higher score never gets a lower one."""
    known = scored.select(F.col(label).cast("double").alias("_label"), F.col(score).cast("double").alias(score))
    return IsotonicRegression(labelCol="_label", featuresCol=score, predictionCol="probability").fit(known)


def reliability(rows: DataFrame, label: str, probability: str = "probability", steps: int = 10) -> DataFrame:
    """For each step of the probability: rows, their mean probability and their share of class 1."""
    step = F.least(F.floor(F.col(probability) * steps), F.lit(steps - 1)).cast("int").alias("step")
    return rows.groupBy(step).agg(F.count("*").alias("rows"), F.avg(probability).alias("expected"), F.avg(F.col(label).cast("double")).alias("observed"))


def calibrated_scores(labelled: DataFrame, preset: models.Preset, seed: int = SEED) -> DataFrame:
    """Score and probability of the test rows; training, calibration and test rows are dealt by a keyed draw."""
    draw = keyed_uniform(KEY, f"calibration:{seed}")
    split = F.when(draw < SHARES[0], "train").when(draw < sum(SHARES), "calibration").otherwise("test")
    rows = store_split(labelled.where(F.col(LABEL).isNotNull()).withColumn("split", split), work_path(labelled.sparkSession, "split"))
    train = balance(rows.where(F.col("split") == "train"), seed=seed)
    encoder = features.fit_encoders(train, NUMERIC, CATEGORICAL)
    bins = max([32] + [k + 1 for k in features.vocabulary_sizes(encoder)])
    model = models.fit_preset(preset, spread_by_key(features.encode(encoder, train, NUMERIC), KEY), LABEL, max_bins=bins, seed=seed)

    def scored(part: str) -> DataFrame:
        return models.score_rows(model, features.encode(encoder, rows.where(F.col("split") == part), NUMERIC)).select(KEY, LABEL, "score")

    return calibrate(scored("calibration"), LABEL).transform(scored("test")).select(KEY, LABEL, "score", "probability")


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of class 1 for held-out rows, from the ten boosted trees."""
    return calibrated_scores(read_labelled(spark, data_dir), models.PRESETS_BY_NAME["gbt_1"])
