"""Toxicity scores from two language models, one of toxic and one of ordinary text.

Both models count runs of four characters in labelled texts and share their lower orders, which are
counted over all texts, labelled or not: an expression that a class has hardly seen is judged by how
common it is in the whole collection. A text's score rests on its most toxic passage, the one with the
highest difference of mean log-likelihoods, so a few words count as much in a long text as in a short one.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat.llm import ngrams
from dwellstat.llm.tables import fold, labelled_sample, once_per_worker, read

TRAINING_ROWS = 50_000
CALIBRATION_FOLD = 1
PASSAGE = 12  # runs, about two words


def _ratio_of(spark: SparkSession, parts: dict):
    """A column function giving the highest toxic minus ordinary mean log-likelihood of a text's passages."""
    model, key = spark.sparkContext.broadcast(parts), uuid.uuid4().hex

    def difference() -> ngrams.RunTable:
        shared = ngrams.probabilities(*model.value["shared"], ngrams.ORDER - 1)
        return ngrams.log_ratio(model.value[1], model.value[0], shared)

    @F.pandas_udf("double")
    def ratio(text: pd.Series) -> pd.Series:
        return pd.Series(ngrams.highest_passage(once_per_worker(key, difference), list(text), PASSAGE))

    return ratio


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.01, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a one-variable logistic regression by Newton steps on the scaled variable."""
    scale = x.std() or 1.0
    rows = np.stack([x / scale, np.ones(len(x))], 1)
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        slope = rows.T @ (p - y) + penalty * w
        w -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + penalty * np.eye(2), slope)
        w = np.clip(w, -1e3, 1e3)
    return float(w[0] / scale), float(w[1])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, key: str = "doc_id", text: str = "text"):
    """Fit on at most `rows` labelled texts; returns a function from a text column to a score column.

    A fifth of the labelled texts calibrates the score and stays out of the models. If the labels do
    not hold both classes, every text scores the share of toxic labels (0 without labels).
    """
    spark = docs.sparkSession
    all_texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sample = labelled_sample(labels, "toxic", rows)
    shared = ngrams.sorted_counts(ngrams.run_counts(all_texts.select(F.lit(0).alias("part"), "text"), ngrams.ORDER - 1))
    labelled = all_texts.join(F.broadcast(sample), "key")  # at most `rows` keys
    counts = ngrams.sorted_counts(ngrams.run_counts(
        labelled.where(F.col("fold") != CALIBRATION_FOLD).select(F.col("label").alias("part"), "text")))
    if 0 not in counts or 1 not in counts:
        share = float(1 in counts)
        return lambda column: F.lit(share)
    ratio = _ratio_of(spark, {**counts, "shared": shared[0]})
    held = (labelled.where(F.col("fold") == CALIBRATION_FOLD).select("label", ratio("text").alias("x")).toPandas())
    slope, intercept = fit_logistic(held["x"].to_numpy(), held["label"].to_numpy(float)) if held["label"].nunique() > 1 else (50.0, 0.0)

    def score(column: Column | str) -> Column:
        """1 for texts like the toxic ones, 0 for texts like the ordinary ones."""
        return 1 / (1 + F.exp(-(F.lit(slope) * ratio(column) + F.lit(intercept))))

    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, held_out, score, predicted) for every row; missing texts score as empty ones."""
    score = train(docs, labels, key=key, text=text)
    return (docs.select(F.col(key), (fold(key) == 0).alias("held_out"), score(text).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    return toxicity_scores(read(spark, folder, "documents"), read(spark, folder, "labels"))
