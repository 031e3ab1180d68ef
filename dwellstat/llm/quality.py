"""Quality scores from the statistics of a text: ridge regression on random Fourier features.

Each text is reduced to a dozen statistics of its words, lines and characters. Cosines of random
projections of them approximate a Gaussian kernel, so a linear fit on the cosines can follow any smooth
boundary. Isotonic regression on texts kept out of that fit turns its values into probabilities.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from dwellstat.llm import word_stats
from dwellstat.llm.tables import fold, labelled_sample, read, saved

TRAINING_ROWS = 50_000
CALIBRATION_FOLD = 1
FEATURES = 256
KERNEL_WIDTH = 2.5
RIDGE = 1e-3
SUMMING_TASKS = 8
THRESHOLD = 0.3
UPPER, DIGITS = string.ascii_uppercase.encode(), string.digits.encode()
PUNCTUATION = string.punctuation.encode()


def statistics(text: str | None) -> list[float]:
    """Twelve numbers that describe a text; all zero for an empty or missing one."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    n_words, word_chars, marks, dup_lines, repeats = word_stats.base_counts(text)
    if not n_words:
        return [0.0] * 12
    size, lines = len(data), data.count(b"\n") + 1
    share = lambda drop: 1 - len(data.translate(None, drop)) / size
    return [np.log1p(n_words), word_chars / n_words, np.sqrt(marks / n_words), np.sqrt(share(UPPER)),
            np.sqrt(share(DIGITS)), np.sqrt(share(PUNCTUATION)), np.sqrt(data.count(b"!") / n_words),
            np.sqrt(data.count(b"|") / n_words), dup_lines / lines, repeats / n_words,
            len(set(data.split())) / n_words, np.log1p(n_words / lines)]


@F.pandas_udf(ArrayType(DoubleType()))
def text_statistics(text: pd.Series) -> pd.Series:
    return text.map(statistics)


class FourierRidge:
    """A fitted score: standardised statistics, random cosines, ridge weights and a monotone calibration."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        self.directions = rng.normal(size=(len(mean), FEATURES)) / KERNEL_WIDTH
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.bounds, self.levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])

    def cosines(self, rows: np.ndarray) -> np.ndarray:
        z = np.clip((rows - self.mean) / self.scale, -8, 8)
        return np.hstack([np.cos(z @ self.directions + self.phases), np.ones((len(z), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.cosines(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Calibrated scores; a thousandth of the raw value keeps the order within a level."""
        raw = self.raw(rows)
        return 0.999 * np.interp(raw, self.bounds, self.levels) + 0.001 * np.clip(raw, 0, 1)


def _normal_equations(rows: DataFrame, model: FourierRidge) -> tuple[np.ndarray, np.ndarray]:
    """Sums of z z' and z y over all rows: one pair from each of a fixed number of tasks."""
    width = FEATURES + 1

    def sums(batches):
        left, right = np.zeros((width, width)), np.zeros(width)
        for pdf in batches:
            if len(pdf):
                z = model.cosines(np.stack(pdf["s"]))
                left, right = left + z.T @ z, right + z.T @ pdf["label"].to_numpy(float)
        yield pd.DataFrame({"a": [left.ravel()], "b": [right]})

    parts = rows.select("s", "label").repartition(SUMMING_TASKS).mapInPandas(sums, "a array<double>, b array<double>").toPandas()
    return np.sum(np.stack(parts["a"]), axis=0).reshape(width, width), np.sum(np.stack(parts["b"]), axis=0)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, key: str = "doc_id", text: str = "text"):
    """Fit on at most `rows` labelled texts; returns a function from a text column to a score column.

    A fifth of the labelled texts calibrates the score and stays out of the fit. If the labels do not
    hold both classes, every text scores the share of good labels (0 without labels).
    """
    sample = labelled_sample(labels, "quality", rows)
    labelled = saved(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
                     .join(F.broadcast(sample), "key")  # at most `rows` keys
                     .select("label", "fold", text_statistics("text").alias("s")))
    fitted = labelled.where(F.col("fold") != CALIBRATION_FOLD)
    width = len(statistics(None))
    about = fitted.agg(F.avg("label").alias("share"),
                       *[f(F.col("s")[i]).alias(f"{n}{i}") for i in range(width)
                         for n, f in (("m", F.avg), ("d", F.stddev_pop))]).first()
    if about["share"] in (None, 0.0, 1.0):
        share = float(about["share"] or 0.0)
        return lambda column: F.lit(share)
    model = FourierRidge(np.array([about[f"m{i}"] for i in range(width)]),
                         np.array([about[f"d{i}"] or 1.0 for i in range(width)]))
    left, right = _normal_equations(fitted, model)
    model.weights = np.linalg.solve(left + RIDGE * left[-1, -1] * np.eye(len(left)), right)

    raw = F.pandas_udf(lambda s: pd.Series(model.raw(np.stack(s))) if len(s) else pd.Series([], dtype=float), "double")
    held = labelled.where(F.col("fold") == CALIBRATION_FOLD).select(F.col("label").cast("double"), raw("s").alias("raw"))
    if held.agg(F.count_distinct("label")).first()[0] > 1:
        steps = IsotonicRegression(featuresCol="raw").fit(held)
        model.bounds, model.levels = steps.boundaries.toArray(), steps.predictions.toArray()

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in column]).reshape(-1, width)))

    return score


def quality_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, held_out, score, predicted) for every row; missing texts score as empty ones."""
    score = train(docs, labels, key=key, text=text)
    return (docs.select(F.col(key), (fold(key) == 0).alias("held_out"), score(F.col(text)).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    return quality_scores(read(spark, folder, "documents"), read(spark, folder, "labels"))
