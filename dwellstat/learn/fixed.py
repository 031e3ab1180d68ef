"""Learner jobs whose results are fixed by the data: the encoding, penalised linear and
logistic fits on all model rows, and their evaluation tables.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat import preset
from dwellstat.learn import metrics as MX
from dwellstat.learn import penalised
from dwellstat.learn.backtest import forward_ridge
from dwellstat.learn.encoding import FEATURES, encoding_table, fit_encoder, fit_encoding
from dwellstat.plans.samples import model_rows
from dwellstat.plans.stages import feature_rows

Y = preset.LEARN_REGRESSION_TARGET
C = preset.LEARN_CLASS_TARGET


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return model_rows(feature_rows(spark, folder)).cache()


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    rows = _rows(spark, folder)
    return encoding_table(fit_encoding(rows), spark)


def ridge_efficiency(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    rows = _rows(spark, folder)
    b0, b = penalised.ridge(rows, fit_encoding(rows), Y, alpha)
    return penalised.coefficient_table(spark, b0, b)


def forward_year_backtest(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Errors of the ridge model in each year when it is fitted on all earlier ones."""
    return forward_ridge(_rows(spark, folder), Y, alpha)


def lasso_efficiency(spark: SparkSession, folder: str, alpha: float = 0.01) -> DataFrame:
    rows = _rows(spark, folder)
    b0, b, _ = penalised.lasso(rows, fit_encoding(rows), Y, alpha)
    return penalised.coefficient_table(spark, b0, b)


def logistic_fit(rows: DataFrame, enc, c_inverse: float = 1.0):
    """L2 logistic regression: sum of log-losses + 0.5/C * |b|^2, intercept free (Spark ML)."""
    encoder = fit_encoder(enc, rows)
    data = encoder.transform(rows.withColumn("__y", F.col(C).cast("double"))).select(FEATURES, "__y")
    data = data.cache()
    n = data.count()
    lr = LogisticRegression(featuresCol=FEATURES, labelCol="__y", regParam=1.0 / (c_inverse * n),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=2000, tol=1e-12)
    return encoder, lr.fit(data)


def logistic_below_c(spark: SparkSession, folder: str) -> DataFrame:
    rows = _rows(spark, folder)
    _, model = logistic_fit(rows, fit_encoding(rows))
    coefs = model.coefficients.toArray()
    return penalised.coefficient_table(spark, model.intercept, coefs)


def _ridge_scored(rows: DataFrame):
    enc = fit_encoding(rows)
    b0, b = penalised.ridge(rows, enc, Y, 1.0)
    return rows.select(F.col(Y).alias("y"), penalised.linear_score(enc, b0, b).alias("p"))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    m = MX.regression_metrics(_ridge_scored(_rows(spark, folder)), "y", "p")
    return spark.createDataFrame([("Ridge", "all", m["n"], m["rmse"], m["mae"], m["r2"])],
                                 "model string, split string, n bigint, rmse double, mae double, r2 double")


def _logistic_scored(rows: DataFrame) -> DataFrame:
    """Labels and fitted probabilities, as a column expression: tasks need no copy of the fitted model."""
    enc = fit_encoding(rows)
    _, model = logistic_fit(rows, enc)
    margin = penalised.linear_score(enc, model.intercept, model.coefficients.toArray())
    return rows.select(F.col(C).cast("int").alias("label"), (1 / (1 + F.exp(-margin))).alias("prob"))


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    scored = _logistic_scored(_rows(spark, folder)).cache()
    m = MX.classification_metrics(scored, "label", "prob")
    return spark.createDataFrame(
        [("LogisticRegression", "all", m["n"], m["accuracy"], m["precision"], m["recall"], m["f1"],
          m["roc_auc"])],
        "model string, split string, n bigint, accuracy double, precision double, recall double, "
        "f1 double, roc_auc double")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return MX.confusion_matrix(_logistic_scored(_rows(spark, folder)).cache(), "label", "prob")


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return MX.roc_curve(_logistic_scored(_rows(spark, folder)).cache(), "label", "prob")
