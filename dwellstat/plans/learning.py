"""Learning jobs over a data folder, sharing one model store per folder.

The training jobs write their models and tables to the store; the jobs that
explain, compare or score reuse what is there and train only what is
missing.
"""

from __future__ import annotations

import os

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat.learn import jobs as J
from dwellstat.learn import shap as SH
from dwellstat.learn.cells import TreeEnsemble
from dwellstat.plans import outputs, workspace
from dwellstat.plans.stages import feature_rows


def _have(spark: SparkSession, store: str, name: str) -> bool:
    return workspace.exists(spark, os.path.join(store, name, "_SUCCESS")) or workspace.exists(
        spark, os.path.join(store, name, "metadata"))


def _store(spark: SparkSession, folder: str) -> str:
    """The model store of a folder, with the split rows and the encoder that all learners share."""
    store = J.store_dir(spark, folder)
    if not _have(spark, store, "encoding.json"):
        J.write_model_rows(feature_rows(spark, folder), store)
    return store


def _boosted(spark: SparkSession, folder: str) -> str:
    store = _store(spark, folder)
    if not _have(spark, store, "gbr_grid"):
        J.tune_boosted(spark, store)
    return store


def _network(spark: SparkSession, folder: str) -> str:
    store = _store(spark, folder)
    if not _have(spark, store, "mlp_search"):
        J.tune_network(spark, store)
    return store


def _regressors(spark: SparkSession, folder: str) -> str:
    store = _boosted(spark, folder)
    _network(spark, folder)
    if not _have(spark, store, "regression_metrics"):
        J.compare_regressors(spark, store)
    return store


def _classifiers(spark: SparkSession, folder: str) -> str:
    store = _store(spark, folder)
    if not _have(spark, store, "classification_metrics"):
        J.train_classifiers(spark, store)
    return store


def train_efficiency_regressors(spark: SparkSession, folder: str) -> DataFrame:
    store = _regressors(spark, folder)
    return spark.read.parquet(os.path.join(store, "regression_metrics")).orderBy("rmse_test", "model")


def train_below_c_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    store = _classifiers(spark, folder)
    return spark.read.parquet(os.path.join(store, "classification_metrics")).orderBy(
        F.desc("roc_auc"), "model")


def boosted_efficiency_grid(spark: SparkSession, folder: str) -> DataFrame:
    store = _boosted(spark, folder)
    return spark.read.parquet(os.path.join(store, "gbr_grid")).orderBy("n_trees", "max_depth", "learning_rate")


def mlp_efficiency_search(spark: SparkSession, folder: str) -> DataFrame:
    store = _network(spark, folder)
    return spark.read.parquet(os.path.join(store, "mlp_search"))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    store = _boosted(spark, folder)
    return spark.read.parquet(os.path.join(store, "importance")).orderBy(F.desc("importance"), "slot")


def grouped_importance(spark: SparkSession, folder: str) -> DataFrame:
    imp = feature_importance(spark, folder)
    grouped = (imp.groupBy(F.col("source").alias("variable")).agg(F.sum("importance").alias("importance"))
               .orderBy(F.desc("importance"), "variable"))
    return outputs.kept(grouped, folder, "grouped_importance", "csv", "table")


def _explained(spark: SparkSession, folder: str, keep: list[str]) -> DataFrame:
    store = _boosted(spark, folder)
    model, p = TreeEnsemble.load(spark, os.path.join(store, "gbr_tuned")), J.prepared(spark, store)
    rows = p.coded(p.train).withColumn("encoded", vector_to_array("features"))
    return SH.shap_frame(rows, J.parts(p.enc), model.trees, model.weights, keep)


def shap_values(spark: SparkSession, folder: str) -> DataFrame:
    """Attributions of the tuned boosted regressor for every training row."""
    return _explained(spark, folder, ["LMK_KEY"])


def top_pairs(explained: DataFrame, importance: DataFrame, top: int = 5) -> DataFrame:
    """(LMK_KEY, slot, value, shap) of every explained row for the slots of highest importance."""
    slots = [r["slot"] for r in importance.orderBy(F.desc("importance"), "slot").limit(top).collect()]
    pair = lambda slot: F.struct(F.lit(slot).alias("slot"), F.col("encoded")[slot].alias("value"), F.col("shap")[slot].alias("shap"))
    return explained.select("LMK_KEY", F.explode(F.array(*map(pair, slots))).alias("p")).select("LMK_KEY", "p.*")


def shap_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute attribution per encoded slot, highest first.

    The attributions of all training rows are written as `shap_values`, and those of the five most important
    slots, each with the row's value there, as `shap_pairs`.
    """
    store = _boosted(spark, folder)
    vals = outputs.published(_explained(spark, folder, ["LMK_KEY", "encoded"]), folder, "shap_values")
    imp = spark.read.parquet(os.path.join(store, "importance"))
    outputs.written(top_pairs(vals, imp), folder, "shap_pairs")
    slots = [r["slot"] for r in imp.select("slot").collect()]
    means = vals.agg(*[F.avg(F.abs(F.col("shap")[slot])).alias(str(slot)) for slot in slots]).first()
    per = spark.createDataFrame([(slot, means[str(slot)]) for slot in slots], "slot int, mean_abs_shap double")
    return (imp.select("slot", "source", "level").join(per, "slot", "left")
            .select("slot", "source", "level", F.coalesce("mean_abs_shap", F.lit(0.0)).alias("mean_abs_shap"))
            .orderBy(F.desc("mean_abs_shap"), "slot"))


def batch_score_certificates(spark: SparkSession, folder: str) -> DataFrame:
    _regressors(spark, folder)
    store = _classifiers(spark, folder)
    return outputs.published(J.score_table(spark, feature_rows(spark, folder), store), folder, "scored_certificates")


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    reg = train_efficiency_regressors(spark, folder).orderBy("rmse_test", "model").first()
    clf = train_below_c_classifiers(spark, folder).orderBy(F.desc("roc_auc"), "model").first()
    return spark.createDataFrame(
        [("regression", reg["model"], "rmse_test", float(reg["rmse_test"])),
         ("classification", clf["model"], "roc_auc", float(clf["roc_auc"]))],
        "task string, model string, metric string, value double")
