"""Training, tuning, comparing, explaining and persisting the learners.

Rows are split 80/20 stratified by below-C status; the encoder is fitted on
the training side. Independent fits (models, grid points, folds) are
submitted from driver threads so Spark runs their jobs concurrently. Fitted
models, metric tables and importances go to a model store under the shared
work root, keyed by the data folder, so later jobs (scoring, explanation,
the leaderboard) reload them by name instead of refitting.
"""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat import preset
from dwellstat.learn import metrics as MX
from dwellstat.learn import penalised
from dwellstat.learn.encoding import FEATURES, Encoding, fit_encoder, fit_encoding
from dwellstat.learn.cells import Cells, TreeEnsemble, boost, boost_classes, gathered, grow_forest, in_tasks, slots_of, summed, with_predictions
from dwellstat.learn.mlp import MLPModel, fit_network, network_values
from dwellstat.operators.sampling import stratified_split, uniform_key
from dwellstat.plans import workspace
from dwellstat.plans.samples import MODEL_COLUMNS, model_rows

Y = preset.LEARN_REGRESSION_TARGET
C = preset.LEARN_CLASS_TARGET
LABEL = "__label"
CLASS = "__class"
SLOTS = "slots"
THREADS = 4

# Default settings of the candidate learners.
GRID_TREES = [150, 250, 350]
GRID_DEPTH = [2, 3]
GRID_RATE = [0.05, 0.1]
MLP_LAYERS = [(128, 64), (64, 32), (128, 32)]
MLP_ALPHA = [1e-4, 1e-3]
MLP_EPOCHS = [300, 400]
MLP_TRIES = 6
MLP_HELD = 0.1
FOLDS = 3
FOREST_TREES = 200

# What the training jobs write to the store as models; all else there is a table.
MODELS = {"encoder", "gbr_tuned", "mlp_tuned", "best_regressor", "best_classifier", "forest_regressor", "gbr_default",
          "forest_classifier", "boosted_classifier", "stochastic_classifier"}


@dataclass
class Prepared:
    """The two sides of the split with their labels, and the encoder of the training side."""

    enc: Encoding
    encoder: PipelineModel
    train: DataFrame
    test: DataFrame

    def encoded(self, rows: DataFrame) -> DataFrame:
        return self.encoder.transform(rows).select("LMK_KEY", FEATURES, LABEL, CLASS)

    def coded(self, rows: DataFrame, *keep: str) -> DataFrame:
        return with_slots(rows, self.enc, self.encoder).select("LMK_KEY", FEATURES, SLOTS, self.enc.scaled_column(), LABEL, CLASS, *keep)


def with_slots(rows: DataFrame, enc: Encoding, encoder: PipelineModel) -> DataFrame:
    """Encoded rows without nulls, with their 0/1 slots in a column of their own.

    Encoding a row is slow, so the slots are encoded once for each combination of categories and looked up.
    `features` is there as well, but costs nothing unless it is read.
    """
    levels = rows.select(*enc.categoricals).distinct().withColumn(enc.numeric, F.lit(0.0))
    slots = encoder.transform(levels).select(*enc.categoricals, slots_of(vector_to_array(FEATURES)).alias(SLOTS))
    slots = rows.sparkSession.createDataFrame(slots.collect(), slots.schema)
    return encoder.transform(rows.join(F.broadcast(slots), enc.categoricals))


def parts(enc: Encoding) -> tuple[Column, Column]:
    """The slots and the number of rows that come from `with_slots`."""
    return F.col(SLOTS), F.col(enc.scaled_column())


def write_model_rows(features: DataFrame, store: str, seed: int = preset.SEED) -> None:
    """Split the model rows and fit the encoder, once for all learners of a store."""
    spark, path = features.sparkSession, os.path.join(store, "model_rows")
    (stratified_split(model_rows(features), C, 0.2, seed).select("LMK_KEY", *MODEL_COLUMNS, "split")
     .write.mode("overwrite").partitionBy("split").parquet(path))
    train = spark.read.parquet(path).where("split = 'train'")
    enc = fit_encoding(train)
    fit_encoder(enc, train).write().overwrite().save(os.path.join(store, "encoder"))
    _write_json(spark, os.path.join(store, "encoding.json"), vars(enc))


def prepared(spark: SparkSession, store: str) -> Prepared:
    """What `write_model_rows` left in the store."""
    rows = spark.read.parquet(os.path.join(store, "model_rows")).withColumns(
        {LABEL: F.col(Y).cast("double"), CLASS: F.col(C).cast("double")})
    side = lambda name: rows.where(F.col("split") == name).drop("split")
    return Prepared(Encoding(**_read_json(spark, os.path.join(store, "encoding.json"))),
                    PipelineModel.load(os.path.join(store, "encoder")), side("train"), side("test"))


# Version of the learner settings and training code; part of every model-store key.
STORE_VERSION = "7"


def store_dir(spark: SparkSession, folder: str) -> str:
    """Model store of a data folder; the key covers the folder's files and the learner version."""
    key = f"{workspace.folder_fingerprint(spark, folder)}-v{STORE_VERSION}"
    return os.path.join(workspace.work_root(spark), "models", key)


def _parallel(fns):
    with ThreadPoolExecutor(max_workers=THREADS) as pool:
        futures = [pool.submit(f) for f in fns]
        return [f.result() for f in futures]


def training_cells(p: Prepared, label: str = LABEL, folds: bool = False, held: float = 0.0, seed: int = preset.SEED) -> Cells:
    """The cells of the training rows. With `folds`, each row is dealt to one of three; `held` is the share of
    rows in each fold that is kept back for early stopping."""
    rows, place = p.enc.with_scaled(p.train), uniform_key(seed, ["LMK_KEY", *MODEL_COLUMNS]) * FOLDS
    fold, back = F.floor(place).cast("int") if folds else None, place - F.floor(place) < held if held else None
    sums, edges = summed(rows, p.enc.categoricals, F.col(p.enc.scaled_column()), label, fold, held=back)
    coded = p.encoder.transform(sums.withColumn(p.enc.numeric, F.lit(0.0)))
    return gathered(coded.withColumn("__slots", slots_of(vector_to_array(FEATURES))), edges)


def boosted_grid(spark: SparkSession, cells: Cells) -> tuple[list[tuple], TreeEnsemble]:
    """3-fold CV RMSE of every (trees, depth, rate) point, and the best one fitted on all training rows.

    Boosting is sequential: the first 150 and 250 trees of a 350-tree fit are the smaller fits, so each
    depth, rate and fold needs one fit.
    """
    def errors(cells, setting):
        depth, rate, fold = setting
        model, held = boost(cells.where(cells.fold != fold), max(GRID_TREES), depth, rate), cells.where(cells.fold == fold)
        return [held.rmse(model.predict(held, 1 + t)) for t in GRID_TREES]

    points = [(d, r) for d in GRID_DEPTH for r in GRID_RATE]
    found = in_tasks(spark, cells, [(d, r, f) for d, r in points for f in range(FOLDS)], errors)
    rows = [(t, d, r, float(np.mean([e[i] for e in found[k * FOLDS:(k + 1) * FOLDS]])))
            for k, (d, r) in enumerate(points) for i, t in enumerate(GRID_TREES)]
    best = min(rows, key=lambda x: (x[3], x[0], x[1], x[2]))
    model = in_tasks(spark, cells, [best[:3]], lambda cells, s: boost(cells, *s), TreeEnsemble)[0]
    return [(*row, row == best) for row in rows], model


def mlp_settings(seed: int = preset.SEED) -> list[tuple]:
    grid = [(h, a, e) for h in MLP_LAYERS for a in MLP_ALPHA for e in MLP_EPOCHS]
    rng = np.random.default_rng(seed)
    return [grid[i] for i in rng.choice(len(grid), MLP_TRIES, replace=False)]


def mlp_search(spark: SparkSession, cells: Cells, seed: int = preset.SEED) -> tuple[list[tuple], MLPModel]:
    """3-fold CV RMSE of the drawn settings, and the best one fitted on all training rows."""
    def error(cells, setting):
        (hidden, alpha, epochs), fold = setting
        held = cells.where(cells.fold == fold)
        return held.rmse(network_values(fit_network(cells.where(cells.fold != fold), hidden, alpha, epochs, seed=seed).params, held))

    settings = mlp_settings(seed)
    found = in_tasks(spark, cells, [(s, f) for s in settings for f in range(FOLDS)], error)
    table = [(",".join(map(str, h)), float(a), int(e), float(np.mean(found[i * FOLDS:(i + 1) * FOLDS])))
             for i, (h, a, e) in enumerate(settings)]
    best = min(range(len(table)), key=lambda i: (table[i][3], i))
    model = in_tasks(spark, cells, [settings[best]], lambda cells, s: fit_network(cells, *s, seed=seed), MLPModel)[0]
    return [(*row, i == best) for i, row in enumerate(table)], model


def _label_sd(df: DataFrame) -> tuple[int, float]:
    r = df.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp(LABEL).alias("s")).first()
    return int(r["n"]), float(r["s"] or 1.0)


def regressor_specs(p: Prepared, seed: int = preset.SEED) -> dict:
    """Spark ML estimators with the default learner settings.

    Spark fits linear models on the label divided by its standard deviation s,
    which rescales the penalties: SSE + 1.0 |b|^2 is regParam = s/n with the
    L2 penalty, and SSE/(2n) + 0.01 |b|_1 is regParam = 0.01 with the L1 one.
    """
    n, sd = _label_sd(p.train)
    base = {"featuresCol": FEATURES, "labelCol": LABEL}
    return {
        "LinearRegression": LinearRegression(**base, regParam=0.0, solver="normal"),
        "Ridge": LinearRegression(**base, regParam=sd / n, elasticNetParam=0.0,
                                  standardization=False, solver="normal"),
        "Lasso": LinearRegression(**base, regParam=0.01, elasticNetParam=1.0,
                                  standardization=False, maxIter=5000, tol=1e-12),
    }


def _write(spark: SparkSession, store: str, name: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(store, name))


def tune_boosted(spark: SparkSession, store: str, seed: int = preset.SEED) -> None:
    """Tune the boosted regressor; save it with its grid and importances."""
    p = prepared(spark, store)
    grid, model = boosted_grid(spark, training_cells(p, folds=True, seed=seed))
    model.save(spark, os.path.join(store, "gbr_tuned"))
    table = importance_table(spark, model.importances(len(p.enc.slots())), p.enc)
    table.coalesce(1).write.mode("overwrite").parquet(os.path.join(store, "importance"))
    _write(spark, store, "gbr_grid", grid, "n_trees int, max_depth int, learning_rate double, mean_cv_rmse double, chosen boolean")


def tune_network(spark: SparkSession, store: str, seed: int = preset.SEED) -> None:
    """Search the neural regressor's settings; save the best network and the table of tries."""
    search, model = mlp_search(spark, training_cells(prepared(spark, store), folds=True, held=MLP_HELD, seed=seed), seed)
    model.save(spark, os.path.join(store, "mlp_tuned"))
    _write(spark, store, "mlp_search", search, "hidden_layers string, alpha double, max_iter int, mean_cv_rmse double, chosen boolean")


def compare_regressors(spark: SparkSession, store: str, seed: int = preset.SEED) -> None:
    """Fit the other regressors, compare all eight on both sides of the split and save the best.

    The tuned boosted and neural models are read from the store.
    """
    p = prepared(spark, store)
    cells, train_v = training_cells(p), p.encoded(p.train)
    specs = regressor_specs(p, seed)
    linear = dict(zip(specs, _parallel([(lambda e=e: e.fit(train_v)) for e in specs.values()])))
    trees = {"RandomForest": "forest_regressor", "GradientBoosting": "gbr_default", "GBR (tuned)": "gbr_tuned"}
    trees = {name: os.path.join(store, folder) for name, folder in trees.items()}
    grow_forest(spark, cells, trees["RandomForest"], FOREST_TREES, seed)
    in_tasks(spark, cells, [(200, 3, 0.05)], lambda cells, s: boost(cells, *s), TreeEnsemble)[0].save(spark, trees["GradientBoosting"])
    networks = {"MLP": in_tasks(spark, training_cells(p, folds=True, held=MLP_HELD, seed=seed), [seed], lambda cells, s: fit_network(cells, seed=s), MLPModel)[0],
                "MLP (tuned)": MLPModel.load(spark, os.path.join(store, "mlp_tuned"))}

    rows = p.coded(p.train.withColumn("side", F.lit("train")).unionByName(p.test.withColumn("side", F.lit("test"))), "side")
    scored = with_predictions(rows, parts(p.enc), trees)
    for name, model in linear.items():
        scored = model.transform(scored, {model.predictionCol: name})
    scored = scored.withColumns({name: model.predict_column(FEATURES) for name, model in networks.items()})
    found = MX.regression_metrics_by_side(scored, LABEL, [*linear, *trees, *networks], "side")
    train, test = found["train"], found["test"]
    table = [(name, train[name]["rmse"], m["rmse"], m["mae"], train[name]["r2"], m["r2"]) for name, m in test.items()]
    table.sort(key=lambda r: (r[2], r[0]))
    best, path = table[0][0], os.path.join(store, "best_regressor")
    if best in trees:
        spark.read.parquet(trees[best]).write.mode("overwrite").parquet(path)
    elif best in linear:
        linear[best].write().overwrite().save(path)
    else:
        networks[best].save(spark, path)
    _write_json(spark, path + ".json", {"name": best, "kind": "TreeEnsemble" if best in trees else type({**linear, **networks}[best]).__name__})
    _write(spark, store, "regression_metrics", table, "model string, rmse_train double, rmse_test double, "
           "mae_test double, r2_train double, r2_test double")


def _write_json(spark: SparkSession, path: str, obj: dict) -> None:
    spark.createDataFrame([(json.dumps(obj),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def _read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()["value"])


def importance_table(spark: SparkSession, imp: np.ndarray, enc: Encoding) -> DataFrame:
    rows = [(slot, src, lv, float(imp[slot]) if slot < len(imp) else 0.0)
            for slot, src, lv, _, _ in enc.slots()]
    return spark.createDataFrame(rows, "slot int, source string, level string, importance double")


def fit_classifiers(spark: SparkSession, p: Prepared, store: str, seed: int = preset.SEED) -> tuple[tuple[float, np.ndarray], dict]:
    """The four below-C classifiers with their default settings: the logistic one's intercept and coefficients, and where the trees of the others are stored."""
    cells = training_cells(p, CLASS)
    trees = {"RandomForest": "forest_classifier", "GradientBoosting": "boosted_classifier", "StochasticBoosting": "stochastic_classifier"}
    trees = {name: os.path.join(store, folder) for name, folder in trees.items()}
    boosted = in_tasks(spark, cells, [(100, 3, 0.1), (300, 4, 0.1, 0.8, seed)], lambda cells, s: boost_classes(cells, *s), TreeEnsemble)
    for name, model in zip(("GradientBoosting", "StochasticBoosting"), boosted):
        model.save(spark, trees[name])
    grow_forest(spark, cells, trees["RandomForest"], FOREST_TREES, seed, cells.codes.shape[1] ** -0.5)
    return penalised.logistic(p.train, p.enc, CLASS), trees


def _chance(enc: Encoding, intercept: float, coefficients: np.ndarray) -> Column:
    """The chance of label 1."""
    slots, number = parts(enc)
    terms = F.zip_with(F.concat(slots.cast("array<double>"), F.array(number)), F.lit([float(c) for c in coefficients]), lambda x, w: x * w)
    return 1 / (1 + F.exp(-F.aggregate(terms, F.lit(float(intercept)), lambda total, x: total + x)))


def train_classifiers(spark: SparkSession, store: str, seed: int = preset.SEED) -> None:
    """Fit and compare the below-C classifiers; keep the best by ROC AUC with its tables."""
    p = prepared(spark, store)
    logistic, trees = fit_classifiers(spark, p, store, seed)
    tested = (with_predictions(p.coded(p.test).withColumn("LogisticRegression", _chance(p.enc, *logistic)), parts(p.enc), trees)
              .select(F.col(CLASS).cast("int").alias("label"), "LogisticRegression", *trees).cache())
    rows = []
    for name in ("LogisticRegression", *trees):
        k = MX.classification_metrics(tested, "label", name)
        rows.append((name, k["accuracy"], k["precision"], k["recall"], k["f1"], k["roc_auc"]))
    rows.sort(key=lambda r: (-(r[5] or 0.0), r[0]))
    best, path = rows[0][0], os.path.join(store, "best_classifier")
    if best in trees:
        spark.read.parquet(trees[best]).write.mode("overwrite").parquet(path)
    else:
        penalised.coefficient_table(spark, *logistic).coalesce(1).write.mode("overwrite").parquet(path)
    _write_json(spark, path + ".json", {"name": best, "kind": "TreeEnsemble" if best in trees else best})
    MX.confusion_matrix(tested, "label", best).write.mode("overwrite").parquet(os.path.join(store, "confusion_matrix"))
    MX.roc_curve(tested, "label", best).write.mode("overwrite").parquet(os.path.join(store, "roc_curve"))
    _write(spark, store, "classification_metrics", rows, "model string, accuracy double, precision double, recall double, "
           "f1 double, roc_auc double")


def score_table(spark: SparkSession, features: DataFrame, store: str) -> DataFrame:
    """Predicted efficiency and below-C probability for every row, from the saved models."""
    enc, encoder = Encoding(**_read_json(spark, os.path.join(store, "encoding.json"))), PipelineModel.load(os.path.join(store, "encoder"))
    path = {name: os.path.join(store, name) for name in ("best_regressor", "best_classifier")}
    kind = {name: _read_json(spark, f"{path[name]}.json")["kind"] for name in path}
    needed = preset.LEARN_CATEGORICALS + preset.LEARN_NUMERICS
    complete = F.lit(True)
    for c in needed:
        complete = complete & F.col(c).isNotNull()
    rows = features.select("LMK_KEY", *needed, complete.alias("__ok"))
    good = with_slots(rows.where("__ok"), enc, encoder).select("LMK_KEY", FEATURES, SLOTS, enc.scaled_column())
    columns = {"best_regressor": "pred_efficiency", "best_classifier": "prob_below_c"}
    good = with_predictions(good, parts(enc), {columns[name]: path[name] for name in path if kind[name] == "TreeEnsemble"})
    if kind["best_regressor"] == "MLPModel":
        good = good.withColumn("pred_efficiency", MLPModel.load(spark, path["best_regressor"]).predict_column(FEATURES))
    elif kind["best_regressor"] != "TreeEnsemble":
        model = LinearRegressionModel.load(path["best_regressor"])
        good = model.transform(good, {model.predictionCol: "pred_efficiency"})
    if kind["best_classifier"] != "TreeEnsemble":
        intercept, *coefficients = [r["coef"] for r in spark.read.parquet(path["best_classifier"]).orderBy("slot").collect()]
        good = good.withColumn("prob_below_c", _chance(enc, intercept, coefficients))
    good = good.select("LMK_KEY", "pred_efficiency", "prob_below_c")
    bad = rows.where(~F.col("__ok")).select("LMK_KEY", F.lit(None).cast("double").alias("pred_efficiency"),
                                            F.lit(None).cast("double").alias("prob_below_c"))
    return good.unionByName(bad)
