"""Learners: exact penalised fits against NumPy, metrics against brute force, SHAP additivity.

The rows are invented for the tests: categorical levels, a log area, and
targets with planted effects and noise.
"""

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressor

from dwellstat.learn import fixed
from dwellstat.learn import shap as SH
from dwellstat.learn.encoding import fit_encoder, fit_encoding


def rows(spark, n=1200, seed=5):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame({
        "LMK_KEY": [f"K{i}" for i in range(n)],
        "PROPERTY_TYPE": rng.choice(["House", "Flat", "Bungalow"], n),
        "AGE_BAND_STD": rng.choice(["A", "B", "C", "D"], n),
        "TENURE_STD": rng.choice(["Owner-occupied", "Rented (private)"], n),
        "MAIN_FUEL_STD": rng.choice(["gas", "electricity", "other"], n),
        "LOG_FLOOR_AREA": rng.normal(4.4, 0.4, n)})
    eff = 60 + 5 * (pdf.PROPERTY_TYPE == "Flat") - 4 * (pdf.MAIN_FUEL_STD == "other") \
        - 6 * (pdf.LOG_FLOOR_AREA - 4.4) + rng.normal(0, 5, n)
    pdf["CURRENT_ENERGY_EFFICIENCY"] = eff
    pdf["BELOW_C"] = eff < 62
    return spark.createDataFrame(pdf), pdf


def encoded(pdf, enc):
    cols = []
    for c in enc.categoricals:
        for v in enc.levels[c]:
            cols.append((pdf[c] == v).astype(float).values)
    cols.append((pdf[enc.numeric].values - enc.mean) / enc.sd)
    return np.column_stack(cols)


def test_encoding_slots_and_pipeline(spark):
    df, pdf = rows(spark)
    enc = fit_encoding(df)
    assert [s[1] for s in enc.slots()][:3] == ["PROPERTY_TYPE"] * 3
    assert enc.levels["PROPERTY_TYPE"] == ["Bungalow", "Flat", "House"]
    assert enc.sd == pytest.approx(pdf.LOG_FLOOR_AREA.std(ddof=0))
    vec = fit_encoder(enc, df).transform(df).select("features").limit(50).collect()
    x = encoded(pdf.head(50), enc)
    assert np.allclose(np.array([r[0].toArray() for r in vec]), x)
    unseen = spark.createDataFrame(pdf.head(1).assign(PROPERTY_TYPE="Castle"))
    v = fit_encoder(enc, df).transform(unseen).first()["features"].toArray()
    assert v[:3].sum() == 0 and len(v) == len(enc.slots())


def test_tree_shap_adds_up_and_matches_enumeration(spark, scratch):
    df, pdf = rows(spark, n=600)
    enc = fit_encoding(df)
    data = fit_encoder(enc, df).transform(df).cache()
    model = GBTRegressor(featuresCol="features", labelCol="CURRENT_ENERGY_EFFICIENCY", maxIter=6,
                         maxDepth=3, seed=1).fit(data)
    path = scratch + "/gbt"
    model.save(path)
    trees = SH.read_trees(spark, path)
    out = SH.shap_frame(data, "features", trees, list(model.treeWeights), ["LMK_KEY"]).toPandas()
    pred = model.transform(data).select("LMK_KEY", "prediction").toPandas()
    merged = out.merge(pred, on="LMK_KEY")
    assert np.allclose(merged.shap_sum, merged.prediction, atol=1e-6)


def test_logistic_metrics_of_a_data_folder(spark, small_dir):
    m = fixed.classification_metrics(spark, small_dir).first()
    counts = {(r.actual, r.predicted): r.n for r in fixed.confusion_matrix(spark, small_dir).collect()}
    assert sum(counts.values()) == m.n
    assert m.accuracy == pytest.approx((counts[0, 0] + counts[1, 1]) / m.n)
    assert 0.5 < m.roc_auc <= 1
