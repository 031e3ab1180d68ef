"""Exact tree-path attributions (path-dependent TreeSHAP) for Spark boosted-tree regressors.

The trees come as node tables (split feature, threshold or left categories,
children, training count per node) and are shipped to the tasks. A tree's
path-dependent expectation is a sum over its leaves, and each leaf depends
on the few features of its own path only: on which of them a row meets its
conditions. So the Shapley values of a leaf are computed exactly once for each
such combination and looked up for the rows. Attributions of the trees are
weighted and summed; together with the expected value they add up to the
model's prediction. Rows in the same cell of the encoded features have the
same attributions, which are computed once for each cell.
"""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat.learn.cells import cell_columns


def read_trees(spark: SparkSession, model_path: str) -> list[dict]:
    """Node tables of a saved tree-ensemble model, one dict of arrays per tree."""
    nodes = spark.read.parquet(os.path.join(model_path, "data")).collect()
    trees: dict[int, list] = {}
    for r in nodes:
        trees.setdefault(r["treeID"], []).append(r["nodeData"])
    out = []
    for tid in sorted(trees):
        rows = sorted(trees[tid], key=lambda nd: nd["id"])
        size = max(nd["id"] for nd in rows) + 1
        t = {"left": np.full(size, -1), "right": np.full(size, -1), "feature": np.full(size, -1),
             "threshold": np.zeros(size), "cats": [None] * size, "value": np.zeros(size),
             "cover": np.zeros(size)}
        for nd in rows:
            i = nd["id"]
            t["value"][i] = nd["prediction"]
            t["cover"][i] = nd["impurityStats"][0] if nd["impurityStats"] else nd["rawCount"]
            if nd["leftChild"] >= 0:
                t["left"][i], t["right"][i] = nd["leftChild"], nd["rightChild"]
                sp = nd["split"]
                t["feature"][i] = sp["featureIndex"]
                if sp["numCategories"] is None or sp["numCategories"] < 0:
                    t["threshold"][i] = sp["leftCategoriesOrThreshold"][0]
                else:
                    t["cats"][i] = np.array(sp["leftCategoriesOrThreshold"])
        out.append(t)
    return out


def _goes_left(t: dict, i: int, x: np.ndarray) -> np.ndarray:
    v = x[:, t["feature"][i]]
    if t["cats"][i] is not None:
        return np.isin(v, t["cats"][i])
    return v <= t["threshold"][i]


def _leaf_shap(ratios: list[float]) -> np.ndarray:
    """Shapley values of a leaf of value 1: a row for each combination of met conditions (bit j: feature j).

    A feature outside the known ones lets `ratios[j]` of the training rows through, a known one all or none.
    """
    m, r = len(ratios), np.array(ratios)
    met = (np.arange(2 ** m)[:, None] >> np.arange(m)) & 1
    phi = np.zeros((2 ** m, m))
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for size in range(m):
            weight = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
            for known in itertools.combinations(others, size):
                rest = [j for j in others if j not in known]
                phi[:, i] += weight * (met[:, i] - r[i]) * met[:, list(known)].prod(axis=1) * r[rest].prod()
    return phi


def tree_shap(t: dict, x: np.ndarray, width: int) -> tuple[np.ndarray, float]:
    """Exact Shapley values of one tree for every row of x, and the tree's expected value."""
    phi, base = np.zeros((len(x), width)), 0.0
    nodes = [(0, {}, {})]  # with the rows that meet each feature's conditions so far, and the share that passes them
    while nodes:
        i, met, ratios = nodes.pop()
        if t["left"][i] >= 0:
            f, go = int(t["feature"][i]), _goes_left(t, i, x)
            total = t["cover"][t["left"][i]] + t["cover"][t["right"][i]]
            for child, passes in ((t["left"][i], go), (t["right"][i], ~go)):
                share = t["cover"][child] / total if total > 0 else 0.5
                nodes.append((child, met | {f: met[f] & passes if f in met else passes}, ratios | {f: ratios.get(f, 1.0) * share}))
            continue
        base += float(t["value"][i]) * math.prod(ratios.values())
        if met:
            table = t["value"][i] * _leaf_shap(list(ratios.values()))
            found = sum(rows.astype(int) << j for j, rows in enumerate(met.values()))
            for j, f in enumerate(met):
                phi[:, f] += table[found, j]
    return phi, base


def ensemble_shap(trees: list[dict], weights: list[float], x: np.ndarray, width: int):
    total = np.zeros((len(x), width))
    base = 0.0
    for t, w in zip(trees, weights):
        phi, b = tree_shap(t, x, width)
        total += w * phi
        base += w * b
    return total, base


def shap_frame(rows: DataFrame, features: str | tuple[Column, Column], trees: list[dict], weights: list[float],
               keep: list[str]) -> DataFrame:
    """Per row: the kept columns, the attributions (one per slot), the expected value and the sum.

    `features` has 0/1 slots and one number, as for `cell_columns`, which the trees cut at their thresholds.
    """
    probe = rows.select(F.size(cell_columns(features, np.zeros(0))["__slots"]).alias("w")).first()
    width = int(probe["w"]) + 1 if probe is not None else int(max([int(f) for t in trees for f in t["feature"]] + [0]) + 1)
    edges = np.unique(np.concatenate([t["threshold"][t["feature"] == width - 1] for t in trees]))
    ends = np.append(edges, np.inf)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.column_stack([np.stack(pdf["__slots"].to_numpy()), ends[pdf["__bin"]]]).astype(np.float64)
            phi, base = ensemble_shap(trees, weights, x, width)
            yield pdf.assign(shap=list(phi), expected_value=base, shap_sum=base + phi.sum(axis=1))
    keyed = rows.select(*keep, *[c.alias(n) for n, c in cell_columns(features, edges).items()])
    cells = keyed.select("__slots", "__bin").distinct().repartition(rows.sparkSession.sparkContext.defaultParallelism)
    schema = "__slots array<tinyint>, __bin int, shap array<double>, expected_value double, shap_sum double"
    return (keyed.join(F.broadcast(cells.mapInPandas(run, schema)), ["__slots", "__bin"], "left")
            .select(*keep, "shap", "expected_value", "shap_sum"))
