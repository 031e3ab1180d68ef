"""Estimators against dense NumPy computations on data generated here.

The panels below are invented for the tests: a few groups with planted
effects, noise and one control that is constant within some groups.
"""

import math

import numpy as np
import pandas as pd
import pytest
from dwellstat.models import linear as L
from dwellstat.models import mixed as M
from dwellstat.models.moments import Design, Term, moment_table


def panel(spark, n=600, groups=6, seed=3):
    rng = np.random.default_rng(seed)
    g = rng.integers(0, groups, n)
    cat = rng.choice(["a", "b", "c"], n)
    x = rng.normal(size=n)
    y = 2.0 + 1.5 * x + np.where(cat == "b", 0.7, 0.0) + np.where(cat == "c", -1.1, 0.0) \
        + g * 0.4 + rng.normal(scale=0.5 + 0.3 * (g % 2), size=n)
    pdf = pd.DataFrame({"g": [f"G{v}" for v in g], "cat": cat, "x": x, "y": y})
    return spark.createDataFrame(pdf), pdf


def dense(pdf, with_groups):
    cols = [np.ones(len(pdf))] + [(pdf.cat == v).astype(float).values for v in ["b", "c"]] + [pdf.x.values]
    names = ["Intercept", "cat=b", "cat=c", "x"]
    if with_groups:
        for v in sorted(pdf.g.unique())[1:]:
            cols.append((pdf.g == v).astype(float).values)
            names.append(f"g={v}")
    return np.column_stack(cols), names


def design():
    return Design([Term("cat", ["b", "c"], "a"), Term("x")], ["y"])


def test_within_fit_matches_dummy_ols_and_cluster_formula(spark):
    df, pdf = panel(spark)
    mt = moment_table(df, design(), "g")
    fit, state = L.within_fit(mt, range(3), 3)
    x, names = dense(pdf, True)
    b, *_ = np.linalg.lstsq(x, pdf.y.values, rcond=None)
    assert np.allclose(fit.beta, b[1:4], atol=1e-9)
    e = pdf.y.values - x @ b
    xd = pd.DataFrame(x[:, 1:4]).groupby(pdf.g.values).transform(lambda s: s - s.mean()).values
    a_inv = np.linalg.inv(xd.T @ xd)
    meat = sum(np.outer(xd[pdf.g.values == k].T @ e[pdf.g.values == k], xd[pdf.g.values == k].T @ e[pdf.g.values == k])
               for k in pdf.g.unique())
    n, k = len(pdf), 4
    v = n / (n - k) * a_inv @ meat @ a_inv
    assert np.allclose(fit.se(), np.sqrt(np.diag(v)), rtol=1e-8)


def test_bootstrap_matches_explicit_refits(spark):
    df, pdf = panel(spark, n=300, groups=5)
    mt = moment_table(df, design(), "g")
    fit, state = L.within_fit(mt, range(3), 3)
    term = "x"
    p = L.wild_cluster_bootstrap(fit, state, [term], draws=49, seed=7)[term]
    j = fit.names.index(term)
    xd = pd.DataFrame(np.column_stack([(pdf.cat == "b"), (pdf.cat == "c"), pdf.x]).astype(float)).groupby(
        pdf.g.values).transform(lambda s: s - s.mean()).values
    yd = pdf.y.groupby(pdf.g.values).transform(lambda s: s - s.mean()).values
    a_inv = np.linalg.inv(xd.T @ xd)
    beta = a_inv @ xd.T @ yd
    n, k = len(pdf), 4
    gs = sorted(pdf.g.unique())

    def tstat(bb, y):
        e = y - xd @ bb
        meat = sum(np.outer(xd[pdf.g.values == q].T @ e[pdf.g.values == q], xd[pdf.g.values == q].T @ e[pdf.g.values == q]) for q in gs)
        v = n / (n - k) * a_inv @ meat @ a_inv
        return bb[j] / math.sqrt(v[j, j])
    t_obs = tstat(beta, yd)
    restricted = beta - a_inv[:, j] * beta[j] / a_inv[j, j]
    e_r = yd - xd @ restricted
    signs = np.random.default_rng(7).choice([-1.0, 1.0], size=(49, len(gs)))
    hits = 0
    for row in signs:
        w = np.array([row[gs.index(v)] for v in pdf.g.values])
        y_star = xd @ restricted + w * e_r
        b_star = a_inv @ xd.T @ y_star
        hits += abs(tstat(b_star, y_star)) >= abs(t_obs)
    assert p == pytest.approx(hits / 49)


def test_hc3_matches_dense(spark):
    df, pdf = panel(spark)
    mt = moment_table(df, design(), None)
    fit = L.pooled_fit(mt, range(3), 3)
    meat, _ = L.row_meat(df, design(), fit, range(3), 3, "hc3")
    fit.cov = fit.bread @ meat @ fit.bread
    x, _ = dense(pdf, False)
    xtx_inv = np.linalg.inv(x.T @ x)
    b = xtx_inv @ x.T @ pdf.y.values
    e = pdf.y.values - x @ b
    h = np.einsum("ij,jk,ik->i", x, xtx_inv, x)
    v = xtx_inv @ (x * (e / (1 - h))[:, None] ** 2).T @ x @ xtx_inv
    assert np.allclose(fit.beta, b, atol=1e-9)
    assert np.allclose(fit.se(), np.sqrt(np.diag(v)), rtol=1e-8)


def test_random_intercept_reml_is_a_maximum(spark):
    df, pdf = panel(spark, n=800, groups=8, seed=11)
    mt = moment_table(df, design(), "g")
    gm = M.group_moments_with_intercept(mt, list(range(3)), 3, [0])
    res = M.fit_random_intercept(gm)
    gamma = res["psi"][0, 0]
    best = res["loglik"]
    for f in [0.5, 0.9, 1.1, 2.0]:
        assert M.reml_loglik(gm, np.array([[gamma * f]]))[0] <= best + 1e-9
    x, _ = dense(pdf, False)
    groups = pdf.g.values
    v = np.eye(len(pdf)) * res["sigma2"]
    for q in np.unique(groups):
        idx = np.where(groups == q)[0]
        v[np.ix_(idx, idx)] += res["re_cov"][0, 0]
    vi = np.linalg.inv(v)
    b = np.linalg.solve(x.T @ vi @ x, x.T @ vi @ pdf.y.values)
    assert np.allclose(res["beta"], b, atol=1e-7)
