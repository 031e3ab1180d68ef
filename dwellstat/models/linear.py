"""Least squares on moment tables: pooled OLS, within (fixed-effects) estimation and
clustered, robust and wild-cluster-bootstrap inference.

Everything except the row-level robust variances works on the grouped
moment table; those take one more Arrow-batched pass over the rows with the
coefficients (a short vector) shipped in the task closure.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat.functions import distributions as D
from dwellstat.models.moments import (Design, MomentTable, design_frame, design_source, encoder,
                                      independent_columns, within)

# A draw whose signs all agree repeats the observed statistic, up to this relative error.
ROUNDING = 1e-9


@dataclass
class Fit:
    names: list[str]
    beta: np.ndarray
    cov: np.ndarray
    n: int
    k: int
    bread: np.ndarray
    kept: list[int]

    def se(self) -> np.ndarray:
        return np.sqrt(np.maximum(np.diag(self.cov), 0.0))

    def table(self) -> list[dict]:
        se = self.se()
        return [{"term": nm, "coef": float(b), "se": float(s)}
                for nm, b, s in zip(self.names, self.beta, se)]


def _unshift(mt: MomentTable) -> tuple[np.ndarray, np.ndarray]:
    """Per-group raw sums and cross-products, undoing the column shift."""
    c = mt.shift
    s_raw = mt.s + mt.n[:, None] * c[None, :]
    m_raw = (mt.m + np.einsum("gi,j->gij", mt.s, c) + np.einsum("i,gj->gij", c, mt.s)
             + mt.n[:, None, None] * np.outer(c, c)[None, :, :])
    return s_raw, m_raw


def within_fit(mt: MomentTable, x_idx: Sequence[int], y_idx: int,
               small_sample: str = "n/(n-k)") -> tuple[Fit, dict]:
    """Fixed-effects (within-group) least squares, errors clustered by group.

    Columns without within-group variation, or collinear with earlier ones,
    are dropped. The covariance is c * A^-1 (sum_g u_g u_g') A^-1 with cluster
    scores u_g = w_g - W_g b; c is n/(n-k) with k the kept slopes plus one, or
    G/(G-1)(n-1)/(n-k) for `small_sample='cluster'`.
    """
    wg = within(mt)
    x_idx = list(x_idx)
    wsum = wg.sum(axis=0)
    kept = independent_columns(wsum, x_idx)
    a = wsum[np.ix_(kept, kept)]
    b_rhs = wsum[kept, y_idx]
    beta = np.linalg.solve(a, b_rhs)
    ainv = np.linalg.inv(a)
    wgk = wg[:, kept][:, :, kept]
    u = wg[:, kept, y_idx] - np.einsum("gij,j->gi", wgk, beta)
    meat = u.T @ u
    n = int(mt.total_n)
    k = len(kept) + 1
    c = _factor(small_sample, n, k, len(mt.groups))
    cov = c * ainv @ meat @ ainv
    fit = Fit([mt.names[i] for i in kept], beta, cov, n, k, ainv, kept)
    return fit, {"wg": wg, "wgk": wgk, "y": y_idx, "c": c}


def _factor(kind: str, n: int, k: int, g: int) -> float:
    if kind == "n/(n-k)":
        return n / (n - k)
    if kind == "cluster":
        return g / (g - 1) * (n - 1) / (n - k)
    if kind == "none":
        return 1.0
    raise ValueError(kind)


def wild_cluster_bootstrap(fit: Fit, state: dict, terms: Sequence[str], draws: int = 999,
                           seed: int = 42, mode: str = "null") -> dict[str, float]:
    """Wild cluster bootstrap p-values with one Rademacher sign per cluster.

    `mode='null'` (default) imposes the null for each tested term and
    compares |t*| with |t|; `'centred'` bootstraps around the estimate and
    uses |t* - t|; `'uncentred'` compares the unadjusted |t*| with |t|.
    All refits are closed-form updates of the cluster moment matrices.
    """
    rng = np.random.default_rng(seed)
    wg, wgk, y, c = state["wg"], state["wgk"], state["y"], state["c"]
    kept = fit.kept
    g = wgk.shape[0]
    signs = rng.choice([-1.0, 1.0], size=(draws, g))
    ainv = fit.bread
    se = fit.se()
    out = {}
    for term in terms:
        if term not in fit.names:
            continue
        j = fit.names.index(term)
        t_obs = fit.beta[j] / se[j]
        if mode == "null":
            base = fit.beta - ainv[:, j] * fit.beta[j] / ainv[j, j]
        else:
            base = fit.beta
        u0 = wg[:, kept, y] - np.einsum("gij,j->gi", wgk, base)
        delta = (signs @ u0) @ ainv.T
        aj = ainv[:, j]
        ajw = np.einsum("i,gij->gj", aj, wgk)
        q = signs * (u0 @ aj)[None, :] - delta @ ajw.T
        se_star = np.sqrt(c * np.sum(q * q, axis=1))
        coef_star = base[j] + delta[:, j]
        with np.errstate(divide="ignore", invalid="ignore"):
            if mode == "null":
                t_star = coef_star / se_star
                stat = np.abs(t_star) >= abs(t_obs) * (1 - ROUNDING)
            elif mode == "centred":
                t_star = (coef_star - fit.beta[j]) / se_star
                stat = np.abs(t_star) >= abs(t_obs) * (1 - ROUNDING)
            else:
                t_star = coef_star / se_star
                stat = np.abs(t_star) >= abs(t_obs) * (1 - ROUNDING)
        ok = np.isfinite(t_star)
        out[term] = float(stat[ok].mean()) if ok.any() else float("nan")
    return out


def pooled_fit(mt: MomentTable, x_idx: Sequence[int], y_idx: int) -> Fit:
    """Pooled least squares with an intercept; classical bread only (covariance filled later)."""
    s_raw, m_raw = _unshift(mt)
    n = mt.n.sum()
    sx = s_raw.sum(axis=0)
    mm = m_raw.sum(axis=0)
    x_idx = list(x_idx)
    width = len(x_idx) + 1
    xtx = np.zeros((width, width))
    xtx[0, 0] = n
    xtx[0, 1:] = sx[x_idx]
    xtx[1:, 0] = sx[x_idx]
    xtx[1:, 1:] = mm[np.ix_(x_idx, x_idx)]
    xty = np.concatenate([[sx[y_idx]], mm[x_idx, y_idx]])
    cand = list(range(width))
    kept = independent_columns(xtx, cand)
    a = xtx[np.ix_(kept, kept)]
    beta = np.linalg.solve(a, xty[kept])
    names = ["Intercept"] + [mt.names[i] for i in x_idx]
    return Fit([names[i] for i in kept], beta, np.zeros((len(kept), len(kept))), int(n),
               len(kept), np.linalg.inv(a), kept)


def _row_meat_fn(encode, x_idx: list[int], kept: list[int], y_col: int, beta: np.ndarray,
                 mode: str, bread: np.ndarray | None, group_means: dict | None, intercept: bool):
    def run(batches):
        import pandas as pd
        meat = np.zeros((len(beta), len(beta)))
        sse = 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            z = encode(pdf.iloc[:, 1:])
            if group_means is not None:
                keys = pdf.iloc[:, 0].astype(str).to_numpy()
                z = z - np.stack([group_means[k] for k in keys])
            if intercept:
                x = np.concatenate([np.ones((len(z), 1)), z[:, x_idx]], axis=1)[:, kept]
            else:
                x = z[:, kept]
            e = z[:, y_col] - x @ beta
            sse += float(e @ e)
            if mode == "hc3":
                h = np.einsum("ij,jk,ik->i", x, bread, x)
                wgt = (e / (1.0 - h)) ** 2
            else:
                wgt = e * e
            meat += (x * wgt[:, None]).T @ x
        yield pd.DataFrame({"m": [meat.ravel().tolist()], "sse": [sse]})
    return run


def row_meat(df: DataFrame, design: Design, fit: Fit, x_idx: Sequence[int], y_idx: int,
             mode: str, group: str | None = None, mt: MomentTable | None = None) -> tuple[np.ndarray, float]:
    """Sum over rows of w_i x_i x_i', and the residual sum of squares, in one pass.

    `mode='hc3'` is for a pooled fit with intercept (weights e^2/(1-h)^2);
    `mode='robust'` with a grouping column and its moment table centres rows
    on their group means first (within residuals, weights e^2).
    """
    z = design_frame(df, design, group)
    encode = encoder(design, design_source(design))
    gm = None
    if group is not None:
        s_raw, _ = _unshift(mt)
        gm = {g: s_raw[i] / mt.n[i] for i, g in enumerate(mt.groups)}
    fn = _row_meat_fn(encode, list(x_idx), list(fit.kept), y_idx, fit.beta, mode, fit.bread, gm,
                      group is None)
    part = z.mapInPandas(fn, "m array<double>, sse double")
    k = len(fit.beta)
    m_long = part.select(F.posexplode("m").alias("pos", "v")).groupBy("pos").agg(F.sum("v").alias("v"))
    meat = np.zeros(k * k)
    for r in m_long.collect():
        meat[r["pos"]] = r["v"]
    sse = part.agg(F.sum("sse")).first()[0] or 0.0
    return meat.reshape(k, k), float(sse)


def inference_rows(fit: Fit, df_resid: float | None, z_crit: float = 1.96) -> list[dict]:
    """coef, se, statistic, two-sided p and interval per kept term."""
    se = fit.se()
    rows = []
    for nm, b, s in zip(fit.names, fit.beta, se):
        stat = b / s if s > 0 else float("nan")
        p = D.t_two_sided(stat, df_resid) if df_resid is not None else D.normal_two_sided(stat)
        rows.append({"term": nm, "coef": float(b), "se": float(s), "stat": float(stat),
                     "p": float(p), "lower_95": float(b - z_crit * s), "upper_95": float(b + z_crit * s)})
    return rows
