"""Linear mixed models by restricted maximum likelihood, from per-group moments.

With random-effect columns Z a subset of the fixed design X, every quantity
REML needs is a function of the per-group matrices X'X, X'y and y'y. For a
relative covariance Psi of the random effects (variance over sigma^2),
M_g = I + Psi Z'Z and K_g = M_g^-1 Psi give

    X'H^-1 X = sum_g X'X - X'Z K_g Z'X,   log|H_g| = log|M_g|,

and the predicted random effects are b_g = K_g Z'(y - X beta). The profiled
restricted likelihood is maximised over Psi on the driver; the data are read
once, to build the moment table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from dwellstat.models.linear import _unshift
from dwellstat.models.moments import MomentTable


@dataclass
class GroupMoments:
    groups: list[str]
    n: np.ndarray
    xtx: np.ndarray
    xty: np.ndarray
    yty: np.ndarray
    z_idx: list[int]
    names: list[str]


def group_moments_with_intercept(mt: MomentTable, x_idx: list[int], y_idx: int,
                                 z_idx: list[int]) -> GroupMoments:
    """Raw per-group X'X, X'y, y'y with a leading intercept; z_idx index the new X columns."""
    s_raw, m_raw = _unshift(mt)
    g = len(mt.groups)
    p = len(x_idx) + 1
    xtx = np.zeros((g, p, p))
    xtx[:, 0, 0] = mt.n
    xtx[:, 0, 1:] = s_raw[:, x_idx]
    xtx[:, 1:, 0] = s_raw[:, x_idx]
    xtx[:, 1:, 1:] = m_raw[:, x_idx][:, :, x_idx]
    xty = np.concatenate([s_raw[:, [y_idx]], m_raw[:, x_idx, y_idx]], axis=1)
    yty = m_raw[:, y_idx, y_idx]
    names = ["Intercept"] + [mt.names[i] for i in x_idx]
    return GroupMoments(list(mt.groups), mt.n, xtx, xty, yty, z_idx, names)


def _pieces(gm: GroupMoments, psi: np.ndarray):
    z = gm.z_idx
    ztz = gm.xtx[:, z][:, :, z]
    ztx = gm.xtx[:, z, :]
    zty = gm.xty[:, z]
    q = len(z)
    m = np.eye(q)[None, :, :] + np.einsum("ij,gjk->gik", psi, ztz)
    k = np.linalg.solve(m, np.broadcast_to(psi, m.shape))
    xhx = gm.xtx.sum(axis=0) - np.einsum("gqi,gqr,grj->ij", ztx, k, ztx)
    xhy = gm.xty.sum(axis=0) - np.einsum("gqi,gqr,gr->i", ztx, k, zty)
    yhy = gm.yty.sum() - np.einsum("gq,gqr,gr->", zty, k, zty)
    logdet_m = np.linalg.slogdet(m)[1].sum()
    return k, xhx, xhy, yhy, logdet_m


def reml_loglik(gm: GroupMoments, psi: np.ndarray) -> tuple[float, dict]:
    """Profiled restricted log-likelihood at relative covariance psi, and the fit there."""
    n = gm.n.sum()
    p = gm.xtx.shape[1]
    k, xhx, xhy, yhy, logdet_m = _pieces(gm, psi)
    try:
        beta = np.linalg.solve(xhx, xhy)
    except np.linalg.LinAlgError:
        return -math.inf, {}
    rss = yhy - beta @ xhy
    if rss <= 0:
        return -math.inf, {}
    sigma2 = rss / (n - p)
    sign, logdet_x = np.linalg.slogdet(xhx)
    ll = -0.5 * ((n - p) * (1.0 + math.log(2 * math.pi * sigma2)) + logdet_m + logdet_x)
    return float(ll), {"beta": beta, "sigma2": float(sigma2), "k": k, "xhx": xhx}


def _golden_max(f, lo: float, hi: float, tol: float = 1e-10, iters: int = 200) -> float:
    phi = (math.sqrt(5) - 1) / 2
    a, b = lo, hi
    c, d = b - phi * (b - a), a + phi * (b - a)
    fc, fd = f(c), f(d)
    for _ in range(iters):
        if abs(b - a) < tol:
            break
        if fc > fd:
            b, d, fd = d, c, fc
            c = b - phi * (b - a)
            fc = f(c)
        else:
            a, c, fc = c, d, fd
            d = a + phi * (b - a)
            fd = f(d)
    return (a + b) / 2


def fit_random_intercept(gm: GroupMoments) -> dict:
    """REML with one random intercept per group (Z = the intercept column)."""
    def ll_of(t):
        return reml_loglik(gm, np.array([[math.exp(t)]]))[0]
    grid = np.linspace(-25, 12, 75)
    vals = [ll_of(t) for t in grid]
    i = int(np.argmax(vals))
    t_best = _golden_max(ll_of, grid[max(i - 1, 0)], grid[min(i + 1, len(grid) - 1)])
    ll_best, fit = reml_loglik(gm, np.array([[math.exp(t_best)]]))
    ll0, fit0 = reml_loglik(gm, np.zeros((1, 1)))
    gamma = math.exp(t_best)
    if ll0 >= ll_best:
        gamma, ll_best, fit = 0.0, ll0, fit0
    return _finish(gm, np.array([[gamma]]), ll_best, fit, converged=True)


def _finish(gm: GroupMoments, psi: np.ndarray, ll: float, fit: dict, converged: bool) -> dict:
    beta, sigma2, k = fit["beta"], fit["sigma2"], fit["k"]
    cov = sigma2 * np.linalg.inv(fit["xhx"])
    z = gm.z_idx
    zty = gm.xty[:, z]
    ztx = gm.xtx[:, z, :]
    resid_z = zty - np.einsum("gqi,i->gq", ztx, beta)
    blups = np.einsum("gqr,gr->gq", k, resid_z)
    return {"beta": beta, "se": np.sqrt(np.diag(cov)), "cov": cov, "sigma2": sigma2,
            "psi": psi, "re_cov": psi * sigma2, "blups": blups, "loglik": ll,
            "converged": converged, "names": gm.names, "groups": gm.groups}


def _psi_from(theta: np.ndarray, q: int) -> np.ndarray:
    lower = np.zeros((q, q))
    lower[np.tril_indices(q)] = theta
    return lower @ lower.T


# A search without a further step has found a maximum if the slope is below this share of the value.
STALLED = 1e-6


def _bfgs_max(f, x0: np.ndarray, iters: int = 200, h: float = 1e-6, gtol: float = 1e-6):
    """Maximise f by BFGS with central-difference gradients and a backtracking line search."""
    def grad(x):
        g = np.zeros_like(x)
        for i in range(len(x)):
            e = np.zeros_like(x)
            e[i] = h
            g[i] = (f(x + e) - f(x - e)) / (2 * h)
        return g
    x = x0.copy()
    fx = f(x)
    g = grad(x)
    hinv = np.eye(len(x))
    flat = lambda: bool(np.max(np.abs(g)) < STALLED * (1 + abs(fx)))
    for _ in range(iters):
        step = hinv @ g
        t = 1.0
        while t > 1e-12:
            xn = x + t * step
            fn = f(xn)
            if fn >= fx + 1e-4 * t * (g @ step):
                break
            t *= 0.5
        else:
            if flat() or np.array_equal(hinv, np.eye(len(x))):  # no step helps, not even straight up
                break
            hinv = np.eye(len(x))
            continue
        gn = grad(xn)
        s, yv = xn - x, gn - g
        x, fx, g = xn, fn, gn
        if np.max(np.abs(g)) < gtol:
            break
        sy = s @ yv
        if sy < 0:
            rho = -1.0 / sy
            i_ = np.eye(len(x))
            hinv = (i_ + rho * np.outer(s, yv)) @ hinv @ (i_ + rho * np.outer(yv, s)) + rho * np.outer(s, s)
    return x, fx, flat()


def fit_random_slopes(gm: GroupMoments, iters: int = 200) -> dict:
    """REML with correlated random effects on the Z columns (intercept and slopes).

    The relative covariance is parametrised by its Cholesky factor, so every
    step stays positive semi-definite; boundary solutions are allowed.
    """
    q = len(gm.z_idx)

    def ll_of(theta):
        return reml_loglik(gm, _psi_from(theta, q))[0]
    start = np.zeros(q * (q + 1) // 2)
    start[[i * (i + 1) // 2 + i for i in range(q)]] = 0.3
    theta, ll, converged = _bfgs_max(ll_of, start, iters)
    psi = _psi_from(theta, q)
    ll, fit = reml_loglik(gm, psi)
    return _finish(gm, psi, ll, fit, converged)


def mixed_sse(gm: GroupMoments, res: dict) -> float:
    """Sum of squared residuals y - X beta - Z b_g, from the moments."""
    beta, b = res["beta"], res["blups"]
    z = gm.z_idx
    sse = 0.0
    for g in range(len(gm.groups)):
        rr = gm.yty[g] - 2 * beta @ gm.xty[g] + beta @ gm.xtx[g] @ beta
        zr = gm.xty[g, z] - gm.xtx[g][z, :] @ beta
        ztz = gm.xtx[g][np.ix_(z, z)]
        sse += rr - 2 * b[g] @ zr + b[g] @ ztz @ b[g]
    return float(sse)
