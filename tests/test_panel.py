"""Panel, pooled and mixed models and tests of means against dense NumPy fits. The feature rows are invented here."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from dwellstat import preset
from dwellstat.learn.backtest import forward_ridge
from dwellstat.models import hypothesis as H
from dwellstat.models import mixed as M
from dwellstat.models import panel as P
from dwellstat.models import segments as S

PERIOD = {y: label for label, low, high in preset.POLICY_PERIODS for y in range(low, high + 1)}
EFFICIENCY = "CURRENT_ENERGY_EFFICIENCY"


@pytest.fixture(scope="module")
def features(spark):
    rng = np.random.default_rng(6)
    n = 900
    pdf = pd.DataFrame({
        "LOCAL_AUTHORITY": rng.choice([f"E{i}" for i in range(7)], n, p=[0.4, *[0.1] * 6]),
        "YEAR": rng.integers(2008, 2026, n), "PROPERTY_TYPE": rng.choice(["Flat", "House", "Bungalow"], n),
        "AGE_BAND_STD": rng.choice(["A", "B"], n), "TENURE_STD": rng.choice(["Owner-occupied", "Rented (private)", "Unknown"], n),
        "MAIN_FUEL_STD": rng.choice(["gas", "other"], n), "LOG_FLOOR_AREA": rng.normal(4.4, 0.4, n), "NEW_BUILD_SHARE": rng.random(n),
        "HAS_MAINS_GAS": rng.random(n) < 0.6, "NUMBER_HABITABLE_ROOMS": rng.integers(1, 9, n).astype(float)})
    pdf["POLICY_PERIOD"] = pdf.YEAR.map(PERIOD)
    pdf["LOCAL_AUTHORITY_LABEL"], pdf["TOTAL_FLOOR_AREA"] = "Town " + pdf.LOCAL_AUTHORITY, np.exp(pdf.LOG_FLOOR_AREA)
    place = pdf.LOCAL_AUTHORITY.str[1:].astype(int)
    pdf[EFFICIENCY] = 50 + 0.3 * (pdf.YEAR - 2008) + place * (1 + 0.2 * (pdf.YEAR > 2018)) + 4 * (pdf.PROPERTY_TYPE == "Flat") + rng.normal(0, 6, n)
    pdf["CO2_EMISSIONS_CURRENT"] = 6 - 0.1 * (pdf.YEAR - 2008) + rng.normal(0, 1, n)
    pdf["BELOW_C"] = pdf[EFFICIENCY] < 55
    return spark.createDataFrame(pdf).repartition(5).cache(), pdf


def columns(pdf, categoricals, numerics, lead, baseline):
    """Indicators of the lead column, then of the others without their first level, then the numbers."""
    out = {f"{lead}={v}": (pdf[lead] == v).to_numpy(float) for v in sorted(pdf[lead].unique()) if v != baseline}
    for c in categoricals:
        out |= {f"{c}={v}": (pdf[c] == v).to_numpy(float) for v in sorted(pdf[c].unique())[1:]}
    return out | {c: pdf[c].to_numpy(float) for c in numerics}


def within(pdf, outcome, lead, baseline):
    """(names, slopes, rows centred by authority, residuals, bread, factor) of a dense fit without dependent columns."""
    x = columns(pdf, preset.PANEL_CATEGORICALS, preset.PANEL_NUMERICS, lead, baseline)
    centre = lambda v: v - pd.Series(v).groupby(pdf.LOCAL_AUTHORITY.to_numpy()).transform("mean").to_numpy()
    names, kept = [], np.zeros((len(pdf), 0))
    for name, v in x.items():
        more = np.column_stack([kept, centre(v)])
        if np.linalg.matrix_rank(more) > kept.shape[1]:
            names, kept = [*names, name], more
    y = centre(pdf[outcome].to_numpy(float))
    bread = np.linalg.inv(kept.T @ kept)
    slopes = bread @ kept.T @ y
    return names, slopes, kept, y - kept @ slopes, bread, len(pdf) / (len(pdf) - len(names) - 1)


def clustered(x, e, bread, factor, clusters):
    sums = np.stack([x[clusters == g].T @ e[clusters == g] for g in np.unique(clusters)])
    return np.sqrt(np.diag(factor * bread @ sums.T @ sums @ bread))


def test_event_study(features):
    df, pdf = features
    found = {(r["outcome"], r["year"]): r for r in P.event_study(df).collect()}
    pdf = pdf.assign(BELOW_C_INT=pdf.BELOW_C.astype(int))
    for outcome in preset.PANEL_OUTCOMES:
        names, b, x, e, bread, factor = within(pdf, outcome, "YEAR", 2008)
        se = clustered(x, e, bread, factor, pdf.LOCAL_AUTHORITY.to_numpy())
        assert (found[outcome, 2008]["coef"], found[outcome, 2008]["upper_95"]) == (0, 0)
        for year in range(2009, 2026):
            i, r = names.index(f"YEAR={year}"), found[outcome, year]
            assert (r["coef"], r["se"]) == pytest.approx((b[i], se[i])) and r["lower_95"] == pytest.approx(b[i] - 1.96 * se[i])


def test_subgroups_and_their_comparison(features):
    df, pdf = features
    effects = P.subgroup_effects(df)
    found = {(r["subgroup"], r["policy_period"]): r for r in effects.collect()}
    parts = {"gas": pdf.HAS_MAINS_GAS, "non_gas": ~pdf.HAS_MAINS_GAS, "owner": pdf.TENURE_STD == "Owner-occupied", "private_rent": pdf.TENURE_STD == "Rented (private)"}
    for name, part in parts.items():
        rows = pdf[part]
        names, b, x, e, bread, factor = within(rows, EFFICIENCY if "gas" in name else "CO2_EMISSIONS_CURRENT", "POLICY_PERIOD", preset.POLICY_BASELINE)
        se = clustered(x, e, bread, factor, rows.LOCAL_AUTHORITY.to_numpy())
        for period in preset.POLICY_ORDER[1:]:
            i = names.index(f"POLICY_PERIOD={period}")
            assert (found[name, period]["coef"], found[name, period]["se"]) == pytest.approx((b[i], se[i]))
    for r in P.compare_effects(effects).collect():
        gas, other = (found[name, r["policy_period"]]["coef"] for name in ("gas", "non_gas"))
        assert tuple(r)[1:] == pytest.approx((gas, other, gas - other))


def test_robust_errors(features):
    df, pdf = features
    names, b, x, e, bread, factor = within(pdf, EFFICIENCY, "POLICY_PERIOD", preset.POLICY_BASELINE)
    se = np.sqrt(np.diag(factor * bread @ (x * (e * e)[:, None]).T @ x @ bread))
    for r in P.fixed_effects_robust(df).collect():
        i = names.index(f"POLICY_PERIOD={r['policy_period']}")
        assert (r["coef"], r["se"], r["t"]) == pytest.approx((b[i], se[i], b[i] / se[i]))


def exact_p(pdf, outcome, lead, baseline, term):
    """The share of all sign combinations whose refitted |t| reaches the observed one, with the term's effect held at zero."""
    names, b, x, e, bread, factor = within(pdf, outcome, lead, baseline)
    clusters, j = pdf.LOCAL_AUTHORITY.to_numpy(), names.index(term)
    y, others = x @ b + e, np.delete(x, j, 1)
    fitted = others @ np.linalg.lstsq(others, y, rcond=None)[0]
    t, hits, signs = b[j] / clustered(x, e, bread, factor, clusters)[j], 0, list(itertools.product((-1, 1), repeat=len(set(clusters))))
    place = np.unique(clusters, return_inverse=True)[1]
    for s in signs:
        drawn = fitted + np.array(s)[place] * (y - fitted)
        slopes = bread @ x.T @ drawn
        hits += abs(slopes[j] / clustered(x, drawn - x @ slopes, bread, factor, clusters)[j]) >= abs(t) * (1 - 1e-9)
    return t, hits / len(signs)


def test_bootstrap_is_close_to_all_sign_combinations(features):
    df, pdf = features
    studied = {(r["outcome"], r["year"]): r for r in P.event_study_bootstrap(df).collect()}
    assert len(studied) == 3 * 17
    grouped = {(r["subgroup"], r["policy_period"]): r for r in P.subgroup_bootstrap(df).collect()}
    assert len(grouped) == 4 * 4
    cases = [(studied[EFFICIENCY, y], pdf, EFFICIENCY, "YEAR", 2008, f"YEAR={y}") for y in (2009, 2017, 2025)]
    cases += [(grouped["owner", p], pdf[pdf.TENURE_STD == "Owner-occupied"], "CO2_EMISSIONS_CURRENT", "POLICY_PERIOD", preset.POLICY_BASELINE, f"POLICY_PERIOD={p}")
              for p in ("ECO2", "MEES")]
    for row, *model in cases:
        t, q = exact_p(*model)
        assert row["t"] == pytest.approx(t)
        assert abs(row["wcb_pval"] - q) <= 0.002 + 5 * math.sqrt(q * (1 - q) / 999)


def pooled(pdf):
    x = columns(pdf, preset.POOLED_CATEGORICALS, preset.POOLED_NUMERICS, "POLICY_PERIOD", preset.POLICY_BASELINE)
    return ["Intercept", *x], np.column_stack([np.ones(len(pdf)), *x.values()]), pdf[EFFICIENCY].to_numpy()


def test_pooled_fits(features):
    df, pdf = features
    names, x, y = pooled(pdf)
    places = sorted(pdf.LOCAL_AUTHORITY_LABEL.unique())[1:]
    wide = np.column_stack([x, *[(pdf.LOCAL_AUTHORITY_LABEL == p).to_numpy(float) for p in places]])
    bread = np.linalg.inv(wide.T @ wide)
    b = bread @ wide.T @ y
    n, k, g = len(y), wide.shape[1], len(places) + 1
    se = clustered(wide, y - wide @ b, bread, g / (g - 1) * (n - 1) / (n - k), pdf.LOCAL_AUTHORITY_LABEL.to_numpy())
    found = {r["term"]: r for r in P.ols_clustered(df).collect()}
    assert set(found) == set(names)
    for i, name in enumerate(names):
        assert (found[name]["coef"], found[name]["se"]) == pytest.approx((b[i], se[i]), rel=1e-5, abs=1e-7)

    bread = np.linalg.inv(x.T @ x)
    b = bread @ x.T @ y
    e = y - x @ b
    cov = bread @ (x * ((e / (1 - np.einsum("ij,jk,ik->i", x, bread, x))) ** 2)[:, None]).T @ x @ bread
    profile = df.limit(3)
    for r, p in zip(P.adjusted_predictions(df, profile).collect(), profile.toPandas().itertuples()):
        at = np.array([1.0] + [float(getattr(p, c) == v) if v else getattr(p, c) for c, _, v in (s.partition("=") for s in names[1:])])
        assert (r["pred_eff"], r["se"]) == pytest.approx((at @ b, math.sqrt(at @ cov @ at)))
    stats = P.ols_fit_stats(df)
    assert (stats["sse"], stats["r2"]) == pytest.approx((e @ e, 1 - e @ e / ((y - y.mean()) ** 2).sum()))


def test_random_slopes_find_a_maximum(features):
    from dwellstat.plans.analysis import _mixed_inputs
    df, pdf = features
    *_, gm = _mixed_inputs(df, slopes=True)
    fit = M.fit_random_slopes(gm)
    assert fit["converged"]
    rng = np.random.default_rng(2)
    lower = np.linalg.cholesky(fit["psi"] + 1e-10 * np.eye(len(fit["psi"])))
    for _ in range(30):
        near = lower + np.tril(rng.normal(0, 0.02, lower.shape))
        assert M.reml_loglik(gm, near @ near.T)[0] <= fit["loglik"] + 1e-3
    names, x, y = pooled(pdf)
    z = x[:, [names.index(fit["names"][i]) for i in gm.z_idx]]
    cov = fit["sigma2"] * np.eye(len(y))
    for g in pdf.LOCAL_AUTHORITY_LABEL.unique():
        at = np.flatnonzero(pdf.LOCAL_AUTHORITY_LABEL == g)
        cov[np.ix_(at, at)] += z[at] @ fit["re_cov"] @ z[at].T
    inverse = np.linalg.inv(cov)
    b = np.linalg.solve(x.T @ inverse @ x, x.T @ inverse @ y)
    order = [names.index(n) for n in fit["names"]]
    assert fit["beta"] == pytest.approx(b[order], rel=1e-4, abs=1e-5)
    for g, effects in zip(fit["groups"], fit["blups"]):
        at = np.flatnonzero(pdf.LOCAL_AUTHORITY_LABEL == g)
        assert effects == pytest.approx(fit["re_cov"] @ z[at].T @ (inverse @ (y - x @ b))[at], rel=1e-3, abs=1e-3)


def test_a_stuck_search_has_not_converged():
    assert not M._bfgs_max(lambda x: float(np.floor(x[0])) + x[0] * 1e-3 if x[0] < 0.5 else -9.0, np.array([0.4999999]), iters=3)[2]
    assert M._bfgs_max(lambda x: -float(x @ x), np.array([0.3, 2.0]))[2]


def test_tests_of_means(features):
    df, pdf = features
    r = H.welch_t_test(df).first()
    a, b = (pdf[pdf.MAIN_FUEL_STD == f][EFFICIENCY] for f in ("gas", "other"))
    va, vb = a.var() / len(a), b.var() / len(b)
    assert (r["t"], r["df"]) == pytest.approx(((a.mean() - b.mean()) / math.sqrt(va + vb), (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))))
    assert r["p"] == pytest.approx(math.erfc(abs(r["t"]) / math.sqrt(2)), abs=2e-3)  # nearly normal at this size
    for r in H.pearson_test(df).collect():
        assert r["r"] == pytest.approx(np.corrcoef(pdf[r["x"]], pdf[r["y"]])[0, 1])
    groups = [g for _, g in pdf.groupby("PROPERTY_TYPE")[EFFICIENCY]]
    within_ss = sum(((g - g.mean()) ** 2).sum() for g in groups)
    between = sum(len(g) * (g.mean() - pdf[EFFICIENCY].mean()) ** 2 for g in groups)
    r = H.anova_oneway(df, ["PROPERTY_TYPE"]).first()
    f = between / 2 / (within_ss / (len(pdf) - 3))
    assert (r["f"], r["p"]) == pytest.approx((f, (1 + 2 * f / (len(pdf) - 3)) ** (-(len(pdf) - 3) / 2)))  # closed form for two degrees
    pairs = H.tukey_hsd(df, ["MAIN_FUEL_STD"]).collect()
    assert len(pairs) == 1  # with two groups the test is a t test with pooled variance
    n, m = len(a), len(b)
    t = (b.mean() - a.mean()) / math.sqrt(((n - 1) * a.var() + (m - 1) * b.var()) / (n + m - 2) * (1 / n + 1 / m))
    assert pairs[0]["p_adj"] == pytest.approx(math.erfc(abs(t) / math.sqrt(2)), abs=2e-3)


def test_principal_components(spark):
    x = np.random.default_rng(3).normal(size=(12, 4)) @ np.diag([3, 2, 1, 0.5])
    x -= x.mean(0)
    df = spark.createDataFrame([(f"g{i}", *map(float, r)) for i, r in enumerate(x)], "g string, a double, b double, c double, d double")
    found = {r["g"]: (r["pc1"], r["pc2"]) for r in S.principal_components(df, "g", list("abcd")).collect()}
    u, s, _ = np.linalg.svd(x, full_matrices=False)
    got = np.array([found[f"g{i}"] for i in range(12)])
    assert np.abs(got) == pytest.approx(np.abs((u * s)[:, :2]))


def test_forward_fits_match_separate_ones(spark):
    rng = np.random.default_rng(9)
    n = 400
    pdf = pd.DataFrame({"YEAR": rng.choice([2010, 2011, 2013, 2014], n), **{c: rng.choice(list("abc"), n) for c in preset.LEARN_CATEGORICALS}, "LOG_FLOOR_AREA": rng.normal(4, 1, n)})
    pdf.loc[pdf.YEAR == 2010, "LOG_FLOOR_AREA"] = 4.0  # no spread in the first year
    pdf.loc[(pdf.YEAR < 2013) & (pdf.PROPERTY_TYPE == "c"), "PROPERTY_TYPE"] = "a"  # a level that comes up later
    pdf["y"] = 60 + 5 * (pdf.PROPERTY_TYPE == "c") + 2 * pdf.LOG_FLOOR_AREA + rng.normal(0, 1, n)
    found = {r["YEAR"]: r for r in forward_ridge(spark.createDataFrame(pdf), "y").collect()}
    assert sorted(found) == [2011, 2013, 2014]
    for year, r in found.items():
        past, now = pdf[pdf.YEAR < year], pdf[pdf.YEAR == year]
        mean, sd = past.LOG_FLOOR_AREA.mean(), past.LOG_FLOOR_AREA.std(ddof=0)
        slots = lambda d: np.column_stack([(d[c] == v).to_numpy(float) for c in preset.LEARN_CATEGORICALS for v in sorted(past[c].unique())]
                                          + [(d.LOG_FLOOR_AREA - mean) / sd if sd > 1e-9 else np.zeros(len(d))])
        x, y = slots(past), past.y.to_numpy()
        b = np.linalg.solve((x - x.mean(0)).T @ (x - x.mean(0)) + np.eye(x.shape[1]), (x - x.mean(0)).T @ (y - y.mean()))
        e = y.mean() + (slots(now) - x.mean(0)) @ b - now.y
        assert (r["n_train"], r["n_test"]) == (len(past), len(now))
        assert (r["rmse"], r["mae"], r["bias"]) == pytest.approx((np.sqrt((e ** 2).mean()), e.abs().mean(), e.mean()))
