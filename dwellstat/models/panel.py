"""Policy-effect models: within-authority fixed effects, event studies, subgroups,
robust and pooled least squares, adjusted predictions and fit comparison.

Each model is a design (column lists and baselines) plus one grouped moment
table; the fits are solved on the driver from k x k matrices.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat import preset
from dwellstat.models import linear as L
from dwellstat.models.moments import Design, MomentTable, Term, categorical, moment_table

PANEL_REQUIRED = [preset.PANEL_ENTITY, "YEAR"] + preset.PANEL_CATEGORICALS + preset.PANEL_NUMERICS
POOLED_REQUIRED = (["CURRENT_ENERGY_EFFICIENCY", "POLICY_PERIOD"] + preset.POOLED_CATEGORICALS
                   + preset.POOLED_NUMERICS + [preset.POOLED_GROUP])


def with_binary_outcome(features: DataFrame) -> DataFrame:
    if "BELOW_C_INT" in features.columns:
        return features
    return features.withColumn("BELOW_C_INT", F.col("BELOW_C").cast("int"))


def panel_rows(features: DataFrame, require_period: bool = True) -> DataFrame:
    """Rows complete in the entity, year and every control; optionally a non-null period."""
    req = PANEL_REQUIRED + (["POLICY_PERIOD"] if require_period else [])
    return with_binary_outcome(features).na.drop(subset=req)


def period_term(rows: DataFrame) -> Term:
    present = set(v for v in (r[0] for r in rows.select("POLICY_PERIOD").distinct().collect()) if v)
    levels = [p for p in preset.POLICY_ORDER if p in present and p != preset.POLICY_BASELINE]
    return Term("POLICY_PERIOD", levels, preset.POLICY_BASELINE)


def year_term(rows: DataFrame, baseline: int) -> Term:
    years = sorted(r[0] for r in rows.select("YEAR").distinct().collect() if r[0] is not None)
    return Term("YEAR", [y for y in years if y != baseline], baseline)


def control_terms(rows: DataFrame) -> list[Term]:
    return ([categorical(rows, c) for c in preset.PANEL_CATEGORICALS]
            + [Term(c) for c in preset.PANEL_NUMERICS])


def _shared_rows_ok(rows: DataFrame, outcomes: Sequence[str]) -> bool:
    row = rows.agg(*[F.count_if(F.col(o).isNull()).alias(o) for o in outcomes]).first()
    return all((row[o] or 0) == 0 for o in outcomes)


def fit_within(rows: DataFrame, lead: Term, outcomes: Sequence[str],
               entity: str = preset.PANEL_ENTITY) -> dict:
    """Fixed-effects fits of several outcomes on the lead term plus the controls.

    When no outcome has nulls the outcomes share one moment table (one pass
    over the rows); otherwise each outcome gets its own complete rows.
    """
    terms = [lead] + control_terms(rows)
    out = {}
    if _shared_rows_ok(rows, outcomes):
        design = Design(terms, list(outcomes))
        mt = moment_table(rows, design, entity)
        for i, o in enumerate(outcomes):
            out[o] = (design, mt, design.k + i)
    else:
        for o in outcomes:
            r = rows.where(F.col(o).isNotNull())
            design = Design([lead] + control_terms(r), [o])
            out[o] = (design, moment_table(r, design, entity), design.k)
    return out


def policy_effects(features: DataFrame, outcomes: Sequence[str] = preset.PANEL_OUTCOMES,
                   draws: int = 999, seed: int = preset.SEED, bootstrap: str = "null") -> DataFrame:
    """Within-authority period effects with clustered and wild-cluster-bootstrap inference."""
    rows = panel_rows(features)
    lead = period_term(rows)
    out = []
    for o, (design, mt, y) in fit_within(rows, lead, outcomes).items():
        fit, state = L.within_fit(mt, range(design.k), y)
        wcb = L.wild_cluster_bootstrap(fit, state, lead.names, draws, seed, bootstrap) if draws else {}
        for r in L.inference_rows(fit, fit.n - fit.k):
            if r["term"] in lead.names:
                level = r["term"].split("=", 1)[1]
                out.append((o, level, r["coef"], r["se"], r["p"], r["lower_95"], r["upper_95"],
                            wcb.get(r["term"])))
    return features.sparkSession.createDataFrame(
        out, "outcome string, policy_period string, coef double, se double, clustered_pval double, "
             "lower_95 double, upper_95 double, wcb_pval double")


def event_study(features: DataFrame, outcomes: Sequence[str] = preset.PANEL_OUTCOMES,
                baseline_year: int = 2008) -> DataFrame:
    """Year-by-year within-authority effects relative to a baseline year (which gets zeros)."""
    rows = panel_rows(features, require_period=False)
    lead = year_term(rows, baseline_year)
    out = []
    for o, (design, mt, y) in fit_within(rows, lead, outcomes).items():
        fit, _ = L.within_fit(mt, range(design.k), y)
        out.append((o, int(baseline_year), 0.0, 0.0, 0.0, 0.0))
        for r in L.inference_rows(fit, fit.n - fit.k):
            if r["term"] in lead.names:
                yr = int(r["term"].split("=", 1)[1])
                out.append((o, yr, r["coef"], r["se"], r["lower_95"], r["upper_95"]))
    df = features.sparkSession.createDataFrame(
        out, "outcome string, year int, coef double, se double, lower_95 double, upper_95 double")
    return df.orderBy("outcome", "year")


def bootstrapped_rows(mt: MomentTable, k: int, outcome: int, lead: Term, draws: int, seed: int) -> list[tuple]:
    """(level, coef, t, wild-cluster-bootstrap p-value) of each lead term that the model keeps, all from one moment table."""
    fit, state = L.within_fit(mt, range(k), outcome)
    p = L.wild_cluster_bootstrap(fit, state, lead.names, draws, seed)
    return [(name.split("=", 1)[1], float(b), float(b / s), p[name]) for name, b, s in zip(fit.names, fit.beta, fit.se()) if name in p]


def event_study_bootstrap(features: DataFrame, outcomes: Sequence[str] = preset.PANEL_OUTCOMES, baseline_year: int = 2008,
                          draws: int = 999, seed: int = preset.SEED) -> DataFrame:
    """Year effects of the event study with wild-cluster-bootstrap p-values, each under its own null."""
    rows = panel_rows(features, require_period=False)
    lead = year_term(rows, baseline_year)
    out = [(o, int(year), *figures) for o, (design, mt, y) in fit_within(rows, lead, outcomes).items()
           for year, *figures in bootstrapped_rows(mt, design.k, y, lead, draws, seed)]
    return features.sparkSession.createDataFrame(out, "outcome string, year int, coef double, t double, wcb_pval double").orderBy("outcome", "year")


def subgroup_bootstrap(features: DataFrame, subgroups=None, draws: int = 999, seed: int = preset.SEED) -> DataFrame:
    """Period effects of each subgroup with wild-cluster-bootstrap p-values from its own rows."""
    rows = panel_rows(features)
    out = []
    for name, condition, outcome in subgroups or SUBGROUPS:
        part = rows.where(F.expr(condition) & F.col(outcome).isNotNull())
        lead = period_term(part)
        design = Design([lead, *control_terms(part)], [outcome])
        mt = moment_table(part, design, preset.PANEL_ENTITY)
        if mt.total_n:
            out += [(name, outcome, *figures) for figures in bootstrapped_rows(mt, design.k, design.k, lead, draws, seed)]
    return features.sparkSession.createDataFrame(
        out, "subgroup string, outcome string, policy_period string, coef double, t double, wcb_pval double")


SUBGROUPS = [
    ("gas", "HAS_MAINS_GAS", "CURRENT_ENERGY_EFFICIENCY"),
    ("non_gas", "NOT HAS_MAINS_GAS", "CURRENT_ENERGY_EFFICIENCY"),
    ("owner", "TENURE_STD = 'Owner-occupied'", "CO2_EMISSIONS_CURRENT"),
    ("private_rent", "TENURE_STD = 'Rented (private)'", "CO2_EMISSIONS_CURRENT"),
]


def subgroup_effects(features: DataFrame, subgroups=None) -> DataFrame:
    """Period effects fitted separately on subsets of the model rows.

    Each subset is a SQL condition on the model rows; terms constant within a
    subset (tenure in the tenure subsets) drop out by the rank check.
    """
    subgroups = subgroups or SUBGROUPS
    rows = panel_rows(features)
    out = []
    for name, cond, outcome in subgroups:
        sub = rows.where(F.expr(cond) & F.col(outcome).isNotNull())
        lead = period_term(sub)
        design = Design([lead] + control_terms(sub), [outcome])
        mt = moment_table(sub, design, preset.PANEL_ENTITY)
        if mt.total_n == 0:
            continue
        fit, _ = L.within_fit(mt, range(design.k), design.k)
        for r in L.inference_rows(fit, fit.n - fit.k):
            if r["term"] in lead.names:
                out.append((name, outcome, r["term"].split("=", 1)[1], r["coef"], r["se"], r["p"],
                            r["lower_95"], r["upper_95"]))
    return features.sparkSession.createDataFrame(
        out, "subgroup string, outcome string, policy_period string, coef double, se double, "
             "clustered_pval double, lower_95 double, upper_95 double")


def compare_effects(effects: DataFrame, a: str = "gas", b: str = "non_gas") -> DataFrame:
    """Two subgroups' period effects side by side (inner join on period)."""
    ea = effects.where(F.col("subgroup") == a).select("policy_period", F.col("coef").alias("coef_a"))
    eb = effects.where(F.col("subgroup") == b).select("policy_period", F.col("coef").alias("coef_b"))
    from dwellstat.functions import recode as R
    return (ea.join(eb, "policy_period", "inner")
            .select("policy_period", "coef_a", "coef_b", (F.col("coef_a") - F.col("coef_b")).alias("diff"))
            .orderBy(R.level_rank("policy_period", preset.POLICY_ORDER)))


def fixed_effects_robust(features: DataFrame, outcome: str = "CURRENT_ENERGY_EFFICIENCY") -> DataFrame:
    """Within-authority period effects with heteroskedasticity-robust errors (one extra row pass)."""
    rows = panel_rows(features).where(F.col(outcome).isNotNull())
    lead = period_term(rows)
    design = Design([lead] + control_terms(rows), [outcome])
    mt = moment_table(rows, design, preset.PANEL_ENTITY)
    fit, _ = L.within_fit(mt, range(design.k), design.k)
    meat, _ = L.row_meat(rows, design, fit, range(design.k), design.k, "robust",
                         preset.PANEL_ENTITY, mt)
    fit.cov = fit.n / (fit.n - fit.k) * fit.bread @ meat @ fit.bread
    out = []
    for r in L.inference_rows(fit, fit.n - fit.k):
        if r["term"] in lead.names:
            out.append((r["term"].split("=", 1)[1], r["coef"], r["se"], r["stat"], r["p"],
                        r["lower_95"], r["upper_95"]))
    return features.sparkSession.createDataFrame(
        out, "policy_period string, coef double, se double, t double, p double, lower_95 double, "
             "upper_95 double")


def pooled_rows(features: DataFrame) -> DataFrame:
    return features.na.drop(subset=POOLED_REQUIRED)


def pooled_design(rows: DataFrame) -> Design:
    terms = [period_term(rows)] + [categorical(rows, c) for c in preset.POOLED_CATEGORICALS]
    terms += [Term(c) for c in preset.POOLED_NUMERICS]
    return Design(terms, ["CURRENT_ENERGY_EFFICIENCY"])


Z95 = 1.959964


def ols_hc3_fit(features: DataFrame):
    """Pooled OLS with HC3 covariance; returns (rows, design, fit)."""
    rows = pooled_rows(features)
    design = pooled_design(rows)
    mt = moment_table(rows, design, None)
    fit = L.pooled_fit(mt, range(design.k), design.k)
    meat, sse = L.row_meat(rows, design, fit, range(design.k), design.k, "hc3")
    fit.cov = fit.bread @ meat @ fit.bread
    return rows, design, fit, mt, sse


def _term_rows(fit: L.Fit) -> list[tuple]:
    out = []
    for r in L.inference_rows(fit, None, Z95):
        out.append((r["term"], r["coef"], r["se"], r["stat"], r["p"], r["lower_95"], r["upper_95"]))
    return out


TERM_SCHEMA = ("term string, coef double, se double, z double, p double, lower_95 double, "
               "upper_95 double")


def ols_hc3(features: DataFrame) -> DataFrame:
    """Pooled least squares of efficiency with HC3 standard errors, normal inference."""
    _, _, fit, _, _ = ols_hc3_fit(features)
    return features.sparkSession.createDataFrame(_term_rows(fit), TERM_SCHEMA)


def ols_clustered(features: DataFrame) -> DataFrame:
    """Least squares with one indicator per authority and errors clustered by authority.

    The indicators are swept out, so their number does not matter. The intercept is that of the first authority in
    text order. As residuals sum to zero within each authority, its error comes from the slopes alone.
    """
    rows = pooled_rows(features)
    design = pooled_design(rows)
    mt = moment_table(rows, design, preset.POOLED_GROUP)
    if not mt.total_n:
        return features.sparkSession.createDataFrame([], TERM_SCHEMA)
    slopes, _ = L.within_fit(mt, range(design.k), design.k, "none")
    groups, n, k = len(mt.groups), slopes.n, len(slopes.kept) + len(mt.groups)
    first = mt.s[0] / mt.n[0] + mt.shift
    level = np.vstack([-first[slopes.kept], np.eye(len(slopes.kept))])
    beta = np.concatenate([[first[design.k] - first[slopes.kept] @ slopes.beta], slopes.beta])
    factor = groups / (groups - 1) * (n - 1) / (n - k) if groups > 1 else float("nan")
    fit = L.Fit(["Intercept", *slopes.names], beta, factor * level @ slopes.cov @ level.T, n, k, slopes.bread, slopes.kept)
    return features.sparkSession.createDataFrame(_term_rows(fit), TERM_SCHEMA)


def adjusted_predictions(features: DataFrame, profile: DataFrame) -> DataFrame:
    """x'b and sqrt(x'Vx) of the HC3 model at each profile row (one row per period)."""
    _, design, fit, _, _ = ols_hc3_fit(features)
    out = []
    for p in profile.collect():
        x = []
        ok = True
        for t in design.terms:
            if t.levels is None:
                x.append(float(p[t.column]))
            else:
                v = p[t.column]
                if v != t.baseline and v not in t.levels:
                    ok = False
                x += [1.0 if v == lv else 0.0 for lv in t.levels]
        if not ok:
            continue
        full = np.array([1.0] + x)
        xv = full[fit.kept]
        pred = float(xv @ fit.beta)
        se = float(math.sqrt(max(xv @ fit.cov @ xv, 0.0)))
        out.append((p["POLICY_PERIOD"], pred, se, pred - Z95 * se, pred + Z95 * se))
    return features.sparkSession.createDataFrame(
        out, "POLICY_PERIOD string, pred_eff double, se double, lower_95 double, upper_95 double")


def ols_fit_stats(features: DataFrame) -> dict:
    """n, SSE, R2, AIC and BIC of the pooled model from its moments."""
    rows, design, fit, mt, sse = ols_hc3_fit(features)
    n = fit.n
    y = design.k
    s_raw, m_raw = L._unshift(mt)
    sy, syy = s_raw[:, y].sum(), m_raw[:, y, y].sum()
    sst = syy - sy * sy / n
    k = fit.k + 1
    loglik = -n / 2.0 * (math.log(2 * math.pi) + math.log(sse / n) + 1.0)
    return {"n": n, "sse": sse, "r2": 1 - sse / sst, "aic": 2 * k - 2 * loglik,
            "bic": k * math.log(n) - 2 * loglik}
