"""Hypothesis tests whose statistics come from grouped moments computed in Spark.

Spark reduces the fact rows to a few numbers per group (count, mean,
variance, co-moments); the tests then run on that small table and tail
probabilities are added on the driver.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat.functions import distributions as D
from dwellstat.operators.summaries import top_categories

ANOVA_FACTORS = ["POLICY_PERIOD", "TENURE_STD", "AGE_BAND_STD", "PROPERTY_TYPE"]
TUKEY_FACTORS = ["POLICY_PERIOD", "TENURE_STD"]
OUTCOME = "CURRENT_ENERGY_EFFICIENCY"


def group_moments(df: DataFrame, factor: str, outcome: str = OUTCOME) -> list[dict]:
    """Count, mean and sum of squared deviations of the outcome per factor value."""
    rows = (df.where(F.col(factor).isNotNull() & F.col(outcome).isNotNull())
            .groupBy(factor)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(outcome).alias("mean"),
                 F.var_pop(outcome).alias("vp"))
            .collect())
    return sorted(({"level": r[factor], "n": int(r["n"]), "mean": float(r["mean"]),
                    "ss": float(r["vp"] or 0.0) * int(r["n"])} for r in rows),
                  key=lambda g: str(g["level"]))


def anova_from_moments(groups: list[dict]) -> dict:
    n = sum(g["n"] for g in groups)
    k = len(groups)
    grand = sum(g["n"] * g["mean"] for g in groups) / n if n else float("nan")
    ssb = sum(g["n"] * (g["mean"] - grand) ** 2 for g in groups)
    ssw = sum(g["ss"] for g in groups)
    dfb, dfw = k - 1, n - k
    f = (ssb / dfb) / (ssw / dfw) if dfb > 0 and dfw > 0 and ssw > 0 else float("nan")
    return {"ss_between": ssb, "ss_within": ssw, "df_between": dfb, "df_within": dfw, "f": f,
            "p": D.f_sf(f, dfb, dfw) if dfb > 0 and dfw > 0 else float("nan")}


def _factor_rows(features: DataFrame, factor: str, top_k_property: int = 5) -> DataFrame:
    if factor == "PROPERTY_TYPE":
        top = top_categories(features.where(F.col(OUTCOME).isNotNull()), factor, top_k_property)
        return features.where(F.col(factor).isin(top))
    return features


def anova_oneway(features: DataFrame, factors: Sequence[str] = ANOVA_FACTORS,
                 outcome: str = OUTCOME) -> DataFrame:
    """One-way ANOVA of the outcome across each factor."""
    out = []
    for fac in factors:
        a = anova_from_moments(group_moments(_factor_rows(features, fac), fac, outcome))
        out.append((fac, a["ss_between"], a["ss_within"], int(a["df_between"]),
                    int(a["df_within"]), _nan_none(a["f"]), _nan_none(a["p"])))
    return features.sparkSession.createDataFrame(
        out, "factor string, ss_between double, ss_within double, df_between int, "
             "df_within bigint, f double, p double")


def anova_effect_sizes(features: DataFrame, factors: Sequence[str] = ANOVA_FACTORS,
                       outcome: str = OUTCOME) -> DataFrame:
    """Eta squared and omega squared of each one-way ANOVA."""
    out = []
    for fac in factors:
        a = anova_from_moments(group_moments(_factor_rows(features, fac), fac, outcome))
        tot = a["ss_between"] + a["ss_within"]
        msw = a["ss_within"] / a["df_within"] if a["df_within"] > 0 else float("nan")
        eta = a["ss_between"] / tot if tot > 0 else float("nan")
        omega = (a["ss_between"] - a["df_between"] * msw) / (tot + msw) if tot + msw > 0 else float("nan")
        out.append((fac, _nan_none(eta), _nan_none(omega)))
    return features.sparkSession.createDataFrame(out, "factor string, eta_sq double, omega_sq double")


def tukey_hsd(features: DataFrame, factors: Sequence[str] = TUKEY_FACTORS,
              outcome: str = OUTCOME, alpha: float = 0.05) -> DataFrame:
    """Tukey-Kramer pairwise comparisons with family-wise error control."""
    out = []
    for fac in factors:
        groups = group_moments(features, fac, outcome)
        a = anova_from_moments(groups)
        k, dfw = len(groups), a["df_within"]
        if k < 2 or dfw <= 0:
            continue
        msw = a["ss_within"] / dfw
        qcrit = D.studentized_range_ppf(1 - alpha, k, dfw)
        for g1, g2 in itertools.combinations(groups, 2):
            diff = g2["mean"] - g1["mean"]
            se = math.sqrt(msw / 2.0 * (1.0 / g1["n"] + 1.0 / g2["n"]))
            q = abs(diff) / se if se > 0 else float("inf")
            p = D.studentized_range_sf(q, k, dfw) if math.isfinite(q) else 0.0
            out.append((fac, str(g1["level"]), str(g2["level"]), diff, min(1.0, p),
                        diff - qcrit * se, diff + qcrit * se, bool(p < alpha)))
    return features.sparkSession.createDataFrame(
        out, "factor string, group1 string, group2 string, meandiff double, p_adj double, "
             "lower double, upper double, reject boolean")


def two_group_moments(df: DataFrame, group_col: str, a: str, b: str,
                      value: str = OUTCOME) -> dict:
    g, v = F.col(group_col), F.col(value)
    row = df.where(v.isNotNull()).agg(
        F.count_if(g == a).alias("n_a"), F.avg(F.when(g == a, v)).alias("mean_a"),
        F.stddev_samp(F.when(g == a, v)).alias("sd_a"),
        F.count_if(g == b).alias("n_b"), F.avg(F.when(g == b, v)).alias("mean_b"),
        F.stddev_samp(F.when(g == b, v)).alias("sd_b")).first()
    return row.asDict()


def welch_t_test(features: DataFrame, group_col: str = "MAIN_FUEL_STD", a: str = "gas",
                 b: str = "other", value: str = OUTCOME) -> DataFrame:
    """Welch's unequal-variance t test of two groups' means."""
    m = two_group_moments(features, group_col, a, b, value)
    na, nb = m["n_a"], m["n_b"]
    t = df = p = None
    if na >= 2 and nb >= 2 and m["sd_a"] is not None and m["sd_b"] is not None:
        va, vb = m["sd_a"] ** 2 / na, m["sd_b"] ** 2 / nb
        if va + vb > 0:
            t = (m["mean_a"] - m["mean_b"]) / math.sqrt(va + vb)
            df = (va + vb) ** 2 / (va ** 2 / (na - 1) + vb ** 2 / (nb - 1))
            p = D.t_two_sided(t, df)
    return features.sparkSession.createDataFrame(
        [(int(na), m["mean_a"], m["sd_a"], int(nb), m["mean_b"], m["sd_b"], t, df, p)],
        "n_a bigint, mean_a double, sd_a double, n_b bigint, mean_b double, sd_b double, "
        "t double, df double, p double")


def cohens_d(features: DataFrame, group_col: str = "MAIN_FUEL_STD", a: str = "gas",
             b: str = "other", value: str = OUTCOME) -> DataFrame:
    """Mean difference over the pooled sample standard deviation."""
    m = two_group_moments(features, group_col, a, b, value)
    na, nb = m["n_a"], m["n_b"]
    d = None
    if na >= 2 and nb >= 2:
        sp = math.sqrt(((na - 1) * m["sd_a"] ** 2 + (nb - 1) * m["sd_b"] ** 2) / (na + nb - 2))
        d = (m["mean_a"] - m["mean_b"]) / sp if sp > 0 else None
    return features.sparkSession.createDataFrame([(d,)], "d double")


PEARSON_PAIRS = [("NUMBER_HABITABLE_ROOMS", OUTCOME), ("TOTAL_FLOOR_AREA", OUTCOME)]


def pearson_test(features: DataFrame, pairs=PEARSON_PAIRS) -> DataFrame:
    """Pearson correlation of each pair on complete rows, with a two-sided t-test p-value."""
    aggs = []
    for i, (x, y) in enumerate(pairs):
        aggs += [F.regr_count(y, x).alias(f"n{i}"), F.corr(x, y).alias(f"r{i}"),
                 F.regr_sxx(y, x).alias(f"sxx{i}"), F.regr_syy(y, x).alias(f"syy{i}")]
    row = features.agg(*aggs).first()
    out = []
    for i, (x, y) in enumerate(pairs):
        n = int(row[f"n{i}"] or 0)
        r = row[f"r{i}"] if (n >= 2 and (row[f"sxx{i}"] or 0) > 0 and (row[f"syy{i}"] or 0) > 0) else None
        p = None
        if r is not None:
            r = max(-1.0, min(1.0, r))
            if abs(r) >= 1.0:
                p = 0.0
            elif n > 2:
                p = D.t_two_sided(r * math.sqrt((n - 2) / (1 - r * r)), n - 2)
        out.append((x, y, n, r, p))
    return features.sparkSession.createDataFrame(out, "x string, y string, n bigint, r double, p double")


def _nan_none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)
