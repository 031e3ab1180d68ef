"""Statistical jobs over a data folder: hypothesis tests, panel and mixed models, segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellstat import preset
from dwellstat.models import absorbed
from dwellstat.models import hypothesis as H
from dwellstat.models import mixed as M
from dwellstat.models import panel as P
from dwellstat.models import segments as S
from dwellstat.models.moments import moment_table
from dwellstat.operators import summaries
from dwellstat.operators.dwellings import DWELLING
from dwellstat.plans import outputs
from dwellstat.plans.stages import feature_rows

Z_COLUMNS = [f"z_{i + 1}" for i in range(len(preset.POLICY_ORDER))]


def anova_oneway(spark: SparkSession, folder: str) -> DataFrame:
    return H.anova_oneway(feature_rows(spark, folder))


def anova_effect_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return H.anova_effect_sizes(feature_rows(spark, folder))


def tukey_hsd(spark: SparkSession, folder: str) -> DataFrame:
    return H.tukey_hsd(feature_rows(spark, folder))


def welch_gas_vs_other(spark: SparkSession, folder: str) -> DataFrame:
    return H.welch_t_test(feature_rows(spark, folder))


def cohens_d(spark: SparkSession, folder: str) -> DataFrame:
    return H.cohens_d(feature_rows(spark, folder))


def pearson_test(spark: SparkSession, folder: str) -> DataFrame:
    return H.pearson_test(feature_rows(spark, folder))


def _written_by(effects: DataFrame, folder: str, name: str, parts: dict[str, str], kind: str | None = None) -> DataFrame:
    """The effects, after writing the rows that meet each condition as a CSV table of their own."""
    effects = effects.cache()
    for part, condition in parts.items():
        outputs.written(effects.where(condition), folder, f"{name}_{part}", "csv", kind, one_file=True)
    return effects


def _by_outcome() -> dict[str, str]:
    return {o: f"outcome = '{o}'" for o in preset.PANEL_OUTCOMES}


def policy_effects_fe(spark: SparkSession, folder: str) -> DataFrame:
    """Period effects of the three outcomes, each also written and registered as a table."""
    return _written_by(P.policy_effects(feature_rows(spark, folder)), folder, "policy_effects", _by_outcome(), "table")


def event_study_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Year effects of the three outcomes, each also written as a table."""
    return _written_by(P.event_study(feature_rows(spark, folder)), folder, "event_study", _by_outcome())


def subgroup_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Period effects of the subgroups; each pair is also written as a table."""
    pairs = {"gas": "subgroup in ('gas', 'non_gas')", "tenure": "subgroup in ('owner', 'private_rent')"}
    return _written_by(P.subgroup_effects(feature_rows(spark, folder)), folder, "subgroup_effects", pairs)


def event_study_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    return P.event_study_bootstrap(feature_rows(spark, folder))


def subgroup_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    return P.subgroup_bootstrap(feature_rows(spark, folder))


def dwelling_policy_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Period effects of the three outcomes within the same dwelling."""
    effects = absorbed.group_policy_effects(feature_rows(spark, folder, [DWELLING]), DWELLING)
    return effects.withColumnRenamed("n_groups", "n_dwellings")


def rental_standard_did(spark: SparkSession, folder: str) -> DataFrame:
    """Changes since 2017 in the gap between privately rented and owned homes, for gas and other homes."""
    return absorbed.tenure_gap_changes(feature_rows(spark, folder))


def compare_gas_effects(spark: SparkSession, folder: str) -> DataFrame:
    return P.compare_effects(P.subgroup_effects(feature_rows(spark, folder)))


def fixed_effects_robust(spark: SparkSession, folder: str) -> DataFrame:
    return P.fixed_effects_robust(feature_rows(spark, folder))


def ols_hc3(spark: SparkSession, folder: str) -> DataFrame:
    return P.ols_hc3(feature_rows(spark, folder))


def ols_clustered_authority(spark: SparkSession, folder: str) -> DataFrame:
    return P.ols_clustered(feature_rows(spark, folder))


def adjusted_period_predictions(spark: SparkSession, folder: str) -> DataFrame:
    f = feature_rows(spark, folder)
    return P.adjusted_predictions(f, summaries.typical_profile(f))


def _mixed_inputs(features: DataFrame, slopes: bool):
    rows = P.pooled_rows(features)
    design = P.pooled_design(rows)
    mt = moment_table(rows, design, preset.POOLED_GROUP)
    x_idx = list(range(design.k))
    z_idx = [0]
    if slopes:
        lead = design.terms[0]
        z_idx += [1 + design.names.index(nm) for nm in lead.names]
    gm = M.group_moments_with_intercept(mt, x_idx, design.k, z_idx)
    return rows, design, mt, gm


def mixed_random_intercept_fit(features: DataFrame):
    rows, design, mt, gm = _mixed_inputs(features, slopes=False)
    return gm, M.fit_random_intercept(gm)


def mixed_random_intercept(spark: SparkSession, folder: str) -> DataFrame:
    """Random-intercept REML fit: fixed terms with se, then group variance and scale."""
    _, res = mixed_random_intercept_fit(feature_rows(spark, folder))
    out = [(nm, float(b), float(s)) for nm, b, s in zip(res["names"], res["beta"], res["se"])]
    out += [("group_var", float(res["re_cov"][0, 0]), None), ("scale", res["sigma2"], None)]
    return spark.createDataFrame(out, "term string, coef double, se double")


def mixed_random_slopes_fit(features: DataFrame):
    rows, design, mt, gm = _mixed_inputs(features, slopes=True)
    return gm, M.fit_random_slopes(gm)


def _re_names(gm: M.GroupMoments) -> list[str]:
    return ["Intercept"] + [gm.names[i] for i in gm.z_idx[1:]]


def mixed_random_slopes(spark: SparkSession, folder: str) -> DataFrame:
    """Random intercept and period slopes by REML: fixed terms, then the random-effect covariance."""
    gm, res = mixed_random_slopes_fit(feature_rows(spark, folder))
    rows = [("fixed", nm, None, float(b), float(s)) for nm, b, s in zip(res["names"], res["beta"], res["se"])]
    re = _re_names(gm)
    cov = res["re_cov"]
    for i in range(len(re)):
        for j in range(i + 1):
            rows.append(("random_cov", re[i], re[j], float(cov[i, j]), None))
    rows.append(("scale", "residual", None, res["sigma2"], None))
    rows.append(("fit", "reml_loglik", None, res["loglik"], None))
    rows.append(("fit", "converged", None, 1.0 if res["converged"] else 0.0, None))
    return spark.createDataFrame(rows, "part string, term string, term2 string, value double, se double")


def random_effects_blups(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted random intercept and period slopes per authority (one column per effect)."""
    gm, res = mixed_random_slopes_fit(feature_rows(spark, folder))
    return _blup_frame(spark, gm, res)


def _blup_frame(spark, gm, res) -> DataFrame:
    names = ["re_intercept"] + [f"re_{n.split('=', 1)[1]}" for n in _re_names(gm)[1:]]
    rows = [(g, *[float(v) for v in b]) for g, b in zip(res["groups"], res["blups"])]
    schema = f"{preset.POOLED_GROUP} string, " + ", ".join(f"`{n}` double" for n in names)
    return spark.createDataFrame(rows, schema).orderBy(preset.POOLED_GROUP)


def compare_fits(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled OLS against the random-intercept model on the same rows."""
    f = feature_rows(spark, folder)
    ols = P.ols_fit_stats(f)
    gm, res = mixed_random_intercept_fit(f)
    n = int(gm.n.sum())
    sy, syy = gm.xty[:, 0].sum(), gm.yty.sum()
    sst = syy - sy * sy / n
    sse = M.mixed_sse(gm, res)
    return spark.createDataFrame(
        [("ols", int(ols["n"]), float(ols["sse"]), float(ols["r2"]), float(ols["aic"]),
          float(ols["bic"])),
         ("mixed", n, float(sse), float(1 - sse / sst), None, None)],
        "model string, n bigint, sse double, r2 double, aic double, bic double")


def _z_table(features: DataFrame) -> DataFrame:
    prof = S.period_profiles(features)
    return S.standardise(prof, preset.POOLED_GROUP, [f"v_{i + 1}" for i in range(len(preset.POLICY_ORDER))])


def standardise_authority_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return _z_table(feature_rows(spark, folder))


def pca_authority_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return S.principal_components(_z_table(feature_rows(spark, folder)), preset.POOLED_GROUP, Z_COLUMNS)


def kmeans_authority_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return S.kmeans(_z_table(feature_rows(spark, folder)).cache(), preset.POOLED_GROUP, Z_COLUMNS)


def silhouette_scores(spark: SparkSession, folder: str) -> DataFrame:
    z = _z_table(feature_rows(spark, folder)).cache()
    labels = S.kmeans(z, preset.POOLED_GROUP, Z_COLUMNS)
    return S.silhouettes(z, labels, preset.POOLED_GROUP, Z_COLUMNS)


def authority_response_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Authorities by predicted policy response: BLUPs, their z-scores, two components, cluster.

    The random-slope model gives each authority an intercept and period
    slopes; those are standardised, projected on two principal components,
    and the component scores are clustered into three groups.
    """
    gm, res = mixed_random_slopes_fit(feature_rows(spark, folder))
    blups = _blup_frame(spark, gm, res).cache()
    re_cols = [c for c in blups.columns if c != preset.POOLED_GROUP]
    z = S.standardise(blups, preset.POOLED_GROUP, re_cols)
    zc = [f"z_{i + 1}" for i in range(len(re_cols))]
    pcs = S.principal_components(z, preset.POOLED_GROUP, zc).cache()
    clusters = S.kmeans(pcs, preset.POOLED_GROUP, ["pc1", "pc2"])
    return (blups.join(pcs.select(preset.POOLED_GROUP, "pc1", "pc2"), preset.POOLED_GROUP)
            .join(clusters, preset.POOLED_GROUP).orderBy(preset.POOLED_GROUP))
