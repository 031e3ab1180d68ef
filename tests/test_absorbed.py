"""Models with swept-out group intercepts against dense fits, on invented rows."""

import numpy as np
import pandas as pd
import pytest

from dwellstat import preset
from dwellstat.models import absorbed
from dwellstat.models import linear as L
from dwellstat.models.moments import Design, Term

PERIOD = {y: label for label, low, high in preset.POLICY_PERIODS for y in range(low, high + 1)}
EFFICIENCY = "CURRENT_ENERGY_EFFICIENCY"


@pytest.fixture(scope="module")
def features(spark):
    rng = np.random.default_rng(8)
    n = 1500
    pdf = pd.DataFrame({"home": rng.integers(0, 500, n), "YEAR": rng.integers(2010, 2025, n),
                        "PROPERTY_TYPE": rng.choice(["Flat", "House"], n), "MAIN_FUEL_STD": rng.choice(["gas", "other"], n),
                        "TENURE_STD": rng.choice(["Owner-occupied", "Rented (private)", "Unknown"], n), "LOG_FLOOR_AREA": rng.normal(4.4, 0.4, n),
                        "NEW_BUILD_SHARE": rng.random(n), "HAS_MAINS_GAS": rng.random(n) < 0.6})
    pdf.loc[:399, "home"] = 7  # one reference that very many rows share
    pdf["AGE_BAND_STD"] = np.where(pdf.home % 2, "A", "B")  # never varies within a home
    pdf["LOCAL_AUTHORITY"] = "E" + ((pdf.home + (rng.random(n) < 0.1)) % 9).astype(str)  # some homes lie in two authorities
    pdf["POLICY_PERIOD"] = pdf.YEAR.map(PERIOD)
    pdf[EFFICIENCY] = 50 + 0.4 * (pdf.YEAR - 2010) + pdf.home % 30 + 3 * (pdf.PROPERTY_TYPE == "Flat") + rng.normal(0, 5, n)
    pdf["CO2_EMISSIONS_CURRENT"] = 6 - 0.1 * (pdf.YEAR - 2010) + rng.normal(0, 1, n)
    pdf["BELOW_C"] = pdf[EFFICIENCY] < 66
    return spark.createDataFrame(pdf.astype({"home": str})).repartition(5).cache(), pdf


def dense(columns, y, groups, clusters):
    """{name: (slope, clustered error)} after taking group means out, without dependent columns."""
    centre = lambda v: v - pd.Series(v).groupby(np.asarray(groups)).transform("mean").to_numpy()
    names, x = [], np.zeros((len(y), 0))
    for name, v in columns.items():
        more = np.column_stack([x, centre(np.asarray(v, float))])
        if np.linalg.matrix_rank(more, tol=1e-6) > x.shape[1]:
            names, x = [*names, name], more
    y = centre(np.asarray(y, float))
    bread = np.linalg.inv(x.T @ x)
    slopes = bread @ x.T @ y
    e = y - x @ slopes
    sums = np.stack([x[clusters == g].T @ e[clusters == g] for g in np.unique(clusters)])
    errors = np.sqrt(np.diag(len(y) / (len(y) - len(names) - 1) * bread @ sums.T @ sums @ bread))
    return dict(zip(names, zip(slopes, errors)))


def indicators(pdf, column, baseline=None):
    levels = sorted(pdf[column].unique())
    return {f"{column}={v}": pdf[column] == v for v in levels if v != (levels[0] if baseline is None else baseline)}


def test_period_effects_within_homes(features):
    df, pdf = features
    columns = {f"POLICY_PERIOD={p}": pdf.POLICY_PERIOD == p for p in preset.POLICY_ORDER if p in set(pdf.POLICY_PERIOD) and p != preset.POLICY_BASELINE}
    for c in preset.PANEL_CATEGORICALS:
        columns |= indicators(pdf, c)
    columns |= {c: pdf[c] for c in preset.PANEL_NUMERICS}
    found = absorbed.group_policy_effects(df, "home").collect()
    homes = int((pdf.home.value_counts() > 1).sum())
    for outcome in preset.PANEL_OUTCOMES:
        y = pdf.BELOW_C if outcome == "BELOW_C_INT" else pdf[outcome]
        expected = dense(columns, y, pdf.home, pdf.LOCAL_AUTHORITY)
        rows = {f"POLICY_PERIOD={r['policy_period']}": r for r in found if r["outcome"] == outcome}
        assert rows.keys() == {n for n in expected if n.startswith("POLICY")}
        for name, r in rows.items():
            assert (r["coef"], r["se"]) == pytest.approx(expected[name], rel=1e-6)
            assert r["upper_95"] - r["coef"] == pytest.approx(1.96 * r["se"]) and r["n_groups"] == homes


def test_tenure_gap(features):
    df, pdf = features
    found = absorbed.tenure_gap_changes(df).collect()
    assert {r["subgroup"] for r in found} == {"gas", "non_gas"}
    for subgroup, gas in (("gas", True), ("non_gas", False)):
        part = pdf[(pdf.HAS_MAINS_GAS == gas) & (pdf.TENURE_STD != "Unknown")]
        rented = part.TENURE_STD == "Rented (private)"
        controls = {**indicators(part, "PROPERTY_TYPE"), **indicators(part, "AGE_BAND_STD"), **indicators(part, "MAIN_FUEL_STD"), "area": part.LOG_FLOOR_AREA}
        pairs = part.LOCAL_AUTHORITY + part.YEAR.astype(str)
        years = {str(y): rented & (part.YEAR == y) for y in sorted(part.YEAR[rented].unique()) if y != 2017}
        expected = dense({"rented": rented, **years, **controls}, part[EFFICIENCY], pairs, part.LOCAL_AUTHORITY)
        expected["after"] = dense({"rented": rented, "after": rented & (part.YEAR > 2017), **controls}, part[EFFICIENCY], pairs, part.LOCAL_AUTHORITY)["after"]
        rows = {r["term"]: (r["coef"], r["se"]) for r in found if r["subgroup"] == subgroup and r["outcome"] == EFFICIENCY}
        assert rows.keys() == {n for n in expected if n in years or n == "after"}
        for name, figures in rows.items():
            assert figures == pytest.approx(expected[name], rel=1e-6)


def test_single_rows_and_shifted_homes_change_nothing(spark, features):
    df, pdf = features
    more = pdf.head(60).assign(home=[f"single{i}" for i in range(60)])
    more[EFFICIENCY] = 1.0
    moved = pdf.assign(**{EFFICIENCY: pdf[EFFICIENCY] + np.where(pdf.home == 7, 1000.0, 0.0)})
    changed = spark.createDataFrame(pd.concat([moved, more]).astype({"home": str}))
    slopes = lambda rows: {r["policy_period"]: r["coef"] for r in absorbed.group_policy_effects(rows, "home", outcomes=[EFFICIENCY]).collect()}
    assert slopes(changed) == pytest.approx(slopes(df), rel=1e-6)


def test_fifty_thousand_groups(spark):
    rng = np.random.default_rng(2)
    n = 150_000
    pdf = pd.DataFrame({"g": rng.integers(0, 50_000, n), "x": rng.normal(size=n), "area": rng.integers(0, 12, n).astype(str)})
    pdf["y"] = 2.5 * pdf.x + pdf.g / 100 + rng.normal(size=n)
    table = absorbed.absorbed_table(spark.createDataFrame(pdf), Design([Term("x")], ["y"]), ["g"], "area")
    fit, _ = L.within_fit(table, [0], 1)
    assert (fit.beta[0], fit.se()[0]) == pytest.approx(dense({"x": pdf.x}, pdf.y, pdf.g, pdf.area)["x"], rel=1e-6)


def test_no_rows(features):
    df, _ = features
    assert absorbed.group_policy_effects(df.limit(0), "home").count() == 0
    assert absorbed.tenure_gap_changes(df.limit(0)).count() == 0
