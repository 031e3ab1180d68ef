"""Scalar recodes, the clean and feature stages, and validation on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dwellstat import preset
from dwellstat.functions import recode as R
from dwellstat.operators import pipeline


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def apply(spark, values, expr, typ="string"):
    return [r[0] for r in one_col(spark, values, typ).select(expr(F.col("v"))).collect()]


def test_policy_period_known_cases(spark):
    years = [2008, 2014, 2017, 2019, 2023, 1999]
    assert apply(spark, years, R.policy_period, "int") == [
        "Pre-GreenDeal", "GreenDeal-ECO1", "ECO2", "MEES", "Post-Strategy", "Other"]


def test_policy_period_edges(spark):
    years = [2012.0, 2013.0, 2015.0, 2016.0, 2018.0, 2020.0, 2021.0, 2025.0, 2007.0, 2026.0, None,
             float("nan"), 2012.9]
    assert apply(spark, years, R.policy_period, "double") == [
        "Pre-GreenDeal", "GreenDeal-ECO1", "GreenDeal-ECO1", "ECO2", "ECO2", "MEES", "Post-Strategy",
        "Post-Strategy", "Other", "Other", "Other", "Other", "Pre-GreenDeal"]


def test_fuel_and_tenure_recodes(spark):
    assert apply(spark, ["LPG", "lpg", None, "mains gas (not community)"], R.fuel_class) == [
        "lpg", "other", "other", "gas"]
    assert apply(spark, ["rental", "rental (social)", "Owner-occupied", None], R.tenure_class) == [
        "Rented (private)", "Unknown", "Owner-occupied", "Unknown"]


def test_band_score_and_age_bands(spark):
    assert apply(spark, ["A", "G", "c", None, "H"], R.band_score) == [7, 1, None, None, None]
    assert apply(spark, ["  England and Wales: 2012 onwards ", None, "England and Wales: 2007 onwards"],
                 R.normalise_age_band) == ["England and Wales: 2012-2021", "Unknown",
                                           "England and Wales: 2007-2011"]
    assert apply(spark, ["England and Wales: 1900-1929"], R.fine_age_group) == ["1900-1929"]
    assert apply(spark, ["England and Wales: 1900-1929"], lambda c: R.fine_age_group(c, legacy=True)) == [
        "Pre-1900"]
    assert apply(spark, ["1995", "NO DATA!", "abc", None, "England and Wales: 1983-1990", " 1880 "],
                 R.coarse_age_group) == ["1991-2002", "Unknown", "Other", "Unknown", "1976-1990", "Pre-1900"]


def test_fuel_keywords(spark):
    assert apply(spark, ["liquefied petroleum gas", "Electricity: electricity", "wood logs", None,
                         "air source heat pump"], R.fuel_keyword_group) == [
        "gas", "electricity", "biomass/wood", "other/unknown", "heat pump"]


def test_iso_dates(spark):
    out = apply(spark, ["2020-01-15", "15/01/2020", "bad", "", "0000-00-00", "2021-02-30", None], R.iso_date)
    assert out == [dt.date(2020, 1, 15), None, None, None, None, None, None]


def core_row(**kw):
    base = {c: None for c in preset.CORE_COLUMN_NAMES}
    base.update(LMK_KEY="a", POSTCODE="AB1", LOCAL_AUTHORITY="X", LOCAL_AUTHORITY_LABEL="Test LA",
                LODGEMENT_DATE="2020-01-01", CURRENT_ENERGY_RATING="D", POTENTIAL_ENERGY_RATING="C",
                CURRENT_ENERGY_EFFICIENCY=60.0, POTENTIAL_ENERGY_EFFICIENCY=75.0,
                ENERGY_CONSUMPTION_CURRENT=200.0, CO2_EMISSIONS_CURRENT=5.0, TOTAL_FLOOR_AREA=80.0,
                PROPERTY_TYPE="House", BUILT_FORM="Detached", CONSTRUCTION_AGE_BAND="2007-2011",
                NUMBER_HABITABLE_ROOMS=4.0, NUMBER_HEATED_ROOMS=4.0, FLOOR_HEIGHT=2.4,
                MECHANICAL_VENTILATION="Natural", MAIN_FUEL="mains gas", MAIN_HEATING_CONTROLS="Programmer",
                MAINS_GAS_FLAG="Y", TENURE="Owner-occupied", TRANSACTION_TYPE="marketed sale")
    base.update(kw)
    return base


def core_frame(spark, rows):
    schema = ", ".join(f"{c} {t}" for c, t in preset.CORE_COLUMNS)
    return spark.createDataFrame([tuple(r[c] for c in preset.CORE_COLUMN_NAMES) for r in rows], schema)


def labels(spark):
    return spark.createDataFrame([("Test LA",)], "la_label string")


def test_clean_filters_and_flags(spark):
    rows = [core_row(LMK_KEY="k1", TOTAL_FLOOR_AREA=19.9), core_row(LMK_KEY="k2", TOTAL_FLOOR_AREA=20.0),
            core_row(LMK_KEY="k3", TOTAL_FLOOR_AREA=1000.0), core_row(LMK_KEY="k4", TOTAL_FLOOR_AREA=None),
            core_row(LMK_KEY="g1", POTENTIAL_ENERGY_EFFICIENCY=59.0),
            core_row(LMK_KEY="g2", POTENTIAL_ENERGY_EFFICIENCY=60.0),
            core_row(LMK_KEY="g3", POTENTIAL_ENERGY_EFFICIENCY=None),
            core_row(LMK_KEY="d1", LODGEMENT_DATE="bad"),
            core_row(LMK_KEY="b68", CURRENT_ENERGY_EFFICIENCY=68.0, MAINS_GAS_FLAG=None),
            core_row(LMK_KEY="b69", CURRENT_ENERGY_EFFICIENCY=69.0),
            core_row(LMK_KEY="out", LOCAL_AUTHORITY_LABEL="Elsewhere")]
    clean = pipeline.clean_certificates(core_frame(spark, rows), labels(spark))
    got = {r["LMK_KEY"]: r for r in clean.collect()}
    assert set(got) == {"k2", "k3", "g2", "d1", "b68", "b69"}
    assert got["d1"]["YEAR"] is None and got["d1"]["LODGEMENT_DATE"] is None
    assert got["b68"]["BELOW_C"] is True and got["b69"]["BELOW_C"] is False
    assert got["b68"]["HAS_MAINS_GAS"] is False
    assert clean.columns == pipeline.CLEAN_COLUMNS
    assert got["k2"]["LODGEMENT_DATE"] == dt.datetime(2020, 1, 1)


def test_features_impute_and_share(spark):
    rows = [core_row(LMK_KEY="r1", NUMBER_HABITABLE_ROOMS=2.0, TRANSACTION_TYPE=" New Dwelling "),
            core_row(LMK_KEY="r2", NUMBER_HABITABLE_ROOMS=5.0, TRANSACTION_TYPE="rental"),
            core_row(LMK_KEY="r3", NUMBER_HABITABLE_ROOMS=None, TRANSACTION_TYPE=None),
            core_row(LMK_KEY="n1", LODGEMENT_DATE="not a date", TRANSACTION_TYPE="new dwelling",
                     NUMBER_HABITABLE_ROOMS=None)]
    clean = pipeline.clean_certificates(core_frame(spark, rows), labels(spark))
    feats = {r["LMK_KEY"]: r for r in pipeline.build_features(clean).collect()}
    assert [feats[k]["NUMBER_HABITABLE_ROOMS"] for k in ["r1", "r2", "r3"]] == [2.0, 5.0, 3.5]
    assert [feats[k]["NUMBER_HABITABLE_ROOMS_MISSING"] for k in ["r1", "r2", "r3"]] == [0, 0, 1]
    assert all(abs(feats[k]["NEW_BUILD_SHARE"] - 1 / 3) < 1e-12 for k in ["r1", "r2", "r3"])
    assert feats["n1"]["NEW_BUILD_SHARE"] is None and feats["n1"]["POLICY_PERIOD"] is None
    assert list(pipeline.build_features(clean).columns) == pipeline.FEATURE_COLUMNS


def feature_like(spark, rows):
    clean = pipeline.clean_certificates(core_frame(spark, rows), labels(spark))
    return pipeline.build_features(clean)


@pytest.mark.parametrize("column", ["CURRENT_ENERGY_EFFICIENCY"])
def test_histogram_counts_sum(spark, column):
    from dwellstat.operators import summaries
    df = spark.createDataFrame([(None if v is None else float(v),) for v in [1, 2, 2, 3, 100, 100, None]],
                               f"{column} double")
    h = summaries.histogram(df, column, 40).collect()
    assert len(h) == 40 and sum(r["n"] for r in h) == 6 and h[-1]["n"] == 2
