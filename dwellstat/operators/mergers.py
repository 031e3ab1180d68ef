"""Figures of today's authorities, with the rows of the authorities that they replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat import preset
from dwellstat.functions import recode as R
from dwellstat.operators.lookups import MAX_LITERAL_VALUES
from dwellstat.operators.pipeline import clean_certificates


def authorities_today(authorities: DataFrame, region: str = preset.STUDY_REGION) -> DataFrame:
    """(LOCAL_AUTHORITY, la_code, la_label): each listed code with the authority in `region` that stands for it today.

    Successors are followed through any number of mergers up to the last one listed; codes whose successors run in
    a circle are left out. The listing is a lookup of a few hundred rows and is refused above 10,000.
    """
    listed = authorities.select("la_code", "la_label", "region", "successor_code").where("la_code is not null").limit(MAX_LITERAL_VALUES + 1).collect()
    if len(listed) > MAX_LITERAL_VALUES:
        raise ValueError(f"more than {MAX_LITERAL_VALUES} authorities listed")
    row = {r["la_code"]: r for r in listed}
    today = []
    for code in row:
        seen, now = {code}, code
        while (after := row[now]["successor_code"]) in row and after not in seen:
            seen.add(after)
            now = after
        if after not in row and row[now]["region"] == region:
            today.append((code, now, row[now]["la_label"]))
    return authorities.sparkSession.createDataFrame(today, "LOCAL_AUTHORITY string, la_code string, la_label string")


def merged_panel(core: DataFrame, authorities: DataFrame) -> DataFrame:
    """(la_code, YEAR, la_label, n, n_predecessor, mean_epc, mean_co2, below_c_share) of plausible certificates.

    Rows belong to the authority that stands for their code today, whatever label they carry, so the series have no
    break at a merger. `n_predecessor` counts rows of authorities that no longer exist.
    """
    today = authorities_today(authorities)
    rows = (core.drop("LOCAL_AUTHORITY_LABEL").join(F.broadcast(today), "LOCAL_AUTHORITY")
            .withColumn("LOCAL_AUTHORITY_LABEL", F.col("la_label")))
    clean = clean_certificates(rows, today, keep=["la_code"])
    return (clean.where(R.all_in_ranges(preset.SCORE_RANGES, clean.columns) & F.col("YEAR").isNotNull())
            .groupBy("la_code", "YEAR", F.col("LOCAL_AUTHORITY_LABEL").alias("la_label"))
            .agg(F.count("*").alias("n"), F.count_if(F.col("LOCAL_AUTHORITY") != F.col("la_code")).alias("n_predecessor"),
                 F.avg("CURRENT_ENERGY_EFFICIENCY").alias("mean_epc"), F.avg("CO2_EMISSIONS_CURRENT").alias("mean_co2"),
                 F.avg(F.col("BELOW_C").cast("double")).alias("below_c_share")))
