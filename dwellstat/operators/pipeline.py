"""The clean and feature stages as DataFrame transforms.

`clean_certificates` is one narrow projection and filter with no shuffle.
`build_features` adds two small aggregates: the global medians used for
imputation (one row, exact, kept as a count per distinct value by Spark's
percentile aggregate) and the new-build share per authority and year, which
is joined back as a size-checked broadcast side.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellstat import preset
from dwellstat.functions import recode as R
from dwellstat.operators.lookups import join_small, keep_members

# Version of the clean and feature rules; part of the key of every written feature table.
RULES_VERSION = "1"

CLEAN_DERIVED = [
    "YEAR",
    "MAIN_FUEL_STD",
    "TENURE_STD",
    "AGE_BAND_STD",
    "EFFICIENCY_GAP",
    "EPC_BAND_SCORE",
    "HAS_MAINS_GAS",
    "IS_ELECTRIC_HEAT",
    "BELOW_C",
]
CLEAN_COLUMNS = preset.CLEAN_SOURCE_COLUMNS + CLEAN_DERIVED
FEATURE_COLUMNS = (
    [c for c in CLEAN_COLUMNS if c not in preset.FEATURE_DROP_COLUMNS]
    + [f"{c}_MISSING" for c in preset.IMPUTE_FLAG_COLUMNS]
    + ["LOG_FLOOR_AREA", "POLICY_PERIOD", "NEW_BUILD_SHARE"]
)


def clean_certificates(core: DataFrame, labels: DataFrame, label_col: str = "la_label",
                       keep: Iterable[str] = ()) -> DataFrame:
    """Clean stage: study-region rows, standard categories, derived fields, plausible rows.

    `labels` holds the study authority labels; rows match on the exact
    `LOCAL_AUTHORITY_LABEL` text. `keep` names extra input columns carried to
    the end of the output (for example the dwelling reference).
    """
    keep = [c for c in keep if c not in preset.CLEAN_SOURCE_COLUMNS]
    rows = keep_members(core, "LOCAL_AUTHORITY_LABEL", labels, label_col)
    date = R.iso_date("LODGEMENT_DATE")
    source = [F.col(c) for c in preset.CLEAN_SOURCE_COLUMNS if c != "LODGEMENT_DATE"]
    projected = rows.select(
        *source,
        R.utc_midnight(date).alias("LODGEMENT_DATE"),
        F.year(date).cast("int").alias("YEAR"),
        *[F.col(c) for c in keep],
    )
    out = projected.select(
        *[F.col(c) for c in preset.CLEAN_SOURCE_COLUMNS],
        F.col("YEAR"),
        R.fuel_class("MAIN_FUEL").alias("MAIN_FUEL_STD"),
        R.tenure_class("TENURE").alias("TENURE_STD"),
        R.normalise_age_band("CONSTRUCTION_AGE_BAND").alias("AGE_BAND_STD"),
        (F.col("POTENTIAL_ENERGY_EFFICIENCY") - F.col("CURRENT_ENERGY_EFFICIENCY")).alias(
            "EFFICIENCY_GAP"),
        R.band_score("CURRENT_ENERGY_RATING").alias("EPC_BAND_SCORE"),
        F.col("MAINS_GAS_FLAG").eqNullSafe(F.lit("Y")).alias("HAS_MAINS_GAS"),
        R.fuel_class("MAIN_FUEL").eqNullSafe(F.lit("electricity")).alias("IS_ELECTRIC_HEAT"),
        (F.col("CURRENT_ENERGY_EFFICIENCY") < preset.BELOW_C_THRESHOLD).alias("BELOW_C"),
        *[F.col(c) for c in keep],
    )
    plausible = F.coalesce(F.col("EFFICIENCY_GAP") >= 0, F.lit(False)) & R.all_in_ranges(
        preset.CLEAN_RANGES, out.columns)
    return out.where(plausible)


def impute_values(clean: DataFrame, columns: Sequence[str] = preset.IMPUTE_FLAG_COLUMNS) -> dict:
    """Fill value per column: 'Unknown' for text, the exact median for numbers.

    The medians come from one global aggregate; only that single row reaches
    the driver.
    """
    present = [c for c in columns if c in clean.columns]
    numeric = [c for c in present
               if isinstance(clean.schema[c].dataType, T.NumericType)]
    fills = {c: preset.UNKNOWN for c in present if c not in numeric}
    if numeric:
        row = clean.agg(*[F.median(c).alias(c) for c in numeric]).first()
        for c in numeric:
            fills[c] = row[c]
    return fills


def build_features(clean: DataFrame, fills: dict | None = None) -> DataFrame:
    """Feature stage: impute and flag, keep valid scores, add log area, period and new-build share.

    Medians are taken over all clean rows, before the score filter; the
    new-build share is taken over the rows that survive it.
    """
    if fills is None:
        fills = impute_values(clean)
    df = clean.drop(*[c for c in preset.FEATURE_DROP_COLUMNS if c in clean.columns])
    for c in preset.FILL_UNKNOWN_COLUMNS:
        if c in df.columns:
            df = df.withColumn(c, F.coalesce(F.col(c), F.lit(preset.UNKNOWN)))
    flags = []
    for c in preset.IMPUTE_FLAG_COLUMNS:
        if c not in df.columns:
            continue
        flags.append(F.col(c).isNull().cast("int").alias(f"{c}_MISSING"))
    df = df.select("*", *flags)
    for c in preset.IMPUTE_FLAG_COLUMNS:
        if c in df.columns and fills.get(c) is not None:
            df = df.withColumn(c, F.coalesce(F.col(c), F.lit(fills[c]).cast(df.schema[c].dataType)))
    df = df.where(R.all_in_ranges(preset.SCORE_RANGES, df.columns))
    if "LOG_FLOOR_AREA" not in df.columns:
        df = df.withColumn("LOG_FLOOR_AREA", F.log("TOTAL_FLOOR_AREA"))
    df = df.withColumn("POLICY_PERIOD", R.policy_period("YEAR", other=None))
    return attach_group_share(df)


def attach_group_share(df: DataFrame, keys: Sequence[str] = ("LOCAL_AUTHORITY", "YEAR"),
                       source: str = "TRANSACTION_TYPE", name: str = "NEW_BUILD_SHARE") -> DataFrame:
    """Mean new-build flag per key group, left-joined back; null for a null key."""
    keys = list(keys)
    if source not in df.columns:
        return df.withColumn(name, F.lit(None).cast("double"))
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    shares = (df.where(cond).groupBy(*keys)
              .agg(F.avg(R.new_build_flag(source).cast("double")).alias(name)))
    return join_small(df, shares, keys, "left").select(*df.columns, name)
