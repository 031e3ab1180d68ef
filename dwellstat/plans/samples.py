"""Sampling and splitting jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat import preset
from dwellstat.operators import sampling
from dwellstat.plans import outputs
from dwellstat.plans.stages import feature_rows

MODEL_COLUMNS = preset.LEARN_CATEGORICALS + preset.LEARN_NUMERICS + [
    preset.LEARN_REGRESSION_TARGET, preset.LEARN_CLASS_TARGET]


def model_rows(features: DataFrame) -> DataFrame:
    """Feature rows complete in every learner column."""
    return features.na.drop(subset=MODEL_COLUMNS)


def sample_certificates(spark: SparkSession, folder: str, n: int = 200_000,
                        seed: int = preset.SEED) -> DataFrame:
    """Exactly min(n, rows) feature rows, reproducible by seed."""
    return sampling.sample_n(feature_rows(spark, folder), n, seed)


def sample_per_fuel(spark: SparkSession, folder: str, n: int = 2_000,
                    seed: int = preset.SEED) -> DataFrame:
    """At most n feature rows per fuel class."""
    return sampling.sample_per_group(feature_rows(spark, folder), "MAIN_FUEL_STD", n, seed)


def split_model_rows(spark: SparkSession, folder: str, seed: int = preset.SEED) -> DataFrame:
    """Model rows tagged 'train' or 'test', 80/20 and stratified by below-C status."""
    return sampling.stratified_split(model_rows(feature_rows(spark, folder)),
                                     preset.LEARN_CLASS_TARGET, 0.2, seed)


def stratified_split(spark: SparkSession, folder: str, seed: int = preset.SEED) -> DataFrame:
    """Split sizes per side and class, of the training and test rows that are written as `model_split`."""
    return (outputs.published_sides(split_model_rows(spark, folder, seed), folder, "model_split")
            .groupBy("split", preset.LEARN_CLASS_TARGET).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("split"), preset.LEARN_CLASS_TARGET))


def dwelling_split_rows(spark: SparkSession, folder: str, seed: int = preset.SEED) -> DataFrame:
    """Feature rows (dwelling reference kept) tagged by a dwelling-level 80/20 split."""
    rows = feature_rows(spark, folder, keep=["BUILDING_REFERENCE_NUMBER"])
    return sampling.group_split(rows, "BUILDING_REFERENCE_NUMBER", 0.2, seed)


def dwelling_group_split(spark: SparkSession, folder: str, seed: int = preset.SEED) -> DataFrame:
    """Dwellings and rows on each side of the dwelling-level split, whose rows are written as `dwelling_split`."""
    return (outputs.published_sides(dwelling_split_rows(spark, folder, seed), folder, "dwelling_split").groupBy("split")
            .agg(F.count_distinct("BUILDING_REFERENCE_NUMBER").alias("n_dwellings"),
                 F.count(F.lit(1)).alias("n_rows"))
            .orderBy(F.desc("split")))


def stratified_downsample(spark: SparkSession, folder: str, cap: int = 200_000,
                          seed: int = preset.SEED) -> DataFrame:
    """Class sizes of the dwelling-split training side before and after capping at `cap` rows."""
    train = dwelling_split_rows(spark, folder, seed).where(F.col("split") == "train").drop("split")
    label = preset.LEARN_CLASS_TARGET
    before = train.groupBy(label).agg(F.count(F.lit(1)).alias("n_before"))
    after = sampling.stratified_cap(train, label, cap, seed).groupBy(label).agg(
        F.count(F.lit(1)).alias("n_after"))
    return (before.join(after, label, "left")
            .select(label, "n_before", F.coalesce("n_after", F.lit(0)).alias("n_after"))
            .orderBy(label))
