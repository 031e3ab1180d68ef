"""Jobs about dwellings and their certificates' histories, over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellstat.operators import dwellings, windows
from dwellstat.plans import outputs
from dwellstat.plans.stages import clean_rows
from dwellstat.sources import tables

FIRST_YEAR, LAST_YEAR = 2008, 2025


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_rows(spark, folder, [dwellings.DWELLING])


def clean_rows_with_dwelling(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table with each row's dwelling reference, written and read back."""
    return outputs.published(_clean(spark, folder), folder, "clean_with_dwelling")


def link_dwellings(spark: SparkSession, folder: str) -> DataFrame:
    """The dwelling of every landed certificate."""
    return dwellings.link_dwellings(tables.certificates(spark, folder))


def dwelling_stock_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Dwellings standing at each year's end per authority, with their mean score and share below band C."""
    return dwellings.stock_by_year(_clean(spark, folder), FIRST_YEAR, LAST_YEAR)


def retrofit_potential(spark: SparkSession, folder: str) -> DataFrame:
    """Standing dwellings below band C that could reach it, by authority, property type and age band, with all totals."""
    columns = ["PROPERTY_TYPE", "AGE_BAND_STD", "POTENTIAL_ENERGY_EFFICIENCY", "EFFICIENCY_GAP"]
    return dwellings.retrofit_potential(dwellings.standing_rows(_clean(spark, folder), LAST_YEAR, columns))


def time_to_band_c(spark: SparkSession, folder: str) -> DataFrame:
    """Share of dwellings still below band C by days since they were first found there, per tenure."""
    return dwellings.time_to_score(_clean(spark, folder))


def certificate_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields each republished version of a certificate changed."""
    return windows.version_changes(tables.certificates(spark, folder), tables.archive_files(spark, folder))
