"""Jobs that bring landed files into the core table, straight from their content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat import preset
from dwellstat.plans import outputs
from dwellstat.sources import extracts, tables


def merge_csv_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """The core rows of every landed CSV extract, written as one table."""
    rows = extracts.merge_csv_texts(tables.read_table(spark, folder, "csv_extracts"))
    return outputs.published(rows.select(*preset.CORE_COLUMN_NAMES), folder, "core_from_extracts")


def merge_zip_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The core rows of every readable landed zip archive, written as one table with the archive's name.

    The status of each archive is written beside it as `archive_report`, damaged ones with the reason.
    """
    landed = tables.read_table(spark, folder, "zip_archives").where(F.col("file_name").endswith(".zip"))
    report = outputs.published(extracts.archive_report(landed), folder, "archive_report")
    return outputs.published(extracts.merge_zip_archives(landed, report), folder, "core_from_archives")
