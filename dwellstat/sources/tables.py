"""Readers for the landed tables, by folder.

A data folder holds one Parquet dataset per table: `certificates`
(certificate rows as landed from bulk archives), `archive_files` (the
archive listing), `authorities` (the authority lookup) and
`registry_lines` (the raw artifact-registry log).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def certificates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "certificates")


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archive_files")


def authorities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "authorities")


def registry_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "registry_lines")
