"""Stage inputs built from a data folder: selected archives, core, clean and feature rows.

Each function returns a lazy DataFrame over the landed tables, so a report
built on `feature_rows` is one plan from the Parquet scan to the result and
Catalyst prunes the columns the report does not use.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from dwellstat.operators import pipeline
from dwellstat.plans import workspace
from dwellstat.sources import archives, tables


def selected_archives(spark: SparkSession, folder: str, mode: str = archives.AREA_MODE,
                      years: Iterable[int] | None = None) -> DataFrame:
    return archives.select_archive_files(tables.archive_files(spark, folder),
                                         tables.authorities(spark, folder), mode, years)


def core_rows(spark: SparkSession, folder: str, keep: Iterable[str] = ()) -> DataFrame:
    """Certificate rows of the selected area archives, cut to the 31 core columns."""
    return archives.ingest_archives(tables.certificates(spark, folder),
                                    selected_archives(spark, folder), keep)


def clean_rows(spark: SparkSession, folder: str, keep: Iterable[str] = ()) -> DataFrame:
    labels = archives.study_labels(tables.authorities(spark, folder))
    return pipeline.clean_certificates(core_rows(spark, folder, keep), labels, keep=keep)


def build_feature_rows(spark: SparkSession, folder: str, keep: Iterable[str] = ()) -> DataFrame:
    """The feature table as one lazy plan from the landed tables."""
    return pipeline.build_features(clean_rows(spark, folder, keep))


def feature_key(spark: SparkSession, folder: str, keep: Iterable[str] = ()) -> str:
    keep = list(keep)
    return (f"v{pipeline.RULES_VERSION}-" + workspace.folder_fingerprint(spark, folder)
            + ("-" + "-".join(keep) if keep else ""))


def feature_table_path(spark: SparkSession, folder: str, keep: Iterable[str] = ()) -> str:
    """Where the written feature table of a data folder lives under the work root."""
    return workspace.table_path(spark, "features", feature_key(spark, folder, keep))


def feature_rows(spark: SparkSession, folder: str, keep: Iterable[str] = ()) -> DataFrame:
    """The feature table of a data folder, built once and then read back as Parquet.

    Reports, tests and models all start here; building it once per folder
    (keyed by the folder's file listing) means each of them is a pruned
    Parquet scan instead of a re-run of the clean and feature stages.
    """
    keep = list(keep)
    key = feature_key(spark, folder, keep)
    table = workspace.materialized(spark, "features", key,
                                   lambda: build_feature_rows(spark, folder, keep), ["YEAR"])
    cols = pipeline.FEATURE_COLUMNS + [c for c in keep if c not in pipeline.FEATURE_COLUMNS]
    return table.select(*cols)
