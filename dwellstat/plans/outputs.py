"""Tables that jobs leave behind: each writing is a new version, and readers take the newest finished one.

Versions lie under the session's shared work root, one folder for each data folder and table. A new version
replaces the one before for every reader at the moment it is finished; older files are left to the storage's
own retention.
"""

from __future__ import annotations

import hashlib
import os
import time

from pyspark.sql import DataFrame, SparkSession

from dwellstat.plans import workspace
from dwellstat.sources import registry


def _home(spark: SparkSession, folder: str, name: str) -> str:
    return os.path.join(workspace.work_root(spark), "outputs", hashlib.sha1(folder.encode()).hexdigest()[:12], name)


def newest(spark: SparkSession, folder: str, name: str) -> str:
    """Where the newest finished version of a table lies."""
    home = _home(spark, folder, name)
    for version in sorted(workspace.list_dirs(spark, home), reverse=True):
        if workspace.exists(spark, os.path.join(home, version, "_SUCCESS")):
            return os.path.join(home, version)
    raise FileNotFoundError(f"no finished version of {name} under {home}")


def new_version(spark: SparkSession, folder: str, name: str) -> str:
    """The path of a new version of a table, later than all before; nothing is written yet."""
    return os.path.join(_home(spark, folder, name), f"{time.time_ns():020d}")


def written(df: DataFrame, folder: str, name: str, form: str = "parquet", kind: str | None = None,
            one_file: bool = False, **options) -> str:
    """Write a new version of a table and return its path; `kind` also registers its files under that name."""
    spark = df.sparkSession
    path = new_version(spark, folder, name)
    (df.coalesce(1) if one_file else df).write.format(form).options(**({"header": True} if form == "csv" else {}), **options).save(path)
    if kind:
        records = registry.checksum_records(spark, path, kind, {kind: name})
        registry.append_records(records, os.path.join(workspace.work_root(spark), "registry"))
    return path


def published(df: DataFrame, folder: str, name: str, kind: str | None = None) -> DataFrame:
    """Write a new version of a table as Parquet and read it back."""
    return df.sparkSession.read.schema(df.schema).parquet(written(df, folder, name, kind=kind))


def kept(df: DataFrame, folder: str, name: str, form: str, kind: str | None = None) -> DataFrame:
    """The small result table itself, after writing it as one file of a new version."""
    rows = df.cache()
    written(rows, folder, name, form, kind, one_file=True)
    return rows


def published_sides(df: DataFrame, folder: str, name: str, side: str = "split") -> DataFrame:
    """Write a tagged table with a folder for each side, such as training and test rows, and read it back."""
    path = new_version(df.sparkSession, folder, name)
    with workspace.wide_rows(df.sparkSession):
        df.write.partitionBy(side).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
