"""Restartable, append-only merges of landed archives into the core table and a keyed table.

Each archive's rows are written to a staging folder and then moved into
place as `archive_id=<id>` in one rename, so an archive is either wholly in
the core table or not at all. The set of moved-in folders is the record of
work done: a rerun (after a stop at any point, even mid-write) skips them,
and half-written staging folders are invisible to readers because their
names start with an underscore.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat import preset
from dwellstat.operators import windows
from dwellstat.plans import workspace
from dwellstat.sources import archives


def archive_id(file_name: str) -> str:
    return hashlib.sha1(file_name.encode("utf-8")).hexdigest()[:20]


def arrival_order(selected: DataFrame) -> list[str]:
    """Selected archive names by publication time, ties by name (the archive listing is small)."""
    return [r["file_name"] for r in selected.orderBy("published_at", "file_name")
            .select("file_name").collect()]


def merge_incremental(spark: SparkSession, certificates: DataFrame, selected: DataFrame,
                      core_root: str, max_archives: int | None = None) -> list[str]:
    """Append the core rows of archives not yet merged, in arrival order; returns those appended."""
    done = set(d.split("=", 1)[1] for d in workspace.list_dirs(spark, core_root)
               if d.startswith("archive_id="))
    appended = []
    for name in arrival_order(selected):
        aid = archive_id(name)
        if aid in done:
            continue
        if max_archives is not None and len(appended) >= max_archives:
            break
        rows = archives.core_projection(certificates.where(F.col("SOURCE_ARCHIVE") == name),
                                        keep=["SOURCE_ARCHIVE"])
        staging = os.path.join(core_root, "_staging", uuid.uuid4().hex)
        rows.write.mode("error").parquet(staging)
        target = os.path.join(core_root, f"archive_id={aid}")
        if not workspace.rename(spark, staging, target):
            raise RuntimeError(f"could not move {staging} to {target}")
        _log(spark, core_root, aid, name)
        appended.append(name)
    return appended


def _log(spark: SparkSession, core_root: str, aid: str, name: str) -> None:
    line = json.dumps({"archive_id": aid, "file_name": name})
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("append").text(
        os.path.join(core_root, "_merge_log"))


def read_core(spark: SparkSession, core_root: str) -> DataFrame:
    cols = preset.CORE_COLUMN_NAMES + ["SOURCE_ARCHIVE"]
    if not workspace.list_dirs(spark, core_root):
        raise FileNotFoundError(f"no merged archives under {core_root}")
    return spark.read.parquet(core_root).select(*cols)


def merge_extracts_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the area archives in two sittings (a stop half way, then a resume) plus an idle rerun."""
    from dwellstat.plans.stages import selected_archives
    from dwellstat.sources import tables
    root = os.path.join(workspace.run_dir(spark, "merge"), "core")
    certs = tables.certificates(spark, folder)
    selected = selected_archives(spark, folder)
    total = len(arrival_order(selected))
    merge_incremental(spark, certs, selected, root, max_archives=max(1, total // 2))
    merge_incremental(spark, certs, selected, root)
    merge_incremental(spark, certs, selected, root)
    return read_core(spark, root)


def upsert_incremental(spark: SparkSession, certificates: DataFrame, listing: DataFrame,
                       order: list[str], target_root: str) -> DataFrame:
    """Merge archives one by one into a keyed target table; each version is written, cutting lineage."""
    current = None
    for i, name in enumerate(order):
        incoming = certificates.where(F.col("SOURCE_ARCHIVE") == name)
        merged = incoming if current is None else windows.merge_upsert(current, incoming, listing)
        if current is None:
            merged = windows.latest_version(merged, listing)
        path = os.path.join(target_root, f"v{i:06d}")
        merged.write.mode("error").parquet(path)
        current = spark.read.parquet(path)
    return current
