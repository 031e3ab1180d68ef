"""Where jobs write: a shared folder named by the cluster, with one fresh subfolder per run.

The root is the session's `spark.checkpoint.dir` (or the checkpoint folder
already set on the context), which a cluster points at shared storage. Only
when neither is set, as in a local test session, a private temporary folder
is created and also set as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="dwellstat-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of a job (not created until written)."""
    return os.path.join(work_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move a folder into place in one file-system operation (atomic on HDFS and local disks)."""
    fs, s = hadoop_fs(spark, src)
    _, d = hadoop_fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def folder_fingerprint(spark: SparkSession, folder: str) -> str:
    """A short key for a data folder: its path and the path, size and time of every file at any depth."""
    fs, path = hadoop_fs(spark, folder)
    parts = []
    if fs.exists(path):
        files = fs.listFiles(path, True)
        while files.hasNext():
            f = files.next()
            parts.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return hashlib.sha1("|".join([str(path), *sorted(parts)]).encode("utf-8")).hexdigest()[:16]


def table_path(spark: SparkSession, name: str, key: str) -> str:
    return os.path.join(work_root(spark), "tables", f"{name}-{key}")


# For jobs that compute or write whole certificate rows.
WIDE_ROWS = {
    # A task keeps a file open for each partition value it meets, up to this many. Otherwise it sorts its whole
    # rows by the partition columns first, which spills when it reads much.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    # The JVM never compiles methods above 8,000 bytes, so Spark shall not generate one for a step of many columns.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Run the jobs of this block with the settings that suit tables of many columns."""
    before = {name: spark.conf.get(name, None) for name in WIDE_ROWS}
    for name, value in WIDE_ROWS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def materialized(spark: SparkSession, name: str, key: str, build, partition_by: list[str] | None = None):
    """Read a table written once per key under the work root, writing it first if absent.

    The table is written to a private staging folder and moved into place in
    one rename, so concurrent or interrupted runs never expose a partial table.
    Each task writes its own rows into the folders of their partition values,
    so a partitioned table is written without a shuffle, in as many files for
    each value as there are tasks that hold it, and without a sort.
    """
    target = table_path(spark, name, key)
    if not exists(spark, os.path.join(target, "_SUCCESS")):
        staging = os.path.join(work_root(spark), "tables", f"_staging-{name}-{uuid.uuid4().hex}")
        with wide_rows(spark):
            writer = build().write.mode("error")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(staging)
        if not rename(spark, staging, target) and not exists(spark, os.path.join(target, "_SUCCESS")):
            raise RuntimeError(f"could not move {staging} into {target}")
    return spark.read.parquet(target)
