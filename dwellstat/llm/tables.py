"""Small helpers shared by the text operators: reading tables, label folds and cut lineage."""

from __future__ import annotations

import sys
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat.plans.workspace import work_root

FOLDS = 5
HOLDER = "dwellstat_worker_values"


def once_per_worker(key: str, build):
    """The value of `build()`, kept by a Python worker between its tasks until another key is asked for."""
    # functions may reach a worker as copies with globals of their own, so the value hangs on the process
    held = vars(sys.modules.setdefault(HOLDER, ModuleType(HOLDER))).setdefault("held", {})
    if key not in held:
        held.clear()
        held[key] = build()
    return held[key]


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: str):
    """The fold of a row, 0 to 4, by the CRC-32 of its key's text; fold 0 is held out of all training."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % FOLDS


def saved(df: DataFrame) -> DataFrame:
    """The rows written to the session's shared checkpoint folder and read back, so that later steps
    neither repeat the work before them nor depend on the executors that did it."""
    work_root(df.sparkSession)
    return df.checkpoint()


def labelled_sample(labels: DataFrame, label: str, rows: int, key: str = "doc_id") -> DataFrame:
    """At most `rows` training rows (key, label, fold), drawn by hash. Rows without a 0/1 label and the
    held-out fold are left out; a key labelled more than once keeps its highest label."""
    one = (labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
           .where(F.col("label").isin(0, 1) & F.col("key").isNotNull())
           .groupBy("key").agg(F.max("label").alias("label"))
           .withColumn("fold", fold("key")).where("fold != 0"))
    return one.orderBy(F.xxhash64("key"), "key").limit(rows)


def sent_if_small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """The saved rows of a narrow table, marked to be sent to every task if they are at most `rows`.

    Beyond that the hint is left off, and a join shuffles both sides.
    """
    kept = saved(df)
    return F.broadcast(kept) if kept.count() <= rows else kept
