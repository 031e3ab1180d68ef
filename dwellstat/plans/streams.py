"""Streaming jobs over a data folder, run until the landed files are consumed.

Each call runs in a fresh folder under the shared work root (checkpoints
and outputs), waits until every available file is processed, and returns
the job's result table read back from its sink.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dwellstat.functions import recode as R
from dwellstat import preset
from dwellstat.plans import workspace
from dwellstat.plans.stages import selected_archives
from dwellstat.sources import archives, tables
from dwellstat.streaming import certificates as S


def stream_period_summary(spark: SparkSession, folder: str) -> DataFrame:
    run = workspace.run_dir(spark, "stream-period-summary")
    stream = S.certificate_stream(spark, f"{folder}/certificates.parquet")
    labels = archives.study_labels(tables.authorities(spark, folder))
    S.stream_period_summary(spark, stream, selected_archives(spark, folder), labels,
                            os.path.join(run, "out"), os.path.join(run, "checkpoint"))
    out = spark.read.parquet(os.path.join(run, "out"))
    return out.select("POLICY_PERIOD", "n_cert", "mean_epc", "mean_co2", "below_c_share").orderBy(
        R.level_rank("POLICY_PERIOD", preset.POLICY_ORDER))


def stream_monthly_lodgements(spark: SparkSession, folder: str) -> DataFrame:
    run = workspace.run_dir(spark, "stream-monthly")
    S.stream_monthly_lodgements(spark, S.certificate_stream(spark, f"{folder}/certificates.parquet"), os.path.join(run, "out"),
                                os.path.join(run, "checkpoint"))
    return S.monthly_result(spark, os.path.join(run, "out"))


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    run = workspace.run_dir(spark, "stream-quarantine")
    S.stream_quarantine(spark, S.certificate_stream(spark, f"{folder}/certificates.parquet"), os.path.join(run, "passed"),
                        os.path.join(run, "quarantine"), os.path.join(run, "checkpoint"))
    q = spark.read.parquet(os.path.join(run, "quarantine"))
    return q.select("LMK_KEY", "SOURCE_ARCHIVE", "LODGEMENT_DATE", "reasons")
