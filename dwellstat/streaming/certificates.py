"""Structured Streaming jobs over certificate rows as they land.

Sources watch a landing folder for new Parquet files (one or more files per
micro-batch). Every query keeps its progress and state in a checkpoint
folder, so it resumes after a stop without losing or double-counting rows,
and every sink write is keyed by the micro-batch id, so a batch replayed
after a failure overwrites its own output instead of appending twice.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat import preset
from dwellstat.functions import recode as R
from dwellstat.operators import pipeline
from dwellstat.plans.workspace import hadoop_fs
from dwellstat.sources import archives


def certificate_stream(spark: SparkSession, path: str, pattern: str | None = None,
                       max_bytes_per_trigger: str | None = None) -> DataFrame:
    """A stream of certificate rows from a Parquet table: one file, a folder of part files or partitions.

    With `pattern`, only files whose names match it are read. A micro-batch takes all files that have
    landed, or about `max_bytes_per_trigger` of them.
    """
    fs, at = hadoop_fs(spark, path)
    if fs.getFileStatus(at).isFile():  # a stream reads folders, so a single file is picked from its own
        path, pattern = str(at.getParent()), at.getName()
    options = {"pathGlobFilter": pattern, "maxBytesPerTrigger": max_bytes_per_trigger}
    options = {k: v for k, v in options.items() if v is not None}
    schema = spark.read.options(**options).parquet(path).schema
    return spark.readStream.schema(schema).options(**options).parquet(path)


def scored_periods(clean: DataFrame) -> DataFrame:
    """Clean rows with both scores in 1-100 and a policy period (no imputation needed)."""
    kept = clean.where(R.all_in_ranges(preset.SCORE_RANGES, clean.columns))
    return kept.withColumn("POLICY_PERIOD", R.policy_period("YEAR", other=None)).where(
        F.col("POLICY_PERIOD").isNotNull())


def period_figures(rows: DataFrame) -> DataFrame:
    """Running per-period count, means and below-C share (a streaming aggregate)."""
    return rows.groupBy("POLICY_PERIOD").agg(
        F.count(F.lit(1)).alias("n_cert"),
        F.avg("CURRENT_ENERGY_EFFICIENCY").alias("mean_epc"),
        F.avg("CO2_EMISSIONS_CURRENT").alias("mean_co2"),
        F.avg(F.col("BELOW_C").cast("double")).alias("below_c_share"))


def _snapshot_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)
    return write


def run_until_idle(query) -> None:
    query.processAllAvailable()
    query.stop()


def stream_period_summary(spark: SparkSession, stream: DataFrame, selected: DataFrame,
                          labels: DataFrame, out_dir: str, checkpoint: str,
                          until_idle: bool = True):
    """Keep per-period figures of area-archive rows current; the result table is rewritten per batch."""
    core = archives.ingest_archives(stream, selected)
    rows = scored_periods(pipeline.clean_certificates(core, labels))
    q = (period_figures(rows).writeStream.outputMode("complete")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(_snapshot_writer(out_dir)).start())
    if until_idle:
        run_until_idle(q)
    return q


def utc_month_start(ts: str | Column) -> Column:
    """First instant (UTC) of the calendar month of an instant, whatever the session time zone."""
    secs = F.unix_seconds(R.col(ts))
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    return R.utc_midnight(F.trunc(day, "month"))


def monthly_rows(stream: DataFrame) -> DataFrame:
    return (stream.where(F.col("LODGEMENT_DATETIME").isNotNull() & F.col("LOCAL_AUTHORITY").isNotNull())
            .select("LOCAL_AUTHORITY", utc_month_start("LODGEMENT_DATETIME").alias("month_start"),
                    "LMK_KEY", "CURRENT_ENERGY_EFFICIENCY"))


def stream_monthly_lodgements(spark: SparkSession, stream: DataFrame, out_dir: str,
                              checkpoint: str, until_idle: bool = True):
    """Rows and efficiency per authority and UTC calendar month, plus the distinct keys seen.

    Two queries share the source: a grouped aggregate (state: one entry per
    authority and month) and a de-duplication of (authority, month, key)
    whose new keys are appended to a key table. Neither has a watermark, so
    late rows always update their month.
    """
    rows = monthly_rows(stream)
    e = F.col("CURRENT_ENERGY_EFFICIENCY")
    agg = rows.groupBy("LOCAL_AUTHORITY", "month_start").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.when(R.in_range(e, 1, 100), e)).alias("mean_epc"))
    q1 = (agg.writeStream.outputMode("complete")
          .option("checkpointLocation", os.path.join(checkpoint, "counts"))
          .foreachBatch(_snapshot_writer(os.path.join(out_dir, "counts"))).start())
    keys = rows.select("LOCAL_AUTHORITY", "month_start", "LMK_KEY").where(
        F.col("LMK_KEY").isNotNull()).dropDuplicates(["LOCAL_AUTHORITY", "month_start", "LMK_KEY"])
    q2 = (keys.writeStream.outputMode("append").format("parquet")
          .option("checkpointLocation", os.path.join(checkpoint, "keys"))
          .option("path", os.path.join(out_dir, "keys")).start())
    if until_idle:
        run_until_idle(q1)
        run_until_idle(q2)
    return q1, q2


def monthly_result(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = spark.read.parquet(os.path.join(out_dir, "counts"))
    keys = (spark.read.parquet(os.path.join(out_dir, "keys"))
            .groupBy("LOCAL_AUTHORITY", "month_start").agg(F.count(F.lit(1)).alias("n_certificates")))
    return (counts.join(keys, ["LOCAL_AUTHORITY", "month_start"], "left")
            .select("LOCAL_AUTHORITY", "month_start", "n_rows",
                    F.coalesce("n_certificates", F.lit(0)).cast("bigint").alias("n_certificates"),
                    "mean_epc")
            .orderBy("LOCAL_AUTHORITY", "month_start"))


REASONS = ["bad_date", "bad_current", "bad_potential", "bad_gap", "bad_area", "bad_co2", "bad_rating"]


def rule_reasons() -> Column:
    """The broken basic rules of a row, in a fixed order (empty when none)."""
    cur, pot = F.col("CURRENT_ENERGY_EFFICIENCY"), F.col("POTENTIAL_ENERGY_EFFICIENCY")
    checks = [
        ("bad_date", ~R.is_iso_date("LODGEMENT_DATE")),
        ("bad_current", ~R.in_range(cur, 1, 100)),
        ("bad_potential", ~R.in_range(pot, 1, 100)),
        ("bad_gap", F.coalesce(pot < cur, F.lit(False))),
        ("bad_area", ~R.in_range("TOTAL_FLOOR_AREA", 20, 1000)),
        ("bad_co2", ~R.in_range("CO2_EMISSIONS_CURRENT", 0, 30)),
        ("bad_rating", ~F.coalesce(F.col("CURRENT_ENERGY_RATING").isin(preset.RATING_LETTERS),
                                   F.lit(False))),
    ]
    return F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks]))


def _split_writer(passed_dir: str, quarantine_dir: str, keep: Sequence[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reasons", rule_reasons()).cache()
        bad = tagged.where(F.size("reasons") > 0).select(*keep, "reasons")
        good = tagged.where(F.size("reasons") == 0).drop("reasons")
        bad.write.mode("overwrite").parquet(os.path.join(quarantine_dir, f"batch={batch_id}"))
        good.write.mode("overwrite").parquet(os.path.join(passed_dir, f"batch={batch_id}"))
        tagged.unpersist()
    return write


def stream_quarantine(spark: SparkSession, stream: DataFrame, passed_dir: str, quarantine_dir: str,
                      checkpoint: str, until_idle: bool = True):
    """Route rows breaking basic rules to a quarantine with their reasons; pass the rest on.

    Each micro-batch writes both outputs under its own batch folder, so a
    replayed batch replaces its earlier, possibly partial, output.
    """
    q = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(_split_writer(passed_dir, quarantine_dir,
                                     ["LMK_KEY", "SOURCE_ARCHIVE", "LODGEMENT_DATE"])).start())
    if until_idle:
        run_until_idle(q)
    return q
