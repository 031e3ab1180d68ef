"""Streaming jobs: several landed files, a stop after the first batches, a restart; the
final tables equal the batch results and nothing is counted twice."""

import os

from pyspark.sql import functions as F

from dwellstat.plans.stages import selected_archives
from dwellstat.sources import archives, tables
from dwellstat.streaming import certificates as S


def land_in_parts(spark, folder, target, parts=4):
    certs = tables.certificates(spark, folder).withColumn("__p", F.pmod(F.xxhash64("LMK_KEY"), F.lit(parts)))
    for i in range(parts):
        certs.where(F.col("__p") == i).drop("__p").coalesce(1).write.parquet(os.path.join(target, f"part{i}"))
    for i in range(parts):
        src = os.path.join(target, f"part{i}")
        name = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.rename(os.path.join(src, name), os.path.join(target, f"certificates-{i}.parquet"))


def test_period_summary_survives_restart(spark, small_dir, scratch):
    land = os.path.join(scratch, "landing")
    os.makedirs(land)
    land_in_parts(spark, small_dir, os.path.join(scratch, "staging"))
    staged = sorted(f for f in os.listdir(os.path.join(scratch, "staging")) if f.endswith(".parquet"))
    sel = selected_archives(spark, small_dir)
    labels = archives.study_labels(tables.authorities(spark, small_dir))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    schema = tables.certificates(spark, small_dir).schema
    for f in staged[:2]:
        os.rename(os.path.join(scratch, "staging", f), os.path.join(land, f))

    def start():
        stream = (spark.readStream.schema(schema).option("pathGlobFilter", "certificates*.parquet")
                  .option("maxFilesPerTrigger", 1).parquet(land))
        return S.stream_period_summary(spark, stream, sel, labels, out, ck)
    start()
    first = {r["POLICY_PERIOD"]: r["n_cert"] for r in spark.read.parquet(out).collect()}
    for f in staged[2:]:
        os.rename(os.path.join(scratch, "staging", f), os.path.join(land, f))
    start()
    start()
    final = {r["POLICY_PERIOD"]: r for r in spark.read.parquet(out).collect()}
    from dwellstat.plans.stages import clean_rows
    batch = {r["POLICY_PERIOD"]: r for r in S.period_figures(
        S.scored_periods(clean_rows(spark, small_dir))).collect()}
    assert set(final) == set(batch)
    for p, r in batch.items():
        assert final[p]["n_cert"] == r["n_cert"]
        assert abs(final[p]["mean_epc"] - r["mean_epc"]) < 1e-9
    assert sum(first.values()) < sum(r["n_cert"] for r in final.values())


def test_quarantine_exactly_once(spark, small_dir, scratch):
    land = os.path.join(scratch, "landing")
    land_in_parts(spark, small_dir, land, parts=3)
    stream_args = dict(passed_dir=os.path.join(scratch, "passed"), quarantine_dir=os.path.join(scratch, "q"),
                       checkpoint=os.path.join(scratch, "ck"))
    for _ in range(2):
        S.stream_quarantine(spark, S.certificate_stream(spark, land, "certificates*.parquet"), **stream_args)
    q = spark.read.parquet(stream_args["quarantine_dir"])
    passed = spark.read.parquet(stream_args["passed_dir"])
    n = tables.certificates(spark, small_dir).count()
    assert q.count() + passed.count() == n
    assert q.where(F.size("reasons") == 0).count() == 0
