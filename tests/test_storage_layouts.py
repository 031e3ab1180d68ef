"""Tables stored as part files or partitions, and rows that land after a first run."""

import numpy as np
import shutil
import uuid
from dwellstat.models.moments import independent_columns
from dwellstat.plans import reports, streams, workspace


def copy_tables(small_dir, target, names=("archive_files", "authorities")):
    for name in names:
        shutil.copy(f"{small_dir}/{name}.parquet", f"{target}/{name}.parquet")


def test_streams_read_part_files_and_partitions(spark, small_dir, scratch):
    copy_tables(small_dir, scratch)
    spark.read.parquet(f"{small_dir}/certificates.parquet").repartition(3).write.parquet(f"{scratch}/certificates.parquet")
    for job in (streams.stream_period_summary, streams.stream_monthly_lodgements, streams.stream_quarantine):
        assert job(spark, scratch).count() == job(spark, small_dir).count() > 0


def test_rows_that_land_in_a_partition_are_seen(spark, small_dir, scratch):
    copy_tables(small_dir, scratch)
    rows = spark.read.parquet(f"{small_dir}/certificates.parquet").selectExpr("*", "pmod(hash(LMK_KEY), 2) half", "1 load")
    total = lambda: sum(r["n"] for r in reports.value_counts(spark, scratch).withColumnRenamed("count", "n").collect())
    before = workspace.folder_fingerprint(spark, scratch)
    rows.where("half = 0").drop("half").write.partitionBy("load").parquet(f"{scratch}/certificates.parquet")
    half = total()
    rows.where("half = 1").drop("half").write.mode("append").partitionBy("load").parquet(f"{scratch}/certificates.parquet")
    assert total() > half > 0 and workspace.folder_fingerprint(spark, scratch) != before


def test_a_rare_level_stays_beside_a_large_measure():
    assert independent_columns(np.diag([1e18, 3.0, 0.0, 1e-3]), range(4)) == [0, 1, 3]


def test_a_partitioned_table_is_written_by_the_tasks_that_hold_its_rows(spark):
    build = lambda: spark.range(0, 300, 1, 3).selectExpr("id", "id % 2 AS half")
    table = workspace.materialized(spark, "halves", "of-300", build, ["half"])
    assert table.groupBy("half").count().orderBy("half").collect() == [(0, 150), (1, 150)]
    assert len(table.inputFiles()) == 6  # three tasks, two values; a shuffle would merge such small parts


def test_a_partitioned_table_is_written_without_sorting_its_rows(spark):
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []

    def build():
        seen.append(int(spark.conf.get(setting, "0")))
        return spark.range(0, 300, 1, 1).selectExpr("id", "id % 2 AS half")
    before = spark.conf.get(setting, None)
    assert workspace.materialized(spark, "unsorted", uuid.uuid4().hex, build, ["half"]).count() == 300
    assert seen[0] >= 2 and spark.conf.get(setting, None) == before  # a file for each value stays open, so Spark plans no sort
