"""Restartable merges: stopping half way and resuming gives the one-shot result, once."""

import os

from pyspark.sql import functions as F

from dwellstat.operators import windows
from dwellstat.plans import incremental
from dwellstat.plans.stages import selected_archives
from dwellstat.sources import archives, tables


def test_merge_resumes_without_double_append(spark, small_dir, scratch):
    certs = tables.certificates(spark, small_dir)
    sel = selected_archives(spark, small_dir)
    root = os.path.join(scratch, "core")
    first = incremental.merge_incremental(spark, certs, sel, root, max_archives=3)
    assert len(first) == 3
    os.makedirs(os.path.join(root, "_staging", "left-over-from-a-stop"))
    rest = incremental.merge_incremental(spark, certs, sel, root)
    assert not set(first) & set(rest)
    assert incremental.merge_incremental(spark, certs, sel, root) == []
    merged = incremental.read_core(spark, root)
    once = archives.ingest_archives(certs, sel, keep=["SOURCE_ARCHIVE"]).select(*merged.columns)
    assert merged.exceptAll(once).count() == 0 and once.exceptAll(merged).count() == 0


def test_upsert_is_order_independent_and_idempotent(spark, small_dir, scratch):
    certs = tables.certificates(spark, small_dir)
    listing = tables.archive_files(spark, small_dir)
    names = sorted(r[0] for r in certs.select("SOURCE_ARCHIVE").distinct().collect())
    forward = incremental.upsert_incremental(spark, certs, listing, names, os.path.join(scratch, "a"))
    backward = incremental.upsert_incremental(spark, certs, listing, names[::-1] + names[:2],
                                              os.path.join(scratch, "b"))
    batch = windows.latest_version(certs, listing)
    assert batch.count() == certs.select("LMK_KEY").distinct().count()
    for t in (forward, backward):
        assert t.exceptAll(batch).count() == 0 and batch.exceptAll(t).count() == 0


def test_versions_are_dealt_by_key_before_any_sort(spark):
    rows = [("a", "old", 1), ("a", "new", 2), ("a", "new", 2), ("b", "unlisted", 3), ("b", "old", 4), (None, "new", 5)]
    certs = spark.createDataFrame(rows, "LMK_KEY string, SOURCE_ARCHIVE string, n int")
    listing = spark.createDataFrame([("old", 1), ("new", 2)], "file_name string, published_at int")
    latest = windows.latest_version(certs, listing)
    assert latest.columns == certs.columns
    assert sorted(map(tuple, latest.collect())) == [("a", "new", 2), ("b", "old", 4)]
    plan = latest._jdf.queryExecution().sparkPlan().toString() + latest._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan[plan.rindex("Exchange hashpartitioning(LMK_KEY"):]
