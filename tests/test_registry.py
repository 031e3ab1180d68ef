"""Registry parsing: blank, truncated and repeated lines, and the latest entry per path."""

import json

from dwellstat.sources import registry


def test_parse_and_latest(spark, scratch):
    # Made-up log lines for the test, including a truncated and a blank line.
    rec = lambda ts, path, sha: json.dumps({"timestamp_utc": ts, "kind": "dataset", "path": path,
                                           "sha256": sha, "metadata": {"stage": "imputed"}})
    lines = [rec("2025-01-01T00:00:00+00:00", "a", "1" * 64), "   ", '{"timestamp_utc": "2025-0',
             rec("2025-02-01T00:00:00Z", "a", "2" * 64), rec("2025-02-01T00:00:00Z", "a", "2" * 64),
             rec("2025-01-15T00:00:00Z", "b", None), ""]
    df = spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no bigint, line string")
    good, bad = registry.parse_lines(df)
    assert [r["line_no"] for r in bad.collect()] == [3]
    assert good.count() == 4
    latest = {r["path"]: r for r in registry.latest_per_path(good).collect()}
    assert latest["a"]["line_no"] == 5 and latest["a"]["n_registrations"] == 3
    assert latest["a"]["hash_changed"] is True and latest["b"]["hash_changed"] is False
    assert latest["b"]["sha256"] is None


def test_checksums_match_files(spark, scratch):
    import hashlib
    import os
    df = spark.range(100).toDF("x")
    out = os.path.join(scratch, "t")
    df.coalesce(2).write.parquet(out)
    rows = registry.checksum_records(spark, out, "dataset", {"stage": "imputed"}).collect()
    files = [f for f in os.listdir(out) if f.endswith(".parquet")]
    assert len(rows) == len(files)
    for r in rows:
        path = r["path"].replace("file:", "")
        assert r["sha256"] == hashlib.sha256(open(path, "rb").read()).hexdigest()
    streamed = registry.checksum_records(spark, out, "dataset", {}, max_row_bytes=0).collect()
    assert {(r["path"], r["sha256"]) for r in streamed} == {(r["path"], r["sha256"]) for r in rows}


def test_checksum_of_a_file_above_the_row_limit(spark, scratch):
    import hashlib
    import os
    path = os.path.join(scratch, "large.bin")
    with open(path, "wb") as f:  # 3 GB of zeros that take no room on the disk
        f.truncate(3 << 30)
    digest = hashlib.sha256()
    for _ in range(3 << 6):
        digest.update(bytes(1 << 24))
    assert [r["sha256"] for r in registry.checksum_records(spark, scratch, "dataset", {}).collect()] == [digest.hexdigest()]
