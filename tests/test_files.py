"""File sources and sinks on files written by the test (made-up certificate rows)."""

import csv
import datetime as dt
import gzip
import os
import zipfile

from dwellstat import preset
from dwellstat.sources import files


def write_rows(path, rows, header=None):
    header = header or preset.CORE_COLUMN_NAMES
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        for r in rows:
            w.writerow([r.get(c, "") for c in header])


ROWS = [{"LMK_KEY": "1", "CURRENT_ENERGY_EFFICIENCY": "61", "LOCAL_AUTHORITY_LABEL": "A, B"},
        {"LMK_KEY": "2", "CURRENT_ENERGY_EFFICIENCY": "NULL", "TOTAL_FLOOR_AREA": "bad"},
        {"LMK_KEY": "3", "CURRENT_ENERGY_EFFICIENCY": "70.5", "POSTCODE": "N/A"}]


def test_typed_csv_binds_by_name(spark, scratch):
    path = os.path.join(scratch, "c.csv")
    write_rows(path, ROWS, header=list(reversed(preset.CORE_COLUMN_NAMES)))
    df = files.scan_csv_typed(spark, path)
    got = {r["LMK_KEY"]: r for r in df.collect()}
    assert df.columns == preset.CORE_COLUMN_NAMES
    assert got["1"]["CURRENT_ENERGY_EFFICIENCY"] == 61.0 and got["1"]["LOCAL_AUTHORITY_LABEL"] == "A, B"
    assert got["2"]["CURRENT_ENERGY_EFFICIENCY"] is None and got["2"]["TOTAL_FLOOR_AREA"] is None
    assert got["3"]["POSTCODE"] is None


def test_zip_extracts_and_bad_archive(spark, scratch):
    src = os.path.join(scratch, "certificates.csv")
    write_rows(src, ROWS)
    land = os.path.join(scratch, "zips")
    os.makedirs(land)
    for name in ["domestic-E1-A.zip", "domestic-E2-B.zip"]:
        with zipfile.ZipFile(os.path.join(land, name), "w") as zf:
            zf.write(src, "certificates.csv")
    with open(os.path.join(land, "domestic-E3-C.zip"), "wb") as fh:
        fh.write(b"this is not a zip archive")
    rows, errors = files.scan_zip_csv(spark, land)
    assert rows.count() == 6
    assert sorted(r["SOURCE_ARCHIVE"] for r in rows.select("SOURCE_ARCHIVE").distinct().collect()) == [
        "domestic-E1-A.zip", "domestic-E2-B.zip"]
    assert [r["archive"].endswith("domestic-E3-C.zip") for r in errors.collect()] == [True]


def test_sinks_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, "a", 2020), (2, None, 2021)], "k int, v string, YEAR int")
    files.write_parquet(df, os.path.join(scratch, "p"), ["YEAR"])
    back = files.scan_parquet_parts(spark, os.path.join(scratch, "p")).select("k", "v", "YEAR")
    assert sorted(back.collect()) == sorted(df.collect())
    files.write_csv(df, os.path.join(scratch, "c"))
    files.write_csv(df, os.path.join(scratch, "c"), append=True)
    assert files.scan_csv_inferred(spark, os.path.join(scratch, "c")).count() == 4


def test_merge_extracts_with_two_layouts(spark, scratch):
    a, b = os.path.join(scratch, "a.csv"), os.path.join(scratch, "b.csv")
    write_rows(a, ROWS)
    write_rows(b, ROWS[:2], header=list(reversed(preset.CORE_COLUMN_NAMES)))
    df = files.merge_extracts(spark, [a, b])
    assert df.count() == 5
    assert sorted(r["CURRENT_ENERGY_EFFICIENCY"] for r in df.collect() if r["LMK_KEY"] == "1") == [61.0, 61.0]


def test_filters_and_lookups(spark):
    from dwellstat.operators import filters, lookups
    df = spark.createDataFrame([("a", 1.0, True), ("b", None, False), (None, 3.0, None)],
                               "k string, x double, f boolean")
    assert filters.filter_membership(df, "k", ["a"]).count() == 1
    assert filters.filter_membership(df, "k", ["a"], exclude=True).count() == 2
    assert filters.drop_incomplete(df, ["k", "x"]).count() == 1
    assert filters.select_numeric(df).columns == ["x"]
    assert filters.select_numeric(df, include_boolean=True).columns == ["x", "f"]
    lk = spark.createDataFrame([("a", "Alpha")], "code string, name string")
    out = {r["k"]: r["name"] for r in lookups.lookup_labels(df, lk, "k", "code", "name").collect()}
    assert out == {"a": "Alpha", "b": None, None: None}
    both = lookups.append_rows(df.select("k"), df.select("x"))
    assert both.count() == 6 and both.columns == ["k", "x"]


def test_exchange_csv_keeps_hard_values(spark, scratch):
    """Text that CSV dialects disagree about, all made up for the test."""
    texts = ["plain", " padded ", "  ", "007", "a,b", 'say "hi"', '"', '""', "back\\slash", "ends in \\", '\\"', "two\nlines", "two\r\nlines", "lone\rreturn",
             "NULL", "NO DATA!", "null", "#note", "Žluťoučký 🏠", " ", "tab\t", "'", "NaN", None]
    at = dt.datetime(2024, 2, 29, 12, 30, 1, 123456)
    rows = [(t, f"x{i}", 0.1 + i, i % 2 == 0 if t else None, at if i % 3 else None, i) for i, t in enumerate(texts)]
    schema = "text string, other string, number double, flag boolean, at timestamp, n int"
    df = spark.createDataFrame(rows * 2, schema).repartition(3)
    path = os.path.join(scratch, "parts")
    files.write_csv_parts(df, path, rows_per_part=9)
    parts = [f for f in os.listdir(path) if f.endswith(".csv.gz")]
    assert len(parts) >= 6
    back = files.read_csv_parts(spark, path, df.schema)
    assert back.schema == df.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    with gzip.open(os.path.join(path, parts[0]), "rt", encoding="utf-8", newline="") as f:
        plain = list(csv.reader(f))
    assert plain[0] == df.columns and all(len(r) == len(df.columns) for r in plain)


def test_exchange_csv_of_no_rows(spark, scratch):
    df = spark.createDataFrame([], "a string, b double")
    files.write_csv_parts(df, os.path.join(scratch, "none"))
    assert files.read_csv_parts(spark, os.path.join(scratch, "none"), df.schema).count() == 0
