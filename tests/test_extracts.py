"""CSV texts and zip archives read from their content, against the standard library. Some inputs are damaged on purpose."""

import csv
import io
import random
import zipfile
from collections import Counter

import pytest

from dwellstat import preset
from dwellstat.plans import landing, outputs
from dwellstat.sources import extracts, files

COLUMNS = [("a", "string"), ("b", "double")]


def plain_rows(text, columns=COLUMNS):
    csv.field_size_limit(1_000_000)
    for r in csv.DictReader(io.StringIO(text.removeprefix("\ufeff"), newline="")):
        yield tuple(None if not r[c] else float(r[c]) if kind == "double" else r[c] for c, kind in columns)


def table_text(rng, rows, end="\r\n"):
    out = io.StringIO()
    order = rng.sample(["a", "b", "note"], 3)
    write = csv.DictWriter(out, order, lineterminator=end, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))
    write.writeheader()
    for _ in range(rows):
        write.writerow({"a": rng.choice(["", "007", " é ", 'say "x",\ny', "\r\n\n", "NULL"]), "b": rng.choice(["", "1.5", "-2"]), "note": '"\n"'})
    return out.getvalue()


def test_pieces_end_with_records():
    rng = random.Random(1)
    for n in range(60):
        text = table_text(rng, rng.randrange(30), rng.choice(["\n", "\r\n"]))
        pieces = list(extracts.record_pieces((text[i:i + 7] for i in range(0, len(text), 7)), rng.randrange(1, 90)))
        assert "".join(pieces) == text
        assert [r for p in pieces for r in csv.reader(io.StringIO(p, newline=""))] == list(csv.reader(io.StringIO(text, newline="")))


def test_csv_texts_of_any_layout(spark, monkeypatch):
    monkeypatch.setattr(extracts, "PIECE_CHARS", 100)
    monkeypatch.setattr(extracts, "RECORDS", 3)
    rng = random.Random(2)
    texts = [table_text(rng, n) for n in (0, 1, 40, 40)] + ["\ufeff" + table_text(rng, 9, "\n"), '\ufeff"a",b\n1,2', f"a,b\n{'long ' * 40_000},3\n"]
    df = spark.createDataFrame([*enumerate(texts), (99, None), (100, "")], "file_name int, content string").selectExpr("string(file_name) file_name", "content", "1 a")
    got = extracts.merge_csv_texts(df, columns=COLUMNS).select("a", "b").collect()
    assert Counter(map(tuple, got)) == Counter(r for t in texts for r in plain_rows(t))
    with pytest.raises(Exception, match="lacks the columns b"):
        extracts.merge_csv_texts(spark.createDataFrame([("x", "a,c\n1,2")], "file_name string, content string"), columns=COLUMNS).collect()


def archive(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return out.getvalue()


def test_archives_count_wholly_or_not_at_all(spark, monkeypatch):
    monkeypatch.setattr(extracts, "PIECE_CHARS", 50)
    text = "a,b\n" + "marker,1\n" * 50
    sound = archive({"LICENCE.txt": "free", extracts.MEMBER: text})
    wrong_sum = sound.replace(b"marker,1\nmarker", b"marker,2\nmarker", 1)
    landed = [("sound", sound), ("short", sound[:-30]), ("page", b"<html>gone</html>"), ("sum", wrong_sum), ("none", None),
              ("other", archive({"x/" + extracts.MEMBER: text})), ("latin", archive({extracts.MEMBER: "a,b\né,1".encode("latin-1")}))]
    df = spark.createDataFrame(landed, "file_name string, content binary")
    report = extracts.archive_report(df)
    assert {r["file_name"]: r["status"] for r in report.collect()} == {
        "sound": extracts.READ, "other": extracts.WITHOUT_MEMBER, **dict.fromkeys(["short", "page", "sum", "none", "latin"], extracts.DAMAGED)}
    rows = extracts.merge_zip_archives(df, report, columns=COLUMNS).collect()
    assert Counter(map(tuple, rows)) == {("marker", 1.0, "sound"): 50}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_landed_tables(spark, request, folder):
    folder = request.getfixturevalue(folder)
    texts = spark.read.parquet(f"{folder}/csv_extracts.parquet").collect()
    got = landing.merge_csv_extracts(spark, folder)
    assert got.columns == preset.CORE_COLUMN_NAMES
    assert Counter(map(tuple, got.collect())) == Counter(r for t in texts for r in plain_rows(t["content"], preset.CORE_COLUMNS))
    rows = landing.merge_zip_archives(spark, folder)
    again = spark.read.parquet(outputs.newest(spark, folder, "core_from_archives"))
    report = spark.read.parquet(outputs.newest(spark, folder, "archive_report"))
    read = {r["file_name"] for r in report.where("status = 'read'").collect()}
    assert rows.count() == again.count() > 0 and {r[0] for r in rows.select("SOURCE_ARCHIVE").distinct().collect()} <= read
    assert report.where("status = 'damaged' and detail is null").count() == 0


def test_typed_csv_keeps_quoted_line_breaks(spark, tmp_path):
    (tmp_path / "x.csv").write_text('a,b\n"one\ntwo ""quoted""",3\n')
    assert [tuple(r) for r in files.scan_csv_typed(spark, str(tmp_path / "x.csv"), COLUMNS).collect()] == [('one\ntwo "quoted"', 3.0)]
    assert files.scan_csv_parts(spark, str(tmp_path)).first()["a"] == 'one\ntwo "quoted"'
