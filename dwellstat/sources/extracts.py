"""Certificate extracts read from their content: CSV texts whose layouts differ, and zip archives that hold them.

Content comes as a column, from a table or from Spark's `binaryFile` source, so any storage that Spark reads
will do. A text is first cut between records into pieces of a few megabytes, each with its file's header, and
the pieces are dealt out to all tasks: one very large file takes no longer than many small ones. A piece is then
parsed by the column names of its header.
"""

from __future__ import annotations

import codecs
import csv
import io
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat import preset
from dwellstat.operators.lookups import join_small

MEMBER = "certificates.csv"
PIECE_CHARS = 4_000_000
READ_BYTES = 1 << 20
RECORDS = 20_000
READ, WITHOUT_MEMBER, DAMAGED = "read", "without certificates", "damaged"


def record_pieces(chunks: Iterable[str], size: int) -> Iterator[str]:
    """The text of `chunks` cut after line breaks that end a record, into pieces of about `size` characters.

    A line break ends a record if an even number of quotes stands before it.
    """
    held: list[str] = []
    length, quotes = 0, 0
    for chunk in chunks:
        held.append(chunk)
        length, quotes = length + len(chunk), quotes + chunk.count('"')
        if length < size:
            continue
        text = "".join(held)
        end, cut, before = len(text), text.rfind("\n"), quotes
        while cut >= 0:
            before -= text.count('"', cut, end)
            if before % 2 == 0:
                break
            end, cut = cut, text.rfind("\n", 0, cut)
        if cut >= 0:
            yield text[:cut + 1]
            text, quotes = text[cut + 1:], quotes - before
        held, length = [text], len(text)
    if rest := "".join(held):
        yield rest


def _header_and_pieces(chunks: Iterable[str], size: int) -> Iterator[tuple[str, str]]:
    """(header record, records) pairs; the header goes with every piece, without a byte-order mark."""
    header = None
    for piece in record_pieces(chunks, size):
        if header is None:
            text = io.StringIO(piece.removeprefix("\ufeff"), newline="")
            names = next(csv.reader(text), [])
            out = io.StringIO()
            csv.writer(out).writerow(names)
            header, piece = out.getvalue(), piece.removeprefix("\ufeff")[text.tell():]
        if piece:
            yield header, piece


def _member_text(content: bytes, member: str) -> Iterator[str]:
    """The text of an archive's member, in chunks; its checksum is compared when the last chunk is read."""
    decode = codecs.getincrementaldecoder("utf-8")()
    with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(member) as data:
        while chunk := data.read(READ_BYTES):
            yield decode.decode(chunk)
        yield decode.decode(b"", True)


def archive_report(archives: DataFrame, name: str = "file_name", content: str = "content", member: str = MEMBER) -> DataFrame:
    """(name, status, detail) of every archive, after reading all of its member.

    An archive is damaged if it is not a whole zip file, or if its member does not match its checksum or is not
    UTF-8. Missing content counts as damaged.
    """
    def check(batches):
        for pdf in batches:
            found = []
            for file, data in zip(pdf["name"], pdf["content"]):
                status, detail = READ, None
                try:
                    with zipfile.ZipFile(io.BytesIO(data or b"")) as archive:
                        status = READ if member in archive.namelist() else WITHOUT_MEMBER
                    if status == READ:
                        for _ in _member_text(data, member):
                            pass
                except (zipfile.BadZipFile, zlib.error, EOFError, ValueError, NotImplementedError, RuntimeError, OSError) as error:
                    status, detail = DAMAGED, f"{type(error).__name__}: {error}"
                found.append((file, status, detail))
            yield pd.DataFrame(found, columns=[name, "status", "detail"])

    return (archives.select(F.col(name).alias("name"), F.col(content).alias("content"))
            .mapInPandas(check, f"`{name}` string, status string, detail string"))


def _pieces(files: DataFrame, name: str, content: str, chunks_of) -> DataFrame:
    """(file, number, header, records), dealt out evenly over the tasks."""
    def cut(batches):
        for pdf in batches:
            for file, data in zip(pdf["file"], pdf["content"]):
                for number, (header, piece) in enumerate(_header_and_pieces(chunks_of(data), PIECE_CHARS)):
                    yield pd.DataFrame({"file": [file], "number": [number], "header": [header], "records": [piece]})

    return (files.select(F.col(name).alias("file"), F.col(content).alias("content")).where("content is not null")
            .mapInPandas(cut, "file string, number int, header string, records string").repartition("file", "number"))


def _parsed(pieces: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """The named columns of every record, with declared types, and its file. Empty fields are null."""
    names = [c for c, _ in columns]
    schema = pa.schema([(n, pa.string()) for n in [*names, "file"]])

    def parse(batches):
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for row in batch.to_pylist():
                header = next(csv.reader([row["header"]]))
                if missing := [n for n in names if n not in header]:
                    raise ValueError(f"{row['file']} lacks the columns {', '.join(missing)}")
                places, width, records = [header.index(n) for n in names], len(header), []
                for record in csv.reader(io.StringIO(row["records"], newline="")):
                    if record:
                        records.append(record if len(record) >= width else record + [""] * (width - len(record)))
                    if len(records) == RECORDS:
                        yield arrays(records, places, row["file"])
                        records = []
                yield arrays(records, places, row["file"])

    def arrays(records, places, file):
        fields = list(zip(*records)) or [()] * (max(places) + 1)
        return pa.RecordBatch.from_arrays([pa.array(fields[p], pa.string()) for p in places] + [pa.array([file] * len(records), pa.string())], schema=schema)

    rows = pieces.mapInArrow(parse, ", ".join(f"`{n}` string" for n in [*names, "file"]))
    typed = [F.nullif(F.col(n), F.lit("")) if kind == "string" else F.col(n).try_cast(kind) for n, kind in columns]
    return rows.select(*[c.alias(n) for c, n in zip(typed, names)], F.col("file").alias("SOURCE_ARCHIVE"))


def merge_csv_texts(files: DataFrame, name: str = "file_name", content: str = "content",
                    columns: Sequence[tuple[str, str]] = preset.CORE_COLUMNS) -> DataFrame:
    """Every record of every CSV text, cut to the declared columns, and the file it came from.

    Columns are found by their names in each text's own header, in any order; a text without one of them stops
    the job. Quoted fields may hold commas, doubled quotes and line breaks; line ends and a leading byte-order
    mark do not matter. Empty fields are null, other text is kept as it is, numbers that cannot be read are null.
    Short records are filled up with nulls. Nothing is de-duplicated. Missing texts and mere headers give no rows.
    """
    chunks = lambda text: (text[at:at + PIECE_CHARS] for at in range(0, len(text), PIECE_CHARS))
    return _parsed(_pieces(files, name, content, chunks), columns)


def merge_zip_archives(archives: DataFrame, report: DataFrame, name: str = "file_name", content: str = "content",
                       member: str = MEMBER, columns: Sequence[tuple[str, str]] = preset.CORE_COLUMNS) -> DataFrame:
    """Every record of the archives that `report` (see `archive_report`) found readable, as `merge_csv_texts` returns them.

    An archive counts wholly or not at all. Names must be unique.
    """
    sound = join_small(archives, report.where(F.col("status") == READ).select(name), [name], "left_semi")
    return _parsed(_pieces(sound, name, content, lambda data: _member_text(data, member)), columns)


def landed_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """(path, content) of the files below `path` whose names match `pattern`, each at most 2 GB."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
            .load(path).select("path", "content"))
