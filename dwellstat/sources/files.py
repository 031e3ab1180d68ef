"""File sources and sinks: typed CSV scans, part-file folders, zipped extracts, and writers.

CSV columns are read as text and bound by name (never by position), common
null tokens become nulls, and numbers are converted with `try_cast`, so a
bad value gives a null instead of failing the scan. Quoted fields may hold
line breaks, so a plain CSV file is read by one task; `extracts` splits large ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dwellstat import preset
from dwellstat.sources import extracts

NULL_TOKENS = ["", "NA", "N/A", "NULL", "None", "nan", "NaN"]


def _typed(df: DataFrame, columns: Sequence[tuple[str, str]], extra: Sequence = ()) -> DataFrame:
    missing = [c for c, _ in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns: {missing}")
    out = []
    for c, t in columns:
        text = F.when(~F.trim(F.col(c)).isin(NULL_TOKENS), F.col(c))
        out.append((text if t == "string" else text.try_cast(t)).alias(c))
    return df.select(*out, *extra)


def scan_csv_typed(spark: SparkSession, path: str | list[str],
                   columns: Sequence[tuple[str, str]] = preset.CORE_COLUMNS) -> DataFrame:
    """Header CSV files, the named columns with declared types; a missing column is an error."""
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
           .option("inferSchema", False).csv(path))
    return _typed(raw, columns)


def scan_csv_inferred(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Header CSV with inferred types, optionally cut to some columns (for small result tables)."""
    df = spark.read.option("header", True).option("escape", '"').option("multiLine", True).option("inferSchema", True).csv(path)
    return df.select(*columns) if columns else df


def scan_csv_parts(spark: SparkSession, pattern: str, tolerate_bad: bool = True) -> DataFrame:
    """Many (gzip or plain) CSV part files as one table; malformed lines give nulls when tolerated."""
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True).option("mode", "PERMISSIVE" if tolerate_bad else "FAILFAST")
            .csv(pattern))


# One dialect for both directions: RFC 4180 quoting, nothing trimmed, an empty field for null, UTC instants to the microsecond.
EXCHANGE_CSV = {"header": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "", "lineSep": "\n", "encoding": "UTF-8", "timeZone": "UTC",
                "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
ROWS_PER_PART = 1_000_000


def write_csv_parts(df: DataFrame, path: str, rows_per_part: int = ROWS_PER_PART) -> None:
    """Gzip-compressed CSV parts that any tool can read, each with a header and at most `rows_per_part` rows.

    A reader takes a compressed part as a whole, so the bound on rows is what keeps later reads parallel.
    """
    df.write.options(**EXCHANGE_CSV, compression="gzip", maxRecordsPerFile=rows_per_part).csv(path)


def read_csv_parts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that `write_csv_parts` wrote, with the same values and types; only empty text comes back as null.

    A damaged part or another header is an error.
    """
    return spark.read.options(**EXCHANGE_CSV, multiLine=True, mode="FAILFAST", enforceSchema=False).schema(schema).csv(path)


def scan_parquet_parts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder)


def write_csv(df: DataFrame, path: str, append: bool = False) -> None:
    """CSV with a header; replaces earlier output unless appending."""
    df.write.mode("append" if append else "overwrite").option("header", True).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    """Parquet, optionally partitioned; partitioned writes are rebalanced on the partition columns."""
    partition_by = list(partition_by)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_json(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("overwrite").json(path)


def scan_zip_csv(spark: SparkSession, path: str, member: str = extracts.MEMBER,
                 columns: Sequence[tuple[str, str]] = preset.CORE_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """(rows, unread archives) of the member CSV inside every zip archive below `path`, on any storage Spark reads.

    An archive counts wholly or not at all. Rows carry SOURCE_ARCHIVE, the archive's file name.
    """
    landed = extracts.landed_files(spark, path, "*.zip")
    report = extracts.archive_report(landed, "path", member=member).cache()
    rows = extracts.merge_zip_archives(landed, report, "path", member=member, columns=columns)
    unread = report.where(F.col("status") != extracts.READ)
    return (rows.withColumn("SOURCE_ARCHIVE", F.element_at(F.split("SOURCE_ARCHIVE", "/"), -1)),
            unread.select(F.col("path").alias("archive"), F.coalesce("detail", "status").alias("error")))


def csv_header(spark: SparkSession, path: str) -> str:
    """The first line of a CSV file, read from the file system (a few bytes per file)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def merge_extracts(spark: SparkSession, paths: Sequence[str],
                   columns: Sequence[tuple[str, str]] = preset.CORE_COLUMNS) -> DataFrame:
    """Union of many CSV extracts whose column layouts may differ, cut to the declared columns.

    A multi-file CSV scan takes its column names from one header and binds
    the other files by position, so files are grouped by header line and
    each group is one scan; the groups are combined by column name. Rows
    are kept as they are (no de-duplication).
    """
    groups: dict[str, list[str]] = {}
    for p in paths:
        groups.setdefault(csv_header(spark, p), []).append(p)
    parts = [scan_csv_typed(spark, ps, columns) for ps in groups.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
