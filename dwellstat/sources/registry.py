"""The artifact registry: a JSON-lines log of written files with their checksums.

Registering hashes every data file of an output folder in Spark (one task
per file via the `binaryFile` source, SHA-256 computed by `sha2`) and
appends one JSON line per file. Files too large for one row are hashed as
streams, in blocks. Reading parses each line against a fixed
schema; lines that do not parse go to a quarantine output with their line
number instead of being dropped silently.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("timestamp_utc", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("_corrupt", T.StringType()),
])

# Data files are everything except hidden files, marker files and checksum side files.
HIDDEN_FILE = r"(^|/)[._][^/]*$|\.crc$"
# Largest file that a task takes whole; Spark's own limit for a row is 2 GB.
MAX_ROW_BYTES = 1 << 30


def parse_lines(lines: DataFrame, line_col: str = "line", no_col: str = "line_no") -> tuple[DataFrame, DataFrame]:
    """(parsed records, quarantined lines) of a registry log table.

    Blank or white-space lines are skipped. A line parses when it is one JSON
    object; `metadata` keeps the object's JSON text.
    """
    text = F.col(line_col)
    nonblank = lines.where(F.length(F.regexp_replace(text, r"\s", "")) > 0)
    parsed = nonblank.select(
        F.col(no_col).alias("line_no"), text.alias("__line"),
        F.from_json(text, RECORD_SCHEMA, {"mode": "PERMISSIVE",
                                         "columnNameOfCorruptRecord": "_corrupt"}).alias("r"))
    is_object = F.regexp_replace(text, r"^\s+", "").startswith("{")
    ok = F.col("r").isNotNull() & F.col("r._corrupt").isNull() & is_object
    good = parsed.where(ok).select(
        "line_no",
        F.try_to_timestamp(F.col("r.timestamp_utc")).alias("timestamp_utc"),
        F.col("r.kind").alias("kind"), F.col("r.path").alias("path"),
        F.col("r.sha256").alias("sha256"), F.col("r.metadata").alias("metadata"))
    bad = parsed.where(~ok).select("line_no", F.col("__line").alias("line"))
    return good, bad


def scan_registry(lines: DataFrame) -> DataFrame:
    """Parsed registry records, newest registration first (ties: later line first)."""
    good, _ = parse_lines(lines)
    return good.orderBy(F.desc_nulls_last("timestamp_utc"), F.desc("line_no"))


def latest_per_path(records: DataFrame) -> DataFrame:
    """The latest registration of every path, how often it was registered and whether its hash changed."""
    latest = F.max(F.struct("timestamp_utc", "line_no", "kind", "sha256"))
    return (records.where(F.col("path").isNotNull()).groupBy("path")
            .agg(latest.alias("m"), F.count(F.lit(1)).alias("n_registrations"),
                 F.count_distinct("sha256").alias("__h"))
            .select("path", F.col("m.line_no").alias("line_no"),
                    F.col("m.timestamp_utc").alias("timestamp_utc"), F.col("m.kind").alias("kind"),
                    F.col("m.sha256").alias("sha256"), "n_registrations",
                    (F.col("__h") > 1).alias("hash_changed"))
            .orderBy("path"))


def streamed_sha256(spark: SparkSession, path: str) -> str:
    """The SHA-256 of a file of any size on any storage Spark reads, a block at a time in bounded memory."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(p)
    try:
        return jvm.org.apache.commons.codec.digest.DigestUtils.sha256Hex(stream)
    finally:
        stream.close()


def checksum_records(spark: SparkSession, folder: str, kind: str, metadata: dict, compute_hash: bool = True,
                     when: dt.datetime | None = None, max_row_bytes: int = MAX_ROW_BYTES) -> DataFrame:
    """One registry record per data file under `folder` (hidden and marker files excluded).

    Tasks hash the files in parallel, each held as a row; the few above `max_row_bytes` are streamed one by one.
    """
    stamp = (when or dt.datetime.now(dt.timezone.utc)).isoformat()
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .where(~F.col("path").rlike(HIDDEN_FILE)))
    hashed = files.select("path", F.lit(None).cast("string").alias("sha256"))
    if compute_hash:
        large = [(r["path"], streamed_sha256(spark, r["path"])) for r in files.where(F.col("length") > max_row_bytes).select("path").collect()]
        hashed = files.where(F.col("length") <= max_row_bytes).select("path", F.sha2("content", 256).alias("sha256"))
        if large:
            hashed = hashed.unionAll(spark.createDataFrame(large, "path string, sha256 string"))
    meta = F.create_map(*[F.lit(x) for kv in metadata.items() for x in kv]) if metadata else \
        F.create_map().cast("map<string,string>")
    return hashed.select(F.lit(stamp).alias("timestamp_utc"), F.lit(kind).alias("kind"), "path", "sha256", meta.alias("metadata"))


def append_records(records: DataFrame, registry_dir: str) -> None:
    """Append records as JSON lines; earlier lines are never rewritten.

    The shuffle keeps the hashing of files parallel and writes only the finished records as one file.
    """
    records.repartition(1).write.mode("append").json(registry_dir)


def read_registry_dir(spark: SparkSession, registry_dir: str) -> DataFrame:
    """A registry folder of JSON-lines files as a (line_no, line) table in file order."""
    raw = spark.read.text(registry_dir).select(F.col("value").alias("line"),
                                               F.input_file_name().alias("__f"))
    from pyspark.sql import Window
    w = Window.orderBy("__f", F.monotonically_increasing_id())
    return raw.select(F.row_number().over(w).cast("bigint").alias("line_no"), "line")
