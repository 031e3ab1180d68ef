"""Drop lines that many documents repeat, with an index of seen lines that grows batch by batch.

The index holds 128-bit line hashes in runs, each sorted and written once. A new batch is merge-anti-joined
with the runs, so that lines already known to be repeated do not enter again, and what is left becomes a run
of its own. When a level holds enough runs, they are merged into one run of the next level. Batches arrive
from the largest document id down, so the first holder of a line is the one that keeps it.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat.llm.tables import read
from dwellstat.plans.workspace import run_dir

MIN_CHARS = 40
MIN_DOCS = 5
BATCHES = 8
RUNS_PER_LEVEL = 4
SENT_ROWS = 1_000_000
SPACES = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class LineRuns:
    """How many documents hold each line, and the largest id among them, as levels of sorted runs."""

    def __init__(self, spark: SparkSession, min_docs: int = MIN_DOCS, runs_per_level: int = RUNS_PER_LEVEL):
        self.spark, self.min_docs, self.runs_per_level = spark, min_docs, runs_per_level
        self.folder = run_dir(spark, "line-runs")
        self.levels: list[list[DataFrame]] = []

    def _all(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionAll, runs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Take in a batch (a, b, doc); all its ids must lie below those of earlier batches."""
        held = lines.select("a", "b", "doc").distinct().groupBy("a", "b").agg(F.max("doc").alias("keeper"), F.count("*").alias("docs"))
        if runs := self._all():
            held = held.join(runs.where(F.col("docs") >= self.min_docs).hint("merge"), ["a", "b"], "left_anti")
        self._store(held, 0)

    def _store(self, rows: DataFrame, level: int) -> None:
        path = f"{self.folder}/{level}-{uuid.uuid4().hex}"
        rows.sortWithinPartitions("a", "b").write.parquet(path)
        self.levels += [[]] if level == len(self.levels) else []
        self.levels[level].append(self.spark.read.schema(rows.schema).parquet(path))
        if len(self.levels[level]) == self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            self._store(_merged(reduce(DataFrame.unionAll, full)), level + 1)

    def repeated(self) -> DataFrame:
        """(a, b, keeper) of the lines that at least `min_docs` documents hold."""
        return _merged(self._all()).where(F.col("docs") >= self.min_docs).drop("docs")


def _merged(runs: DataFrame) -> DataFrame:
    return runs.groupBy("a", "b").agg(F.max("keeper").alias("keeper"), F.sum("docs").alias("docs"))


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACES)), UPPER, UPPER.lower())


def _without(lines: Column, places: Column) -> Column:
    """`lines` without the elements at the ascending 0-based `places`, joined from the slices between them."""
    ends = F.concat(places, F.array(F.size(lines)))
    between = F.transform(ends, lambda end, i: F.slice(
        lines, F.when(i == 0, 1).otherwise(F.get(ends, i - 1) + 2),
        end - F.when(i == 0, 0).otherwise(F.get(ends, i - 1) + 1)))
    return F.flatten(between)


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                        min_docs: int = MIN_DOCS, batches: int = BATCHES) -> DataFrame:
    """(key, n_lines, n_dropped, text): every row without the lines that other documents repeat.

    Lines of at least `min_chars` characters, compared without white space at the ends and with A to Z in
    lower case, that at least `min_docs` documents hold stay only in the document with the largest number
    as key, there as often as they occur. Other lines stay. A missing text is one empty line. Rows with the
    same key count as one document. Rows without a key stay whole and are not counted. Other columns are
    left out; an empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    cuts = rows.agg(F.percentile_approx("doc", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    batch = reduce(lambda n, cut: n + (F.col("doc") <= cut).cast("int"), sorted(set(cuts)), F.lit(0))
    key_of_line = line_key(F.col("line"))
    path = run_dir(spark, "lines")
    (rows.where("doc is not null")
     .select("doc", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
     .where(F.char_length(F.btrim("line", F.lit(SPACES))) >= min_chars)
     .select("doc", "version", "place", F.xxhash64(key_of_line).alias("a"), F.xxhash64(F.lit(1), key_of_line).alias("b"), batch.alias("batch"))
     .write.partitionBy("batch").parquet(path))
    kind = f"doc {docs.schema[key].dataType.simpleString()}, version long, place int, a long, b long, batch int"
    lines = spark.read.schema(kind).parquet(path)

    runs = LineRuns(spark, min_docs)
    for n in range(len(set(cuts)) + 1):
        runs.add(lines.where(F.col("batch") == n))

    dropped = (lines.join(_sent(runs.repeated()), ["a", "b"]).where("doc != keeper")
               .groupBy("doc", "version").agg(F.sort_array(F.collect_set("place")).alias("places")))
    split = F.split("text", "\n")
    return (rows.withColumn("version", F.xxhash64("text"))
            .join(_sent(dropped, F.sum(F.size("places"))), ["doc", "version"], "left")
            .select(F.col("doc").alias(key), F.size(split).cast("long").alias("n_lines"),
                    F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(_without(split, F.col("places")), "\n")).alias(text)))


def _sent(rows: DataFrame, size: Column | None = None) -> DataFrame:
    """The written rows, marked to be sent to every task if they hold at most a million entries."""
    path = run_dir(rows.sparkSession, "repeated")
    rows.write.parquet(path)
    kept = rows.sparkSession.read.schema(rows.schema).parquet(path)
    entries = kept.agg(F.count("*") if size is None else size).first()[0] or 0
    return F.broadcast(kept) if entries <= SENT_ROWS else kept


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's line counts and the checksum of the text that is left."""
    return (drop_repeated_lines(read(spark, folder, "documents"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")))
