"""From raw documents to token ids: drop toxic, poor, repeated and benchmark-leaking texts, then encode.

Every stage takes (spark, documents left so far, data folder) and works on all of them. `run` writes each
stage's result and reads it back, so a lost executor never costs more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat.llm import bpe, decontaminate, quality, simhash, toxicity
from dwellstat.llm.tables import read, sent_if_small
from dwellstat.plans.workspace import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that score below 0.5 for toxicity."""
    score = toxicity.train(docs, read(spark, folder, "labels"))
    return docs.where(score("text") < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents whose quality score reaches the classifier's threshold."""
    score = quality.train(docs, read(spark, folder, "labels"))
    return docs.where(score(docs["text"]) >= quality.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates: that with the smallest doc_id, rows without one last.

    Rows are told apart by id and text, as an id may be missing or repeat with other texts.
    """
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.xxhash64("text").alias("version"))
    marked = docs.withColumn("same_row", row)
    groups = simhash.near_duplicate_groups(marked, "same_row")
    kept = marked.join(sent_if_small(groups.where("same_row != component_id").select("same_row").distinct()), "same_row", "left_anti")
    repeated = sent_if_small(groups.groupBy("same_row").count().where("count > 1").select("same_row"))
    if not repeated.isEmpty():
        once = kept.join(repeated, "same_row", "left_semi").dropDuplicates(["same_row"])
        kept = kept.join(repeated, "same_row", "left_anti").unionByName(once)
    return kept.select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents without any benchmark passage."""
    leaks = decontaminate.passages_in(docs, read(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(sent_if_small(leaks), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids, n_tokens): each document's token ids."""
    return bpe.encode_rows(docs)


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor), ("near_duplicates", drop_copies),
          ("decontamination", drop_leaks), ("encoding", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs, out = read(spark, folder, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
