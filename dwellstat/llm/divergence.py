"""How far the sources of a language differ in their words, and the words that set each source apart.

The counts form a matrix for each language, a row for each source and a column for each kept word. Every task
takes some columns as a quadtree: a quadrant without any count is one empty node. Two sources are compared by
walking the tree for both at once. Where both are empty, every word adds the same amount, so the quadrant is
priced by its width alone; only columns that either source holds are reached one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellstat.llm.tables import read, sent_if_small
from dwellstat.plans.workspace import run_dir

MIN_DOCS = 10
TOP_WORDS = 10
SCALE = 1_000_000_000
BLOCK_WORDS = 4096
HELD_WORDS = 1_000_000
NODES = 1 << 20
#: ASCII letters and all bytes of other characters belong to words; A to Z count as a to z.
LETTER_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def _count_words(batches):
    """(lang, source, word, n, docs) of a task's rows; an empty word stands for the group itself."""
    def rows():
        for (lang, source), counts in times.items():
            held = docs[lang, source]
            yield pd.DataFrame({"lang": lang, "source": source, "word": [w.decode("utf-8", "replace") for w in counts],
                                "n": list(counts.values()), "docs": [held[w] for w in counts]})

    times, docs = defaultdict(Counter), defaultdict(Counter)
    for pdf in batches:
        for group, texts in pdf.groupby(["lang", "source"])["text"]:
            total, held = times[group], docs[group]
            total[b""] += 0
            for text in texts:
                found = text.encode("utf-8", "replace").translate(LETTER_BYTES).split()
                total.update(found)
                held.update(set(found))
        if sum(map(len, times.values())) > HELD_WORDS:
            yield from rows()
            times, docs = defaultdict(Counter), defaultdict(Counter)
    yield from rows()


def _levels(full: np.ndarray) -> list[np.ndarray]:
    """The quadtree of a square matrix of flags whose side is a power of two: its nodes, from the root to the cells."""
    levels = [full]
    while len(levels[0]) > 1:
        half = len(levels[0]) // 2
        levels.insert(0, levels[0].reshape(half, 2, half, 2).any((1, 3)))
    return levels


def distances(values: np.ndarray, empty: np.ndarray, full: np.ndarray) -> np.ndarray:
    """Sums over the columns of (p - q)**2 // (p + q), for every pair of rows of `values`.

    Cells without a flag in `full` hold their row's value in `empty`.
    """
    rows, columns = values.shape
    side = 1 << max(rows - 1, columns - 1, 1).bit_length()
    square = np.zeros((side, side), bool)
    square[:rows, :columns] = full
    levels = _levels(square)
    priced, sums = np.zeros((rows, rows), np.int64), np.zeros(rows * rows, np.int64)
    waiting = [(0, np.zeros((1, 3), np.int64))]  # (level, nodes as row of one, row of the other, column)
    while waiting:
        level, nodes = waiting.pop()
        one, other, column = nodes.T
        held = levels[level][one, column] | levels[level][other, column]
        width = side >> level
        for a, b, c in nodes[~held].tolist() if level < len(levels) - 1 else ():
            priced[a * width:(a + 1) * width, b * width:(b + 1) * width] += max(min(width, columns - c * width), 0)
        nodes = nodes[held]
        if level == len(levels) - 1:
            np.add.at(priced, (one[~held], other[~held]), 1)
            a, b, c = nodes.T
            p, q = values[a, c], values[b, c]
            np.add.at(sums, a * rows + b, (p - q) ** 2 // (p + q))
            continue
        corners = np.stack(np.meshgrid((0, 1), (0, 1), (0, 1), indexing="ij"), -1).reshape(-1, 3)
        below = (nodes[:, None] * 2 + corners).reshape(-1, 3)
        half = width // 2
        below = below[(below[:, 0] <= below[:, 1]) & (below[:, 1] * half < rows) & (below[:, 2] * half < columns)]
        waiting += [(level + 1, below[at:at + NODES]) for at in range(0, len(below), NODES)]
    alike = (empty[:, None] - empty) ** 2 // (empty[:, None] + empty)
    return np.triu(priced * alike + sums.reshape(rows, rows), 1)


def _compare_block(pdf: pd.DataFrame) -> pd.DataFrame:
    """(lang, one, other, value) of a language's block of words; rows without a word give each source's empty value."""
    sources = pdf[pdf["word"] == ""].sort_values("source")
    held = pdf[pdf["word"] != ""]
    column, words = pd.factorize(held["word"])
    column = np.argsort(np.argsort(-np.bincount(column, minlength=len(words)), kind="stable"))[column]  # widespread words first
    row = pd.Index(sources["source"]).get_indexer(held["source"])
    empty = sources["p"].to_numpy(np.int64)
    values = np.repeat(empty[:, None], len(words), 1)
    full = np.zeros(values.shape, bool)
    values[row, column], full[row, column] = held["p"], True
    sums = distances(values, empty, full)
    one, other = np.triu_indices(len(sources), 1)
    names = sources["source"].to_numpy()
    return pd.DataFrame({"lang": pdf["lang"].iloc[0], "one": names[one], "other": names[other], "value": sums[one, other]})


def _share(n: Column | str, total: str = "total", words: str = "words") -> Column:
    """1 + floor(SCALE * (n + 2) / (total + 2 * words)), exact for any count."""
    wide = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(25,0)")
    return F.expr("1L") + F.call_function("div", (wide(n) + 2) * F.lit(SCALE).cast("decimal(10,0)"), wide(total) + 2 * wide(words))


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _gap(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      min_docs: int = MIN_DOCS, top_words: int = TOP_WORDS) -> DataFrame:
    """(lang, source, part, item, value, rank): other sources by distance, and the words a source overuses.

    Words are runs of letters, with A to Z in lower case; a language keeps those in at least `min_docs` of its
    texts. Part `pair` lists every other source of the language, the most distant first; part `term` the
    `top_words` words with the greatest gap above the language's own share. Equal values go by name. Missing
    texts and names count as empty ones, repeated rows count again, other columns are not used, and an empty
    table gives no rows. A language without kept words has pairs of distance 0.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    of_word = Window.partitionBy("word", "lang")  # one shuffle by word serves the counts and these sums; words first, as they tell rows apart soonest in a sort
    kept = _written(texts.mapInPandas(_count_words, "lang string, source string, word string, n long, docs long")
                    .repartition("word", "lang").groupBy("word", "lang", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                    .select("lang", "source", "word", "n", F.sum("docs").over(of_word).alias("docs"), F.sum("n").over(of_word).alias("all_n"),
                            (F.min("source").over(of_word) == F.col("source")).alias("first"))
                    .where((F.col("docs") >= min_docs) | (F.col("word") == "")).drop("docs"), "word-counts")
    langs = kept.groupBy("lang").agg(F.count_if(F.col("first") & (F.col("word") != "")).alias("words"), F.sum("n").alias("all_total"))
    groups = sent_if_small(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang"))

    shares = (kept.where("word != ''").join(groups, ["lang", "source"])
              .select("lang", "source", "word", "words", _share("n").alias("p"), _share("all_n", "all_total").alias("q")))
    blocks = F.ceil(F.col("words") / BLOCK_WORDS).cast("int")
    cells = shares.select("lang", F.pmod(F.xxhash64("word"), blocks).cast("int").alias("block"), "source", "word", "p")
    empty = (groups.where("words > 0").select("lang", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "source", F.lit("").alias("word"), _share(F.lit(0)).alias("p"))
             .unionAll(groups.where("words = 0").select("lang", F.lit(0), "source", F.lit(""), F.lit(1).cast("long"))))
    pairs = (cells.unionAll(empty).groupBy("lang", "block").applyInPandas(_compare_block, "lang string, one string, other string, value long")
             .groupBy("lang", "one", "other").agg(F.sum("value").alias("value")))
    both = F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("one").alias("item"))))
    pairs = pairs.select("lang", both.alias("p"), "value").select("lang", "p.source", F.lit("pair").alias("part"), "p.item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("word").alias("item"), _gap("p", "q").alias("value"))
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionAll(ranked(terms).where(F.col("rank") <= top_words))


def divergence_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the words that set each source apart."""
    return source_divergence(read(spark, folder, "documents"))
