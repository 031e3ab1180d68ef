"""Rank documents for short queries by the words they share, weighing rare words and short texts higher.

Every task ranks its own documents and keeps the best few for each query. Bitmaps of the documents that hold
a word are packed into one mask per document, so documents that match the same words fall into one group.
No document of a group can score more than the sum of its words' highest contributions; groups are scored in
descending order of this bound, and the rest are left unscored once the bound falls below the last place.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellstat.llm.tables import read

PLACES = 10
BLOCK_CHARS = 4_000_000
CELLS = 4_000_000
FIRST_GROUPS = 16
#: ASCII letters and digits and all bytes of other characters belong to words; A to Z count as a to z.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def word_places(texts: list[str | None], vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's length in words, and (word number, text number, times) sorted by word and text."""
    lengths, cells = np.zeros(len(texts), np.int64), []
    for i, text in enumerate(texts):
        found = words(text)
        lengths[i] = len(found)
        numbers = np.fromiter(map(vocabulary.get, found, repeat(-1)), np.int64, len(found))
        cells.append(numbers[numbers >= 0] * len(texts) + i)
    cells, times = np.unique(np.concatenate(cells) if cells else np.zeros(0, np.int64), return_counts=True)
    return lengths, cells // max(len(texts), 1), cells % max(len(texts), 1), times


def best_of(impacts: np.ndarray, weights: np.ndarray, places: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(columns, scores) that include the best `places` columns of weights @ impacts, of those scoring at least `least`.

    Equal scores go to the column further left. `impacts` has a row for each word and a column for each document.
    """
    masks = np.ascontiguousarray(np.packbits(impacts > 0, axis=0).T)
    kinds, group = np.unique(masks.view(f"V{masks.shape[1]}").ravel(), return_inverse=True)
    holds = np.unpackbits(kinds.view(np.uint8).reshape(len(kinds), -1), axis=1, count=len(weights))
    bound = holds.astype(np.int64) @ (weights * impacts.max(1))
    order = np.argsort(-bound, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    rank, bound = rank[group], bound[order]
    columns, scores, done, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, FIRST_GROUPS
    while done < len(bound) and bound[done] >= least:
        more = np.flatnonzero((rank >= done) & (rank < done + step))
        columns = np.concatenate([columns, more])
        scores = np.concatenate([scores, weights @ impacts[:, more]])
        keep = np.lexsort((columns, -scores))[:places]
        columns, scores = columns[keep], scores[keep]
        if len(scores) == places:
            least = max(least, int(scores[-1]))
        done, step = done + step, step * 2
    return columns[scores >= least], scores[scores >= least]


def _searcher(sent, key: str, places: int, columns: list[str]):
    """Scores the documents of a task, with the queries and the collection's figures in the broadcast `sent`."""
    def run(batches):
        ids, queries, weights, vocabulary, n_texts, n_words = sent.value
        held = [(np.zeros(0, object), np.zeros(0, np.int64)) for _ in ids]
        for pdf in batches:
            pdf = pdf.sort_values("key", na_position="last")
            keys = pdf["key"].astype(object).to_numpy()
            lengths, word, text, times = word_places(list(pdf["text"]), vocabulary)
            size = np.array([10 + 90 * int(n) * n_texts // max(n_words, 1) for n in lengths], np.int64)
            impact = 1_000_000_000 * times // (1000 * times + 8 * size[text])
            starts = np.searchsorted(word, np.arange(len(weights) + 1))
            for q, numbers in enumerate(queries):
                for low in range(0, len(keys), width := max(CELLS // len(numbers), 1)):
                    table = np.zeros((len(numbers), min(width, len(keys) - low)), np.int64)
                    for row, n in enumerate(numbers):
                        at = slice(*(starts[n] + np.searchsorted(text[starts[n]:starts[n + 1]], (low, low + width))))
                        table[row, text[at] - low] = impact[at]
                    old_keys, old = held[q]
                    at, scores = best_of(table, weights[numbers], places, int(old[-1]) if len(old) == places else 1)
                    both = [*zip(old_keys, old.tolist()), *zip(keys[low + at], scores.tolist())]
                    both = sorted(both, key=lambda hit: (-hit[1], pd.isna(hit[0]), 0 if pd.isna(hit[0]) else hit[0]))[:places]
                    held[q] = np.array([k for k, _ in both], object), np.array([s for _, s in both], np.int64)
        rows = [(i, k, s) for i, (keys, scores) in zip(ids, held) for k, s in zip(keys, scores.tolist())]
        yield pd.DataFrame(rows, columns=columns)
    return run


def _counter(sent):
    """(number, n): in how many of a task's texts each word occurs; -1 texts with words, -2 their words."""
    def run(batches):
        vocabulary = sent.value
        held, texts, total = np.zeros(len(vocabulary), np.int64), 0, 0
        for pdf in batches:
            lengths, word, _, _ = word_places(list(pdf["text"]), vocabulary)
            held += np.bincount(word, minlength=len(held))
            texts, total = texts + int((lengths > 0).sum()), total + int(lengths.sum())
        seen = np.flatnonzero(held)
        yield pd.DataFrame({"number": [-1, -2, *seen], "n": [texts, total, *held[seen]]})
    return run


def best_documents(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", query: str = "item_id",
                   query_text: str = "text", places: int = PLACES) -> DataFrame:
    """(query, rank, key, score): the highest-scoring rows of `docs` for each query, `places` of them or all with a score.

    A word's weight falls with the number of texts that hold it, its contribution rises with its times in a
    text and falls with the text's length. Equal scores go to the smaller key, missing keys last; repeated
    rows are each ranked. Rows of `queries` with the same id are one query. Missing and empty texts have no
    words and match nothing. Other columns are not used; empty tables give no rows. Queries are sent out in
    blocks of bounded size, with two passes over the documents for each.
    """
    spark = docs.sparkSession
    asked = queries.groupBy(F.col(query).alias("id")).agg(F.concat_ws(" ", F.collect_list(query_text)).alias("text"))
    blocks = -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS) or 1
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType.simpleString(), queries.schema[query].dataType.simpleString()
    found = None
    for block in range(blocks):
        part = [(r["id"], sorted(set(words(r["text"])))) for r in asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toLocalIterator()]
        part = [(i, terms) for i, terms in part if terms]
        vocabulary = {t: n for n, t in enumerate(sorted({t for _, terms in part for t in terms}))}
        counts = dict(rows.select("text").mapInPandas(_counter(spark.sparkContext.broadcast(vocabulary)), "number long, n long")
                      .groupBy("number").agg(F.sum("n")).collect())
        n_texts = counts.get(-1, 0)
        weights = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * counts.get(n, 0) + 1))) for n in range(len(vocabulary))], np.int64)
        sent = spark.sparkContext.broadcast(([i for i, _ in part], [np.array([vocabulary[t] for t in terms]) for _, terms in part],
                                             weights, vocabulary, n_texts, counts.get(-2, 0)))
        more = rows.mapInPandas(_searcher(sent, key, places, ["id", "key", "score"]), f"id {kind[1]}, key {kind[0]}, score long")
        found = more if found is None else found.unionAll(more)
    order = Window.partitionBy("id").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)
            .select(F.col("id").alias(query), "rank", F.col("key").alias(key), "score"))


def best_documents_of_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark passage best."""
    return best_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
