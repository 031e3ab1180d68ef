"""Chances of words, counted over a whole collection: a Kneser-Ney model of order one that grows with the collection.

Words travel as 64-bit hashes. Those that make up at least a millionth of all words number a million at most, so
they go to every task as sorted hash arrays; among them are all words common enough to crowd a shuffle. The rest,
however many, stay a distributed table, which the rare words of the texts are joined with.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellstat.llm.ngrams import discounts
from dwellstat.llm.tables import saved

MAX_FREQUENT = 1_000_000
HELD_WORDS = 500_000
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def word_counts(text: str | None) -> Counter:
    """How often each run of letters occurs in a text, in lower case."""
    return Counter((text or "").lower().encode("utf-8", "replace").translate(LETTERS).split())


def hashes(words) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64).view(np.int64)


@dataclass
class WordModel:
    """`words` and `logs` hold the frequent words' hashes, sorted, and their log-chances; `rare` the other counts."""

    words: np.ndarray
    logs: np.ndarray
    rare: DataFrame
    total: int
    discounts: list[float]
    spare: float

    def log_chance(self, n: Column) -> Column:
        """The log-chance of a word that was counted `n` times."""
        kept = n - F.element_at(F.array(*map(F.lit, self.discounts)), F.least(n, F.lit(3)).cast("int"))
        return F.log(kept / F.lit(float(self.total)) + F.lit(self.spare))


def count_words(texts: DataFrame, text: str = "text", max_frequent: int = MAX_FREQUENT) -> WordModel:
    """The model of all words of all texts. What discounts free is spread evenly over the different words."""
    def count(batches):
        held: Counter = Counter()
        for pdf in batches:
            for t in pdf["text"]:
                held.update(word_counts(t))
                if len(held) >= HELD_WORDS:
                    yield pd.DataFrame({"word": hashes(held), "n": list(held.values())}, dtype=np.int64)
                    held = Counter()
        yield pd.DataFrame({"word": hashes(held), "n": list(held.values())}, dtype=np.int64)

    counts = saved(texts.select(F.col(text).alias("text")).mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    seen = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count("*").alias("words"),
                      *[F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]).first()
    total, words = max(seen["total"], 1), max(seen["words"], 1)
    d = discounts(*[max(seen[f"n{k}"], 1) for k in (1, 2, 3, 4)])[1:]
    freed = d[0] * seen["n1"] + d[1] * seen["n2"] + d[2] * (seen["words"] - seen["n1"] - seen["n2"])
    frequent = F.col("n") * max_frequent >= total
    model = WordModel(np.zeros(0, np.int64), np.zeros(0), counts.where(~frequent), total, [float(x) for x in d], float(max(freed, 1) / total / words))
    common = counts.where(frequent).select("word", model.log_chance(F.col("n")).alias("log")).toPandas().sort_values("word")
    model.words, model.logs = common["word"].to_numpy(np.int64), common["log"].to_numpy(np.float32)
    return model


def places(words: np.ndarray, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(where each sought hash would lie in the sorted hashes, whether it is there)."""
    at = np.minimum(np.searchsorted(words, sought), max(len(words) - 1, 0))
    return at, words[at] == sought if len(words) else np.zeros(len(sought), bool)


def frequent_part(words: np.ndarray, logs: np.ndarray, text: str | None) -> tuple[int, int, float]:
    """(words of a text, those of them that are rare, summed log-chances of the others)."""
    found = word_counts(text)
    n = np.fromiter(found.values(), np.int64)
    at, common = places(words, hashes(found))
    return int(n.sum()), int(n[~common].sum()), float(n[common] @ logs[at[common]]) if common.any() else 0.0


def rare_part(rows: DataFrame, model: WordModel, frequent: Broadcast) -> DataFrame:
    """(row, rare_log): the mean log-chance of the rare words of each row of (row long, text).

    `frequent` is the broadcast pair of the frequent words' sorted hashes and log-chances. Rows that repeat have the same mean.
    """
    def pairs(batches):
        for pdf in batches:
            found = [word_counts(t) for t in pdf["text"]]
            sizes = [len(f) for f in found]
            out = pd.DataFrame({"row": np.repeat(pdf["row"].to_numpy(np.int64), sizes), "word": hashes(w for f in found for w in f),
                                "times": np.fromiter((n for f in found for n in f.values()), np.int64)})
            yield out[~places(frequent.value[0], out["word"].to_numpy())[1]]

    log = model.log_chance(F.col("n"))
    return (rows.mapInPandas(pairs, "row long, word long, times long").join(model.rare, "word")
            .groupBy("row").agg((F.sum(F.col("times") * log) / F.sum("times")).alias("rare_log")))
