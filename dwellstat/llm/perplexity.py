"""Quality rules: count-based rules and perplexity bands per language.

Two language models counted over the whole collection give each text a perplexity by its characters and one
by its words. Texts far below the usual range of their language are boilerplate and repetition, texts far above
it are noise: odd characters show in the first, lists of unusual words in the second. The characters' model has a
fixed size; the words' model grows with the collection.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat.llm import ngrams, word_model, word_stats
from dwellstat.llm.tables import once_per_worker, read, saved

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Quartile distances from the quartiles to the ends of the band. Beyond them lie
# many poor texts and hardly any good ones; each end is set by its own count of both.
LOWER_WIDTH, UPPER_WIDTH = 3.0, 2.5
WORD_WIDTH = 4.0
MEASURES = ("log_perplexity", "word_log_perplexity")


def measures_of(spark: SparkSession, runs: np.ndarray, counts: np.ndarray, words):
    """A column function giving a text's counts, its log-perplexity per symbol, and the log-chances of its frequent words.

    `words` is the broadcast pair of the frequent words' hashes and their log-chances.
    """
    model, key = spark.sparkContext.broadcast((runs, counts)), uuid.uuid4().hex

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_perplexity double, "
                  "letter_words long, rare_words long, frequent_logs double")
    def measure(text: pd.Series) -> pd.DataFrame:
        table = once_per_worker(key, lambda: np.log(ngrams.probabilities(*model.value)))
        out = pd.DataFrame([word_stats.base_counts(t) for t in text],
                           columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])
        by_word = pd.DataFrame([word_model.frequent_part(*words.value, t) for t in text], columns=["letter_words", "rare_words", "frequent_logs"])
        return pd.concat([out.assign(log_perplexity=-ngrams.mean_over_text(table, list(text))), by_word], axis=1)

    return measure


def quality_verdicts(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                     lower_width: float = LOWER_WIDTH, upper_width: float = UPPER_WIDTH, word_width: float = WORD_WIDTH) -> DataFrame:
    """Per row of `docs`: its word and line counts, its two log-perplexities, and whether it is kept.

    A text fails the base rules with fewer than 50 words or with more than half of its words in repeated
    three-word windows. Of the rest, those are kept whose log-perplexities both lie within the bands of their
    language: the quartiles of that language's passing texts, widened by `lower_width` and `upper_width` times
    their distance for characters and by `word_width` times it for words. A text without letters has a
    log-perplexity of 0 by its words. Missing texts count as empty and fail; missing languages form one language of their own.
    Repeated rows are judged alike. Columns of `docs` beside the three named ones are not returned.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = ngrams.sorted_counts(ngrams.run_counts(rows.select(F.lit(0).alias("part"), "text")))
    runs, n = counts.get(0, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
    words = word_model.count_words(rows)
    frequent = spark.sparkContext.broadcast((words.words, words.logs))
    named = rows.withColumn("row", F.xxhash64("id", "text"))  # only rows that repeat share a name
    rare = word_model.rare_part(named.select("row", "text"), words, frequent)
    logs = F.col("frequent_logs") + F.col("rare_words") * F.coalesce("rare_log", F.lit(0.0))
    measured = saved(named.select("row", "id", "lang", measures_of(spark, runs, n, frequent)("text").alias("m"))
                     .select("row", "id", "lang", "m.*").join(rare, "row", "left")
                     .withColumn("word_log_perplexity", -logs / F.greatest("letter_words", F.lit(1)))
                     .drop("row", "letter_words", "rare_words", "frequent_logs", "rare_log")
                     .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                                 | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))))
    quartiles = (measured.where("not base_failed").groupBy(F.col("lang").alias("of"))
                 .agg(*[F.percentile_approx(m, [0.25, 0.75], 10_000).alias(m) for m in MEASURES]))
    ends = []
    for m, name, below, above in zip(MEASURES, ("band", "word_band"), (lower_width, word_width), (upper_width, word_width)):
        first, third = F.col(m)[0], F.col(m)[1]
        ends += [(first - (third - first) * below).alias(f"{name}_lower"), (third + (third - first) * above).alias(f"{name}_upper")]
    bands = quartiles.select("of", *ends)
    within = F.col(MEASURES[0]).between(F.col("band_lower"), F.col("band_upper")) & F.col(MEASURES[1]).between(F.col("word_band_lower"), F.col("word_band_upper"))
    return (measured.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left")
            .select(F.col("id").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~F.col("base_failed") & within).alias("kept"),
                    *MEASURES, "band_lower", "band_upper", "word_band_lower", "word_band_upper"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts and the verdict of the base rules and perplexity bands."""
    return quality_verdicts(read(spark, folder, "documents"))
