"""Perplexity bands, toxicity and quality scores on invented texts."""

import math
import random
import re
from collections import Counter
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwellstat.llm import ngrams, perplexity, quality, toxicity, word_model, word_stats
from dwellstat.llm.tables import read

DOCS = "doc_id long, text string, lang string, n_words string"


def roc_auc(pdf, label):
    ranks, ones = pdf["score"].rank(), pdf[label].sum()
    return (ranks[pdf[label] == 1].sum() - ones * (ones + 1) / 2) / ones / (len(pdf) - ones)


def plain_repeats(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return len(hit)


def test_word_counts_match_a_plain_count():
    rng = random.Random(5)
    for n in (0, 1, 2, 3, 10, 40):
        text = "".join(rng.choice("ab# \n\t") for _ in range(n * 6))
        words, chars, marks, lines, repeats = word_stats.base_counts(text)
        split = text.split()
        held = [x for x in text.split("\n") if x.strip()]
        assert (words, chars, marks) == (len(split), sum(map(len, split)), text.count("#"))
        assert lines == sum(x in held[:i] for i, x in enumerate(held))
        assert repeats == plain_repeats(split)
    assert word_stats.base_counts(None) == (0, 0, 0, 0, 0)
    assert word_stats.base_counts("a b  ")[:2] == (2, 4)  # only ASCII white space separates words


def test_probabilities_sum_to_one_and_follow_the_counts():
    texts = ["the cat sat on the mat", "the dog sat", ""]
    runs = np.concatenate([r for _, _, r in ngrams.packed_runs(texts)])
    p = ngrams.probabilities(*np.unique(runs.astype(np.int64), return_counts=True))
    assert np.allclose(p.reshape(-1, ngrams.SYMBOLS).sum(1), 1, atol=1e-4) and p.min() > 0
    mean = ngrams.mean_over_text(np.log(p), ["the cat sat", "zqxj vkwp", None])
    assert mean[0] > mean[1] and mean[2] == 0


def test_long_texts_are_scored_in_sections(monkeypatch):
    table = np.random.default_rng(1).normal(size=ngrams.RUNS).astype(np.float32)
    texts = ["some words and more words " * 30, "", "x"]
    whole = ngrams.mean_over_text(table, texts)
    monkeypatch.setattr(ngrams, "SECTION", 7)
    monkeypatch.setattr(ngrams, "BATCH", 50)
    assert np.allclose(ngrams.mean_over_text(table, texts), whole, atol=1e-5)


def test_highest_passage_matches_a_plain_search(monkeypatch):
    table = np.random.default_rng(2).normal(size=ngrams.RUNS).astype(np.float32)
    texts = ["some words and more words " * 9, "", "x", None, "twelve runs.", "other words here"]
    monkeypatch.setattr(ngrams, "SECTION", 7)
    monkeypatch.setattr(ngrams, "BATCH", 50)
    got = ngrams.highest_passage(table, texts, 12)
    for text, found in zip(texts, got):
        values = [v for _, _, runs in ngrams.packed_runs([text]) for v in table[runs]]
        spans = [values[i:i + 12] for i in range(max(len(values) - 11, 1))]
        assert abs(found - max(np.mean(s) if s else 0 for s in spans)) < 1e-5


def test_a_few_toxic_words_count_in_a_long_text(spark):
    rng = random.Random(4)  # all texts and the insult are made up for the test
    words = "the of and house river stone green walking under never always bright cold old new".split()
    plain = lambda n: " ".join(rng.choices(words, k=n))
    rows = [(i, f"{plain(6)} you zuqqing wexpig {plain(6)}" if i % 2 else plain(15), "en", "") for i in range(400)]
    rows += [(1000, f"{plain(400)} you zuqqing wexpig {plain(400)}", "en", ""), (1001, plain(800), "en", "")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    out = {r["doc_id"]: r["predicted"] for r in toxicity.toxicity_scores(spark.createDataFrame(rows, DOCS), labels).collect()}
    assert (out[1000], out[1001]) == (1, 0)


def test_noise_is_rejected_and_prose_kept(spark):
    rng = random.Random(1)
    words = "the of and house river stone green walking under never always bright cold old new".split()
    prose = [" ".join(rng.choices(words, k=80)) for _ in range(60)]
    noise = "".join(rng.choice("qxzjkv#!%9 ") for _ in range(700))
    rows = [(i, t, None if i % 2 else "en", "other") for i, t in enumerate([*prose, noise, None, "", "too short"])]
    got = {r["doc_id"]: r for r in perplexity.quality_verdicts(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(got) == 64 and all(got[i]["kept"] for i in range(60))
    assert not got[60]["kept"] and not got[60]["base_failed"]
    assert all(got[i]["base_failed"] and not got[i]["kept"] for i in (61, 62, 63))
    assert perplexity.quality_verdicts(spark.createDataFrame([], DOCS)).count() == 0


def test_bands_reject_most_poor_texts_and_keep_the_good(spark, big_dir):
    docs, labels = read(spark, big_dir, "documents"), read(spark, big_dir, "labels")
    out = perplexity.quality_verdicts(docs).where("not base_failed").join(labels, "doc_id").toPandas()
    kept = out.groupby("quality")["kept"].mean()
    assert kept[0] < 0.15 and kept[1] > 0.99


def test_word_perplexity_matches_a_plain_model(spark):
    """Also with hardly any word counted as frequent, with repeated rows, missing ids and one very long text."""
    rng = random.Random(3)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}é" for i in range(300)]
    texts = [" ".join(rng.choices(words, range(300, 0, -1), k=rng.randrange(1, 90))) + ", 12" for _ in range(80)]
    texts += [texts[0]] * 5 + [None, "", "123 456", " ".join(rng.choices(words[:40], k=100_000))]
    rows = [(i if i % 9 else None, t, "en", "x") for i, t in enumerate(texts)]
    split = [re.findall(r"[^\W\d_]+", t or "") for t in texts]
    n = Counter(w for s in split for w in s)
    total, seen = sum(n.values()), [max(sum(c == k for c in n.values()), 1) for k in (1, 2, 3, 4)]
    discount = lambda c: ngrams.discounts(*seen)[min(c, 3)]
    spare = max(sum(map(discount, n.values())), 1) / total / len(n)
    expected = [-sum(math.log((n[w] - discount(n[w])) / total + spare) for w in s) / max(len(s), 1) for s in split]
    docs = spark.createDataFrame(rows, DOCS)
    assert sorted(r["word_log_perplexity"] for r in perplexity.quality_verdicts(docs).collect()) == pytest.approx(sorted(expected))
    model = word_model.count_words(docs, max_frequent=50)
    assert 0 < len(model.words) <= 50 and len(model.words) + model.rare.count() == len(n)
    means = word_model.rare_part(docs.select(F.monotonically_increasing_id().alias("row"), "text"), model, spark.sparkContext.broadcast((model.words, model.logs))).toPandas()["rare_log"]
    rare = set(word_model.hashes(w.encode() for w in n)) - set(model.words)
    kept = [[w for w in s if word_model.hashes([w.encode()])[0] in rare] for s in split]
    assert sorted(means) == pytest.approx(sorted(sum(math.log((n[w] - discount(n[w])) / total + spare) for w in s) / len(s) for s in kept if s))


@pytest.mark.parametrize("scores,label", [(toxicity.toxicity_scores, "toxic"), (quality.quality_scores, "quality")])
def test_scores_hold_on_texts_kept_out_of_training(spark, mid_dir, scores, label):
    docs, labels = read(spark, mid_dir, "documents"), read(spark, mid_dir, "labels")
    out = scores(docs, labels).join(labels, "doc_id").toPandas()
    held = out[out["held_out"]]
    assert out["score"].between(0, 1).all() and len(held) > 40
    assert roc_auc(held, label) > 0.85


@pytest.mark.parametrize("scores,label", [(toxicity.toxicity_scores, "toxic"), (quality.quality_scores, "quality")])
def test_scores_without_both_labels_and_on_odd_texts(spark, scores, label):
    docs = spark.createDataFrame([(1, None, "en", ""), (1, "", "en", ""), (2, "a " * 200_000, None, ""), (None, "x", None, "")], DOCS)
    labels = spark.createDataFrame([(2, None)], f"doc_id long, {label} int")
    assert [r["score"] for r in scores(docs, labels).collect()] == [0.0] * 4
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 60)], f"doc_id long, {label} int")
    docs = docs.unionAll(spark.createDataFrame([(i, "bad words here" if i % 2 else "nice words there", "", "") for i in range(3, 60)], DOCS))
    assert all(0 <= r["score"] <= 1 for r in scores(docs, labels).collect())


def test_logistic_fit_recovers_a_known_curve():
    x = np.repeat([-1.0, 1.0], 1000)
    y = np.concatenate([np.arange(1000) < 100, np.arange(1000) < 900]).astype(float)
    slope, at_zero = toxicity.fit_logistic(x, y)
    assert abs(slope - log(9)) < 0.01 and abs(at_zero) < 0.01
