"""The corpus pipeline on small tables. The short texts are invented here, the tables of the last test are generated."""

import corpus_pipeline as C
from dwellstat.llm import ngrams

import numpy as np

LONG = "the quick brown fox jumps over the lazy dog and runs away from here"


def test_one_row_of_each_group_of_copies_stays(spark):
    other, third = "quite another text about the sea and its waves", "a third one that nobody else has written down yet"
    rows = [(5, LONG), (3, LONG.upper()), (3, LONG.upper()), (None, LONG), (3, other), (7, other), (None, third), (None, third), (9, "alone here")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    kept = C.drop_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted(
        [(3, LONG.upper()), (3, other), (None, third), (9, "alone here")], key=str)
    assert C.drop_copies(spark, docs.limit(0), "").count() == 0


def test_stages_pass_on_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    out = C.run(spark, odd_dir)
    assert out.columns == ["doc_id", "ids", "n_tokens"]
    assert 0 < out.count() < docs.count()
    assert out.where("n_tokens != size(ids)").count() == 0


def test_sparse_ratio_equals_the_full_tables():
    rng = np.random.default_rng(1)
    one, other = (np.unique((rng.zipf(1.3, n) * 7919) % ngrams.RUNS, return_counts=True) for n in (3000, 90_000))
    shared = ngrams.probabilities(*np.unique(rng.integers(0, 64 ** 3, 40_000), return_counts=True), 3)
    want = np.log(ngrams.probabilities(*one, shared=shared) / ngrams.probabilities(*other, shared=shared))
    some = np.concatenate([one[0], other[0], rng.integers(0, ngrams.RUNS, 100_000)]).astype(np.uint32)
    assert np.allclose(ngrams.log_ratio(one, other, shared)[some], want[some], atol=1e-5)
