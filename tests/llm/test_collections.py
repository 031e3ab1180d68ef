"""Repeated lines, search and source divergence against plain versions. All texts are made up."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from dwellstat.llm import divergence as V
from dwellstat.llm import repeated_lines as L
from dwellstat.llm import search as S

ASCII_LOWER = str.maketrans(L.UPPER, L.UPPER.lower())


def plain_lines(docs, min_chars, min_docs):
    key = lambda line: line.strip(L.SPACES).translate(ASCII_LOWER)
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n") if i is not None else ():
            holders[key(line)].add(i)
    gone = lambda i, k: i is not None and len(k) >= min_chars and len(holders[k]) >= min_docs and max(holders[k]) != i
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not gone(i, key(line))]
        yield i, len(lines), len(lines) - len(kept), "\n".join(kept)


def test_repeated_lines(spark):
    rng = random.Random(3)
    pool = ["All rights reserved by us", "all RIGHTS reserved by us\t", "Ünique Line of text", "ünique line of text", "short", "", " ", "one more common line"]
    docs = [(i, "\n".join(rng.choices(pool, k=rng.randrange(1, 9)))) for i in range(40)]
    docs += [(7, "another text\nOne more common line"), docs[3], docs[3], (None, pool[0]), (50, None), (51, ""), (52, "\n\n"),
             (-4, "\n".join(pool * 300))]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 a", "2 place", "3 version")
    want = sorted(plain_lines(docs, 10, 5), key=str)
    found = L.drop_repeated_lines(df, min_chars=10)
    assert found.columns == ["doc_id", "n_lines", "n_dropped", "text"]
    assert sorted(map(tuple, found.collect()), key=str) == want and sum(w[2] for w in want) > 900
    assert L.drop_repeated_lines(df.limit(0)).count() == 0


def test_large_drop_tables_are_joined_by_shuffle(spark, monkeypatch):
    monkeypatch.setattr(L, "SENT_ROWS", 0)
    docs = [(i, f"a line that everybody has\nline {i}") for i in range(9)]
    found = L.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), min_chars=10)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_lines(docs, 10, 5), key=str)


def plain_search(docs, queries, places=10):
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
    counts = [Counter(find(t)) for _, t in docs]
    sizes = [sum(c.values()) for c in counts]
    n, total, held = sum(s > 0 for s in sizes), sum(sizes), Counter(w for c in counts for w in c)
    for item, text in queries:
        hits = []
        for (i, _), c, size in zip(docs, counts, sizes):
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * (10 + 90 * size * n // total)))
                        for w in set(find(text)) if c[w])
            hits += [(-score, i is None, i)] if score > 0 else []
        yield from ((item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(hits, key=lambda h: (h[0], h[1], h[2] or 0))[:places], 1))


def test_search(spark, monkeypatch):
    monkeypatch.setattr(S, "FIRST_GROUPS", 1)
    monkeypatch.setattr(S, "CELLS", 90)  # so that long queries see few documents at a time
    rng = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(30)] + ["The", "the", "x-ray", "9"]
    text = lambda k: " ".join(vocabulary[min(int(rng.expovariate(0.15)), 33)] for _ in range(k))
    docs = [(i, text(rng.randrange(30))) for i in range(150)] + [(3, "w1é the"), (3, "w1é the"), (None, "w20é w20é"), (900, None), (901, ""), (902, "the " * 20_000)]
    queries = [(i, text(6)) for i in range(12)] + [(50, None), (51, "?!"), (52, " ".join(vocabulary)), (53, "nowhere")]
    left = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 score", "2 id", "3 key").repartition(3)
    right = spark.createDataFrame(queries, "item_id long, text string").selectExpr("*", "4 id")
    want = list(plain_search(docs, queries))
    assert sorted(map(tuple, S.best_documents(left, right).collect()), key=str) == sorted(want, key=str)
    monkeypatch.setattr(S, "BLOCK_CHARS", 100)
    assert sorted(map(tuple, S.best_documents(left, right).collect()), key=str) == sorted(want, key=str)
    assert S.best_documents(left.limit(0), right).count() == 0 and S.best_documents(left, right.limit(0)).count() == 0


def test_distances_match_every_column(monkeypatch):
    monkeypatch.setattr(V, "NODES", 7)
    rng = np.random.default_rng(1)
    for rows, columns, chance in ((1, 1, 1.0), (5, 40, 0.1), (9, 3, 0.5), (6, 33, 0.0), (4, 16, 1.0)):
        full = rng.random((rows, columns)) < chance
        empty = rng.integers(1, 50, rows)
        values = np.where(full, rng.integers(1, 10**9, (rows, columns)), empty[:, None])
        p, q = values[:, None], values[None]
        assert (V.distances(values, empty, full) == np.triu(((p - q) ** 2 // (p + q)).sum(-1), 1)).all()


def plain_divergence(docs, min_docs, top_words):
    times, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
        times[lang or "", source or ""].update(found)
        held[lang or ""].update(set(found))
    gap = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in held:
        kept = [w for w, n in held[lang].items() if n >= min_docs]
        groups = {s: c for (own, s), c in times.items() if own == lang}
        share = lambda c: {w: 1 + 10**9 * (c[w] + 2) // (sum(c[v] for v in kept) + 2 * len(kept)) for w in kept}
        shares, overall = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        for s, p in shares.items():
            pairs = [(-sum(gap(p[w], shares[o][w]) for w in kept), o) for o in groups if o != s]
            words = [(-gap(p[w], overall[w]), w) for w in kept if groups[s][w] and p[w] > overall[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(words)[:top_words])):
                yield from ((lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1))


def test_source_divergence(spark, monkeypatch):
    monkeypatch.setattr(V, "BLOCK_WORDS", 7)
    monkeypatch.setattr(V, "HELD_WORDS", 20)
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "aBcdé" for b in "xyzé"]
    docs = [(" ".join(rng.choices(words[:10 + len(source or "") * 5], k=rng.randrange(20))), lang, source)
            for lang in ("en", "de", None) for source in ("a", "bb", "", None) for _ in range(12)]
    docs += [(None, "fr", "a"), ("", "fr", "b"), ("only once", "it", "z"), docs[0], docs[0], ("ax " * 30_000, "en", "long")]
    df = spark.createDataFrame(docs, "text string, lang string, source string").selectExpr("*", "1 n", "2 word", "3 p").repartition(4)
    assert sorted(map(tuple, V.source_divergence(df, min_docs=4, top_words=3).collect())) == sorted(plain_divergence(docs, 4, 3))
    assert V.source_divergence(df.limit(0)).count() == 0
