"""SimHash groups and benchmark passages against exhaustive comparison. All texts are made up."""

import random
import time
from itertools import combinations

import numpy as np
import xxhash

from dwellstat.llm import decontaminate as D
from dwellstat.llm import simhash as S


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """The smallest index that each fingerprint reaches over links of up to four bits."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for a, b in combinations(range(len(prints)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


def test_fingerprints():
    for text in ("", None, "one", "One two THREE", "É is not É lower a b c d e", "a b c d " * 50, "x y z\tw v"):
        assert S.fingerprint(text) == plain_fingerprint(text)


def test_any_four_positions_hold_a_triple():
    assert all(any(set(t) <= set(four) for t in S._triples()) for four in combinations(range(8), 4))


def test_groups_match_exhaustive_comparison(spark, monkeypatch):
    monkeypatch.setattr(S, "LIST_BLOCK", 5)  # so that long lists are dealt out in blocks
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(20)] + [0]
    prints = base + [rng.choice(base) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 7))) for _ in range(150)]
    signed = [int(x) for x in np.array(prints, np.uint64).view(np.int64)]
    links = S.near_pairs(spark.createDataFrame([(x,) for x in set(signed)], "fp long"))
    found = {r["node"]: r["root"] for r in S.connected_components(links).collect()}
    want = groups(prints)
    same = {}
    for s, w in zip(signed, want):
        assert same.setdefault(w, found.get(s, s)) == found.get(s, s)
    assert len(set(same.values())) == len(same)


def test_rows_keep_their_groups(spark):
    text = "the quick brown fox jumps over the lazy dog and runs away from here"
    rows = [(5, text), (3, text.upper()), (9, None), (8, " \n"), (4, "quite another text about the sea"), (4, "quite another text about the sea")]
    out = S.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in out) == [(3, 3), (4, 4), (4, 4), (5, 3), (8, 8), (9, 8)]
    assert {r["fingerprint"] for r in out if r["doc_id"] in (8, 9)} == {"0" * 16}
    assert S.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def least_edits(passage, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(passage, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_passages_match_full_alignment():
    rng = random.Random(4)
    passages = ["".join(rng.choices("abcdefg hij", k=n)).strip() or "x" * n for n in (12, 19, 20, 22, 23, 40, 90, 200)]
    passages = [D.normal(p) for p in passages if len(D.normal(p)) >= D.LEAST_CHARS]
    index = D.PassageIndex(list(range(len(passages))), passages)
    for _ in range(120):
        n = rng.randrange(len(passages))
        changed = list(passages[n])
        for _ in range(rng.randrange(len(changed) // D.CHARS_PER_EDIT + 3)):
            at = rng.randrange(len(changed))
            changed[at:at + rng.randrange(2)] = rng.choice(["", "z", "q"])
        text = D.normal("before it " + "".join(changed) + " after it")
        want = least_edits(passages[n], text)
        got = [hit for hit in index.find(text) if hit[0] == n]
        assert bool(got) == (want <= len(passages[n]) // D.CHARS_PER_EDIT)
        assert not got or (got[0][3] == want == least_edits(passages[n], text[got[0][1]:got[0][2]]))


def test_every_single_edit_of_a_short_passage_is_found():
    passage = "abcdefghij klmnopqrst"
    index = D.PassageIndex([1], [passage])
    for at in range(len(passage)):
        for changed in (passage[:at] + passage[at + 1:], passage[:at] + "z" + passage[at + 1:], passage[:at] + "z" + passage[at:]):
            assert [hit[3] for hit in index.find(f"before {changed} after")] == [int(passage not in f"before {changed} after")]


def test_repeated_characters_take_seconds():
    index = D.PassageIndex([1, 2], ["-" * 200, "a plain passage of text"])
    started = time.process_time()
    hits = list(index.find("-" * 1_000_000))
    assert 4_000 < len(hits) <= 5_000 and time.process_time() - started < 120


def test_passages_in_rows_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(D, "BLOCK_CHARS", 60)
    items = [(i, f"benchmark question number {i} asks about topic {i * 7919}") for i in range(8)] + [(98, None), (99, "short")]
    docs = [(1, "Well. " + items[3][1].upper() + "\n" + items[3][1] + " and " + items[5][1]), (2, None), (3, ""), (4, "nothing short here")]
    out = D.passages_in(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in out if r["edits"] == 0) == [(1, 3), (1, 3), (1, 5)]
    none = spark.createDataFrame([], "item_id long, text string")
    assert D.passages_in(spark.createDataFrame(docs, "doc_id long, text string"), none).count() == 0
