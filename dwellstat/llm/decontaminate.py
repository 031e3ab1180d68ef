"""Find passages of a benchmark inside documents, up to a few edits.

A passage of m characters that lies in a text with at most k edits shares at least m + 1 - q - k * q
runs of q characters with it, and these lie on at most k + 1 neighbouring diagonals (position in the text
minus position in the passage). Shared runs are counted in bands of diagonals that overlap enough for one
band to hold them all. Bands that reach the bound are then aligned.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat.llm.tables import read

Q = 10
LEAST_CHARS = 12
CHARS_PER_EDIT = 20
BLOCK_CHARS = 4_000_000
FILTER_BITS = 21
MATCHES = 1 << 20
BANDS = 1 << 40
_BASE = np.uint64(0x100000001B3)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def normal(text: str | None) -> str:
    """Lower case, with every run of white space as one space and none at the ends."""
    return " ".join((text or "").lower().split())


def run_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each run of Q (10) characters, by doubling: runs of 1, 2, 4, 8, then 8 + 2."""
    power = lambda n: np.uint64(pow(int(_BASE), n, 1 << 64))
    one = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    if len(one) < Q:
        return np.zeros(0, np.uint64)
    two = one[:-1] * power(1) + one[1:]
    four = two[:-2] * power(2) + two[2:]
    eight = four[:-4] * power(4) + four[4:]
    return (eight[:-2] * power(2) + two[8:]) * _MIX


def edits(passage: str, region: str) -> tuple[int, int, int] | None:
    """(edits, start, end) of the best place of `passage` inside `region`, or None above its edit budget.

    Keeps only a band of the alignment table: in row i, the places that the region's surplus length and
    the budget allow.
    """
    budget, m = len(passage) // CHARS_PER_EDIT, len(passage)
    at = region.find(passage)
    if at >= 0:
        return 0, at, at + m
    if not budget or not region:
        return None
    width = max(len(region) - m, 0) + 2 * budget + 1
    a = np.frombuffer(passage.encode("utf-32-le", "replace"), np.uint32)
    b = np.full(m + width + 1, 0xFFFFFFFF, np.uint32)
    chars = np.frombuffer(region.encode("utf-32-le", "replace"), np.uint32)
    b[budget:budget + len(chars)] = chars[:m + width + 1 - budget]
    steps = np.arange(width)
    cost, start = np.zeros(width, np.int64), steps.copy()  # column d of row i: the region up to i + d - budget
    for i in range(m):
        down = np.append(cost[1:] + 1, m)
        across = cost + (b[i:i + width] != a[i])
        down_first = down < across
        cost = np.where(down_first, down, across)
        start = np.where(down_first, np.append(start[1:], 0), start)
        run = np.minimum.accumulate(cost - steps)
        source = np.maximum.accumulate(np.where(cost - steps == run, steps, 0))
        cost, start = run + steps, start[source]
    best = int(cost.argmin())
    if cost[best] > budget:
        return None
    return int(cost[best]), max(int(start[best]) - budget, 0), min(max(best + m - budget, 0), len(region))


class PassageIndex:
    """The runs of a block of passages, sorted by hash, with a bit table that screens out most others."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids, self.texts = ids, texts
        hashes = [run_hashes(t) for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes]) if hashes else np.zeros(0, int)
        flat = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        self.hashes, self.owner, self.place = flat[order], owner[order], place[order]
        self.screen = np.zeros(1 << FILTER_BITS, bool)
        self.screen[self.hashes >> np.uint64(64 - FILTER_BITS)] = True
        length = np.array([len(t) for t in texts], np.int64)
        self.budget = length // CHARS_PER_EDIT
        self.bound = length + 1 - Q - self.budget * Q  # at least 1, as a passage has 20 characters for each edit

    def regions(self, text: str) -> list[tuple[int, int]]:
        """(passage number, first diagonal) of every band that shares enough runs with a passage."""
        own = run_hashes(text)
        at = np.flatnonzero(self.screen[own >> np.uint64(64 - FILTER_BITS)])
        bands, shared = np.zeros(0, np.int64), np.zeros(0, np.int64)
        first = np.searchsorted(self.hashes, own[at], "left")
        times = np.searchsorted(self.hashes, own[at], "right") - first
        cuts = np.searchsorted(np.cumsum(times), np.arange(MATCHES, times.sum() + 1, MATCHES), "right")
        for part in np.split(np.arange(len(at)), cuts):
            more, counts = np.unique(self._bands(at[part], first[part], times[part], len(text)), return_counts=True)
            bands, place = np.unique(np.concatenate([bands, more]), return_inverse=True)
            shared = np.bincount(place, np.concatenate([shared, counts]), len(bands)).astype(np.int64)
        owner, band = np.divmod(bands, BANDS)
        near = shared >= self.bound[owner]
        return [(int(o), int(b * (self.budget[o] + 1))) for o, b in zip(owner[near], band[near] - BANDS // 2)]

    def _bands(self, at: np.ndarray, first: np.ndarray, times: np.ndarray, length: int) -> np.ndarray:
        """A number for passage and band of each match, a text position counting once for a band.

        Without that, a character repeated in both texts would match everywhere and fill each band many times.
        """
        hit = np.repeat(first, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        owner, position = self.owner[hit], np.repeat(at, times)
        band = owner * BANDS + BANDS // 2 + (position - self.place[hit]) // (self.budget[owner] + 1)
        new = np.ones(len(band), bool)
        new[1:] = (band[1:] != band[:-1]) | (position[1:] != position[:-1])  # matches of a position come by passage and place
        position, band = position[new], band[new]
        low = band - 1  # bands are two steps wide, so each diagonal lies in two of them
        again = np.zeros(len(band), bool)
        again[:-1] = (band[1:] == low[:-1]) & (position[1:] == position[:-1])
        return np.concatenate([band, low[~again]])

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(passage id, start, end, edits) of each place of a passage, the best of overlapping ones."""
        found: dict[int, list[tuple[int, int, int]]] = {}
        for o, diagonal in self.regions(text):
            slack = int(self.budget[o])
            low = max(diagonal - slack, 0)
            region = text[low:diagonal + 2 * (slack + 1) + len(self.texts[o]) + slack]
            if hit := edits(self.texts[o], region):
                found.setdefault(o, []).append((hit[0], low + hit[1], low + hit[2]))
        for o, hits in found.items():
            kept: list[tuple[int, int]] = []  # apart from each other, in order
            for cost, start, end in sorted(set(hits)):
                n = bisect(kept, (start, end))
                if (not n or kept[n - 1][1] <= start) and (n == len(kept) or end <= kept[n][0]):
                    kept.insert(n, (start, end))
                    yield self.ids[o], start, end, cost


def passages_in(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, item, start_char, end_char, edits): every benchmark passage found in a row of `docs`.

    Both sides are compared in lower case with single spaces, and positions count in that form. One edit
    is allowed for every 20 characters of a passage. Passages under 12 characters, and empty or missing
    texts, match nothing; repeated rows are each reported. The benchmark is sent out in blocks of bounded
    size, with one pass over the documents for each block.
    """
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.length(item_text))).first()[0] or 0
    blocks = -(-size // BLOCK_CHARS) or 1
    items = benchmark.select(F.col(item).alias("id"), F.col(item_text).alias("text"))
    kind = docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    schema = f"`{key}` {kind[0]}, `{item}` {kind[1]}, start_char long, end_char long, edits int"
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    found = None
    for block in range(blocks):
        part = [(r["id"], normal(r["text"])) for r in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toLocalIterator()]
        part = [(i, t) for i, t in part if len(t) >= LEAST_CHARS]
        sent = spark.sparkContext.broadcast(([i for i, _ in part], [t for _, t in part]))

        def search(batches, sent=sent):
            index = PassageIndex(*sent.value)
            for pdf in batches:
                hits = [(k, *hit) for k, t in zip(pdf["key"], pdf["text"]) for hit in index.find(normal(t))]
                yield pd.DataFrame(hits, columns=[key, item, "start_char", "end_char", "edits"])

        more = rows.mapInPandas(search, schema)
        found = more if found is None else found.unionAll(more)
    return found


def benchmark_passages_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and number of edits."""
    return passages_in(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
