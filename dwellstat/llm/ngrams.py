"""Modified Kneser-Ney models over runs of up to four folded characters.

Text is lower-cased and folded, byte by byte of its UTF-8 form, into 64 symbols: white space, letters,
digits, a few classes of punctuation, and the bytes of other scripts. There are at most 64**4 runs of
four, whatever the corpus holds, so a model always fits into memory: this bound is what allows sending
it to every task. A counted model travels as two sorted arrays, packed runs and their counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS, BITS, ORDER = 64, 6, 4
RUNS = SYMBOLS ** ORDER
SECTION = 1 << 18
BATCH = 1 << 18


def _fold_table() -> bytes:
    table = bytearray(256)
    for b in range(256):
        ch = chr(b)
        if b >= 128:
            table[b] = 32 + b % 32
        elif ch.isalpha():
            table[b] = 1 + ord(ch.lower()) - ord("a")
        elif ch.isdigit():
            table[b] = 27
        elif ch in ".,;:'\"-":
            table[b] = 28
        elif ch in "!?":
            table[b] = 29
        elif ch in "#*$%&|<>":
            table[b] = 30
        elif not ch.isspace() and b > 32:
            table[b] = 31
    return bytes(table)


FOLD = _fold_table()
_PAD = bytes(ORDER - 1)


def _sections(texts: Iterable[str | None], shared: int = 0) -> Iterator[tuple[int, bytes]]:
    """(text number, folded bytes) pieces that overlap by three symbols, so every run of four lies in one.

    `shared` is the number of runs that a piece has in common with the next.
    """
    for i, text in enumerate(texts):
        data = _PAD + (text or "").lower().encode("utf-8", "replace").translate(FOLD)
        for start in range(0, max(len(data) - len(_PAD) - shared, 1), SECTION):
            yield i, data[start:start + SECTION + len(_PAD) + shared]


def packed_runs(texts: Iterable[str | None], shared: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batches of (text numbers, runs per piece, packed runs of four); the last symbol is in the low bits."""
    held: list[tuple[int, bytes]] = []
    size = 0

    def batch():
        lengths = np.array([len(b) for _, b in held])
        symbols = np.frombuffer(b"".join(b for _, b in held), np.uint8).astype(np.uint32)
        runs = symbols.copy()
        for back in range(1, ORDER):
            runs[back:] |= symbols[:-back] << np.uint32(BITS * back)
        inside = np.ones(len(runs), bool)
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        for k in range(ORDER - 1):
            inside[starts + k] = False
        return np.array([i for i, _ in held]), lengths - len(_PAD), runs[inside]

    for piece in _sections(texts, shared):
        held.append(piece)
        size += len(piece[1])
        if size >= BATCH:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def mean_over_text(table: np.ndarray, texts: list[str | None]) -> np.ndarray:
    """The mean of `table` at every run of a text; 0 for an empty text."""
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for owner, length, runs in packed_runs(texts):
        sums = np.concatenate([[0.0], np.cumsum(table[runs], dtype=np.float64)])
        ends = np.cumsum(length)
        np.add.at(total, owner, sums[ends] - sums[ends - length])
        np.add.at(count, owner, length)
    return total / np.maximum(count, 1)


def highest_passage(table: np.ndarray | RunTable, texts: list[str | None], width: int) -> np.ndarray:
    """The highest mean of `table` over any `width` successive runs of a text, or over all of a shorter one."""
    best = np.full(len(texts), -np.inf)
    for owner, length, runs in packed_runs(texts, width - 1):
        sums = np.concatenate([[0.0], np.cumsum(table[runs], dtype=np.float64)])
        ends = np.cumsum(length)
        highest = (sums[ends] - sums[ends - length]) / np.maximum(length, 1)
        if (long := length > width).any():
            passages = np.append(sums[width:] - sums[:-width], 0.0)
            bounds = np.stack([(ends - length)[long], ends[long] - width + 1], 1).ravel()
            highest[long] = np.maximum.reduceat(passages, bounds)[::2] / width  # without those across two pieces
        np.maximum.at(best, owner, highest)
    return best


def run_counts(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """(part, run, n): how often each run of `order` symbols occurs, over the rows (part int, text).

    Every task counts its own rows first, so what is shuffled is at most one row for each run and task.
    """
    bins = SYMBOLS ** order

    def count(batches):
        held: dict[int, np.ndarray] = {}
        for pdf in batches:
            for part, rows in pdf.groupby("part"):
                sums = held.setdefault(int(part), np.zeros(bins, np.uint32))
                for _, _, runs in packed_runs(rows["text"]):
                    some, n = np.unique(runs & np.uint32(bins - 1), return_counts=True)
                    sums[some] += n.astype(np.uint32)
        for part, sums in held.items():
            seen = np.flatnonzero(sums)
            for at in range(0, len(seen), 1 << 20):
                some = seen[at:at + (1 << 20)]
                yield pd.DataFrame({"part": part, "run": some, "n": sums[some].astype(np.int64)})

    counted = texts.select(F.col("part").cast("int"), "text").mapInPandas(count, "part int, run int, n long")
    return counted.groupBy("part", "run").agg(F.sum("n").alias("n"))


def sorted_counts(counts: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The counts of each part as sorted runs with their counts; at most 64**order runs a part."""
    pdf = counts.toPandas().sort_values(["part", "run"])
    return {int(part): (rows["run"].to_numpy(np.int64), rows["n"].to_numpy(np.int64))
            for part, rows in pdf.groupby("part")}


def discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """What is taken off a count of 0, 1, 2 and 3 or more, given how many runs have counts of 1 to 4 (1 at least)."""
    rate = ones / (ones + 2 * twos)
    return np.clip([0, 1 - 2 * rate * twos / ones, 2 - 3 * rate * threes / twos, 3 - 4 * rate * fours / threes],
                   [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.85])


def discounted(runs: np.ndarray, counts: np.ndarray, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """(what each context leaves to the order below, what each counted run keeps), as chances.

    There are three discounts, for runs seen once, twice and more often, estimated from the counts of counts.
    """
    contexts = SYMBOLS ** (order - 1)
    discount = discounts(*(max(int((counts == k).sum()), 1) for k in (1, 2, 3, 4)))[np.minimum(counts, 3)]
    context = runs // SYMBOLS
    total = np.bincount(context, counts, contexts)
    spare = np.where(total > 0, np.bincount(context, discount, contexts) / np.maximum(total, 1), 1)
    return spare.astype(np.float32), ((counts - discount) / total[context]).astype(np.float32)


def probabilities(runs: np.ndarray, counts: np.ndarray, order: int = ORDER,
                  shared: np.ndarray | None = None) -> np.ndarray:
    """The chance of a run's last symbol after the symbols before it, for all 64**order packed runs.

    The highest order uses the counts, each lower one the number of different symbols seen before a run.
    What an order's discounts free goes to the order below. `shared` gives the probabilities of one lower
    order from a larger corpus, used in place of this model's own.
    """
    contexts = SYMBOLS ** (order - 1)
    if shared is not None and len(shared) == contexts:
        lower = shared
    elif order == 1:
        lower = np.full(SYMBOLS, 1 / SYMBOLS, np.float32)
    else:
        lower = probabilities(*np.unique(runs % contexts, return_counts=True), order - 1, shared)
    spare, kept = discounted(runs, counts, order)
    p = (spare.reshape(-1, max(contexts // SYMBOLS, 1), 1) * lower.reshape(1, -1, SYMBOLS)).reshape(-1)
    p[runs] += kept
    return p


class RunTable:
    """A value for every packed run: its own if the run was counted, else that of its context.

    Each context has a mask of the symbols counted after it; the set bits before a symbol give its value's place.
    """

    def __init__(self, runs: np.ndarray, values: np.ndarray, of_context: np.ndarray):
        self.values, self.of_context = np.append(values, 0).astype(np.float32), of_context.astype(np.float32)
        self.masks = np.zeros(len(of_context), np.uint64)
        np.bitwise_or.at(self.masks, runs // SYMBOLS, np.uint64(1) << (runs % SYMBOLS).astype(np.uint64))
        self.starts = np.searchsorted(runs, np.arange(len(of_context)) * SYMBOLS).astype(np.int32)

    def __getitem__(self, runs: np.ndarray) -> np.ndarray:
        context = runs // SYMBOLS
        masks, bit = self.masks[context], np.uint64(1) << (runs % SYMBOLS).astype(np.uint64)
        own = self.values[self.starts[context] + np.bitwise_count(masks & (bit - np.uint64(1)))]
        return np.where(masks & bit, own, self.of_context[context])


def log_ratio(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], shared: np.ndarray) -> RunTable:
    """The logarithm of one model's chance of a run over the other's, where both share the order below.

    A run that neither counted has the ratio of what its context leaves to that order, whatever the run.
    """
    runs = np.union1d(one[0], other[0])
    spares, chances = [], []
    for counted in (one, other):
        spare, kept = discounted(*counted)
        p = spare[runs // SYMBOLS] * shared[runs % len(shared)]
        p[np.searchsorted(runs, counted[0])] += kept
        spares.append(spare)
        chances.append(p)
    return RunTable(runs, np.log(chances[0] / chances[1]), np.log(spares[0] / spares[1]))
