"""SimHash near-duplicates through an inverted index of positional bytes.

A fingerprint has eight bytes. Two fingerprints that differ in at most four bits share at least four bytes
at the same positions, so they meet in a list of this index, whose keys are the bytes at three positions:
the position triples are chosen so that any four positions hold one of them. For each pair that meets, the
shared positional bytes are tallied; pairs below the guaranteed minimum go, the rest have their bits compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from dwellstat.llm.tables import read, saved
from dwellstat.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
LIST_BLOCK = 20_000


def _triples() -> list[tuple[int, int, int]]:
    """Twenty triples of the eight byte positions such that any four positions contain one of them.

    With the positions in three circular parts, these are the triples inside one part and those with two
    positions in a part and one in the next.
    """
    part = [0, 0, 0, 1, 1, 1, 2, 2]
    kinds = {(0, 0, 0), (1, 1, 1), (2, 2, 2), (0, 0, 1), (1, 1, 2), (0, 2, 2)}
    return [t for t in combinations(range(8), 3) if tuple(part[i] for i in t) in kinds]


def fingerprint(text: str | None) -> int:
    """The 64-bit SimHash of a text's word shingles, each counted as often as it occurs."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - SHINGLE_WORDS + 1, 1)
    cuts = map(slice, starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[c], SEED) for c in cuts), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


@F.pandas_udf(LongType())
def fingerprints(text: pd.Series) -> pd.Series:
    """The fingerprint of each text as a signed 64-bit number."""
    return pd.Series(np.array([fingerprint(t) for t in text], np.uint64).view(np.int64))


def _shared_bytes(difference: np.ndarray) -> np.ndarray:
    return (difference.reshape(-1, 1).view(np.uint8).reshape(-1, 8) == 0).sum(1)


def _linked(one: np.ndarray, many: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of the pairs share the guaranteed number of positional bytes, and then differ in few bits."""
    difference = np.bitwise_xor(one, many).view(np.uint64)
    near = np.flatnonzero(_shared_bytes(difference) >= 8 - max_bits)
    return near[np.bitwise_count(difference[near]) <= max_bits]


def spanning_links(members: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect all members of a list that are connected by near pairs, one fewer than members at most.

    Each member reached is compared with the members not reached yet only, so a large group of near
    copies shrinks fast and its pairs are never listed.
    """
    rest = members
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = _linked(at, rest, max_bits)
            if len(near):
                found = rest[near]
                yield from ((int(at), int(f)) for f in found)
                queue.extend(found)
                rest = np.delete(rest, near)


def _links_of_lists(max_bits: int):
    """Links from index rows (key long, fp long) that arrive sorted by key; a key may span batches."""
    def links(keys: np.ndarray, fps: np.ndarray) -> Iterator[pd.DataFrame]:
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        pairs = starts[sizes == 2]
        pairs = pairs[_linked(fps[pairs], fps[pairs + 1], max_bits)] if len(pairs) else pairs
        yield pd.DataFrame({"a": fps[pairs], "b": fps[pairs + 1]})
        large = [link for s, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist())
                 for link in spanning_links(fps[s:s + n], max_bits)]
        yield pd.DataFrame(large, columns=["a", "b"], dtype=np.int64)

    def run(batches):
        keys, fps = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for pdf in batches:
            keys, fps = np.concatenate([keys, pdf["key"]]), np.concatenate([fps, pdf["fp"]])
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last key may go on
            if whole:
                yield from links(keys[:whole], fps[:whole])
                keys, fps = keys[whole:], fps[whole:]
        if len(keys):
            yield from links(keys, fps)

    return run


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links between distinct fingerprints (column fp) that connect exactly those within reach.

    Lists longer than a block are dealt to several keys, one for each pair of blocks, so that no task
    holds more than two blocks of a list.
    """
    if max_bits > 4:
        raise ValueError("the index guarantees pairs of up to 4 differing bits")
    byte = lambda i: F.shiftrightunsigned("fp", 8 * i).bitwiseAND(F.lit(255))
    keys = [F.lit(n << 24).cast("long") + byte(i) * 65536 + byte(j) * 256 + byte(k) for n, (i, j, k) in enumerate(_triples())]
    index = prints.select("fp", F.explode(F.array(*keys)).alias("key"))
    large = (index.groupBy("key").count().where(F.col("count") > LIST_BLOCK)
             .select("key", F.ceil(F.col("count") / LIST_BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (index.join(large, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .select("fp", "key", "blocks", own.alias("own"), other.alias("other"))
             .select("fp", (F.col("key") + F.lit(1 << 30).cast("long") * (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other"))).alias("key")))
    return (dealt.repartition("key").sortWithinPartitions("key")
            .mapInPandas(_links_of_lists(max_bits), "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", max_bits: int = MAX_BITS) -> DataFrame:
    """(key, fingerprint, component_id) per row; the component is the smallest key reachable over links.

    Texts of fewer than four words are one shingle; empty and missing texts have fingerprint zero and are
    linked like any other. Rows with equal fingerprints are linked through that fingerprint once.
    """
    prints = saved(docs.select(F.col(key).alias("id"), fingerprints(text).alias("fp")))
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first"))
    components = connected_components(near_pairs(distinct, max_bits))
    rooted = saved(distinct.join(components.withColumnRenamed("node", "fp"), "fp", "left")
                   .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("fp", "component_id")
    return (prints.join(named, "fp")
            .select(F.col("id").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def simhash_groups_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group of near-duplicates it belongs to."""
    return near_duplicate_groups(read(spark, folder, "documents"))
