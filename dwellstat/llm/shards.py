"""Shards ordered along a Hilbert curve over several metadata columns.

Each column is cut into up to 16 ranges of about equal weight, spread over its whole axis. A row's ranges are a cell of a cube, and the
Hilbert curve visits all cells so that neighbours on the curve are neighbours in the cube. Rows sorted by
curve position and cut into runs of equal length give shards that are narrow in every column at once, so a
filter on any of the columns can skip most files by their minimum and maximum.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellstat.llm.tables import read, saved

SHARDS = 24
BITS = 4
PREFIX_BYTES = 6


def hilbert_positions(dimensions: int, bits: int = BITS) -> list[int]:
    """The curve position of every cell, listed by the cell's number (coordinates joined as bits).

    The curve through a cube of side 2n visits the small cubes in Gray-code order; in each it is the curve
    of side n, turned so that it enters and leaves next to its neighbours.
    """
    n = dimensions
    turn = lambda x, by: ((x >> by % n) | (x << (n - by % n))) & ((1 << n) - 1)

    def position(cell: tuple[int, ...]) -> int:
        found, entry, axis = 0, 0, 0
        for bit in reversed(range(bits)):
            corner = sum(((c >> bit) & 1) << i for i, c in enumerate(cell))
            gray = turn(corner ^ entry, axis + 1)
            step = gray
            for shift in range(1, n):
                step ^= gray >> shift
            found = found << n | step
            first = 0 if not step else (step - 1 & ~1) ^ (step - 1 & ~1) >> 1
            entry ^= turn(first, n - (axis + 1) % n)
            low = step if step % 2 else step - 1
            ones = 0 if not step else (~low & low + 1).bit_length() - 1
            axis = (axis + ones + 1) % n
        return found

    return [position(cell) for cell in product(range(1 << bits), repeat=n)]


def _sortable(df: DataFrame, columns: list[str]) -> list[Column]:
    """Each column as a number in the same order; strings by the bytes after their common beginning."""
    kinds = dict(df.dtypes)
    texts = [c for c in columns if kinds[c] == "string"]
    ends = df.agg(F.lit(0), *[f(F.col(f"`{c}`")).alias(f"{n}{i}") for i, c in enumerate(texts)
                              for n, f in (("low", F.min), ("high", F.max))]).first() if texts else None
    out = []
    for c in columns:
        if c in texts:
            i = texts.index(c)
            low, high = ends[f"low{i}"] or "", ends[f"high{i}"] or ""
            same = next((k for k, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
            tail = F.substring(F.encode(F.substring(F.col(f"`{c}`"), same + 1, PREFIX_BYTES), "UTF-8"), 1, PREFIX_BYTES)
            out.append(F.conv(F.rpad(F.hex(tail), 2 * PREFIX_BYTES, "0"), 16, 10).cast("double"))
        else:
            out.append(F.col(f"`{c}`").cast("double"))
    return out


def hilbert_shards(docs: DataFrame, dimensions: list[str], shards: int = SHARDS, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """(key, size, text_crc32, curve, shard, slot) per row; row counts of shards differ by one at most.

    `size` is the text's UTF-8 bytes plus 8, `slot` counts a shard's rows from 0 in curve order. Missing
    values come first on their axis, missing texts have no bytes, and repeated rows get slots of their
    own. Rows of one cell are ordered by a hash of their key, so that even a cell with most of the rows is
    sorted by many tasks. Texts themselves are not shuffled.
    """
    numbers = [f"d{i}" for i in range(len(dimensions))]
    rows = docs.select(F.col(key).alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
                       F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
                       *[c.alias(n) for n, c in zip(numbers, _sortable(docs, dimensions))])
    cells = 1 << BITS
    shares = [k / cells for k in range(1, cells)]
    edges = rows.agg(*[F.percentile_approx(n, shares, 1000).alias(n) for n in numbers], *[F.max(n).alias(f"{n}_last") for n in numbers]).first()
    cell = F.lit(0)
    for n in numbers:
        between = sorted({e for e in edges[n] or [] if e < edges[f"{n}_last"]})
        over = sum((F.when(F.col(n) > e, 1).otherwise(0) for e in between), F.lit(0))
        # a column with few values would otherwise use only the start of its axis and hardly steer the curve
        cell = cell * cells + F.floor(over * (cells - 1) / max(len(between), 1)).cast("int")
    curve = F.get(F.lit(hilbert_positions(len(dimensions))), cell)
    placed = rows.select("id", "size", "text_crc32", curve.alias("curve"), F.xxhash64(F.col("id").cast("string"), "text_crc32").alias("tie"))
    sorted_runs = saved(placed.repartitionByRange("curve", "tie").withColumn("run", F.spark_partition_id()))

    order = ["curve", "tie", "id", "size", "text_crc32"]
    counts = sorted_runs.groupBy("run").agg(F.count("*").alias("n"))  # one row for each partition
    before = F.coalesce(F.sum("n").over(Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("run", before.alias("before"), F.sum("n").over(Window.partitionBy()).alias("total"))
    rank = F.row_number().over(Window.partitionBy("run").orderBy(*order)) - 1 + F.col("before")
    ranked = sorted_runs.join(F.broadcast(offsets), "run").withColumn("rank", rank)
    return (ranked.withColumn("shard", F.expr(f"cast(rank * {int(shards)} div total as int)"))
            .withColumn("slot", F.expr(f"rank - (shard * total + {int(shards)} - 1) div {int(shards)}"))
            .select(F.col("id").alias(key), "size", "text_crc32", "curve", "shard", "slot"))


def write_shards(docs: DataFrame, placed: DataFrame, folder: str, key: str = "doc_id") -> None:
    """Write the rows of `docs` to one folder for each shard, in slot order within each file."""
    (docs.join(placed.select(key, "shard", "slot"), key).repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of equal row counts, ordered by length, language and source."""
    placed = hilbert_shards(read(spark, folder, "documents"), ["n_chars", "lang", "source"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")
