"""Reproducible sampling and splitting with exact sizes.

Rows are ordered by a seeded hash of their content, so a draw depends only on
the seed and the data, never on partitioning. Taking exactly q rows of a
group is done by threshold, not by sorting the group: the hash is mapped to
u in [0, 1), rows with u below a lower cut are taken outright, and only the
narrow band of rows around the expected cut-off (a few standard deviations
wide) is ranked exactly. Band widths widen automatically for any group whose
band misses the quota, so the result is always exact, and a hot group is
never sorted whole in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellstat.operators.lookups import join_small

_TWO53 = float(2 ** 53)


def uniform_key(seed: int, columns: Sequence[str]) -> Column:
    """A uniform value in [0, 1) from a seeded 64-bit hash of the given columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in columns])
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_TWO53)


def _band(p: float, size: int, widen: float) -> tuple[float, float]:
    sd = math.sqrt(max(p * (1 - p), 1e-12) / max(size, 1))
    d = widen * (6 * sd + 4.0 / max(size, 1))
    return max(0.0, p - d), min(1.0, p + d)


def select_quota(df: DataFrame, groups: Sequence[str], quotas: dict, seed: int,
                 hash_cols: Sequence[str] | None = None, flag: str = "__selected",
                 max_rounds: int = 12) -> DataFrame:
    """Mark exactly `quotas[g]` rows of each group g as selected, by seeded hash order.

    `quotas` maps a tuple of group values to a row count (at most the group's
    size). Groups missing from `quotas` select nothing. Rows are returned
    once each, with a boolean column `flag`.
    """
    groups = list(groups)
    hash_cols = list(hash_cols or df.columns)
    keyed = df.withColumn("__u", uniform_key(seed, hash_cols)).withColumn(
        "__h", F.xxhash64(F.lit(int(seed) + 1), *[F.col(c) for c in hash_cols]))
    sizes = _group_sizes(keyed, groups)
    widen = {g: 1.0 for g in sizes}
    bands = {}
    pending = set(g for g in sizes)
    for _ in range(max_rounds):
        for g in pending:
            q = int(quotas.get(g, 0))
            n = sizes[g]
            if q <= 0:
                bands[g] = (-1.0, -1.0)
            elif q >= n:
                bands[g] = (2.0, 2.0)
            else:
                bands[g] = _band(q / n, n, widen[g])
        cut = _cut_table(df, groups, bands)
        joined = join_small(keyed, cut, groups, "inner")
        stats = (joined.groupBy(*groups)
                 .agg(F.count_if(F.col("__u") < F.col("__lo")).alias("a"),
                      F.count_if((F.col("__u") >= F.col("__lo")) & (F.col("__u") < F.col("__hi"))).alias(
                          "b"))
                 .collect())
        counts = {tuple(r[g] for g in groups): (r["a"], r["b"]) for r in stats}
        pending = set()
        for g, (lo, hi) in bands.items():
            q = min(int(quotas.get(g, 0)), sizes[g])
            a, b = counts.get(g, (0, 0))
            if lo < 0 or lo > 1:
                continue
            if not (a <= q <= a + b):
                widen[g] *= 4.0
                pending.add(g)
        if not pending:
            break
    else:
        for g in pending:
            bands[g] = (0.0, 1.0 + 1e-12)
        cut = _cut_table(df, groups, bands)
        joined = join_small(keyed, cut, groups, "inner")
        stats = (joined.groupBy(*groups)
                 .agg(F.count_if(F.col("__u") < F.col("__lo")).alias("a")).collect())
        counts.update({tuple(r[g] for g in groups): (r["a"], None) for r in stats})
    need = {g: min(int(quotas.get(g, 0)), sizes[g]) - counts.get(g, (0, 0))[0]
            for g in bands if 0 <= bands[g][0] <= 1}
    cut = _cut_table(df, groups, bands, need)
    joined = join_small(keyed, cut, groups, "left")
    in_band = (F.col("__u") >= F.col("__lo")) & (F.col("__u") < F.col("__hi"))
    outside = joined.where(~F.coalesce(in_band, F.lit(False))).withColumn(
        flag, F.coalesce(F.col("__u") < F.col("__lo"), F.lit(False)))
    w = Window.partitionBy(*groups).orderBy("__u", "__h", *hash_cols)
    banded = joined.where(F.coalesce(in_band, F.lit(False))).withColumn(
        flag, F.row_number().over(w) <= F.col("__need"))
    cols = df.columns + [flag]
    return outside.select(*cols).unionByName(banded.select(*cols))


def _group_sizes(df: DataFrame, groups: list[str]) -> dict:
    if not groups:
        return {(): df.count()}
    return {tuple(r[g] for g in groups): r["n"]
            for r in df.groupBy(*groups).agg(F.count(F.lit(1)).alias("n")).collect()}


def _cut_table(like: DataFrame, groups: list[str], bands: dict, need: dict | None = None) -> DataFrame:
    """One row per group with its band [lo, hi) and the rows still needed from the band."""
    from pyspark.sql import types as T
    fields = [T.StructField(g, like.schema[g].dataType) for g in groups]
    rows = [(*g, float(lo), float(hi), int((need or {}).get(g, 0)))
            for g, (lo, hi) in bands.items()]
    schema = T.StructType(fields + [T.StructField("__lo", T.DoubleType()),
                                    T.StructField("__hi", T.DoubleType()),
                                    T.StructField("__need", T.LongType())])
    return like.sparkSession.createDataFrame(rows, schema)


def _quota_select(df: DataFrame, groups: list[str], quotas: dict, seed: int,
                  hash_cols: Sequence[str] | None = None) -> DataFrame:
    if not groups:
        tagged = df.withColumn("__all", F.lit(1))
        out = select_quota(tagged, ["__all"], {(1,): quotas[()]}, seed,
                           hash_cols or df.columns)
        return out.drop("__all")
    return select_quota(df, groups, quotas, seed, hash_cols)


def largest_remainder(sizes: dict, total: int, ties_order: Sequence | None = None) -> dict:
    """Split `total` across groups in proportion to their sizes, leftovers to the largest remainders.

    Ties in remainder go to the group earlier in `ties_order` (default: sorted keys).
    """
    n = sum(sizes.values())
    if n == 0:
        return {g: 0 for g in sizes}
    base = {g: (total * s) // n for g, s in sizes.items()}
    rem = {g: (total * s) % n for g, s in sizes.items()}
    order = list(ties_order) if ties_order is not None else sorted(sizes, key=lambda k: str(k))
    left = total - sum(base.values())
    for g in sorted(sizes, key=lambda k: (-rem[k], order.index(k) if k in order else len(order))):
        if left <= 0:
            break
        base[g] += 1
        left -= 1
    return base


def sample_n(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, reproducible by seed."""
    total = df.count()
    if total <= n:
        return df
    marked = _quota_select(df, [], {(): n}, seed)
    return marked.where("__selected").drop("__selected")


def sample_per_group(df: DataFrame, group: str, n: int, seed: int = 42) -> DataFrame:
    """At most n rows of each non-null group value, without replacement, by seed."""
    rows = df.where(F.col(group).isNotNull())
    sizes = _group_sizes(rows, [group])
    quotas = {g: min(n, s) for g, s in sizes.items()}
    marked = select_quota(rows, [group], quotas, seed)
    return marked.where("__selected").drop("__selected")


def stratified_split(df: DataFrame, label: str, test_fraction: float = 0.2, seed: int = 42,
                     split_col: str = "split") -> DataFrame:
    """Rows tagged 'train' or 'test'; ceil(fraction x N) test rows shared by largest remainder."""
    sizes = _group_sizes(df, [label])
    total = sum(sizes.values())
    n_test = math.ceil(test_fraction * total - 1e-9)
    order = sorted(sizes, key=lambda k: (k[0] is not None, k[0]))
    quotas = largest_remainder(sizes, n_test, order)
    marked = select_quota(df, [label], quotas, seed)
    return marked.withColumn(split_col, F.when(F.col("__selected"), "test").otherwise("train")).drop(
        "__selected")


def stratified_cap(df: DataFrame, label: str, cap: int, seed: int = 42) -> DataFrame:
    """At most `cap` rows, class proportions kept by largest remainder; all rows when under."""
    sizes = _group_sizes(df, [label])
    total = sum(sizes.values())
    if total <= cap:
        return df
    order = sorted(sizes, key=lambda k: (k[0] is not None, k[0]))
    quotas = largest_remainder(sizes, cap, order)
    marked = select_quota(df, [label], quotas, seed)
    return marked.where("__selected").drop("__selected")


def group_split(df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 42,
                split_col: str = "split") -> DataFrame:
    """Send max(1, floor(fraction x D)) of the D distinct keys, with all their rows, to test.

    Keys are drawn by seeded hash among the distinct non-null keys; null keys
    always train. The drawn keys are those that come first in hash order, so the
    last of them tells every row its side, and no row is moved or joined.
    """
    keys = df.where(F.col(key).isNotNull()).select(key).distinct().cache()
    d = keys.count()
    n_test = max(1, math.floor(test_fraction * d)) if d else 0
    order = F.struct(uniform_key(seed, [key]).alias("u"), F.xxhash64(F.lit(int(seed) + 1), F.col(key)).alias("h"), F.col(key).alias("k"))
    last = _quota_select(keys, [], {(): n_test}, seed, [key]).where("__selected").agg(F.max(order).alias("last")).first()["last"]
    keys.unpersist()
    if last is None:
        return df.withColumn(split_col, F.lit("train"))
    end = F.struct(F.lit(last["u"]).alias("u"), F.lit(last["h"]).alias("h"), F.lit(last["k"]).cast(df.schema[key].dataType).alias("k"))
    return df.withColumn(split_col, F.when(F.col(key).isNotNull() & (order <= end), "test").otherwise("train"))
