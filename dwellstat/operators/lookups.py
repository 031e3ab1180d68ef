"""Helpers for joining small lookups into large fact tables.

A lookup whose size is checked at run time becomes either a literal `isin`
list, which Parquet can use to skip row groups, or a broadcast side. Above
the bound the plan falls back to an ordinary shuffled join, so nothing of
unknown size is ever sent whole to every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest list that is inlined as literals into a filter.
MAX_LITERAL_VALUES = 10_000
# Largest row count that is broadcast to every task.
MAX_BROADCAST_ROWS = 2_000_000


def small_values(df: DataFrame, column: str, max_values: int = MAX_LITERAL_VALUES) -> list | None:
    """Distinct non-null values of a column when there are at most `max_values`, else None."""
    rows = (df.select(column).where(F.col(column).isNotNull()).distinct()
            .limit(max_values + 1).collect())
    if len(rows) > max_values:
        return None
    return sorted(r[0] for r in rows)


def keep_members(fact: DataFrame, key: str, members: DataFrame, member_col: str,
                 max_values: int = MAX_LITERAL_VALUES) -> DataFrame:
    """Rows of `fact` whose `key` is one of `members[member_col]` (null never matches)."""
    values = small_values(members, member_col, max_values)
    if values is not None:
        return fact.where(F.col(key).isin(values))
    right = members.select(F.col(member_col).alias("__member")).distinct()
    return fact.join(right, F.col(key) == F.col("__member"), "left_semi")


def member_flag(key: str | Column, values: Sequence) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.coalesce(k.isin(list(values)), F.lit(False))


def join_small(fact: DataFrame, side: DataFrame, on: list[str], how: str = "left",
               max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join an aggregated side table, broadcasting it only when its row count is within bound.

    The side is cached before counting so the count and the join share one
    computation; the cache is a plain cache, recomputed from lineage if an
    executor is lost.
    """
    side = side.cache()
    n = side.count()
    if n <= max_rows:
        side = F.broadcast(side)
    return fact.join(side, on=on, how=how)


def lookup_labels(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str, label: str,
                  as_name: str | None = None) -> DataFrame:
    """Attach a label from a lookup table by key; unmatched keys get null."""
    side = lookup.select(F.col(lookup_key).alias(key), F.col(label).alias(as_name or label)).dropDuplicates([key])
    return join_small(df, side, [key], "left")


def append_rows(*frames: DataFrame) -> DataFrame:
    """Stack tables by column name; columns missing from a table are null there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
