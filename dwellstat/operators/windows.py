"""Latest-row-per-key operators: dwelling de-duplication, repeat changes and upserts.

"Latest row per key" is written as a `max` over a struct whose leading
fields are the ordering and whose trailing fields are the row. Spark combines
such aggregates on the map side, so a key that holds a large share of all
rows is reduced within each task before the shuffle instead of being sorted
whole in one task, as a window partitioned by that key would be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellstat.functions import recode as R
from dwellstat.operators.lookups import join_small, keep_members


def _latest(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    cols = df.columns
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                      F.struct(*[F.col(c) for c in cols]).alias("__row"))
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.max(packed).alias("__m"))
            .select(*[F.col("__m.__row")[c].alias(c) for c in cols]))


def latest_per_key(core: DataFrame, key: str = "BUILDING_REFERENCE_NUMBER",
                   date_col: str = "LODGEMENT_DATE", tiebreak: str = "LMK_KEY") -> DataFrame:
    """Latest row per non-null key by ISO date; unreadable or null dates win; then greatest tiebreak."""
    d = R.iso_date(date_col)
    return _latest(core, key, [d.isNull(), d, F.col(tiebreak)])


def repeat_changes(core: DataFrame, labels: DataFrame, label_col: str = "la_label") -> DataFrame:
    """Efficiency change between each dwelling's first and latest usable certificate."""
    rows = keep_members(core, "LOCAL_AUTHORITY_LABEL", labels, label_col)
    d = R.iso_date("LODGEMENT_DATE")
    usable = (rows.select("BUILDING_REFERENCE_NUMBER", "LMK_KEY", d.alias("d"),
                          F.col("CURRENT_ENERGY_EFFICIENCY").alias("e"))
              .where(F.col("BUILDING_REFERENCE_NUMBER").isNotNull() & F.col("d").isNotNull()
                     & R.in_range("e", 1, 100))
              .distinct())
    key = F.struct("d", "LMK_KEY", "e")
    per = (usable.groupBy("BUILDING_REFERENCE_NUMBER")
           .agg(F.count(F.lit(1)).alias("n_certs"), F.min(key).alias("f"), F.max(key).alias("l"))
           .where(F.col("n_certs") >= 2))
    return per.select(
        "BUILDING_REFERENCE_NUMBER", F.col("n_certs").cast("bigint"),
        F.col("f.d").alias("first_date"), F.col("l.d").alias("last_date"),
        F.col("f.e").alias("first_epc"), F.col("l.e").alias("last_epc"),
        (F.col("l.e") - F.col("f.e")).alias("change"),
        F.datediff(F.col("l.d"), F.col("f.d")).cast("int").alias("days"),
    ).orderBy("BUILDING_REFERENCE_NUMBER")


def _with_version(rows: DataFrame, listing: DataFrame) -> DataFrame:
    versions = listing.select(F.col("file_name").alias("SOURCE_ARCHIVE"),
                              F.col("published_at").alias("__published"))
    return join_small(rows, versions, ["SOURCE_ARCHIVE"], "left")


def _version_order() -> list[Column]:
    p = F.col("__published")
    return [p.isNotNull(), p, F.col("SOURCE_ARCHIVE")]


def latest_version(certificates: DataFrame, listing: DataFrame, key: str = "LMK_KEY") -> DataFrame:
    """One current row per key: the row from the latest-published archive.

    Archives missing from the listing rank below all listed ones; equal
    publication times go to the greater archive name.

    A key has few versions, so combining them before the shuffle would sort all whole rows once more and save
    little: rows are dealt by key first, and sorted once where they arrive.
    """
    cols = certificates.columns
    rest = [c for c in cols if c not in (key, "SOURCE_ARCHIVE")]
    versioned = _with_version(certificates.where(F.col(key).isNotNull()).repartition(F.col(key)), listing)
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(_version_order())], F.struct(*rest).alias("__row"))
    latest = versioned.groupBy(key).agg(F.max(packed).alias("__m"))
    found = {key: F.col(key), "SOURCE_ARCHIVE": F.col("__m.__o2")}
    return latest.select(*[(found[c] if c in found else F.col("__m.__row")[c]).alias(c) for c in cols])


def merge_upsert(target: DataFrame, incoming: DataFrame, listing: DataFrame,
                 key: str = "LMK_KEY") -> DataFrame:
    """Upsert incoming rows into a target keyed table: new keys inserted, later versions replace.

    The rule is a maximum per key, so merging is order-independent and
    merging the same archive twice changes nothing.
    """
    cols = target.columns
    both = target.unionByName(incoming.select(*cols))
    return latest_version(both, listing, key).select(*cols)


def version_changes(certificates: DataFrame, listing: DataFrame, key: str = "LMK_KEY", watched: str = "CURRENT_ENERGY_EFFICIENCY") -> DataFrame:
    """(key, from_archive, to_archive, changed_columns, old_efficiency, new_efficiency) of each version that differs from the one before.

    A key has one version for each archive, in order of publication; archives missing from the listing come
    first, equal times go by name. Nulls equal each other only. Keys with a single version, nearly all of them,
    are left out by a first pass over two columns, so that few whole rows are moved.
    """
    archive = F.col("SOURCE_ARCHIVE")
    several = certificates.groupBy(key).agg(F.min(archive).alias("a"), F.max(archive).alias("b")).where("a != b").select(key)
    versions = _with_version(join_small(certificates, several, [key], "left_semi").dropDuplicates([key, "SOURCE_ARCHIVE"]), listing)
    columns = [c for c in certificates.columns if c not in (key, "SOURCE_ARCHIVE")]
    order = Window.partitionBy(key).orderBy(*_version_order())
    pairs = versions.select(key, F.struct("SOURCE_ARCHIVE", *columns).alias("new"), F.lag(F.struct("SOURCE_ARCHIVE", *columns)).over(order).alias("old")).where("old is not null")
    changed = F.array_compact(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), c) for c in columns]))
    return (pairs.select(key, F.col("old.SOURCE_ARCHIVE").alias("from_archive"), F.col("new.SOURCE_ARCHIVE").alias("to_archive"), changed.alias("changed_columns"),
                         F.col("old")[watched].alias("old_efficiency"), F.col("new")[watched].alias("new_efficiency"))
            .where(F.size("changed_columns") > 0))
