"""Choosing landed bulk archives and merging their certificate rows.

Archives are tracked in a listing table (`archive_files`). Certificate rows
carry the name of the archive they came from (`SOURCE_ARCHIVE`), so choosing
archives is a filter on the listing, and merging them is a filter on the
certificate rows. With the selected names inlined as literals the filter is
pushed into the Parquet scan, and row groups of other archives are skipped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat import preset
from dwellstat.operators.lookups import keep_members

AREA_MODE = "area"
YEAR_MODE = "year"
NATIONAL_ARCHIVE_PATTERN = r"^domestic-([0-9]{4})\.zip$"


def region_codes(authorities: DataFrame, region: str = preset.STUDY_REGION) -> DataFrame:
    """Authority codes of a region, current and predecessor codes alike."""
    return authorities.where(F.col("region") == region).select("la_code")


def study_labels(authorities: DataFrame, region: str = preset.STUDY_REGION) -> DataFrame:
    """Labels of the region's current authorities (those without an end year)."""
    return (authorities
            .where((F.col("region") == region) & F.col("valid_to_year").isNull())
            .select(F.col("la_label")))


def select_archive_files(archive_files: DataFrame, authorities: DataFrame,
                         mode: str = AREA_MODE, years: Iterable[int] | None = None,
                         region: str = preset.STUDY_REGION) -> DataFrame:
    """Archives that feed the merge.

    Area mode keeps `domestic-<code>-*.zip` files whose code belongs to the
    region; year mode keeps national `domestic-<yyyy>.zip` files of the chosen
    years (all years when `years` is None). Names are matched case-sensitively.
    """
    name = F.col("file_name")
    if mode == AREA_MODE:
        code = F.split(name, "-").getItem(1)
        listed = (archive_files
                  .where(name.startswith("domestic-") & name.endswith(".zip"))
                  .withColumn("__code", code))
        codes = region_codes(authorities, region).withColumnRenamed("la_code", "__code")
        kept = listed.join(F.broadcast(codes.distinct()), "__code", "inner")
        return kept.select(
            "file_name",
            F.col("__code").alias("la_code"),
            F.lit(None).cast("int").alias("year"),
            F.col("size_bytes").cast("bigint").alias("size_bytes"),
            "published_at",
        )
    if mode == YEAR_MODE:
        year = F.regexp_extract(name, NATIONAL_ARCHIVE_PATTERN, 1)
        kept = archive_files.where(name.rlike(NATIONAL_ARCHIVE_PATTERN)).withColumn(
            "__year", year.cast("int"))
        if years is not None:
            kept = kept.where(F.col("__year").isin([int(y) for y in years]))
        return kept.select(
            "file_name",
            F.lit(None).cast("string").alias("la_code"),
            F.col("__year").alias("year"),
            F.col("size_bytes").cast("bigint").alias("size_bytes"),
            "published_at",
        )
    raise ValueError(f"unknown archive mode {mode!r}; use 'area' or 'year'")


def core_projection(rows: DataFrame, columns=preset.CORE_COLUMNS,
                    keep: Iterable[str] = ()) -> DataFrame:
    """The declared core columns, by name and with declared types.

    A declared column missing from the input is an error, as a merge must
    not silently invent columns.
    """
    missing = [c for c, _ in columns if c not in rows.columns]
    if missing:
        raise ValueError(f"input lacks core columns: {missing}")
    extra = [F.col(c) for c in keep if c not in dict(columns)]
    return rows.select(*[F.col(c).cast(t).alias(c) for c, t in columns], *extra)


def ingest_archives(certificates: DataFrame, selected: DataFrame,
                    keep: Iterable[str] = ()) -> DataFrame:
    """Union of the certificate rows of every selected archive, cut to the core columns.

    Nothing is de-duplicated: repeated rows stay, and the result does not
    depend on the order of the archives.
    """
    rows = keep_members(certificates, "SOURCE_ARCHIVE", selected, "file_name")
    return core_projection(rows, keep=keep)


def unread_archives(certificates: DataFrame, selected: DataFrame) -> DataFrame:
    """Selected archives that contributed no rows, for the ingest report."""
    present = certificates.select(F.col("SOURCE_ARCHIVE").alias("file_name")).distinct()
    return selected.join(present, "file_name", "left_anti").select("file_name")
