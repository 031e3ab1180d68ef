"""Report, profiling and audit jobs over a data folder.

Each job takes a Spark session and the folder holding the landed tables and
returns the result as a lazy DataFrame (small lookups and scalars used to
shape the plan are computed on the way). Every report reads the feature table,
which is written once per data folder. Jobs whose tables others read also write
them as a new version of a named output (see `outputs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat import preset
from dwellstat.functions import recode as R
from dwellstat.operators import changes, filters, mergers, quality, summaries, windows
from dwellstat.plans import outputs
from dwellstat.plans.stages import clean_rows, core_rows, feature_rows, selected_archives
from dwellstat.sources import archives, files, tables


def select_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Area archives of the study region that feed the merge."""
    return selected_archives(spark, folder).orderBy("file_name")


def select_national_archives(spark: SparkSession, folder: str) -> DataFrame:
    """National year archives, all years."""
    return selected_archives(spark, folder, archives.YEAR_MODE).orderBy("year", "file_name")


def ingest_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Core table: every row of the selected area archives, 31 declared columns, written and read back.

    Selected archives without rows are written beside it as `unread_archives`.
    """
    outputs.written(ingest_unread_archives(spark, folder), folder, "unread_archives", "csv", one_file=True)
    return outputs.published(core_rows(spark, folder), folder, "core")


def ingest_unread_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Selected area archives that contributed no certificate rows, for the ingest report."""
    return archives.unread_archives(tables.certificates(spark, folder),
                                    selected_archives(spark, folder)).orderBy("file_name")


def clean_certificates(spark: SparkSession, folder: str) -> DataFrame:
    """Clean table: study-region rows with standard categories and plausible values, written and read back.

    The rows that went in and came out are written beside it as `clean_counts`.
    """
    clean = outputs.published(clean_rows(spark, folder), folder, "clean")
    counts = [(core_rows(spark, folder).count(), clean.count())]
    outputs.written(spark.createDataFrame(counts, "rows_in long, rows_out long"), folder, "clean_counts", "json", one_file=True)
    return clean


def export_csv_parts(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table published as gzip-compressed CSV parts for other tools, and every row read back from them."""
    clean = clean_rows(spark, folder)
    path = outputs.new_version(spark, folder, "clean_csv")
    files.write_csv_parts(clean, path)
    return files.read_csv_parts(spark, path, clean.schema)


def merged_authority_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Certificates, mean scores and share below band C per year for today's authorities, predecessors included."""
    return mergers.merged_panel(core_rows(spark, folder), tables.authorities(spark, folder))


def efficiency_change_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Changes in mean efficiency between policy periods, split into better scores of comparable homes and another mix."""
    return changes.change_decomposition(feature_rows(spark, folder))


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Feature table: imputed, flagged and enriched clean rows, written as Parquet partitioned by YEAR.

    Each call appends one registry record (kind dataset, stage imputed) per
    written data file, with its SHA-256, to the registry log under the work root.
    """
    import os
    from dwellstat.plans import workspace
    from dwellstat.plans.stages import feature_table_path
    from dwellstat.sources import registry
    rows = feature_rows(spark, folder)
    records = registry.checksum_records(spark, feature_table_path(spark, folder), "dataset",
                                        {"stage": "imputed"})
    registry.append_records(records, os.path.join(workspace.work_root(spark), "registry"))
    return rows


def api_yearly_trends(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.yearly_trends(feature_rows(spark, folder))


def api_policy_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.policy_means(feature_rows(spark, folder))


def period_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Centre, share below C and size per policy period; also written as one CSV file."""
    return outputs.kept(summaries.period_summary(feature_rows(spark, folder)), folder, "period_summary", "csv")


def period_summary_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.period_summary(feature_rows(spark, folder), distinct_keys=True)


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.rating_distribution(feature_rows(spark, folder))


def age_band_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.age_band_rating_counts(feature_rows(spark, folder))


def co2_by_fuel_box(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.box_stats(feature_rows(spark, folder))


def authority_trend_comparison(spark: SparkSession, folder: str,
                               labels: tuple[str, str] = preset.COMPARE_AUTHORITIES) -> DataFrame:
    return summaries.yearly_means_for(feature_rows(spark, folder), labels)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.correlation_matrix(feature_rows(spark, folder))


def group_stats(spark: SparkSession, folder: str, group: str = "YEAR") -> DataFrame:
    return summaries.group_stats(feature_rows(spark, folder), group)


def segment_trends(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.segment_trends(feature_rows(spark, folder))


def threshold_share(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.threshold_share(feature_rows(spark, folder))


def value_counts(spark: SparkSession, folder: str, column: str = "MAIN_FUEL_STD") -> DataFrame:
    return summaries.value_counts(feature_rows(spark, folder), column)


def two_way_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.two_way_counts(feature_rows(spark, folder))


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.distinct_values(feature_rows(spark, folder))


def rating_mix_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.rating_mix_by_period(feature_rows(spark, folder))


def long_share_table(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.long_share_table(summaries.rating_mix_by_period(feature_rows(spark, folder)))


def age_mix_by_authority(spark: SparkSession, folder: str,
                         labels: tuple[str, str] = preset.COMPARE_AUTHORITIES) -> DataFrame:
    return summaries.age_mix_by_authority(feature_rows(spark, folder), labels)


def co2_period_change(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.period_change(feature_rows(spark, folder))


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.histogram(feature_rows(spark, folder))


def kernel_density(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.kernel_density(feature_rows(spark, folder))


def typical_profile(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.typical_profile(feature_rows(spark, folder))


def alternative_period_calendars(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.alternative_period_calendars(feature_rows(spark, folder))


def top_type_yearly_means(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.top_type_yearly_means(feature_rows(spark, folder))


def complete_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.complete_level_counts(feature_rows(spark, folder))


def fuel_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.share_within_group(feature_rows(spark, folder))


def rank_authorities(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.rank_groups(feature_rows(spark, folder))


def latest_years(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    return summaries.latest_years(feature_rows(spark, folder), n)


def top_emitters(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return summaries.top_emitters(feature_rows(spark, folder), k)


def authority_year_panel(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.authority_year_panel(feature_rows(spark, folder))


def approx_period_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.approx_period_quantiles(feature_rows(spark, folder))


def coarse_age_band_groups(spark: SparkSession, folder: str) -> DataFrame:
    f = feature_rows(spark, folder)
    return (f.groupBy("CONSTRUCTION_AGE_BAND")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("CONSTRUCTION_AGE_BAND",
                    R.coarse_age_group("CONSTRUCTION_AGE_BAND").alias("age_group"), "n")
            .orderBy(F.asc_nulls_first("CONSTRUCTION_AGE_BAND")))


def fuel_keyword_groups(spark: SparkSession, folder: str) -> DataFrame:
    f = feature_rows(spark, folder)
    return (f.groupBy("MAIN_FUEL").agg(F.count(F.lit(1)).alias("n"))
            .select("MAIN_FUEL", R.fuel_keyword_group("MAIN_FUEL").alias("fuel_group"), "n")
            .orderBy(F.asc_nulls_first("MAIN_FUEL")))


def strict_plausibility_filter(spark: SparkSession, folder: str,
                               max_year: int | None = None) -> DataFrame:
    return filters.strict_plausibility(feature_rows(spark, folder), max_year=max_year)


def iqr_outlier_trim(spark: SparkSession, folder: str) -> DataFrame:
    return filters.remove_iqr_outliers(feature_rows(spark, folder))


def validate_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The validation report of the feature table; also written as JSON."""
    return outputs.kept(quality.validate_dataset(feature_rows(spark, folder)), folder, "validation", "json")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table's manifest; also written as JSON."""
    return outputs.kept(quality.dataset_manifest(feature_rows(spark, folder)), folder, "manifest", "json")


def quality_missingness(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per column; written as CSV together with the column descriptions and the drift table."""
    features = feature_rows(spark, folder)
    for name, table in (("describe_columns", quality.describe_columns), ("mean_drift", quality.mean_drift)):
        outputs.written(table(features), folder, name, "csv", one_file=True)
    return outputs.kept(quality.missingness(features), folder, "quality_missingness", "csv")


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    return quality.describe_columns(feature_rows(spark, folder))


def mean_drift(spark: SparkSession, folder: str) -> DataFrame:
    return quality.mean_drift(feature_rows(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str, key: str = "LMK_KEY") -> DataFrame:
    return quality.duplicate_keys(tables.certificates(spark, folder), key)


def approx_distinct_dwellings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_distinct_per_group(tables.certificates(spark, folder))


def dedupe_latest_per_dwelling(spark: SparkSession, folder: str) -> DataFrame:
    return windows.latest_per_key(core_rows(spark, folder))


def dwelling_repeat_changes(spark: SparkSession, folder: str) -> DataFrame:
    labels = archives.study_labels(tables.authorities(spark, folder))
    return windows.repeat_changes(core_rows(spark, folder), labels)


def upsert_certificates(spark: SparkSession, folder: str) -> DataFrame:
    return windows.latest_version(tables.certificates(spark, folder),
                                  tables.archive_files(spark, folder))


def archive_ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per selected archive: rows read, distinct keys, study-region rows, bad dates, clean rows."""
    selected = selected_archives(spark, folder)
    certs = tables.certificates(spark, folder)
    labels = archives.study_labels(tables.authorities(spark, folder))
    from dwellstat.operators import pipeline
    core = archives.ingest_archives(certs, selected, keep=["SOURCE_ARCHIVE"])
    region = labels.select(F.col("la_label").alias("LOCAL_AUTHORITY_LABEL"), F.lit(True).alias("__study")).distinct()
    clean_counts = (pipeline.clean_certificates(core, labels, keep=["SOURCE_ARCHIVE"])
                    .groupBy("SOURCE_ARCHIVE").agg(F.count(F.lit(1)).alias("n_clean")))
    counts = core.join(region, "LOCAL_AUTHORITY_LABEL", "left").groupBy("SOURCE_ARCHIVE").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("LMK_KEY").alias("n_keys"),
        F.count_if(F.col("__study")).alias("n_region"),
        F.count_if(~R.is_iso_date("LODGEMENT_DATE")).alias("n_bad_date"))
    per = counts.join(clean_counts, "SOURCE_ARCHIVE", "left").withColumnRenamed(
        "SOURCE_ARCHIVE", "file_name")
    return (selected.select("file_name").join(per, "file_name", "left")
            .select("file_name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ["n_rows", "n_keys", "n_region", "n_bad_date", "n_clean"]])
            .orderBy("file_name"))
