"""Jobs leave the tables that they promise, and a new version replaces the one before for readers."""

from dwellstat import preset
from dwellstat.plans import analysis, learning, outputs, reports, samples
from dwellstat.sources import registry
from tests.compare import norm_rows


def read(spark, folder, name, form="parquet"):
    return spark.read.format(form).option("header", True).load(outputs.newest(spark, folder, name))


def same(left, right):
    return norm_rows(map(tuple, left.collect())) == norm_rows(map(tuple, right.collect()))


def test_readers_take_the_newest_finished_version(spark, scratch):
    for n in (3, 5):
        outputs.written(spark.range(n).toDF("n"), scratch, "numbers")
    assert read(spark, scratch, "numbers").count() == 5
    assert outputs.published(spark.range(7), scratch, "numbers").count() == 7


def test_pipeline_tables(spark, small_dir):
    clean = reports.clean_certificates(spark, small_dir)
    assert same(clean, read(spark, small_dir, "clean"))
    counts = read(spark, small_dir, "clean_counts", "json").first()
    core = reports.ingest_archives(spark, small_dir)
    assert (counts["rows_in"], counts["rows_out"]) == (core.count(), clean.count())
    assert read(spark, small_dir, "unread_archives", "csv").count() == reports.ingest_unread_archives(spark, small_dir).count()


def test_report_tables(spark, small_dir):
    summary = reports.period_summary(spark, small_dir)
    written = read(spark, small_dir, "period_summary", "csv")
    assert written.columns == summary.columns and written.count() == summary.count() > 0
    missing = reports.quality_missingness(spark, small_dir)
    assert read(spark, small_dir, "quality_missingness", "csv").count() == missing.count()
    assert all(read(spark, small_dir, name, "csv").count() > 0 for name in ("describe_columns", "mean_drift"))
    for name, job in (("validation", reports.validate_feature_table), ("manifest", reports.dataset_manifest)):
        rows = job(spark, small_dir).first()["rows"]
        assert read(spark, small_dir, name, "json").first()["rows"] == rows > 0


def test_sides_of_the_splits(spark, small_dir):
    sizes = {(r["split"], r["BELOW_C"]): r["n"] for r in samples.stratified_split(spark, small_dir).collect()}
    written = read(spark, small_dir, "model_split").groupBy("split", "BELOW_C").count().collect()
    assert {(r[0], r[1]): r[2] for r in written} == sizes
    samples.dwelling_group_split(spark, small_dir)
    rows = read(spark, small_dir, "dwelling_split").where("BUILDING_REFERENCE_NUMBER is not null")
    assert rows.groupBy("BUILDING_REFERENCE_NUMBER").agg({"split": "min"}).count() == rows.select("BUILDING_REFERENCE_NUMBER", "split").distinct().count()


def test_effect_tables(spark, small_dir):
    effects = analysis.policy_effects_fe(spark, small_dir)
    parts = [read(spark, small_dir, f"policy_effects_{o}", "csv") for o in preset.PANEL_OUTCOMES]
    assert sum(p.count() for p in parts) == effects.count() > 0
    from dwellstat.plans.workspace import work_root
    found, _ = registry.parse_lines(registry.read_registry_dir(spark, f"{work_root(spark)}/registry"))
    assert found.where("path like '%policy_effects_BELOW_C_INT%' and length(sha256) = 64").count() > 0


def test_value_and_attribution_pairs(spark):
    explained = spark.createDataFrame([("k", [1.0, 0.0, 4.5], [0.1, 0.2, -3.0])], "LMK_KEY string, encoded array<double>, shap array<double>")
    importance = spark.createDataFrame([(0, 0.2), (1, 0.1), (2, 0.7)], "slot int, importance double")
    assert [tuple(r) for r in learning.top_pairs(explained, importance, 2).collect()] == [("k", 2, 4.5, -3.0), ("k", 0, 1.0, 0.1)]
