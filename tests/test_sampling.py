"""Sampling and splits: exact sizes, disjoint and complete sides, independence of partitioning."""

import math

import pandas as pd
from pyspark.sql import functions as F

from dwellstat.operators import sampling


def rows(spark, n=5000):
    # Made-up rows with repeated keys, copies and a null group.
    pdf = pd.DataFrame({"k": [f"K{i % 3700}" for i in range(n)],
                        "grp": [None if i % 97 == 0 else ("hot" if i % 3 else f"g{i % 5}") for i in range(n)],
                        "flag": [i % 4 == 0 for i in range(n)],
                        "v": [float(i % 13) for i in range(n)]})
    return spark.createDataFrame(pdf)


def test_sample_n_exact_and_stable(spark):
    df = rows(spark)
    a = sampling.sample_n(df, 777, 42)
    b = sampling.sample_n(df.repartition(7), 777, 42)
    assert a.count() == 777
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert df.exceptAll(df.exceptAll(a)).count() == 777


def test_sample_per_group_caps_each_group(spark):
    df = rows(spark)
    out = sampling.sample_per_group(df, "grp", 200, 42)
    counts = {r["grp"]: r["count"] for r in out.groupBy("grp").count().collect()}
    sizes = {r["grp"]: r["count"] for r in df.where("grp is not null").groupBy("grp").count().collect()}
    assert None not in counts
    assert counts == {g: min(200, s) for g, s in sizes.items()}


def test_stratified_split_quota_and_partition(spark):
    df = rows(spark)
    out = sampling.stratified_split(df, "flag", 0.2, 42).cache()
    assert out.count() == df.count()
    test = out.where("split = 'test'")
    assert test.count() == math.ceil(0.2 * df.count())
    by = {r["flag"]: r["count"] for r in test.groupBy("flag").count().collect()}
    sizes = {r["flag"]: r["count"] for r in df.groupBy("flag").count().collect()}
    for f, s in sizes.items():
        assert abs(by[f] - 0.2 * s) <= 1
    again = sampling.stratified_split(df.repartition(5), "flag", 0.2, 42)
    assert out.exceptAll(again).count() == 0


def test_group_split_keeps_keys_together(spark):
    df = rows(spark).withColumn("k2", F.when(F.col("v") == 0, None).otherwise(F.col("k")))
    out = sampling.group_split(df, "k2", 0.2, 42).cache()
    d = df.where("k2 is not null").select("k2").distinct().count()
    test_keys = out.where("split = 'test'").select("k2").distinct()
    assert test_keys.count() == max(1, math.floor(0.2 * d))
    assert out.where("split = 'train'").select("k2").distinct().join(test_keys, "k2").count() == 0
    assert out.where("k2 is null and split = 'test'").count() == 0
    assert out.count() == df.count()


def test_largest_remainder():
    q = sampling.largest_remainder({(False,): 2638, (True,): 10956}, 2719, [(False,), (True,)])
    assert q == {(False,): 528, (True,): 2191}


def test_approximate_tables_within_bounds(spark, mid_dir):
    from dwellstat.plans import reports
    from dwellstat.plans.stages import feature_rows
    from dwellstat.sources import tables
    q = reports.approx_period_quantiles(spark, mid_dir).collect()
    f = feature_rows(spark, mid_dir).where("POLICY_PERIOD is not null").toPandas()
    for r in q:
        vals = f.loc[f.POLICY_PERIOD == r["POLICY_PERIOD"], r["measure"]].dropna().sort_values().to_numpy()
        n = len(vals)
        assert r["n"] == n
        for p, got in [(0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])]:
            lo_rank = (vals < got).sum() + 1
            hi_rank = (vals <= got).sum()
            assert lo_rank <= p * n + 0.01 * n + 1 and hi_rank >= p * n - 0.01 * n - 1
    approx = {r["LOCAL_AUTHORITY"]: r for r in reports.approx_distinct_dwellings(spark, mid_dir).collect()}
    exact = (tables.certificates(spark, mid_dir).where("LOCAL_AUTHORITY is not null")
             .groupBy("LOCAL_AUTHORITY").agg(F.count(F.lit(1)).alias("n"),
                                             F.count_distinct("BUILDING_REFERENCE_NUMBER").alias("d")).collect())
    for r in exact:
        assert approx[r["LOCAL_AUTHORITY"]]["n_rows"] == r["n"]
        assert abs(approx[r["LOCAL_AUTHORITY"]]["approx_dwellings"] - r["d"]) <= 0.05 * r["d"]


def test_a_split_by_key_moves_no_rows(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 10 = 0, null, concat('k', id % 700)) k")
    out = sampling.group_split(df, "k", 0.2, 42)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    test = out.where("split = 'test'")
    assert test.select("k").distinct().count() == int(0.2 * df.where("k is not null").select("k").distinct().count())
    assert out.count() == 3000 and test.where("k is null").count() == 0
    assert test.join(out.where("split = 'train'"), "k").count() == 0
