"""Report tables over the feature table: trends, period summaries, counts and shares.

Every table is one partial-then-final aggregate over the fact rows. Where a
table lists fixed levels (ratings, periods, age bands), the levels are a
literal table left-joined to the aggregate so empty levels show as zero.
Shares divide by a total that is itself aggregated in Spark and read back as
one scalar, so no table is funnelled through a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellstat import preset
from dwellstat.functions import recode as R


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def level_table(spark: SparkSession, name: str, levels: Sequence[str]) -> DataFrame:
    """A literal table of ordered levels with their 1-based rank."""
    return spark.createDataFrame([(v, i + 1) for i, v in enumerate(levels)],
                                 f"{name} string, {name}__rank int")


def scalar(df: DataFrame, expr: Column):
    """One aggregated value computed in Spark."""
    return df.agg(expr.alias("v")).first()["v"]


def period_order(df: DataFrame, c: str = "POLICY_PERIOD") -> DataFrame:
    return df.orderBy(R.level_rank(c, preset.POLICY_ORDER))


def yearly_trends(features: DataFrame) -> DataFrame:
    """Mean efficiency and CO2 per lodgement year, in year order."""
    return (features.where(F.col("YEAR").isNotNull())
            .groupBy("YEAR")
            .agg(F.avg("CURRENT_ENERGY_EFFICIENCY").alias("mean_epc"),
                 F.avg("CO2_EMISSIONS_CURRENT").alias("mean_co2"))
            .orderBy("YEAR"))


def _below_c_share() -> Column:
    return F.avg(F.col("BELOW_C").cast("double"))


def policy_means(features: DataFrame) -> DataFrame:
    """Means of efficiency and CO2 and the share below band C per period."""
    out = (features.where(F.col("POLICY_PERIOD").isNotNull())
           .groupBy("POLICY_PERIOD")
           .agg(F.avg("CURRENT_ENERGY_EFFICIENCY").alias("mean_epc"),
                F.avg("CO2_EMISSIONS_CURRENT").alias("mean_co2"),
                _below_c_share().alias("below_c_share")))
    return period_order(out)


def period_summary(features: DataFrame, distinct_keys: bool = False) -> DataFrame:
    """Mean and exact median of efficiency and CO2, share below C and certificate count per period.

    With `distinct_keys` the count is of distinct certificate keys and the
    share is given in percent.
    """
    share = _below_c_share()
    aggs = [
        F.avg("CURRENT_ENERGY_EFFICIENCY").alias("mean_epc"),
        F.median("CURRENT_ENERGY_EFFICIENCY").alias("median_epc"),
        F.avg("CO2_EMISSIONS_CURRENT").alias("mean_co2"),
        F.median("CO2_EMISSIONS_CURRENT").alias("median_co2"),
    ]
    if distinct_keys:
        aggs += [(share * 100).alias("below_c_pct"),
                 F.count_distinct("LMK_KEY").alias("n_cert")]
    else:
        aggs += [share.alias("below_c_share"), F.count("LMK_KEY").alias("n_cert")]
    out = (features.where(F.col("POLICY_PERIOD").isNotNull())
           .groupBy("POLICY_PERIOD").agg(*aggs))
    return period_order(out)


def rating_distribution(features: DataFrame, levels: Sequence[str] = preset.RATING_LETTERS) -> DataFrame:
    """Certificates per rating letter, every letter listed, with its share of the listed letters."""
    counts = (features.where(F.col("CURRENT_ENERGY_RATING").isin(list(levels)))
              .groupBy(F.col("CURRENT_ENERGY_RATING").alias("rating"))
              .agg(F.count(F.lit(1)).alias("n_cert"))).cache()
    total = scalar(counts, F.sum("n_cert")) or 0
    out = (level_table(_spark(features), "rating", levels)
           .join(counts, "rating", "left")
           .select("rating", F.coalesce("n_cert", F.lit(0)).cast("bigint").alias("n_cert"),
                   "rating__rank"))
    share = (F.col("n_cert") / F.lit(float(total))) if total else F.lit(None).cast("double")
    return out.select("rating", "n_cert", share.alias("share"), "rating__rank").orderBy(
        "rating__rank").drop("rating__rank")


def complete_pair_counts(features: DataFrame, a: str, a_levels: Sequence[str], a_name: str,
                         b: str, b_levels: Sequence[str], b_name: str,
                         a_expr: Column | None = None) -> DataFrame:
    """Counts for every pair of declared levels of two columns, empty pairs as zero."""
    a_col = a_expr if a_expr is not None else F.col(a)
    counts = (features.select(a_col.alias(a_name), F.col(b).alias(b_name))
              .where(F.col(a_name).isin(list(a_levels)) & F.col(b_name).isin(list(b_levels)))
              .groupBy(a_name, b_name).agg(F.count(F.lit(1)).alias("n_cert")))
    spark = _spark(features)
    grid = spark.createDataFrame(
        [(x, i, y, j) for i, x in enumerate(a_levels) for j, y in enumerate(b_levels)],
        f"{a_name} string, __ra int, {b_name} string, __rb int")
    return (grid.join(counts, [a_name, b_name], "left")
            .select(a_name, b_name, F.coalesce("n_cert", F.lit(0)).cast("bigint").alias("n_cert"),
                    "__ra", "__rb")
            .orderBy("__ra", "__rb").drop("__ra", "__rb"))


def age_band_rating_counts(features: DataFrame, legacy: bool = False) -> DataFrame:
    """Certificates per grouped age band and rating letter, all 84 pairs."""
    return complete_pair_counts(features, "AGE_BAND_STD", preset.FINE_AGE_BANDS, "age_group",
                                "CURRENT_ENERGY_RATING", preset.RATING_LETTERS, "rating",
                                a_expr=R.fine_age_group("AGE_BAND_STD", legacy))


def complete_level_counts(features: DataFrame) -> DataFrame:
    """Certificates per policy period and rating letter, all 35 pairs."""
    return complete_pair_counts(features, "POLICY_PERIOD", preset.POLICY_ORDER, "POLICY_PERIOD",
                                "CURRENT_ENERGY_RATING", preset.RATING_LETTERS, "rating")


def box_stats(features: DataFrame, measure: str = "CO2_EMISSIONS_CURRENT",
              group: str = "MAIN_FUEL_STD", lo: float = 0, hi: float = 30,
              whisker: float = 1.5) -> DataFrame:
    """Box-plot statistics per group: exact quartiles, whiskers and outlier count.

    Quartiles come from one grouped exact percentile; the bounds are joined
    back (one row per group) and a second grouped pass finds the whiskers.
    """
    from dwellstat.operators.lookups import join_small

    rows = features.where(R.in_range(measure, lo, hi)).select(group, measure)
    q = (rows.groupBy(group)
         .agg(F.count(measure).alias("n"),
              F.percentile(measure, [0.25, 0.5, 0.75]).alias("__q")))
    q = q.select(group, "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                 F.col("__q")[2].alias("q3"))
    q = q.withColumn("__lo", F.col("q1") - whisker * (F.col("q3") - F.col("q1"))).withColumn(
        "__hi", F.col("q3") + whisker * (F.col("q3") - F.col("q1")))
    bounds = q.select(group, "__lo", "__hi")
    v = F.col(measure)
    inside = (v >= F.col("__lo")) & (v <= F.col("__hi"))
    w = (join_small(rows, bounds, [group], "inner")
         .groupBy(group)
         .agg(F.min(F.when(inside, v)).alias("lower_whisker"),
              F.max(F.when(inside, v)).alias("upper_whisker"),
              F.count_if(~inside).alias("n_outliers")))
    return (q.join(w, group, "left")
            .select(group, F.col("n").cast("bigint"), "q1", "median", "q3", "lower_whisker",
                    "upper_whisker", F.col("n_outliers").cast("bigint"))
            .orderBy(group))


def yearly_means_for(features: DataFrame, labels: Sequence[str],
                     label_col: str = "LOCAL_AUTHORITY_LABEL") -> DataFrame:
    """Yearly mean efficiency of chosen authorities, side by side."""
    return (features.where(F.col(label_col).isin(list(labels)) & F.col("YEAR").isNotNull())
            .groupBy("YEAR", label_col)
            .agg(F.avg("CURRENT_ENERGY_EFFICIENCY").alias("mean_epc"))
            .orderBy("YEAR", label_col))


def _masked_moments(width: int, shift: list[float]):
    def run(batches):
        import numpy as np
        import pandas as pd
        acc = [np.zeros((width, width)) for _ in range(4)]
        for pdf in batches:
            x = pdf.to_numpy(dtype=np.float64) - np.array(shift)
            m = (~np.isnan(x)).astype(np.float64)
            x0 = np.where(m > 0, x, 0.0)
            acc[0] += m.T @ m
            acc[1] += x0.T @ m
            acc[2] += (x0 * x0).T @ m
            acc[3] += x0.T @ x0
        yield pd.DataFrame({"k": [0, 1, 2, 3], "m": [a.ravel().tolist() for a in acc]})
    return run


def correlation_matrix(features: DataFrame, columns: Sequence[str] = preset.CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation for every ordered pair, over pairwise-complete rows.

    Each Arrow batch contributes four masked cross-product matrices (pair
    counts, sums, sums of squares and co-moments of the rows where both
    columns are present), summed in one small shuffle; only 4 x k x k
    numbers reach the driver. r is null when fewer than two pairs exist or
    either side is constant on them.
    """
    import numpy as np
    cols = [c for c in columns if c in features.columns]
    k = len(cols)
    x = features.select(*[F.col(c).cast("double").alias(c) for c in cols])
    means = x.agg(*[F.avg(c).alias(c) for c in cols]).first()
    shift = [float(means[c] or 0.0) for c in cols]
    part = x.mapInPandas(_masked_moments(k, shift), "k int, m array<double>")
    summed = (part.select("k", F.posexplode("m").alias("pos", "v")).groupBy("k", "pos")
              .agg(F.sum("v").alias("v")).collect())
    mats = np.zeros((4, k * k))
    for r in summed:
        mats[r["k"], r["pos"]] = r["v"]
    n, sa, saa, sab = (m.reshape(k, k) for m in mats)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            cnt = n[i, j]
            r = None
            if cnt >= 2:
                ma, mb = sa[i, j] / cnt, sa[j, i] / cnt
                va = saa[i, j] / cnt - ma * ma
                vb = saa[j, i] / cnt - mb * mb
                cov = sab[i, j] / cnt - ma * mb
                tol_a = 1e-12 * max(1.0, (ma + shift[i]) ** 2)
                tol_b = 1e-12 * max(1.0, (mb + shift[j]) ** 2)
                if va > tol_a and vb > tol_b:
                    r = 1.0 if i == j else float(max(-1.0, min(1.0, cov / np.sqrt(va * vb))))
            rows.append((a, b, r, int(cnt), i, j))
    out = features.sparkSession.createDataFrame(
        rows, "col_a string, col_b string, r double, n_pairs bigint, i int, j int")
    return out.orderBy("i", "j").drop("i", "j")


def group_stats(features: DataFrame, group: str = "YEAR",
                measure: str = "CURRENT_ENERGY_EFFICIENCY") -> DataFrame:
    """Mean, exact median and certificate count of a measure per group value."""
    out = (features.where(F.col(group).isNotNull()).groupBy(group)
           .agg(F.avg(measure).alias("mean"), F.median(measure).alias("median"),
                F.count("LMK_KEY").alias("n")))
    if group == "POLICY_PERIOD":
        return period_order(out)
    return out.orderBy(group)


def segment_trends(features: DataFrame, segment: str = "PROPERTY_TYPE") -> DataFrame:
    """Yearly mean efficiency and row count per segment value."""
    return (features.where(F.col("YEAR").isNotNull() & F.col(segment).isNotNull())
            .groupBy("YEAR", segment)
            .agg(F.avg("CURRENT_ENERGY_EFFICIENCY").alias("mean_epc"),
                 F.count(F.lit(1)).alias("n"))
            .orderBy("YEAR", segment))


def threshold_share(features: DataFrame, labels: Sequence[str] | None = None,
                    threshold: float = preset.BELOW_C_THRESHOLD) -> DataFrame:
    """Percent of rows below the threshold per year and authority label."""
    df = features.where(F.col("YEAR").isNotNull() & F.col("LOCAL_AUTHORITY_LABEL").isNotNull())
    if labels is not None:
        df = df.where(F.col("LOCAL_AUTHORITY_LABEL").isin(list(labels)))
    below = (F.col("CURRENT_ENERGY_EFFICIENCY") < threshold).cast("double")
    return (df.groupBy("YEAR", "LOCAL_AUTHORITY_LABEL")
            .agg((F.avg(below) * 100).alias("below_c_pct"), F.count(F.lit(1)).alias("n"))
            .orderBy("YEAR", "LOCAL_AUTHORITY_LABEL"))


def value_counts(features: DataFrame, column: str = "MAIN_FUEL_STD") -> DataFrame:
    """Rows per non-null value and their share, most frequent first."""
    counts = (features.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("n"))).cache()
    total = scalar(counts, F.sum("n")) or 0
    share = (F.col("n") / F.lit(float(total))) if total else F.lit(None).cast("double")
    return counts.select(column, "n", share.alias("share")).orderBy(F.desc("n"), column)


def two_way_counts(features: DataFrame, a: str = "YEAR", b: str = "MAIN_FUEL_STD") -> DataFrame:
    """Certificate count per pair of non-null values."""
    return (features.where(F.col(a).isNotNull() & F.col(b).isNotNull())
            .groupBy(a, b).agg(F.count("LMK_KEY").alias("n_cert")).orderBy(a, b))


def share_within_group(features: DataFrame, group: str = "YEAR",
                       value: str = "MAIN_FUEL_STD") -> DataFrame:
    """Rows per (group, value) and each value's share of its group."""
    counts = (features.where(F.col(group).isNotNull() & F.col(value).isNotNull())
              .groupBy(group, value).agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy(group)
    return (counts.select(group, value, "n",
                          (F.col("n") / F.sum("n").over(w)).alias("fuel_share"))
            .orderBy(group, value))


def _as_text(df: DataFrame, column: str) -> Column:
    """A column as text that differs exactly where its values do."""
    kind = df.schema[column].dataType
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(column).cast("string")
    return (F.col(column) + 0.0 if isinstance(kind, (T.DoubleType, T.FloatType)) else F.col(column)).cast("string")


def distinct_values(features: DataFrame, rounded: dict[str, int] = {"LOG_FLOOR_AREA": 9}) -> DataFrame:
    """Distinct non-null values and null rows of every column, in table order.

    `rounded` gives decimals for columns whose last bits depend on the machine. Rows are cut into (column, value)
    pairs that combine within each task, so columns with few values are hardly shuffled.
    """
    values = features.withColumns({c: F.round(c, d) for c, d in rounded.items() if c in features.columns})
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), _as_text(values, c).alias("value")) for i, c in enumerate(values.columns)])
    found = (values.select(F.explode(pairs).alias("p")).groupBy("p.i", "p.value").agg(F.count("*").alias("n")).groupBy("i")
             .agg(F.count("value").alias("n_distinct"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_null")))
    names = features.sparkSession.createDataFrame(list(enumerate(values.columns)), "i int, column string")
    return names.join(found, "i", "left").na.fill(0).orderBy("i").select("column", "n_distinct", "n_null")


def rating_mix_by_period(features: DataFrame) -> DataFrame:
    """Percent of each rating letter within each policy period (wide, rows sum to 100)."""
    rows = features.where(F.col("POLICY_PERIOD").isin(preset.POLICY_ORDER)
                          & F.col("CURRENT_ENERGY_RATING").isin(preset.RATING_LETTERS))
    wide = (rows.groupBy("POLICY_PERIOD")
            .pivot("CURRENT_ENERGY_RATING", preset.RATING_LETTERS)
            .agg(F.count(F.lit(1))).na.fill(0))
    total = sum((F.col(x) for x in preset.RATING_LETTERS), F.lit(0))
    out = wide.select("POLICY_PERIOD", *[(F.col(x) * 100.0 / total).alias(x)
                                         for x in preset.RATING_LETTERS])
    return period_order(out)


def long_share_table(wide: DataFrame, ids: Sequence[str] = ("POLICY_PERIOD",),
                     values: Sequence[str] = preset.RATING_LETTERS) -> DataFrame:
    """Wide share table to long form: one row per id and value column."""
    out = wide.unpivot(list(ids), list(values), "rating", "pct")
    return out.orderBy(R.level_rank("POLICY_PERIOD", preset.POLICY_ORDER),
                       R.level_rank("rating", list(values)))


def age_mix_by_authority(features: DataFrame,
                         labels: tuple[str, str] = preset.COMPARE_AUTHORITIES) -> DataFrame:
    """Coarse age mix of two authorities, each normalised to its own rows; left side negated."""
    left, right = labels
    lab = F.col("LOCAL_AUTHORITY_LABEL")
    rows = features.where(lab.isin([left, right])).select(
        lab.alias("label"), R.coarse_age_group("CONSTRUCTION_AGE_BAND").alias("age_group"))
    counts = rows.groupBy("age_group").agg(
        F.count_if(F.col("label") == left).alias("n_left"),
        F.count_if(F.col("label") == right).alias("n_right")).cache()
    tot = counts.agg(F.sum("n_left").alias("l"), F.sum("n_right").alias("r")).first()
    tl, tr = (tot["l"] or 0), (tot["r"] or 0)
    ls = (-F.col("n_left") / F.lit(float(tl))) if tl else F.lit(0.0)
    rs = (F.col("n_right") / F.lit(float(tr))) if tr else F.lit(0.0)
    order = [b for b, _, _ in preset.COARSE_AGE_BANDS] + ["Other", preset.UNKNOWN]
    return (counts.select("age_group", (ls + F.lit(0.0)).alias("left_share"), rs.alias("right_share"))
            .orderBy(R.level_rank("age_group", order), "age_group"))


def period_change(features: DataFrame, measure: str = "CO2_EMISSIONS_CURRENT",
                  start: str = preset.POLICY_ORDER[0], end: str = preset.POLICY_ORDER[-1]) -> DataFrame:
    """Percentage fall in a measure's mean from the first period to the last."""
    p = F.col("POLICY_PERIOD")
    out = features.agg(F.avg(F.when(p == start, F.col(measure))).alias("start_co2"),
                       F.avg(F.when(p == end, F.col(measure))).alias("end_co2"))
    s, e = F.col("start_co2"), F.col("end_co2")
    return out.select("start_co2", "end_co2",
                      F.when(s.isNotNull() & (s != 0), 100 * (s - e) / s).alias("reduction_pct"))


def histogram(features: DataFrame, column: str = "CURRENT_ENERGY_EFFICIENCY", bins: int = 40) -> DataFrame:
    """Equal-width bins from min to max, last bin closed, empty bins listed."""
    v = F.col(column).cast("double")
    vals = features.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    mm = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    spark = _spark(features)
    if mm["lo"] is None:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, n bigint")
    lo, hi = float(mm["lo"]), float(mm["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_lo"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_hi"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
            .orderBy("bin"))


def kernel_density(features: DataFrame, column: str = "CURRENT_ENERGY_EFFICIENCY",
                   group: str = "POLICY_PERIOD", points: int = 200) -> DataFrame:
    """Gaussian density per group on a shared grid, scaled by the group's share of rows.

    Rows are first counted per distinct (group, value); each distinct value
    then contributes to every grid point through a generated grid index, so
    the work grows with distinct values, not with rows.
    """
    rows = features.where(F.col(group).isNotNull() & F.col(column).isNotNull()).select(
        F.col(group).alias("g"), F.col(column).cast("double").alias("v"))
    stats = rows.groupBy("g").agg(F.count(F.lit(1)).alias("n_g"),
                                  F.stddev_samp("v").alias("s_g"))
    overall = rows.agg(F.min("v").alias("lo"), F.max("v").alias("hi"),
                       F.count(F.lit(1)).alias("N")).first()
    spark = _spark(features)
    if not overall["N"]:
        return spark.createDataFrame([], f"{group} string, x double, density double")
    lo, hi, total = float(overall["lo"]), float(overall["hi"]), int(overall["N"])
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    stats = stats.where((F.col("n_g") >= 2) & (F.col("s_g") > 0)).withColumn(
        "h", F.col("s_g") * F.pow(F.col("n_g").cast("double"), F.lit(-0.2)))
    distinct = rows.groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    from dwellstat.operators.lookups import join_small
    joined = join_small(distinct, stats, ["g"], "inner")
    grid = joined.select("g", "v", "c", "n_g", "h",
                         F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    x = F.lit(lo) + F.col("i") * F.lit(step)
    z = (x - F.col("v")) / F.col("h")
    contrib = F.col("c") * F.exp(-0.5 * z * z) / (F.lit((2 * 3.141592653589793) ** 0.5) * F.col("h"))
    dens = (grid.groupBy("g", "i", "n_g")
            .agg(F.sum(contrib).alias("s"))
            .select(F.col("g").alias(group),
                    F.when(F.col("i") == points - 1, F.lit(hi)).otherwise(
                        F.lit(lo) + F.col("i") * F.lit(step)).alias("x"),
                    (F.col("s") / F.lit(float(total))).alias("density"), "i"))
    return dens.orderBy(R.level_rank(group, preset.POLICY_ORDER), "i").drop("i")


def typical_profile(features: DataFrame) -> DataFrame:
    """One typical dwelling per policy period: fixed type and tenure, modal age band, median size."""
    rows = features.where(F.col("POLICY_PERIOD").isNotNull())
    mode_row = (rows.groupBy("AGE_BAND_STD").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("AGE_BAND_STD").isNotNull())
                .agg(F.min_by("AGE_BAND_STD", F.struct(-F.col("n"), F.col("AGE_BAND_STD"))).alias("m"))
                .first())
    med = rows.agg(F.median("NUMBER_HABITABLE_ROOMS").alias("rooms"),
                   F.median("TOTAL_FLOOR_AREA").alias("area")).first()
    periods = rows.select("POLICY_PERIOD").distinct()
    area = med["area"]
    out = periods.select(
        "POLICY_PERIOD",
        F.lit("House").alias("PROPERTY_TYPE"),
        F.lit("Owner-occupied").alias("TENURE_STD"),
        F.lit(mode_row["m"]).cast("string").alias("AGE_BAND_STD"),
        F.lit(med["rooms"]).cast("double").alias("NUMBER_HABITABLE_ROOMS"),
        F.lit(area).cast("double").alias("TOTAL_FLOOR_AREA"),
        F.log(F.lit(area).cast("double")).alias("LOG_FLOOR_AREA"),
    )
    return period_order(out)


def alternative_period_calendars(features: DataFrame) -> DataFrame:
    """Each distinct year under the three alternative calendars and two cut-offs."""
    y = F.col("YEAR")
    counts = features.groupBy("YEAR").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "YEAR", "n",
        F.when(y.isNotNull(), R.range_label("YEAR", preset.CALENDAR_A)).alias("scheme_a"),
        F.when(y.isNotNull(), R.range_label("YEAR", preset.CALENDAR_B)).alias("scheme_b"),
        F.when(y.isNotNull(), R.range_label("YEAR", preset.CALENDAR_C,
                                            preset.CALENDAR_C_OTHER)).alias("scheme_c"),
        (y >= preset.POST_CED_WAVE_FROM).alias("post_ced_wave"),
        F.when(y.isNotNull(), F.when(y < preset.MEES_FROM, "Pre").otherwise("Post")).alias(
            "mees_period"),
    ).orderBy(F.asc_nulls_first("YEAR"))


def top_categories(features: DataFrame, column: str, k: int = 5) -> list:
    """The k most frequent non-null values, ties by value (a top-k report)."""
    return [r[0] for r in (features.where(F.col(column).isNotNull()).groupBy(column)
                           .agg(F.count(F.lit(1)).alias("n"))
                           .orderBy(F.desc("n"), column).limit(k).collect())]


def top_type_yearly_means(features: DataFrame, k: int = 5) -> DataFrame:
    """Yearly mean efficiency for the k most common property types."""
    top = top_categories(features, "PROPERTY_TYPE", k)
    return segment_trends(features.where(F.col("PROPERTY_TYPE").isin(top)))


def rank_groups(features: DataFrame, group: str = "LOCAL_AUTHORITY_LABEL",
                measure: str = "CURRENT_ENERGY_EFFICIENCY") -> DataFrame:
    """Groups ranked by mean measure, lowest first, null means last, ties by name.

    The rank runs over the per-group aggregate, one row per group.
    """
    agg = (features.where(F.col(group).isNotNull()).groupBy(group)
           .agg(F.avg(measure).alias("mean_epc"), F.count(F.lit(1)).alias("n")))
    w = Window.orderBy(F.asc_nulls_last("mean_epc"), F.col(group))
    return agg.select(group, "mean_epc", "n", F.row_number().over(w).alias("rank")).orderBy("rank")


def latest_years(features: DataFrame, n: int = 2) -> DataFrame:
    """The n greatest distinct non-null years, recency 1 for the latest."""
    years = (features.where(F.col("YEAR").isNotNull()).select("YEAR").distinct()
             .orderBy(F.desc("YEAR")).limit(n))
    w = Window.orderBy(F.desc("YEAR"))
    return years.select("YEAR", F.row_number().over(w).alias("recency")).orderBy("recency")


def top_emitters(features: DataFrame, k: int = 100) -> DataFrame:
    """The k rows with the highest current CO2 (a top-k report), ties by key."""
    cols = ["LMK_KEY", "LOCAL_AUTHORITY_LABEL", "YEAR", "CO2_EMISSIONS_CURRENT", "TOTAL_FLOOR_AREA"]
    order = [F.desc("CO2_EMISSIONS_CURRENT"), F.asc("LMK_KEY"), F.asc_nulls_first("YEAR"),
             F.asc_nulls_first("LOCAL_AUTHORITY_LABEL"), F.asc_nulls_first("TOTAL_FLOOR_AREA")]
    top = (features.where(F.col("CO2_EMISSIONS_CURRENT").isNotNull()).select(*cols)
           .orderBy(*order).limit(k))
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), *cols).orderBy("rank")


def authority_year_panel(features: DataFrame) -> DataFrame:
    """Authority-by-year panel of outcomes and composition."""
    la, y = F.col("LOCAL_AUTHORITY"), F.col("YEAR")
    return (features.where(la.isNotNull() & y.isNotNull())
            .groupBy("LOCAL_AUTHORITY", "YEAR")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("CURRENT_ENERGY_EFFICIENCY").alias("mean_epc"),
                 F.avg("CO2_EMISSIONS_CURRENT").alias("mean_co2"),
                 _below_c_share().alias("below_c_share"),
                 F.avg(F.col("HAS_MAINS_GAS").cast("double")).alias("gas_share"),
                 F.max("NEW_BUILD_SHARE").alias("new_build_share"))
            .select("LOCAL_AUTHORITY", "YEAR", R.policy_period("YEAR", other=None).alias(
                "POLICY_PERIOD"), "n", "mean_epc", "mean_co2", "below_c_share", "gas_share",
                "new_build_share")
            .orderBy("LOCAL_AUTHORITY", "YEAR"))


def approx_period_quantiles(features: DataFrame,
                            measures: Sequence[str] = ("CURRENT_ENERGY_EFFICIENCY",
                                                       "CO2_EMISSIONS_CURRENT"),
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per period and measure, with exact counts.

    The sketch keeps a bounded summary per group (rank error at most
    n / accuracy), so it suits inputs far too large for exact percentiles.
    """
    rows = features.where(F.col("POLICY_PERIOD").isNotNull())
    long = rows.select("POLICY_PERIOD", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures
    ])).alias("e")).select("POLICY_PERIOD", "e.measure", "e.v")
    out = (long.groupBy("POLICY_PERIOD", "measure")
           .agg(F.count("v").alias("n"),
                F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("q")))
    out = out.select("POLICY_PERIOD", "measure", "n", F.col("q")[0].alias("q25"),
                     F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    return out.orderBy(R.level_rank("POLICY_PERIOD", preset.POLICY_ORDER),
                       R.level_rank("measure", list(measures)))
