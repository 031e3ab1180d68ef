"""Segmenting entities (authorities) by their profiles: scaling, PCA, k-means, silhouettes.

The inputs are entity tables, one row per authority, built from the fact
rows by grouped aggregates. Column statistics are Spark aggregates; the
eigen-decomposition is of a small feature-by-feature matrix on the driver;
k-means is Spark ML's.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat import preset

# Largest entity table that is sent whole to every task for the pairwise distances.
MAX_BROADCAST_ENTITIES = 20_000


def period_profiles(features: DataFrame, entity: str = "LOCAL_AUTHORITY_LABEL",
                    measure: str = "CURRENT_ENERGY_EFFICIENCY",
                    periods: Sequence[str] = preset.POLICY_ORDER) -> DataFrame:
    """Mean measure per entity and period, wide, for entities with rows in every period."""
    wide = (features.where(F.col(entity).isNotNull() & F.col("POLICY_PERIOD").isin(list(periods)))
            .groupBy(entity).pivot("POLICY_PERIOD", list(periods)).agg(F.avg(measure)))
    cond = F.lit(True)
    for p in periods:
        cond = cond & F.col(p).isNotNull()
    return wide.where(cond).select(entity, *[F.col(p).alias(f"v_{i + 1}") for i, p in enumerate(periods)])


def standardise(df: DataFrame, key: str, columns: Sequence[str], out_prefix: str = "z_") -> DataFrame:
    """Z-scores with the population standard deviation; a constant column gives 0."""
    stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                   *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    out = []
    for i, c in enumerate(columns):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        if m is None or s is None or s == 0:
            out.append(F.lit(0.0).alias(f"{out_prefix}{i + 1}"))
        else:
            out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(f"{out_prefix}{i + 1}"))
    return df.select(key, *out).orderBy(key)


def covariance_matrix(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    k = len(columns)
    aggs = [F.covar_samp(columns[i], columns[j]).alias(f"c{i}_{j}") for i in range(k) for j in range(i, k)]
    row = df.agg(*aggs).first()
    c = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            c[i, j] = c[j, i] = row[f"c{i}_{j}"] or 0.0
    return c


def principal_components(df: DataFrame, key: str, columns: Sequence[str], n: int = 2) -> DataFrame:
    """Scores on the leading eigenvectors of the covariance (largest entry of each made positive)."""
    cov = covariance_matrix(df, columns)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    total = vals.sum()
    out = [F.col(key)]
    for j in range(n):
        v = vecs[:, j]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        score = sum((F.col(c) * F.lit(float(v[i])) for i, c in enumerate(columns)), F.lit(0.0))
        out.append(score.alias(f"pc{j + 1}"))
    for j in range(n):
        out.append(F.lit(float(vals[j] / total) if total > 0 else None).cast("double").alias(
            f"explained_{j + 1}"))
    return df.select(*out).orderBy(key)


def kmeans(df: DataFrame, key: str, columns: Sequence[str], k: int = 3, starts: int = 10,
           seed: int = preset.SEED, max_iter: int = 100) -> DataFrame:
    """Spark ML k-means, best of several seeded starts by within-cluster sum of squares."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    vec = VectorAssembler(inputCols=list(columns), outputCol="__f").transform(df).select(key, "__f").cache()
    best, best_cost = None, None
    for s in range(starts):
        model = KMeans(k=k, seed=seed + s, maxIter=max_iter, tol=1e-12, featuresCol="__f",
                       predictionCol="cluster").fit(vec)
        cost = model.summary.trainingCost
        if best_cost is None or cost < best_cost - 1e-12:
            best, best_cost = model, cost
    out = best.transform(vec).select(key, F.col("cluster").cast("int"))
    return out.orderBy(key)


def silhouettes(points: DataFrame, labels: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Silhouette per entity from Euclidean distances; clusters of one score 0.

    Exact silhouettes need every pairwise distance. The pairs are formed on
    the entity table (one row per authority), never on fact rows. Beyond
    MAX_BROADCAST_ENTITIES each task pairs two blocks of entities instead of
    holding all of them.
    """
    p = points.join(labels, key)
    a = p.select(*[F.col(c).alias(f"a_{c}") for c in [key, "cluster"] + list(columns)])
    b = p.select(*[F.col(c).alias(f"b_{c}") for c in [key, "cluster"] + list(columns)])
    b = F.broadcast(b) if p.count() <= MAX_BROADCAST_ENTITIES else b.hint("shuffle_replicate_nl")
    pairs = a.join(b, F.col(f"a_{key}") != F.col(f"b_{key}"))
    dist = F.sqrt(sum(((F.col(f"a_{c}") - F.col(f"b_{c}")) ** 2 for c in columns), F.lit(0.0)))
    per = (pairs.groupBy(f"a_{key}", "a_cluster", "b_cluster")
           .agg(F.avg(dist).alias("d"), F.count(F.lit(1)).alias("m")))
    own = per.where(F.col("a_cluster") == F.col("b_cluster")).select(
        f"a_{key}", F.col("d").alias("a"))
    other = (per.where(F.col("a_cluster") != F.col("b_cluster")).groupBy(f"a_{key}")
             .agg(F.min("d").alias("b")))
    s = (p.select(F.col(key).alias(f"a_{key}"), "cluster")
         .join(own, f"a_{key}", "left").join(other, f"a_{key}", "left")
         .select(F.col(f"a_{key}").alias(key), "cluster",
                 F.when(F.col("a").isNull() | F.col("b").isNull(), F.lit(0.0))
                 .otherwise(F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")),
                                       F.lit(0.0))).alias("s"))).cache()
    mean_s = s.agg(F.avg("s")).first()[0]
    return s.select(key, "cluster", "s", F.lit(mean_s).cast("double").alias("mean_s")).orderBy(key)
