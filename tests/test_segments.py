"""Authority segmentation checked against exhaustive search and direct formulas."""

import itertools

import numpy as np

from dwellstat.models import segments
from dwellstat.plans import analysis


def wss(z, labels, k=3):
    return sum(((z[labels == c] - z[labels == c].mean(0)) ** 2).sum() for c in range(k) if (labels == c).any())


def best_partition_cost(z, k=3, chunk=50_000):
    n = len(z)
    best = np.inf
    labelings = itertools.product(range(k), repeat=n - 1)
    while True:
        block = np.array(list(itertools.islice(labelings, chunk)))
        if block.size == 0:
            return best
        lab = np.concatenate([np.zeros((len(block), 1), dtype=int), block], axis=1)
        onehot = np.eye(k)[lab]
        counts = onehot.sum(1)
        ok = (counts > 0).all(1)
        sums = np.einsum("bnk,nd->bkd", onehot, z)
        sq = (z ** 2).sum()
        cost = sq - (np.where(counts[:, :, None] > 0, sums ** 2 / np.maximum(counts, 1)[:, :, None], 0)).sum((1, 2))
        if ok.any():
            best = min(best, cost[ok].min())


def test_kmeans_and_silhouettes(spark, small_dir):
    z = analysis.standardise_authority_profiles(spark, small_dir).toPandas().sort_values("LOCAL_AUTHORITY_LABEL")
    cl = analysis.kmeans_authority_profiles(spark, small_dir).toPandas().sort_values("LOCAL_AUTHORITY_LABEL")
    x = z[[f"z_{i}" for i in range(1, 6)]].to_numpy()
    labels = cl.cluster.to_numpy()
    assert set(labels) == {0, 1, 2}
    means = np.stack([x[labels == c].mean(0) for c in range(3)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(2)
    assert (d[np.arange(len(x)), labels] <= d.min(1) + 1e-9).all()
    assert wss(x, labels) <= 1.01 * best_partition_cost(x) + 1e-9
    assert np.allclose(x.mean(0), 0, atol=1e-9)
    sil = analysis.silhouette_scores(spark, small_dir).toPandas().sort_values("LOCAL_AUTHORITY_LABEL")
    lab = sil.cluster.to_numpy()
    dist = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(2))
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            assert sil.s.iloc[i] == 0
            continue
        a = dist[i, own & (np.arange(len(x)) != i)].mean()
        b = min(dist[i, lab == c].mean() for c in set(lab) if c != lab[i])
        assert abs(sil.s.iloc[i] - (b - a) / max(a, b)) < 1e-9


def test_silhouettes_are_the_same_beyond_the_broadcast_bound(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(f"E{i}", float(x), float(y), i % 3) for i, (x, y) in enumerate(rng.normal(size=(30, 2)))]
    table = spark.createDataFrame(rows, "name string, x double, y double, cluster int")
    find = lambda: segments.silhouettes(table.select("name", "x", "y"), table.select("name", "cluster"), "name", ["x", "y"]).toPandas()
    sent = find()
    monkeypatch.setattr(segments, "MAX_BROADCAST_ENTITIES", 5)
    assert np.allclose(find().s, sent.s) and len(sent) == 30
