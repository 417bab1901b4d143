"""Choosing the number of topics and of segments."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators import segments as M

Z = ("z_rating", "z_price", "z_loves")


def blobs(spark, n):
    rng = np.random.default_rng(0)
    centre = rng.normal(size=(4, 3)) * 6
    x = centre[rng.integers(0, 4, n)] + rng.normal(size=(n, 3))
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    rows = [(i, *map(float, r), *map(float, r)) for i, r in enumerate(x)]
    return x, spark.createDataFrame(rows, "file_row long, z_rating double, z_price double, z_loves double, rating double, price_usd double, loves_count double")


def test_restarts_on_a_coreset_come_close_to_those_on_all_rows(spark, monkeypatch):
    x, z = blobs(spark, 6000)
    monkeypatch.setattr(M.coreset, "__defaults__", (600, 42))
    monkeypatch.setattr(M, "CORESET_ROWS", 600)
    points, weights = M.coreset(z, Z)
    assert 400 < len(points) < 800 and weights.sum() == pytest.approx(6000, rel=0.15)
    centres, cost = M.fit_segments(z, Z, [2, 4, 7])
    for k in cost:
        whole = M.best_centres(x, np.ones(len(x)), k)
        least = M._distances(x, whole).min(axis=1).sum()
        assert least * 0.98 <= cost[k] <= least * 1.03
        assert cost[k] == pytest.approx(M._distances(x, centres[k]).min(axis=1).sum(), rel=1e-5)


def test_segment_counts_are_compared(spark):
    _, z = blobs(spark, 500)
    rows = M.compare_segment_counts(z, Z).collect()
    for k in range(2, 7):
        own = sorted((r for r in rows if r.k == k), key=lambda r: r.cluster)
        assert [r.cluster for r in own] == list(range(k)) and sum(r["size"] for r in own) == 500
        assert [r.mean_price_usd for r in own] == sorted(r.mean_price_usd for r in own)
    total = {k: sum(r.sse for r in rows if r.k == k) for k in range(2, 7)}
    assert total[2] > total[4] > total[6] > 0


def test_few_different_rows_are_segments_of_their_own(spark):
    z = blobs(spark, 3)[1]
    rows = M.compare_segment_counts(z.union(z), Z, [2, 5]).groupBy("k").agg(F.count("*").alias("n"), F.sum("sse").alias("sse")).collect()
    assert {r.k: r.n for r in rows} == {2: 2, 5: 3} and min(r.sse for r in rows) == pytest.approx(0, abs=1e-12)
    assert M.kmeans_segments(z.limit(0), Z).count() == 0
