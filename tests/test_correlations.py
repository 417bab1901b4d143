"""Correlations from merged matrices agree with NumPy, also for large values, gaps and constants."""

from __future__ import annotations

import numpy as np
import pytest

from revlens.operators.profile import correlation_matrix


@pytest.mark.parametrize("listwise", [False, True])
def test_matches_numpy_on_uneven_partitions(spark, listwise):
    rng = np.random.default_rng(3)
    a = rng.normal(size=500)
    table = np.column_stack([a + 1e8, a * 2 + rng.normal(size=500), rng.integers(0, 2, 500), np.full(500, 0.1)])
    gaps = rng.random(table.shape) < 0.2
    rows = [tuple(None if g else float(v) for v, g in zip(r, m)) for r, m in zip(table, gaps)]
    # Sorted by the first column, so that the partitions have different means.
    df = spark.createDataFrame(sorted(rows, key=lambda r: r[0] or 0), "a double, b double, c double, d double").coalesce(3)
    complete = ~gaps.any(1)
    found = {(r["x"], r["y"]): r for r in correlation_matrix(df, list("abcd"), listwise).collect()}
    assert len(found) == 16
    for i, x in enumerate("abcd"):
        for j, y in enumerate("abcd"):
            both = complete if listwise else ~(gaps[:, i] | gaps[:, j])
            assert found[x, y]["n"] == both.sum()
            if "d" in (x, y):
                assert found[x, y]["r"] is None
            else:
                u, v = table[both, i], table[both, j]
                expected = np.corrcoef(u - u.mean(), v - v.mean())[0, 1]
                assert found[x, y]["r"] == pytest.approx(expected, abs=1e-9)
