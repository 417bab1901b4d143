"""Exact quantiles by selection against sorted values."""

from __future__ import annotations

import numpy as np
import pytest

from revlens.operators import quantiles
from revlens.operators.quantiles import exact_quantiles

QS = (0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0)


@pytest.mark.parametrize("at_once", [1 << 20, 100])
def test_quantiles_of_groups_equal_those_of_sorted_values(spark, monkeypatch, at_once):
    monkeypatch.setattr(quantiles, "SORTED_AT_ONCE", at_once)
    rng = np.random.default_rng(1)
    groups = {
        "normal": rng.normal(size=5001), "heavy tail": np.exp(rng.normal(size=4000) * 20), "both signs": -np.exp(rng.normal(size=999) * 9) * rng.choice([-1, 1], 999),
        "one": np.array([3.5]), "two": np.array([1.0, 2.0]), "equal": np.full(50, -7.25), "whole": rng.integers(0, 40, 3000).astype(float),
        "far apart": np.array([1e300, -1e300, 0.0, 1e-300, 5.0]), "close": 1e9 + rng.random(3000) * 1e-3,
    }
    rows = [(g, float(x), 1) for g, values in groups.items() for x in values]
    rows += [("normal", None, 1), ("normal", float("nan"), 1), (None, 1.0, 1), ("only nulls", None, 1)]
    df = spark.createDataFrame(rows, "g string, x double, w int").repartition(5)
    found = {r.g: r.quantiles for r in exact_quantiles(df, "x", ["g"], QS).collect()}
    assert set(found) == set(groups)
    for g, values in groups.items():
        assert found[g] == pytest.approx(np.quantile(values, QS), rel=1e-12, abs=1e-300), g


def test_weights_repeat_values(spark):
    df = spark.createDataFrame([(1.0, 3), (2.0, 1), (10.0, 4), (50.0, 0)], "x double, w int")
    assert exact_quantiles(df, "x", qs=(0.5, 1.0), weight="w").first().quantiles == [6.0, 10.0]


def test_no_values_give_nulls(spark):
    df = spark.createDataFrame([(None, "a")], "x double, g string")
    for empty in (df, df.limit(0)):
        assert exact_quantiles(empty, "x").first().quantiles == [None] * 3
        assert exact_quantiles(empty, "x", ["g"]).count() == 0
