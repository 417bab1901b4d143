"""Micro-batch changes folded into snapshots."""

from __future__ import annotations

from revlens.streaming import jobs as S


def test_current_rows_are_the_same_with_and_without_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "SNAPSHOT_EVERY", 3)
    plain, folded = S._append_batch_sink(f"{tmp_path}/plain"), S._append_batch_sink(f"{tmp_path}/folded", ["k"])
    expected = {}
    for n in range(8):
        rows = [(k, n * 10 + k) for k in range(n % 3, 6, 2)]
        expected |= dict(rows)
        batch = spark.createDataFrame(rows, "k int, v int")
        for write in (plain, folded, folded):                 # a replayed batch changes nothing
            write(batch, n)
    for path in ("plain", "folded"):
        assert {r.k: r.v for r in S.current_rows(spark, f"{tmp_path}/{path}", ["k"]).collect()} == expected
    assert S._complete(spark, f"{tmp_path}/folded/snapshots") == [2, 5]


def test_an_unfinished_snapshot_is_passed_over(spark, tmp_path):
    write = S._append_batch_sink(str(tmp_path), ["k"])
    write(spark.createDataFrame([(1, 1)], "k int, v int"), 0)
    (tmp_path / "snapshots" / "upto=0").mkdir(parents=True)   # stopped before anything was committed
    assert [tuple(r) for r in S.current_rows(spark, str(tmp_path), ["k"]).collect()] == [(1, 1)]
    S.write_snapshot(spark, str(tmp_path), ["k"])
    assert S._complete(spark, f"{tmp_path}/snapshots") == [0]
    assert [tuple(r) for r in S.current_rows(spark, str(tmp_path), ["k"]).collect()] == [(1, 1)]
