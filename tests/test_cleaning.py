"""Cleaning operators on small made-up rows."""

from __future__ import annotations

from revlens.operators import cleaning as C


def test_join_fans_out_and_lookup_does_not(spark):
    facts = spark.createDataFrame([(1, "P1"), (2, "P2"), (3, None)], "id int, product_id string")
    dim = spark.createDataFrame([("P1", 1, "first"), ("P1", 2, "second"), ("P2", 3, "only")],
                                "product_id string, file_row int, attr string")
    fanned = sorted(tuple(r) for r in C.enrich_join(facts, dim, "product_id", ["attr"]).select("id", "attr").collect())
    assert fanned == [(1, "first"), (1, "second"), (2, "only"), (3, None)]
    kept = sorted(tuple(r) for r in C.lookup_join(facts, dim, "product_id", ["attr"], "file_row")
                  .select("id", "attr").collect())
    assert kept == [(1, "first"), (2, "only"), (3, None)]


def test_sparse_rows_drop_at_the_limit(spark):
    cols = [f"c{i}" for i in range(14)]
    schema = ", ".join(f"{c} int" for c in cols)
    eleven = tuple([None] * 11 + [1, 1, 1])
    twelve = tuple([None] * 12 + [1, 1])
    df = spark.createDataFrame([eleven, twelve], schema)
    out = C.drop_sparse_rows(df, 12, cols, "n_nulls").collect()
    assert [r["n_nulls"] for r in out] == [11]


def test_sparse_columns_and_pruning(spark):
    df = spark.createDataFrame([(1, None, "", 5), (2, None, None, 6), (3, 7, None, None)],
                               "a int, b int, c string, _c0 int")
    ratios = {r["column_name"]: (r["null_ratio"], r["dropped"]) for r in C.drop_sparse_columns(df).collect()}
    assert ratios["b"][1] is True and ratios["c"] == (2 / 3, True) and ratios["a"] == (0.0, False)
    assert C.prune_columns(df, drop=["b"]).columns == ["a", "c"]


def test_fills_median_and_dedup(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, 4.0, None), (3, 1.0, "x"), (4, 2.0, "x"), (5, 10.0, "x")],
                               "id int, h double, t string")
    filled = {r["id"]: (r["h"], r["flag"]) for r in C.fill_median(df, "h", flag_col="flag").collect()}
    assert filled[1] == (3.0, True) and filled[2] == (4.0, False)
    assert {r["t"] for r in C.fill_constants(df, {"t": "No Review"}).collect()} == {"x", "No Review"}
    dup = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "b", 1)], "id int, k string, v int")
    counts = sorted(tuple(r) for r in C.dedup_rows(dup, ignore=["id"], count_col="n").collect())
    assert counts == [("a", None, 2), ("b", 1, 1)]


def test_segment_and_flag_filters(spark):
    # made-up review rows for the test
    df = spark.createDataFrame([(" Dry\t", 10.0, "Skincare", 1, 1), ("dry", 60.0, "Skincare", 0, 1),
                                ("oily", 5.0, "Makeup", None, 0), ("dry", 20.0, "Makeup", None, None)],
                               "skin_type string, price_usd double, primary_category string, out_of_stock int, "
                               "is_exclusive int")
    seg = C.filter_segment_budget(df, "dry", 50.0)
    assert sorted(r["price_usd"] for r in seg.collect()) == [10.0, 20.0]
    cat = C.filter_segment_budget(df, "DRY", 50.0, category="Makeup")
    assert [r["price_usd"] for r in cat.collect()] == [20.0]
    kept = C.filter_flags(df, exclude=["out_of_stock"])
    assert sorted(r["price_usd"] for r in kept.collect()) == [5.0, 20.0, 60.0]
    excl = C.filter_flags(df, require=["is_exclusive"])
    assert sorted(r["price_usd"] for r in excl.collect()) == [10.0, 60.0]
    both = C.union_by_name([df.select("price_usd"), df.select("skin_type")], labels=["p", "s"])
    assert both.columns == ["price_usd", "label", "skin_type"] and both.count() == 8
