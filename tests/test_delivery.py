"""Delivered shards: only their first lines are read to learn the headers, whatever the files are called."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import types as T

from revlens.sources import delivery
from test_plans import plan_text

SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("row_index", T.LongType()),
                       T.StructField("rating", T.IntegerType()), T.StructField("review_text", T.StringType())])


@pytest.fixture
def put(tmp_path):
    """Writes a shard file; the texts in this module are made up, odd names and broken lines included."""
    def write(shard: str, name: str, text: str) -> None:
        os.makedirs(tmp_path / "in" / f"source_file={shard}", exist_ok=True)
        (tmp_path / "in" / f"source_file={shard}" / name).write_bytes(text.encode())
    return write


def loaded(spark, tmp_path) -> list[tuple]:
    headers = {"": "row_index", "rat\ning": "rating"}
    return sorted(map(tuple, delivery.read_delivery(spark, f"{tmp_path}/in", SCHEMA, headers=headers).collect()), key=str)


def test_headers_are_found_without_a_scan_of_the_shards(spark, tmp_path, put, monkeypatch):
    stored = []
    monkeypatch.setattr(delivery, "materialized", lambda df, name, write=delivery.materialized: stored.append(plan_text(df)) or write(df, name))
    put("a", "one.csv", '"rating","review_text"\n"5","good"\n')
    put("b", "two.csv", '"review_text","rating"\n"bad","1"\n')
    assert loaded(spark, tmp_path) == [("a", None, 5, "good"), ("b", None, 1, "bad")]
    assert len(stored) == 1 and "Scan csv" not in stored[0]


def test_odd_names_headers_and_empty_files(spark, tmp_path, put):
    put("a", "part [1].csv", '"rating","review_text"\n"5","one\ntwo"\n"4",""\n"4",""\n"rating","review_text"\n')
    put("a", "part {2}.csv", '"review_text","","rat\ning"\n"hi","7","3"\n')
    put("b%20", "p%q?*é.csv", '\n\n"review_text","rating"\n"x, ""y""","NA"\n')
    put("c", "no columns.csv", '"other"\n"1"\n')
    put("c", "header only.csv", '"rating"\n')
    put("c", "empty.csv", "")
    put("d", "marked.csv", '\ufeffrating,review_text,5" size\r\n2,fine,x\r\n')
    assert loaded(spark, tmp_path) == [("a", 7, 3, "hi"), ("a", None, 4, None), ("a", None, 4, None), ("a", None, 5, "one\ntwo"),
                                       ("b ", None, None, 'x, "y"'), ("c", None, None, None), ("d", None, 2, "fine")]


def test_the_log_names_shards_and_what_they_lack(spark, tmp_path, put, caplog):
    put("b%20c", "one.csv", '"","review_text"\n')
    with caplog.at_level("INFO", logger="revlens"):
        assert loaded(spark, tmp_path) == []
    assert "shard b c lacks rating" in caplog.messages


def test_compressed_shards(spark, tmp_path, put):
    put("a", "note.csv", '"rating"\n"1"\n')
    (tmp_path / "in" / "source_file=a" / "two.csv.gz").write_bytes(gzip.compress(b'"review_text","rating"\n"good","5"\n'))
    assert loaded(spark, tmp_path) == [("a", None, 1, None), ("a", None, 5, "good")]


def test_only_empty_shards_are_an_error(spark, tmp_path, put):
    put("a", "empty.csv", "")
    with pytest.raises(FileNotFoundError):
        loaded(spark, tmp_path)


def test_too_many_columns_are_an_error(spark, tmp_path, put):
    put("a", "wide.csv", ",".join(f'"c{i}"' for i in range(delivery.MAX_COLUMNS + 1)) + "\n")
    with pytest.raises(ValueError):
        loaded(spark, tmp_path)
