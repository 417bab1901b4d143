"""Benchmark passages in documents, against a plain search for every window of every item."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from revlens.llm import decontamination, jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items) -> dict[int, tuple]:
    windows = [(item, w[k:k + 10]) for item, text in items for w in [words(text)] if w for k in range(max(1, len(w) - 9))]
    found = {}
    for doc_id, text in docs:
        w, hit, ids = words(text), set(), set()
        for item, window in windows:
            for k in range(len(w) - len(window) + 1):
                if w[k:k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    ids.add(item)
        joined = ",".join(sorted(map(str, ids)))
        found[doc_id] = (len(w), len(hit), len(ids), hashlib.sha256(joined.encode()).hexdigest(), bool(hit))
    return found


@pytest.mark.parametrize("block", [1 << 18, 7])
def test_overlap_equals_a_plain_search(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
    rng = random.Random(5)
    vocabulary = "the of and Löwe x1 tea to in cat sat mat É".split()

    def prose(n):
        return " ".join(rng.choice(vocabulary) + rng.choice(["", ",", "\n", "-"]) for _ in range(n))

    items = [(1, prose(14)), (2, prose(30)), (10, prose(10)), (10, prose(12)), (3, "cat sat mat"), (4, "Zebra"), (5, None), (6, " .,- "), (7, "tea to in cat the")]
    texts = [None, "", "zebra", "ZEBRA! zebra", "x", prose(9), prose(4000), "the " * 500, *(prose(40) for _ in range(20))]
    texts += [f"{prose(20)} {text} {prose(8)}" for _, text in items if text] + [items[1][1][20:], items[0][1].upper(), items[0][1] + " " + items[0][1]]
    docs = list(enumerate(texts))
    spark.createDataFrame([(i, t, -1) for i, t in docs], "doc_id long, text string, n_words int").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = jobs.benchmark_overlap(spark, str(tmp_path)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert decontamination.find_benchmark(docs.limit(0), items).count() == 0
    assert {tuple(r) for r in decontamination.find_benchmark(docs, items.limit(0)).select("doc_id", "n_words").collect()} == {(1, 2), (2, 0)}
