"""Vectors, packing and archives: brute force, exact places and round trips."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm import packing, vector_dedup, warc


def test_copies_of_a_vector_hardly_grow_with_the_table():
    def copies(n: int) -> int:          # of a vector that every one of 16 equal cells holds
        counts = {(cell, own): n // 16 if own else n for cell in range(16) for own in (True, False)}
        grids = [vector_dedup._grid(counts, cell) for cell in range(16)]
        return grids[0][0] + sum(down for _, down in grids[1:])
    assert copies(500_000) <= 1.2 * copies(50_000) < 50


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "OWN_BLOCK", 30)
    monkeypatch.setattr(vector_dedup, "ALL_BLOCK", 50)
    rng = np.random.default_rng(1)
    centre = rng.normal(size=(5, 12))
    near = [c + rng.normal(size=12) * 0.15 for c in centre for _ in range(40)]
    odd = [None, [], [0.0] * 12, [1.0, None] * 6, [float("nan")] * 12, [float("inf"), *[1.0] * 11], [1e30] * 12, [1e-30] * 12, [1.0, 2.0], [1.0, 2.0]]
    vectors = [*odd, *(v.astype(np.float32).tolist() for v in [*near, *near[:9], *rng.normal(size=(50, 12))])]
    unit = {}
    for i, v in enumerate(vectors):
        if v and None not in v and np.isfinite(np.float32(v)).all() and any(v):
            x = np.float32(v).astype(float)
            unit[i] = x / np.abs(x).max() / np.linalg.norm(x / np.abs(x).max())
    links = {i: [j for j in unit if i in unit and j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.95] for i in range(len(vectors))}
    root = {i: i for i in links}
    for _ in range(20):
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in links}
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (len(links[i]), root[i], root[i] == i) for i in links}
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_packed_pieces_hold_the_tokens_without_gaps(spark):
    texts = [None, "", "a", "<|endoftext|> here", "déjà vu 12345\n\n  end", " " * 1_000_000 + "x", "\n" * 700_000, *("word " * n for n in (5, 900, 1022, 1023, 1024, 5000)), *["same text"] * 300]
    found = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for t in texts]
    assert all(zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in found)
    covered, sequences = collections.Counter(), collections.defaultdict(list)
    for r in found:
        assert r.length == 1024 or r.piece == 0
        covered[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert covered == {i: len(x) for i, x in enumerate(ids)}
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 1024
    assert len(sequences) <= -(-sum(map(len, ids)) // 1024) + 1


def test_empty_table_packs_nothing(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fullest_combination():
    assert packing.fullest({5: 1, 4: 2, 3: 1}, 11) == {4: 2, 3: 1}
    assert packing.fullest({7: 3}, 6) == {}
    counts = {int(n): int(c) for n, c in zip(range(1, 40), np.random.default_rng(0).integers(0, 9, 39))}
    used = packing.fullest(counts, 50)
    assert sum(n * c for n, c in used.items()) == 50 and all(c <= counts[n] for n, c in used.items())


def test_damaged_payload_is_noticed():
    good = warc.record(1, "http://h.example/", b"<p>text</p>", None, "1970-01-01T00:00:00Z")
    assert warc.measure(*warc.parse(good)[:3]) == (11, warc.digest(b"<p>text</p>"))
    with pytest.raises(ValueError, match="damaged"):
        warc.measure(*warc.parse(good.replace(b"<p>text", b"<p>tezt"))[:3])      # damaged on purpose for the test


def test_archive_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 500)
    html = [None, "", "<p>é</p>", "x" * 3000, "a\r\n\r\nWARC/1.1", *["twin"] * 20, *(f"page {k}" for k in range(50))]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://h.example/{i}\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    index = warc.write_bundles(pages)
    found = {r.page_id: r for r in warc.read_bundles(index).collect()}
    payload = [(h or "").encode() for h in html]
    last = {p: i for i, p in enumerate(payload)}
    assert len(found) == len(html)
    for i, p in enumerate(payload):
        r = found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if last[p] == i else ("revisit", last[p]))
        assert r.payload is None if last[p] != i else bytes(r.payload) == p
    some = {r.page_id: bytes(r.payload) for r in warc.read_pages(index.where("page_id in (3, 4, 60)")).collect()}
    assert some == {i: payload[i] for i in (3, 4, 60)}
    assert warc.read_bundles(warc.write_bundles(pages.limit(0))).count() == 0


def test_bundles_are_read_in_parallel(spark):
    pages = spark.createDataFrame([(i, "http://h.example/", f"page {i} " * 20) for i in range(400)], "page_id long, url string, html string")
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():                      # only to write many small bundles
        spark.conf.set(key, value)
    index = warc.write_bundles(pages)
    for key, value in before.items():
        spark.conf.set(key, value)
    assert index.select("bundle").distinct().count() == 40
    tasks = warc.read_bundles(index).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) >= 8 and sum(r[1] for r in tasks) == 400
