"""Packing tokenized documents into sequences of fixed length by minimum bin slack.

Only the lengths matter for packing, and there are at most as many different ones as a sequence has
tokens.  The lengths are counted, and the fullest combination of those still available is found by dynamic
programming over a bitset of reachable sums.  It is used as often as the counts allow, which uses up at least
one length, so there are at most as many combinations as lengths, however large the corpus is.  The
combinations then tell every piece its place.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm.storage import stored

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2            # id set behind each document
VOCABULARY = "byte_bpe_50k"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}      # a text that holds such a string gets its id
# How this byte-level vocabulary splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACES = "length long, first_rank long, uses long, first_sequence long, first_offset long"


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


_tokenizer = lru_cache(maxsize=2)(Tokenizer.from_str)


def encoder(ranks: bytes, definition: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text.  The fast encoder gives up on hundreds of thousands of spaces in a row; the other one does not."""
    def encode(text: str) -> np.ndarray:
        try:
            return _encoding(ranks).encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(_tokenizer(definition).encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def _cut(batches: Iterator[pa.RecordBatch], ranks: bytes, definition: str) -> Iterator[pa.RecordBatch]:
    encode = encoder(ranks, definition)
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = np.append(encode(text.as_py() or ""), END_OF_TEXT).astype("<u4")
            first = (len(ids) - 1) % SEQUENCE_TOKENS + 1
            edges = [0, *range(first, len(ids) + 1, SEQUENCE_TOKENS)]
            rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
        if rows:
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             names=[c.split()[0] for c in _PIECES.split(", ")])


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths (with how often each is used) whose sum comes closest to ``room``.

    Among equal sums, long lengths are preferred, so that short ones stay for later gaps.
    """
    items, reach = [], [1]
    for length in sorted((x for x in counts if x <= room and counts[x]), reverse=True):
        left, part = min(counts[length], room // length), 1
        while left:                                   # 1, 2, 4, ... copies at once reach every number of copies
            part = min(part, left)
            items.append((length, part))
            reach.append((reach[-1] | reach[-1] << length * part) & ((2 << room) - 1))
            left, part = left - part, part * 2
    total, used = reach[-1].bit_length() - 1, {}
    for k in range(len(items), 0, -1):
        if not reach[k - 1] >> total & 1:
            length, part = items[k - 1]
            used[length] = used.get(length, 0) + part
            total -= length * part
    return used


def plan(counts: dict[int, int], room: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces by length: (length, first_rank, uses, first_sequence, first_offset).

    The pieces of a length are ranked from 0.  From ``first_rank`` on, each sequence from ``first_sequence``
    on takes ``uses`` of them, from ``first_offset`` on.  Each sequence starts with the longest piece left.
    """
    left = {length: n for length, n in counts.items() if n}
    taken, places, sequence = dict.fromkeys(left, 0), [], 0
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        used = fullest(rest, room - longest)
        used[longest] = used.get(longest, 0) + 1
        times = min(left[length] // n for length, n in used.items())
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            places.append((length, taken[length], n, sequence, offset))
            offset += length * n
            taken[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return places


def pack(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    A document is its token ids and an end mark.  Documents longer than a sequence are cut into whole
    sequences, and only the first piece may be shorter.  Pieces fill their sequence from offset 0 without
    gaps.  A null text counts as empty and has the end mark only.  ``vocabulary`` is the path of the byte-level
    tokenizer's two files without their endings .tiktoken and .json, by default in the folder TOKENIZER_DIR.
    ``docs`` needs doc_id and text; other columns are ignored, and rows that repeat a doc_id are packed separately.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(f"{path}.tiktoken", "rb") as ranks, open(f"{path}.json", encoding="utf-8") as definition:
        cut = partial(_cut, ranks=ranks.read(), definition=definition.read())
    pieces = stored(docs.select("doc_id", "text").mapInArrow(cut, _PIECES), "pieces")
    spark = docs.sparkSession

    # Ranks within a length are counted in shares, so that a very frequent length is not one task's work.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    sizes = stored(pieces.groupBy("length", "_share").agg(F.count(F.lit(1)).alias("n")), "lengths")
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(plan(counts), _PLACES)        # bounded by the sequence length

    order = Window.partitionBy("length", "_share").orderBy("doc_id", "piece")
    rank = F.col("_before") + F.row_number().over(order) - 1
    ranked = pieces.join(starts, ["length", "_share"]).withColumn("_rank", rank)
    nth = F.col("_rank") - F.col("first_rank")
    last = Window.partitionBy("length").orderBy("first_rank")
    places = places.withColumn("end_rank", F.coalesce(F.lead("first_rank").over(last), F.lit(2**62)))
    within = (ranked["length"] == places["length"]) & (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("end_rank"))
    return ranked.join(F.broadcast(places), within).select(
        "doc_id", "piece", "start", ranked["length"], "ids_crc32",
        (F.col("first_sequence") + F.floor(nth / F.col("uses"))).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("uses") * ranked["length"]).alias("offset"))
