"""Web pages as WARC records in seekable Zstandard bundles.

Each task writes a bundle: records are grouped into frames that decompress on their own, and a seek table in a
skippable frame at the end lists their sizes (the Zstandard seekable format).  An index table maps every
record to its bundle, its frame and its offset in the frame's content.  A page whose payload another page
also has is written as a revisit that refers to it, without the payload.

Bundle names are new for every attempt of a task, and only the index, which Spark commits as a whole,
says which count.  A lost executor leaves at most a file that nothing refers to.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import stored
from revlens.sources.tables import output_path

FRAME_BYTES = 1 << 20      # content of a frame, before compression
BUNDLE_BYTES = 1 << 30
MIN_REVISIT_BYTES = 0      # smaller payloads are always written out
FRAMES_READ = 64           # neighbouring frames of a bundle that are read together

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = "page_id long, bundle string, frame int, offset long"
_RECORDS = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record.  The HTTP header in its block gives the payload's length, also for a revisit."""
    target = "".join(c if " " < c < "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    header = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
              f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if url is not None:
        header.append(f"WARC-Target-URI: {target}")
    if refers_to is None:
        block += payload
    else:
        header += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    header += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class Bundle:
    """A file of independent frames that ends with their seek table."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        files, path = fs.FileSystem.from_uri(self.path)
        files.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self._file = files.open_output_stream(path, compression=None)   # it holds frames already
        self._frames: list[tuple[int, int]] = []
        self._content: list[bytes] = []
        self._filled = self.written = 0

    def add(self, data: bytes) -> tuple[int, int]:
        """Frame of the record, and its offset in the frame's content."""
        place = len(self._frames), self._filled
        self._content.append(data)
        self._filled += len(data)
        if self._filled >= FRAME_BYTES:
            self._end_frame()
        return place

    def _end_frame(self) -> None:
        if self._filled:
            packed = zstandard.ZstdCompressor().compress(b"".join(self._content))
            self._file.write(packed)
            self._frames.append((len(packed), self._filled))
            self.written += len(packed)
            self._content, self._filled = [], 0

    def close(self) -> None:
        self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self._frames)
        table += struct.pack("<IBI", len(self._frames), 0, _SEEKABLE)
        self._file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self._file.close()


def frames(path: str, first: int = 0, last: int | None = None) -> Iterator[bytes]:
    """Content of the frames ``first`` to ``last`` (inclusive; to the end by default) of a bundle, found by the seek table."""
    files, path = fs.FileSystem.from_uri(path)
    with files.open_input_file(path) as file:
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} does not end with a seek table")
        table, start = file.read_at(8 * count, size - 9 - 8 * count), 0
        for frame, (packed, content) in enumerate(struct.iter_unpack("<II", table)):
            if frame >= first and (last is None or frame <= last):
                yield zstandard.ZstdDecompressor().decompress(file.read_at(packed, start), max_output_size=content)
            start += packed


def parse(content: bytes, offset: int = 0) -> tuple[dict[str, str], dict[str, str], bytes, int]:
    """WARC headers, HTTP headers and payload of the record at ``offset``, and where the next one starts."""
    def headers(data: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in data.decode().split("\r\n")[1:])

    end = content.index(b"\r\n\r\n", offset)
    head = headers(content[offset:end])
    after = end + 4 + int(head["Content-Length"])
    http, _, payload = content[end + 4:after].partition(b"\r\n\r\n")
    return head, headers(http), payload, after + 4


def measure(head: dict[str, str], http: dict[str, str], payload: bytes) -> tuple[int, str]:
    """Length and digest of a response's payload, which must agree with its headers; of a revisit, what they say."""
    said = int(http["Content-Length"]), head["WARC-Payload-Digest"].removeprefix("sha1:")
    if head["WARC-Type"] == "response" and (found := (len(payload), digest(payload))) != said:
        raise ValueError(f"{head['WARC-Record-ID']} is damaged: its payload has length and digest {found}, not {said}")
    return said


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    bundle = None
    for batch in batches:
        rows = []
        for page in batch.select(["page_id", "url", "html", "refers_to"]).to_pylist():
            if bundle is None or bundle.written >= BUNDLE_BYTES:
                if bundle is not None:
                    bundle.close()
                bundle = Bundle(folder)
            data = record(page["page_id"], page["url"], (page["html"] or "").encode(), page["refers_to"], date)
            rows.append((page["page_id"], bundle.path, *bundle.add(data)))
        if rows:
            kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             names=["page_id", "bundle", "frame", "offset"])
    if bundle is not None:
        bundle.close()


def write_bundles(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page as a record and return the index: page_id, bundle, frame and offset.

    Of pages with equal payloads, the one with the largest page_id is a response and the others revisit
    it.  A null html is an empty payload, and a null url is left out.  ``folder`` must be one that all
    executors reach through Arrow's file systems (local or mounted, HDFS, S3, GCS); by default it is new and
    below the shared root.  ``date`` is the capture time.  ``pages`` needs a unique page_id, url and html.
    """
    pages = pages.select("page_id", "url", "html")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("size"))
    first = (digests.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("sha1", "size")
             .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages")).where("pages > 1"))
    # Stored, so that adaptive execution can split the join where one payload has many pages.
    first = stored(first.drop("pages"), "payloads")
    revisits = digests.join(first, ["sha1", "size"]).where("page_id <> refers_to").select("page_id", "refers_to")
    write = partial(_write, folder=folder or output_path(pages.sparkSession, "llm", "warc"), date=date)
    return stored(pages.join(revisits, "page_id", "left").mapInArrow(write, _INDEX), "warc_index")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def page(uri: str) -> int:
        return int(uri.strip("<>").rsplit(":", 1)[1])

    for batch in batches:
        for part in batch.to_pylist():
            for content in frames(part["bundle"], part["first"], part["last"]):
                rows, at = [], 0
                while at < len(content):
                    head, http, payload, at = parse(content, at)
                    refers = head.get("WARC-Refers-To")
                    rows.append((page(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), None if refers else payload,
                                 *measure(head, http, payload), head["WARC-Type"], page(refers) if refers else None))
                kinds = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=[c.split()[0] for c in _RECORDS.split(", ")])


def read_bundles(index: DataFrame) -> DataFrame:
    """All records of the frames in ``index``: page_id, url, payload (null for a revisit) and what the record says of it."""
    parts = stored(index.groupBy("bundle", F.floor(F.col("frame") / FRAMES_READ))
                   .agg(F.min("frame").alias("first"), F.max("frame").alias("last")).select("bundle", "first", "last"), "warc_parts")
    # The number of tasks is given: by their few bytes, adaptive execution would put all names into one task.
    count, shares = parts.count(), int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return parts.repartition(max(1, min(count, max(4 * shares, count // 16)))).mapInArrow(_read, _RECORDS)


def read_pages(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists (any part of an index), each by a seek to its frame alone."""
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                head, http, payload, _ = parse(next(frames(r["bundle"], r["frame"], r["frame"])), r["offset"])
                measure(head, http, payload)
                rows.append((r["page_id"], head["WARC-Type"], payload))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.string(), pa.binary()))],
                                                 names=["page_id", "record_type", "payload"])

    return index.mapInArrow(fetch, "page_id long, record_type string, payload binary")
