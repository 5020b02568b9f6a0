"""WARC archives as seekable Zstandard bundles.

A bundle is a plain ``.warc.zst`` file: records in independent frames, then a skippable frame that maps
record ids to their frame and the offset in it, then the skippable frame of the seekable format, which
lists the size of every frame.  Any Zstandard reader unpacks the whole; ``Bundle.record`` unpacks one
frame to read one record.

Of records with equal payloads of at least ``REVISIT_BYTES``, that with the smallest id is written as a
response, and the others as revisits that name it and carry no payload.  A null payload is empty.
Records without an id are responses; records repeated under one id are written as often as they occur,
all of them responses if theirs is the smallest id.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import common, files

REVISIT_BYTES = 100
# Bytes of records gathered in one frame before it is closed.
FRAME_BYTES = 1 << 20
# Frames that one task reads back, about.
FRAMES_PER_TASK = 16

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
RECORD_INDEX = 0x184D2A50
HEAD, ENTRY, FOOTER, PLACE = struct.Struct("<II"), struct.Struct("<II"), struct.Struct("<IBI"), struct.Struct("<qII")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(row: dict) -> bytes:
    """One WARC record; a revisit has the length and digest of the payload that it leaves out."""
    revisit, payload = row["refers_to"] is not None, row["payload"]
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if row['record_id'] is None else row['record_id']}>",
            f"WARC-Target-URI: {' '.join((row['url'] or '').split())}", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha256:{row['digest']}", f"Payload-Length: {len(payload)}",
            f"Content-Length: {0 if revisit else len(payload)}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + (b"" if revisit else payload) + b"\r\n\r\n"


def parse(data: bytes, start: int = 0) -> tuple[dict[str, str], bytes, int]:
    """The headers and the payload of the record at ``start``, and where the next one starts."""
    body = data.index(b"\r\n\r\n", start) + 4
    lines = data[start:body - 4].decode().split("\r\n")[1:]
    headers = dict(line.split(": ", 1) for line in lines)
    end = body + int(headers["Content-Length"])
    return headers, data[body:end], end + 4


def urn_id(value: str | None) -> int | None:
    text = (value or "").removeprefix("<urn:page:").removesuffix(">")
    return int(text) if text else None


class BundleWriter:
    """Append records to an open file; ``close`` writes the record index and the seek table."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES):
        self.out, self.frame_bytes = out, frame_bytes
        self.packer = zstandard.ZstdCompressor(level=3)
        self.held, self.size, self.offset = [], 0, 0
        self.frames: list[tuple[int, int, int]] = []  # offset, packed and plain size
        self.places: list[bytes] = []

    def add(self, record_id: int | None, data: bytes) -> None:
        if record_id is not None:
            self.places.append(PLACE.pack(record_id, len(self.frames), self.size))
        self.held.append(data)
        self.size += len(data)
        if self.size >= self.frame_bytes:
            self.end_frame()

    def end_frame(self) -> None:
        if self.held:
            packed = self.packer.compress(b"".join(self.held))
            self.out.write(packed)
            self.frames.append((self.offset, len(packed), self.size))
            self.offset += len(packed)
            self.held, self.size = [], 0

    def close(self) -> None:
        self.end_frame()
        index = b"".join(self.places)
        self.out.write(HEAD.pack(RECORD_INDEX, len(index)) + index)
        table = b"".join(ENTRY.pack(packed, plain) for _, packed, plain in self.frames)
        table += ENTRY.pack(HEAD.size + len(index), 0)  # the index is a frame without content
        self.out.write(HEAD.pack(SKIPPABLE, len(table) + FOOTER.size) + table)
        self.out.write(FOOTER.pack(len(self.frames) + 1, 0, SEEKABLE))


class Bundle:
    """A bundle opened for random access through its footer."""

    def __init__(self, uri: str):
        self.file = files.open_file(uri)
        size = self.file.size()
        count, _, magic = FOOTER.unpack(self._read(size - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError(f"{uri} has no seek table")
        table = self._read(size - FOOTER.size - count * ENTRY.size, count * ENTRY.size)
        self.frames, offset = [], 0
        for packed, plain in ENTRY.iter_unpack(table):
            self.frames.append((offset, packed, plain))
            offset += packed
        start, length, _ = self.frames.pop()
        index = self._read(start + HEAD.size, length - HEAD.size)
        self.places = {i: (frame, at) for i, frame, at in PLACE.iter_unpack(index)}

    def _read(self, offset: int, size: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(size)

    def record(self, record_id: int) -> tuple[dict[str, str], bytes]:
        """Headers and payload of one record, from its frame alone."""
        frame, at = self.places[record_id]
        offset, packed, plain = self.frames[frame]
        return parse(zstandard.decompress(self._read(offset, packed), max_output_size=plain), at)[:2]


def bundled(pages: DataFrame, out_dir: str, id_col: str = "page_id", url_col: str = "url",
            payload_col: str = "html") -> DataFrame:
    """One row per frame; computing them writes the bundles.

    Records reach a task in no fixed order, so each attempt at a task writes a bundle of its own.  The rows
    name the bundles of the attempts that counted.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("record_id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = rows.where(F.length("payload") >= REVISIT_BYTES).groupBy("digest").agg(
        F.min("record_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    # A plain join on the digest: a partition that holds one very common payload can be split.
    rows = rows.join(first, "digest", "left").withColumn(
        "refers_to", F.when(F.col("record_id") != F.col("first_id"), F.col("first_id")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        uri = f"{out_dir}/bundles/part-{task.partitionId():06d}-{task.taskAttemptId()}.warc.zst"
        parts = common.blocks(batches, column="payload")
        if (part := next(parts, None)) is None:
            return
        with files.new_file(uri) as out:
            bundle = BundleWriter(out)
            while part is not None:
                for row in part.to_pylist():
                    bundle.add(row["record_id"], record(row))
                part = next(parts, None)
            bundle.close()
        frames = [dict(zip(("offset", "packed", "plain"), frame), uri=uri) for frame in bundle.frames]
        yield pa.RecordBatch.from_pylist(frames, schema=pa.schema([
            ("uri", pa.string()), ("offset", pa.int64()), ("packed", pa.int64()), ("plain", pa.int64())]))

    return rows.select("record_id", "url", "payload", "digest", "refers_to").mapInArrow(
        write, "uri string, offset long, packed long, plain long")


def write_bundles(pages: DataFrame, out_dir: str, **columns: str) -> DataFrame:
    """Write a record per page into bundles below ``out_dir``; one row per frame written."""
    return common.stored(bundled(pages, out_dir, **columns), f"{out_dir}/frames")


def read_frames(frames: DataFrame) -> DataFrame:
    """Every record of the frames: id, type, length and digest of the full payload, and what it refers to.

    The payload of a response is hashed anew and must fit its header.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in (row for batch in batches for row in batch.to_pylist()):
            with files.open_file(frame["uri"]) as bundle:
                bundle.seek(frame["offset"])
                data = zstandard.decompress(bundle.read(frame["packed"]), max_output_size=frame["plain"])
            found, at = [], 0
            while at < len(data):
                headers, payload, at = parse(data, at)
                kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha256:")
                if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {frame['uri']}")
                found.append((urn_id(headers["WARC-Record-ID"]), int(headers["Payload-Length"]), digest, kind,
                              urn_id(headers.get("WARC-Refers-To"))))
            ids, sizes, digests, kinds, refers = zip(*found)
            yield pa.RecordBatch.from_pydict({
                "page_id": pa.array(ids, pa.int64()), "payload_bytes": pa.array(sizes, pa.int64()),
                "payload_digest": pa.array(digests, pa.string()), "record_type": pa.array(kinds, pa.string()),
                "refers_to": pa.array(refers, pa.int64())})

    # The rows are short but name large frames, so tasks are counted by frames, not by row size.
    return frames.repartition(frames.count() // FRAMES_PER_TASK + 1, "uri", "offset").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def run_archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and describe each record as read back from the archives."""
    return read_frames(write_bundles(common.table(spark, tables_dir, "pages"), common.new_dir(spark, "warc")))
