"""Token-id files with Elias-Fano encoded document boundaries.

A shard file holds the ids of its documents back to back, then the document ids, then the
boundaries, then a footer of fixed size.  The n + 1 boundaries rise from 0 to the number of ids u, so
Elias-Fano coding stores them in about n * (2 + log2(u / n)) bits: the low bits of each as they are,
and the high bits as a bit vector with one set bit per boundary.  ``Boundaries.select`` finds the
i-th set bit from a sampled position, so one document is read without decoding the others.

Documents are ordered by id over all shards; rows without an id come first, and rows with the same id
are ordered by text.  A null or empty text holds the end id alone.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm import common, files
from furrow.llm.pieces import encoder

TOKENIZER_FILE = "byte_bpe_50k.json"
MAGIC = b"EFTOKENS"
FOOTER = struct.Struct("<QQBB6x8s")  # documents, ids, bytes per id, low bits, magic
# Bytes that the encoded pieces each worker remembers may take; with fewer, more pieces are encoded again.
REMEMBERED = 128 << 20
SAMPLE = 256  # set bits between sampled positions
NO_ID = np.iinfo(np.int64).min  # stands for a null document id


class Boundaries:
    """A rising sequence of numbers in Elias-Fano code."""

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        counts = np.cumsum(np.bitwise_count(high), dtype=np.int64)
        self.samples = np.searchsorted(counts, np.arange(0, n, SAMPLE), side="right")
        self.before = np.concatenate([[0], counts])[self.samples]

    @staticmethod
    def low_width(n: int, last: int) -> int:
        return max(0, (last // max(n, 1)).bit_length() - 1)

    @classmethod
    def sizes(cls, n: int, last: int) -> tuple[int, int]:
        """Bytes of the low and of the high part."""
        bits = cls.low_width(n, last)
        return (n * bits + 7) // 8, (n + (last >> bits) + 1 + 7) // 8

    @classmethod
    def encode(cls, values: np.ndarray) -> Boundaries:
        n, last = len(values), int(values[-1])
        bits = cls.low_width(n, last)
        low = (values[:, None] >> np.arange(bits)) & 1
        high = np.zeros(cls.sizes(n, last)[1] * 8, np.uint8)
        high[(values >> bits) + np.arange(n)] = 1
        return cls(n, bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"))

    def select(self, i: int) -> int:
        """The i-th value."""
        byte, before = int(self.samples[i // SAMPLE]), int(self.before[i // SAMPLE])
        while (held := int(self.high[byte]).bit_count()) + before <= i:
            before += held
            byte += 1
        place = np.flatnonzero(np.unpackbits(self.high[byte:byte + 1], bitorder="little"))[i - before]
        return ((byte * 8 + int(place) - i) << self.low_bits) | int(self._low(i, i + 1)[0])

    def _low(self, start: int, stop: int) -> np.ndarray:
        first, width = start * self.low_bits, self.low_bits
        if not width:
            return np.zeros(stop - start, np.int64)
        bits = np.unpackbits(self.low[first // 8:(stop * width + 7) // 8], bitorder="little")[first % 8:]
        return bits[:(stop - start) * width].reshape(-1, width).astype(np.int64) @ (1 << np.arange(width, dtype=np.int64))

    def all(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return ((places - np.arange(self.n)) << self.low_bits) | self._low(0, self.n)


class Shard:
    """A token-id file, opened for reading."""

    def __init__(self, uri: str):
        self.file = files.open_file(uri)
        size = self.file.size()
        self.file.seek(size - FOOTER.size)
        n, total, self.width, bits, magic = FOOTER.unpack(self.file.read(FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"{uri} is no token-id file")
        low, high = Boundaries.sizes(n + 1, total)
        self.file.seek(total * self.width)
        self.doc_ids = np.frombuffer(self.file.read(8 * n), "<i8")
        self.bounds = Boundaries(n + 1, bits, np.frombuffer(self.file.read(low), np.uint8),
                                 np.frombuffer(self.file.read(high), np.uint8))

    def ids(self, start: int, stop: int) -> np.ndarray:
        self.file.seek(start * self.width)
        return np.frombuffer(self.file.read((stop - start) * self.width), f"<u{self.width}")

    def document(self, i: int) -> np.ndarray:
        """The ids of the i-th document alone."""
        return self.ids(self.bounds.select(i), self.bounds.select(i + 1))


def end_shard(out, doc_ids: np.ndarray, bounds: np.ndarray, width: int) -> None:
    """Write what follows the token ids."""
    coded = Boundaries.encode(bounds)
    out.write(doc_ids.astype("<i8").tobytes() + coded.low.tobytes() + coded.high.tobytes())
    out.write(FOOTER.pack(len(doc_ids), int(bounds[-1]), width, coded.low_bits, MAGIC))


def write_store(docs: DataFrame, out_dir: str, tokenizer_json: str, end_id: int = 0, wide: bool = False,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode documents into shard files below ``out_dir``; one row per file, in order of ``shard``.

    Ids take two bytes, or four if ``wide`` (for vocabularies of more than 65,536 ids).
    """
    width = 4 if wide else 2

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        uri, own = f"{out_dir}/ids/shard-{shard:06d}.eft", encoder(tokenizer_json, f"<u{width}", REMEMBERED)
        end, ids, bounds = np.array([end_id], f"<u{width}").tobytes(), [], [0]
        rows = common.blocks(batches)
        if (first := next(rows, None)) is None:
            return
        with files.new_file(uri) as out:
            while first is not None:
                ids.append(first.column("doc_id").fill_null(int(NO_ID)).to_numpy())
                for text in first.column("text").to_pylist():
                    coded = own.encode(text) + end
                    out.write(coded)
                    bounds.append(bounds[-1] + len(coded) // width)
                first = next(rows, None)
            end_shard(out, np.concatenate(ids), np.array(bounds, np.int64), width)
        yield pa.RecordBatch.from_pydict({"shard": [shard], "uri": [uri], "n_docs": [len(bounds) - 1],
                                          "n_ids": [bounds[-1]]})

    ordered = common.texts(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return common.stored(ordered.mapInArrow(write, "shard long, uri string, n_docs long, n_ids long"),
                         f"{out_dir}/shards")


def read_store(shards: DataFrame) -> DataFrame:
    """Read the files back: doc_id, start (ids of all documents before), n_tokens and the ids' crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard = Shard(row["uri"])
            bounds = shard.bounds.all()
            for i in range(0, len(shard.doc_ids), 4096):
                own, some = shard.doc_ids[i:i + 4096], bounds[i:i + 4097]
                crc = [zlib.crc32(shard.ids(a, b).astype("<u4").tobytes()) for a, b in zip(some[:-1].tolist(), some[1:].tolist())]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(own, pa.int64(), mask=own == NO_ID), "start": some[:-1] + row["before"],
                    "n_tokens": np.diff(some), "ids_crc32": pa.array(crc, pa.int64())})

    # One short row per file: the running sum fits one task.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    based = shards.select("shard", "uri", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    # The rows are short but name large files, so each file gets a task by number, not by row size.
    return based.repartition(max(1, shards.count()), "shard").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def default_tokenizer(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as text:
        return text.read()


def run_token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids, ended by id 0, to shard files and describe them as read back."""
    docs = common.table(spark, tables_dir, "documents")
    return read_store(write_store(docs, common.new_dir(spark, "token-store"), default_tokenizer()))
