"""Byte-level BPE encoding and decoding of whole texts over Arrow batches.

A rank file lists each token's bytes with its id.  ``tokenizer_from_ranks`` turns it into a
tokenizers-library model on the driver; tasks encode with it and decode by the reversed byte table.
A character outside ASCII may be split between tokens: decoding joins the bytes of all tokens before
it reads characters, and a token's character span covers every character it holds a byte of.

Null and empty texts have no ids.  Rows keep their order and their repeats; a null id stays null.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import common
from furrow.llm.pieces import byte_characters, encoder

RANK_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of ``base64(token) id`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two parts that are joined last when the token is built by rank, or None if it never is."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        joins = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        best = min(joins)
        if best >= ranks[token]:
            return None
        i = joins.index(best)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def tokenizer_from_ranks(ranks: dict[bytes, int]) -> str:
    """The JSON text of a byte-level BPE tokenizer with these ranks as ids and merge order."""
    shown = byte_characters()

    def name(token: bytes) -> str:
        return "".join(shown[b] for b in token)

    pairs = (last_merge(t, ranks) for t in sorted(ranks, key=ranks.get) if len(t) > 1)
    model = {"type": "BPE", "vocab": {name(t): i for t, i in ranks.items()},
             "merges": [[name(a), name(b)] for a, b in filter(None, pairs)], "ignore_merges": True}
    return json.dumps({"version": "1.0", "model": model})


def token_bytes(tokenizer_json: str) -> list[bytes]:
    """The bytes of each id: the byte table reversed."""
    back = {c: b for b, c in enumerate(byte_characters())}
    vocab = json.loads(tokenizer_json)["model"]["vocab"]
    table = [b""] * (max(vocab.values(), default=-1) + 1)
    for token, i in vocab.items():
        if all(c in back for c in token):
            table[i] = bytes(back[c] for c in token)
    return table


def decode(ids: np.ndarray, table: list[bytes]) -> bytes:
    return b"".join(map(table.__getitem__, ids.tolist()))


def character_spans(ids: np.ndarray, table: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last character of each token; tokens that share a character overlap."""
    data = np.frombuffer(decode(ids, table), np.uint8)
    ends = np.cumsum([len(table[i]) for i in ids.tolist()], dtype=np.int64)
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    begun = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # characters begun before a byte
    first = begun[np.minimum(starts + 1, len(data))] - 1 if len(ends) else ends
    return first, begun[ends]


def encode_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                     spans: bool = False) -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit, binary) and, if asked for, each token's character
    span as ``starts`` and ``ends``."""
    schema = "doc_id long, ids binary" + ", starts array<long>, ends array<long>" * spans

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_json)
        table = token_bytes(tokenizer_json) if spans else []
        for batch in common.blocks(batches):
            ids = [own.encode(text) for text in batch.column("text").to_pylist()]
            columns = {"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary())}
            if spans:
                both = [character_spans(np.frombuffer(x, "<u4"), table) for x in ids]
                columns |= {"starts": pa.array([a.tolist() for a, _ in both], pa.list_(pa.int64())),
                            "ends": pa.array([b.tolist() for _, b in both], pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_pydict(columns)

    return common.mapped(common.texts(docs, id_col, text_col), encode, schema)


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id, ids and the decoded bytes of each row of ``encode_documents``."""

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(tokenizer_json)
        for batch in common.blocks(batches, column="ids"):
            decoded = [decode(np.frombuffer(x, "<u4"), table) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": batch.column("ids"),
                                              "decoded": pa.array(decoded, pa.binary())})

    return common.mapped(encoded.select("doc_id", "ids"), back, "doc_id long, ids binary, decoded binary")


def default_tokenizer(folder: str | None = None) -> str:
    """The tokenizer of the rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return tokenizer_from_ranks(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)))


def digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Per document the number of ids and the hashes of its ids and of the bytes they decode to."""
    coded = decode_documents(encode_documents(docs, tokenizer_json), tokenizer_json)
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def run_encode_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every whole document; equal text and decoded hashes prove the round trip."""
    return digests(common.table(spark, tables_dir, "documents"), default_tokenizer())
