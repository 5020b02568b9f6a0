"""Remove long passages that occur more than once in a corpus, by a run-length index.

Texts are UTF-8 bytes.  Every byte covered by a ``LENGTH``-byte string that also starts anywhere else, in
the same text or another, is removed; strings are judged on the input, and none crosses texts.

One index over a whole corpus would need one machine.  So each string is assigned to an anchor: the
smallest hash among the ``ANCHOR``-byte strings in it.  Equal strings have equal anchors, and neighbours
mostly share theirs, so a text falls into contexts: runs of bytes whose strings have one anchor.  Contexts
whose anchor occurs once cannot repeat.  The others are brought together by anchor, each distinct one with
its number of copies, and a run-length index of them (``run_index``) streams the matching statistics that
tell which strings occur again.

A passage that many texts share between different neighbours puts many different contexts around one anchor.
Where these exceed ``BLOCK`` bytes they are split: equal strings hold their anchor at the same offset, so the
strings at ``SPREAD`` offsets next to each other go by the bytes that all of them have in common, and where
that is still too much, each string goes by itself.  So what one task indexes is bounded by ``BLOCK`` bytes.

Null texts are empty; texts shorter than ``LENGTH`` lose nothing.  Rows repeated under one id and text are
copies of each other; a null id stays null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import common, hashing
from furrow.llm.run_index import END, matching_statistics

LENGTH = 200
ANCHOR = 32
BLOCK = 3 << 20
# Offsets of the anchor that are told apart together when the contexts around it are too many, then one by one.
SPREAD = 13
# Strings of a text that are given their anchors at a time.
STEP = 1 << 20
_KEY = ["id_key", "text_key"]
_PLACE_BITS = 28  # of a position among the strings of a step


def anchored(data: np.ndarray, offsets: np.ndarray,
             length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every context, start of its anchor and the hash of that."""
    none = np.zeros(0, np.int64)
    n, reach = len(data) - length + 1, length - ANCHOR + 1
    if n < 1:
        return none, none, none, none.view(np.uint64)
    hashes, size, factor = hashing.byte_values(False)[data], 1, 0xD1342543DE82EF95
    while size < ANCHOR:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        size, factor = 2 * size, factor * factor % 2 ** 64
    hashes = hashing.mix(hashes)
    place = np.uint64((1 << _PLACE_BITS) - 1)
    least, size = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * size <= reach:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < reach:
        least = np.minimum(least[:size - reach], least[reach - size:])
    # A string belongs to a text if it ends before the text does.
    text = np.searchsorted(offsets[1:], np.arange(n), side="right")
    whole = np.flatnonzero(np.arange(n) + length <= offsets[1:][text])
    anchor = (least[whole] & place).astype(np.int64)
    new = np.ones(len(whole), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(whole)) - 1 if len(first) else first
    return whole[first], whole[last] + length, anchor[first], hashes[anchor[first]]


def contexts(rows: DataFrame, length: int) -> DataFrame:
    """The contexts of every text: place in the text, offset and hash of the anchor, hash of the context."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.blocks(batches):
            data, offsets = common.text_bytes(batch.column("text"))
            for first in range(0, len(data), STEP):
                # Each step holds the strings that start in it, so a context may go on in the next one.
                part = data[first:first + STEP + length - 1]
                starts, ends, middle, anchor = anchored(part, np.clip(offsets - first, 0, len(part)), length)
                text = np.searchsorted(offsets[1:], starts + first, side="right")
                yield pa.RecordBatch.from_pydict({
                    **{k: batch.column(k).take(pa.array(text)) for k in ("id_key", "text_key")},
                    "start": (starts + first - offsets[text]).astype(np.int32), "size": (ends - starts).astype(np.int32),
                    "middle": (middle - starts).astype(np.int32),
                    "anchor": anchor.view(np.int64), "context": hashing.span_hashes(part, starts, ends, False).view(np.int64)})

    return rows.mapInArrow(
        find, "id_key long, text_key int, start int, size int, middle int, anchor long, context long")


def cut_out(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of each wanted context."""
    kinds = {"anchor": pa.int64(), "context": pa.int64(), "copies": pa.int64(), "middle": pa.int32(), "crowded": pa.bool_()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.blocks(batches):
            for text, parts in zip(batch.column("text").to_pylist(), batch.column("parts").to_pylist()):
                yield pa.RecordBatch.from_pydict({
                    **{k: pa.array([p[k] for p in parts], t) for k, t in kinds.items()},
                    "piece": pa.array([text[p["start"]:p["start"] + p["size"]] for p in parts], pa.binary())})

    parts = wanted.groupBy(*_KEY).agg(F.collect_list(
        F.struct(*kinds, "start", "size")).alias("parts"))
    return rows.join(parts, _KEY).select("text", "parts").mapInArrow(
        cut, "anchor long, context long, copies long, middle int, crowded boolean, piece binary")


def groups(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Rows ordered by anchor in blocks of about ``size`` bytes that end where an anchor does."""
    held, held_bytes = [], 0
    for batch in common.blocks(batches, size // 4, "piece"):
        anchors = batch.column("anchor").to_numpy()
        if held_bytes >= size:
            end = int(np.argmax(anchors != held[-1].column("anchor")[-1].as_py()))
            if end or anchors[0] != held[-1].column("anchor")[-1].as_py():
                yield pa.Table.from_batches([*held, batch.slice(0, end)])
                held, held_bytes, batch = [], 0, batch.slice(end)
        held.append(batch)
        held_bytes += batch.column("piece").nbytes
    if held:
        yield pa.Table.from_batches(held)


def indexed_parts(pieces: DataFrame, length: int) -> DataFrame:
    """For each context the parts of it that strings found elsewhere cover, as offsets in the context."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in groups(batches, BLOCK):
            # The only context around an anchor has copies, so all of it repeats.
            anchors = block.column("anchor").to_numpy()
            other = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
            alone = other[1:] & other[:-1]
            copied = block.filter(pa.array(alone))
            yield pa.RecordBatch.from_pydict({
                **{k: copied.column(k).combine_chunks() for k in ("anchor", "context")},
                "since": pa.array(np.zeros(len(copied), np.int32)),
                "until": pc.binary_length(copied.column("piece")).combine_chunks().cast(pa.int32())})
            block = block.filter(pa.array(~alone))
            if not len(block):
                continue
            column = block.column("piece").combine_chunks()
            ended = np.frombuffer(bytes([END]).join([*column.to_pylist(), b""]), np.uint8)
            sizes = np.fromiter(map(len, column.to_pylist()), np.int64, len(column))
            starts = np.cumsum(sizes + 1) - sizes - 1
            # A string that runs over the end of its context belongs to another one.
            left = np.repeat(starts + sizes, sizes + 1) - np.arange(len(ended))
            again = (matching_statistics(ended, starts, length) >= length) & (left >= length)
            # A context with copies repeats as a whole.
            for row in np.flatnonzero(block.column("copies").to_numpy() > 1):
                again[starts[row]:starts[row] + sizes[row] - length + 1] = True
            edges = np.diff(again.astype(np.int8), prepend=0, append=0)
            first, past = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
            row = np.searchsorted(starts, first, side="right") - 1
            yield pa.RecordBatch.from_pydict({
                **{k: block.column(k).combine_chunks().take(pa.array(row)) for k in ("anchor", "context")},
                "since": (first - starts[row]).astype(np.int32), "until": (past - starts[row] + length - 1).astype(np.int32)})

    ordered = pieces.select("anchor", "context", "copies", "piece").repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(match, "anchor long, context long, since int, until int")


def split(pieces: DataFrame, length: int, width: int) -> DataFrame:
    """Cut contexts into parts whose strings hold the anchor at one of ``width`` offsets.

    Equal strings have equal ``key``s: hashes of what all strings of a part have in common.
    """
    middle, size, least = F.col("middle"), F.length("piece"), F.col("class") * width
    start, end = F.greatest(middle - least - width + 1, F.lit(0)), F.least(middle - least + length, size)
    classes = F.sequence(F.floor((middle - size + length) / width), F.floor(middle / width))
    shared = F.substr("piece", middle - least + 1, F.lit(length - width + 1))
    return pieces.withColumn("class", F.explode(classes.cast("array<int>"))).select(
        "anchor", "context", "copies", start.alias("shift"), F.xxhash64("anchor", "class", shared).alias("key"),
        (middle - start).alias("middle"), F.substr("piece", start + 1, end - start).alias("piece")
    ).withColumn("part", F.xxhash64("middle", "piece"))


def repeated_parts(pieces: DataFrame, length: int, work_dir: str, width: int = SPREAD) -> DataFrame:
    """As ``indexed_parts``, for any number of contexts around an anchor; ``pieces`` is a stored table."""
    found = common.stored(indexed_parts(pieces.where("not crowded"), length), f"{work_dir}/parts")
    crowded = pieces.where("crowded")
    if crowded.isEmpty():
        return found
    parts = common.stored(split(crowded, length, width), f"{work_dir}/split")
    distinct = common.stored(parts.groupBy("key", "part").agg(
        F.sum("copies").alias("copies"), F.first("middle").alias("middle"), F.first("piece").alias("piece")),
        f"{work_dir}/distinct")
    # Strings at a single offset that share a key are equal, so they need no further split.
    many = (F.count("*") * 2 * length > BLOCK) & F.lit(width > 1)
    keys = common.stored(distinct.groupBy("key").agg(F.sum("copies").alias("n"), many.alias("crowded")).where("n > 1"),
                         f"{work_dir}/keys")
    again = common.stored(distinct.join(keys, "key").select(
        F.col("key").alias("anchor"), F.col("part").alias("context"), "copies", "middle", "crowded", "piece"),
        f"{work_dir}/again/pieces")
    again = repeated_parts(again, length, f"{work_dir}/again", 1).select(
        F.col("anchor").alias("key"), F.col("context").alias("part"), "since", "until")
    return found.unionByName(parts.join(again, ["key", "part"]).select(
        "anchor", "context", (F.col("shift") + F.col("since")).alias("since"),
        (F.col("shift") + F.col("until")).alias("until")))


def without(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """Each text without the given parts: what is kept, and the maximal runs removed."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.blocks(batches):
            kept, removed = [], []
            for text, own in zip(batch.column("text").to_pylist(), batch.column("parts").to_pylist()):
                runs = []
                for part in sorted(own or (), key=lambda p: p["since"]):
                    if runs and part["since"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], part["until"])
                    else:
                        runs.append({"start": part["since"], "end": part["until"]})
                edges = [0, *(x for run in runs for x in (run["start"], run["end"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(runs)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_bytes": pa.array(map(len, batch.column("text").to_pylist()), pa.int64()),
                "removed": pa.array(removed, pa.list_(span)), "kept": pa.array(kept, pa.binary())})

    parts = parts.groupBy(*_KEY).agg(F.collect_list(F.struct("since", "until")).alias("parts"))
    return rows.join(parts, _KEY, "left").select("doc_id", "text", "parts").mapInArrow(
        remove, "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary")


def remove_repeats(docs: DataFrame, work_dir: str, length: int = LENGTH, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """doc_id, n_bytes, the ``removed`` runs of bytes and the bytes ``kept`` of every document.

    ``length`` is at least ``ANCHOR``.
    """
    rows = common.texts(docs, id_col, text_col).select(
        "doc_id", F.coalesce("doc_id", F.lit(-(2 ** 63))).alias("id_key"), F.hash("text").alias("text_key"),
        F.col("text").cast("binary").alias("text"))
    found = contexts(rows.drop("doc_id"), length)
    shared = common.stored(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select(
        "anchor", (F.col("n") * 2 * length > BLOCK).alias("crowded")), f"{work_dir}/anchors")
    found = common.stored(found.join(shared, "anchor").select(
        *_KEY, "start", "size", "middle", "anchor", "context", "crowded"), f"{work_dir}/contexts")
    distinct = found.groupBy("anchor", "context", "crowded").agg(
        F.count("*").alias("copies"), F.min(F.struct(*_KEY, "start", "size", "middle")).alias("at"))
    pieces = common.stored(cut_out(rows, distinct.select("at.*", "anchor", "context", "crowded", "copies")),
                           f"{work_dir}/pieces")
    parts = repeated_parts(pieces, length, work_dir)
    placed = found.join(parts, ["anchor", "context"]).select(
        *_KEY, (F.col("start") + F.col("since")).alias("since"), (F.col("start") + F.col("until")).alias("until"))
    return without(rows, placed)


def run_remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages from all documents and describe what is left of each."""
    cleaned = remove_repeats(common.table(spark, tables_dir, "documents"), common.new_dir(spark, "repeats"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))
