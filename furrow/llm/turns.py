"""Conversation turns in order, and hashes of long sequences, for conversations of any length.

No task holds a whole conversation: its turns are spread over tasks by ranges of their order, and a
small table of how many turns each range holds tells every turn its place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from furrow.llm import common

# Turns of one conversation that were sorted together.
RANGE = ["conv_id", "part"]


def earlier() -> WindowSpec:
    """The ranges of a conversation before one of them."""
    return Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)


def numbered(turns: DataFrame, path: str, order: list[str]) -> DataFrame:
    """The turns with their ``place`` in the conversation, from 0, by ``order`` (nulls first), and the
    number ``n`` of turns in it.  Turns without a conversation id are left out."""
    key = ["conv_id", *order]
    ranged = common.stored(
        turns.where("conv_id IS NOT NULL").repartitionByRange(*key).sortWithinPartitions(*key)
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), path)
    ranges = ranged.groupBy(*RANGE).agg(F.min("row").alias("first"), F.count("*").alias("held")).select(
        *RANGE, F.sum("held").over(Window.partitionBy("conv_id")).alias("n"),
        (F.coalesce(F.sum("held").over(earlier()), F.lit(0)) - F.col("first")).alias("shift"))
    return ranged.join(ranges, RANGE).withColumn("place", F.col("row") + F.col("shift")).drop("row", "shift")


def sequence_hashes(parts: DataFrame, keys: list[str], order: str, columns: list[str]) -> DataFrame:
    """Per value of the ``keys`` (longs), each binary column's values joined by ``order``, as SHA-256.

    Values are hashed as they stream by, so a sequence may be longer than memory.
    """
    names = [f"{c}_sha256" for c in columns]

    def table(found: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64()] * len(keys) + [pa.string()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], t) for i, t in enumerate(types)],
                                          names=[*keys, *names])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, hashes = None, []
        for batch in batches:
            done = []
            for own, *values in zip(zip(*(batch.column(k).to_pylist() for k in keys)),
                                    *(batch.column(c).to_pylist() for c in columns)):
                if own != at:
                    if at is not None:
                        done.append((*at, *(h.hexdigest() for h in hashes)))
                    at, hashes = own, [hashlib.sha256() for _ in columns]
                for h, value in zip(hashes, values):
                    h.update(value)
            yield table(done)
        if at is not None:
            yield table([(*at, *(h.hexdigest() for h in hashes))])

    ordered = parts.select(*keys, order, *columns).repartition(*keys).sortWithinPartitions(*keys, order)
    return ordered.mapInArrow(digest, ", ".join([f"{k} long" for k in keys] + [f"{n} string" for n in names]))
