"""Even shards by a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns several arcs of a ring of hashes, and a document belongs to the arc its id hashes to.
A shard takes its own documents up to its bound; what overflows continues clockwise to the next shard
with room.  The bounds add up to the number of documents and differ by at most one, so shard sizes do
too, and most documents stay where the ring alone puts them when a shard is added.

The ring is walked once over the number of documents per arc, a table whose size depends on the ring
alone.  Documents then find their shard by their rank within the arc.  Rows without an id share a
point of the ring; repeated rows are spread like others.
"""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm import common

SHARDS = 16
# Arcs per shard; the documents of one arc are ranked in one task.
VIRTUAL_NODES = 256


def ring(shards: int = SHARDS, nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """The points of the ring in order, each with the shard that owns the arc ending there."""
    def point(shard: int, node: int) -> int:
        return int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], "big", signed=True)

    return sorted((point(s, v), s) for s in range(shards) for v in range(nodes))


def allot(counts: dict[int, int], owners: list[int], shards: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(arc, first rank, rank past the last, shard, first slot) for the documents of every arc."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    places: dict[int, list[int]] = {}
    for arc, owner in enumerate(owners):
        places.setdefault(owner, []).append(arc)

    def take(arc: int, rank: int, shard: int) -> tuple[int, int, int, int, int]:
        n = min(counts[arc] - rank, room[shard] - used[shard])
        used[shard] += n
        return arc, rank, rank + n, shard, used[shard] - n

    overflow = []
    for arc in sorted(counts):
        part = take(arc, 0, owners[arc])
        if part[2] > part[1]:
            yield part
        if part[2] < counts[arc]:
            overflow.append((arc, part[2]))
    for arc, rank in overflow:
        while rank < counts[arc]:
            def steps(shard: int) -> int:
                after = places[shard][bisect.bisect_right(places[shard], arc) % len(places[shard])]
                return (after - arc - 1) % len(owners)

            part = take(arc, rank, min((s for s in places if used[s] < room[s]), key=steps))
            yield part
            rank = part[2]


def assign(docs: DataFrame, shards: int = SHARDS, nodes: int = VIRTUAL_NODES, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """doc_id, size, text_crc32, home_shard (by the ring alone), shard and slot of every document."""
    spark, points = docs.sparkSession, ring(shards, nodes)
    ends, owners = np.array([p for p, _ in points]), [s for _, s in points]

    @F.pandas_udf("int")
    def arc_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ends, key.to_numpy()) % len(ends))

    def placed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("point", F.xxhash64("doc_id")).withColumn("arc", arc_of("point"))

    ids = docs.select(F.col(id_col).cast("long").alias("doc_id"))
    counts = {row["arc"]: row["count"] for row in placed(ids).groupBy("arc").count().collect()}  # a row per arc
    pieces = spark.createDataFrame([(owners[part[0]], *part) for part in allot(counts, owners, shards)],
                                   "home int, arc int, first long, past long, shard int, first_slot long")
    rows = placed(common.texts(docs, id_col, text_col).select(
        "doc_id", (F.octet_length("text") + 1).cast("long").alias("size"), F.crc32("text").alias("text_crc32")))
    order = Window.partitionBy("arc").orderBy("point", "doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(order) - F.lit(1).cast("long")).alias("r")
    # The pieces are at most one per arc and shard with room: a table bounded by the ring.
    fits = [F.col("r.arc") == F.col("p.arc"), F.col("rank") >= F.col("first"), F.col("rank") < F.col("past")]
    return ranked.join(F.broadcast(pieces).alias("p"), fits).select(
        "doc_id", "size", "text_crc32", F.col("home").alias("home_shard"), "shard",
        (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"))


def run_shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread all documents over shards whose row counts differ by at most one."""
    return assign(common.table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "home_shard")
