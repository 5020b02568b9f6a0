"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select("dst", "src")).toDF("src", "dst")
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("root"))
    return both.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("root").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    least = down.groupBy("src").agg(F.min("dst").alias("root"))
    moved = down.join(least, "src").where("dst <> root").select(F.col("dst").alias("src"), F.col("root").alias("dst"))
    return moved.union(least.select("src", F.col("root").alias("dst")))


def connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node that has an edge.

    ``edges`` has two columns of one orderable type.  Alternating large-star and small-star steps
    halve the distance to the smallest node, so the rounds grow with the logarithm of the longest
    chain; they go on until no edge changes.  Each round is written below ``work_dir`` and read back,
    which keeps plans short and survives lost executors.  Every per-node minimum is partially
    aggregated before its shuffle, so a node with very many edges costs one row per task.
    """
    spark = edges.sparkSession
    edges = edges.toDF("src", "dst").where("src is not null and dst is not null")
    # The edges are read several times below, and may be costly to find.
    edges.write.parquet(f"{work_dir}/edges-given")
    edges = spark.read.schema(edges.schema).parquet(f"{work_dir}/edges-given")
    # Edges from a node to itself keep nodes without other edges in the result.
    alone = edges.where("src = dst").select("src").distinct()
    state, step, current = None, 0, edges.where("src <> dst").distinct()
    while True:
        path = f"{work_dir}/edges-{step}"
        current.write.parquet(path)
        current = spark.read.schema(edges.schema).parquet(path)
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state, step = seen, step + 1
        current = _small_star(_large_star(current).distinct()).distinct()
    roots = current.select("dst").distinct().select(F.col("dst").alias("src"), "dst")
    found = current.union(roots)
    rest = alone.join(found, "src", "left_anti").select("src", F.col("src").alias("dst"))
    return found.union(rest).toDF("node", "component")
