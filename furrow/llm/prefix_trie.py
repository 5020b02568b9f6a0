"""The trie of conversation prefixes: which openings conversations share, and what sharing them saves.

A node of depth d is a distinct sequence of the first d turns; the root, of depth 0, is shared by all
conversations.  A node is known by two 64-bit hashes of its sequence, and named by its depth and its
smallest member.

Totals over subtrees are rolled up in bands of ``BAND`` levels.  Within a band, each node adds its values
to its ancestors there, at most ``BAND`` of them.  The nodes on the borders between bands form a trie that
is ``BAND`` times less deep, which is rolled up the same way; then each border node adds its total to the
band above.  So a trie of depth D takes about log(D) / log(BAND) rounds, and no node ever more than
``BAND`` rows.

A null role or text is empty; turns are ordered by number, null first, and turns of one number in an order
set by their content.  Repeated turns count as turns of their own.  Turns without a conversation id are
left out; an empty table has no nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm import common
from furrow.llm.turns import RANGE, earlier, numbered, sequence_hashes

BAND = 16
NODE = ["a", "b"]
TOTALS = ["n_leaves", "saved"]
# Member lists are written out in pieces of ids that share all but these low bits.
_ID_BITS = 14


def paths(turns: DataFrame, conversations: DataFrame, work_dir: str) -> DataFrame:
    """Every node on every conversation's path: its depth, its hashes and its parent's, the bytes of its
    last text, and whether the conversation ends there."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.select("conv_id", F.lit(True).alias("said"), F.col("turn").cast("long").alias("turn"),
                        *[F.xxhash64(F.lit(seed), role, text).alias(c) for seed, c in enumerate(NODE)],
                        F.octet_length(text).cast("long").alias("bytes"))
    roots = conversations.select("conv_id").distinct().select(
        "conv_id", F.lit(False), F.lit(None).cast("long"), *[F.lit(0).cast("long")] * 3)
    rows = numbered(said.union(roots), f"{work_dir}/turns", ["said", "turn", *NODE])
    # A turn's hash depends on its place, so the hashes of a path's turns combine by exclusive or.
    rows = rows.select(*RANGE, F.col("place").alias("depth"), "bytes", (F.col("place") == F.col("n") - 1).alias("ends"),
                       *[F.when(F.col("said"), F.xxhash64("place", c)).otherwise(0).alias(c) for c in NODE])
    inside = Window.partitionBy(*RANGE).orderBy("depth")
    rows = common.stored(rows.select("*", *[F.bit_xor(c).over(inside).alias(f"to_{c}") for c in NODE]), f"{work_dir}/hashed")
    ranges = rows.groupBy(*RANGE).agg(*[F.bit_xor(c).alias(c) for c in NODE]).select(
        *RANGE, *[F.coalesce(F.bit_xor(c).over(earlier()), F.lit(0)).alias(f"before_{c}") for c in NODE])
    whole = {c: F.col(f"to_{c}").bitwiseXOR(F.col(f"before_{c}")) for c in NODE}
    return common.stored(rows.join(ranges, RANGE).select(
        "conv_id", "depth", "bytes", "ends", *[x.alias(c) for c, x in whole.items()],
        *[x.bitwiseXOR(F.col(c)).alias(f"parent_{c}") for c, x in whole.items()]), f"{work_dir}/paths")


def with_ancestors(nodes: DataFrame, path: DataFrame, step: int) -> DataFrame:
    """Each node below the root with its ancestors in its band, the top one first.

    Only depths that are multiples of ``step`` count.  A border node belongs to the band above it.
    """
    level = (F.col("depth") / step).cast("long")
    bands = F.array_distinct(F.array(F.floor((level - 1) / BAND), F.floor(level / BAND)))
    held = path.where(F.col("depth") % step == 0).select(
        "conv_id", F.explode(bands).alias("band"), F.struct("depth", *NODE).alias("node"))
    held = held.where("band >= 0").groupBy("conv_id", "band").agg(F.sort_array(F.collect_list("node")).alias("path"))
    own = nodes.where("depth > 0").withColumn("band", F.floor((level - 1) / BAND))
    return own.join(held, ["conv_id", "band"]).withColumn(
        "above", F.transform(F.slice("path", 1, (level - F.col("band") * BAND).cast("int")),
                             lambda node: F.struct(node["a"].alias("a"), node["b"].alias("b")))).drop("path", "band")


def subtree_totals(nodes: DataFrame, path: DataFrame, deepest: int, work_dir: str, step: int = 1) -> DataFrame:
    """For each node the sums of ``TOTALS`` over its subtree, itself included."""
    border = F.col("depth") % (step * BAND) == 0
    placed = common.stored(with_ancestors(nodes, path, step), f"{work_dir}/{step}-placed")

    def added(rows: DataFrame, to: Column, *kept: str) -> DataFrame:
        return rows.select(to.alias("to"), *TOTALS, *kept).select("to.a", "to.b", *TOTALS, *kept)

    def summed(rows: DataFrame, *kept: str) -> DataFrame:
        return rows.groupBy(*NODE).agg(*[F.sum(c).alias(c) for c in TOTALS], *[F.max(c).alias(c) for c in kept])

    # Border nodes take in the band below them, and are then rolled up as a trie of their own.
    below = added(placed.where(~border), F.col("above")[0]).withColumns(
        {c: F.lit(None).cast("long") for c in ("conv_id", "depth")})
    tops = common.stored(summed(nodes.where(border).select(*NODE, *TOTALS, "conv_id", "depth").unionByName(below),
                                "conv_id", "depth"), f"{work_dir}/{step}-tops")
    if deepest >= step * BAND:
        tops = subtree_totals(tops, path, deepest, work_dir, step * BAND)
    tops = tops.select(*NODE, *TOTALS)
    # All others take in what is below them in their band, border nodes with all that these stand for.
    itself = F.array(F.struct(*NODE))
    inner = placed.where(~border).withColumn("above", F.concat("above", itself))
    borders = placed.where(border).drop(*TOTALS).join(tops, NODE)
    spread = inner.unionByName(borders)
    return tops.unionByName(summed(added(spread, F.explode(F.slice("above", 2, BAND)))))


def prefix_trie(turns: DataFrame, work_dir: str, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    conv_id: the smallest member; depth; parent_conv_id, which with ``depth - 1`` names the parent; n_convs:
    members; n_children; n_leaves: nodes without children in the subtree; saved_tokens: the bytes of text
    in the subtree that members after the first need not store again; ends_sha256: the hash of the ids,
    ascending and joined by commas, of the conversations that end at the node.

    ``conversations`` lists all ids, if there are conversations without turns.
    """
    path = paths(turns, turns if conversations is None else conversations, work_dir)
    parent = [f"parent_{c}" for c in NODE]
    found = path.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                    *[F.max(c).alias(c) for c in ("depth", "bytes", *parent)])
    found = common.stored(found, f"{work_dir}/found")
    children = found.where("depth > 0").groupBy(*[F.col(f"parent_{c}").alias(c) for c in NODE]).agg(F.count("*").alias("n_children"))
    nodes = common.stored(found.join(children, NODE, "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)),
        "n_leaves": F.col("n_children").isNull().cast("long"),
        "saved": (F.col("n_convs") - 1) * F.col("bytes")}), f"{work_dir}/nodes")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = subtree_totals(nodes.select(*NODE, "conv_id", "depth", *TOTALS), path, deepest, f"{work_dir}/rollup")
    ids = path.where("ends").groupBy(*NODE, F.shiftright("conv_id", _ID_BITS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    first = F.min("piece").over(Window.partitionBy(*NODE))
    ids = ids.withColumn("ids", F.when(F.col("piece") > first, F.concat(F.lit(","), "ids")).otherwise(F.col("ids")).cast("binary"))
    ends = sequence_hashes(ids, NODE, "piece", ["ids"])
    parents = nodes.select(*[F.col(c).alias(f"parent_{c}") for c in NODE], F.col("conv_id").alias("parent_conv_id"))
    named = nodes.where("depth > 0").join(parents, parent).unionByName(
        nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))
    return named.drop(*TOTALS).join(totals, NODE).join(ends, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ids_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
