"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document's set holds the hashes of its distinct five-word shingles (words are runs of non-space
bytes, case-blind for A-Z; a shorter text is one shingle).  The sketch throws each element into one of
the coordinates by hash, round after round, and keeps the first arrival and smallest hash in each;
the last rounds throw every element into one given coordinate, so each coordinate fills.  Equal
coordinates estimate the Jaccard similarity with the concentration of sampling without repeats.

Documents with equal sets form one class, and only its smallest id goes on.  Classes that share a band
of coordinates are candidates: in a small bucket each pair, in a large one at first each member with the
most central member, which lies in the largest buckets.  Most members of a large bucket are then in one
component, where more links change nothing; all pairs that are still in different ones are compared
next, if bitmaps of their sets do not rule them out.  Candidate pairs are linked only if their full sets are at least ``percent`` % similar, and linked
documents form a component.

Texts that are null or hold no word have an empty set and are linked with nothing.  Repeated rows and
equal sets belong to one component.  Rows without an id are reported with no component and are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import common, hashing
from furrow.operators.components import connected_components

SHINGLE_WORDS = 5
PERCENT = 85
COORDINATES = 256
# The chance that a pair at the threshold shares no band.
MISSED = 3e-5
SMALL_BUCKET = 8
# Members of a large bucket that one task compares with as many others.
TILE = 256
# 64-bit words in the bitmap of a set.
WORDS = 16
# Size of the filter that spares most texts a shuffle: 4 MB of bits.
FILTER_BITS = 1 << 25

_BITS = pa.struct([(f"w{i}", pa.int64()) for i in range(WORDS)])
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts, ordered by text, and the n + 1 offsets of the texts."""
    data, offsets = common.text_bytes(column)
    starts, ends, text = hashing.words(data, offsets, _SPACE)
    hashes, text = hashing.shingles(hashing.span_hashes(data, starts, ends), text, SHINGLE_WORDS)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(column) + 1))


def sketch(hashes: np.ndarray, offsets: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """Per set (a row) its coordinates; an empty set has none and keeps the largest value."""
    n, empty = len(offsets) - 1, np.iinfo(np.uint64).max
    out = np.full(n * coordinates, empty, np.uint64)
    row = np.repeat(np.arange(n), np.diff(offsets))
    for turn in range(2 * coordinates):
        if not len(hashes):
            break
        thrown = hashing.mix(hashes + np.uint64((turn + 1) * 0xA24BAED4963EE407 % 2 ** 64))
        place = (thrown >> np.uint64(40)) % np.uint64(coordinates) if turn < coordinates else turn - coordinates
        value = (np.uint64(turn) << np.uint64(40)) | (thrown & np.uint64((1 << 40) - 1))
        np.minimum.at(out, row * coordinates + np.asarray(place, np.int64), value)
        if turn % 4 == 3 or turn < 4:
            open_rows = (out.reshape(n, coordinates) == empty).any(axis=1)[row]
            hashes, row = hashes[open_rows], row[open_rows]
    return out.reshape(n, coordinates)


def layout(percent: int) -> tuple[int, int]:
    """The number of bands and of coordinates in each, so that a pair at the threshold is missed by ``MISSED``.

    Such a pair shares one band with a chance near 0.185, which takes about 50 bands at any threshold.
    """
    similar = min(percent, 99) / 100
    rows = max(1, round(math.log(0.185) / math.log(similar)))
    return math.ceil(math.log(MISSED) / math.log(1 - similar ** rows)), rows


def bands(sketches: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Per set the keys of its bands: hashes of fixed choices of coordinates."""
    choice = np.random.default_rng(5)
    count, rows = layout(percent)
    keys = np.empty((len(sketches), count), np.uint64)
    for band in range(count):
        own = choice.choice(sketches.shape[1], rows, replace=False)
        factors = hashing.mix(np.arange(1, rows + 1, dtype=np.uint64) + np.uint64(band * rows)) | np.uint64(1)
        keys[:, band] = hashing.mix((hashing.mix(sketches[:, own]) * factors).sum(axis=1, dtype=np.uint64))
    return keys


def bitmaps(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per set the bits that its elements choose, as ``WORDS`` words."""
    bits = np.zeros((len(offsets) - 1, 64 * WORDS), bool)
    bits[np.repeat(np.arange(len(bits)), np.diff(offsets)), hashing.mix(hashes) % np.uint64(64 * WORDS)] = True
    return np.packbits(bits, axis=1).view(np.int64)


def sketched(docs: DataFrame, percent: int) -> DataFrame:
    """doc_id, n_shingles, two hashes that name the set, its bitmap, and the band keys."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.blocks(batches, 2 * common.BLOCK_BYTES):
            hashes, offsets = sets(batch.column("text"))
            sums = np.zeros((2, len(hashes) + 1), np.uint64)
            np.cumsum(hashing.mix(hashes), out=sums[0, 1:])
            np.cumsum(hashing.mix(hashes ^ np.uint64(0x5DEECE66D)), out=sums[1, 1:])
            a, b = (sums[:, offsets[1:]] - sums[:, offsets[:-1]]).view(np.int64)
            keys = bands(sketch(hashes, offsets), percent).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_shingles": np.diff(offsets), "set_a": a, "set_b": b,
                "bits": pa.StructArray.from_arrays(
                    [pa.array(np.ascontiguousarray(word)) for word in bitmaps(hashes, offsets).T], _BITS.names),
                "bands": pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel())})

    return common.mapped(docs, make, "doc_id long, n_shingles long, set_a long, set_b long, "
                           f"bits struct<{', '.join(f'{name} long' for name in _BITS.names)}>, bands array<long>")


def bucketed(classes: DataFrame) -> DataFrame:
    """id, n (the size of the set), band and size (of the bucket) for every band that classes share."""
    members = classes.select(F.col("doc_id").alias("id"), F.col("n_shingles").cast("int").alias("n"),
                             F.explode("bands").alias("band"))
    return members.join(members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "band")


def may_be_similar(pairs: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs (a < b) of ``id`` and ``other`` that their sizes n and m allow to be similar."""
    close = (F.col("id") != F.col("other")) & (100 * F.least("n", "m") >= percent * F.greatest("n", "m"))
    return pairs.where(close).select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def candidates(members: DataFrame, percent: int) -> DataFrame:
    """Each pair of a small bucket, and each member of a large one with its centre."""
    central = members.groupBy("id").agg(F.sum("size").alias("weight"))
    large = members.where(F.col("size") > SMALL_BUCKET).join(central, "id")
    centre = large.groupBy("band").agg(F.max(F.struct("weight", "id", "n")).alias("c"))
    to_centre = large.join(centre, "band").select("id", "n", F.col("c.id").alias("other"), F.col("c.n").alias("m"))
    small = members.where(F.col("size") <= SMALL_BUCKET)
    small = small.groupBy("band").agg(F.collect_list(F.struct("id", "n")).alias("all")).select(
        F.explode("all").alias("x"), "all").select("x", F.explode("all").alias("y"))
    small = small.where("x.id < y.id").select("x.id", "x.n", F.col("y.id").alias("other"), F.col("y.n").alias("m"))
    return may_be_similar(to_centre.union(small), percent)


def apart(members: DataFrame, classes: DataFrame, linked: DataFrame, percent: int) -> DataFrame:
    """The pairs that share a large bucket, are in different components and may be similar by their bitmaps.

    Each bit that only one of two sets has stands for at least one element that the other lacks, so no
    similar pair is ruled out.

    In each bucket the members outside its largest component meet all others, in tiles of about ``TILE``
    times ``TILE`` members, so that a large bucket is spread over many tasks.
    """
    placed = members.where(F.col("size") > SMALL_BUCKET).join(linked.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", "n", "size", F.coalesce("component", "id").alias("component"))
    parts = placed.groupBy("band", "component").agg(F.count("*").alias("count"))
    parts = parts.groupBy("band").agg(F.max(F.struct("count", "component")).alias("main"), F.count("*").alias("parts"))
    placed = placed.join(parts.where("parts > 1"), "band").join(
        classes.select(F.col("doc_id").alias("id"), "bits"), "id").select(
        "band", "id", "n", "bits", "component", (F.col("component") != F.col("main.component")).alias("outside"),
        F.ceil((F.col("size") - F.col("main.count")) / TILE).alias("rows"), F.ceil(F.col("size") / TILE).alias("columns"))

    def tile(own: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(own))

    def each(other: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))

    first = placed.where("outside").select("band", "id", "n", "bits", "component", tile("rows").alias("row"), each("columns").alias("column"))
    second = placed.select("band", F.col("id").alias("other"), F.col("n").alias("m"), F.col("bits").alias("their_bits"),
                           F.col("component").alias("theirs"), F.col("outside").alias("both"),
                           tile("columns").alias("column"), each("rows").alias("row"))

    def lacking(a: str, b: str) -> str:
        return " + ".join(f"bit_count({a}.{name} & ~{b}.{name})" for name in _BITS.names)

    # The most elements that both sets can have, of n + m - common in all.
    common_most = f"least(n - ({lacking('bits', 'their_bits')}), m - ({lacking('their_bits', 'bits')}))"
    met = first.join(second, ["band", "row", "column"]).where(
        f"component <> theirs and (id < other or not both) and {100 + percent} * {common_most} >= {percent} * (n + m)")
    return may_be_similar(met, percent)


def likely(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents whose id may be among the wanted ones; none of these is missed.

    A join by id would shuffle the text of every document.  Here each wanted id sets one of ``FILTER_BITS``
    bits, and the words of bits are broadcast: ``FILTER_BITS / 64`` rows at most, however many ids there are.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    word, bit = F.floor(place / 64).alias("word"), F.expr("shiftleft(1L, cast(place % 64 as int))")
    marks = wanted.select(place.alias("place")).select(F.floor(F.col("place") / 64).alias("word"), bit.alias("bit"))
    marks = marks.groupBy("word").agg(F.bit_or("bit").alias("bits"))
    placed = docs.select("*", place.alias("place"), word)
    return placed.join(F.broadcast(marks), "word").where(F.col("bits").bitwiseAND(bit) != 0).select(docs.columns)


def links(pairs: DataFrame, docs: DataFrame, work_dir: str, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # The optimizer would move a semi-join below the filter, so this is an inner join with distinct ids.
    held = likely(docs, wanted).join(wanted, "doc_id").dropDuplicates(["doc_id"])
    held = common.stored(held, f"{work_dir}/held")
    first, second = held.toDF("a", "text_a"), held.toDF("b", "text_b")
    # Rows with the same first document follow each other, so its set is made once.
    rows = pairs.join(second, "b").join(first, "a").select("a", "b", "text_a", "text_b")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, np.zeros(0, np.uint64)
        for batch in common.blocks(batches, column="text_b"):
            hashes, offsets = sets(batch.column("text_b"))
            similar = []
            for i, a in enumerate(batch.column("a").to_pylist()):
                if a != last:
                    last, own = a, sets(batch.column("text_a").slice(i, 1))[0]
                other = hashes[offsets[i]:offsets[i + 1]]
                both = len(np.intersect1d(own, other, assume_unique=True))
                similar.append(100 * both >= percent * (len(own) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(similar))

    return common.mapped(rows, check, "a long, b long")


def components(docs: DataFrame, work_dir: str, id_col: str = "doc_id", text_col: str = "text",
               percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest id of the component) and kept (it is the own id)."""
    docs = common.texts(docs, id_col, text_col)
    rows = common.stored(sketched(docs, percent), f"{work_dir}/sketches")
    own = ["n_shingles", "set_a", "set_b"]
    named = rows.where("n_shingles > 0 and doc_id is not null")
    classes = common.stored(named.groupBy(*own).agg(F.min("doc_id").alias("class")), f"{work_dir}/classes")
    first = named.join(classes.select(F.col("class").alias("doc_id"), *own), ["doc_id", *own], "left_semi")
    # Most bands belong to one class alone; what is left is small enough to go over several times.
    shared = common.stored(bucketed(first), f"{work_dir}/members")
    pairs = common.stored(candidates(shared, percent), f"{work_dir}/pairs")
    found = common.stored(links(pairs, docs, work_dir, percent), f"{work_dir}/links")
    linked = common.stored(connected_components(found, f"{work_dir}/first"), f"{work_dir}/linked")
    more = common.stored(apart(shared, first, linked, percent).join(pairs, ["a", "b"], "left_anti"), f"{work_dir}/apart")
    if not more.isEmpty():
        found = found.union(links(more, docs, f"{work_dir}/apart-links", percent))
        linked = connected_components(found, f"{work_dir}/components")
    members = classes.join(linked.withColumnRenamed("node", "class"), "class", "left").select(
        *own, F.coalesce("component", "class").alias("component"))
    found = rows.drop("bands", "bits").join(members, own, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        component.eqNullSafe(F.col("doc_id")).alias("kept"))


def run_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that are near copies of each other."""
    return components(common.table(spark, tables_dir, "documents"), common.new_dir(spark, "near-dedup"))
