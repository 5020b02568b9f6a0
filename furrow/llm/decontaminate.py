"""Benchmark passages in documents, found by a prefix-filtered set join.

A window is a run of ``WINDOW`` words of a benchmark item, or all words of a shorter item.  Seen as a
set of short word shingles at fixed offsets, a window occurs in a document only where each of its
shingles does, so looking up its rarest shingle finds every candidate place.  Candidates that would
start before the document or end after it are dropped, and the others are confirmed on all shingles.

Words are case-blind for A-Z and made of digits, letters a-z and characters outside ASCII.  Documents
and items that are null or hold no word match nothing.  Repeated rows each get the result of their
text; a null document id stays null, and items without an id are not reported.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import common

WINDOW = 13
SHINGLE = 4
# A document is contaminated if one in this many of its words, or more, lies in a benchmark window.
HIT_SHARE = 20
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NAMES = [f"w{i}" for i in range(SHINGLE)]
_KEY = ["id_key", "text_key"]


def words(text: Column) -> Column:
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, _BETWEEN), "")


def shingle(size: int, parts: list[Column]) -> Column:
    return F.xxhash64(F.lit(size), *parts[:size])


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """item_id, window (a key of its words), n (words) and its shingles as (offset, shingle, size)."""
    items = common.texts(benchmark, id_col, text_col).select(F.col("doc_id").alias("item_id"), words(F.col("text")).alias("w"))
    items = items.where(F.size("w") > 0).withColumn("n", F.least(F.size("w"), F.lit(WINDOW)))
    cut = items.select("item_id", "n", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("w") - F.col("n") + 1), lambda i: F.slice("w", i, F.col("n")))).alias("w"))
    size = F.least("n", F.lit(SHINGLE))
    each = cut.select("item_id", "n", "w", F.md5(F.array_join("w", " ")).alias("window"), size.alias("size"),
                      F.explode(F.sequence(F.lit(0), F.col("n") - size)).alias("offset"))
    parts = [F.get("w", F.col("offset") + i) for i in range(SHINGLE)]
    key = F.coalesce(*[F.when(F.col("size") == s, shingle(s, parts)) for s in range(1, SHINGLE + 1)])
    return each.select("item_id", "window", "n", "size", "offset", key.alias("shingle"))


def keyed(docs: DataFrame) -> DataFrame:
    """Rows with the same id and text share a key, which is never null."""
    return docs.withColumns({"id_key": F.coalesce("doc_id", F.lit(-(2 ** 63))), "text_key": F.xxhash64("text")})


def shared_shingles(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Every place of a document where a shingle of the benchmark stands."""
    sizes = sorted(row["size"] for row in windows.select("size").distinct().collect()) or [SHINGLE]  # at most SHINGLE rows
    rows = keyed(docs).select(*_KEY, words(F.col("text")).alias(_NAMES[0]))
    rows = rows.select(*_KEY, F.size(_NAMES[0]).alias("n_words"), F.posexplode(F.arrays_zip(
        _NAMES[0], *[F.slice(_NAMES[0], i + 1, F.greatest(F.size(_NAMES[0]), F.lit(1))).alias(_NAMES[i])
                     for i in range(1, max(sizes))])))
    parts = [F.col(f"col.{name}") for name in _NAMES[:max(sizes)]]
    # Near a document's end the longer shingles would run over it.
    held = [F.when(F.col("pos") + s <= F.col("n_words"), shingle(s, parts)) for s in sizes]
    found = held[0] if len(held) == 1 else F.explode(F.array(*held))
    rows = rows.select(*_KEY, "n_words", "pos", found.alias("shingle"))
    return rows.join(windows.select("shingle").distinct(), "shingle").distinct()


def occurrences(places: DataFrame, windows: DataFrame) -> DataFrame:
    """Each window that occurs in a document: document key, start, window and n."""
    parts = windows.drop("item_id").distinct()
    counts = places.groupBy("shingle").count()
    rarest = parts.join(counts, "shingle", "left").groupBy("window", "n").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)), "shingle", "offset")).alias("r"))
    prefix = rarest.select("window", "n", "r.shingle", "r.offset")
    start = F.col("pos") - F.col("offset")
    candidates = places.join(prefix, "shingle").where((start >= 0) & (start + F.col("n") <= F.col("n_words")))
    candidates = candidates.select(*_KEY, start.alias("start"), "window")
    expected = candidates.join(parts, "window").withColumn("pos", F.col("start") + F.col("offset"))
    seen = expected.join(places.drop("n_words"), [*_KEY, "pos", "shingle"])
    return seen.groupBy(*_KEY, "start", "window", "n", "size").count().where(
        F.col("count") == F.col("n") - F.col("size") + 1).drop("count", "size")


def contamination(docs: DataFrame, benchmark: DataFrame, work_dir: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Words, hit words and benchmark items of every document, and whether it is contaminated."""
    docs = common.texts(docs, id_col, text_col)
    windows = benchmark_windows(benchmark)
    places = common.stored(shared_shingles(docs, windows), f"{work_dir}/places")
    found = occurrences(places, windows)
    covered = F.sequence("start", F.col("start") + F.col("n") - 1)
    hits = found.groupBy(*_KEY).agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(covered)))).cast("long").alias("n_hit"))
    items = found.select(*_KEY, "window").join(windows.select("window", "item_id").distinct(), "window").groupBy(
        *_KEY).agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    rows = keyed(docs).select("doc_id", *_KEY, F.regexp_count("text", F.lit(_WORD)).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    rows = rows.join(hits.join(items, _KEY, "left"), _KEY, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"))
    return rows.withColumn("contaminated", (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words")))


def run_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document against all benchmark items."""
    found = contamination(common.table(spark, tables_dir, "documents"), common.table(spark, tables_dir, "benchmark"),
                          common.new_dir(spark, "contamination"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(common.joined(F.col("items")), 256).alias("items_sha256"), "contaminated")
