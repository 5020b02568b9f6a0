"""Exact dedup against a persistent index of text digests.

The index is a Parquet table of one row per distinct text, bucketed and sorted by the text's SHA-256.
New documents are first reduced to one row per digest, then compared with the index by a sort-merge
anti-join that reads the index in its stored order, and the digests it lacks are appended.

Of equal texts the row with the largest id stays; a text that the index holds from an earlier call
keeps the row it has there.  A null text equals an empty one.  Rows repeated under one id and text
are copies that stand or fall together; rows without an id stay only if no equal text has one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import common

# Buckets of a new index; an index keeps the number it was made with.
BUCKETS = 64


def open_index(spark: SparkSession, path: str, buckets: int = BUCKETS) -> str:
    """The name of the index table at ``path``, made if there is none.

    Every session that opens an index must give the number of buckets it was made with.
    """
    name = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT, group_size BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'")
    return name


def with_digest(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    return common.texts(docs, id_col, text_col).select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))


def add_documents(docs: DataFrame, path: str, buckets: int = BUCKETS, id_col: str = "doc_id",
                  text_col: str = "text") -> None:
    """Append the texts that the index at ``path`` lacks."""
    spark = docs.sparkSession
    index = open_index(spark, path, buckets)
    groups = with_digest(docs, id_col, text_col).groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    new = groups.join(spark.table(index).select("digest").hint("merge"), "digest", "left_anti")
    new.repartition(buckets, "digest").write.insertInto(index)


def decisions(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document the row that stays for its text, by the index at ``path``.

    The index is read as a plain table here, so that a join partition holding one very common text
    can be split.
    """
    index = docs.sparkSession.read.schema("digest binary, keep_id long, group_size long").parquet(path)
    return with_digest(docs, id_col, text_col).join(index, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def run_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index every document's text in a new index and tell which row stays for it."""
    docs, path = common.table(spark, tables_dir, "documents"), common.new_dir(spark, "digest-index")
    add_documents(docs, path)
    return decisions(docs, path)
