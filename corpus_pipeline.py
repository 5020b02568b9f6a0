"""A corpus pipeline: from raw documents to token ids of clean, distinct, uncontaminated text.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table that is written before the next stage
reads it.  All stages but the last return the columns of the documents they got.  Stages decide by id, so
rows without an id stay unless the quality classifier, which judges texts alone, rejects them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import bpe, common, decontaminate, exact_dedup, near_dedup, quality

# Documents of which this share of all shingles is common are near copies.
NEAR_PERCENT = 80


def dropped(docs: DataFrame, decisions: DataFrame, kept) -> DataFrame:
    """The documents without those whose decision is not to keep them."""
    return docs.join(decisions.where(~kept).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, quality.fit(docs, common.table(spark, tables_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    index = common.new_dir(spark, "pipeline-digests")
    exact_dedup.add_documents(docs, index)
    return dropped(docs, exact_dedup.decisions(docs, index), F.col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    found = near_dedup.components(docs, common.new_dir(spark, "pipeline-near"), percent=NEAR_PERCENT)
    return dropped(docs, found, F.col("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not contaminated by benchmark passages."""
    benchmark = common.table(spark, tables_dir, "benchmark")
    found = decontaminate.contamination(docs, benchmark, common.new_dir(spark, "pipeline-benchmark"))
    return dropped(docs, found, ~F.col("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, token ids (little-endian unsigned 32-bit), their number and the hash of the bytes they decode to."""
    tokenizer = bpe.default_tokenizer()
    # Ids are written before they are decoded: in one go, every task would hold two Python workers with their tables.
    encoded = common.stored(bpe.encode_documents(docs, tokenizer), common.new_dir(spark, "pipeline-ids"))
    coded = bpe.decode_documents(encoded, tokenizer)
    return coded.select("doc_id", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", reject_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to the documents, each on what the one before has written."""
    docs, out = common.table(spark, tables_dir, "documents"), common.new_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = common.stored(stage(spark, docs, tables_dir), f"{out}/{number}")
    return docs
