"""Writers for topic records, quarantines and keyed tables.

Each topic's records are written to a folder of their own, which a rerun
replaces as a whole, even by an empty topic, so no old event stays and none is
published twice.  Writing a result and reading it back also cuts
the lineage: later steps and a lost executor restart from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` (replacing the written partitions) and return the written table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish(records: DataFrame, topic: str, key_col: str, out_dir: str) -> None:
    """Write the events as the (key, value) records of one topic."""
    (records.select(F.col(key_col).alias("key"), "value").write.mode("overwrite")
     .parquet(f"{out_dir}/topics/topic={topic}"))


def write_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Publish (topic, key, value) rows to Kafka (needs the Kafka connector)."""
    (records.select("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())


def read_topic(spark: SparkSession, out_dir: str, topic: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/topics").filter(F.col("topic") == topic)
