"""The event-topic log as a keyed record table.

Records carry Kafka's columns (topic, partition, offset, timestamp, key,
value).  The same reader works on a Kafka source (``format("kafka")``) and on
an exported copy in Parquet; rows the export repeated are kept once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import contracts as C

# Reference SQL (DuckDB) of the keyed record log: one row per record.
SCAN_TOPIC_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp" AS record_time,
       decode(key) AS key_text, decode(value) AS value_text
FROM topic_log
"""

RECORD_COLUMNS = ["topic", "partition", "offset", "record_time", "key_text", "value_text"]


def as_records(raw: DataFrame) -> DataFrame:
    """Kafka-shaped rows to text records; no content is parsed or dropped.

    Bytes that are no UTF-8 become the replacement character.
    """
    return raw.select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("record_time"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("key_text"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value_text"),
    )


def scan_topic(raw: DataFrame, topics: tuple[str, ...] | list[str] = C.ALL_TOPICS) -> DataFrame:
    """One row per distinct (topic, partition, offset) of the chosen topics."""
    chosen = raw.filter(F.col("topic").isin(*topics))
    return drop_copies(as_records(chosen), ["topic", "partition", "offset"])


def drop_copies(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per value of the keys.

    The columns get identities of their own: without them a later ``exceptAll`` on the result cannot be planned.
    """
    return rows.dropDuplicates(keys).select(*[F.col(c).alias(c) for c in rows.columns])


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: list[str],
               starting_offsets: str = "earliest", stream: bool = False) -> DataFrame:
    """Read topics from Kafka with Kafka's own columns (needs the Kafka connector)."""
    reader = spark.readStream if stream else spark.read
    return (reader.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting_offsets)
            .load())
