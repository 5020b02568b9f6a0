"""Fixed schemas of the landed tables, and readers that enforce them.

Schemas are declared, never inferred, so a drifting file fails loudly instead
of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READING_POSTS = "post_id BIGINT, received_at TIMESTAMP, body STRING"
WEATHER_RESPONSES = ("response_id BIGINT, zone_id STRING, fetched_at TIMESTAMP, "
                     "status INT, body STRING")
TOPIC_LOG = ("topic STRING, `partition` INT, `offset` BIGINT, `timestamp` TIMESTAMP, "
             "key BINARY, value BINARY")
FARM_ZONES = ("zone_id STRING, latitude DOUBLE, longitude DOUBLE, "
              "is_under_maintenance BOOLEAN, has_sufficient_volume BOOLEAN")
READING_HISTORY = ("reading_id BIGINT, sensor_id STRING, zone_id STRING, soil_moisture_percent DOUBLE, "
                   "soil_temperature_celsius DOUBLE, measured_at TIMESTAMP")
SENSOR_CSV_LINES = "file_name STRING, line_no BIGINT, line STRING"

SCHEMAS = {
    "reading_posts": READING_POSTS,
    "weather_responses": WEATHER_RESPONSES,
    "topic_log": TOPIC_LOG,
    "farm_zones": FARM_ZONES,
    "reading_history": READING_HISTORY,
    "sensor_csv_lines": SENSOR_CSV_LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# A table of so few splits (about 1 GB at Spark's default split size) is dealt out before it is parsed.
FEW_SPLITS = 8


def spread(df: DataFrame) -> DataFrame:
    """Give a table of fewer than ``FEW_SPLITS`` splits one partition per task slot.

    Parsing JSON is CPU-bound; a landed file with a single row group would
    otherwise be decoded by one task.  The bound does not depend on the cluster,
    so a large table is never shuffled, however many slots there are.
    """
    if df.rdd.getNumPartitions() < FEW_SPLITS:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


# Landed tables whose rows carry JSON text to parse.
PARSED_TABLES = ("reading_posts", "weather_responses", "topic_log")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return spread(df) if name in PARSED_TABLES else df


def reading_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reading_posts")


def weather_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_responses")


def topic_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_log")


def farm_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "farm_zones")


def reading_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reading_history")


def sensor_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_csv_lines")
