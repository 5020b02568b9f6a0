"""Reading ingestion jobs: decode, validate, normalize, wrap and publish sensor posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import contracts as C
from furrow.functions.times import parse_rfc3339
from furrow.operators import readings as R
from furrow.operators.envelopes import wrap_events
from furrow.plans import inputs as I
from furrow.session import configure, job_dir
from furrow.sources import sinks
from furrow.sources import tables as T


def run_decode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    d = R.decode_readings(T.reading_posts(spark, tables_dir))
    return d.select("post_id", "received_at", "reason", *R.DECODED_COLUMNS)


def run_validate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = I.validated_posts(spark, tables_dir)
    return v.select("post_id", "received_at", "accepted", "reason", *R.DECODED_COLUMNS)


def run_normalize_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.normalize_readings(I.validated_posts(spark, tables_dir))


def reading_events(normalized: DataFrame) -> DataFrame:
    """Wrap normalized readings as SoilReadingRegistered envelopes, keyed by post id."""
    return wrap_events(normalized, R.reading_payload(normalized), identity=["post_id"],
                       event_type=C.SOIL_READING, producer=C.PRODUCER_INGESTION,
                       occurred_at=parse_rfc3339(F.col("measured_at")),
                       keep=normalized.columns)


def run_wrap_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = reading_events(R.normalize_readings(I.validated_posts(spark, tables_dir)))
    return w.select("post_id", "event_id", "correlation_id", "value")


def published_readings(validated: DataFrame) -> DataFrame:
    return reading_records(R.normalize_readings(validated))


def reading_records(normalized: DataFrame) -> DataFrame:
    """Normalized readings as records of the readings topic."""
    w = reading_events(normalized)
    return w.select("post_id", F.lit(C.TOPIC_READINGS).alias("topic"), F.col("sensor_id").alias("key"),
                    "sensor_id", "zone_id", "soil_moisture_percent", "soil_temperature_celsius",
                    "measured_at", "event_id", "value")


def quarantined_posts(validated: DataFrame) -> DataFrame:
    return R.rejected_posts(validated).select("post_id", "received_at", "body", "reason")


def staged_posts(validated: DataFrame) -> DataFrame:
    """Validated posts to stage: the raw body is kept only where the quarantine needs it."""
    return validated.withColumn("body", F.when(~F.col("accepted"), F.col("body")))


def ingest_posts(validated: DataFrame, out: str) -> DataFrame:
    """Publish accepted readings and quarantine rejected posts below ``out``.

    The texts of the events are stored once, in the topic; the table holds the readings that they are made from.
    """
    sinks.write_table(quarantined_posts(validated), f"{out}/quarantine/readings")
    readings = sinks.write_table(published_readings(validated).drop("value"), f"{out}/published/readings")
    pub = reading_records(readings.drop("event_id"))
    sinks.publish(pub, C.TOPIC_READINGS, "key", out)
    return pub


def run_ingest_readings_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed posts -> reading events on telemetry.readings.v1 + quarantine.

    Rerunnable: outputs are replaced, not appended, and ids are derived from
    post ids, so a second run writes the same rows.
    """
    out = job_dir(spark, "ingest_readings_batch", out_dir, tables_dir)
    validated = sinks.write_table(staged_posts(I.validated_posts(spark, tables_dir)),
                                  f"{out}/staging/validated_posts")
    return ingest_posts(validated, out)
