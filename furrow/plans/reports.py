"""Report jobs over validated posts and the raw topic export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import reports as RP
from furrow.plans import inputs as I
from furrow.session import configure
from furrow.sources import tables as T


def run_ingest_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.ingest_quality_counts(I.validated_posts(spark, tables_dir))


def run_late_reading_counts(spark: SparkSession, tables_dir: str, delay_seconds: int = 600) -> DataFrame:
    return RP.late_reading_counts(I.accepted(spark, tables_dir), delay_seconds)


def run_zone_hourly_moisture(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.zone_hourly_moisture(I.accepted(spark, tables_dir))


def run_sensor_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.sensor_health(I.validated_posts(spark, tables_dir))


def run_sensor_zone_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.sensor_zone_conflicts(I.accepted(spark, tables_dir))


def run_duplicate_post_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return RP.duplicate_post_report(T.reading_posts(spark, tables_dir))


def run_silent_sensors(spark: SparkSession, tables_dir: str, now: str = "2026-06-22 18:00:00",
                       silence_seconds: int = 900) -> DataFrame:
    return RP.silent_sensors(I.accepted(spark, tables_dir), now, silence_seconds)


def run_approx_sensors_per_zone_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.approx_sensors_per_zone_hour(I.accepted(spark, tables_dir))


def run_approx_moisture_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.approx_moisture_quantiles(I.accepted(spark, tables_dir))


def run_approx_ingest_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.approx_ingest_lag_quantiles(I.accepted(spark, tables_dir))
