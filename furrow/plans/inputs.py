"""Derived inputs shared by several jobs, each built from the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import contracts as C
from furrow.operators import envelopes as E
from furrow.operators import forecasts as FC
from furrow.operators import lifecycle as L
from furrow.operators import readings as R
from furrow.session import configure, job_dir
from furrow.sources import tables as T
from furrow.sources.topics import as_records, scan_topic


def validated_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return R.validate_posts(T.reading_posts(spark, tables_dir))


def accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return R.accepted_posts(T.reading_posts(spark, tables_dir))


def accepted_as_sent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted readings, with null for a measurement that the post lacks."""
    configure(spark)
    return R.accepted_posts(T.reading_posts(spark, tables_dir), as_sent=True)


def forecast_summaries(spark: SparkSession, tables_dir: str,
                       hours_requested: int = C.DEFAULT_FORECAST_HOURS) -> DataFrame:
    configure(spark)
    return FC.forecast_summary(FC.decode_forecasts(T.weather_responses(spark, tables_dir)), hours_requested)


def zone_forecasts(spark: SparkSession, tables_dir: str,
                   hours_requested: int = C.DEFAULT_FORECAST_HOURS) -> DataFrame:
    return FC.zone_forecast_events(forecast_summaries(spark, tables_dir, hours_requested),
                                   T.farm_zones(spark, tables_dir))


def records(spark: SparkSession, tables_dir: str, topics=C.ALL_TOPICS) -> DataFrame:
    configure(spark)
    return scan_topic(T.topic_log(spark, tables_dir), topics)


def parsed(spark: SparkSession, tables_dir: str, topics=C.ALL_TOPICS) -> DataFrame:
    return E.parse_events(records(spark, tables_dir, topics))


def logged_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed topic log; records that the export repeated may occur again."""
    configure(spark)
    return E.parse_events(as_records(T.topic_log(spark, tables_dir).filter(F.col("topic").isin(*C.ALL_TOPICS))))


def events(spark: SparkSession, tables_dir: str, *types: str) -> DataFrame:
    """The distinct events of the given types."""
    ids = job_dir(spark, "event_ids", tables_dir=tables_dir)
    return L.events_of_types(logged_events(spark, tables_dir), types, ids)


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.farm_zones(spark, tables_dir)


def at(now: str):
    return F.lit(now).cast("timestamp")
