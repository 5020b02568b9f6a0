"""The archive of accepted readings: extended by each shift, and what it shows to be usual.

Readings carry null for a measurement that the sensor did not send.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READING = ["sensor_id", "zone_id", "soil_moisture_percent", "soil_temperature_celsius", "measured_at"]
# Means that differ by less are taken as equal.
EQUAL_WITHIN = 1e-6


def merge_readings(history: DataFrame, shift: DataFrame) -> DataFrame:
    """One row per reading of the archive and the shift; ``copies`` counts the rows that held it.

    Readings are copies of each other when all their values are equal, with times in whole seconds.  A reading
    is named by its smallest archive id, or by its smallest post id if the archive lacks it.
    """
    missing = F.lit(None).cast("long")
    rows = history.select(*READING, F.col("reading_id"), missing.alias("post_id")).unionByName(
        shift.select(*READING, missing.alias("reading_id"), "post_id").withColumn("measured_at", F.date_trunc("second", "measured_at")))
    merged = rows.groupBy(*READING).agg(F.min("reading_id").alias("reading_id"), F.min("post_id").alias("post_id"),
                                        F.count(F.lit(1)).alias("copies"))
    return merged.select(F.when(F.col("reading_id").isNotNull(), F.lit("HISTORY")).otherwise(F.lit("SHIFT")).alias("source"),
                         F.coalesce("reading_id", "post_id").alias("source_id"), *READING,
                         F.to_date("measured_at").alias("day"), "copies")


def hourly_means(readings: DataFrame) -> DataFrame:
    return readings.groupBy("zone_id", F.date_trunc("hour", "measured_at").alias("hour")).agg(
        F.avg("soil_temperature_celsius").alias("temperature"), F.avg("soil_moisture_percent").alias("moisture"))


def zone_heat_watch(history: DataFrame, shift: DataFrame, since) -> DataFrame:
    """Each zone's hours from ``since`` on, beside the same hour of day on the archive's earlier dates.

    Readings are reduced to hourly means first, so only these are joined.
    """
    now = hourly_means(shift.filter(F.col("measured_at") >= since))
    usual = hourly_means(history.filter(F.col("measured_at") < since)).select(
        F.col("zone_id").alias("usual_zone"), F.col("hour").alias("usual_hour"), F.col("temperature").alias("usual_temperature"),
        F.col("moisture").alias("usual_moisture"))
    pairs = now.join(usual, (F.col("zone_id") == F.col("usual_zone")) & (F.hour("hour") == F.hour("usual_hour"))
                     & (F.to_date("usual_hour") < F.to_date("hour")), "left")
    return pairs.groupBy("zone_id", "hour").agg(
        F.first("temperature").alias("avg_soil_temperature_celsius"),
        F.avg("usual_temperature").alias("usual_soil_temperature_celsius"), F.count("usual_temperature").alias("temperature_days"),
        F.count_if(F.col("usual_temperature") < F.col("temperature") - EQUAL_WITHIN).alias("cooler_days"),
        F.first("moisture").alias("avg_soil_moisture_percent"),
        F.avg("usual_moisture").alias("usual_soil_moisture_percent"), F.count("usual_moisture").alias("moisture_days"),
        F.count_if(F.col("usual_moisture") > F.col("moisture") + EQUAL_WITHIN).alias("wetter_days"))
