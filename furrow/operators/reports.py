"""Operational reports over validated posts and the topic export.

All are single aggregations (partial aggregation before the shuffle), so a
hot zone or sensor adds one partial row per task, not a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.times import lag_seconds, seconds_between


def _count_if(c):
    return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")


def ingest_quality_counts(validated: DataFrame) -> DataFrame:
    """Posts per arrival hour and outcome (ACCEPTED or the rejection reason)."""
    outcome = F.when(F.col("accepted"), F.lit("ACCEPTED")).otherwise(F.col("reason"))
    return (validated.groupBy(F.date_trunc("hour", "received_at").alias("hour"), outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("posts")))


def late_reading_counts(accepted: DataFrame, delay_seconds: int = 600) -> DataFrame:
    lag = lag_seconds(F.col("received_at"), F.col("measured_at"))
    return (accepted.groupBy("zone_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 _count_if(lag > delay_seconds).alias("late_readings"),
                 _count_if(F.col("measured_at") > F.col("received_at")).alias("future_readings"),
                 F.max(lag).alias("max_lag_seconds")))


def zone_hourly_moisture(accepted: DataFrame) -> DataFrame:
    return (accepted.groupBy("zone_id", F.date_trunc("hour", "measured_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("reading_count"),
                 F.count_distinct("sensor_id").alias("sensor_count"),
                 F.avg("soil_moisture_percent").alias("avg_soil_moisture_percent"),
                 F.min("soil_moisture_percent").alias("min_soil_moisture_percent"),
                 F.max("soil_moisture_percent").alias("max_soil_moisture_percent"),
                 F.avg("soil_temperature_celsius").alias("avg_soil_temperature_celsius")))


def sensor_health(validated: DataFrame) -> DataFrame:
    rows = validated.filter(F.col("sensor_id").isNotNull() & (F.col("sensor_id") != ""))
    acc = F.col("accepted")
    return (rows.groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("posts"), _count_if(acc).alias("accepted"),
                 _count_if(~acc).alias("rejected"),
                 F.min(F.when(acc, F.col("received_at"))).alias("first_accepted_at"),
                 F.max(F.when(acc, F.col("received_at"))).alias("last_accepted_at"),
                 F.count_distinct(F.when(acc & (F.col("zone_id") != ""), F.col("zone_id"))).alias("zone_count")))


def sensor_zone_conflicts(accepted: DataFrame) -> DataFrame:
    """Sensors whose accepted readings name two or more zones.

    Counts are reduced per (sensor, zone) first; the per-sensor step then sees
    one row per zone, never the raw readings.
    """
    per_zone = accepted.groupBy("sensor_id", "zone_id").agg(F.count(F.lit(1)).alias("n"))
    per_sensor = per_zone.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("zone_count"),
        F.array_sort(F.collect_list("zone_id")).alias("zones"),
        F.sum("n").alias("readings"),
        # Most readings first, then the smallest zone id.
        F.min_by("zone_id", F.struct(-F.col("n"), F.col("zone_id"))).alias("main_zone"))
    return (per_sensor.filter(F.col("zone_count") >= 2)
            .select("sensor_id", F.col("zone_count").cast("bigint"), "zones",
                    F.col("readings").cast("bigint"), "main_zone"))


def duplicate_post_report(posts: DataFrame) -> DataFrame:
    """Bodies (byte for byte) posted two or more times.

    Grouped by a 128-bit hash of the body plus its length and then checked
    against the body itself, so the shuffle carries two longs per post
    instead of bodies of up to tens of kilobytes.
    """
    keyed = posts.select("post_id", "received_at", "body", F.xxhash64("body").alias("h1"),
                         F.hash("body").alias("h2"), F.length("body").alias("len"))
    candidates = (keyed.groupBy("h1", "h2", "len").agg(F.count(F.lit(1)).alias("c"))
                  .filter(F.col("c") >= 2).drop("c"))
    repeated = keyed.join(candidates, ["h1", "h2", "len"], "left_semi")
    grouped = (repeated.groupBy("body")
               .agg(F.count(F.lit(1)).alias("copies"), F.min("post_id").alias("first_post_id"),
                    F.min("received_at").alias("first_received_at"),
                    F.max("received_at").alias("last_received_at"))
               .filter(F.col("copies") >= 2))
    return grouped.select("first_post_id", F.col("copies").cast("bigint"), "first_received_at",
                          "last_received_at",
                          seconds_between(F.col("last_received_at"), F.col("first_received_at"))
                          .alias("spread_seconds"))


def silent_sensors(accepted: DataFrame, now, silence_seconds: int = 900) -> DataFrame:
    now_c = F.lit(now).cast("timestamp")
    last = (accepted.filter(F.col("received_at") <= now_c)
            .groupBy("sensor_id")
            .agg(F.max_by(F.struct("received_at", "zone_id"), F.struct("received_at", "post_id")).alias("l")))
    cutoff = now_c - F.make_dt_interval(secs=F.lit(silence_seconds))
    return (last.filter(F.col("l.received_at") < cutoff)
            .select("sensor_id", F.col("l.received_at").alias("last_received_at"),
                    F.col("l.zone_id").alias("last_zone_id"),
                    seconds_between(now_c, F.col("l.received_at")).alias("silent_seconds")))


# Reference SQL (DuckDB) of the completeness report over the raw export.
OFFSET_GAP_REPORT_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS distinct_offsets,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) AS "rows", count(*) - count(DISTINCT "offset") AS repeated_rows,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM topic_log GROUP BY topic, "partition"
"""

# Reference SQL (DuckDB) of repeated post bodies.
DUPLICATE_POST_REPORT_SQL = """
SELECT min(post_id) AS first_post_id, count(*) AS copies, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at,
       CAST(floor((epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1000000) AS BIGINT) AS spread_seconds
FROM reading_posts GROUP BY body HAVING count(*) >= 2
"""


def offset_gap_report(raw_log: DataFrame) -> DataFrame:
    return (raw_log.groupBy("topic", "partition")
            .agg(F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.count_distinct("offset").alias("distinct_offsets"), F.count(F.lit(1)).alias("rows"),
                 F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
            .select("topic", "partition", "min_offset", "max_offset", "distinct_offsets",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing_offsets"),
                    "rows", (F.col("rows") - F.col("distinct_offsets")).alias("repeated_rows"),
                    "first_time", "last_time"))


def approx_sensors_per_zone_hour(accepted: DataFrame, rsd: float = 0.01, exact: bool = True) -> DataFrame:
    """Distinct reporting sensors and readings per zone and arrival hour.

    With ``exact`` (the default) sensors are counted from the distinct
    (zone, hour, sensor) triples: both aggregations combine map-side, and a
    sensor reporting every 30 s yields 120 readings per triple, so the second
    shuffle is two orders of magnitude smaller than the readings.  This also
    keeps small groups exact, where a HyperLogLog register collision would
    already be a large relative error.  ``exact=False`` uses a HyperLogLog++
    sketch with relative error ``rsd`` instead.
    """
    keyed = accepted.select("zone_id", F.date_trunc("hour", "received_at").alias("hour"), "sensor_id")
    if not exact:
        return (keyed.groupBy("zone_id", "hour")
                .agg(F.approx_count_distinct("sensor_id", rsd).alias("sensors"),
                     F.count(F.lit(1)).alias("reading_count")))
    per_sensor = keyed.groupBy("zone_id", "hour", "sensor_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_sensor.groupBy("zone_id", "hour")
            .agg(F.count(F.lit(1)).alias("sensors"), F.sum("n").cast("bigint").alias("reading_count")))


def approx_moisture_quantiles(accepted: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna percentiles per zone and day (rank error about 1/accuracy)."""
    q = F.percentile_approx("soil_moisture_percent", [0.1, 0.5, 0.9], accuracy)
    return (accepted.groupBy("zone_id", F.to_date("measured_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("zone_id", "day", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def approx_ingest_lag_quantiles(accepted: DataFrame, accuracy: int = 10000) -> DataFrame:
    lag = lag_seconds(F.col("received_at"), F.col("measured_at"))
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (accepted.groupBy(F.date_trunc("hour", "received_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max(lag).alias("max_lag_seconds"),
                 _count_if(lag < 0).alias("negative_count"))
            .select("hour", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99"), "max_lag_seconds", "negative_count"))
