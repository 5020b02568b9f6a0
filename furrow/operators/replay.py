"""Backfill untimed replay files: number ticks, time them, judge and publish readings.

Within a file, in line order, the tick index starts at 0 and rises whenever a
line's step text differs from the previous line's.  The previous line is
found by an equi-join on (file, line_no - 1), and the running count of tick
changes is computed per block of lines plus a per-file prefix over block
totals, so no task has to hold a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow import contracts as C
from furrow.functions.times import wire_time
from furrow.functions.ids import uuid_from
from furrow.operators.envelopes import envelope_json
from furrow.operators.readings import reading_payload, reading_rule_reason

DEFAULT_START = "2026-06-22 06:00:00"
DEFAULT_INTERVAL_SECONDS = 2.5


def group_ticks(scanned: DataFrame, start: str = DEFAULT_START,
                interval_seconds: float = DEFAULT_INTERVAL_SECONDS, block_lines: int = 65536) -> DataFrame:
    rows = scanned.filter(F.col("status") == "LOADED")
    prev = rows.select("file_name", (F.col("line_no") + 1).alias("line_no"), F.col("step").alias("prev_step"))
    flagged = (rows.join(prev, ["file_name", "line_no"], "left")
               .withColumn("chg", F.when(F.col("prev_step").isNotNull()
                                         & (F.col("prev_step") != F.col("step")), 1).otherwise(0))
               .withColumn("block", F.floor(F.col("line_no") / F.lit(block_lines)).cast("bigint")))
    totals = flagged.groupBy("file_name", "block").agg(F.sum("chg").alias("block_chg"))
    wb = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("file_name", "block",
                            F.coalesce(F.sum("block_chg").over(wb), F.lit(0)).alias("before"))
    wl = (Window.partitionBy("file_name", "block").orderBy("line_no")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ticks = (flagged.join(offsets, ["file_name", "block"])
             .withColumn("tick_index", (F.col("before") + F.sum("chg").over(wl)).cast("bigint")))
    start_us = F.unix_micros(F.lit(start).cast("timestamp"))
    interval_us = F.lit(int(round(interval_seconds * 1_000_000)))
    return ticks.select(
        "file_name", "line_no", "tick_index",
        F.timestamp_micros(start_us + F.col("tick_index") * interval_us).alias("measured_at"),
        "sensor_id", "zone_id", "soil_moisture_percent", "soil_temperature_celsius")


def replay_readings(ticked: DataFrame) -> DataFrame:
    """Judge replayed lines by the reading rules and wrap accepted ones as reading events."""
    reason = reading_rule_reason(F.col("sensor_id"), F.col("zone_id"), F.col("soil_moisture_percent"),
                                 F.col("soil_temperature_celsius"))
    judged = ticked.select("file_name", "line_no", "tick_index", wire_time(F.col("measured_at")).alias("measured_at"),
                           "sensor_id", "zone_id", "soil_moisture_percent", "soil_temperature_celsius",
                           reason.isNull().alias("accepted"), reason.alias("reason"),
                           F.col("measured_at").alias("_ts"))
    ident = [F.col("file_name"), F.col("line_no").cast("string")]
    event_id = uuid_from(C.SOIL_READING + "/event", *ident)
    correlation_id = uuid_from(C.SOIL_READING + "/correlation", *ident)
    value = envelope_json(event_id, C.SOIL_READING, F.col("measured_at"), C.PRODUCER_INGESTION,
                          correlation_id, reading_payload(judged))
    return judged.select("file_name", "line_no", "tick_index", "measured_at", "sensor_id", "zone_id",
                         "soil_moisture_percent", "soil_temperature_celsius", "accepted", "reason",
                         F.when(F.col("accepted"), value).alias("value"))


def csv_file_report(status: DataFrame, ticked: DataFrame) -> DataFrame:
    ticks = ticked.groupBy("file_name").agg((F.max("tick_index") + 1).alias("t"))
    loaded = F.col("status") == "LOADED"
    return (status.join(ticks, "file_name", "left")
            .select("file_name", "status", "failure", "data_lines",
                    F.when(loaded, F.coalesce(F.col("t"), F.lit(0))).cast("bigint").alias("ticks")))
