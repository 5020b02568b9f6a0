"""Streaming zone status board.

Two queries over the same landed posts and replies keep keyed upsert tables:

* ``decided``: per zone, the latest closed window and its decision (from the
  stateful window stream of ``furrow.streaming.decisions``);
* ``latest``: per zone, the last accepted reading's arrival and the latest
  forecast, as a streaming aggregate in update mode.

The board is the zone table joined with both, newest values only.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow import contracts as C
from furrow.operators import decisions as D
from furrow.session import configure
from furrow.streaming.decisions import DELAY, closed_by, zone_event_stream
from furrow.streaming.jobs import FILES_PER_TRIGGER, current_version, replace_rows


def zone_board_streams(spark: SparkSession, posts_landing: str | DataFrame, replies_landing: str | DataFrame,
                       zones: DataFrame, out_dir: str, delay: timedelta = DELAY, size_seconds: int = C.WINDOW_SIZE_SECONDS,
                       slide_seconds: int = C.WINDOW_SLIDE_SECONDS, max_files_per_trigger: int = FILES_PER_TRIGGER,
                       available_now: bool = True) -> list[StreamingQuery]:
    configure(spark)
    events = zone_event_stream(spark, posts_landing, replies_landing, zones, max_files_per_trigger)

    def decided(batch: DataFrame, batch_id: int) -> None:
        d = D.decide_irrigation(closed_by(batch, batch_id, out_dir, delay, size_seconds, slide_seconds))
        last = (d.groupBy("zone_id").agg(F.max_by(F.struct(F.col("tick").alias("last_tick"),
                                                    F.col("avg_soil_moisture_percent").alias("last_avg"),
                                                    F.col("decision").alias("last_decision")), "tick").alias("d"))
                .select("zone_id", "d.*"))
        replace_rows(last, f"{out_dir}/decided", batch_id, "zone_id")

    is_f = F.col("response_id").isNotNull()
    latest = (events.groupBy("zone_id")
              .agg(F.max(F.when(~is_f, F.col("ts"))).alias("last_reading_at"),
                   F.max_by(F.when(is_f, F.col("rain")), F.when(is_f, F.struct("ts", "response_id")))
                   .alias("rain_probability_percent"),
                   F.max(F.when(is_f, F.struct("ts", "response_id"))).alias("forecast_order")))

    def upsert_latest(batch: DataFrame, batch_id: int) -> None:
        replace_rows(batch, f"{out_dir}/latest", batch_id, "zone_id")

    queries = []
    for stream, fn, mode, name in ((events, decided, "append", "decided"), (latest, upsert_latest, "update", "latest")):
        w = (stream.writeStream.outputMode(mode).foreachBatch(fn)
             .option("checkpointLocation", f"{out_dir}/checkpoint-{name}"))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
        queries.append(w.start())
    return queries


def read_board(spark: SparkSession, out_dir: str, zones: DataFrame) -> DataFrame:
    decided = current_version(spark, f"{out_dir}/decided")
    latest = current_version(spark, f"{out_dir}/latest")
    return (zones.join(latest, "zone_id", "left").join(decided, "zone_id", "left")
            .select("zone_id", "last_reading_at", "last_tick", "last_avg", "last_decision",
                    F.coalesce("rain_probability_percent", F.lit(0)).cast("int").alias("rain_probability_percent"),
                    "is_under_maintenance", "has_sufficient_volume"))
