"""Streaming decisions: per zone, trailing moisture windows and the latest forecast, decided as they close.

Accepted readings (timed by arrival) and forecast events (timed by fetch) come as one stream.  A window
closes once the newest of them is ``delay`` past its tick.  Open sums and forecasts are kept between
micro-batches (see ``furrow.streaming.windows``): a forecast never expires, and a zone that went quiet
still gets its last windows, since all zones close by the same time.  Rows that come too late for a
closed window are set aside and counted per batch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow import contracts as C
from furrow.operators import decisions as D
from furrow.operators import forecasts as FC
from furrow.operators import readings as R
from furrow.session import configure
from furrow.sources import tables as T
from furrow.streaming.jobs import FILES_PER_TRIGGER, read_batches, read_landed, start
from furrow.streaming.state import Kept
from furrow.streaming.windows import closed_windows

# How long after a tick a reading or forecast from before it may still come.
DELAY = timedelta(minutes=10)


def zone_events(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union of accepted readings and forecast events in one per-zone event schema."""
    r = readings.select("zone_id", F.col("received_at").alias("ts"), "soil_moisture_percent",
                        F.lit(None).cast("long").alias("response_id"), F.lit(None).cast("int").alias("rain"))
    f = forecasts.select("zone_id", F.col("occurred_at").alias("ts"), F.lit(None).cast("double").alias("soil_moisture_percent"),
                         F.col("response_id").cast("long"), F.col("rain_probability_percent").cast("int").alias("rain"))
    return r.unionByName(f)


def zone_event_stream(spark: SparkSession, posts_landing: str | DataFrame, replies_landing: str | DataFrame,
                      zones: DataFrame, max_files_per_trigger: int) -> DataFrame:
    """The zone events of landed posts and replies."""
    posts = read_landed(spark, posts_landing, T.READING_POSTS, max_files_per_trigger)
    replies = read_landed(spark, replies_landing, T.WEATHER_RESPONSES, max_files_per_trigger)
    return zone_events(R.accepted_posts(posts), FC.zone_forecast_events(FC.forecast_summary(FC.decode_forecasts(replies)), zones))


def advance(batch: DataFrame, time_col: str, kept: Kept, delay: timedelta = DELAY):
    """The times up to which windows had closed before the batch, and have closed with it."""
    since = (kept.before("closed", "until timestamp").first() or [None])[0]
    newest = batch.agg(F.max(time_col)).first()[0]
    until = max((t for t in (since, newest and newest - delay) if t is not None), default=None)
    kept.keep("closed", batch.sparkSession.createDataFrame([(until,)], "until timestamp"))
    return since, until


def closed_by(batch: DataFrame, batch_id: int, out_dir: str, delay: timedelta = DELAY, size_seconds: int = C.WINDOW_SIZE_SECONDS,
              slide_seconds: int = C.WINDOW_SLIDE_SECONDS) -> DataFrame:
    """The windows that a micro-batch of zone events closes; late events are counted in ``late_rows``."""
    kept = Kept(batch.sparkSession, f"{out_dir}/state", batch_id)
    batch = batch.persist()
    since, until = advance(batch, "ts", kept, delay)
    late = F.lit(False) if since is None else F.col("ts") < F.lit(since)
    (batch.filter(late).groupBy("zone_id").agg(F.count(F.lit(1)).alias("late_rows"))
     .write.mode("overwrite").parquet(f"{out_dir}/late_rows/batch_id={batch_id}"))
    timely, is_forecast = batch.filter(~late), F.col("response_id").isNotNull()
    forecasts = timely.filter(is_forecast).select("zone_id", F.col("ts").alias("known_at"), F.lit(0).cast("long").alias("part"),
                                                  F.col("response_id").alias("position"), "rain")
    windows = closed_windows(timely.filter(~is_forecast).withColumnRenamed("ts", "received_at"), forecasts, kept, since, until,
                             size_seconds, slide_seconds)
    batch.unpersist()
    return windows


def decide_zones_stream(spark: SparkSession, posts_landing: str | DataFrame, replies_landing: str | DataFrame,
                        zones: DataFrame, out_dir: str, delay: timedelta = DELAY, size_seconds: int = C.WINDOW_SIZE_SECONDS,
                        slide_seconds: int = C.WINDOW_SLIDE_SECONDS, max_files_per_trigger: int = FILES_PER_TRIGGER,
                        available_now: bool = True) -> StreamingQuery:
    """Stream posts and replies to published decision events, one per zone and tick."""
    configure(spark)
    events = zone_event_stream(spark, posts_landing, replies_landing, zones, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        windows = closed_by(batch, batch_id, out_dir, delay, size_seconds, slide_seconds)
        decided = D.decision_events(D.decide_irrigation(windows), size_seconds)
        decided.write.mode("overwrite").parquet(f"{out_dir}/published/batch_id={batch_id}")

    return start(events, publish, f"{out_dir}/checkpoint", available_now)


def late_rows(spark: SparkSession, out_dir: str) -> int:
    """Readings and forecasts that came too late for their windows."""
    return read_batches(spark, f"{out_dir}/late_rows").agg(F.coalesce(F.sum("late_rows"), F.lit(0))).first()[0]
