"""Irrigation decisions timed by measurement, to choose how long a decision should wait for late readings.

Two clocks meet here.  A reading belongs to the windows around its time of measurement, but it arrives when it
arrives: it is late for a tick if that is more than ``delay`` after it.  A reading may so be late for the
first of its windows and in time for the last.  A window is decided once its delay has passed; late readings
are summed apart, and tell what the decision would have been with them.  Beside it stands the decision of
windows timed by arrival.

All this depends on the two times of a reading alone, so batches and restarts change nothing.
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
from furrow.operators.windows import MICRO, asof_latest, exact_mean, moisture_units, pane_sums, tick_sums, with_ticks
from furrow.session import configure
from furrow.sources import tables as T
from furrow.streaming.jobs import FILES_PER_TRIGGER, read_batches, read_landed, start
from furrow.streaming.state import Kept
from furrow.streaming.windows import between, open_panes

DELAY = timedelta(minutes=10)
SUMS = ["u", "n"]


def measured_panes(readings: DataFrame, delay: timedelta, size_seconds: int, slide_seconds: int) -> tuple[DataFrame, DataFrame]:
    """Sums of the readings by the windows around their measurement: those they are in time for, and the others."""
    placed = with_ticks(readings.select("zone_id", "received_at", "measured_at", moisture_units(F.col("soil_moisture_percent")).alias("u")),
                        "measured_at", size_seconds, slide_seconds)
    slide = slide_seconds * MICRO
    due = F.unix_micros(F.col("received_at") - F.lit(delay))
    first = due + F.pmod(-due, F.lit(slide))  # the first tick that a reading is in time for

    def summed(pane, last):
        own = placed.select("zone_id", pane.alias("pane"), last.alias("last_tick"), "u").filter(F.col("pane") <= F.col("last_tick"))
        return own.groupBy("zone_id", "pane", "last_tick").agg(F.sum("u").alias("u"), F.count(F.lit(1)).alias("n"))

    return (summed(F.greatest(F.col("pane"), first), F.col("last_tick")),
            summed(F.col("pane"), F.least(F.col("last_tick"), first - slide)))


def measured_decisions_stream(spark: SparkSession, posts_landing: str | DataFrame, replies_landing: str | DataFrame,
                              zones: DataFrame, out_dir: str, delay: timedelta = DELAY, size_seconds: int = C.WINDOW_SIZE_SECONDS,
                              slide_seconds: int = C.WINDOW_SLIDE_SECONDS, max_files_per_trigger: int = FILES_PER_TRIGGER,
                              available_now: bool = True) -> StreamingQuery:
    """Sum windows by both clocks as they close; read the decisions with ``compared_decisions``.

    Posts and replies each come in the order of their arrival.  Written below ``out_dir``, by batch: the sums of
    ``measured`` windows and of those by ``arrival``, the sums of ``late`` readings per window, and the ``forecasts``.
    """
    configure(spark)
    readings = R.accepted_posts(read_landed(spark, posts_landing, T.READING_POSTS, max_files_per_trigger)).select(
        "zone_id", "received_at", "measured_at", "soil_moisture_percent")
    replies = read_landed(spark, replies_landing, T.WEATHER_RESPONSES, max_files_per_trigger)
    forecasts = FC.zone_forecast_events(FC.forecast_summary(FC.decode_forecasts(replies)), zones).select(
        "zone_id", "occurred_at", "response_id", "rain_probability_percent")

    def decide(batch: DataFrame, batch_id: int) -> None:
        kept = Kept(spark, f"{out_dir}/state", batch_id)
        batch = batch.persist()
        own = batch.filter(F.col("response_id").isNull())
        since = (kept.before("arrived", "at timestamp").first() or [None])[0]
        until = max((t for t in (since, own.agg(F.max("received_at")).first()[0]) if t is not None), default=None)
        kept.keep("arrived", spark.createDataFrame([(until,)], "at timestamp"))
        timely, late = measured_panes(own, delay, size_seconds, slide_seconds)
        by_arrival = pane_sums(own, "received_at", size_seconds, slide_seconds)
        due = [t and t - delay for t in (since, until)]
        for name, new, (low, high) in (("measured", timely, due), ("arrival", by_arrival, (since, until))):
            closed = between(tick_sums(open_panes(new, kept, low, name), slide_seconds), low, high)
            closed.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")
        tick_sums(late, slide_seconds).write.mode("overwrite").parquet(f"{out_dir}/late/batch_id={batch_id}")
        (batch.filter(F.col("response_id").isNotNull()).select("zone_id", "occurred_at", "response_id", "rain_probability_percent")
         .write.mode("overwrite").parquet(f"{out_dir}/forecasts/batch_id={batch_id}"))
        batch.unpersist()

    return start(readings.unionByName(forecasts, allowMissingColumns=True), decide, f"{out_dir}/checkpoint", available_now)


def compared_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per zone and tick: the decision of the readings in time, that of all, and that of windows by arrival."""
    sums = None
    for name in ("measured", "late", "arrival"):
        own = read_batches(spark, f"{out_dir}/{name}").groupBy("zone_id", "tick").agg(*[F.sum(c).alias(f"{name}_{c}") for c in SUMS])
        sums = own if sums is None else sums.join(own, ["zone_id", "tick"], "full_outer")
    sums = sums.select("zone_id", "tick", *[F.coalesce(c, F.lit(0)).alias(c) for c in sums.columns[2:]])
    known = asof_latest(sums, "tick", read_batches(spark, f"{out_dir}/forecasts"), "occurred_at", ["response_id"],
                        {"rain": "rain_probability_percent"})
    known = known.withColumn("rain_probability_percent", F.coalesce("rain", F.lit(0)).cast("int"))

    def mean(*names: str):
        u, n = (sum((F.col(f"{name}_{c}") for name in names[1:]), F.col(f"{names[0]}_{c}")) for c in SUMS)
        return F.when(n > 0, exact_mean(u, n))

    def decision(value):
        return F.when(value.isNotNull(), D.decision_of(value, F.col("rain_probability_percent"))[0])

    return known.select(
        "zone_id", "tick", F.col("measured_n").alias("reading_count"), F.col("late_n").alias("late_count"),
        mean("measured").alias("avg_soil_moisture_percent"), "rain_probability_percent", decision(mean("measured")).alias("decision"),
        decision(mean("measured", "late")).alias("complete_decision"), decision(mean("arrival")).alias("arrival_decision"))
