"""Streaming SLA breach alerts, corrected when a limit arrives late.

Readings (timed by arrival) close zone windows; limit updates apply by their ``occurredAt``, whenever they
arrive.  Each batch judges the windows that it closes, joins them to the run that was still open in
their zone, and raises an alert for every run that has ended.

A limit that applies to windows closed before it came changes what was right to raise.  The
windows of its zone alone are then judged again: alerts that no longer hold are withdrawn, and those that
were missing are raised.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow import contracts as C
from furrow.functions import jsonx as J
from furrow.functions.times import parse_rfc3339
from furrow.operators import envelopes as E
from furrow.operators import lifecycle as L
from furrow.operators import readings as R
from furrow.operators.windows import pane_sums, pane_windows
from furrow.plans.lifecycle import sla_alert_events
from furrow.session import configure
from furrow.sources import tables as T
from furrow.sources.topics import as_records
from furrow.streaming.decisions import DELAY, advance
from furrow.streaming.jobs import FILES_PER_TRIGGER, read_landed, start
from furrow.streaming.state import Kept
from furrow.streaming.windows import between, open_panes

LIMITS = ("zone_id string, valid_from timestamp, min_soil_moisture_percent double, max_soil_moisture_percent double, "
          "event_id string, partition int, offset long")
RUNS = ("zone_id string, breached_since timestamp, last_tick timestamp, direction string, metric string, "
        "observed_value double, threshold_value double, ticks long, limit_event string")
WINDOWS = "zone_id string, tick timestamp, avg_soil_moisture_percent double, batch_id long"
ALERT = [c.split()[0] for c in RUNS.split(", ")][:-1]


def limit_updates(parsed: DataFrame) -> DataFrame:
    """Valid SLA limit updates (non-empty zone, 0 <= min < max <= 100)."""
    good = parsed.filter(F.col("reason").isNull() & (F.col("event_type") == C.SLA_LIMITS_UPDATED))

    def fields(x):
        p = F.try_parse_json(x["payload"])
        z, lo, hi = J.field(p, "zoneId"), J.field(p, "minSoilMoisturePercent"), J.field(p, "maxSoilMoisturePercent")
        return F.struct(F.when(J.is_string(z), J.as_string(z)).alias("zone_id"),
                        parse_rfc3339(x["occurred_at"]).alias("valid_from"),
                        F.when(J.is_number(lo), J.as_double(lo)).alias("min_soil_moisture_percent"),
                        F.when(J.is_number(hi), J.as_double(hi)).alias("max_soil_moisture_percent"))

    rows = good.select("event_id", "partition", "offset", J.unpack(J.let(F.struct("payload", "occurred_at"), fields)))
    mn, mx = F.col("min_soil_moisture_percent"), F.col("max_soil_moisture_percent")
    return rows.filter((F.col("zone_id") != "") & F.col("valid_from").isNotNull()
                       & (mn >= 0) & (mn < mx) & (mx <= 100)).select(*[c.split()[0] for c in LIMITS.split(", ")])


def continued(runs: DataFrame, before: DataFrame, slide: timedelta) -> DataFrame:
    """Runs of newly closed windows, joined to the run that each one carries on; other earlier runs stay as they are."""
    old = before.select(*[F.col(c).alias(f"old_{c}") for c in before.columns])
    carries_on = ((F.col("zone_id") == F.col("old_zone_id")) & (F.col("old_last_tick") + F.lit(slide) == F.col("breached_since"))
                  & (F.col("direction") == F.col("old_direction")) & (F.col("limit_event") == F.col("old_limit_event")))
    both = runs.join(old, carries_on, "full_outer")
    first = {c: F.coalesce(f"old_{c}", c) for c in before.columns}
    return both.select(*[{"last_tick": F.coalesce("last_tick", "old_last_tick"),
                          "ticks": F.coalesce("ticks", F.lit(0)) + F.coalesce("old_ticks", F.lit(0))}.get(c, first[c]).alias(c)
                         for c in before.columns])


def sla_breaches_stream(spark: SparkSession, posts_landing: str | DataFrame, topic_landing: str | DataFrame, out_dir: str,
                        delay: timedelta = DELAY, size_seconds: int = C.WINDOW_SIZE_SECONDS,
                        slide_seconds: int = C.WINDOW_SLIDE_SECONDS, max_files_per_trigger: int = FILES_PER_TRIGGER,
                        available_now: bool = True) -> StreamingQuery:
    """Raise an alert per run of breaching windows; read them with ``current_breaches``.

    Alerts are also published as events, once each, to the alerts topic below ``out_dir``.
    """
    configure(spark)
    readings = R.accepted_posts(read_landed(spark, posts_landing, T.READING_POSTS, max_files_per_trigger)).select(
        "zone_id", "received_at", "soil_moisture_percent")
    raw = read_landed(spark, topic_landing, T.TOPIC_LOG, max_files_per_trigger)
    limits = limit_updates(E.parse_events(as_records(raw.filter(F.col("topic") == C.TOPIC_ZONES))))
    slide = timedelta(seconds=slide_seconds)

    def judge(batch: DataFrame, batch_id: int) -> None:
        kept = Kept(spark, f"{out_dir}/state", batch_id)
        batch = batch.persist()
        since, until = advance(batch, "received_at", kept, delay)
        new = batch.filter(F.col("event_id").isNotNull()).select(*[c.split()[0] for c in LIMITS.split(", ")])
        known = kept.keep("limits", kept.before("limits", LIMITS).unionByName(new).dropDuplicates(["event_id"]))
        timely = F.lit(True) if since is None else F.col("received_at") >= F.lit(since)
        panes = open_panes(pane_sums(batch.filter(F.col("event_id").isNull() & timely), "received_at", size_seconds, slide_seconds),
                           kept, since)
        closed = between(pane_windows(panes, slide_seconds), since, until)
        closed.select("zone_id", "tick", "avg_soil_moisture_percent").write.mode("overwrite").parquet(
            f"{out_dir}/windows/batch_id={batch_id}")

        windows = spark.read.schema(WINDOWS).parquet(f"{out_dir}/windows")
        late = new.filter(F.lit(False) if since is None else F.col("valid_from") < F.lit(since)).select("zone_id").distinct()
        before = kept.before("open_runs", RUNS)
        fresh = windows.filter(F.col("batch_id") == batch_id)
        corrects = not late.isEmpty()
        if corrects:
            late = kept.keep("late_zones", late)
            fresh = fresh.join(late, "zone_id", "left_anti").unionByName(
                windows.filter(F.col("batch_id") <= batch_id).join(late, "zone_id", "left_semi"))
            before = before.join(late, "zone_id", "left_anti")
        runs = continued(L.breach_runs(fresh.drop("batch_id"), known, slide_seconds), before, slide)
        is_open = F.lit(True) if until is None else F.col("last_tick") + F.lit(slide) >= F.lit(until)
        runs = kept.keep("runs", runs.withColumn("is_open", is_open))
        kept.keep("open_runs", runs.filter("is_open").drop("is_open"))
        ended = runs.filter(~F.col("is_open")).select(*ALERT).withColumn("withdrawn", F.lit(False))
        if corrects and batch_id:
            raised = current_breaches(spark, out_dir, batch_id).join(late, "zone_id", "left_semi").withColumn("withdrawn", F.lit(False))
            again = ended.join(late, "zone_id", "left_semi")
            withdrawn = raised.join(again, ["zone_id", "breached_since"], "left_anti").withColumn("withdrawn", F.lit(True))
            ended = ended.exceptAll(raised).unionByName(withdrawn)
        path = f"{out_dir}/breaches/batch_id={batch_id}"
        ended.write.mode("overwrite").parquet(path)
        alerts = sla_alert_events(spark.read.schema(ended.schema).parquet(path).filter(~F.col("withdrawn")))
        (alerts.select(F.col("zone_id").alias("key"), "value").write.mode("overwrite")
         .parquet(f"{out_dir}/topics/topic={C.TOPIC_SLA}/batch_id={batch_id}"))
        batch.unpersist()

    return start(readings.unionByName(limits, allowMissingColumns=True), judge, f"{out_dir}/checkpoint", available_now)


def current_breaches(spark: SparkSession, out_dir: str, before_batch: int | None = None) -> DataFrame:
    """The alerts that hold: of each run the last one raised, unless it was withdrawn."""
    rows = spark.read.parquet(f"{out_dir}/breaches")
    if before_batch is not None:
        rows = rows.filter(F.col("batch_id") < before_batch)
    last = rows.groupBy("zone_id", "breached_since").agg(F.max_by(F.struct(*ALERT[2:], "withdrawn"), "batch_id").alias("r"))
    return last.select("zone_id", "breached_since", "r.*").filter(~F.col("withdrawn")).drop("withdrawn")
