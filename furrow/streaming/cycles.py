"""Streaming irrigation cycles: pair Started and Finished events by cycle id.

Of each cycle the earliest Started event and the earliest Finished event seen
so far are kept; one with an unreadable time counts if there is no other, so it still closes the
cycle.  Every change is written as an upsert of the
cycle's row (open until a Finished event arrives, then closed).  A cycle is forgotten
a bound (6 hours by default) after its first event, so a
Finished event later than that leaves the cycle open and what is kept stays bounded.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow import contracts as C
from furrow.functions import jsonx as J
from furrow.functions.times import parse_rfc3339, seconds_between
from furrow.operators import envelopes as E
from furrow.session import configure
from furrow.sources import tables as T
from furrow.sources.topics import as_records
from furrow.streaming.decisions import advance
from furrow.streaming.jobs import FILES_PER_TRIGGER, log_changes, read_landed, start
from furrow.streaming.state import Kept

BOUND = timedelta(hours=6)
PLACE = "unread: boolean, at: timestamp, partition: int, offset: bigint"
CYCLES = (f"cycle_id string, start struct<{PLACE}, zone_id: string, correlation_id: string>, "
          f"finish struct<{PLACE}, reported: bigint>, first_seen timestamp")


def cycle_events(parsed: DataFrame) -> DataFrame:
    """Started and Finished events as (cycle id, time, kind, fields)."""
    good = parsed.filter(F.col("reason").isNull() & F.col("event_type").isin(C.STARTED, C.FINISHED))

    def fields(x):
        p = F.try_parse_json(x["payload"])

        def text(name):
            v = J.field(p, name)
            return F.when(J.is_string(v), J.as_string(v))

        dur = J.field(p, "durationSeconds")
        is_finish = x["event_type"] == C.FINISHED
        return F.struct(text("cycleId").alias("cycle_id"), is_finish.alias("is_finish"),
                        text("zoneId").alias("zone_id"),
                        parse_rfc3339(F.when(is_finish, text("finishedAt")).otherwise(text("startedAt"))).alias("at"),
                        F.when(J.is_number(dur), J.as_double(dur)).cast("long").alias("reported"))

    rows = good.select("record_time", "correlation_id", "partition", "offset",
                       J.unpack(J.let(F.struct("event_type", "payload"), fields)))
    return rows.filter(F.col("cycle_id").isNotNull()).select(
        "cycle_id", "record_time", "is_finish", "zone_id", "correlation_id", "at", "reported", "partition", "offset")


def earliest(of: Column, *fields: str) -> Column:
    """The earliest of the events that ``of`` selects; one with a readable time before any without."""
    return F.min(F.when(of, F.struct(F.col("at").isNull().alias("unread"), "at", "partition", "offset", *fields)))


def paired(events: DataFrame, kept: Kept, since: datetime | None, bound: timedelta) -> DataFrame:
    """Add a batch's events to the cycles kept, and leave out those that expired before ``since``.

    ``touched`` marks the cycles that have events in this batch.
    """
    finish = F.col("is_finish")
    new = events.groupBy("cycle_id").agg(earliest(~finish, "zone_id", "correlation_id").alias("start"),
                                         earliest(finish, "reported").alias("finish"), F.min("record_time").alias("first_seen"))
    both = kept.before("cycles", CYCLES).withColumn("touched", F.lit(False)).unionByName(new.withColumn("touched", F.lit(True)))
    known = F.min(F.when(~F.col("touched"), F.col("first_seen")))
    cycles = both.groupBy("cycle_id").agg(F.min("start").alias("start"), F.min("finish").alias("finish"),
                                          F.coalesce(known, F.min("first_seen")).alias("first_seen"), F.max("touched").alias("touched"))
    if since is not None:
        cycles = cycles.filter(F.col("touched") | (F.col("first_seen") + F.lit(bound) >= F.lit(since)))
    return kept.keep("cycles", cycles)


def irrigation_cycles_stream(spark: SparkSession, landing_dir: str | DataFrame, out_dir: str, bound: timedelta = BOUND,
                             max_files_per_trigger: int = FILES_PER_TRIGGER, available_now: bool = True) -> StreamingQuery:
    """Log each cycle whenever it changes; ``latest_per_key`` reads the cycles below ``out_dir``."""
    configure(spark)
    raw = read_landed(spark, landing_dir, T.TOPIC_LOG, max_files_per_trigger)
    records = as_records(raw.filter(F.col("topic") == C.TOPIC_IRRIGATION))

    def pair(batch: DataFrame, batch_id: int) -> None:
        kept = Kept(spark, f"{out_dir}/state", batch_id)
        since, _ = advance(batch, "record_time", kept, bound)
        timely = batch if since is None else batch.filter(F.col("record_time") > F.lit(since))
        cycles = paired(cycle_events(E.parse_events(timely)), kept, since, bound)
        started, finished = F.col("start.at"), F.col("finish.at")
        changed = cycles.filter(F.col("touched") & F.col("start").isNotNull()).select(
            "cycle_id", "start.zone_id", "start.correlation_id", started.alias("started_at"), finished.alias("finished_at"),
            seconds_between(finished, started).alias("duration_seconds"),
            F.col("finish.reported").alias("reported_duration_seconds"), F.col("finish").isNull().alias("is_open"))
        log_changes(changed, f"{out_dir}/cycles", batch_id, ["cycle_id"])

    return start(records, pair, f"{out_dir}/checkpoint", available_now)
