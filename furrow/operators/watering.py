"""What irrigation does, from its cycles as intervals: the load on the pumps, and the answer of the soil."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow import contracts as C
from furrow.functions import jsonx as J
from furrow.functions.times import parse_rfc3339
from furrow.operators.intervals import add_earlier, in_spans, merge_intervals, range_sums
from furrow.operators.windows import MICRO, exact_mean, moisture_units

HOUR = 3600 * MICRO
# Seconds before and after a spell of watering in which the soil is measured.
MEASURED_SECONDS = 1800


def watering_spells(cycles: DataFrame) -> DataFrame:
    """Each zone's spells of watering: finished cycles that overlap or touch, taken together."""
    start, end = F.unix_micros("started_at"), F.unix_micros("finished_at")
    known = cycles.filter((F.col("zone_id") != "") & (end >= start))
    return merge_intervals(known.select("zone_id", start.alias("start"), end.alias("end")), "zone_id",
                           F.count(F.lit(1)).alias("cycles"))


def pump_load_by_hour(spells: DataFrame) -> DataFrame:
    """Per hour, how long zones were watered, how many, and how many at once.

    A zone is watered from a cycle's start up to, but not at, its finish.  Hours without watering are
    listed too, from the first watered hour to the last.
    """
    spells = spells.filter(F.col("end") > F.col("start"))
    first, last = (F.floor(t / HOUR) * HOUR for t in (F.col("start"), F.col("end") - 1))
    hours = F.explode(F.sequence(first, last, F.lit(HOUR))).alias("hour")
    watered = F.least("end", F.col("hour") + HOUR) - F.greatest("start", "hour")
    load = spells.select("zone_id", "start", "end", hours).groupBy("hour", "zone_id").agg(F.sum(watered).alias("watered"))
    load = load.groupBy("hour").agg(F.sum("watered").alias("watered"), F.count(F.lit(1)).alias("zones"))
    every = spells.agg(F.min(first).alias("first"), F.max(last).alias("last")).filter(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", "last", F.lit(HOUR))).alias("hour"))

    # The number of zones watered changes where spells start or end; each hour starts from those before it.
    change = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                               F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("c")
    changes = spells.select(change).select("c.*").unionByName(every.select(F.col("hour").alias("at"), F.lit(0).alias("change")))
    changes = changes.groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour", F.floor(F.col("at") / HOUR) * HOUR)
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # a row per hour
    carried = changes.groupBy("hour").agg(F.sum("change").alias("change")).select(
        "hour", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_once = changes.join(carried, "hour").select("hour", "at", (F.col("carried") + F.sum("change").over(within)).alias("zones"))
    peaks = at_once.groupBy("hour").agg(F.max(F.struct("zones", (-F.col("at")).alias("sooner"))).alias("peak"))
    return every.join(load, "hour", "left").join(peaks, "hour").select(
        F.timestamp_micros("hour").alias("hour"),
        (F.coalesce("watered", F.lit(0)) / F.lit(float(MICRO))).alias("watered_seconds"),
        F.coalesce("zones", F.lit(0)).alias("zones"), F.col("peak.zones").alias("peak_zones"),
        F.timestamp_micros(-F.col("peak.sooner")).alias("peak_at"))


def irrigation_response(spells: DataFrame, readings: DataFrame, seconds: int = MEASURED_SECONDS) -> DataFrame:
    """Mean soil moisture of a zone in the time before and after each spell of watering, by measurement time."""
    sides = F.explode(F.array(
        F.struct(F.lit("before").alias("side"), (F.col("start") - seconds * MICRO).alias("low"), (F.col("start") - 1).alias("high")),
        F.struct(F.lit("after").alias("side"), (F.col("end") + 1).alias("low"), (F.col("end") + seconds * MICRO).alias("high")))).alias("r")
    ranges = spells.select("zone_id", "start", "end", "cycles", sides).select("zone_id", "start", "end", "cycles", "r.*")
    points = readings.filter(F.col("measured_at").isNotNull()).select(
        "zone_id", F.unix_micros("measured_at").alias("at"), moisture_units(F.col("soil_moisture_percent")).alias("u"),
        F.lit(1).cast("long").alias("n"))
    found = range_sums(points, ranges, "zone_id", ["zone_id", "start", "end", "cycles", "side"], ["u", "n"])

    def of(side: str, column: str):
        return F.sum(F.when(F.col("side") == side, F.col(column)))

    sums = found.groupBy("zone_id", "start", "end", "cycles").agg(
        *[of(side, c).alias(f"{c}_{side}") for side in ("before", "after") for c in ("u", "n")])
    return sums.select(
        "zone_id", F.timestamp_micros("start").alias("started_at"), F.timestamp_micros("end").alias("finished_at"), "cycles",
        F.col("n_before").alias("readings_before"), F.col("n_after").alias("readings_after"),
        *[F.when(F.col(f"n_{s}") > 0, exact_mean(F.col(f"u_{s}"), F.col(f"n_{s}"))).alias(f"avg_{s}") for s in ("before", "after")])


def decision_times(events: DataFrame) -> DataFrame:
    """When each zone's decision was SKIP (``skip``) or START, from the decision events; one row per zone and instant."""
    def fields(p):
        text = {name: J.let(J.field(p, name), lambda v: F.when(J.is_string(v), J.as_string(v))) for name in ("zoneId", "decision")}
        return F.struct(text["zoneId"].alias("zone_id"), text["decision"].alias("decision"))

    rows = events.select("topic", "partition", "offset", F.unix_micros(parse_rfc3339(F.col("occurred_at"))).alias("at"),
                         J.unpack(J.let(F.try_parse_json("payload"), fields)))
    usable = F.col("decision").isin(C.SKIP_IRRIGATION, C.START_IRRIGATION) & F.col("zone_id").isNotNull() & F.col("at").isNotNull()
    return rows.filter(usable).groupBy("zone_id", "at").agg(
        F.max_by(F.col("decision") == C.SKIP_IRRIGATION, F.struct("topic", "partition", "offset")).alias("skip"))


def irrigation_overrun(spells: DataFrame, decisions: DataFrame) -> DataFrame:
    """How long each spell of watering ran while the zone's decision was to skip it.

    Spells of a zone never overlap, so a change of decision lies in one spell at most: the last that began before it.
    Each change then adds to its spell, or takes away, the time from the change to the spell's end.
    """
    rows = decisions.select("zone_id", "at", F.struct("at", "skip").alias("held")).unionByName(
        spells.select("zone_id", F.col("start").alias("at"), F.struct("start", "end").alias("spell")), allowMissingColumns=True)
    rows = add_earlier(in_spans(rows, "at"), "zone_id", F.max, "held", "spell")
    # A decision made at the very start of a spell holds from its start.
    before = Window.partitionBy("zone_id", "span").orderBy("at", F.col("spell").isNotNull()).rowsBetween(
        Window.unboundedPreceding, -1)
    held = F.coalesce(F.max("held").over(before), "earlier_held")
    rows = rows.select("zone_id", "at", "held.skip", F.col("spell").isNotNull().alias("begins"),
                       F.coalesce(held["skip"], F.lit(False)).cast("int").alias("skipped"),
                       F.coalesce("spell", F.max("spell").over(before), "earlier_spell").alias("spell"))
    change = F.when(F.col("begins"), F.col("skipped")).otherwise(F.col("skip").cast("int") - F.col("skipped"))
    changes = rows.filter(F.col("begins") | (F.col("at") < F.col("spell.end"))).select(
        "zone_id", "at", "spell.start", "spell.end", change.alias("change"))
    found = changes.groupBy("zone_id", "start", "end").agg(
        F.sum(F.col("change") * (F.col("end") - F.col("at"))).alias("skipped"), F.min(F.when(F.col("change") > 0, F.col("at"))).alias("first"))
    return found.select(
        "zone_id", F.timestamp_micros("start").alias("started_at"), F.timestamp_micros("end").alias("finished_at"),
        ((F.col("end") - F.col("start")) / F.lit(float(MICRO))).alias("watered_seconds"),
        (F.col("skipped") / F.lit(float(MICRO))).alias("skip_seconds"),
        F.when(F.col("skipped") > 0, F.timestamp_micros("first")).alias("first_skip_at"))
