"""The irrigation decision rule and the decision event contract.

First match wins: mean moisture at or above the moisture threshold skips
(confidence 0.9); otherwise rain at or above the rain threshold skips (0.7);
otherwise irrigation starts (0.8).  The rule compares the exact mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow import contracts as C
from furrow.functions import jsonx as J
from furrow.functions.ids import uuid_from
from furrow.functions.times import parse_rfc3339, wire_time
from furrow.operators.envelopes import envelope_json
from furrow.operators.intervals import range_sums
from furrow.operators.windows import asof_latest, exact_mean, moisture_units, tick_sums, with_ticks


def decision_of(moisture: Column, rain: Column, moisture_threshold: float = C.MOISTURE_THRESHOLD,
                rain_threshold: int = C.RAIN_THRESHOLD) -> tuple[Column, Column]:
    decision = (F.when(moisture >= F.lit(moisture_threshold), F.lit(C.SKIP_IRRIGATION))
                .when(rain >= F.lit(rain_threshold), F.lit(C.SKIP_IRRIGATION))
                .otherwise(F.lit(C.START_IRRIGATION)))
    confidence = (F.when(moisture >= F.lit(moisture_threshold), F.lit(C.CONFIDENCE_SKIP_MOISTURE))
                  .when(rain >= F.lit(rain_threshold), F.lit(C.CONFIDENCE_SKIP_RAIN))
                  .otherwise(F.lit(C.CONFIDENCE_START)))
    return decision, confidence


def decide_irrigation(windows: DataFrame, moisture_threshold: float = C.MOISTURE_THRESHOLD,
                      rain_threshold: int = C.RAIN_THRESHOLD, model_version: str = C.MODEL_VERSION) -> DataFrame:
    """Label each zone window START or SKIP with its fixed confidence."""
    decision, confidence = decision_of(F.col("avg_soil_moisture_percent"), F.col("rain_probability_percent"),
                                       moisture_threshold, rain_threshold)
    return windows.select("zone_id", "tick", "avg_soil_moisture_percent", "rain_probability_percent",
                          decision.alias("decision"), confidence.alias("confidence_score"),
                          F.lit(model_version).alias("model_version"))


def decision_payload(window_start: Column, window_end: Column) -> Column:
    return F.struct(
        F.col("zone_id").alias("zoneId"),
        F.col("decision").alias("decision"),
        window_start.alias("windowStart"),
        window_end.alias("windowEnd"),
        F.col("average_soil_moisture_percent").alias("averageSoilMoisturePercent"),
        F.col("rain_probability_percent").alias("rainProbabilityPercent"),
        F.col("confidence_score").alias("confidenceScore"),
        F.col("model_version").alias("modelVersion"),
    )


def decision_events(decisions: DataFrame, size_seconds: int = C.WINDOW_SIZE_SECONDS) -> DataFrame:
    """Project decisions to the decision event contract (SKIP included).

    Window bounds are whole-second UTC text; ``occurredAt`` is the tick.  Event
    and correlation ids are hashed from zone and tick, unique per window.
    """
    start = wire_time(F.col("tick") - F.make_dt_interval(secs=F.lit(size_seconds)))
    end = wire_time(F.col("tick"))
    ident = [F.col("zone_id"), F.unix_micros(F.col("tick")).cast("string")]
    event_id = uuid_from(C.DECISION + "/event", *ident)
    correlation_id = uuid_from(C.DECISION + "/correlation", *ident)
    staged = decisions.select("*", start.alias("window_start"), end.alias("window_end"),
                              event_id.alias("event_id"), correlation_id.alias("correlation_id"))
    return with_event_text(staged.select(
        "zone_id", "window_start", "window_end", "decision",
        F.col("avg_soil_moisture_percent").alias("average_soil_moisture_percent"),
        "rain_probability_percent", "confidence_score", "model_version", "event_id", "correlation_id"))


def with_event_text(events: DataFrame) -> DataFrame:
    """Add ``value``, the JSON text of each decision event, which its other columns determine."""
    return events.select("*", envelope_json(F.col("event_id"), C.DECISION, F.col("window_end"), C.PRODUCER_PREDICTION, F.col("correlation_id"),
                                            decision_payload(F.col("window_start"), F.col("window_end"))).alias("value"))


def published_decisions(events: DataFrame) -> DataFrame:
    """Decision events with their payload fields; ``reason`` tells why one cannot be checked."""
    def fields(p):
        text = {name: J.let(J.field(p, name), lambda v: F.when(J.is_string(v), J.as_string(v)))
                for name in ("zoneId", "windowStart", "windowEnd", "decision")}
        mean = J.let(J.field(p, "averageSoilMoisturePercent"), lambda v: F.when(J.is_number(v), J.as_double(v)))
        return F.struct(text["zoneId"].alias("zone_id"), parse_rfc3339(text["windowStart"]).alias("window_start"),
                        parse_rfc3339(text["windowEnd"]).alias("window_end"), text["decision"].alias("published_decision"),
                        mean.alias("published_avg"))

    rows = events.select("event_id", J.unpack(J.let(F.try_parse_json("payload"), fields)))
    reason = (F.when(F.coalesce(F.col("zone_id"), F.lit("")) == "", F.lit(C.MISSING_ZONE_ID))
              .when(F.col("window_start").isNull() | F.col("window_end").isNull(), F.lit(C.INVALID_TIMESTAMP)))
    return rows.withColumn("reason", reason)


def reconcile_decisions(published: DataFrame, readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Each published decision beside the one that its window's readings and the forecast known at its end call for.

    Readings and forecasts are timed by ``received_at``.  Windows may have any bounds, both included.
    """
    points = readings.select("zone_id", F.unix_micros("received_at").alias("at"),
                             moisture_units(F.col("soil_moisture_percent")).alias("u"), F.lit(1).cast("long").alias("n"))
    ranges = published.select("event_id", "zone_id", F.unix_micros("window_start").alias("low"),
                              F.unix_micros("window_end").alias("high"))
    sums = range_sums(points, ranges, "zone_id", ["event_id"], ["u", "n"])
    rain = asof_latest(published, "window_end", forecasts, "received_at", ["partition", "offset"],
                       {"rain_probability_percent": "rain_probability_percent"})
    found = rain.join(sums, "event_id").withColumn("computed_avg", F.when(F.col("n") > 0, exact_mean(F.col("u"), F.col("n"))))
    found = found.withColumn("rain_probability_percent", F.coalesce("rain_probability_percent", F.lit(0)).cast("int"))
    decision, _ = decision_of(F.col("computed_avg"), F.col("rain_probability_percent"))
    found = found.withColumn("computed_decision", F.when(F.col("n") > 0, decision))
    status = (F.when(F.col("n") == 0, F.lit("NO_READINGS"))
              .when(F.col("published_decision") == F.col("computed_decision"), F.lit("MATCH")).otherwise(F.lit("DIFFERENT")))
    return found.select("event_id", "zone_id", "window_start", "window_end", status.alias("status"), "published_decision",
                        "computed_decision", "published_avg", "computed_avg", F.col("n").alias("reading_count"),
                        "rain_probability_percent")


def missing_value_decisions(readings: DataFrame, forecasts: DataFrame, size_seconds: int = C.WINDOW_SIZE_SECONDS,
                            slide_seconds: int = C.WINDOW_SLIDE_SECONDS) -> DataFrame:
    """Decisions whose window holds incomplete readings, beside those that the complete readings alone call for.

    ``readings`` carry null for a measurement that was not sent.  It counts as 0 in the decision as made; a
    strict intake leaves the whole reading out, and decides nothing where no other is left.
    """
    complete = F.col("soil_moisture_percent").isNotNull() & F.col("soil_temperature_celsius").isNotNull()
    timed = readings.select("zone_id", "received_at", complete.alias("complete"),
                            moisture_units(F.coalesce("soil_moisture_percent", F.lit(0.0))).alias("u"))
    kept = F.when(F.col("complete"), F.col("u")).otherwise(F.lit(0))
    panes = with_ticks(timed, "received_at", size_seconds, slide_seconds).groupBy("zone_id", "pane", "last_tick").agg(
        F.sum("u").alias("u"), F.count(F.lit(1)).alias("n"), F.sum(kept).alias("kept_u"), F.count_if("complete").alias("kept_n"))
    windows = tick_sums(panes, slide_seconds, ("u", "n", "kept_u", "kept_n")).filter(F.col("kept_n") < F.col("n"))
    found = asof_latest(windows, "tick", forecasts.repartition("zone_id"), "occurred_at", ["response_id"],
                        {"rain": "rain_probability_percent"}).withColumn("rain", F.coalesce("rain", F.lit(0)))
    mean, strict_mean = exact_mean(F.col("u"), F.col("n")), exact_mean(F.col("kept_u"), F.col("kept_n"))
    found = found.withColumns({"mean": mean, "strict_mean": F.when(F.col("kept_n") > 0, strict_mean)})
    decision, strict_decision = (decision_of(F.col(m), F.col("rain"))[0] for m in ("mean", "strict_mean"))
    return found.select(
        "zone_id", "tick", F.col("n").alias("reading_count"), (F.col("n") - F.col("kept_n")).alias("incomplete_count"),
        F.col("mean").alias("avg_soil_moisture_percent"), decision.alias("decision"),
        F.col("strict_mean").alias("strict_avg_soil_moisture_percent"),
        F.when(F.col("kept_n") > 0, strict_decision).alias("strict_decision"))


def decision_threshold_sweep(windows: DataFrame, moisture_thresholds=(30.0, 35.0, 40.0),
                             rain_thresholds=(50, 60, 70)) -> DataFrame:
    """Outcome counts of the rule under each pair of thresholds.

    The (small, fixed) grid of threshold pairs is crossed with the windows by
    exploding an array literal: no join, one aggregation.
    """
    grid = F.array(*[F.struct(F.lit(float(m)).alias("mt"), F.lit(int(r)).alias("rt"))
                     for m in moisture_thresholds for r in rain_thresholds])
    m, r = F.col("avg_soil_moisture_percent"), F.col("rain_probability_percent")
    g = windows.select(m.alias("m"), r.alias("r"), F.explode(grid).alias("g"))
    skip_m = F.col("m") >= F.col("g.mt")
    skip_r = ~skip_m & (F.col("r") >= F.col("g.rt"))

    def count_if(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    return (g.groupBy(F.col("g.mt").alias("moisture_threshold"), F.col("g.rt").alias("rain_threshold"))
            .agg(F.count(F.lit(1)).alias("windows"),
                 count_if(~skip_m & ~skip_r).alias("start_count"),
                 count_if(skip_m).alias("skip_moisture_count"),
                 count_if(skip_r).alias("skip_rain_count")))
