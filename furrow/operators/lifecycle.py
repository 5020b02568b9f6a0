"""Event-store views over the topic log: dedupe, zone registry and SLA limits,
SLA breaches, irrigation cycles, correlation chains and their components.

Every "latest" or "earliest" pick is a ``min_by``/``max_by`` aggregate, which
Spark computes partially before the shuffle, so a hot key costs one small
partial per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow import contracts as C
from furrow.functions import jsonx as J
from furrow.functions.times import parse_rfc3339, seconds_between
from furrow.operators.components import connected_components
from furrow.operators.windows import asof_latest
from furrow.sources.sinks import write_table


def instant(text: Column) -> Column:
    """An RFC 3339 text as an instant (null when it is not one)."""
    return parse_rfc3339(text)


EVENT_COLUMNS = ("event_type", "occurred_at", "correlation_id", "payload")


def dedupe_events(parsed: DataFrame, columns: tuple[str, ...] = EVENT_COLUMNS) -> DataFrame:
    """One row per event id: the copy with the earliest record time, then smallest
    (topic, partition, offset); ``copies`` counts the records holding the id.

    Only the named ``columns`` of an event go through the shuffle."""
    good = parsed.filter(F.col("reason").isNull())
    position = ["record_time", "topic", "partition", "offset"]
    first = F.min(F.struct(*position)).alias("p")
    event = F.min_by(F.struct(*columns), F.struct(*position)).alias("e")
    return (good.groupBy("event_id").agg(first, event, F.count(F.lit(1)).alias("copies"))
            .select("event_id", "p.*", "e.*", "copies"))


def events_of_types(parsed: DataFrame, types: tuple[str, ...], ids_path: str) -> DataFrame:
    """The distinct events of some types, without a shuffle of the whole log.

    Records matter only if some record of these types has their event id.  The ids
    are written to ``ids_path`` first, so that the planner knows their size: few ids
    are broadcast, many are joined by a shuffle in which other types carry no payload.
    """
    wanted = F.col("event_type").isin(*types)
    good = parsed.filter(F.col("reason").isNull())
    ids = write_table(good.filter(wanted).select("event_id").distinct(), ids_path)
    short = good.select("event_id", "reason", "record_time", "topic", "partition", "offset", "event_type",
                        "occurred_at", "correlation_id", F.when(wanted, F.col("payload")).alias("payload"))
    return dedupe_events(short.join(ids, "event_id", "left_semi")).filter(wanted)


def _with_payload(events: DataFrame) -> DataFrame:
    """Parse the payload text once; field helpers read the parsed ``_p`` column."""
    return events.withColumn("_p", F.try_parse_json(F.col("payload")))


def _payload() -> Column:
    return F.col("_p")


def _pstring(name: str) -> Column:
    v = J.field(_payload(), name)
    return F.when(J.is_string(v), J.as_string(v))


def _pnumber(name: str) -> Column:
    v = J.field(_payload(), name)
    return F.when(J.is_number(v), J.as_double(v))


def zone_registry(events: DataFrame) -> DataFrame:
    """Latest valid registration per zone (non-empty id, hectares a number above 0)."""
    regs = _with_payload(events.filter(F.col("event_type") == C.ZONE_REGISTERED)).select(
        _pstring("zoneId").alias("zone_id"), _pstring("name").alias("name"),
        _pnumber("hectares").alias("hectares"), _pstring("cropType").alias("crop_type"),
        _pstring("soilType").alias("soil_type"), instant(F.col("occurred_at")).alias("registered_at"),
        "partition", "offset")
    valid = regs.filter((F.col("zone_id") != "") & (F.col("hectares") > 0))
    order = F.struct("registered_at", "partition", "offset")
    best = F.max_by(F.struct("name", "hectares", "crop_type", "soil_type", "registered_at"), order)
    return (valid.groupBy("zone_id").agg(best.alias("r"), F.count(F.lit(1)).alias("registrations"))
            .select("zone_id", "r.name", "r.hectares", "r.crop_type", "r.soil_type", "r.registered_at",
                    "registrations"))


def zone_sla_limits(events: DataFrame) -> DataFrame:
    """Valid moisture limits per zone with their validity interval [valid_from, valid_to)."""
    ups = _with_payload(events.filter(F.col("event_type") == C.SLA_LIMITS_UPDATED)).select(
        _pstring("zoneId").alias("zone_id"), instant(F.col("occurred_at")).alias("valid_from"),
        _pnumber("minSoilMoisturePercent").alias("min_soil_moisture_percent"),
        _pnumber("maxSoilMoisturePercent").alias("max_soil_moisture_percent"),
        "event_id", "partition", "offset")
    mn, mx = F.col("min_soil_moisture_percent"), F.col("max_soil_moisture_percent")
    valid = ups.filter((F.col("zone_id") != "") & F.col("valid_from").isNotNull()
                       & (mn >= 0) & (mn < mx) & (mx <= 100))
    w = Window.partitionBy("zone_id").orderBy("valid_from", "partition", "offset")
    return valid.select("zone_id", "valid_from", F.lead("valid_from").over(w).alias("valid_to"),
                        "min_soil_moisture_percent", "max_soil_moisture_percent", "event_id",
                        "partition", "offset")


def breach_runs(windows: DataFrame, limits: DataFrame, slide_seconds: int = C.WINDOW_SLIDE_SECONDS) -> DataFrame:
    """Unbroken runs of windows beyond the same limit, named by its event id, in the same direction."""
    with_limit = asof_latest(
        windows, "tick", limits.repartition("zone_id"), "valid_from", ["partition", "offset"],
        {"lim_min": "min_soil_moisture_percent", "lim_max": "max_soil_moisture_percent",
         "lim_event": "event_id"})
    mean = F.col("avg_soil_moisture_percent")
    direction = (F.when(mean < F.col("lim_min"), F.lit("BELOW_MIN"))
                 .when(mean > F.col("lim_max"), F.lit("ABOVE_MAX")))
    breaching = (with_limit.filter(F.col("lim_event").isNotNull())
                 .withColumn("direction", direction).filter(F.col("direction").isNotNull())
                 .withColumn("threshold", F.when(F.col("direction") == "BELOW_MIN", F.col("lim_min"))
                             .otherwise(F.col("lim_max"))))
    w = Window.partitionBy("zone_id").orderBy("tick")
    prev_tick, prev_dir, prev_lim = (F.lag(c).over(w) for c in ("tick", "direction", "lim_event"))
    starts = ((prev_tick.isNull())
              | (F.unix_micros(F.col("tick")) - F.unix_micros(prev_tick) != slide_seconds * 1_000_000)
              | (prev_dir != F.col("direction")) | (prev_lim != F.col("lim_event")))
    runs = breaching.withColumn("_start", F.when(starts, 1).otherwise(0)) \
        .withColumn("run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (runs.groupBy("zone_id", "run")
            .agg(F.min("tick").alias("breached_since"), F.max("tick").alias("last_tick"),
                 F.first("direction").alias("direction"),
                 F.min_by("avg_soil_moisture_percent", "tick").alias("observed_value"),
                 F.first("threshold").alias("threshold_value"), F.count(F.lit(1)).alias("ticks"),
                 F.first("lim_event").alias("limit_event"))
            .select("zone_id", "breached_since", "last_tick", "direction",
                    F.lit("SOIL_MOISTURE").alias("metric"), "observed_value", "threshold_value", "ticks", "limit_event"))


def sla_breaches(windows: DataFrame, limits: DataFrame, slide_seconds: int = C.WINDOW_SLIDE_SECONDS) -> DataFrame:
    """One alert per unbroken run of windows beyond the same limit in the same direction."""
    return breach_runs(windows, limits, slide_seconds).drop("limit_event")


def irrigation_cycles(events: DataFrame) -> DataFrame:
    """Started events paired with Finished events by cycle id; open cycles kept."""
    started = (_with_payload(events.filter(F.col("event_type") == C.STARTED))
               .select(_pstring("cycleId").alias("cycle_id"), _pstring("zoneId").alias("zone_id"),
                       "correlation_id", instant(_pstring("startedAt")).alias("started_at"),
                       "partition", "offset")
               .filter(F.col("cycle_id").isNotNull()))
    first_start = (started.groupBy("cycle_id")
                   .agg(F.min_by(F.struct("zone_id", "correlation_id", "started_at"),
                                 F.struct(F.col("started_at").isNull(), "started_at", "partition", "offset")).alias("s"))
                   .select("cycle_id", "s.zone_id", "s.correlation_id", "s.started_at"))
    dur = J.field(_payload(), "durationSeconds")
    finished = (_with_payload(events.filter(F.col("event_type") == C.FINISHED))
                .select(_pstring("cycleId").alias("cycle_id"),
                        instant(_pstring("finishedAt")).alias("finished_at"),
                        F.when(J.is_number(dur), J.as_double(dur)).cast("bigint").alias("reported"),
                        "partition", "offset")
                .filter(F.col("cycle_id").isNotNull()))
    first_finish = (finished.groupBy("cycle_id")
                    .agg(F.min_by(F.struct("finished_at", "reported"),
                                  F.struct(F.col("finished_at").isNull(), "finished_at", "partition", "offset")).alias("f"))
                    .select("cycle_id", "f.finished_at", F.col("f.reported").alias("reported_duration_seconds"),
                            F.lit(True).alias("finished")))
    return (first_start.join(first_finish, "cycle_id", "left")
            .select("cycle_id", "zone_id", "correlation_id", "started_at", "finished_at",
                    seconds_between(F.col("finished_at"), F.col("started_at")).alias("duration_seconds"),
                    "reported_duration_seconds", F.col("finished").isNull().alias("is_open")))


def irrigation_minutes_by_zone(cycles: DataFrame) -> DataFrame:
    closed = ~F.col("is_open")
    return (cycles.groupBy("zone_id", F.to_date("started_at").alias("day"))
            .agg(F.sum(F.when(closed, 1).otherwise(0)).cast("bigint").alias("closed_cycles"),
                 F.sum(F.when(closed, F.col("duration_seconds"))).cast("bigint").alias("total_seconds"),
                 F.sum(F.when(~closed, 1).otherwise(0)).cast("bigint").alias("open_cycles")))


def outcome_reasons_by_zone(events: DataFrame) -> DataFrame:
    out = _with_payload(events.filter(F.col("event_type").isin(C.STARTED, C.REJECTED))).select(
        _pstring("zoneId").alias("zone_id"), "event_type", _pstring("reason").alias("reason"))
    is_rej = F.col("event_type") == C.REJECTED

    def count_if(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    rm = is_rej & (F.col("reason") == C.ZONE_UNDER_MAINTENANCE)
    rv = is_rej & (F.col("reason") == C.RESERVOIR_INSUFFICIENT_VOLUME)
    return (out.groupBy("zone_id")
            .agg(count_if(~is_rej).alias("started"), count_if(rm).alias("rejected_maintenance"),
                 count_if(rv).alias("rejected_volume"),
                 count_if(is_rej & ~F.coalesce(rm | rv, F.lit(False))).alias("rejected_other"),
                 (count_if(is_rej) / F.count(F.lit(1))).alias("rejection_share")))


CHAIN_TYPES = (C.DECISION, C.STARTED, C.REJECTED, C.FINISHED)


def correlation_trace(events: DataFrame) -> DataFrame:
    """One row per correlation id of decision, outcome and finish events."""
    ev = _with_payload(events.filter(F.col("event_type").isin(*CHAIN_TYPES))).select(
        "event_type", "correlation_id", "offset", "partition",
        instant(F.col("occurred_at")).alias("at"),
        _pstring("zoneId").alias("zone_id"), _pstring("decision").alias("decision"),
        _pstring("reason").alias("reason"), _pstring("cycleId").alias("cycle_id"),
        instant(_pstring("finishedAt")).alias("finished_at"))
    ev = ev.filter(F.col("correlation_id").isNotNull())
    t = F.col("event_type")
    is_dec, is_out, is_fin = t == C.DECISION, t.isin(C.STARTED, C.REJECTED), t == C.FINISHED
    order = F.struct("at", "offset", "partition")

    def pick(cond, *cols):
        return F.min_by(F.when(cond, F.struct(*cols)), F.when(cond, order))

    per_id = ev.groupBy("correlation_id").agg(
        pick(is_dec, "decision", "zone_id", "at").alias("d"),
        pick(is_out, "event_type", "reason", "cycle_id").alias("o"),
        F.min(F.when(is_fin, F.col("finished_at"))).alias("fin_by_corr"),
        F.sum(F.when(is_dec, 1).otherwise(0)).cast("bigint").alias("decision_events"),
        F.sum(F.when(is_out, 1).otherwise(0)).cast("bigint").alias("outcome_events"),
        F.sum(F.when(is_fin, 1).otherwise(0)).cast("bigint").alias("finished_events"))
    fin_by_cycle = (ev.filter(is_fin & F.col("cycle_id").isNotNull())
                    .groupBy(F.col("cycle_id").alias("_cyc")).agg(F.min("finished_at").alias("fin_by_cycle")))
    joined = per_id.join(fin_by_cycle, F.col("o.cycle_id") == F.col("_cyc"), "left")
    outcome = (F.when(F.col("o.event_type") == C.STARTED, F.lit("STARTED"))
               .when(F.col("o.event_type") == C.REJECTED, F.lit("REJECTED")))
    return joined.select(
        "correlation_id", F.col("d.zone_id").alias("zone_id"), F.col("d.decision").alias("decision"),
        F.col("d.at").alias("decided_at"), outcome.alias("outcome"), F.col("o.reason").alias("reason"),
        F.col("o.cycle_id").alias("cycle_id"),
        F.least("fin_by_corr", "fin_by_cycle").alias("finished_at"),
        "decision_events", "outcome_events", "finished_events")


def event_lineage_components(events: DataFrame, work_dir: str) -> DataFrame:
    """Connected components of chain events linked by correlation or cycle ids.

    Each event is tied to the ids it carries, and a component is named by its
    smallest event id.  Chains may have any length (see ``connected_components``).
    """
    nodes = _with_payload(events.filter(F.col("event_type").isin(*CHAIN_TYPES))).select(
        "event_id", "event_type", "correlation_id", _pstring("cycleId").alias("cycle_id"))
    ids = F.array(F.concat(F.lit("event:"), "event_id"),
                  *[F.when(F.col(c) != "", F.concat(F.lit(f"{c}:"), c)) for c in ("correlation_id", "cycle_id")])
    edges = nodes.select(F.concat(F.lit("event:"), "event_id").alias("src"), F.explode(ids).alias("dst"))
    found = connected_components(edges, work_dir).select(F.col("node"), F.col("component").alias("group"))
    comp = nodes.withColumn("node", F.concat(F.lit("event:"), "event_id")).join(found, "node")
    stats = comp.groupBy("group").agg(
        F.min("event_id").alias("component_id"), F.count(F.lit(1)).alias("component_size"),
        F.max((F.col("event_type") == C.DECISION).cast("int")).cast("boolean").alias("has_decision"))
    return comp.join(stats, "group").select("event_id", "event_type", "component_id", "component_size", "has_decision")


def approval_latency_by_zone(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Seconds from each decision to the first outcome sharing its correlation id, per zone.

    Decisions and outcomes are each reduced to one row per correlation id
    (earliest by occurredAt) before they are joined, so a correlation id
    repeated by retries never multiplies rows.  Percentiles are approximate.
    """
    chain = _with_payload(events.filter(F.col("event_type").isin(C.DECISION, C.STARTED, C.REJECTED))).select(
        "event_type", "correlation_id", _pstring("zoneId").alias("zone_id"),
        instant(F.col("occurred_at")).alias("at"), "partition", "offset")
    chain = chain.filter(F.col("correlation_id").isNotNull() & F.col("at").isNotNull())
    order = F.struct("at", "partition", "offset")
    decided = (chain.filter(F.col("event_type") == C.DECISION).groupBy("correlation_id")
               .agg(F.min_by(F.struct("zone_id", "at"), order).alias("d"))
               .select("correlation_id", F.col("d.zone_id").alias("zone_id"), F.col("d.at").alias("decided_at")))
    answered = (chain.filter(F.col("event_type") != C.DECISION).groupBy("correlation_id")
                .agg(F.min_by(F.struct("event_type", "at"), order).alias("o"))
                .select("correlation_id", F.col("o.event_type").alias("outcome"), F.col("o.at").alias("answered_at")))
    lat = (F.unix_micros("answered_at") - F.unix_micros("decided_at")) / F.lit(1_000_000.0)
    pairs = decided.join(answered, "correlation_id").select("zone_id", "outcome", lat.alias("latency_seconds"))
    q = F.percentile_approx("latency_seconds", [0.5, 0.95], accuracy)
    return (pairs.groupBy("zone_id")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum(F.when(F.col("outcome") == C.STARTED, 1).otherwise(0)).cast("bigint").alias("started"),
                 q.alias("q"), F.max("latency_seconds").alias("max_latency_seconds"))
            .select("zone_id", "requests", "started", F.col("q")[0].alias("p50_latency_seconds"),
                    F.col("q")[1].alias("p95_latency_seconds"), "max_latency_seconds"))
