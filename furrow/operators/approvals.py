"""Approval of irrigation requests against the zone table.

Decisions are decoded leniently (missing strings read as "", missing numbers
as 0, a wrong JSON type or a null number discards the record, the event type
is not checked) and only START_IRRIGATION requests go on.  A request for a
zone under maintenance is rejected first; then one whose reservoir lacks
volume; every other request starts a new irrigation cycle.  Approving changes
no zone state, so a repeated START starts another cycle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow import contracts as C
from furrow.functions import jsonx as J
from furrow.functions.ids import uuid_from
from furrow.functions.times import wire_time
from furrow.operators.envelopes import envelope_json

_ENV_STRINGS = ["eventId", "eventType", "occurredAt", "producer", "correlationId"]
_PAY_STRINGS = ["zoneId", "decision", "windowStart", "windowEnd", "modelVersion"]
_PAY_DOUBLES = ["averageSoilMoisturePercent", "confidenceScore"]


def _int32(v):
    return J.is_integer_number(v) & F.coalesce(J.as_double(v).between(-2147483648, 2147483647), F.lit(False))


def _decoded() -> Column:
    """What a lenient consumer reads from ``value_text``, parsed once; ``ok`` tells whether it could."""
    def judge(v):
        env = {n: J.field(v, n) for n in _ENV_STRINGS + ["eventVersion", "payload"]}
        pay = env["payload"]
        p = {n: J.field(pay, n) for n in _PAY_STRINGS + _PAY_DOUBLES + ["rainProbabilityPercent"]}
        ok = J.is_object(v) & J.is_object(pay)
        for n in _ENV_STRINGS:
            ok = ok & J.string_or_absent(env[n])
        for n in _PAY_STRINGS:
            ok = ok & J.string_or_absent(p[n])
        for n in _PAY_DOUBLES:
            ok = ok & (p[n].isNull() | J.is_number(p[n]))
        ok = ok & (env["eventVersion"].isNull() | _int32(env["eventVersion"]))
        ok = ok & (p["rainProbabilityPercent"].isNull() | _int32(p["rainProbabilityPercent"]))

        def text(x):
            return F.coalesce(J.as_string(x), F.lit(""))

        def num(x):
            return F.coalesce(J.as_double(x), F.lit(0.0))

        return F.struct(F.coalesce(ok, F.lit(False)).alias("ok"),
                        text(env["eventId"]).alias("event_id"), text(env["correlationId"]).alias("correlation_id"),
                        text(p["zoneId"]).alias("zone_id"), text(p["decision"]).alias("decision"),
                        text(p["windowEnd"]).alias("window_end"),
                        num(p["averageSoilMoisturePercent"]).alias("average_soil_moisture_percent"),
                        F.coalesce(J.as_int(p["rainProbabilityPercent"]), F.lit(0)).alias("rain_probability_percent"),
                        num(p["confidenceScore"]).alias("confidence_score"))

    return J.let(J.whole_document(F.col("value_text")), judge)


def decode_decisions_lenient(records: DataFrame) -> DataFrame:
    """Decode decision records as a lenient consumer does; undecodable records are dropped.

    The record is parsed once and judged inside one bound expression, and the
    result is unpacked through a generator that only emits decodable records.
    """
    extra = ["record_time"] if "record_time" in records.columns else []
    kept = F.filter(F.array(_decoded()), lambda x: x["ok"])
    return (records.filter(F.col("value_text").isNotNull())
            .select("topic", "partition", "offset", *extra, F.inline(kept)).drop("ok"))


def actionable_decisions(decision_records: DataFrame) -> DataFrame:
    """START_IRRIGATION requests (exact case) among the leniently decoded decisions."""
    return (decode_decisions_lenient(decision_records)
            .filter(F.col("decision") == C.START_IRRIGATION).drop("decision"))


def requests_by_record(records: DataFrame) -> DataFrame:
    """Every record's position and time, with the columns of ``actionable_decisions``, null where it holds no request."""
    request = F.filter(F.array(_decoded()), lambda x: x["ok"] & (x["decision"] == C.START_IRRIGATION))
    return records.select("topic", "partition", "offset", "record_time", F.inline_outer(request)).drop("ok", "decision")


def zone_lookup_join(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Inner equi-join of requests to zone status; unknown zones drop out.

    The zone table is a dimension: the planner broadcasts it only when its
    measured size is under the broadcast threshold, else it sort-merge joins.
    """
    status = zones.select("zone_id", "is_under_maintenance", "has_sufficient_volume")
    return requests.join(status, "zone_id", "inner")


def unknown_zone_decisions(requests: DataFrame, zones: DataFrame) -> DataFrame:
    return requests.join(zones.select("zone_id"), "zone_id", "left_anti")


def evaluate_zone_rules(joined: DataFrame) -> DataFrame:
    """``is_approved`` and ``reason``: maintenance outranks reservoir volume."""
    reason = (F.when(F.col("is_under_maintenance"), F.lit(C.ZONE_UNDER_MAINTENANCE))
              .when(~F.col("has_sufficient_volume"), F.lit(C.RESERVOIR_INSUFFICIENT_VOLUME)))
    return joined.select("*", reason.isNull().alias("is_approved"), reason.alias("reason"))


def outcome_events(evaluated: DataFrame, identity: list[str], at_col: str) -> DataFrame:
    """One Started (new cycle id) or Rejected (reason) event per evaluated request.

    The correlation id of the request is kept.  Cycle and event ids are hashed
    from the request's identity, so each request, repeated STARTs included,
    gets its own cycle.  ``at_col`` times the event (startedAt/rejectedAt).
    """
    ident = [F.col(c).cast("string") for c in identity]
    approved = F.col("is_approved")
    cycle_id = F.when(approved, uuid_from("cycle", *ident))
    event_id = uuid_from("outcome/event", *ident)
    at = wire_time(F.col(at_col))
    event_type = F.when(approved, F.lit(C.STARTED)).otherwise(F.lit(C.REJECTED))
    staged = evaluated.select("*", event_type.alias("event_type"), cycle_id.alias("cycle_id"),
                              event_id.alias("outcome_event_id"), at.alias("_at"))
    started = F.struct(F.col("zone_id").alias("zoneId"), F.col("cycle_id").alias("cycleId"),
                       F.col("_at").alias("startedAt"))
    rejected = F.struct(F.col("zone_id").alias("zoneId"), F.col("reason").alias("reason"),
                        F.col("_at").alias("rejectedAt"))
    value = F.when(approved, envelope_json(F.col("outcome_event_id"), C.STARTED, F.col("_at"),
                                           C.PRODUCER_FARM, F.col("correlation_id"), started)) \
        .otherwise(envelope_json(F.col("outcome_event_id"), C.REJECTED, F.col("_at"),
                                 C.PRODUCER_FARM, F.col("correlation_id"), rejected))
    return staged.withColumn("value", value).drop("_at")
