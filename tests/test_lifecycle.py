"""Event-store views on events built here (ids and payloads are made up for the tests)."""

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from furrow.operators import envelopes as E
from furrow.operators import lifecycle as L

T0 = datetime(2026, 6, 22, 6, 0)
RECORDS = "topic string, partition int, offset long, record_time timestamp, key_text string, value_text string"


def event(event_type, payload, event_id, occurred="2026-06-22T06:00:00Z", corr="c"):
    return json.dumps({"eventId": event_id, "eventType": event_type, "eventVersion": 1, "occurredAt": occurred,
                       "producer": "p", "correlationId": corr, "payload": payload})


def events(spark, values):
    rows = [("t", 0, i, T0 + timedelta(seconds=i), "k", v) for i, v in enumerate(values)]
    return L.dedupe_events(E.parse_events(spark.createDataFrame(rows, RECORDS)))


def test_zone_registry_keeps_latest_valid(spark):
    reg = "ZoneRegistered"
    evs = events(spark, [
        event(reg, {"zoneId": "z1", "name": "A", "hectares": 10, "cropType": "SOY", "soilType": "clay"}, "e1",
              "2026-06-22T06:00:00Z"),
        event(reg, {"zoneId": "z1", "name": "B", "hectares": 12, "cropType": " soy ", "soilType": "clay"}, "e2",
              "2026-06-22T07:00:00Z"),
        event(reg, {"zoneId": "z1", "name": "C", "hectares": 0, "cropType": "SOY", "soilType": "clay"}, "e3",
              "2026-06-22T08:00:00Z"),
        event(reg, {"zoneId": "", "name": "D", "hectares": 5}, "e4"),
        event(reg, {"zoneId": "z2", "name": "E", "hectares": None}, "e5")])
    rows = {r.zone_id: r for r in L.zone_registry(evs).collect()}
    assert set(rows) == {"z1"}
    assert (rows["z1"].name, rows["z1"].crop_type, rows["z1"].registrations) == ("B", " soy ", 2)


def test_sla_limits_and_breach_runs(spark):
    lim = "ZoneSlaLimitsUpdated"
    evs = events(spark, [
        event(lim, {"zoneId": "z", "minSoilMoisturePercent": 20, "maxSoilMoisturePercent": 40}, "l1",
              "2026-06-22T06:00:00Z"),
        event(lim, {"zoneId": "z", "minSoilMoisturePercent": 50, "maxSoilMoisturePercent": 40}, "bad",
              "2026-06-22T06:05:00Z"),
        event(lim, {"zoneId": "z", "minSoilMoisturePercent": 10, "maxSoilMoisturePercent": 30}, "l2",
              "2026-06-22T06:10:00Z")])
    limits = L.zone_sla_limits(evs)
    got = {r.event_id: r for r in limits.collect()}
    assert set(got) == {"l1", "l2"}
    assert got["l1"].valid_to == datetime(2026, 6, 22, 6, 10) and got["l2"].valid_to is None
    # Window means per minute tick: two breaching ticks, a gap, then one more; then a new limit.
    means = [(6, 1, 15.0), (6, 2, 16.0), (6, 4, 17.0), (6, 5, 45.0), (6, 6, 46.0), (6, 11, 35.0), (6, 12, 36.0)]
    windows = spark.createDataFrame([("z", datetime(2026, 6, 22, h, m), v) for h, m, v in means],
                                    "zone_id string, tick timestamp, avg_soil_moisture_percent double")
    runs = sorted((r.breached_since.minute, r.last_tick.minute, r.direction, r.threshold_value, r.ticks,
                   r.observed_value) for r in L.sla_breaches(windows, limits).collect())
    assert runs == [(1, 2, "BELOW_MIN", 20.0, 2, 15.0), (4, 4, "BELOW_MIN", 20.0, 1, 17.0),
                    (5, 6, "ABOVE_MAX", 40.0, 2, 45.0), (11, 12, "ABOVE_MAX", 30.0, 2, 35.0)]


def test_irrigation_cycles_and_trace(spark):
    evs = events(spark, [
        event("IrrigationDecisionCalculated", {"zoneId": "z", "decision": "START_IRRIGATION"}, "d1",
              "2026-06-22T06:00:00Z", "c1"),
        event("IrrigationStarted", {"zoneId": "z", "cycleId": "y1", "startedAt": "2026-06-22T06:00:05Z"}, "s1",
              "2026-06-22T06:00:05Z", "c1"),
        event("IrrigationFinished", {"zoneId": "z", "cycleId": "y1", "finishedAt": "2026-06-22T06:20:05Z",
                                     "durationSeconds": 1200}, "f1", "2026-06-22T06:20:05Z", "other"),
        event("IrrigationStarted", {"zoneId": "q", "cycleId": "y2", "startedAt": "2026-06-22T07:00:00Z"}, "s2",
              "2026-06-22T07:00:00Z", "c2"),
        event("IrrigationFinished", {"zoneId": "q", "cycleId": "ghost", "finishedAt": "2026-06-22T07:00:00Z",
                                     "durationSeconds": 5}, "f2", "2026-06-22T07:00:00Z", "c3")])
    cycles = {r.cycle_id: r for r in L.irrigation_cycles(evs).collect()}
    assert set(cycles) == {"y1", "y2"}
    assert cycles["y1"].duration_seconds == 1200 and cycles["y1"].reported_duration_seconds == 1200
    assert cycles["y2"].is_open and cycles["y2"].finished_at is None
    minutes = {r.zone_id: r for r in L.irrigation_minutes_by_zone(L.irrigation_cycles(evs)).collect()}
    assert (minutes["z"].closed_cycles, minutes["z"].total_seconds, minutes["q"].open_cycles) == (1, 1200, 1)
    trace = {r.correlation_id: r for r in L.correlation_trace(evs).collect()}
    assert trace["c1"].outcome == "STARTED" and trace["c1"].cycle_id == "y1"
    assert trace["c1"].finished_at == datetime(2026, 6, 22, 6, 20, 5)
    assert trace["c1"].decision == "START_IRRIGATION" and trace["c1"].decision_events == 1
    assert trace["c2"].decision is None and trace["c3"].finished_events == 1


def test_outcome_reasons_by_zone(spark):
    evs = events(spark, [
        event("IrrigationStarted", {"zoneId": "z", "cycleId": "y"}, "a"),
        event("IrrigationRejected", {"zoneId": "z", "reason": "ZONE_UNDER_MAINTENANCE"}, "b"),
        event("IrrigationRejected", {"zoneId": "z", "reason": "SOMETHING_ELSE"}, "c"),
        event("IrrigationRejected", {"zoneId": "z"}, "d")])
    r = L.outcome_reasons_by_zone(evs).filter(F.col("zone_id") == "z").first()
    assert (r.started, r.rejected_maintenance, r.rejected_volume, r.rejected_other) == (1, 1, 0, 2)
    assert r.rejection_share == 0.75


def test_approval_latency_by_zone(spark):
    evs = events(spark, [
        event("IrrigationDecisionCalculated", {"zoneId": "z"}, "d1", "2026-06-22T06:00:00Z", "c1"),
        event("IrrigationStarted", {"zoneId": "z", "cycleId": "y"}, "s1", "2026-06-22T06:00:04Z", "c1"),
        event("IrrigationStarted", {"zoneId": "z", "cycleId": "y2"}, "s9", "2026-06-22T06:00:09Z", "c1"),
        event("IrrigationDecisionCalculated", {"zoneId": "z"}, "d2", "2026-06-22T07:00:00Z", "c2"),
        event("IrrigationRejected", {"zoneId": "z", "reason": "R"}, "r2", "2026-06-22T07:00:10Z", "c2"),
        event("IrrigationDecisionCalculated", {"zoneId": "q"}, "d3", "2026-06-22T08:00:00Z", "c3")])
    row = L.approval_latency_by_zone(evs).filter(F.col("zone_id") == "z").first()
    assert (row.requests, row.started, row.max_latency_seconds) == (2, 1, 10.0)
    assert row.p50_latency_seconds in (4.0, 10.0)
    assert L.approval_latency_by_zone(evs).filter(F.col("zone_id") == "q").count() == 0
