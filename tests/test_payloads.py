"""Payloads against their contracts; all payloads are made up for the tests."""

import json
from datetime import datetime

from furrow.operators import payloads as P

STARTED = {"zoneId": "z", "cycleId": "c", "startedAt": "2026-06-22T07:00:00+01:00"}
DECISION = {"zoneId": "", "decision": "SKIP_IRRIGATION", "windowStart": "2026-06-22T07:00:00Z", "windowEnd": "2026-06-22T07:05:00Z",
            "averageSoilMoisturePercent": 31, "rainProbabilityPercent": 0, "confidenceScore": 0.9, "modelVersion": "v1"}
CASES = [
    ("IrrigationStarted", STARTED, {}),
    ("IrrigationStarted", {**STARTED, "startedAt": "2026-06-22"}, {"startedAt": "INVALID"}),
    ("IrrigationStarted", {**STARTED, "startedAt": None, "extra": None}, {"startedAt": "MISSING", "extra": "UNEXPECTED"}),
    ("IrrigationStarted", {"zone_id": "z", "cycleId": 7, "startedAt": "2026-06-22T07:00:00Z"},
     {"zoneId": "MISSING", "zone_id": "UNEXPECTED", "cycleId": "INVALID"}),
    ("IrrigationStarted", {}, {"zoneId": "MISSING", "cycleId": "MISSING", "startedAt": "MISSING"}),
    ("IrrigationDecisionCalculated", DECISION, {}),
    ("IrrigationDecisionCalculated", {**DECISION, "decision": "skip_irrigation", "confidenceScore": "0.9", "ZoneId": "z"},
     {"decision": "INVALID", "confidenceScore": "INVALID", "ZoneId": "UNEXPECTED"}),
    ("ZoneRegistered", {"zoneId": "z", "name": "n", "hectares": "2", "cropType": "", "soilType": {}},
     {"hectares": "INVALID", "soilType": "INVALID"}),
    ("SlaBreached", {}, {}),
    ("irrigationStarted", {}, {}),
]


def checked(spark):
    rows = [("t", 0, i, None, f"e{i}", event_type, 1, "", "", json.dumps(payload)) for i, (event_type, payload, _) in enumerate(CASES)]
    rows += [("t", 0, 90, None, "e", "IrrigationStarted", 2, "", "", "{}"), ("t", 0, 91, "MISSING_FIELD", *[None] * 6)]
    return P.payload_issues(spark.createDataFrame(
        rows, "topic string, partition int, offset long, reason string, event_id string, event_type string, event_version int, "
              "occurred_at string, correlation_id string, payload string"))


def test_payload_issues(spark):
    found = [(r.offset, i.field, i.issue) for r in checked(spark).collect() for i in r.issues]
    want = [(i, field, issue) for i, (_, _, issues) in enumerate(CASES) for field, issue in issues.items()]
    assert sorted(found) == sorted(want)


def test_typed_events(spark):
    started = P.typed_events(checked(spark), "IrrigationStarted").collect()
    assert [(r.offset, r.zone_id, r.cycle_id, r.started_at) for r in started] == [(0, "z", "c", datetime(2026, 6, 22, 6))]
    decided = P.typed_events(checked(spark), "IrrigationDecisionCalculated").first()
    assert (decided.zone_id, decided.average_soil_moisture_percent, decided.window_end) == ("", 31.0, datetime(2026, 6, 22, 7, 5))
