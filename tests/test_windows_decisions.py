"""Windows, the as-of forecast, the decision rule and approvals on rows built here."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from furrow.operators import approvals as A
from furrow.operators import decisions as D
from furrow.operators import forecasts as FC
from furrow.operators import windows as W

NOW = datetime(2026, 6, 23, 14, 30)
READING = "zone_id string, received_at timestamp, soil_moisture_percent double"
FORECAST = "zone_id string, occurred_at timestamp, response_id long, rain_probability_percent int"


def readings(spark, rows):
    return spark.createDataFrame(rows, READING)


def at(minutes=0, micros=0):
    return NOW + timedelta(minutes=minutes, microseconds=micros)


def window_at(spark, rows, tick=NOW):
    w = W.zone_moisture_windows(readings(spark, rows))
    return {r.zone_id: r for r in w.filter(F.col("tick") == F.lit(tick)).collect()}


def test_empty_window_gives_no_row(spark):
    assert window_at(spark, [("z", at(-10), 30.0)]) == {}


def test_mean_over_window(spark):
    got = window_at(spark, [("z", at(-4), 30.0), ("z", at(-1), 40.0)])
    assert got["z"].avg_soil_moisture_percent == 35.0 and got["z"].reading_count == 2


def test_old_reading_is_excluded(spark):
    assert window_at(spark, [("z", at(-10), 90.0), ("z", at(-1), 30.0)])["z"].avg_soil_moisture_percent == 30.0


def test_window_is_closed_at_both_ends(spark):
    got = window_at(spark, [("z", at(-5), 10.0), ("y", at(-5, -1), 10.0), ("x", at(0), 20.0)])
    assert set(got) == {"z", "x"}


def test_boundary_reading_counts_in_six_windows(spark):
    w = W.zone_moisture_windows(readings(spark, [("z", at(0), 10.0), ("y", at(0, 1), 10.0)]))
    counts = {r.zone_id: r.c for r in w.groupBy("zone_id").agg(F.count("*").alias("c")).collect()}
    assert counts == {"z": 6, "y": 5}


def test_zones_are_separate(spark):
    got = window_at(spark, [("a", at(-1), 10.0), ("b", at(-1), 90.0)])
    assert got["a"].avg_soil_moisture_percent == 10.0 and got["b"].avg_soil_moisture_percent == 90.0


def test_exact_mean_at_threshold(spark):
    # Three values whose floating-point sum is not exactly 105.
    got = window_at(spark, [("z", at(-1), 34.9), ("z", at(-2), 35.1), ("z", at(-3), 35.0)])
    assert got["z"].avg_soil_moisture_percent == 35.0


def asof(spark, forecasts):
    w = W.zone_moisture_windows(readings(spark, [("z", at(0), 30.0)])).filter(F.col("tick") == F.lit(NOW))
    return W.forecast_asof_join(w, spark.createDataFrame(forecasts, FORECAST)).first()


def test_forecast_or_zero(spark):
    assert asof(spark, [("z", at(-1), 1, 80)]).rain_probability_percent == 80
    row = asof(spark, [("other", at(-1), 1, 80)])
    assert row.rain_probability_percent == 0 and row.has_forecast is False


def test_latest_forecast_wins_and_never_expires(spark):
    assert asof(spark, [("z", at(-30), 1, 10), ("z", at(-20), 2, 90)]).rain_probability_percent == 90
    assert asof(spark, [("z", at(-3 * 24 * 60), 1, 55)]).rain_probability_percent == 55
    assert asof(spark, [("z", at(-1), 1, 20), ("z", at(1), 2, 99)]).rain_probability_percent == 20
    assert asof(spark, [("z", at(0), 1, 20), ("z", at(0), 2, 70)]).rain_probability_percent == 70


@pytest.mark.parametrize("moisture,rain,decision,confidence", [
    (40.0, 5, "SKIP_IRRIGATION", 0.9), (20.0, 85, "SKIP_IRRIGATION", 0.7), (20.0, 10, "START_IRRIGATION", 0.8),
    (35.0, 60, "SKIP_IRRIGATION", 0.9), (34.99, 60, "SKIP_IRRIGATION", 0.7), (34.99, 59, "START_IRRIGATION", 0.8)])
def test_decision_rule(spark, moisture, rain, decision, confidence):
    df = spark.createDataFrame([("z", NOW, moisture, rain)],
                               "zone_id string, tick timestamp, avg_soil_moisture_percent double, "
                               "rain_probability_percent int")
    row = D.decide_irrigation(df).first()
    assert (row.decision, row.confidence_score) == (decision, confidence)


def test_decision_event_contract(spark):
    df = spark.createDataFrame([("zone-042", NOW, 31.2, 80), ("zone-043", NOW, 31.2, 80)],
                               "zone_id string, tick timestamp, avg_soil_moisture_percent double, "
                               "rain_probability_percent int")
    rows = D.decision_events(D.decide_irrigation(df)).collect()
    assert rows[0].window_start == "2026-06-23T14:25:00Z" and rows[0].window_end == "2026-06-23T14:30:00Z"
    assert rows[0].value.startswith('{"eventId":"' + rows[0].event_id + '","eventType":"IrrigationDecisionCalculated",'
                                    '"eventVersion":1,"occurredAt":"2026-06-23T14:30:00Z",'
                                    '"producer":"irrigation-prediction","correlationId":"')
    assert '"payload":{"zoneId":"zone-042","decision":"SKIP_IRRIGATION","windowStart"' in rows[0].value
    assert len({r.event_id for r in rows}) == 2 and len({r.correlation_id for r in rows}) == 2


@pytest.mark.parametrize("temps,rain,hours,expected", [
    ([20, 21, 22, 23], [10, 80, 30, 5], 4, (None, 80, 21.5, 4)),
    ([20, 24], [10, 10], 2, (None, 10, 22.0, 2)),
    ([10, 30], [0, 100], 12, (None, 100, 20.0, 2)),
    ([10, 30], [5, 90], 1, (None, 5, 10.0, 1)),
    ([10, 30], [5, 90], 0, (None, 90, 20.0, 2)),
    ([10, 30], [5], 2, ("SHORT_RAIN", None, None, None)),
    ([10, None], [None, 7], 2, (None, 7, 5.0, 2)),
])
def test_forecast_summary(spark, temps, rain, hours, expected):
    import json
    body = json.dumps({"hourly": {"time": [], "temperature_2m": temps, "precipitation_probability": rain}})
    df = spark.createDataFrame([(1, "z", NOW, 200, body)],
                               "response_id long, zone_id string, fetched_at timestamp, status int, body string")
    r = FC.forecast_summary(FC.decode_forecasts(df), hours).first()
    assert (r.reason, r.rain_probability_percent, r.forecast_temperature_celsius, r.forecast_window_hours) == expected


@pytest.mark.parametrize("status,body,reason", [
    (500, '{"error":true}', "HTTP_STATUS"),
    (200, '{"hourly":{"temperature_2m":[],"precipitation_probability":[]}}', "EMPTY"),
    (200, '{"hourly":{"temperature_2m":[1.0]}}', "EMPTY"),
    (200, '{"hourly":{"temperature_2m":[1.0', "MALFORMED"),
    (200, None, "MALFORMED"),
    (200, '{"hourly":{"temperature_2m":["x"],"precipitation_probability":[1]}}', "MALFORMED"),
])
def test_failed_replies(spark, status, body, reason):
    df = spark.createDataFrame([(1, "z", NOW, status, body)],
                               "response_id long, zone_id string, fetched_at timestamp, status int, body string")
    assert FC.decode_forecasts(df).first().reason == reason


def test_failed_zone_does_not_affect_others(spark):
    ok = '{"hourly":{"temperature_2m":[10.0],"precipitation_probability":[5]}}'
    df = spark.createDataFrame([(1, "a", NOW, 500, None), (2, "b", NOW, 200, ok)],
                               "response_id long, zone_id string, fetched_at timestamp, status int, body string")
    zones = spark.createDataFrame([("a", False, True), ("b", False, True)],
                                  "zone_id string, is_under_maintenance boolean, has_sufficient_volume boolean")
    events = FC.zone_forecast_events(FC.forecast_summary(FC.decode_forecasts(df)), zones).collect()
    assert [e.zone_id for e in events] == ["b"]


def test_approval_rules(spark):
    # Decision messages made up for the test.
    def msg(zone, decision):
        return ('{"eventId":"e","eventType":"IrrigationDecisionCalculated","eventVersion":1,'
                '"occurredAt":"2026-06-23T14:30:00Z","producer":"irrigation-prediction","correlationId":"c-' + zone +
                '","payload":{"zoneId":"' + zone + '","decision":"' + decision + '","windowStart":"a",'
                '"windowEnd":"b","averageSoilMoisturePercent":20.0,"rainProbabilityPercent":10,'
                '"confidenceScore":0.8,"modelVersion":"v1"}}')
    recs = spark.createDataFrame(
        [("t", 0, i, NOW, m) for i, m in enumerate([msg("ok", "START_IRRIGATION"), msg("maint", "START_IRRIGATION"),
                                                      msg("dry", "START_IRRIGATION"), msg("both", "START_IRRIGATION"),
                                                      msg("ok", "SKIP_IRRIGATION"), msg("ghost", "START_IRRIGATION"),
                                                      msg("ok", "START_IRRIGATION"), "not json"])],
        "topic string, partition int, offset long, record_time timestamp, value_text string")
    zones = spark.createDataFrame([("ok", False, True), ("maint", True, True), ("dry", False, False),
                                   ("both", True, False)],
                                  "zone_id string, is_under_maintenance boolean, has_sufficient_volume boolean")
    reqs = A.actionable_decisions(recs)
    out = {r.offset: r for r in A.outcome_events(A.evaluate_zone_rules(A.zone_lookup_join(reqs, zones)),
                                                 ["topic", "partition", "offset"], "record_time").collect()}
    assert sorted(out) == [0, 1, 2, 3, 6]
    assert out[0].event_type == "IrrigationStarted" and out[0].correlation_id == "c-ok"
    assert out[1].reason == "ZONE_UNDER_MAINTENANCE" and out[3].reason == "ZONE_UNDER_MAINTENANCE"
    assert out[2].reason == "RESERVOIR_INSUFFICIENT_VOLUME" and out[2].cycle_id is None
    assert out[0].cycle_id != out[6].cycle_id
    assert [r.zone_id for r in A.unknown_zone_decisions(reqs, zones).collect()] == ["ghost"]


@pytest.mark.parametrize("size,slide", [(300, 60), (150, 60), (3600, 900)])
def test_windows_match_brute_force(spark, size, slide):
    # Random readings made up for the test; zone "hot" holds most of them, and some
    # land exactly on slide boundaries.
    import random
    rng = random.Random(size * 7 + slide)
    base = datetime(2026, 6, 22, 6, 0)
    rows = []
    for i in range(600):
        zone = "hot" if rng.random() < 0.6 else f"z{rng.randint(1, 5)}"
        secs = rng.randint(0, 3 * 3600)
        micros = 0 if rng.random() < 0.2 else rng.randint(0, 999_999)
        rows.append((zone, base + timedelta(seconds=secs, microseconds=micros), round(rng.uniform(0, 100), 1)))
    got = {(r.zone_id, r.tick): (r.avg_soil_moisture_percent, r.reading_count)
           for r in W.zone_moisture_windows(readings(spark, rows), size_seconds=size, slide_seconds=slide).collect()}
    expected = {}
    epoch = datetime(1970, 1, 1)
    for zone, ts, m in rows:
        t_us = (ts - epoch) // timedelta(microseconds=1)
        first = -(-t_us // (slide * 1_000_000)) * slide * 1_000_000
        tick = first
        while tick - size * 1_000_000 <= t_us:
            expected.setdefault((zone, epoch + timedelta(microseconds=tick)), []).append(m)
            tick += slide * 1_000_000
    assert set(got) == set(expected)
    for key, values in expected.items():
        avg, n = got[key]
        assert n == len(values) and abs(avg - sum(values) / len(values)) < 1e-9


def test_asof_join_matches_brute_force(spark):
    # Random windows and forecasts made up for the test, with equal forecast times.
    import random
    rng = random.Random(11)
    base = datetime(2026, 6, 22, 6, 0)
    windows = [(z, base + timedelta(minutes=m), 30.0, 1) for z in ("a", "b", "c") for m in range(0, 180, 3)]
    forecasts = []
    for rid in range(120):
        z = rng.choice(["a", "b", "d"])
        t = base + timedelta(minutes=rng.choice([rng.randint(-30, 200), 60, 90]))
        forecasts.append((z, t, rid, rng.randint(0, 100)))
    wdf = spark.createDataFrame(windows, "zone_id string, tick timestamp, avg_soil_moisture_percent double, "
                                         "reading_count long")
    fdf = spark.createDataFrame(forecasts, FORECAST)
    got = {(r.zone_id, r.tick): (r.rain_probability_percent, r.has_forecast)
           for r in W.forecast_asof_join(wdf, fdf).collect()}
    for z, tick, _, _ in windows:
        known = [f for f in forecasts if f[0] == z and f[1] <= tick]
        best = max(known, key=lambda f: (f[1], f[2])) if known else None
        assert got[(z, tick)] == ((best[3], True) if best else (0, False))
