"""Jobs on intervals and arbitrary windows, against plain loops over rows made up for the tests."""

import json
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from furrow.operators import decisions as D
from furrow.operators import watering as WT
from furrow.operators import windows as W

T0 = datetime(2026, 6, 22, 6, 0)
CYCLES = "cycle_id int, zone_id string, started_at timestamp, finished_at timestamp"


def at(seconds):
    return T0 + timedelta(seconds=seconds)


def made_up_cycles(seed, n=60, hours=30):
    rng, rows = random.Random(seed), []
    for i in range(n):
        start = rng.randrange(hours * 3600) + rng.choice([0, 0.5])
        rows.append((i, rng.choice(["a", "a", "a", "b", "c"]), at(start), at(start + rng.choice([0, 60, 1800, 3600, 9000]))))
    return rows + [(100, "", at(0), at(60)), (101, None, at(0), at(60)), (102, "a", None, at(60)), (103, "a", at(60), None),
                   (104, "b", at(500), at(100)), (105, "A", at(7200), at(7260)), (106, "A", at(7260), at(7320))]


def spells(rows):
    """Closed intervals that overlap or touch, taken together one after the other."""
    found = defaultdict(list)
    for _, zone, start, end in sorted((r for r in rows if r[1] and r[2] and r[3] and r[3] >= r[2]), key=lambda r: r[2]):
        if found[zone] and start <= found[zone][-1][1]:
            last = found[zone][-1]
            last[1], last[2] = max(last[1], end), last[2] + 1
        else:
            found[zone].append([start, end, 1])
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_pump_load_by_hour(spark, seed):
    rows = made_up_cycles(seed)
    watered = [(z, s, e) for z, own in spells(rows).items() for s, e, _ in own if e > s]
    want, hour, last = [], min(s for _, s, _ in watered), max(e for _, _, e in watered)
    hour = hour.replace(minute=0, second=0, microsecond=0)
    while hour < last:
        end = hour + timedelta(hours=1)
        inside = [(z, max(s, hour), min(e, end)) for z, s, e in watered if s < end and e > hour]
        counts = [(-sum(s <= t < e for _, s, e in inside), t) for t in [hour, *(s for _, s, _ in inside)]]
        most, when = min(counts)
        want.append((hour, sum((e - s).total_seconds() for _, s, e in inside), len({z for z, _, _ in inside}), -most, when))
        hour = end
    found = WT.pump_load_by_hour(WT.watering_spells(spark.createDataFrame(rows, CYCLES)))
    assert sorted(tuple(r) for r in found.collect()) == want


def test_pump_load_without_cycles(spark):
    assert not WT.pump_load_by_hour(WT.watering_spells(spark.createDataFrame([], CYCLES))).collect()


@pytest.mark.parametrize("seed", [1, 2])
def test_irrigation_response(spark, seed):
    rows, rng = made_up_cycles(seed), random.Random(seed)
    readings = [(rng.choice("aabcd"), at(rng.randrange(32 * 3600)), float(rng.randrange(100))) for _ in range(2000)]
    readings += [(z, t + timedelta(seconds=d), 50.0) for z, own in spells(rows).items() for s in own for t in s[:2]
                 for d in (-1800, 0, 1800)] + [("a", None, 1.0)]

    def mean(values):
        return sum(values) / len(values) if values else None

    want, half = {}, timedelta(seconds=1800)
    for zone, own in spells(rows).items():
        for start, end, cycles in own:
            before = [m for z, t, m in readings if z == zone and t and start - half <= t < start]
            after = [m for z, t, m in readings if z == zone and t and end < t <= end + half]
            want[zone, start] = (end, cycles, len(before), len(after), mean(before), mean(after))
    found = WT.irrigation_response(WT.watering_spells(spark.createDataFrame(rows, CYCLES)), spark.createDataFrame(
        readings, "zone_id string, measured_at timestamp, soil_moisture_percent double")).collect()
    assert len(found) == len(want)
    for r in found:
        end, cycles, n_before, n_after, before, after = want[r["zone_id"], r["started_at"]]
        assert (r["finished_at"], r["cycles"], r["readings_before"], r["readings_after"]) == (end, cycles, n_before, n_after)
        assert r["avg_before"] == pytest.approx(before) and r["avg_after"] == pytest.approx(after)


def test_zone_blind_spells(spark):
    rng = random.Random(4)
    readings = [(z, at(rng.randrange(20_000) * (1 if z == "a" else .5))) for z in "aabx" for _ in range(15)]
    readings += [("x", at(-600)), ("x", at(21_000.5)), ("A", at(60))]
    zones = ["a", "b", "silent"]
    ticks = {z: set() for z in [*zones, "x", "A"]}
    for zone, t in readings:
        first = (t - T0).total_seconds()
        ticks[zone] |= {m for m in range(-60, 500) if first <= 60 * m <= first + 300}
    low, high = min(min(t) for t in ticks.values() if t), max(max(t) for t in ticks.values() if t)
    want = set()
    for zone in zones:
        blind = [m for m in range(low, high + 1) if m not in ticks[zone]]
        for m in blind:
            if m - 1 not in blind:
                last = next(k for k in range(m, high + 2) if k not in blind) - 1
                before = max((t for z, t in readings if z == zone and t < at(60 * m)), default=None)
                want.add((zone, at(60 * m), at(60 * last), last - m + 1, before, last == high))
    table = spark.createDataFrame(readings, "zone_id string, received_at timestamp")
    found = W.zone_blind_spells(W.covered_runs(table), spark.createDataFrame([(z,) for z in zones], "zone_id string"))
    assert {tuple(r) for r in found.collect()} == want and ("silent", at(60 * low), at(60 * high), high - low + 1, None, True) in want
    nothing = W.zone_blind_spells(W.covered_runs(table.limit(0)), table.select("zone_id").distinct())
    assert not nothing.collect()


def test_reconcile_decisions(spark):
    rng = random.Random(6)
    readings = [(rng.choice("ab"), at(rng.randrange(9000) + .25), float(rng.randrange(70))) for _ in range(400)]
    readings += [("a", at(1000), 10.0), ("a", at(1000), 10.0), ("a", at(1300.5), 10.0)]
    forecasts = [("a", at(t), 0, t, rng.choice([10, 90])) for t in range(500, 9000, 700)] + [("a", at(500), 1, 0, 61)]
    published = [(f"e{i}", rng.choice("abc"), s := rng.randrange(8000), s + rng.choice([0, 7, 300, 5000]), rng.choice(
        ["START_IRRIGATION", "SKIP_IRRIGATION", "skip_irrigation", None])) for i in range(60)]
    published += [("edge", "a", 1000, 1300.5, "START_IRRIGATION"), ("turned", "a", 3000, 1000, "START_IRRIGATION")]
    found = D.reconcile_decisions(
        spark.createDataFrame([(e, z, at(s), at(t), d, 1.0) for e, z, s, t, d in published], "event_id string, zone_id string, "
                              "window_start timestamp, window_end timestamp, published_decision string, published_avg double"),
        spark.createDataFrame(readings, "zone_id string, received_at timestamp, soil_moisture_percent double"),
        spark.createDataFrame(forecasts, "zone_id string, received_at timestamp, partition int, offset long, "
                              "rain_probability_percent int")).collect()
    rows = {r["event_id"]: r for r in found}
    assert len(rows) == len(found) == len(published)
    for event_id, zone, start, end, decision in published:
        inside = [m for z, t, m in readings if z == zone and at(start) <= t <= at(end)]
        rain = max(((t, p, o, r) for z, t, p, o, r in forecasts if z == zone and t <= at(end)), default=(0, 0, 0, 0))[3]
        r = rows[event_id]
        assert (r["reading_count"], r["rain_probability_percent"]) == (len(inside), rain)
        if inside:
            mean = sum(inside) / len(inside)
            computed = "SKIP_IRRIGATION" if mean >= 35 or rain >= 60 else "START_IRRIGATION"
            assert r["computed_avg"] == pytest.approx(mean) and r["computed_decision"] == computed
            assert r["status"] == ("MATCH" if computed == decision else "DIFFERENT")
        else:
            assert (r["status"], r["computed_avg"], r["computed_decision"]) == ("NO_READINGS", None, None)


def test_published_decisions_without_a_zone_or_window_are_set_aside(spark):
    good = {"zoneId": "z", "windowStart": "2026-06-22T06:00:00Z", "windowEnd": "2026-06-22T06:05:00.5-03:00",
            "decision": "SKIP_IRRIGATION", "averageSoilMoisturePercent": 40}
    cases = {"good": good, "odd": {**good, "decision": 1, "averageSoilMoisturePercent": "40"}, "empty": {**good, "zoneId": ""},
             "number": {**good, "zoneId": 5}, "day": {**good, "windowEnd": "2026-06-22"}, "none": {}}
    rows = {r["event_id"]: r for r in D.published_decisions(spark.createDataFrame(
        [(k, json.dumps(v)) for k, v in cases.items()], "event_id string, payload string")).collect()}
    assert {k: r["reason"] for k, r in rows.items()} == {
        "good": None, "odd": None, "empty": "MISSING_ZONE_ID", "number": "MISSING_ZONE_ID", "day": "INVALID_TIMESTAMP",
        "none": "MISSING_ZONE_ID"}
    assert (rows["good"]["published_decision"], rows["good"]["published_avg"]) == ("SKIP_IRRIGATION", 40.0)
    assert (rows["odd"]["published_decision"], rows["odd"]["published_avg"]) == (None, None)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_irrigation_overrun(spark, seed):
    """Second by second: was the last decision known then to skip?"""
    rng, zones = random.Random(seed), ["a", "b", "A"]
    cycles = [(i, rng.choice(zones), at(s), at(s + rng.choice([0, 50, 4000]))) for i, s in enumerate(rng.sample(range(20000), 12))]
    decided = [(rng.choice(["t", "u"]), 0, i, rng.choice(zones), rng.choice(["SKIP_IRRIGATION", "START_IRRIGATION"]), rng.randrange(0, 24000, 100))
               for i in range(120)]
    decided += [("t", 1, i, c[1], "SKIP_IRRIGATION", int((c[2] - T0).total_seconds())) for i, c in enumerate(cycles[:4])]
    events = [(t, p, o, at(s).isoformat() + "Z", json.dumps({"zoneId": z, "decision": d})) for t, p, o, z, d, s in decided]
    # Made-up events that decide nothing: other spelling, no zone, no readable time, no object.
    events += [("t", 2, 0, at(0).isoformat() + "Z", json.dumps({"zoneId": "a", "decision": "skip_irrigation"})),
               ("t", 2, 1, at(0).isoformat() + "Z", json.dumps({"decision": "SKIP_IRRIGATION"})),
               ("t", 2, 2, "yesterday", json.dumps({"zoneId": "a", "decision": "SKIP_IRRIGATION"})), ("t", 2, 3, "", None)]
    want = set()
    for zone, own in spells(cycles).items():
        for start, end, _ in own:
            first, last = (int((t - T0).total_seconds()) for t in (start, end))
            skipped = []
            for second in range(first, last):
                known = [(s, t, p, o, d) for t, p, o, z, d, s in decided if z == zone and s <= second]
                if known and max(known)[4] == "SKIP_IRRIGATION":
                    skipped.append(second)
            want.add((zone, start, end, float(last - first), float(len(skipped)), at(skipped[0]) if skipped else None))
    decisions = WT.decision_times(spark.createDataFrame(
        events, "topic string, partition int, offset long, occurred_at string, payload string"))
    found = WT.irrigation_overrun(WT.watering_spells(spark.createDataFrame(cycles, CYCLES)), decisions).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
