"""Reading reports against plain loops over posts made up for the tests."""

import json
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from furrow.operators import readings as R
from furrow.operators import reports as RP
from furrow.operators import windows as W

T0 = datetime(2026, 6, 22, 6, 0)


def hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


@pytest.fixture(scope="module")
def rows():
    """(post, arrival, measurement, sensor, zone, moisture); moisture over 100 is rejected."""
    rng = random.Random(2)
    return [(i, T0 + timedelta(seconds=(m := rng.randrange(9000)) + rng.choice([-60, 0, 5, 600, 601, 4000])), T0 + timedelta(seconds=m),
             f"s{rng.randrange(12)}", rng.choice(["a", "a", "b"]), float(rng.choice([5, 20, 40, 77, 101]))) for i in range(400)]


@pytest.fixture(scope="module")
def validated(spark, rows):
    posts = [(i, arrived, json.dumps({"sensorId": s, "zoneId": z, "soilMoisturePercent": m, "soilTemperatureCelsius": 20,
                                      "measuredAt": f"{measured:%Y-%m-%dT%H:%M:%SZ}"})) for i, arrived, measured, s, z, m in rows]
    return R.validate_posts(spark.createDataFrame(posts, "post_id long, received_at timestamp, body string")).cache()


def grouped(rows, key):
    groups = defaultdict(list)
    for row in rows:
        if row[5] <= 100:
            groups[key(row)].append(row)
    return groups


def lag(row):
    return (row[1] - row[2]).total_seconds()


def test_late_reading_counts(validated, rows):
    want = {(z, len(g), sum(lag(r) > 600 for r in g), sum(lag(r) < 0 for r in g), max(map(lag, g)))
            for z, g in grouped(rows, lambda r: r[4]).items()}
    assert {tuple(r) for r in RP.late_reading_counts(R.accepted_readings(validated)).collect()} == want


def test_zone_hourly_moisture(validated, rows):
    found = {(r[0], r[1]): r for r in RP.zone_hourly_moisture(R.accepted_readings(validated)).collect()}
    want = grouped(rows, lambda r: (r[4], hour(r[2])))
    assert found.keys() == want.keys()
    for key, group in want.items():
        values = [r[5] for r in group]
        assert tuple(found[key])[2:] == pytest.approx((len(group), len({r[3] for r in group}), sum(values) / len(values), min(values), max(values), 20))


def test_sensor_health(validated, rows):
    good = grouped(rows, lambda r: r[3])
    want = {(s, sum(r[3] == s for r in rows), len(g), sum(r[3] == s for r in rows) - len(g), min(r[1] for r in g), max(r[1] for r in g),
             len({r[4] for r in g})) for s, g in good.items()}
    assert {tuple(r) for r in RP.sensor_health(validated).collect()} == want


def test_silent_sensors(validated, rows):
    now = T0 + timedelta(seconds=7000)
    last = {s: max((r[1], r[0], r[4]) for r in g if r[1] <= now) for s, g in grouped(rows, lambda r: r[3]).items()}
    want = {(s, t, z, int((now - t).total_seconds())) for s, (t, _, z) in last.items() if now - t > timedelta(seconds=300)}
    assert want and {tuple(r) for r in RP.silent_sensors(R.accepted_readings(validated), now, 300).collect()} == want


def test_approximate_reports(validated, rows):
    """With fewer rows than the accuracy, percentiles are rows of the group at the exact rank."""
    accepted = R.accepted_readings(validated)

    def at(values, *shares):
        return tuple(sorted(values)[max(-(-len(values) * s // 100), 1) - 1] for s in shares)

    want = {(z, T0.date(), len(g), *at([r[5] for r in g], 10, 50, 90)) for z, g in grouped(rows, lambda r: r[4]).items()}
    assert {tuple(r) for r in RP.approx_moisture_quantiles(accepted).collect()} == want
    want = {(h, len(g), *at(list(map(lag, g)), 50, 95, 99), max(map(lag, g)), sum(lag(r) < 0 for r in g))
            for h, g in grouped(rows, lambda r: hour(r[1])).items()}
    assert {tuple(r) for r in RP.approx_ingest_lag_quantiles(accepted).collect()} == want
    want = {(*key, len({r[3] for r in g}), len(g)) for key, g in grouped(rows, lambda r: (r[4], hour(r[1]))).items()}
    assert {tuple(r) for r in RP.approx_sensors_per_zone_hour(accepted).collect()} == want


def test_zone_snapshot(spark, validated, rows):
    now = T0 + timedelta(seconds=3600)
    forecasts = spark.createDataFrame([("a", T0, 1, 30), ("a", now, 2, 70), ("a", now + timedelta(seconds=1), 3, 99)],
                                      "zone_id string, occurred_at timestamp, response_id long, rain_probability_percent int") \
        .selectExpr("*", "20.0D AS forecast_temperature_celsius", "12 AS forecast_window_hours")
    want = {}
    for zone, group in grouped(rows, lambda r: r[4]).items():
        inside = [r[5] for r in group if now - timedelta(seconds=300) <= r[1] <= now]
        if inside:
            want[zone] = (pytest.approx(sum(inside) / len(inside)), len(inside), 70 if zone == "a" else 0)
    assert {r[0]: tuple(r)[1:] for r in W.zone_snapshot(R.accepted_readings(validated), forecasts, now).collect()} == want
