"""The archive of readings, against plain loops over rows made up for the tests."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import fmean

import pytest

from furrow.operators import history as H
from furrow.operators import readings as R
from furrow.plans import history as jobs
from furrow.plans import inputs as I
from furrow.sources import tables as T

SINCE = datetime(2026, 6, 22, 6)
VALUES = "sensor_id string, zone_id string, soil_moisture_percent double, soil_temperature_celsius double, measured_at timestamp"


def made_up_readings(rng, n, start, hours):
    return [(i, rng.choice(["s", "S", "s "]), rng.choice(["a", "A", "b"]), rng.choice([None, 30.0, 31.0, 35.5]),
             rng.choice([None, 20.0, 21.0, 22.5]), start + timedelta(minutes=rng.randrange(hours * 60))) for i in range(n)]


@pytest.mark.parametrize("seed", [1, 2])
def test_merge_readings(spark, seed):
    rng = random.Random(seed)
    old = made_up_readings(rng, 300, SINCE - timedelta(hours=1), 2)
    new = [(*r[:5], r[5] + timedelta(microseconds=rng.choice([0, 999_999]))) for r in made_up_readings(rng, 300, SINCE, 1)]
    copies, named = Counter(), defaultdict(list)
    for source, rows in (("HISTORY", old), ("SHIFT", new)):
        for i, *values, when in rows:
            reading = (*values, when.replace(microsecond=0))
            copies[reading] += 1
            named[reading].append((source, i))
    want = {(*min(ids), *r, r[-1].date(), copies[r]) for r, ids in named.items()}
    found = H.merge_readings(spark.createDataFrame(old, f"reading_id long, {VALUES}"),
                             spark.createDataFrame(new, f"post_id long, {VALUES}")).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_archive_keeps_every_reading_once(spark, data_dir, out_dir):
    tables = f"{data_dir}/sf0.001"
    first = {tuple(r) for r in jobs.run_extend_reading_archive(spark, tables, out_dir).collect()}
    again = [tuple(r) for r in jobs.run_extend_reading_archive(spark, tables, out_dir).collect()]
    assert len(again) == len(first) and set(again) == first
    rows = T.reading_history(spark, tables).count() + I.accepted(spark, tables).count()
    assert sum(r[-1] for r in again) == rows


@pytest.mark.parametrize("seed", [1, 2])
def test_zone_heat_watch(spark, seed):
    rng = random.Random(seed)
    old = made_up_readings(rng, 1500, SINCE - timedelta(days=5), 5 * 24 + 3)
    new = made_up_readings(rng, 60, SINCE - timedelta(hours=2), 30) + [(99, "s", "never seen", 1.0, None, SINCE)]

    def hourly(rows):
        found = defaultdict(list)
        for _, _, zone, moisture, temperature, when in rows:
            found[zone, when.replace(minute=0)].append((temperature, moisture))
        return found

    def mean(values):
        known = [v for v in values if v is not None]
        return fmean(known) if known else None

    usual, want = hourly(r for r in old if r[5] < SINCE), {}
    for (zone, hour), rows in hourly(r for r in new if r[5] >= SINCE).items():
        same = [v for (z, h), v in usual.items() if z == zone and h.hour == hour.hour and h.date() < hour.date()]
        row = []
        for side, sign in ((0, 1), (1, -1)):
            own, days = mean(r[side] for r in rows), [m for v in same if (m := mean(r[side] for r in v)) is not None]
            beyond = sum(sign * (own - d) > 1e-6 for d in days) if own is not None else 0
            row += [own, mean(days), len(days), beyond]
        want[zone, hour] = [None if v is None else pytest.approx(v) for v in row]
    found = H.zone_heat_watch(spark.createDataFrame(old, f"reading_id long, {VALUES}"),
                              spark.createDataFrame(new, f"post_id long, {VALUES}"), SINCE).collect()
    assert len(found) == len(want) and {(r[0], r[1]): list(r[2:]) for r in found} == want


def test_readings_as_sent(spark):
    """Made-up bodies: what is missing stays null, and decides nothing about acceptance."""
    start = '{"sensorId": "s", "zoneId": "z", "measuredAt": "2026-06-22T07:00:00Z"'
    bodies = [start + end for end in ("}", ', "soilMoisturePercent": null, "soilTemperatureCelsius": 0}', ', "soilMoisturePercent": 101}',
                                      ', "SoilMoisturePercent": 5, "soilTemperatureCelsius": 9}', ', "soilMoisturePercent": "5"}')]
    posts = spark.createDataFrame(list(enumerate([*bodies, "null", None, ""])), "post_id long, body string")
    sent = R.accepted_posts(posts, as_sent=True).select("post_id", "soil_moisture_percent", "soil_temperature_celsius")
    assert sorted(map(tuple, sent.collect())) == [(0, None, None), (1, None, 0.0), (3, None, 9.0)]
    assert sorted(r[0] for r in R.accepted_posts(posts).select("post_id").collect()) == [0, 1, 3]
