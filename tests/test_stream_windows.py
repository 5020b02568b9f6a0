"""Windows, decisions and alerts of streams whose input arrives late or split, made up for the tests."""

import json
import random
from datetime import datetime, timedelta

import pytest

from furrow.operators import envelopes as E
from furrow.operators import lifecycle as L
from furrow.operators.windows import zone_moisture_windows
from furrow.sources import tables as T
from furrow.sources.topics import as_records
from furrow.streaming import breaches, measured, topic_decisions
from furrow.streaming.jobs import read_batches

T0 = datetime(2026, 6, 22, 6, 0)
READING = "zone_id string, received_at timestamp, soil_moisture_percent double"


def at(minutes):
    return T0 + timedelta(minutes=minutes)


def envelope(event_type, payload, event_id, occurred="2026-06-22T06:00:00Z"):
    return json.dumps({"eventId": event_id, "eventType": event_type, "eventVersion": 1, "occurredAt": occurred,
                       "producer": "p", "correlationId": "c", "payload": payload}).encode()


def reading(zone, moisture):
    return {"sensorId": "s", "zoneId": zone, "soilMoisturePercent": moisture, "soilTemperatureCelsius": 20,
            "measuredAt": "2026-06-22T06:00:00Z"}


def forecast(zone, rain):
    return {"zoneId": zone, "rainProbabilityPercent": rain, "forecastTemperatureCelsius": 20, "forecastWindowHours": 12, "source": "x"}


def land(spark, folder, i, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/in-{i:03d}")


def test_topic_decisions_wait_for_the_slowest_partition(spark, out_dir):
    fast, slow = ("telemetry.readings.v1", 0), ("weather.forecasts.v1", 1)
    wet = (*fast, 0, at(1), b"s", envelope("SoilReadingRegistered", reading("z", 20), "r0"))
    batches = [
        [wet, (*fast, 1, at(2), b"s", b"{broken"), (*fast, 2, at(30), b"s", envelope("SoilReadingRegistered", reading("z", 30), "r1"))],
        [wet, (*slow, 0, at(3), b"z", envelope("WeatherForecastUpdated", forecast("z", 80), "f0"))],  # a copy, and a late forecast
        [(*slow, 1, at(90), None, None), (*fast, 3, at(90), None, None)],
    ]
    partitions = spark.createDataFrame([fast, slow], "topic string, partition int")

    def run():
        topic_decisions.topic_decisions_stream(spark, f"{out_dir}/in-*", partitions, f"{out_dir}/out",
                                               max_files_per_trigger=1).awaitTermination()
        return {r["tick"]: (r["avg_soil_moisture_percent"], r["reading_count"], r["rain_probability_percent"], r["decision"])
                for r in read_batches(spark, f"{out_dir}/out/decisions").collect()}

    land(spark, out_dir, 0, batches[0], T.TOPIC_LOG)
    assert run() == {}  # the forecasts have not come at all
    land(spark, out_dir, 1, batches[1], T.TOPIC_LOG)
    assert sorted(run()) == [at(1), at(2)]
    land(spark, out_dir, 2, batches[2], T.TOPIC_LOG)
    found = run()
    assert found == run() == {
        **{at(m): (20.0, 1, 80 if m > 2 else 0, "SKIP_IRRIGATION" if m > 2 else "START_IRRIGATION") for m in range(1, 7)},
        **{at(m): (30.0, 1, 80, "SKIP_IRRIGATION") for m in range(30, 36)}}
    aside = read_batches(spark, f"{out_dir}/out/set_aside").collect()
    assert [(r["offset"], r["reason"]) for r in aside] == [(1, "MALFORMED_JSON")]
    events = spark.read.parquet(f"{out_dir}/out/topics/topic=irrigation.decisions.v1")
    assert events.count() == len(found) and json.loads(events.first()["value"])["eventType"] == "IrrigationDecisionCalculated"


@pytest.mark.parametrize("arrives", [0, 3], ids=["in time", "an hour late"])
def test_breaches_are_right_whenever_a_limit_arrives(spark, out_dir, arrives):
    def limit(event_id, low, high, minute):
        return envelope("ZoneSlaLimitsUpdated", {"zoneId": "z", "minSoilMoisturePercent": low, "maxSoilMoisturePercent": high},
                        event_id, at(minute).strftime("%Y-%m-%dT%H:%M:%SZ"))

    def post(i, minute, moisture, zone="z"):
        return (i, at(minute), json.dumps(reading(zone, moisture)))

    posts = [[post(0, 1, 50), post(1, 10, 10)], [post(2, 30, 90)], [post(3, 50, 5), post(4, 65, 50)], [post(5, 90, 50, "other")],
             [post(6, 900, 50, "other")]]
    limits = [[] for _ in posts]
    limits[0] = [("zone.events.v1", 0, 0, at(0), b"z", limit("l0", 20, 80, 0))]
    limits[arrives] = limits[arrives] + [("zone.events.v1", 0, 1, at(arrives * 20), b"z", limit("l1", 7, 40, 11))]
    for i, (p, log) in enumerate(zip(posts, limits)):
        land(spark, f"{out_dir}/posts", i, p, T.READING_POSTS)
        land(spark, f"{out_dir}/log", i, log, T.TOPIC_LOG)
        breaches.sla_breaches_stream(spark, f"{out_dir}/posts/in-*", f"{out_dir}/log/in-*", f"{out_dir}/out",
                                     max_files_per_trigger=1).awaitTermination()
    every = spark.createDataFrame([row for rows in limits for row in rows], T.TOPIC_LOG)
    readings = spark.createDataFrame([(json.loads(b)["zoneId"], t, float(json.loads(b)["soilMoisturePercent"]))
                                      for rows in posts for _, t, b in rows], READING)
    want = L.sla_breaches(zone_moisture_windows(readings), L.zone_sla_limits(L.dedupe_events(E.parse_events(as_records(every)))))
    want = {tuple(r) for r in want.collect()}
    assert len(want) == 4 and {tuple(r) for r in breaches.current_breaches(spark, f"{out_dir}/out").collect()} == want


@pytest.mark.parametrize("batches", [1, 4])
def test_decisions_by_measurement_time(spark, out_dir, batches):
    rng = random.Random(8)
    posts, replies = [], []
    for i in range(300):
        taken = rng.randrange(7200)
        arrives = max(taken + rng.choice([0, 1, 2, 590, 600, 601, 900, 4000, -60]), 0)
        body = {**reading(rng.choice("ab"), rng.randrange(70)), "measuredAt": f"{at(taken / 60):%Y-%m-%dT%H:%M:%SZ}"}
        posts.append((i, at(arrives / 60), json.dumps(body)))
    for i in range(12):
        hourly = {"temperature_2m": [20.0], "precipitation_probability": [rng.choice([10, 90])]}
        replies.append((i, rng.choice("ab"), at(i * 10), 200, json.dumps({"hourly": hourly})))
    zones = spark.createDataFrame([("a",), ("b",)], "zone_id string")
    for i in range(batches):
        low, high = at(i * 200 / batches), at((i + 1) * 200 / batches)
        land(spark, f"{out_dir}/posts", i, [p for p in posts if low <= p[1] < high], T.READING_POSTS)
        land(spark, f"{out_dir}/replies", i, [r for r in replies if low <= r[2] < high], T.WEATHER_RESPONSES)
    land(spark, f"{out_dir}/posts", batches, [(999, at(900), json.dumps(reading("end", 1)))], T.READING_POSTS)
    for _ in range(2):
        measured.measured_decisions_stream(spark, f"{out_dir}/posts/in-*", f"{out_dir}/replies/in-*", zones, f"{out_dir}/out",
                                           max_files_per_trigger=1).awaitTermination()
    found = {(r["zone_id"], r["tick"]): tuple(r)[2:] for r in measured.compared_decisions(spark, f"{out_dir}/out").collect()
             if r["zone_id"] != "end"}

    rows = [(b["zoneId"], datetime.strptime(b["measuredAt"], "%Y-%m-%dT%H:%M:%SZ"), t, b["soilMoisturePercent"])
            for _, t, body in posts for b in [json.loads(body)]]

    def judge(values, rain):
        return None if not values else "SKIP_IRRIGATION" if sum(values) / len(values) >= 35 or rain >= 60 else "START_IRRIGATION"

    want, size, delay = {}, timedelta(minutes=5), timedelta(minutes=10)
    for zone in "ab":
        for tick in map(at, range(300)):
            held = [(arrived > tick + delay, m) for z, t, arrived, m in rows if z == zone and tick - size <= t <= tick]
            arrival = [m for z, _, arrived, m in rows if z == zone and tick - size <= arrived <= tick]
            if held or arrival:
                rain = max(((t, i, json.loads(b)["hourly"]["precipitation_probability"][0]) for i, z, t, _, b in replies
                            if z == zone and t <= tick), default=(0, 0, 0))[2]
                timely = [m for late, m in held if not late]
                want[zone, tick] = (len(timely), len(held) - len(timely), sum(timely) / len(timely) if timely else None, rain,
                                    judge(timely, rain), judge([m for _, m in held], rain), judge(arrival, rain))
    assert found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k]) for k in want) and any(w[1] for w in want.values())
