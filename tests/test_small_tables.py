"""Jobs on small tables with results worked out by hand; all rows are made up for the tests."""

import json
from datetime import datetime, timedelta

import pytest

from furrow import contracts as C
from furrow.operators import envelopes as E
from furrow.operators import lifecycle as L
from furrow.operators import model as M
from furrow.operators import readings as R
from furrow.plans import decide, ingest
from furrow.sources import tables as T
from furrow.streaming import jobs

T0 = datetime(2026, 6, 22, 6, 0)
READING = {"sensorId": "s", "zoneId": "z", "soilMoisturePercent": 30.5, "soilTemperatureCelsius": 20.0,
           "measuredAt": "2026-06-22T06:00:00Z"}


def event(kind, payload, event_id):
    return json.dumps({"eventId": event_id, "eventType": kind, "eventVersion": 1, "occurredAt": "2026-06-22T06:00:00Z",
                       "producer": "p", "correlationId": "c", "payload": payload})


@pytest.fixture
def landed(spark, tmp_path):
    """A folder with two posts and four records."""
    posts = [(1, T0, json.dumps(READING)), (2, T0, "{")]
    log = [(C.TOPIC_READINGS, 0, 0, event(C.SOIL_READING, READING, "a")), (C.TOPIC_ZONES, 0, 0, event("Unknown", {}, "b")),
           (C.TOPIC_ZONES, 0, 1, event(C.ZONE_REGISTERED, {"zoneId": "z"}, "c")), (C.TOPIC_ZONES, 0, 2, "no json")]
    log = [(topic, p, o, T0 + timedelta(seconds=i), b"k", value.encode()) for i, (topic, p, o, value) in enumerate(log)]
    for name, rows in (("reading_posts", posts), ("topic_log", log)):
        spark.createDataFrame(rows, T.SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_wrapped_reading(spark, landed):
    [row] = ingest.run_wrap_events(spark, landed).collect()
    value = json.loads(row.value)
    assert row.post_id == 1 and value["payload"] == READING
    assert (value["eventId"], value["correlationId"], value["eventType"]) == (row.event_id, row.correlation_id, C.SOIL_READING)


def test_event_texts_are_stored_once(spark, landed, out_dir):
    spark.createDataFrame([], T.WEATHER_RESPONSES).write.parquet(f"{landed}/weather_responses.parquet")
    spark.createDataFrame([("z", 0.0, 0.0, False, True)], T.FARM_ZONES).write.parquet(f"{landed}/farm_zones.parquet")
    decisions = decide.decide_zones(spark, landed, out_dir).collect()
    decide.run_farm_flow_end_to_end(spark, landed, out_dir)
    for table, topic, rows in (("readings", C.TOPIC_READINGS, 1), ("decisions", C.TOPIC_DECISIONS, 6), ("outcomes", C.TOPIC_IRRIGATION, 6)):
        stored = spark.read.parquet(f"{out_dir}/published/{table}")
        assert "value" not in stored.columns and stored.count() == rows
        texts = [r.value for r in spark.read.parquet(f"{out_dir}/topics/topic={topic}").collect()]
        assert len(texts) == rows
        if table == "decisions":
            assert sorted(texts) == sorted(d.value for d in decisions)
            assert {json.loads(d.value)["payload"]["averageSoilMoisturePercent"] for d in decisions} == {30.5}


def test_first_copy_decides_the_type_of_an_event(spark, out_dir):
    values = [event("Other", {"n": 1}, "x"), event("Wanted", {"n": 2}, "x"), event("Wanted", {"n": 3}, "y"),
              event("Other", {}, "y"), event("Other", {}, "z")]
    rows = [("t", 0, i, T0 + timedelta(seconds=i), v) for i, v in enumerate(values)]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, record_time timestamp, value_text string")
    [found] = L.events_of_types(E.parse_events(log), ("Wanted",), f"{out_dir}/ids").collect()
    assert (found.event_id, found.offset, found.copies, json.loads(found.payload)) == ("y", 2, 2, {"n": 3})


def test_strict_reading_rejects_missing_numbers(spark):
    bodies = [{k: v for k, v in READING.items() if k != gone} for gone in (None, "soilMoisturePercent", "soilTemperatureCelsius")]
    posts = spark.createDataFrame([(i, json.dumps(b)) for i, b in enumerate(bodies)], "post_id long, body string")
    assert R.accepted_posts(posts).count() == 3
    reasons = {r.post_id: r.reason for r in R.validate_posts(posts, strict=True).collect()}
    assert reasons == {0: None, 1: "MOISTURE_OUT_OF_RANGE", 2: "TEMPERATURE_IMPLAUSIBLE"}


def test_sensors_are_compared_with_the_others_of_their_zone(spark):
    rows = [("a", "z", 10.0, h) for h in range(4)] + [("b", "z", 20.0 + 2 * h, h) for h in range(4)] + [("c", "q", 50.0, 0)]
    readings = spark.createDataFrame([(s, z, m, T0 + timedelta(hours=h)) for s, z, m, h in rows],
                                     "sensor_id string, zone_id string, soil_moisture_percent double, received_at timestamp")
    found = {r.sensor_id: r for r in M.sensor_anomaly_scores(readings).collect()}
    assert (found["a"].bias, found["b"].bias, found["a"].stuck_ratio, found["a"].flag) == (-13.0, 13.0, 1.0, "STUCK")
    assert found["b"].drift_per_hour == pytest.approx(2.0) and found["b"].noise == pytest.approx((20 / 3) ** 0.5)
    assert (found["c"].bias, found["c"].noise, found["c"].score, found["c"].flag) == (None, None, None, "UNKNOWN")


def test_stream_takes_any_source_and_keeps_one_version(spark, landed, out_dir):
    zones = spark.createDataFrame([("z", 0.0, 0.0, False, True), ("y", 0.0, 0.0, False, True)], T.FARM_ZONES)

    def reply(number, zone, minute, rain):
        body = json.dumps({"hourly": {"temperature_2m": [20.0] * 24, "precipitation_probability": [rain] * 24}})
        return number, zone, T0 + timedelta(minutes=minute), 200, body

    # The second batch brings an older forecast of one zone and the first of another.
    for batch, rows in enumerate([[reply(1, "z", 5, 40)], [reply(2, "z", 1, 90), reply(3, "y", 0, 10)]]):
        spark.createDataFrame(rows, T.WEATHER_RESPONSES).coalesce(1).write.parquet(f"{out_dir}/landing/{batch}")
        source = spark.readStream.schema(T.WEATHER_RESPONSES).parquet(f"{out_dir}/landing/*")
        jobs.latest_forecast_stream(spark, source, zones, f"{out_dir}/out").awaitTermination()
    found = jobs.current_version(spark, f"{out_dir}/out/latest").collect()
    assert sorted((r.zone_id, r.response_id, r.rain_probability_percent) for r in found) == [("y", 3, 10), ("z", 1, 40)]
