"""Reading decode and validation rules, on bodies built here (made up for the tests)."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from furrow.functions import jsonx as J
from furrow.operators import readings as R

BASE = {"sensorId": "sensor-04812", "zoneId": "zone-042", "soilMoisturePercent": 38.5,
        "soilTemperatureCelsius": 24.1, "measuredAt": "2026-06-23T14:30:00Z"}


def body(**changes):
    d = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


CASES = [
    (body(), None),
    (body(sensorId=""), "MISSING_SENSOR_ID"),
    (body(zoneId=""), "MISSING_ZONE_ID"),
    (body(soilMoisturePercent=-0.1), "MOISTURE_OUT_OF_RANGE"),
    (body(soilMoisturePercent=100.1), "MOISTURE_OUT_OF_RANGE"),
    (body(soilMoisturePercent=-50), "MOISTURE_OUT_OF_RANGE"),
    (body(soilMoisturePercent=250), "MOISTURE_OUT_OF_RANGE"),
    (body(soilTemperatureCelsius=-15), "TEMPERATURE_IMPLAUSIBLE"),
    (body(soilTemperatureCelsius=70), "TEMPERATURE_IMPLAUSIBLE"),
    ("not json", "INVALID_JSON"),
    (body(measuredAt="not-a-time"), "INVALID_TIMESTAMP"),
    (body(soilMoisturePercent=0), None),
    (body(soilMoisturePercent=100), None),
    (body(soilTemperatureCelsius=-10), None),
    (body(soilTemperatureCelsius=60), None),
    (body(sensorId=" "), None),
    (body(soilMoisturePercent=...), None),
    (body(soilMoisturePercent=None), None),
    (body(soilMoisturePercent="38.5"), "INVALID_JSON"),
    (body(sensorId=4812), "INVALID_JSON"),
    (body(sensorId="", measuredAt="2026-06-23T14:30:00"), "INVALID_TIMESTAMP"),
    (body(measuredAt="2026-06-23"), "INVALID_TIMESTAMP"),
    (body(measuredAt=...), "INVALID_TIMESTAMP"),
    ("null", "INVALID_TIMESTAMP"),
    ("", "INVALID_JSON"),
    ("[" + body() + "]", "INVALID_JSON"),
    (body() + " trailing text", None),
    (body()[:-5], "INVALID_JSON"),
    (body().replace('"', "'"), "INVALID_JSON"),
    (body().replace('"sensorId"', '"SensorId"'), "MISSING_SENSOR_ID"),
    ('{"sensorId":"s","zoneId":"z","soilMoisturePercent":NaN,"measuredAt":"2026-06-23T14:30:00Z"}',
     "INVALID_JSON"),
]


@pytest.fixture(scope="module")
def judged(spark):
    df = spark.createDataFrame([(i, datetime(2026, 6, 23, 14, 31), b) for i, (b, _) in enumerate(CASES)],
                               "post_id long, received_at timestamp, body string")
    return {r.post_id: r for r in R.validate_posts(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reading_rules(judged, i):
    assert judged[i].reason == CASES[i][1], CASES[i][0]
    assert judged[i].accepted == (CASES[i][1] is None)


def test_missing_moisture_reads_as_zero(judged):
    assert judged[16].soil_moisture_percent == 0.0
    assert judged[17].soil_moisture_percent == 0.0


def test_offset_time_is_normalized(spark):
    df = spark.createDataFrame([(1, datetime(2026, 6, 23, 15), body(measuredAt="2026-06-23T11:30:00.75-03:00"))],
                               "post_id long, received_at timestamp, body string")
    row = R.normalize_readings(R.validate_posts(df)).first()
    assert row.measured_at == "2026-06-23T14:30:00Z"


def test_accepted_posts_matches_validate(spark):
    df = spark.createDataFrame([(i, datetime(2026, 6, 23, 14, 31), b) for i, (b, _) in enumerate(CASES)],
                               "post_id long, received_at timestamp, body string")
    cols = ["post_id", "accepted", "sensor_id", "zone_id", "soil_moisture_percent", "soil_temperature_celsius",
            "measured_at"]
    fast = {tuple(r) for r in R.accepted_posts(df).select(*cols).collect()}
    full = {tuple(r) for r in R.validate_posts(df).filter("accepted").select(*cols).collect()}
    assert fast == full and len(fast) == sum(1 for _, reason in CASES if reason is None)


@pytest.mark.parametrize(("field", "value", "reason"), [
    ("sensorId", '"5"', None), ("sensorId", "5", "INVALID_JSON"), ("zoneId", "1e400", "INVALID_JSON"), ("zoneId", '"true"', None),
    ("zoneId", "true", "INVALID_JSON"), ("zoneId", '"[1]"', None), ("zoneId", "[1]", "INVALID_JSON"), ("measuredAt", "2026", "INVALID_JSON"),
    ("measuredAt", '"2026"', "INVALID_TIMESTAMP"), ("soilMoisturePercent", '"5"', "INVALID_JSON"), ("soilMoisturePercent", "-0.0", None)])
def test_texts_that_look_like_other_values(spark, field, value, reason):
    text = body(**{field: "here"}).replace('"here"', value)
    [row] = R.validate_posts(spark.createDataFrame([(1, text)], "post_id long, body string")).collect()
    assert row.reason == reason


def test_clear_texts_need_no_second_look(spark):
    texts = {"sensor-1": True, "": True, None: True, "2026-06-23T14:30:00Z": True, "17": False, "1e-5": False, "true": False, "{}": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", J.surely_string(F.col("t")).alias("clear")).collect()
    assert {r.t: r.clear for r in rows} == texts


def test_clear_posts_are_decoded_by_compiled_expressions(spark):
    posts = spark.createDataFrame([(1, body())], "post_id long, body string")
    for decoded in (R.validate_posts(posts), R.accepted_posts(posts), R.decode_readings(posts)):
        plan = decoded._jdf.queryExecution().executedPlan().toString().splitlines()
        interpreted = [line for line in plan if "lambda" in line]
        # Functions of lambda variables are interpreted; only bodies that are not clear may need them.
        assert len(interpreted) == 1 and "CASE WHEN NOT _clear" in interpreted[0]
