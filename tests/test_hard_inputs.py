"""Inputs that are rare but must not lose data or stop a job; all rows are made up for the tests."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from furrow import contracts as C
from furrow.operators import envelopes as E
from furrow.operators import lifecycle as L
from furrow.operators import windows as W
from furrow.operators.components import connected_components
from furrow.sources import sinks
from furrow.sources.topics import as_records
from furrow.streaming.jobs import archive_topic_log_stream, dedupe_events_stream

T0 = datetime(2026, 6, 22, 6, 0)
RECORDS = "topic string, partition int, offset long, record_time timestamp, key_text string, value_text string"
RAW = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"


def event(kind, payload, event_id, correlation="c"):
    return json.dumps({"eventId": event_id, "eventType": kind, "eventVersion": 1, "occurredAt": "2026-06-22T06:00:00Z",
                       "producer": "p", "correlationId": correlation, "payload": payload})


def parsed(spark, values):
    rows = [("t", 0, i, T0 + timedelta(seconds=i), "k", v) for i, v in enumerate(values)]
    return E.parse_events(spark.createDataFrame(rows, RECORDS))


def test_chain_of_two_hundred_events_is_one_component(spark, out_dir):
    values = [event(C.FINISHED, {"cycleId": f"y{(i + 1) // 2}"}, f"e{i:03d}", f"c{i // 2}") for i in range(200)]
    rows = L.event_lineage_components(parsed(spark, values), f"{out_dir}/chain").collect()
    assert len(rows) == 200 and {(r.component_id, r.component_size) for r in rows} == {("e000", 200)}


def test_components_keep_lone_nodes(spark, out_dir):
    edges = spark.createDataFrame([(5, 4), (4, 9), (7, 7), (2, 2), (2, 3), (3, 2), (None, 1)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges, f"{out_dir}/graph").collect()}
    assert found == {4: 4, 5: 4, 9: 4, 7: 7, 2: 2, 3: 2}


def test_only_one_whole_json_object_is_an_event(spark):
    good = event("X", {}, "a")
    values = [good, good + " junk", good + good, " " + good + "\n", '{"eventId": "old", ' + good[1:], "[1]", good + ","]
    reasons = {r.offset: r.reason for r in parsed(spark, values).collect()}
    assert [reasons[i] is None for i in range(7)] == [True, False, False, True, True, False, False]


def test_numbers_with_suffixes_and_nan_are_no_numbers(spark):
    base = {"sensorId": "s", "zoneId": "z", "soilTemperatureCelsius": 20, "measuredAt": "2026-06-22T06:00:00Z"}
    values = [event(C.SOIL_READING, base | {"soilMoisturePercent": m}, str(i))
              for i, m in enumerate(["12d", "NaN", "Infinity", "1e1", " .5 "])]
    rows = {r.offset: r.soil_moisture_percent for r in E.route_events(parsed(spark, values)).collect()}
    assert rows == {0: None, 1: None, 2: None, 3: 10.0, 4: 0.5}


def test_invalid_utf8_is_read(spark):
    raw = spark.createDataFrame([("t", 0, 0, T0, b"k\xff", b"\xfe{}"), ("t", 0, 1, T0, None, None)], RAW)
    rows = as_records(raw).orderBy("offset").collect()
    assert (rows[0].key_text, rows[0].value_text, rows[1].value_text) == ("k�", "�{}", None)


READINGS = "zone_id string, received_at timestamp, soil_moisture_percent double"


def test_window_mean_is_not_rounded_and_takes_any_value(spark):
    rows = spark.createDataFrame([("a", T0, 34.9999999), ("b", T0, 1e14), ("b", T0, 1e300)], READINGS)
    means = {r.zone_id: r.avg_soil_moisture_percent for r in W.zone_moisture_windows(rows, size_seconds=60).collect()}
    assert means["a"] == 34.9999999 and means["b"] > 1e13


def test_window_shorter_than_the_slide(spark):
    rows = spark.createDataFrame([("a", T0 + timedelta(seconds=s), float(s)) for s in (0, 10, 31, 60)], READINGS)
    found = W.zone_moisture_windows(rows, size_seconds=30, slide_seconds=60).orderBy("tick").collect()
    assert [(r.tick, r.avg_soil_moisture_percent, r.reading_count) for r in found] == [
        (T0, 0.0, 1), (T0 + timedelta(seconds=60), 45.5, 2)]


def test_snapshot_and_active_zones(spark):
    readings = spark.createDataFrame([("a", T0, 10.0), ("a", T0 + timedelta(seconds=5), 20.0),
                                      ("b", T0 - timedelta(hours=1), 50.0)], READINGS)
    now = T0 + timedelta(seconds=300)
    means = W.window_mean_at(readings, now).collect()
    assert [tuple(r) for r in means] == [("a", 15.0, 2)]
    assert [r.zone_id for r in W.active_zones(readings, now).collect()] == ["a"]


def test_finished_event_without_a_time_closes_its_cycle(spark):
    values = [event(C.STARTED, {"cycleId": "y", "zoneId": "z", "startedAt": "2026-06-22T06:00:00Z"}, "s"),
              event(C.FINISHED, {"cycleId": "y", "finishedAt": "soon"}, "f")]
    rows = L.irrigation_cycles(L.dedupe_events(parsed(spark, values))).collect()
    assert [(r.cycle_id, r.finished_at, r.is_open) for r in rows] == [("y", None, False)]


def test_topic_without_events_loses_its_old_ones(spark, out_dir):
    events = spark.createDataFrame([("k", "v")], "zone_id string, value string")
    sinks.publish(events, C.TOPIC_SLA, "zone_id", out_dir)
    sinks.publish(events.limit(0), C.TOPIC_SLA, "zone_id", out_dir)
    assert sinks.read_topic(spark, out_dir, C.TOPIC_SLA).count() == 0


def test_streams_keep_late_records_once(spark, out_dir):
    """One partition lags an hour behind; the export repeats a record, and a producer sends one again."""
    def land(number, rows):
        data = [(C.TOPIC_IRRIGATION, p, o, T0 + timedelta(minutes=m), b"k", event("X", {}, e).encode()) for p, o, m, e in rows]
        spark.createDataFrame(data, RAW).coalesce(1).write.parquet(f"{out_dir}/landing/{number}")

    landing = f"{out_dir}/landing/*"
    batches = [[(0, 0, 60, "a"), (0, 1, 61, "b")], [(1, 0, 0, "c"), (0, 1, 61, "b")], [(1, 1, 1, "d"), (0, 2, 62, "a")]]
    for number, rows in enumerate(batches):
        land(number, rows)
        for start in (archive_topic_log_stream, dedupe_events_stream):  # each goes on from its checkpoint
            start(spark, landing, f"{out_dir}/{start.__name__}").awaitTermination()
    archived = spark.read.parquet(f"{out_dir}/archive_topic_log_stream/archive")
    assert sorted((r.partition, r.offset) for r in archived.collect()) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]
    kept = spark.read.parquet(f"{out_dir}/dedupe_events_stream/events")
    assert sorted(r.event_id for r in kept.select(F.col("event_id")).collect()) == ["a", "b", "c", "d"]
