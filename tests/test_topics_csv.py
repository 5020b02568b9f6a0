"""Topic parsing, routing, dedupe, lineage and replay CSV on rows built here (made up for the tests)."""

import json
import tempfile
from datetime import datetime, timedelta

from furrow.operators import envelopes as E
from furrow.operators import lifecycle as L
from furrow.operators import replay as RP
from furrow.sources import csv_lines as CSV

T0 = datetime(2026, 6, 22, 6, 0)
RECORDS = "topic string, partition int, offset long, record_time timestamp, key_text string, value_text string"


def env(event_type, payload, event_id="e1", corr="c1", version=1):
    return json.dumps({"eventId": event_id, "eventType": event_type, "eventVersion": version,
                       "occurredAt": "2026-06-22T06:00:00Z", "producer": "p", "correlationId": corr,
                       "payload": payload})


def recs(spark, values):
    return spark.createDataFrame([("t", 0, i, T0 + timedelta(seconds=i), "k", v) for i, v in enumerate(values)],
                                 RECORDS)


def test_parse_reasons(spark):
    rows = {r.offset: r for r in E.parse_events(recs(spark, [
        env("SoilReadingRegistered", {"a": 1}), None, "{trunc", '{"eventId":"x"}',
        env("X", "not an object"), env("X", {}, version="1")])).collect()}
    assert rows[0].reason is None and rows[0].payload == '{"a":1}'
    assert [rows[i].reason for i in (1, 2, 3, 4)] == ["NULL_VALUE", "MALFORMED_JSON", "MISSING_FIELD", "MISSING_FIELD"]
    assert rows[5].reason is None and rows[5].event_version == 1


def test_route_events(spark):
    reading = {"sensorId": "s", "zoneId": "z", "soilMoisturePercent": "38.5", "soilTemperatureCelsius": 20,
               "measuredAt": "2026-06-22T06:00:00Z"}
    forecast = {"zone_id": "z", "rainProbabilityPercent": 80, "forecastTemperatureCelsius": 21.5,
                "forecastWindowHours": 12, "source": "s"}
    bad = dict(reading, soilMoisturePercent=None)
    routed = {r.offset: r for r in E.route_events(E.parse_events(recs(spark, [
        env("SoilReadingRegistered", reading), env("WeatherForecastUpdated", forecast),
        env("SoilReadingRegistered", bad), env("Unknown", {})]))).collect()}
    assert routed[0].kind == "reading" and routed[0].soil_moisture_percent == 38.5
    assert routed[1].kind == "forecast" and routed[1].zone_id == "z" and routed[1].rain_probability_percent == 80
    assert (routed[2].kind, routed[2].reason) == ("rejected", "INVALID_PAYLOAD")
    assert (routed[3].kind, routed[3].reason) == ("rejected", "UNKNOWN_EVENT_TYPE")


def test_dedupe_keeps_earliest_copy(spark):
    parsed = E.parse_events(recs(spark, [env("X", {}, "dup"), env("X", {}, "dup"), env("X", {}, "one")]))
    rows = {r.event_id: r for r in L.dedupe_events(parsed).collect()}
    assert rows["dup"].offset == 0 and rows["dup"].copies == 2 and rows["one"].copies == 1


def test_lineage_components_are_transitive(spark):
    values = [env("IrrigationDecisionCalculated", {"zoneId": "z"}, "d1", "c1"),
              env("IrrigationStarted", {"zoneId": "z", "cycleId": "y1"}, "s1", "c1"),
              env("IrrigationFinished", {"zoneId": "z", "cycleId": "y1"}, "f1", "other"),
              env("IrrigationStarted", {"zoneId": "q", "cycleId": "y2"}, "s2", "c9")]
    events = L.dedupe_events(E.parse_events(recs(spark, values)))
    comp = {r.event_id: r for r in L.event_lineage_components(events, tempfile.mkdtemp()).collect()}
    assert comp["f1"].component_id == "d1" and comp["f1"].component_size == 3 and comp["f1"].has_decision
    assert comp["s2"].component_id == "s2" and comp["s2"].component_size == 1 and not comp["s2"].has_decision


HEADER = "sensorId,zoneId,soilMoisturePercent,soilTemperatureCelsius,_passoSimulado"


def lines(spark, files):
    rows = [(f, i + 1, line) for f, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_csv_ticks_and_failures(spark):
    src = lines(spark, {
        "a.csv": [HEADER, "s1,z,1,2,0", "s2,z,1,2,0", "s1,z,1,2,1", "s1,z,1,2,0", "s1,z,NaN,2,0", "s1,z,1,-Inf,0"],
        "b.csv": [HEADER.lower(), "s1,z,1,2,0"],
        "c.csv": [HEADER, "s1,z,1,2,0", "s1,z,38,5,2,0"],
        "d.csv": [HEADER]})
    status = {r.file_name: r for r in CSV.file_status(src).collect()}
    assert status["a.csv"].status == "LOADED" and status["d.csv"].status == "LOADED"
    assert status["b.csv"].failure == "WRONG_HEADER" and status["c.csv"].failure == "BAD_NUMBER"
    ticks = {r.line_no: r.tick_index for r in RP.group_ticks(CSV.scan_sensor_csv(src), block_lines=2).collect()
             if r.file_name == "a.csv"}
    assert ticks == {2: 0, 3: 0, 4: 1, 5: 2, 6: 2, 7: 2}
    report = {r.file_name: r for r in RP.csv_file_report(CSV.file_status(src),
                                                          RP.group_ticks(CSV.scan_sensor_csv(src))).collect()}
    assert report["a.csv"].ticks == 3 and report["d.csv"].ticks == 0 and report["b.csv"].ticks is None
    replayed = {r.line_no: r for r in RP.replay_readings(RP.group_ticks(CSV.scan_sensor_csv(src))).collect()
                if r.file_name == "a.csv"}
    assert replayed[6].reason == "MOISTURE_OUT_OF_RANGE" and replayed[6].value is None
    assert replayed[7].reason == "TEMPERATURE_IMPLAUSIBLE"
    assert replayed[4].measured_at == "2026-06-22T06:00:02Z" and replayed[2].accepted


def test_read_replay_files_numbers_lines_across_splits(spark, tmp_path):
    # Replay files made up for the test; small split size forces several splits per file.
    big = [HEADER] + [f"s{i},z,1,2,{i // 3}" for i in range(2000)]
    (tmp_path / "a.csv").write_text("\n".join(big) + "\n")
    (tmp_path / "b.csv").write_text(HEADER + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = CSV.read_replay_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name.rsplit("/", 1)[-1], {})[r.line_no] = r.line
    assert sorted(by_file["a.csv"]) == list(range(1, 2002)) and by_file["a.csv"][1] == HEADER
    assert by_file["a.csv"][1501] == big[1500] and by_file["b.csv"] == {1: HEADER}


def test_lax_payload_rules(spark):
    base = {"sensorId": "s", "zoneId": "z", "soilMoisturePercent": 1, "soilTemperatureCelsius": 2,
            "measuredAt": "2026-06-22T06:00:00Z"}
    fc = {"zoneId": "z", "rainProbabilityPercent": "40", "forecastTemperatureCelsius": 20.0,
          "forecastWindowHours": 12.0, "source": "s"}
    routed = {r.offset: r for r in E.route_events(E.parse_events(recs(spark, [
        env("SoilReadingRegistered", dict(base, zoneId=None, zone_id="z")),
        env("SoilReadingRegistered", {k: v for k, v in dict(base, zone_id="z").items() if k != "zoneId"}),
        env("WeatherForecastUpdated", fc),
        env("WeatherForecastUpdated", dict(fc, rainProbabilityPercent="40.0")),
        env("X", {}, version="1.0")]))).collect()}
    assert routed[0].reason == "INVALID_PAYLOAD" and routed[1].kind == "reading"
    assert routed[2].rain_probability_percent == 40 and routed[2].forecast_window_hours == 12
    assert routed[3].reason == "INVALID_PAYLOAD"
    assert 4 not in routed


def test_group_ticks_match_sequential_count(spark):
    # Random replay files made up for the test; tiny blocks force the block-prefix path.
    import random
    rng = random.Random(5)
    files = {}
    for f in range(3):
        steps, step = [], 0
        for _ in range(rng.randint(1, 300)):
            step = step + rng.choice([0, 0, 1, -1, 3])
            steps.append(step)
        files[f"f{f}.csv"] = [HEADER] + [f"s,z,1,2,{s}" for s in steps]
    got = {(r.file_name, r.line_no): r.tick_index
           for r in RP.group_ticks(CSV.scan_sensor_csv(lines(spark, files)), block_lines=7).collect()}
    for name, ls in files.items():
        tick, prev = 0, None
        for i, line in enumerate(ls[1:], start=2):
            step = line.rsplit(",", 1)[1]
            if prev is not None and step != prev:
                tick += 1
            prev = step
            assert got[(name, i)] == tick


def test_lineage_components_match_union_find(spark):
    # A random chain graph made up for the test: shared correlation or cycle ids link events.
    import random
    rng = random.Random(3)
    kinds = ["IrrigationDecisionCalculated", "IrrigationStarted", "IrrigationRejected", "IrrigationFinished"]
    evs = []
    for i in range(150):
        corr = f"c{rng.randint(0, 40)}"
        payload = {"zoneId": "z"}
        if rng.random() < 0.6:
            payload["cycleId"] = f"y{rng.randint(0, 30)}"
        evs.append((f"e{i:03d}", rng.choice(kinds), corr, payload))
    values = [env(k, p, event_id=e, corr=c) for e, k, c, p in evs]
    events = L.dedupe_events(E.parse_events(recs(spark, values)))
    got = {r.event_id: (r.component_id, r.component_size)
           for r in L.event_lineage_components(events, tempfile.mkdtemp()).collect()}
    parent = {e: e for e, *_ in evs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for e, _, c, p in evs:
        for key in (("c", c), ("y", p.get("cycleId"))):
            if key[1]:
                if key in by_key:
                    a, b = find(e), find(by_key[key])
                    parent[max(a, b)] = min(a, b)
                else:
                    by_key[key] = e
    members = {}
    for e, *_ in evs:
        members.setdefault(find(e), []).append(e)
    for root, group in members.items():
        for e in group:
            assert got[e] == (min(group), len(group))
