"""Keyed tables that streams keep, and irrigation cycles with unreadable times, made up for the tests."""

import json
import os
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from furrow.operators import approvals as A
from furrow.operators import envelopes as E
from furrow.operators import lifecycle as L
from furrow.sources import tables as T
from furrow.sources.topics import as_records
from furrow.streaming import jobs
from furrow.streaming.cycles import irrigation_cycles_stream, paired
from furrow.streaming.jobs import latest_per_key, log_changes
from furrow.streaming.state import Kept

T0 = datetime(2026, 6, 22, 6, 0)


def test_a_change_log_keeps_few_folders_and_the_latest_rows(spark, out_dir):
    path, want = f"{out_dir}/log", {}
    for batch_id in range(8):
        rows = [(k, batch_id * 10 + k) for k in range(batch_id % 4 + 1)]
        want |= dict(rows)
        for _ in range(2 if batch_id in (2, 5) else 1):  # as after a failure
            log_changes(spark.createDataFrame(rows, "k int, v int"), path, batch_id, ["k"], merged_every=3)
        assert {r["k"]: r["v"] for r in latest_per_key(spark, path, ["k"]).collect()} == want
    assert len(os.listdir(path)) == 5


def test_each_record_is_new_once_however_late_it_comes(spark, out_dir, monkeypatch):
    monkeypatch.setattr(jobs, "OFFSET_SPAN", 10)
    rng, schema = random.Random(3), "topic string, partition int, offset long, record_time timestamp, value_text string"
    seen = set()
    for batch_id in range(5):
        places = [(rng.choice("ab"), rng.randrange(2), rng.randrange(60)) for _ in range(60)]
        rows = spark.createDataFrame([(*p, T0, "x") for p in places], schema)
        for _ in range(2 if batch_id == 3 else 1):  # as after a failure
            found = [tuple(r)[:3] for r in jobs.new_records(rows, Kept(spark, out_dir, batch_id)).collect()]
        assert len(found) == len(set(found)) and set(found) == set(places) - seen
        seen |= set(places)
    assert len(seen) > 150


def event(event_type, payload, event_id, minute):
    envelope = {"eventId": event_id, "eventType": event_type, "eventVersion": 1, "occurredAt": "2026-06-22T06:00:00Z",
                "producer": "p", "correlationId": "c", "payload": payload}
    return "irrigation.events.v1", 0, minute, T0 + timedelta(minutes=minute), b"z", json.dumps(envelope).encode()


def test_cycles_with_unreadable_times(spark, out_dir):
    def started(cycle, at):
        return "IrrigationStarted", {"cycleId": cycle, "zoneId": "z", "startedAt": at}

    def finished(cycle, at):
        return "IrrigationFinished", {"cycleId": cycle, "zoneId": "z", "finishedAt": at, "durationSeconds": 60}

    good, later = "2026-06-22T06:00:00Z", "2026-06-22T06:10:00Z"
    cases = [started("a", good), finished("a", "soon"), started("b", "now"), started("c", "now"), started("c", good), finished("c", later),
             started("d", "now"), finished("d", later), finished("d", "soon"), started("e", later), started("e", good), finished("f", good)]
    rows = [event(*case, f"e{i}", i) for i, case in enumerate(cases)]
    table = spark.createDataFrame(rows, T.TOPIC_LOG)
    want = {tuple(r) for r in L.irrigation_cycles(L.dedupe_events(E.parse_events(as_records(table)))).collect()}
    starts = {r[0]: (r[3], r[7]) for r in want}
    assert starts == {"a": (T0, False), "b": (None, True), "c": (T0, False), "d": (None, False), "e": (T0, True)}
    for i in (0, 1):
        table.filter(F.col("offset") % 2 == i).coalesce(1).write.parquet(f"{out_dir}/in-{i}")
        irrigation_cycles_stream(spark, f"{out_dir}/in-*", f"{out_dir}/out", max_files_per_trigger=1).awaitTermination()
    assert {tuple(r) for r in latest_per_key(spark, f"{out_dir}/out/cycles", ["cycle_id"]).collect()} == want


def test_cycles_are_paired_without_python_and_forgotten_after_the_bound(spark, out_dir):
    schema = ("cycle_id string, record_time timestamp, is_finish boolean, zone_id string, correlation_id string, "
              "at timestamp, reported long, partition int, offset long")

    def batch(number, since_hours, *events):
        rows = [(c, T0 + timedelta(hours=h), finish, "z", "c", T0 + timedelta(hours=h), None, 0, h) for c, h, finish in events]
        since = None if since_hours is None else T0 + timedelta(hours=since_hours)
        cycles = paired(spark.createDataFrame(rows, schema), Kept(spark, out_dir, number), since, timedelta(hours=6))
        assert "Python" not in cycles._jdf.queryExecution().executedPlan().toString()
        return {(r.cycle_id, r.start is not None, r.finish is not None, r.touched) for r in cycles.collect()}

    assert batch(0, None, ("a", 0, False), ("b", 1, False)) == {("a", True, False, True), ("b", True, False, True)}
    assert batch(1, 6, ("b", 7, True)) == {("a", True, False, False), ("b", True, True, True)}
    assert batch(2, 7, ("d", 13, False)) == {("b", True, True, False), ("d", True, False, True)}


def test_the_earliest_copy_in_a_batch_counts(spark, out_dir):
    places = [(T0 + timedelta(minutes=m), topic, 0, m) for m in range(40) for topic in "ba"]
    rows = [(f"e{m % 20}", at, topic, p, m) for at, topic, p, m in reversed(places)]
    batch = spark.createDataFrame(rows, "event_id string, record_time timestamp, topic string, partition int, offset long").repartition(7)
    found = jobs.first_copies(batch, 0, ["event_id"], F.lit("2026-06-22"), f"{out_dir}/seen").collect()
    assert {(r.event_id, r.topic, r.offset) for r in found} == {(f"e{m}", "a", m) for m in range(20)} and len(found) == 20


def test_new_records_of_one_partition_are_spread_over_tasks(spark, out_dir):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        batch = spark.range(40_000).selectExpr("'log' AS topic", "0 AS partition", "id AS offset", "cast(id AS string) AS value_text")
        rows = jobs.new_records(batch, Kept(spark, out_dir, 0))
        tasks = [row["count"] for row in rows.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(setting, before)
    assert sum(tasks) == 40_000 and max(tasks) <= 20_000


def test_records_are_compared_without_their_texts(spark, out_dir, monkeypatch):
    # Decisions made up for the test: a request, one that asks for nothing, a broken text, and none.
    def decision(what):
        return json.dumps({"eventId": "e", "correlationId": "c", "payload": {"zoneId": "z", "decision": what}}).encode()

    values = [decision("START_IRRIGATION"), decision("SKIP_IRRIGATION"), b"{", None]
    log = spark.createDataFrame([("irrigation.decisions.v1", 0, i, T0, b"z", v) for i, v in enumerate(values)], T.TOPIC_LOG)
    log.write.parquet(f"{out_dir}/landing")
    found, new_records = [], jobs.new_records

    def watched(batch, kept):
        found.append((batch.columns, batch.select("offset", "zone_id").collect()))
        return new_records(batch, kept)

    monkeypatch.setattr(jobs, "new_records", watched)
    zones = spark.createDataFrame([("z", False, True)], "zone_id string, is_under_maintenance boolean, has_sufficient_volume boolean")
    jobs.approve_decisions_stream(spark, f"{out_dir}/landing", zones, f"{out_dir}/out").awaitTermination()
    [(columns, rows)] = found
    assert "value_text" not in columns and {tuple(r) for r in rows} == {(0, "z"), (1, None), (2, None), (3, None)}
    assert [r["offset"] for r in spark.read.parquet(f"{out_dir}/out/published").collect()] == [0]
