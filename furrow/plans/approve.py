"""Approval jobs over the decision topic: lenient decoding, zone lookup, rules, outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow import contracts as C
from furrow.operators import approvals as A
from furrow.plans import inputs as I
from furrow.session import job_dir
from furrow.sources import sinks

REQUEST_COLUMNS = ["topic", "partition", "offset", "event_id", "correlation_id", "zone_id", "window_end",
                   "average_soil_moisture_percent", "rain_probability_percent", "confidence_score"]


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = I.records(spark, tables_dir, [C.TOPIC_DECISIONS])
    return A.actionable_decisions(recs.select("topic", "partition", "offset", "record_time", "value_text"))


def run_actionable_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests(spark, tables_dir).select(*REQUEST_COLUMNS)


def run_zone_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = A.zone_lookup_join(requests(spark, tables_dir), I.zones(spark, tables_dir))
    return j.select("topic", "partition", "offset", "correlation_id", "zone_id",
                    "is_under_maintenance", "has_sufficient_volume")


def run_unknown_zone_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    u = A.unknown_zone_decisions(requests(spark, tables_dir), I.zones(spark, tables_dir))
    return u.select("topic", "partition", "offset", "event_id", "correlation_id", "zone_id")


def evaluated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.evaluate_zone_rules(A.zone_lookup_join(requests(spark, tables_dir), I.zones(spark, tables_dir)))


def run_evaluate_zone_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluated(spark, tables_dir).select("topic", "partition", "offset", "zone_id", "is_approved", "reason")


OUTCOME_COLUMNS = ["topic", "partition", "offset", "zone_id", "event_type", "reason", "correlation_id",
                   "cycle_id", "value"]


def outcomes(evaluated_requests: DataFrame) -> DataFrame:
    """Outcome events of evaluated requests; each request record gets its own cycle id."""
    return A.outcome_events(evaluated_requests, identity=["topic", "partition", "offset"],
                            at_col="record_time").select(*OUTCOME_COLUMNS)


def run_outcome_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes(evaluated(spark, tables_dir))


def approve_requests(reqs: DataFrame, zones: DataFrame, out: str) -> DataFrame:
    """Write the outcome events (keyed by zone id) and the unknown-zone list."""
    # Decode the requests once; both results read the written copy.
    reqs = sinks.write_table(reqs, f"{out}/staging/requests")
    sinks.write_table(A.unknown_zone_decisions(reqs, zones)
                      .select("topic", "partition", "offset", "event_id", "correlation_id", "zone_id"),
                      f"{out}/unknown_zone_decisions")
    table = sinks.write_table(outcomes(A.evaluate_zone_rules(A.zone_lookup_join(reqs, zones))),
                              f"{out}/published/outcomes")
    sinks.publish(table, C.TOPIC_IRRIGATION, "zone_id", out)
    return table


def run_approve_decisions_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = job_dir(spark, "approve_decisions_batch", out_dir, tables_dir)
    return approve_requests(requests(spark, tables_dir), I.zones(spark, tables_dir), out)
