"""Event-store jobs: zone registry, SLA limits and breaches, cycles, chains, dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import contracts as C
from furrow.operators import lifecycle as L
from furrow.operators import watering as WT
from furrow.operators import windows as W
from furrow.operators.envelopes import envelope_json
from furrow.functions.ids import uuid_from
from furrow.functions.times import wire_time
from furrow.plans import inputs as I
from furrow.session import job_dir, new_folder
from furrow.sources import sinks


def run_zone_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.zone_registry(I.events(spark, tables_dir, C.ZONE_REGISTERED))


def run_zone_sla_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.zone_sla_limits(I.events(spark, tables_dir, C.SLA_LIMITS_UPDATED)).drop("partition", "offset")


def sla_alert_events(breaches: DataFrame) -> DataFrame:
    """SlaBreached envelopes keyed by zone id."""
    since = wire_time(F.col("breached_since"))
    payload = F.struct(F.col("zone_id").alias("zoneId"), F.col("metric").alias("metric"),
                       F.col("observed_value").alias("observedValue"),
                       F.col("threshold_value").alias("thresholdValue"), since.alias("breachedSince"))
    ident = [F.col("zone_id"), F.unix_micros("breached_since").cast("string")]
    return breaches.select("*", envelope_json(uuid_from("sla/event", *ident), C.SLA_BREACHED, since,
                                              C.PRODUCER_FARM, uuid_from("sla/correlation", *ident),
                                              payload).alias("value"))


def run_sla_breaches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Breach runs of zone windows (arrival-timed, 300 s / 60 s) against SLA limits,
    published to alerts.sla.v1 keyed by zone id."""
    out = job_dir(spark, "sla_breaches", out_dir, tables_dir)
    windows = W.zone_moisture_windows(I.accepted(spark, tables_dir), "received_at")
    limits = L.zone_sla_limits(I.events(spark, tables_dir, C.SLA_LIMITS_UPDATED))
    table = sinks.write_table(L.sla_breaches(windows, limits), f"{out}/breaches")
    sinks.publish(sla_alert_events(table), C.TOPIC_SLA, "zone_id", out)
    return table


def run_irrigation_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.irrigation_cycles(I.events(spark, tables_dir, C.STARTED, C.FINISHED))


def watering_spells(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    return sinks.write_table(WT.watering_spells(run_irrigation_cycles(spark, tables_dir)), f"{out}/spells")


def run_pump_load_by_hour(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How much irrigation ran in each hour, and how many zones drew water at once."""
    out = job_dir(spark, "pump_load_by_hour", out_dir, tables_dir)
    return WT.pump_load_by_hour(watering_spells(spark, tables_dir, out))


def run_irrigation_response(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Soil moisture before and after each spell of watering, to see whether irrigation works."""
    out = job_dir(spark, "irrigation_response", out_dir, tables_dir)
    return WT.irrigation_response(watering_spells(spark, tables_dir, out), I.accepted(spark, tables_dir)).select(
        "zone_id", "started_at", "finished_at", "cycles", "readings_before", "readings_after", "avg_before", "avg_after")


def run_irrigation_overrun(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Watering that went on after the zone's decision had turned to skip it."""
    out = job_dir(spark, "irrigation_overrun", out_dir, tables_dir)
    return WT.irrigation_overrun(watering_spells(spark, tables_dir, out), WT.decision_times(I.events(spark, tables_dir, C.DECISION)))


def run_irrigation_minutes_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.irrigation_minutes_by_zone(L.irrigation_cycles(I.events(spark, tables_dir, C.STARTED, C.FINISHED)))


def run_outcome_reasons_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.outcome_reasons_by_zone(I.events(spark, tables_dir, C.STARTED, C.REJECTED))


def run_correlation_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.correlation_trace(I.events(spark, tables_dir, *L.CHAIN_TYPES))


def run_event_lineage_components(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = job_dir(spark, "event_lineage_components", out_dir, tables_dir)
    events = sinks.write_table(I.events(spark, tables_dir, *L.CHAIN_TYPES), f"{out}/events")
    result = L.event_lineage_components(events, new_folder(f"{out}/rounds"))
    return sinks.write_table(result, f"{out}/components")


def run_registered_zone_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted readings of registered zones; the dropped readings are counted per zone."""
    out = job_dir(spark, "registered_zone_readings", out_dir, tables_dir)
    # Decode the posts once; both results read the written copy.
    acc = sinks.write_table(I.accepted(spark, tables_dir), f"{out}/accepted")
    registry = L.zone_registry(I.events(spark, tables_dir, C.ZONE_REGISTERED)).select("zone_id")
    sinks.write_table(acc.join(registry, "zone_id", "left_anti").groupBy("zone_id")
                      .agg(F.count(F.lit(1)).alias("dropped_readings")), f"{out}/dropped_counts")
    return acc.join(registry, "zone_id", "left_semi").select(
        "post_id", "received_at", "sensor_id", "zone_id", "soil_moisture_percent",
        "soil_temperature_celsius", "measured_at")


DIMENSION_COLUMNS = ["zone_id", "latitude", "longitude", "is_under_maintenance", "has_sufficient_volume",
                     "name", "hectares", "crop_type", "soil_type", "min_soil_moisture_percent",
                     "max_soil_moisture_percent"]


def run_refresh_zone_dimension(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the zone dimension keyed by zone id and replace the stored table.

    The dimension is a pure function of its sources, so replacing it is an
    idempotent upsert: rerunning gives the same table.
    """
    out = job_dir(spark, "refresh_zone_dimension", out_dir, tables_dir)
    events = sinks.write_table(I.events(spark, tables_dir, C.ZONE_REGISTERED, C.SLA_LIMITS_UPDATED), f"{out}/events")
    registry = L.zone_registry(events).select("zone_id", "name", "hectares", "crop_type", "soil_type")
    current = (L.zone_sla_limits(events).filter(F.col("valid_to").isNull())
               .select("zone_id", "min_soil_moisture_percent", "max_soil_moisture_percent"))
    dim = (I.zones(spark, tables_dir).join(registry, "zone_id", "full_outer")
           .join(current, "zone_id", "left").select(*DIMENSION_COLUMNS))
    staged = sinks.write_table(dim, f"{out}/zone_dimension_staging")
    return sinks.write_table(staged, f"{out}/zone_dimension")


def run_approval_latency_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone: how long START decisions wait for their Started or Rejected outcome."""
    return L.approval_latency_by_zone(I.events(spark, tables_dir, C.DECISION, C.STARTED, C.REJECTED))
