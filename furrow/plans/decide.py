"""Decision jobs: zone windows, the as-of forecast, the rule, decision events, and
the end-to-end flow from raw posts and replies to irrigation outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import contracts as C
from furrow.operators import approvals as A
from furrow.operators import decisions as D
from furrow.operators import forecasts as FC
from furrow.operators import windows as W
from furrow.plans import inputs as I
from furrow.plans.forecasts import ingest_replies
from furrow.plans.ingest import ingest_posts, staged_posts
from furrow.session import job_dir
from furrow.sources import sinks

SIZE, SLIDE = C.WINDOW_SIZE_SECONDS, C.WINDOW_SLIDE_SECONDS


def run_zone_moisture_windows(spark: SparkSession, tables_dir: str, size_seconds: int = SIZE,
                              slide_seconds: int = SLIDE) -> DataFrame:
    return W.zone_moisture_windows(I.accepted(spark, tables_dir), "received_at", size_seconds, slide_seconds)


def windows_with_forecast(spark: SparkSession, tables_dir: str, size_seconds: int = SIZE,
                          slide_seconds: int = SLIDE) -> DataFrame:
    windows = W.zone_moisture_windows(I.accepted(spark, tables_dir), "received_at", size_seconds, slide_seconds)
    return W.forecast_asof_join(windows, I.zone_forecasts(spark, tables_dir))


def run_forecast_asof_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows_with_forecast(spark, tables_dir)


def run_decide_irrigation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.decide_irrigation(windows_with_forecast(spark, tables_dir))


def run_decision_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.decision_events(D.decide_irrigation(windows_with_forecast(spark, tables_dir)))


def run_decision_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.decision_threshold_sweep(windows_with_forecast(spark, tables_dir))


def run_zone_snapshot(spark: SparkSession, tables_dir: str, now: str = "2026-06-22 12:00:00",
                      size_seconds: int = SIZE) -> DataFrame:
    return W.zone_snapshot(I.accepted(spark, tables_dir), I.zone_forecasts(spark, tables_dir), now, size_seconds)


def run_active_zones(spark: SparkSession, tables_dir: str, now: str = "2026-06-22 12:00:00",
                     size_seconds: int = SIZE) -> DataFrame:
    return W.active_zones(I.accepted(spark, tables_dir), now, size_seconds)


def run_zone_blind_spells(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """When each farm zone went without a decision because no reading arrived."""
    out = job_dir(spark, "zone_blind_spells", out_dir, tables_dir)
    runs = sinks.write_table(W.covered_runs(I.accepted(spark, tables_dir)), f"{out}/covered_runs")
    return W.zone_blind_spells(runs, I.zones(spark, tables_dir))


def run_missing_value_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions that rest on measurements never sent, and what a strict intake would decide."""
    return D.missing_value_decisions(I.accepted_as_sent(spark, tables_dir), I.zone_forecasts(spark, tables_dir))


def decide_zones(spark: SparkSession, tables_dir: str, out: str, size_seconds: int = SIZE,
                 slide_seconds: int = SLIDE, moisture_threshold: float = C.MOISTURE_THRESHOLD,
                 rain_threshold: int = C.RAIN_THRESHOLD, model_version: str = C.MODEL_VERSION) -> DataFrame:
    """Validate and publish readings, ingest replies, decide every zone tick and publish
    the decisions; returns the written decision table."""
    # Posts are decoded once; publishing, quarantine and windows read the copy.
    validated = sinks.write_table(staged_posts(I.validated_posts(spark, tables_dir)),
                                  f"{out}/staging/validated_posts")
    ingest_posts(validated, out)
    ingest_replies(I.forecast_summaries(spark, tables_dir), I.zones(spark, tables_dir), out)
    accepted = validated.filter(F.col("accepted"))
    windows = W.zone_moisture_windows(accepted, "received_at", size_seconds, slide_seconds)
    forecasts = spark.read.parquet(f"{out}/published/forecasts")
    joined = W.forecast_asof_join(windows, forecasts)
    decided = D.decide_irrigation(joined, moisture_threshold, rain_threshold, model_version)
    events = D.decision_events(decided, size_seconds)
    # The texts of the events are stored once, in the topic; the table holds what they are made from.
    table = D.with_event_text(sinks.write_table(events.drop("value"), f"{out}/published/decisions"))
    sinks.publish(table, C.TOPIC_DECISIONS, "zone_id", out)
    return table


def run_decide_zones_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The flagship job: one published decision per zone and minute tick."""
    return decide_zones(spark, tables_dir, job_dir(spark, "decide_zones_batch", out_dir, tables_dir))


def run_farm_flow_end_to_end(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw posts and replies to Started/Rejected events per zone tick; every topic is written."""
    out = job_dir(spark, "farm_flow_end_to_end", out_dir, tables_dir)
    decisions = decide_zones(spark, tables_dir, out)
    starts = (decisions.filter(F.col("decision") == C.START_IRRIGATION)
              .withColumn("_decided_at", F.to_timestamp("window_end")))
    evaluated = A.evaluate_zone_rules(A.zone_lookup_join(starts, I.zones(spark, tables_dir)))
    outcomes = A.outcome_events(evaluated, identity=["zone_id", "window_end"], at_col="_decided_at")
    sinks.publish(outcomes, C.TOPIC_IRRIGATION, "zone_id", out)
    return sinks.write_table(outcomes.select("zone_id", "window_end", "event_type", "reason", "correlation_id", "cycle_id"),
                             f"{out}/published/outcomes")


def run_zone_status_board(spark: SparkSession, tables_dir: str, now: str = "2026-06-22 18:00:00",
                          out_dir: str | None = None) -> DataFrame:
    """Per farm zone at ``now``: last reading, last decision, latest rain, pump status."""
    now_c = I.at(now)
    decisions = decide_zones(spark, tables_dir, job_dir(spark, "zone_status_board", out_dir, tables_dir))
    return status_board(I.accepted(spark, tables_dir), decisions, I.zone_forecasts(spark, tables_dir),
                        I.zones(spark, tables_dir), now_c)


def status_board(accepted: DataFrame, decisions: DataFrame, forecasts: DataFrame, zones: DataFrame,
                 now_c) -> DataFrame:
    last_reading = (accepted.filter(F.col("received_at") <= now_c).groupBy("zone_id")
                    .agg(F.max("received_at").alias("last_reading_at")))
    dec = decisions.withColumn("_tick", F.to_timestamp("window_end")).filter(F.col("_tick") <= now_c)
    last_dec = (dec.groupBy("zone_id")
                .agg(F.max_by(F.struct(F.col("_tick").alias("last_tick"),
                                       F.col("average_soil_moisture_percent").alias("last_avg"),
                                       F.col("decision").alias("last_decision")), "_tick").alias("d"))
                .select("zone_id", "d.*"))
    rain = (FC.latest_forecast(forecasts.filter(F.col("occurred_at") <= now_c))
            .select("zone_id", "rain_probability_percent"))
    return (zones.join(last_reading, "zone_id", "left").join(last_dec, "zone_id", "left")
            .join(rain, "zone_id", "left")
            .select("zone_id", "last_reading_at", "last_tick", "last_avg", "last_decision",
                    F.coalesce("rain_probability_percent", F.lit(0)).cast("int").alias("rain_probability_percent"),
                    "is_under_maintenance", "has_sufficient_volume"))


def run_decision_funnel_daily(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per day: windows split by rule branch, and how START requests fared at approval."""
    out = job_dir(spark, "decision_funnel_daily", out_dir, tables_dir)
    flow = run_farm_flow_end_to_end(spark, tables_dir, out)
    decisions = spark.read.parquet(f"{out}/published/decisions")
    zones = I.zones(spark, tables_dir).select("zone_id", F.lit(True).alias("_known"))
    day = F.to_date(F.to_timestamp("window_end")).alias("day")

    def count_if(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    conf = F.col("confidence_score")
    d = (decisions.join(zones, "zone_id", "left")
         .groupBy(day).agg(F.count(F.lit(1)).alias("windows"),
                           count_if(conf == C.CONFIDENCE_SKIP_MOISTURE).alias("skip_moisture"),
                           count_if(conf == C.CONFIDENCE_SKIP_RAIN).alias("skip_rain"),
                           count_if(conf == C.CONFIDENCE_START).alias("start"),
                           count_if((conf == C.CONFIDENCE_START) & F.col("_known").isNull()).alias("unknown_zone")))
    o = flow.groupBy(day).agg(
        count_if(F.col("event_type") == C.STARTED).alias("started"),
        count_if(F.col("reason") == C.ZONE_UNDER_MAINTENANCE).alias("rejected_maintenance"),
        count_if(F.col("reason") == C.RESERVOIR_INSUFFICIENT_VOLUME).alias("rejected_volume"))
    return (d.join(o, "day", "left")
            .select("day", "windows", "skip_moisture", "skip_rain", "start", "unknown_zone",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("started", "rejected_maintenance", "rejected_volume")]))
