"""Model and anomaly jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import model as M
from furrow.plans import inputs as I
from furrow.plans.decide import windows_with_forecast
from furrow.session import job_dir
from furrow.sources import sinks


def run_moisture_next_hour_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 train_before: str = "2026-06-22 15:00:00",
                                 score_from: str = "2026-06-22 15:00:00",
                                 score_to: str = "2026-06-22 16:59:00") -> DataFrame:
    """Predict each zone's window mean one hour ahead; scored on held-out ticks."""
    out = job_dir(spark, "moisture_next_hour_model", out_dir, tables_dir)
    pairs = sinks.write_table(M.next_hour_pairs(windows_with_forecast(spark, tables_dir)), f"{out}/pairs")
    return M.predict_next_hour(pairs, train_before, score_from, score_to)


def run_zone_moisture_forecast_error(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per zone and day: how far the next-hour model was off, beside assuming no change."""
    return M.forecast_error(run_moisture_next_hour_model(spark, tables_dir, out_dir))


def run_sensor_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.sensor_anomaly_scores(I.accepted(spark, tables_dir))
