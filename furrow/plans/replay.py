"""Replay CSV jobs: load files, number and time ticks, backfill reading events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import contracts as C
from furrow.operators import replay as RP
from furrow.session import configure, job_dir
from furrow.sources import csv_lines as CSV
from furrow.sources import sinks
from furrow.sources import tables as T


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return T.sensor_csv_lines(spark, tables_dir)


def run_scan_sensor_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CSV.scan_sensor_csv(lines(spark, tables_dir))


def run_group_ticks(spark: SparkSession, tables_dir: str, start: str = RP.DEFAULT_START,
                    interval_seconds: float = RP.DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    return RP.group_ticks(CSV.scan_sensor_csv(lines(spark, tables_dir)), start, interval_seconds)


def run_csv_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = lines(spark, tables_dir)
    return RP.csv_file_report(CSV.file_status(src), RP.group_ticks(CSV.scan_sensor_csv(src)))


def run_replay_sensor_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          start: str = RP.DEFAULT_START,
                          interval_seconds: float = RP.DEFAULT_INTERVAL_SECONDS,
                          csv_path: str | None = None) -> DataFrame:
    """Backfill loaded files as reading events; failed files are reported, not replayed.

    ``csv_path`` names raw CSV files to replay instead of the landed table of lines."""
    out = job_dir(spark, "replay_sensor_csv", out_dir, tables_dir)
    src = CSV.read_replay_files(configure(spark), csv_path) if csv_path else lines(spark, tables_dir)
    sinks.write_table(CSV.file_status(src), f"{out}/file_status")
    rows = RP.replay_readings(RP.group_ticks(CSV.scan_sensor_csv(src), start, interval_seconds))
    table = sinks.write_table(rows, f"{out}/replayed")
    sinks.publish(table.filter(F.col("accepted")), C.TOPIC_READINGS, "sensor_id", out)
    return table
