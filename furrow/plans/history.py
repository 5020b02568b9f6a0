"""Jobs on the archive of accepted readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import history as H
from furrow.plans import inputs as I
from furrow.session import job_dir
from furrow.sources import sinks
from furrow.sources import tables as T


def run_extend_reading_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the shift's accepted readings into the archive, one folder per day and no reading twice.

    A rerun with the same ``out_dir`` replaces each day by an equal one.
    """
    out = job_dir(spark, "extend_reading_archive", out_dir, tables_dir)
    merged = H.merge_readings(T.reading_history(spark, tables_dir), I.accepted_as_sent(spark, tables_dir))
    # Rebalanced by day, so that each day is written as few files of even size, however busy it was.
    return sinks.write_table(merged.hint("rebalance", "day"), f"{out}/reading_archive", ["day"]).select(merged.columns)


def run_zone_heat_watch(spark: SparkSession, tables_dir: str, since: str = "2026-06-22 06:00:00") -> DataFrame:
    """Zones that are hotter or drier than usual for the time of day."""
    return H.zone_heat_watch(T.reading_history(spark, tables_dir), I.accepted_as_sent(spark, tables_dir), I.at(since))
