"""Moisture sums of streams in zones with very many readings."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from furrow.operators.lifecycle import breach_runs
from furrow.streaming.state import Kept
from furrow.streaming.windows import FORECASTS, closed_windows

T0 = datetime(2026, 6, 22, 6, 0)
MINUTE = timedelta(minutes=1)


@pytest.mark.parametrize("batches", [1, 2])
def test_means_of_hot_zones_are_exact(spark, out_dir, batches):
    n = 200_000  # their sum exceeds 64 bits
    rows = spark.range(n // batches).select(F.lit("z").alias("zone_id"), F.lit(T0 + MINUTE).alias("received_at"),
                                            F.lit(100.0).alias("soil_moisture_percent"))
    none, found = spark.createDataFrame([], FORECASTS), []
    for batch_id in range(batches + 1):
        last = batch_id == batches
        found += closed_windows(rows.limit(0) if last else rows, none, Kept(spark, out_dir, batch_id), T0 if batch_id else None,
                                T0 + 60 * MINUTE if last else T0, 60, 60).collect()
    assert [(r["avg_soil_moisture_percent"], r["reading_count"]) for r in found] == [(100.0, n)] * 2

    windows = spark.createDataFrame([(r["zone_id"], r["tick"], r["avg_soil_moisture_percent"]) for r in found],
                                    "zone_id string, tick timestamp, avg_soil_moisture_percent double")
    limits = spark.createDataFrame([("z", T0, 10.0, 90.0, "e", 0, 0)], "zone_id string, valid_from timestamp, "
                                   "min_soil_moisture_percent double, max_soil_moisture_percent double, event_id string, "
                                   "partition int, offset long")
    assert [(r["observed_value"], r["direction"]) for r in breach_runs(windows, limits, 60).collect()] == [(100.0, "ABOVE_MAX")]
