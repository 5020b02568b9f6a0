"""Zone windows that close as a stream moves on.

Every micro-batch adds its readings, summed per zone and minute by Spark, to the sums that are still
open, and gives the windows that have closed since the batch before, each with the forecast known at its
tick.  What is kept between batches are sums and forecasts, never readings, so a zone that sends a third
of all readings costs as much to keep as any other.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow import contracts as C
from furrow.operators.windows import asof_latest, pane_sums, pane_windows
from furrow.streaming.state import Kept

PANES = "zone_id string, pane long, last_tick long, u decimal(38,0), n long"
FORECASTS = "zone_id string, known_at timestamp, part long, position long, rain int"


def open_panes(new: DataFrame, kept: Kept, since: datetime | None, name: str = "panes") -> DataFrame:
    """Add a batch's sums, as of ``pane_sums``, to those that windows from ``since`` on still need."""
    both = kept.before(name, PANES).unionByName(new.select("zone_id", "pane", "last_tick", F.col("u").cast("decimal(38,0)").alias("u"), "n"))
    if since is not None:
        both = both.filter(F.col("last_tick") >= F.unix_micros(F.lit(since)))
    return kept.keep(name, both.groupBy("zone_id", "pane", "last_tick").agg(
        F.sum("u").cast("decimal(38,0)").alias("u"), F.sum("n").alias("n")))


def known_forecasts(forecasts: DataFrame, kept: Kept, since: datetime | None) -> DataFrame:
    """Add a batch's forecasts; of those before ``since`` only each zone's latest can still apply."""
    both = kept.before("forecasts", FORECASTS).unionByName(forecasts)
    if since is not None:
        past = F.col("known_at") < F.lit(since)
        order = F.struct("known_at", "part", "position")
        latest = both.filter(past).groupBy("zone_id").agg(F.max_by(F.struct(*both.columns[1:]), order).alias("f"))
        both = both.filter(~past).unionByName(latest.select("zone_id", "f.*"))
    return kept.keep("forecasts", both)


def between(windows: DataFrame, since: datetime | None, until: datetime | None) -> DataFrame:
    """The windows that closed: those with ticks from ``since`` up to, but without, ``until``."""
    if until is None:
        return windows.filter(F.lit(False))
    closed = windows.filter(F.col("tick") < F.lit(until))
    return closed if since is None else closed.filter(F.col("tick") >= F.lit(since))


def closed_windows(readings: DataFrame, forecasts: DataFrame, kept: Kept, since: datetime | None, until: datetime | None,
                   size_seconds: int = C.WINDOW_SIZE_SECONDS, slide_seconds: int = C.WINDOW_SLIDE_SECONDS) -> DataFrame:
    """The windows with ticks in [since, until), with the rain of the latest forecast known at the tick, else 0.

    ``readings`` and ``forecasts`` (as in ``FORECASTS``) are those of one micro-batch.  No later batch may
    bring any from before ``until``.
    """
    panes = open_panes(pane_sums(readings, "received_at", size_seconds, slide_seconds), kept, since)
    known = known_forecasts(forecasts, kept, since)
    joined = asof_latest(between(pane_windows(panes, slide_seconds), since, until), "tick", known.repartition("zone_id"),
                         "known_at", ["part", "position"], {"rain_probability_percent": "rain"})
    return joined.select("zone_id", "tick", "avg_soil_moisture_percent", "reading_count",
                         F.coalesce("rain_probability_percent", F.lit(0)).cast("int").alias("rain_probability_percent"),
                         F.col("_matched").alias("has_forecast"))
