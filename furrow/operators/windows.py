"""Trailing moisture windows per zone, and the forecast known at each tick.

A window ending at tick T holds the readings timed in [T - size, T], closed at
both ends; ticks are whole multiples of ``slide`` since the epoch.  The mean
is over readings (not sensors) and exact: moisture is summed in whole units of
1e-12 percent, so the sum does not depend on the order in which partitions
combine, and the mean is one correctly rounded division.

Scale plan: readings are first reduced to one partial (sum, count) per zone
and slide-sized pane (map-side combine, then one shuffle of pane partials).
Only the pane partials, not the readings, are fanned out to the size/slide
ticks each pane feeds, so the fan-out cost is bounded by zones x panes and a
zone holding a third of all readings adds no skew after the first combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow import contracts as C
from furrow.operators.intervals import merge_intervals

MICRO = 1_000_000
# Moisture is summed in units of 1e-12 percent: exact for twelve decimals.
MOISTURE_SCALE = 10 ** 12
# No valid reading comes near this; larger ones, which some topics carry, count as this much.
MOISTURE_LIMIT = 1e15


def moisture_units(m: Column) -> Column:
    """Moisture in whole units, whose sums are exact."""
    bounded = F.greatest(F.least(m, F.lit(MOISTURE_LIMIT)), F.lit(-MOISTURE_LIMIT))
    return F.round(bounded * F.lit(float(MOISTURE_SCALE))).cast("decimal(28,0)")


def exact_mean(units_sum: Column, count: Column) -> Column:
    return units_sum.cast("double") / (count.cast("double") * F.lit(float(MOISTURE_SCALE)))


def with_ticks(readings: DataFrame, time_col: str, size_seconds: int, slide_seconds: int) -> DataFrame:
    """Add to timed readings the first and last tick, ``pane`` and ``last_tick`` in microseconds, whose windows
    hold them."""
    if size_seconds <= 0 or slide_seconds <= 0:
        raise ValueError("window size and slide must be positive")
    slide = F.lit(slide_seconds * MICRO)
    t, latest = F.unix_micros(F.col(time_col)), F.unix_micros(F.col(time_col)) + F.lit(size_seconds * MICRO)
    # With windows shorter than the slide, some readings lie between two windows.
    return (readings.filter(F.col(time_col).isNotNull())
            .withColumns({"pane": t + F.pmod(-t, slide), "last_tick": latest - F.pmod(latest, slide)})
            .filter(F.col("last_tick") >= F.col("pane")))


def pane_sums(readings: DataFrame, time_col: str = "received_at", size_seconds: int = C.WINDOW_SIZE_SECONDS,
              slide_seconds: int = C.WINDOW_SLIDE_SECONDS, zone_col: str = "zone_id",
              value_col: str = "soil_moisture_percent") -> DataFrame:
    """Moisture sum ``u`` and count ``n`` of the readings that share a zone and the windows that hold them."""
    placed = with_ticks(readings.select(F.col(zone_col).alias("zone_id"), F.col(time_col).alias("t"),
                                        moisture_units(F.col(value_col)).alias("u")), "t", size_seconds, slide_seconds)
    return placed.groupBy("zone_id", "pane", "last_tick").agg(F.sum("u").alias("u"), F.count(F.lit(1)).alias("n"))


def tick_sums(panes: DataFrame, slide_seconds: int = C.WINDOW_SLIDE_SECONDS, sums: tuple[str, ...] = ("u", "n")) -> DataFrame:
    """The ``sums`` of each zone's window at every tick that ``pane_sums`` rows reach."""
    # Pane partials are few (zones x panes); partitioning them by zone lets the
    # tick sums and a later per-zone window (the as-of forecast) run without
    # another shuffle.
    ticks = panes.repartition("zone_id").select(
        "zone_id", *sums,
        F.explode(F.sequence(F.col("pane"), F.col("last_tick"), F.lit(slide_seconds * MICRO))).alias("tick_us"))
    totals = ticks.groupBy("zone_id", "tick_us").agg(*[F.sum(c).alias(c) for c in sums])
    return totals.select("zone_id", F.timestamp_micros(F.col("tick_us")).alias("tick"), *sums)


def pane_windows(panes: DataFrame, slide_seconds: int = C.WINDOW_SLIDE_SECONDS) -> DataFrame:
    """Mean and count of each zone's window at every tick that ``pane_sums`` rows reach."""
    return tick_sums(panes, slide_seconds).select(
        "zone_id", "tick", exact_mean(F.col("u"), F.col("n")).alias("avg_soil_moisture_percent"),
        F.col("n").cast("bigint").alias("reading_count"))


def zone_moisture_windows(readings: DataFrame, time_col: str = "received_at",
                          size_seconds: int = C.WINDOW_SIZE_SECONDS,
                          slide_seconds: int = C.WINDOW_SLIDE_SECONDS,
                          zone_col: str = "zone_id", value_col: str = "soil_moisture_percent") -> DataFrame:
    """One row per zone and tick with a non-empty closed window: mean and count."""
    return pane_windows(pane_sums(readings, time_col, size_seconds, slide_seconds, zone_col, value_col), slide_seconds)


def window_mean_at(readings: DataFrame, now, size_seconds: int = C.WINDOW_SIZE_SECONDS,
                   time_col: str = "received_at") -> DataFrame:
    """Mean and count per zone over [now - size, now] (one instant)."""
    now_c = F.lit(now).cast("timestamp")
    lo = now_c - F.make_dt_interval(secs=F.lit(size_seconds))
    inside = readings.filter((F.col(time_col) >= lo) & (F.col(time_col) <= now_c))
    return (inside.groupBy("zone_id")
            .agg(F.sum(moisture_units(F.col("soil_moisture_percent"))).alias("u"),
                 F.count(F.lit(1)).alias("n"))
            .select("zone_id", exact_mean(F.col("u"), F.col("n")).alias("avg_soil_moisture_percent"),
                    F.col("n").cast("bigint").alias("reading_count")))


def covered_runs(readings: DataFrame, size_seconds: int = C.WINDOW_SIZE_SECONDS,
                 slide_seconds: int = C.WINDOW_SLIDE_SECONDS) -> DataFrame:
    """Each zone's runs of ticks with readings in their windows, from ``start`` up to, but without, ``end``."""
    placed = with_ticks(readings.select("zone_id", F.col("received_at").alias("t")), "t", size_seconds, slide_seconds)
    covered = placed.groupBy("zone_id", F.col("pane").alias("start"), (F.col("last_tick") + slide_seconds * MICRO).alias("end"))
    return merge_intervals(covered.agg(F.max("t").alias("t")), "zone_id", F.max("t").alias("last_reading_at"))


def zone_blind_spells(runs: DataFrame, zones: DataFrame, slide_seconds: int = C.WINDOW_SLIDE_SECONDS) -> DataFrame:
    """Runs of ticks at which a zone of ``zones`` had no window, within the period in which any zone has one.

    They lie between the zone's ``covered_runs``, so ticks without readings are never listed one by one.
    """
    slide = slide_seconds * MICRO
    first, end = runs.agg(F.min("start"), F.max("end")).first()

    def edge(start, end):
        return F.struct(F.lit(start).cast("long").alias("start"), F.lit(end).cast("long").alias("end"))

    # Every zone is taken to be covered before the period and after it.
    edges = zones.select("zone_id", F.explode(F.array(edge(None, first), edge(end, None))).alias("e")).select("zone_id", "e.*")
    known = runs.join(zones.select("zone_id"), "zone_id", "left_semi").unionByName(edges, allowMissingColumns=True)
    along = Window.partitionBy("zone_id").orderBy(F.coalesce("start", "end"), F.col("start").isNotNull())
    gaps = known.select("zone_id", F.col("end").alias("first"), F.lead("start").over(along).alias("next"), "last_reading_at")
    return gaps.filter(F.col("next") > F.col("first")).select(
        "zone_id", F.timestamp_micros("first").alias("first_tick"), F.timestamp_micros(F.col("next") - slide).alias("last_tick"),
        ((F.col("next") - F.col("first")) / slide).cast("bigint").alias("ticks"), "last_reading_at",
        (F.col("next") == F.lit(end)).alias("is_open"))


def active_zones(readings: DataFrame, now, size_seconds: int = C.WINDOW_SIZE_SECONDS,
                 time_col: str = "received_at") -> DataFrame:
    now_c = F.lit(now).cast("timestamp")
    lo = now_c - F.make_dt_interval(secs=F.lit(size_seconds))
    return (readings.filter((F.col(time_col) >= lo) & (F.col(time_col) <= now_c))
            .select("zone_id").distinct())


def asof_latest(left: DataFrame, left_time: str, right: DataFrame, right_time: str,
                right_order: list[str], carry: dict[str, str], key: str = "zone_id") -> DataFrame:
    """Left as-of join: each left row gets ``carry`` columns of the latest right row
    of the same key with ``right_time <= left_time``.

    Right rows sort before left rows at equal times, and among right rows the
    ``right_order`` columns break ties (largest wins).  Implemented as a union
    and a running ``last(ignorenulls)`` over a window per key, which is
    O(n log n) per key, unlike an inequality join that multiplies rows by the
    forecast history.  Both sides are expected to be pre-aggregated (one row
    per key and tick, one per forecast), so per-key partitions stay small.
    """
    lcols = left.columns
    names = list(carry.keys())
    l = left.select(*[F.col(c) for c in lcols],
                    F.col(left_time).alias("_t"), F.lit(1).alias("_side"),
                    *[F.lit(None).cast("long").alias(f"_o{i}") for i in range(len(right_order))],
                    *[F.lit(None).alias(f"_c_{n}") for n in names])
    rsel = [F.lit(None).cast(left.schema[c].dataType).alias(c) if c != key else F.col(key)
            for c in lcols]
    r = right.select(*rsel, F.col(right_time).alias("_t"), F.lit(0).alias("_side"),
                     *[F.col(o).cast("long").alias(f"_o{i}") for i, o in enumerate(right_order)],
                     *[F.col(src).alias(f"_c_{n}") for n, src in carry.items()])
    # Align the carried columns' types.
    for n, src in carry.items():
        l = l.withColumn(f"_c_{n}", F.col(f"_c_{n}").cast(right.schema[src].dataType))
    u = l.unionByName(r)
    w = (Window.partitionBy(key)
         .orderBy("_t", "_side", *[f"_o{i}" for i in range(len(right_order))])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = u.select("*", *[F.last(f"_c_{n}", ignorenulls=True).over(w).alias(n) for n in names],
                      F.last(F.when(F.col("_side") == 0, F.lit(True)), ignorenulls=True).over(w)
                      .alias("_matched"))
    return (marked.filter(F.col("_side") == 1)
            .select(*lcols, *names, F.coalesce(F.col("_matched"), F.lit(False)).alias("_matched")))


def forecast_asof_join(windows: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Each zone window gets the rain of the last forecast at or before its tick, else 0."""
    joined = asof_latest(windows, "tick", forecasts.repartition("zone_id"), "occurred_at", ["response_id"],
                         {"rain_probability_percent": "rain_probability_percent"})
    return joined.select(
        "zone_id", "tick", "avg_soil_moisture_percent", "reading_count",
        F.coalesce(F.col("rain_probability_percent"), F.lit(0)).cast("int").alias("rain_probability_percent"),
        F.col("_matched").alias("has_forecast"),
    )


def zone_snapshot(readings: DataFrame, forecasts: DataFrame, now,
                  size_seconds: int = C.WINDOW_SIZE_SECONDS) -> DataFrame:
    """Mean moisture and current rain per zone at one instant (zones with readings only)."""
    from furrow.operators.forecasts import latest_forecast
    means = window_mean_at(readings, now, size_seconds)
    now_c = F.lit(now).cast("timestamp")
    known = latest_forecast(forecasts.filter(F.col("occurred_at") <= now_c))
    return (means.join(known.select("zone_id", "rain_probability_percent"), "zone_id", "left")
            .select("zone_id", "avg_soil_moisture_percent", "reading_count",
                    F.coalesce("rain_probability_percent", F.lit(0)).cast("int")
                    .alias("rain_probability_percent")))
