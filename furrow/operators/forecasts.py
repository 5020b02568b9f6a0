"""Weather replies: decode hourly arrays, summarize a horizon, emit forecast events.

A successful reply is a JSON object whose ``hourly`` member holds parallel
arrays ``temperature_2m`` and ``precipitation_probability``; the first entry is
the current hour.  Array times are not read: the horizon is the first N
entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow import contracts as C
from furrow.functions import jsonx as J
from furrow.operators.envelopes import wrap_events


def _numeric_array_ok(arr):
    """Absent, or an array whose elements are all numbers or nulls."""
    elements = F.try_variant_get(arr, "$", "array<variant>")
    all_numeric = F.forall(elements, lambda x: J.is_absent(x) | J.is_number(x))
    return J.is_absent(arr) | (J.is_array(arr) & F.coalesce(all_numeric, F.lit(False)))


def decode_forecasts(replies: DataFrame, with_times: bool = False) -> DataFrame:
    """One row per reply with ``reason`` and, for good replies, both arrays.

    HTTP_STATUS for a non-200 status; MALFORMED for a null or non-object body,
    or a present array that is not numbers and nulls; EMPTY when either array
    is missing or empty.  Null elements read as 0.  ``with_times`` adds the texts of the array ``time``.
    """
    body = F.col("body")

    def judge(j):
        hourly = j["hourly"]
        temps_v = J.field(hourly, "temperature_2m")
        rain_v = J.field(hourly, "precipitation_probability")
        is_obj = j.isNotNull() & j["_corrupt_record"].isNull()
        hourly_ok = J.is_absent(hourly) | J.is_object(hourly)
        arrays_ok = _numeric_array_ok(temps_v) & _numeric_array_ok(rain_v)
        temps = F.transform(F.try_variant_get(temps_v, "$", "array<variant>"),
                            lambda x: F.coalesce(J.as_double(x), F.lit(0.0)))
        rain = F.transform(F.try_variant_get(rain_v, "$", "array<variant>"),
                           lambda x: F.coalesce(J.as_int(x), F.lit(0)))
        malformed = ~F.coalesce(is_obj & hourly_ok & arrays_ok, F.lit(False))
        times = F.transform(F.try_variant_get(J.field(hourly, "time"), "$", "array<variant>"), J.as_string)
        return F.struct(malformed.alias("malformed"), temps.alias("temps"), rain.alias("rain"), *([times.alias("times")] * with_times))

    def reason_of(d):
        empty = (F.coalesce(F.size(d["temps"]), F.lit(0)) <= 0) | (F.coalesce(F.size(d["rain"]), F.lit(0)) <= 0)
        reason = (F.when(F.col("status") != 200, F.lit(C.HTTP_STATUS))
                  .when(d["malformed"], F.lit(C.MALFORMED))
                  .when(empty, F.lit(C.EMPTY)))
        ok = reason.isNull()
        return F.struct(reason.alias("reason"), F.when(ok, d["temps"]).alias("temperatures"),
                        F.when(ok, d["rain"]).alias("rain_probabilities"), *([F.when(ok, d["times"]).alias("times")] if with_times else []))

    parsed = F.when(body.isNotNull() & J.starts_with_object(body),
                    J.let(J.first_value_fields(body, ["hourly"]), judge)) \
        .otherwise(F.struct(F.lit(True).alias("malformed"), F.lit(None).cast("array<double>").alias("temps"),
                            F.lit(None).cast("array<int>").alias("rain"),
                            *([F.lit(None).cast("array<string>").alias("times")] * with_times)))
    # Parsed once per reply, unpacked through a generator.
    return replies.select("response_id", "zone_id", "fetched_at", J.unpack(J.let(parsed, reason_of)))


# Reference SQL (DuckDB) of the forecast summary with a 12-hour horizon.
FORECAST_SUMMARY_SQL = """
WITH p AS (
  SELECT response_id, zone_id, fetched_at, status,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN body::JSON END AS j
  FROM weather_responses
), h AS (
  SELECT *, json_extract(j, '$.hourly') AS hourly FROM p
), a AS (
  SELECT *, json_extract(hourly, '$.temperature_2m') AS tv,
         json_extract(hourly, '$.precipitation_probability') AS rv
  FROM h
), c AS (
  SELECT *,
    (tv IS NULL OR json_type(tv) = 'NULL' OR (json_type(tv) = 'ARRAY' AND coalesce(list_bool_and(
        list_transform(json_extract(tv, '$[*]'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))),
        true))) AS t_ok,
    (rv IS NULL OR json_type(rv) = 'NULL' OR (json_type(rv) = 'ARRAY' AND coalesce(list_bool_and(
        list_transform(json_extract(rv, '$[*]'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))),
        true))) AS r_ok,
    CASE WHEN json_type(tv) = 'ARRAY' THEN list_transform(json_extract(tv, '$[*]'), lambda x: coalesce(x::DOUBLE, 0))
    END AS temps,
    CASE WHEN json_type(rv) = 'ARRAY' THEN list_transform(json_extract(rv, '$[*]'), lambda x: coalesce(x::INTEGER, 0))
    END AS rains
  FROM a
), r AS (
  SELECT *,
    CASE WHEN status <> 200 THEN 'HTTP_STATUS'
         WHEN j IS NULL OR json_type(j) <> 'OBJECT'
              OR NOT (hourly IS NULL OR json_type(hourly) IN ('OBJECT', 'NULL')) OR NOT t_ok OR NOT r_ok
           THEN 'MALFORMED'
         WHEN coalesce(len(temps), 0) = 0 OR coalesce(len(rains), 0) = 0 THEN 'EMPTY' END AS decode_reason,
    CASE WHEN 12 > len(temps) THEN len(temps) ELSE 12 END AS n
  FROM c
)
SELECT response_id, zone_id, fetched_at,
       coalesce(decode_reason, CASE WHEN len(rains) < n THEN 'SHORT_RAIN' END) AS reason,
       CASE WHEN decode_reason IS NULL AND len(rains) >= n
            THEN CAST(greatest(0, list_max(rains[1:n])) AS INTEGER) END AS rain_probability_percent,
       CASE WHEN decode_reason IS NULL AND len(rains) >= n
            THEN list_sum(temps[1:n]) / n END AS forecast_temperature_celsius,
       CASE WHEN decode_reason IS NULL AND len(rains) >= n THEN CAST(n AS INTEGER) END AS forecast_window_hours
FROM r
"""


# Reference SQL (DuckDB) over a ``summary`` relation (FORECAST_SUMMARY_SQL).
LATEST_FORECAST_SQL = """
SELECT zone_id, arg_max(response_id, (fetched_at, response_id)) AS response_id, max(fetched_at) AS occurred_at,
       arg_max(rain_probability_percent, (fetched_at, response_id)) AS rain_probability_percent,
       arg_max(forecast_temperature_celsius, (fetched_at, response_id)) AS forecast_temperature_celsius,
       arg_max(forecast_window_hours, (fetched_at, response_id)) AS forecast_window_hours
FROM summary WHERE reason IS NULL AND zone_id IN (SELECT zone_id FROM farm_zones) GROUP BY zone_id
"""

FORECAST_FAILURE_REPORT_SQL = """
SELECT zone_id, count(*) AS polls, count(*) FILTER (WHERE reason IS NULL) AS ok,
       count(*) FILTER (WHERE reason = 'HTTP_STATUS') AS http_status,
       count(*) FILTER (WHERE reason = 'MALFORMED') AS malformed,
       count(*) FILTER (WHERE reason = 'EMPTY') AS empty,
       count(*) FILTER (WHERE reason = 'SHORT_RAIN') AS short_rain
FROM summary GROUP BY zone_id
"""


def forecast_summary(decoded: DataFrame, hours_requested: int = C.DEFAULT_FORECAST_HOURS) -> DataFrame:
    """Reduce each good reply to max rain and mean temperature over the first n hours.

    n is ``hours_requested``, or the temperature array's length when the
    request is 0 or less or longer than it.  A rain array shorter than n gives
    SHORT_RAIN.  The rain maximum starts at 0.  No shuffle: pure array math.
    """
    t = F.col("temperatures")
    n = (F.when((F.lit(hours_requested) <= 0) | (F.lit(hours_requested) > F.size(t)), F.size(t))
         .otherwise(F.lit(hours_requested)))
    short = F.size(F.col("rain_probabilities")) < n
    reason = F.coalesce(F.col("reason"), F.when(short, F.lit(C.SHORT_RAIN)))
    ok = reason.isNull()
    rain = F.greatest(F.lit(0), F.array_max(F.slice(F.col("rain_probabilities"), 1, n)))
    temp = F.aggregate(F.slice(t, 1, n), F.lit(0.0), lambda acc, x: acc + x) / n
    return decoded.select(
        "response_id", "zone_id", "fetched_at", reason.alias("reason"),
        F.when(ok, rain).cast("int").alias("rain_probability_percent"),
        F.when(ok, temp).alias("forecast_temperature_celsius"),
        F.when(ok, n).cast("int").alias("forecast_window_hours"),
    )


def forecast_payload():
    return F.struct(
        F.col("zone_id").alias("zoneId"),
        F.col("rain_probability_percent").alias("rainProbabilityPercent"),
        F.col("forecast_temperature_celsius").alias("forecastTemperatureCelsius"),
        F.col("forecast_window_hours").alias("forecastWindowHours"),
        F.col("source").alias("source"),
    )


def zone_forecast_events(summary: DataFrame, zones: DataFrame) -> DataFrame:
    """One forecast event per good reply of a monitored zone.

    Zones are matched exactly; a failed reply of one zone leaves the others
    untouched.  ``occurred_at`` is the reply's arrival time.
    """
    monitored = zones.select("zone_id")
    good = (summary.filter(F.col("reason").isNull())
            .join(monitored, "zone_id", "left_semi")
            .withColumn("source", F.lit(C.FORECAST_SOURCE))
            .withColumn("occurred_at", F.col("fetched_at")))
    wrapped = wrap_events(
        good, forecast_payload(), identity=["response_id"], event_type=C.WEATHER_FORECAST,
        producer=C.PRODUCER_INGESTION, occurred_at=F.col("occurred_at"),
        keep=["response_id", "zone_id", "occurred_at", "rain_probability_percent",
              "forecast_temperature_celsius", "forecast_window_hours", "source"])
    return wrapped.drop("correlation_id")


def latest_forecast(forecasts: DataFrame) -> DataFrame:
    """The forecast with the latest occurred_at per zone; ties go to the larger response_id.

    A two-phase ``max_by`` aggregate: each task keeps one candidate per zone
    before the shuffle, so a hot zone costs no more than a quiet one.
    """
    order = F.struct("occurred_at", "response_id")
    best = F.max_by(F.struct("response_id", "occurred_at", "rain_probability_percent",
                             "forecast_temperature_celsius", "forecast_window_hours"), order)
    return (forecasts.groupBy("zone_id").agg(best.alias("f"))
            .select("zone_id", "f.response_id", "f.occurred_at", "f.rain_probability_percent",
                    "f.forecast_temperature_celsius", "f.forecast_window_hours"))


def forecast_failure_report(summary: DataFrame) -> DataFrame:
    r = F.col("reason")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return summary.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("polls"),
        count_if(r.isNull()).alias("ok"),
        count_if(r == C.HTTP_STATUS).alias("http_status"),
        count_if(r == C.MALFORMED).alias("malformed"),
        count_if(r == C.EMPTY).alias("empty"),
        count_if(r == C.SHORT_RAIN).alias("short_rain"),
    )


HOUR_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:00\z"


def rain_by_lead(decoded: DataFrame) -> DataFrame:
    """How often each rain value was forecast for a zone and hour, by the hours between the reply and that hour.

    ``latest`` names the last reply that gave the value.  ``decoded`` carries the replies' times.
    """
    values = decoded.filter(F.col("reason").isNull()).select(
        "response_id", "zone_id", "fetched_at", F.posexplode(F.arrays_zip("times", "rain_probabilities")).alias("place", "v"))
    hour = F.when(F.col("v.times").rlike(HOUR_TEXT), F.try_to_timestamp("v.times", F.lit("yyyy-MM-dd'T'HH:mm")))
    values = values.select("response_id", "zone_id", "fetched_at", "place", hour.alias("hour"), F.col("v.rain_probabilities").alias("rain"))
    lead = (F.unix_seconds("hour") - F.unix_seconds(F.date_trunc("hour", "fetched_at"))) / 3600
    return values.filter(F.col("hour").isNotNull() & F.col("rain").isNotNull()).groupBy(
        "zone_id", "hour", lead.cast("int").alias("lead_hours"), "rain").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("fetched_at", "response_id", "place")).alias("latest"))


def forecast_change_by_lead(by_lead: DataFrame, rain_threshold: int = C.RAIN_THRESHOLD) -> DataFrame:
    """Per lead, how far rain forecasts lay from the last one made within the hour itself."""
    final = by_lead.filter(F.col("lead_hours") == 0).groupBy("zone_id", "hour").agg(F.max_by("rain", "latest").alias("final"))
    pairs = by_lead.filter(F.col("lead_hours") >= 1).join(final, ["zone_id", "hour"])
    n, change = F.col("n"), F.col("final").cast("long") - F.col("rain")
    early, late = F.col("rain") >= rain_threshold, F.col("final") >= rain_threshold

    def pairs_with(condition):
        return F.sum(F.when(condition, n).otherwise(0))

    return pairs.groupBy("lead_hours").agg(
        F.sum(n).alias("pairs"), (F.sum(n * change) / F.sum(n)).alias("mean_change"),
        (F.sum(n * F.abs(change)) / F.sum(n)).alias("mean_absolute_change"),
        pairs_with(~early & late).alias("missed_rain"), pairs_with(early & ~late).alias("false_rain"))
