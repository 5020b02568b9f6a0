"""Sensor posts: decode the raw body, apply the ordered reading rules, normalize.

A post body is meant to be one JSON object with ``sensorId``, ``zoneId``,
``soilMoisturePercent``, ``soilTemperatureCelsius`` and ``measuredAt``.  Only
its first JSON value counts; text after it is ignored, a bare ``null`` counts
as an object without keys, keys match case-sensitively, and missing or null
numbers read as 0 (so they pass the range rules).  With ``strict`` they stay
null and fail their range rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow import contracts as C
from furrow.functions import jsonx as J
from furrow.functions.times import parse_rfc3339, wire_time

READING_FIELDS = ["sensorId", "zoneId", "soilMoisturePercent", "soilTemperatureCelsius", "measuredAt"]

# The same fields as plain columns.  This spares a conversion per field and body, which takes longer than parsing.
TYPED_FIELDS = ("sensorId STRING, zoneId STRING, soilMoisturePercent DOUBLE, soilTemperatureCelsius DOUBLE, "
                "measuredAt STRING, _corrupt_record STRING")

DECODED_COLUMNS = ["sensor_id", "zone_id", "soil_moisture_percent", "soil_temperature_celsius", "measured_at"]


def _decode_by_types(body: Column, strict: bool) -> Column:
    """Decode one body into a struct, looking at the JSON type of each field: decode reason plus typed values."""
    missing = F.lit(None if strict else 0.0).cast("double")

    def typed(j):
        sid, zid, moist, temp, when = (j[f] for f in READING_FIELDS)
        decoded = j.isNotNull() & j["_corrupt_record"].isNull()
        types_ok = (J.string_or_absent(sid) & J.string_or_absent(zid) & J.string_or_absent(when)
                    & J.number_or_absent(moist) & J.number_or_absent(temp))
        values = F.struct(
            F.coalesce(decoded & types_ok, F.lit(False)).alias("ok"),
            F.coalesce(J.as_string(sid), F.lit("")).alias("sid"),
            F.coalesce(J.as_string(zid), F.lit("")).alias("zid"),
            F.coalesce(J.as_double(moist), missing).alias("m"),
            F.coalesce(J.as_double(temp), missing).alias("t"),
            parse_rfc3339(J.as_string(when)).alias("at"))
        return J.let(values, _finish)

    empty = F.struct(F.lit(True).alias("ok"), F.lit("").alias("sid"), F.lit("").alias("zid"),
                     missing.alias("m"), missing.alias("t"), F.lit(None).cast("timestamp").alias("at"))
    invalid = F.struct(F.lit(C.INVALID_JSON).alias("reason"), *[F.lit(None).cast(t).alias(c) for c, t in
                       (("sid", "string"), ("zid", "string"), ("m", "double"), ("t", "double"), ("at", "timestamp"))])
    # A bare null decodes as an object without keys; anything that does not
    # start with an object is not a reading.
    return (F.when(J.starts_with_null(body), J.let(empty, _finish))
            .when(J.starts_with_object(body), J.let(J.first_value_fields(body, READING_FIELDS), typed))
            .otherwise(invalid))


def _decoded(posts: DataFrame, body_col: str, strict: bool = False) -> tuple[DataFrame, dict[str, Column]]:
    """The posts with their bodies parsed, and the decode ``reason`` and values (``sid, zid, m, t, at``) as expressions.

    Most bodies are clear from plain columns, which Spark compiles.  Only where these leave open what the JSON held (a
    text that may have been a number, a zero that may have had a sign, anything that failed) are the JSON types looked at.
    """
    body, missing = F.col(body_col), F.lit(None if strict else 0.0).cast("double")
    sid, zid, moist, temp, when = (F.col("_plain")[f] for f in READING_FIELDS)
    parsed = posts.withColumn("_plain", F.from_json(body, TYPED_FIELDS, J.STRICT_JSON_OPTIONS)).withColumn("_at", parse_rfc3339(when))
    # A text that reads as a time was no other JSON value.
    clear = body.startswith("{") & F.col("_plain")["_corrupt_record"].isNull() & (F.col("_at").isNotNull() | J.surely_string(when))
    for text in (sid, zid):
        clear = clear & J.surely_string(text)
    for number in (moist, temp):
        clear = clear & F.coalesce((number != 0) & (F.abs(number) < float("inf")), F.lit(True))
    parsed = parsed.withColumn("_clear", F.coalesce(clear, F.lit(False)))
    parsed = parsed.withColumn("_typed", F.when(~F.col("_clear"), _decode_by_types(body, strict)))
    plain = {"sid": F.coalesce(sid, F.lit("")), "zid": F.coalesce(zid, F.lit("")), "m": F.coalesce(moist, missing),
             "t": F.coalesce(temp, missing), "at": F.col("_at")}
    values = {name: F.when(F.col("_clear"), value).otherwise(F.col("_typed")[name]) for name, value in plain.items()}
    reason = F.when(~F.col("_clear"), F.col("_typed")["reason"]).when(F.col("_at").isNull(), F.lit(C.INVALID_TIMESTAMP))
    return parsed, {"reason": reason} | values


def _finish(v):
    finite = F.lit(True)
    for number in (v["m"], v["t"]):
        finite = finite & F.coalesce(~F.isnan(number) & (F.abs(number) < float("inf")), F.lit(True))
    reason = (F.when(~(v["ok"] & finite), F.lit(C.INVALID_JSON))
              .when(v["at"].isNull(), F.lit(C.INVALID_TIMESTAMP)))
    return F.struct(reason.alias("reason"), v["sid"].alias("sid"), v["zid"].alias("zid"), v["m"].alias("m"),
                    v["t"].alias("t"), v["at"].alias("at"))


def decode_readings(posts: DataFrame, body_col: str = "body") -> DataFrame:
    """Type each post body; tag INVALID_JSON and INVALID_TIMESTAMP bodies.

    Keeps every input column and adds ``reason`` plus the typed reading
    columns, which are null where ``reason`` is set.
    """
    parsed, d = _decoded(posts, body_col)
    return parsed.select(*posts.columns, J.unpack(F.struct(d["reason"].alias("reason"), *_typed_columns(d, d["reason"].isNull()))))


def _typed_columns(d: dict[str, Column], ok: Column) -> list[Column]:
    return [F.when(ok, d[value]).alias(name) for name, value in zip(DECODED_COLUMNS, ("sid", "zid", "m", "t", "at"))]


def reading_rule_reason(sensor_id, zone_id, moisture, temperature):
    """First failing reading rule after decoding, or null.

    Empty ids fail (a single space does not: there is no trimming); moisture
    must lie in 0..100 and temperature in -10..60, ends included.  NaN fails
    both ranges.
    """
    return (F.when(sensor_id == "", F.lit(C.MISSING_SENSOR_ID))
            .when(zone_id == "", F.lit(C.MISSING_ZONE_ID))
            .when(moisture.isNull() | F.isnan(moisture) | ~moisture.between(C.MOISTURE_MIN, C.MOISTURE_MAX),
                  F.lit(C.MOISTURE_OUT_OF_RANGE))
            .when(temperature.isNull() | F.isnan(temperature) | ~temperature.between(C.TEMPERATURE_MIN, C.TEMPERATURE_MAX),
                  F.lit(C.TEMPERATURE_IMPLAUSIBLE)))


def validate_readings(decoded: DataFrame) -> DataFrame:
    """Add ``accepted`` and fill ``reason`` with the first failing rule."""
    rule = reading_rule_reason(F.col("sensor_id"), F.col("zone_id"),
                               F.col("soil_moisture_percent"), F.col("soil_temperature_celsius"))
    reason = F.coalesce(F.col("reason"), rule)
    cols = [c for c in decoded.columns if c != "reason"]
    return decoded.select(
        *[c for c in cols if c not in DECODED_COLUMNS],
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        *DECODED_COLUMNS,
    )


def _judged(posts: DataFrame, body_col: str, strict: bool, as_sent: bool = False) -> DataFrame:
    """The columns of the posts, then ``accepted``, ``reason`` and the typed values.

    They come out of a generator, so a later filter on them is not pushed below, where it would decode again.
    With ``as_sent``, a missing measurement passes its range rule as 0, but stays null.
    """
    parsed, d = _decoded(posts, body_col, strict or as_sent)
    parsed = parsed.select(*posts.columns, *[v.alias(f"_{k}") for k, v in d.items()])
    d = {k: F.col(f"_{k}") for k in d}
    moisture, temperature = (F.coalesce(d[c], F.lit(0.0)) if as_sent else d[c] for c in ("m", "t"))
    parsed = parsed.withColumn("_judged", F.coalesce(d["reason"], reading_rule_reason(d["sid"], d["zid"], moisture, temperature)))
    return parsed.select(*posts.columns, J.unpack(F.struct(
        F.col("_judged").isNull().alias("accepted"), F.col("_judged").alias("reason"), *_typed_columns(d, d["reason"].isNull()))))


def validate_posts(posts: DataFrame, body_col: str = "body", strict: bool = False) -> DataFrame:
    """Decode and validate posts: one row per post with ``accepted`` and ``reason``."""
    return _judged(posts, body_col, strict)


def accepted_posts(posts: DataFrame, body_col: str = "body", strict: bool = False, as_sent: bool = False) -> DataFrame:
    """Accepted readings of raw posts, decoded and judged in a single pass.

    With ``as_sent``, the same readings are accepted as by default, but a measurement that a body lacks is null.
    """
    return _judged(posts, body_col, strict, as_sent).filter(F.col("accepted")).drop(body_col)


def accepted_readings(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("accepted"))


def rejected_posts(validated: DataFrame) -> DataFrame:
    return validated.filter(~F.col("accepted"))


def normalize_readings(validated: DataFrame) -> DataFrame:
    """Project accepted readings to the published reading fields.

    ``measured_at`` becomes whole-second UTC text (truncated, not rounded).
    """
    return (validated.filter(F.col("accepted"))
            .select("post_id", "received_at", "sensor_id", "zone_id",
                    "soil_moisture_percent", "soil_temperature_celsius",
                    wire_time(F.col("measured_at")).alias("measured_at")))


def reading_payload(df: DataFrame):
    """Payload struct of SoilReadingRegistered, in contract field order."""
    return F.struct(
        F.col("sensor_id").alias("sensorId"),
        F.col("zone_id").alias("zoneId"),
        F.col("soil_moisture_percent").alias("soilMoisturePercent"),
        F.col("soil_temperature_celsius").alias("soilTemperatureCelsius"),
        F.col("measured_at").alias("measuredAt"),
    )
