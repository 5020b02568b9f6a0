"""Event envelopes: wrap payload tables into JSON events, parse and route topic records.

An envelope is ``eventId, eventType, eventVersion, occurredAt, producer,
correlationId, payload`` in that order; the payload is a nested object whose
fields follow the contract order of its event type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow import contracts as C
from furrow.functions import jsonx as J
from furrow.functions.ids import uuid_from
from furrow.functions.times import wire_time

ENVELOPE_FIELDS = ["eventId", "eventType", "eventVersion", "occurredAt", "producer", "correlationId", "payload"]


def envelope_json(event_id: Column, event_type: str | Column, occurred_at: Column, producer: str,
                  correlation_id: Column, payload: Column, version: int = C.EVENT_VERSION) -> Column:
    """Compact JSON text of one envelope; ``occurred_at`` is a timestamp or wire text."""
    et = F.lit(event_type) if isinstance(event_type, str) else event_type
    return F.to_json(F.struct(
        event_id.alias("eventId"),
        et.alias("eventType"),
        F.lit(version).alias("eventVersion"),
        occurred_at.alias("occurredAt"),
        F.lit(producer).alias("producer"),
        correlation_id.alias("correlationId"),
        payload.alias("payload"),
    ))


def wrap_events(payloads: DataFrame, payload: Column, identity: list[str], event_type: str,
                producer: str, occurred_at: Column, version: int = C.EVENT_VERSION,
                keep: list[str] | None = None) -> DataFrame:
    """Wrap a payload table into enveloped events.

    ``identity`` names the columns that identify each source row; the event
    and correlation ids are hashed from them, so identical payloads of
    different rows still get different ids and a rerun gives the same ids.
    """
    ident = [F.col(c).cast("string") for c in identity]
    keep = keep if keep is not None else identity
    event_id = uuid_from(event_type + "/event", *ident)
    correlation_id = uuid_from(event_type + "/correlation", *ident)
    occurred = occurred_at if occurred_at is not None else F.current_timestamp()
    return payloads.select(
        *keep,
        event_id.alias("event_id"),
        correlation_id.alias("correlation_id"),
        envelope_json(event_id, event_type, wire_time(occurred), producer, correlation_id,
                      payload, version).alias("value"),
    )


def parse_events(records: DataFrame) -> DataFrame:
    """Parse topic records (``value_text``) into envelope columns.

    ``reason`` is NULL_VALUE for a tombstone, MALFORMED_JSON when the text is
    not exactly one JSON object, MISSING_FIELD when an envelope field is
    missing, null or of the wrong type, or the payload is not an object.
    Valid rows carry the fields verbatim and the payload as JSON text.
    """
    base = [c for c in records.columns if c != "value_text"]

    def judge(v):
        def fields(f):
            version = J.lax_int(f["eventVersion"])
            strings_ok = F.lit(True)
            for name in ("eventId", "eventType", "occurredAt", "producer", "correlationId"):
                strings_ok = strings_ok & J.is_string(f[name])
            complete = strings_ok & version.isNotNull() & J.is_object(f["payload"])
            reason = (F.when(v.isNull(), F.lit(C.MALFORMED_JSON))
                      .when(~F.coalesce(J.is_object(v), F.lit(False)), F.lit(C.MALFORMED_JSON))
                      .when(~complete, F.lit(C.MISSING_FIELD)))

            def out(r):
                ok = r["reason"].isNull()
                return F.struct(r["reason"].alias("reason"),
                                F.when(ok, J.as_string(f["eventId"])).alias("event_id"),
                                F.when(ok, J.as_string(f["eventType"])).alias("event_type"),
                                F.when(ok, r["version"]).alias("event_version"),
                                F.when(ok, J.as_string(f["occurredAt"])).alias("occurred_at"),
                                F.when(ok, J.as_string(f["producer"])).alias("producer"),
                                F.when(ok, J.as_string(f["correlationId"])).alias("correlation_id"),
                                F.when(ok, F.to_json(f["payload"])).alias("payload"))
            return J.let(F.struct(reason.alias("reason"), version.alias("version")), out)
        return J.let(F.struct(*[J.field(v, n).alias(n) for n in ENVELOPE_FIELDS]), fields)

    tombstone = F.struct(F.lit(C.NULL_VALUE).alias("reason"),
                         *[F.lit(None).cast(t).alias(c) for c, t in
                           (("event_id", "string"), ("event_type", "string"), ("event_version", "int"),
                            ("occurred_at", "string"), ("producer", "string"), ("correlation_id", "string"),
                            ("payload", "string"))])
    judged = F.when(F.col("value_text").isNull(), tombstone).otherwise(
        J.let(J.whole_document(F.col("value_text")), judge))
    # One parse per record, unpacked through a generator.
    return records.select(*base, "value_text", J.unpack(judged))


PARSE_COLUMNS = ["topic", "partition", "offset", "reason", "event_id", "event_type", "event_version",
                 "occurred_at", "producer", "correlation_id", "payload"]


def route_events(parsed: DataFrame) -> DataFrame:
    """Split parsed events into typed readings and forecasts.

    ``kind`` is reading, forecast or rejected; UNKNOWN_EVENT_TYPE for other
    event types and INVALID_PAYLOAD when a required field is missing, null, or
    a number that is neither a number nor a numeric string.  Numeric strings
    are converted; ranges are not checked.
    """
    names = {"sid": ("sensorId", "sensor_id"), "zid": ("zoneId", "zone_id"),
             "m": ("soilMoisturePercent", "soil_moisture_percent"),
             "t": ("soilTemperatureCelsius", "soil_temperature_celsius"),
             "at": ("measuredAt", "measured_at"),
             "rain": ("rainProbabilityPercent", "rain_probability_percent"),
             "ftemp": ("forecastTemperatureCelsius", "forecast_temperature_celsius"),
             "hours": ("forecastWindowHours", "forecast_window_hours"), "src": ("source", "source")}

    def text(v):
        return F.when(J.is_string(v), J.as_string(v))

    def judged(event_type):
        def judge(x):
            is_reading = event_type == C.SOIL_READING
            is_forecast = event_type == C.WEATHER_FORECAST
            reading_ok = F.lit(True)
            for c in ("sid", "zid", "m", "t", "at"):
                reading_ok = reading_ok & x[c].isNotNull()
            forecast_ok = F.lit(True)
            for c in ("zid", "rain", "ftemp", "hours", "src"):
                forecast_ok = forecast_ok & x[c].isNotNull()
            kind = (F.when(is_reading & reading_ok, F.lit("reading"))
                    .when(is_forecast & forecast_ok, F.lit("forecast"))
                    .otherwise(F.lit("rejected")))
            reason = (F.when(~is_reading & ~is_forecast, F.lit(C.UNKNOWN_EVENT_TYPE))
                      .when(~(is_reading & reading_ok) & ~(is_forecast & forecast_ok), F.lit(C.INVALID_PAYLOAD)))
            return F.struct(kind.alias("kind"), reason.alias("reason"),
                            *[x[c].alias(c) for c in ("sid", "zid", "m", "t", "at", "rain", "ftemp", "hours", "src")])
        return judge

    def typed(f):
        return F.struct(text(f["sid"]).alias("sid"), text(f["zid"]).alias("zid"), text(f["at"]).alias("at"),
                        J.lax_double(f["m"]).alias("m"), J.lax_double(f["t"]).alias("t"),
                        J.lax_int(f["rain"]).alias("rain"), J.lax_double(f["ftemp"]).alias("ftemp"),
                        J.lax_int(f["hours"]).alias("hours"), text(f["src"]).alias("src"))

    def route(e):
        # Each payload member is looked up once, typed, then judged with the event type.
        p = F.try_parse_json(e["payload"])
        members = F.struct(*[J.either_field(p, c, s_).alias(k) for k, (c, s_) in names.items()])
        return J.let(J.let(members, typed), judged(e["event_type"]))

    good = parsed.filter(F.col("reason").isNull()).select(
        "topic", "partition", "offset", "record_time", J.unpack(J.let(F.struct("event_type", "payload"), route)))
    staged = good.select("topic", "partition", "offset", F.col("record_time").alias("received_at"),
                         "kind", "reason",
                         *[F.col(k).alias("_" + k) for k in ("sid", "zid", "m", "t", "at", "rain", "ftemp",
                                                             "hours", "src")])
    rd, fc = F.col("kind") == "reading", F.col("kind") == "forecast"
    return staged.select(
        "topic", "partition", "offset", "received_at", "kind", "reason",
        F.when(rd, F.col("_sid")).alias("sensor_id"),
        F.when(rd | fc, F.col("_zid")).alias("zone_id"),
        F.when(rd, F.col("_m")).alias("soil_moisture_percent"),
        F.when(rd, F.col("_t")).alias("soil_temperature_celsius"),
        F.when(rd, F.col("_at")).alias("measured_at"),
        F.when(fc, F.col("_rain")).alias("rain_probability_percent"),
        F.when(fc, F.col("_ftemp")).alias("forecast_temperature_celsius"),
        F.when(fc, F.col("_hours")).alias("forecast_window_hours"),
        F.when(fc, F.col("_src")).alias("source"),
    )


def quarantine_events(parsed: DataFrame) -> DataFrame:
    """Dead-letter rows: unparsable records, unknown event types, unsupported versions."""
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason"))
              .when(~F.col("event_type").isin(*C.CONTRACT_EVENT_TYPES), F.lit(C.UNKNOWN_EVENT_TYPE))
              .when(F.col("event_version") != C.EVENT_VERSION, F.lit(C.UNSUPPORTED_VERSION)))
    return (parsed.select("topic", "partition", "offset", reason.alias("reason"), "value_text")
            .filter(F.col("reason").isNotNull()))


def prescribed_key(event_type: Column, payload_text: Column) -> Column:
    """Partition key an event type prescribes: sensor id for readings, zone id otherwise.

    Either name form (camelCase or snake_case) is accepted; null when the
    member is missing or not a string.
    """
    def pick(p):
        k = F.when(event_type == C.SOIL_READING, J.either_field(p, "sensorId", "sensor_id")) \
            .otherwise(J.either_field(p, "zoneId", "zone_id"))
        return J.let(k, lambda v: F.when(J.is_string(v), J.as_string(v)))
    return J.let(F.try_parse_json(payload_text), pick)


def partition_key_audit(parsed: DataFrame) -> DataFrame:
    """Records whose key is null, empty, or not the key their event type prescribes."""
    good = parsed.filter(F.col("reason").isNull())
    expected = prescribed_key(F.col("event_type"), F.col("payload"))
    staged = good.select("topic", "partition", "offset", "event_type", "key_text",
                         expected.alias("expected_key"))
    issue = (F.when(F.col("key_text").isNull(), F.lit("NULL_KEY"))
             .when(F.col("key_text") == "", F.lit("EMPTY_KEY"))
             .when(F.col("expected_key").isNull() | (F.col("key_text") != F.col("expected_key")),
                   F.lit("MISMATCH")))
    return staged.withColumn("issue", issue).filter(F.col("issue").isNotNull())


def topic_for_event_type(event_type: Column) -> Column:
    expr = None
    for et, topic in C.TOPIC_OF_EVENT_TYPE.items():
        expr = (F.when(event_type == et, F.lit(topic)) if expr is None
                else expr.when(event_type == et, F.lit(topic)))
    return expr


def keyed_topic_records(events: DataFrame) -> DataFrame:
    """Name the topic and key of each enveloped event by its event type."""
    key = prescribed_key(F.col("event_type"), F.col("payload"))
    topic = topic_for_event_type(F.col("event_type"))
    return events.select("event_id", topic.alias("topic"),
                         F.when(topic.isNotNull(), key).alias("key"), F.col("value_text").alias("value"))


def event_type_census(parsed: DataFrame) -> DataFrame:
    return (parsed.groupBy("topic", "event_type", "event_version", "producer", "reason")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("event_id").alias("distinct_event_ids")))
