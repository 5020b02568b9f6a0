"""Event payloads against their published contracts."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow import contracts as C
from furrow.functions import jsonx as J
from furrow.functions.times import parse_rfc3339

MISSING, INVALID, UNEXPECTED = "MISSING", "INVALID", "UNEXPECTED"
ENVELOPE = ["topic", "partition", "offset", "event_id", "occurred_at", "correlation_id"]


def _issue(key, value):
    """What is wrong with the value of a required key, or null."""
    text = F.when(J.is_string(value), J.as_string(value))
    valid = (F.when(key.rlike(C.NUMBER_KEYS), J.is_number(value))
             .when(key.rlike(C.TIME_KEYS), parse_rfc3339(text).isNotNull())
             .when(key == "decision", text.isin(C.START_IRRIGATION, C.SKIP_IRRIGATION))
             .otherwise(text.isNotNull()))
    return F.when(J.is_absent(value), F.lit(MISSING)).when(~F.coalesce(valid, F.lit(False)), F.lit(INVALID))


def payload_issues(parsed: DataFrame) -> DataFrame:
    """Events of the contracts, each with its ``issues``: the offending keys of its payload and why they offend."""
    required = F.create_map(*[part for event_type, keys in C.PAYLOAD_KEYS.items()
                              for part in (F.lit(event_type), F.array(*[F.lit(k) for k in keys]))])

    def judge(e):
        known = F.transform(e["required"], lambda key: J.let(
            F.try_element_at(e["members"], key), lambda value: F.struct(key.alias("field"), _issue(key, value).alias("issue"))))
        others = F.transform(F.array_except(F.map_keys(e["members"]), e["required"]),
                             lambda key: F.struct(key.alias("field"), F.lit(UNEXPECTED).alias("issue")))
        return F.concat(F.filter(known, lambda k: k["issue"].isNotNull()), others)

    events = parsed.filter(F.col("reason").isNull() & (F.col("event_version") == C.EVENT_VERSION)
                           & F.col("event_type").isin(*C.PAYLOAD_KEYS))
    members = F.try_variant_get(F.try_parse_json("payload"), "$", "map<string,variant>")
    payload = F.struct(required[F.col("event_type")].alias("required"), members.alias("members"))
    return events.select(*ENVELOPE, "event_type", "payload", J.let(payload, judge).alias("issues"))


def column_name(key: str) -> str:
    return re.sub("(?<=[a-z])(?=[A-Z])", "_", key).lower()


def typed_events(checked: DataFrame, event_type: str) -> DataFrame:
    """The records of one event type without an issue, their payload in columns: numbers, times and texts."""
    keys = C.PAYLOAD_KEYS[event_type]
    schema = ", ".join(f"{k} {'DOUBLE' if re.search(C.NUMBER_KEYS, k) else 'STRING'}" for k in keys)
    good = checked.filter((F.col("event_type") == event_type) & (F.size("issues") == 0))
    rows = good.select(*ENVELOPE, F.from_json("payload", schema).alias("p"))
    return rows.select(*ENVELOPE, *[(parse_rfc3339(F.col(f"p.{k}")) if re.search(C.TIME_KEYS, k) else F.col(f"p.{k}"))
                                    .alias(column_name(k)) for k in keys])
