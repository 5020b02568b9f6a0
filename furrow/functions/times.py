"""RFC 3339 parsing and the whole-second UTC wire format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.contracts import WIRE_TIME_FORMAT

# Date, 'T', time, optional fraction, then 'Z' or a +hh:mm / -hh:mm offset.
RFC3339_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"


def parse_rfc3339(text: Column) -> Column:
    """Instant of an RFC 3339 timestamp with a zone; null for anything else.

    Spark's own parser also takes bare dates and zone-less times, so the text
    is first matched against the strict pattern.
    """
    return F.when(text.rlike(RFC3339_PATTERN), F.try_to_timestamp(text))


def wire_time(ts: Column) -> Column:
    """Whole-second UTC text such as 2026-06-23T14:30:00Z (fractions truncated)."""
    return F.date_format(ts, WIRE_TIME_FORMAT)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("bigint")


def lag_seconds(later: Column, earlier: Column) -> Column:
    """Signed difference in seconds, as double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
