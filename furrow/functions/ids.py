"""Deterministic, UUID-shaped identifiers.

Random ids would change when a task is retried and could not be checked, so
ids are derived from a 128-bit hash of the event kind and the identity of its
source row (a landing id, or a zone and tick).  Distinct sources give distinct
ids even when their payloads are identical.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _hex64(*cols: Column) -> Column:
    return F.lpad(F.lower(F.hex(F.xxhash64(*cols))), 16, "0")


def uuid_from(kind: str, *cols: Column) -> Column:
    """UUID-shaped text (version nibble 5) from a hash of ``kind`` and ``cols``."""
    h = F.concat(_hex64(F.lit(kind + "/hi"), *cols), _hex64(F.lit(kind + "/lo"), *cols))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(F.lit("a"), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )
