"""Intervals and running totals along time, for keys with any number of rows.

Times are whole microseconds.  A running total of a key is taken in spans of time: within a span by a window,
across spans by a small table of totals.  So the rows of one busy key are spread over as many tasks as
they have spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN = 3600 * 1_000_000


def in_spans(rows: DataFrame, time_col: str, span: int = SPAN) -> DataFrame:
    return rows.withColumn("span", F.floor(F.col(time_col) / span))


def add_earlier(rows: DataFrame, key: str, how, *columns: str) -> DataFrame:
    """Add, as ``earlier_<column>``, what ``how`` makes of a column in the key's spans before the row's own."""
    before = Window.partitionBy(key).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(key, "span").agg(*[how(c).alias(c) for c in columns]).select(
        key, "span", *[how(c).over(before).alias(f"earlier_{c}") for c in columns])
    # Rows that are few enough to be broadcast would all come out in the task that holds their key's totals.
    return rows.join(totals.hint("merge"), [key, "span"])


def merge_intervals(rows: DataFrame, key: str, *totals: Column, span: int = SPAN) -> DataFrame:
    """Each key's maximal sets of intervals [start, end] that overlap or touch, directly or through others.

    One row per set: the key, its earliest ``start`` and latest ``end``, and the ``totals`` of its intervals.
    """
    def along(last: int):
        return Window.partitionBy(key, "span").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, last)

    rows = add_earlier(in_spans(rows, "start", span), key, F.max, "end")
    reach = F.greatest(F.max("end").over(along(-1)), "earlier_end")
    rows = rows.withColumn("first", F.when(reach.isNull() | (F.col("start") > reach), F.col("start")))
    rows = add_earlier(rows, key, F.max, "first")
    rows = rows.withColumn("set", F.greatest(F.max("first").over(along(0)), "earlier_first"))
    return rows.groupBy(key, F.col("set").alias("start")).agg(F.max("end").alias("end"), *totals)


def outside(points: DataFrame, intervals: DataFrame, key: str, at: str, span: int = SPAN) -> DataFrame:
    """The points that lie in none of their key's intervals [start, end)."""
    marks = intervals.select(key, F.col("start").alias(at), F.col("end").alias("_end"))
    rows = points.withColumn("_point", F.lit(True)).unionByName(marks, allowMissingColumns=True)
    rows = add_earlier(in_spans(rows, at, span), key, F.max, "_end")
    along = Window.partitionBy(key, "span").orderBy(at, F.col("_point").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reach = F.coalesce(F.greatest(F.max("_end").over(along), "earlier__end") <= F.col(at), F.lit(True))
    return rows.withColumn("_free", reach).filter("_point AND _free").select(points.columns)


def range_sums(points: DataFrame, ranges: DataFrame, key: str, ids: list[str], sums: list[str]) -> DataFrame:
    """The ``sums`` of all points of the same key in each range [low, high], by the range's ``ids``.

    A range's sum is the running total at its end less that before its start, so no point meets a range.
    Ranges without points have sums of 0; a range that ends before it starts holds none.
    """
    before = F.least(F.col("low"), F.col("high") + 1) - 1
    ends = F.array(F.struct(F.col("high").alias("at"), F.lit(True).alias("adds")),
                   F.struct(before.alias("at"), F.lit(False).alias("adds")))
    marks = ranges.select(*ids, F.col(key).alias("_key"), F.explode(ends).alias("_mark")).select(
        *ids, "_key", "_mark.at", "_mark.adds", *[F.lit(0).alias(c) for c in sums])
    values = points.groupBy(F.col(key).alias("_key"), "at").agg(*[F.sum(c).alias(c) for c in sums])
    rows = add_earlier(in_spans(values.unionByName(marks, allowMissingColumns=True), "at"), "_key", F.sum, *sums)
    along = Window.partitionBy("_key", "span").orderBy("at", F.col("adds").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = {c: F.sum(c).over(along) + F.coalesce(f"earlier_{c}", F.lit(0)) for c in sums}
    found = rows.select(*ids, "adds", *[t.alias(c) for c, t in totals.items()]).filter(F.col("adds").isNotNull())
    return found.groupBy(*ids).agg(*[F.sum(F.when(F.col("adds"), F.col(c)).otherwise(-F.col(c))).alias(c) for c in sums])
