"""Sensor replay CSV files, landed one row per physical line.

A file loads only when line 1 is exactly the expected header and every later
line has five comma-separated fields whose third and fourth are
floating-point numbers (NaN and infinities count; an empty field, a decimal
comma or other text does not).  A failing file yields one FAILED row; the
lines of a loaded file yield typed LOADED rows.  Ranges are not checked here.

File status is a two-phase aggregation per file joined back to the lines, so
a single very large file is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow import contracts as C

# Text accepted as a float: decimal or exponent forms, NaN, Inf/Infinity.
FLOAT_PATTERN = (r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[Ii][Nn][Ff]([Ii][Nn][Ii][Tt][Yy])?)$"
                 r"|^[Nn][Aa][Nn]$")


def csv_double(text):
    """A validated float field as double; NaN and the infinity spellings are explicit."""
    low = F.lower(text)
    return (F.when(low.rlike("^[+]?inf(inity)?$"), F.lit(float("inf")))
            .when(low.rlike("^-inf(inity)?$"), F.lit(float("-inf")))
            .when(low == "nan", F.lit(float("nan")))
            .otherwise(text.try_cast("double")))


def _line_failure(line_no, line):
    fields = F.split(line, ",", -1)
    good_numbers = (fields.getItem(2).rlike(FLOAT_PATTERN) & fields.getItem(3).rlike(FLOAT_PATTERN))
    return (F.when(line_no == 1, F.when(line != C.CSV_HEADER, F.lit(C.WRONG_HEADER)))
            .when((F.size(fields) != 5) | ~F.coalesce(good_numbers, F.lit(False)), F.lit(C.BAD_NUMBER)))


def file_status(lines: DataFrame) -> DataFrame:
    """Per file: status, failure (lowest failing line decides), data line count."""
    lines = lines.dropDuplicates(["file_name", "line_no"])
    marked = lines.select("file_name", "line_no", _line_failure(F.col("line_no"), F.col("line")).alias("f"))
    agg = marked.groupBy("file_name").agg(
        F.min_by("f", F.when(F.col("f").isNotNull(), F.col("line_no"))).alias("failure"),
        F.max((F.col("line_no") == 1).cast("int")).alias("has_header"),
        F.sum(F.when(F.col("line_no") > 1, 1).otherwise(0)).cast("bigint").alias("data_lines"))
    failure = F.when(F.col("has_header") == 0, F.lit(C.WRONG_HEADER)).otherwise(F.col("failure"))
    return agg.select("file_name", F.when(failure.isNull(), F.lit("LOADED")).otherwise(F.lit("FAILED"))
                      .alias("status"), failure.alias("failure"), "data_lines")


def scan_sensor_csv(lines: DataFrame) -> DataFrame:
    """Typed rows of loaded files, plus one FAILED row per failing file."""
    lines = lines.dropDuplicates(["file_name", "line_no"])
    status = file_status(lines)
    loaded = (lines.filter(F.col("line_no") > 1)
              .join(status.filter(F.col("status") == "LOADED").select("file_name"), "file_name", "left_semi"))
    fields = F.split(F.col("line"), ",", -1)
    rows = loaded.select(
        "file_name", "line_no", F.lit("LOADED").alias("status"),
        fields.getItem(0).alias("sensor_id"), fields.getItem(1).alias("zone_id"),
        csv_double(fields.getItem(2)).alias("soil_moisture_percent"),
        csv_double(fields.getItem(3)).alias("soil_temperature_celsius"),
        fields.getItem(4).alias("step"))
    failed = status.filter(F.col("status") == "FAILED").select(
        "file_name", F.lit(None).cast("bigint").alias("line_no"), "status",
        *[F.lit(None).cast(t).alias(c) for c, t in
          [("sensor_id", "string"), ("zone_id", "string"), ("soil_moisture_percent", "double"),
           ("soil_temperature_celsius", "double"), ("step", "string")]])
    return rows.unionByName(failed)


def read_replay_files(spark: SparkSession, path: str) -> DataFrame:
    """Read replay CSV files as (file_name, line_no, line), one row per physical line.

    Files are read as text, split by Spark like any large file.  Within a file,
    each split's lines carry consecutive row ids, so a line's number is the
    count of lines in the file's earlier splits plus its position in its own
    split: two small aggregations and a join, no per-file window.
    """
    raw = (spark.read.text(path)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("rid"), F.col("value").alias("line")))
    splits = raw.groupBy("file_name", "block").agg(F.min("rid").alias("first_rid"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "block", "first_rid",
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("lines_before"))
    return (raw.join(offsets, ["file_name", "block"])
            .select("file_name", (F.col("lines_before") + F.col("rid") - F.col("first_rid") + 1).alias("line_no"),
                    "line"))
