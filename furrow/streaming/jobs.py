"""Streaming twins of the ingest, approval, archive, dedupe and aggregation jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from furrow import contracts as C
from furrow.operators import approvals as A
from furrow.operators import envelopes as E
from furrow.operators import forecasts as FC
from furrow.operators import readings as R
from furrow.operators.intervals import merge_intervals, outside
from furrow.plans.forecasts import published_forecasts
from furrow.plans.ingest import published_readings, quarantined_posts
from furrow.plans.approve import OUTCOME_COLUMNS
from furrow.session import configure, path_exists
from furrow.sources import tables as T
from furrow.sources.topics import as_records
from furrow.streaming.state import Kept


# Landed files that one micro-batch takes at most; a job that was down catches up in steps of this size.
FILES_PER_TRIGGER = 1000


def read_landed(spark: SparkSession, source: str | DataFrame, schema: str,
                max_files_per_trigger: int = FILES_PER_TRIGGER, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files landing in a folder, oldest first, or any streaming source.

    ``source`` is the folder, or a streaming DataFrame with the same columns, such as
    topics read by ``sources.topics.read_kafka(..., stream=True)``.  Each micro-batch
    takes at most ``max_files_per_trigger`` files, or, when ``max_bytes_per_trigger``
    is given, files up to about that many bytes.
    """
    if isinstance(source, DataFrame):
        return source
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _batch_writer(outputs):
    """A foreachBatch function writing each named output to ``<path>/batch_id=<id>``.

    ``outputs`` maps an output path to a function of the batch DataFrame.
    Overwrite mode makes a replayed batch replace its own files.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for path, make in outputs.items():
            make(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        batch.unpersist()
    return write


def start(stream: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by a batch writer (without the batch id)."""
    return spark.read.parquet(path).drop("batch_id")


# Batches of changes after which a change log is merged into its base.
MERGED_EVERY = 50


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    cols = [c for c in rows.columns if c not in (*keys, "batch_id")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("r"), F.max("batch_id").alias("batch_id"))
    return newest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols], "batch_id")


def log_changes(changes: DataFrame, path: str, batch_id: int, keys: list[str], merged_every: int = MERGED_EVERY) -> None:
    """Add a batch's changed rows to the log of a keyed table, which ``latest_per_key`` reads.

    Every ``merged_every`` batches the log is merged into a new base and its folders are written anew, so their
    number stays bounded.  A batch that runs again replaces what it wrote.
    """
    spark, slot = changes.sparkSession, batch_id % merged_every
    changes.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{path}/changes-{slot}")
    if slot == merged_every - 1:
        new = batch_id // merged_every % 2
        parts = [f"{path}/changes-{i}" for i in range(merged_every)] + [f"{path}/base-{1 - new}"] * (batch_id >= merged_every)
        _newest(spark.read.parquet(*parts), keys).write.mode("overwrite").parquet(f"{path}/base-{new}")


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The keyed table that a log of changed rows stands for: per key, the row of the latest batch."""
    return _newest(spark.read.parquet(f"{path}/*-*"), keys).drop("batch_id")


def replace_rows(changes: DataFrame, path: str, batch_id: int, key: str) -> None:
    """Write a new version of a keyed table: the changed rows, and the others of the version before.

    For tables with a row per zone.  A batch reads one earlier version, not the whole
    history, and a batch that runs again starts from the same one.
    """
    changes = changes.persist()
    table = changes
    if batch_id > 0:
        before = changes.sparkSession.read.parquet(f"{path}/batch_id={batch_id - 1}")
        table = changes.unionByName(before.join(changes.select(key), key, "left_anti"))
    table.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    changes.unpersist()


def current_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table kept by ``replace_rows``."""
    versions = spark.read.parquet(path)
    newest = versions.agg(F.max("batch_id")).first()[0]
    return versions.filter(F.col("batch_id") == newest).drop("batch_id")


def ingest_readings_stream(spark: SparkSession, landing_dir: str | DataFrame, out_dir: str,
                           max_files_per_trigger: int = FILES_PER_TRIGGER, available_now: bool = True,
                           max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Posts -> reading events and quarantine, stateless, exactly once per post."""
    configure(spark)
    posts = read_landed(spark, landing_dir, T.READING_POSTS, max_files_per_trigger, max_bytes_per_trigger)
    validated = R.validate_posts(posts)
    fn = _batch_writer({f"{out_dir}/published": published_readings,
                        f"{out_dir}/quarantine": quarantined_posts})
    return start(validated, fn, f"{out_dir}/checkpoint", available_now)


def ingest_forecasts_stream(spark: SparkSession, landing_dir: str | DataFrame, zones: DataFrame, out_dir: str,
                            max_files_per_trigger: int = FILES_PER_TRIGGER, available_now: bool = True,
                            hours_requested: int = C.DEFAULT_FORECAST_HOURS) -> StreamingQuery:
    """Weather replies -> forecast events of monitored zones (stream-static join) and quarantine."""
    configure(spark)
    replies = read_landed(spark, landing_dir, T.WEATHER_RESPONSES, max_files_per_trigger)
    summary = FC.forecast_summary(FC.decode_forecasts(replies), hours_requested)

    def published(batch):
        return published_forecasts(FC.zone_forecast_events(batch, zones)).drop("occurred_at")

    def quarantine(batch):
        return batch.filter(F.col("reason").isNotNull()).select("response_id", "zone_id", "fetched_at", "reason")

    fn = _batch_writer({f"{out_dir}/published": published, f"{out_dir}/quarantine": quarantine})
    return start(summary, fn, f"{out_dir}/checkpoint", available_now)


POSITION = ["topic", "partition", "offset"]


def first_copies(batch: DataFrame, batch_id: int, keys: list[str], day: Column, seen_dir: str) -> DataFrame:
    """The rows of a micro-batch whose ``keys`` no earlier one held, each once, with their ``day``.

    Of copies in one batch the earliest counts, then the one with the smallest topic, partition and offset.
    Copies have the same day, so a batch is compared only with the keys written
    for its own days.  However late a record comes, it is kept.
    """
    spark = batch.sparkSession
    place = ["record_time", *POSITION]
    rows = batch.withColumn("day", day)
    others = [c for c in rows.columns if c not in (*keys, *place)]
    rows = rows.groupBy(*keys).agg(F.min(F.struct(*place, *others)).alias("r")).select(*keys, "r.*")
    held = rows.select(*keys, "day")
    if path_exists(spark, seen_dir):
        days = [row["day"] for row in held.select("day").distinct().collect()]  # the few days of one batch
        seen = spark.read.schema(StructType([*held.schema, StructField("batch_id", LongType())])).parquet(seen_dir)
        seen = seen.filter((F.col("batch_id") < batch_id) & F.col("day").isin(days))
        rows = rows.join(seen.select(*keys), keys, "left_anti")
    (rows.select(*keys, "day").write.mode("overwrite").partitionBy("day").parquet(f"{seen_dir}/batch_id={batch_id}"))
    return rows


# Offsets of a topic partition that one task looks up together.  Their records pass through that task with their texts,
# so a batch of one busy partition needs many spans.
OFFSET_SPAN = 5_000


def new_records(batch: DataFrame, kept: Kept) -> DataFrame:
    """The records of a micro-batch that no earlier one held, each once, however late they come.

    What has been seen is kept as runs of offsets per topic partition.  Offsets are almost gapless, so these are few,
    and a batch costs the same whether it is the first of the day or the last.
    """
    rows = batch.dropDuplicates(POSITION).withColumn("log", F.concat_ws("/", "topic", "partition"))
    seen = kept.before("seen", "log string, start long, end long")
    own = rows.select("log", F.col("offset").alias("start"), (F.col("offset") + 1).alias("end"))
    kept.keep("seen", merge_intervals(seen.unionByName(own), "log", span=OFFSET_SPAN))
    return outside(rows, seen, "log", "offset", OFFSET_SPAN).drop("log")


def approve_decisions_stream(spark: SparkSession, landing_dir: str | DataFrame, zones: DataFrame, out_dir: str,
                             max_files_per_trigger: int = FILES_PER_TRIGGER, available_now: bool = True) -> StreamingQuery:
    """Decision records -> Started/Rejected events against the static zone table."""
    configure(spark)
    raw = read_landed(spark, landing_dir, T.TOPIC_LOG, max_files_per_trigger)
    # Texts stay behind: records are compared and kept with the few columns of their requests.
    recs = A.requests_by_record(as_records(raw.filter(F.col("topic") == C.TOPIC_DECISIONS)))

    def outcomes(reqs):
        evaluated = A.evaluate_zone_rules(A.zone_lookup_join(reqs, zones))
        return A.outcome_events(evaluated, ["topic", "partition", "offset"], "record_time").select(*OUTCOME_COLUMNS)

    def unknown(reqs):
        return A.unknown_zone_decisions(reqs, zones).select("topic", "partition", "offset", "event_id",
                                                            "correlation_id", "zone_id")

    write = _batch_writer({f"{out_dir}/published": outcomes, f"{out_dir}/unknown_zone_decisions": unknown})

    def approve(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new = new_records(batch, Kept(spark, f"{out_dir}/state", batch_id))
        write(new.filter(F.col("event_id").isNotNull()), batch_id)
        batch.unpersist()

    return start(recs, approve, f"{out_dir}/checkpoint", available_now)


def archive_topic_log_stream(spark: SparkSession, landing_dir: str | DataFrame, out_dir: str,
                             max_files_per_trigger: int = FILES_PER_TRIGGER, available_now: bool = True) -> StreamingQuery:
    """Archive each record once, however late, as files partitioned by batch, topic and UTC day."""
    configure(spark)
    records = as_records(read_landed(spark, landing_dir, T.TOPIC_LOG, max_files_per_trigger))

    def archive(batch: DataFrame, batch_id: int) -> None:
        rows = new_records(batch, Kept(spark, f"{out_dir}/state", batch_id)).withColumn("day", F.to_date("record_time"))
        rows.write.mode("overwrite").partitionBy("topic", "day").parquet(f"{out_dir}/archive/batch_id={batch_id}")

    return start(records, archive, f"{out_dir}/checkpoint", available_now)


def dedupe_events_stream(spark: SparkSession, landing_dir: str | DataFrame, out_dir: str, max_files_per_trigger: int = FILES_PER_TRIGGER,
                         available_now: bool = True) -> StreamingQuery:
    """Drop redelivered events: of each event id, the first copy to arrive is kept."""
    configure(spark)
    records = as_records(read_landed(spark, landing_dir, T.TOPIC_LOG, max_files_per_trigger))
    # Texts and payloads stay behind: a batch is held and compared by its ids alone.
    parsed = E.parse_events(records).filter(F.col("reason").isNull()).select(
        "event_id", "record_time", "topic", "partition", "offset", "event_type", "occurred_at")
    write = _batch_writer({f"{out_dir}/events": lambda b: b.select("event_id", "topic", "partition", "offset", "event_type")})

    def keep_first(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write(first_copies(batch, batch_id, ["event_id"], F.substring("occurred_at", 1, 10), f"{out_dir}/seen"), batch_id)
        batch.unpersist()

    return start(parsed, keep_first, f"{out_dir}/checkpoint", available_now)


def ingest_quality_counts_stream(spark: SparkSession, landing_dir: str | DataFrame, out_dir: str,
                                 max_files_per_trigger: int = FILES_PER_TRIGGER, available_now: bool = True,
                                 delay: str = "10 minutes") -> StreamingQuery:
    """Running posts per arrival hour and outcome; each batch upserts the hours it changed."""
    configure(spark)
    posts = read_landed(spark, landing_dir, T.READING_POSTS, max_files_per_trigger)
    outcome = F.when(F.col("accepted"), F.lit("ACCEPTED")).otherwise(F.col("reason"))
    counts = (R.validate_posts(posts).withWatermark("received_at", delay)
              .groupBy(F.window("received_at", "1 hour").alias("w"), outcome.alias("outcome"))
              .agg(F.count(F.lit(1)).alias("posts"))
              .select(F.col("w.start").alias("hour"), "outcome", "posts"))

    def fn(batch: DataFrame, batch_id: int) -> None:
        log_changes(batch, f"{out_dir}/counts", batch_id, ["hour", "outcome"])

    writer = (counts.writeStream.outputMode("update").foreachBatch(fn)
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def latest_forecast_stream(spark: SparkSession, landing_dir: str | DataFrame, zones: DataFrame, out_dir: str,
                           max_files_per_trigger: int = FILES_PER_TRIGGER, available_now: bool = True) -> StreamingQuery:
    """Keep the latest forecast per zone; each batch writes a new version of that table."""
    configure(spark)
    replies = read_landed(spark, landing_dir, T.WEATHER_RESPONSES, max_files_per_trigger)
    summary = FC.forecast_summary(FC.decode_forecasts(replies))
    path = f"{out_dir}/latest"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        found = FC.latest_forecast(FC.zone_forecast_events(batch, zones))
        if batch_id > 0:
            found = FC.latest_forecast(found.unionByName(spark.read.parquet(f"{path}/batch_id={batch_id - 1}")))
        found.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = summary.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{out_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()
