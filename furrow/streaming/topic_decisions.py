"""The prediction service as a stream: readings and forecasts topics in, one decision per zone and minute out.

Records of a topic partition come in the order of their offsets, but partitions may lag behind one another.
So the stream keeps how far each partition has come, and a window closes when the slowest one has passed
its tick.  A record at or below a partition's last offset is a copy and is left out, whichever batch it comes in.

A partition that stays silent holds all windows back; producers that may fall silent send a record without a
value from time to time, which only moves the partition on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow import contracts as C
from furrow.operators import decisions as D
from furrow.operators import envelopes as E
from furrow.session import configure
from furrow.sources import tables as T
from furrow.sources.topics import as_records
from furrow.streaming.jobs import FILES_PER_TRIGGER, read_landed, start
from furrow.streaming.state import Kept
from furrow.streaming.windows import closed_windows

PROGRESS = "topic string, partition int, last_time timestamp, last_offset long"


def passed(progress: DataFrame, partitions: DataFrame):
    """The time that every one of the ``partitions`` has reached, or None."""
    reached = partitions.join(progress, ["topic", "partition"], "left").agg(
        F.min("last_time").alias("time"), F.count_if(F.col("last_time").isNull()).alias("silent")).first()
    return None if reached["silent"] else reached["time"]


def topic_decisions_stream(spark: SparkSession, topic_landing: str | DataFrame, partitions: DataFrame, out_dir: str,
                           topics: tuple[str, ...] = C.ALL_TOPICS,
                           size_seconds: int = C.WINDOW_SIZE_SECONDS, slide_seconds: int = C.WINDOW_SLIDE_SECONDS,
                           max_files_per_trigger: int = FILES_PER_TRIGGER, available_now: bool = True) -> StreamingQuery:
    """Publish a decision per zone and tick from the topic log, SKIP decisions included.

    Events count by their type, whichever of the ``topics`` they were sent to.  ``partitions`` lists the (topic,
    partition) pairs to wait for; the topic that the decisions go back to should not be among them.  Written below ``out_dir``, by batch: the
    ``decisions``, their events as records of the decisions ``topics``, and the records ``set_aside`` with their reason.
    """
    configure(spark)
    raw = read_landed(spark, topic_landing, T.TOPIC_LOG, max_files_per_trigger)
    records = as_records(raw.filter(F.col("topic").isin(*topics)))
    partitions = partitions.select("topic", "partition").distinct()

    def decide(batch: DataFrame, batch_id: int) -> None:
        kept = Kept(spark, f"{out_dir}/state", batch_id)
        place = ["topic", "partition"]
        progress = kept.before("progress", PROGRESS)
        new = batch.join(progress.select(*place, "last_offset"), place, "left").filter(
            F.col("last_offset").isNull() | (F.col("offset") > F.col("last_offset"))).drop("last_offset")
        new = new.dropDuplicates([*place, "offset"]).persist()
        since = passed(progress, partitions)
        moved = new.select(*place, F.col("record_time").alias("last_time"), F.col("offset").alias("last_offset"))
        until = passed(kept.keep("progress", progress.unionByName(moved).groupBy(*place).agg(
            F.max("last_time").alias("last_time"), F.max("last_offset").alias("last_offset"))), partitions)

        parsed = E.parse_events(new)
        routed = E.route_events(parsed).persist()
        unread = parsed.filter(F.col("reason").isNotNull() & (F.col("reason") != C.NULL_VALUE))
        (unread.select(*place, "offset", "reason").unionByName(
            routed.filter(F.col("kind") == "rejected").select(*place, "offset", "reason"))
         .write.mode("overwrite").parquet(f"{out_dir}/set_aside/batch_id={batch_id}"))
        forecasts = routed.filter(F.col("kind") == "forecast").select(
            "zone_id", F.col("received_at").alias("known_at"), F.col("partition").cast("long").alias("part"),
            F.col("offset").alias("position"), F.col("rain_probability_percent").alias("rain"))
        windows = closed_windows(routed.filter(F.col("kind") == "reading"), forecasts, kept, since, until,
                                 size_seconds, slide_seconds)
        decision, confidence = D.decision_of(F.col("avg_soil_moisture_percent"), F.col("rain_probability_percent"))
        path = f"{out_dir}/decisions/batch_id={batch_id}"
        decided = windows.drop("has_forecast").withColumns({"decision": decision, "confidence_score": confidence})
        decided.write.mode("overwrite").parquet(path)
        events = D.decision_events(spark.read.schema(decided.schema).parquet(path).withColumn(
            "model_version", F.lit(C.MODEL_VERSION)), size_seconds)
        (events.select(F.col("zone_id").alias("key"), "value").write.mode("overwrite")
         .parquet(f"{out_dir}/topics/topic={C.TOPIC_DECISIONS}/batch_id={batch_id}"))
        routed.unpersist()
        new.unpersist()

    return start(records, decide, f"{out_dir}/checkpoint", available_now)
