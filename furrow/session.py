"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC so that wire times and hour buckets are
# stable, AQE so that shuffle partitions and skewed joins are re-planned from
# runtime sizes, and a broadcast threshold so that only dimension sides whose
# measured size is under it are broadcast (sort-merge join otherwise).  Most of
# what jobs write are random ids in hexadecimal digits, which zstd halves and
# snappy leaves as they are.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    # Of a key that a JSON object repeats, the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "furrow",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their outputs, streaming checkpoints and lineage-cutting
    tables below it when the caller names no folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("set spark.checkpoint.dir to a shared folder, or pass an output folder")
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None, tables_dir: str | None = None) -> str:
    """Output folder of one job: the caller's folder, else one under the shared folder.

    The default folder is scoped by the input folder and new for each run, so a
    run never changes what another one, earlier or at the same time, has written.
    """
    if out_dir:
        return out_dir.rstrip("/")
    scope = hashlib.sha1((tables_dir or "").rstrip("/").encode()).hexdigest()[:12]
    return new_folder(f"{shared_dir(spark)}/furrow-jobs/{job}/{scope}")


def new_folder(parent: str) -> str:
    """A path below ``parent`` that nothing else uses."""
    return f"{parent}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)
