"""Size of written tables."""

import glob
import os

from pyspark.sql import functions as F

from furrow.functions.ids import uuid_from
from furrow.sources import sinks


def test_written_ids_take_little_more_than_their_bits(spark, out_dir):
    """An id has 122 random bits in 36 characters."""
    ids = spark.range(50_000).select(uuid_from("test", F.col("id")).alias("event_id"))
    assert sinks.write_table(ids, f"{out_dir}/ids").distinct().count() == 50_000
    assert sum(map(os.path.getsize, glob.glob(f"{out_dir}/ids/*.parquet"))) < 50_000 * 24
