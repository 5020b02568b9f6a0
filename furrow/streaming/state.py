"""Tables that a stream keeps from one micro-batch to the next.

A batch reads the version of the batch before and writes its own, in one of two folders by turns.  So a batch
that runs again after a failure starts from the same version and gives the same result, and the number
of folders stays at two however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Kept:
    """The tables below ``path``, as micro-batch ``batch_id`` sees them."""

    def __init__(self, spark: SparkSession, path: str, batch_id: int):
        self.spark, self.path, self.batch_id = spark, path, batch_id

    def _table(self, name: str, batch_id: int) -> str:
        return f"{self.path}/{name}/version={batch_id % 2}"

    def before(self, name: str, schema: str) -> DataFrame:
        """The table as the batch before left it; empty in the first batch."""
        if self.batch_id == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._table(name, self.batch_id - 1))

    def keep(self, name: str, table: DataFrame) -> DataFrame:
        """Write the table for the next batch, and return what was written."""
        path = self._table(name, self.batch_id)
        table.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)
