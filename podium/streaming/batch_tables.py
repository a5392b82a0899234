"""Small tables that a stream carries from one micro-batch to the next.

Each batch writes its tables under its own id and reads those of the batch before.
A batch that is run again after a failure replaces its own tables, so nothing
is counted or reported twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.streaming.feed_stream import _read_or_empty


class BatchTables:
    def __init__(self, spark: SparkSession, folder: str, batch_id: int):
        self.spark, self.folder, self.batch_id = spark, folder, batch_id

    def before(self, name: str, schema: str) -> DataFrame:
        """The table as the previous batch left it; no rows before the first batch."""
        empty = self.spark.createDataFrame([], schema)
        if self.batch_id == 0:
            return empty
        return _read_or_empty(self.spark, f"{self.folder}/{name}/batch_id={self.batch_id - 1}", empty.schema)

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Write the table for this batch and read it back."""
        path = f"{self.folder}/{name}/batch_id={self.batch_id}"
        table.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)


def all_batches(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """What all batches wrote to a table, with their ``batch_id``."""
    empty = spark.createDataFrame([], f"{schema}, batch_id int")
    return _read_or_empty(spark, f"{folder}/{name}", empty.schema).select(*empty.columns)
