"""Announced staging files that did not arrive on their day, followed over two streams.

Announcements and deliveries are read side by side, in whatever order they come. The
stream's state has one small row per file. A file is reported once, in the
batch in which its day is known to be over: when a row of a later staged day has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.streaming.batch_tables import BatchTables, all_batches
from podium.streaming.feed_stream import _run, read_landing

MANIFEST = "file_path string, stage_day date, declared_rows long, arrived_at timestamp, checksum string"
FILES = "file_path string, stage_day date, llegada date"
CLOCK = "today date"

#: The same result in DuckDB over both whole tables.
MISSING_FILES_SQL = """
WITH announced AS (SELECT file_path, min(stage_day) AS stage_day FROM stage_manifest GROUP BY file_path),
arrived AS (SELECT source_file AS file_path, min(stage_day) AS llegada FROM medal_feed GROUP BY source_file)
SELECT file_path, stage_day, llegada FROM announced LEFT JOIN arrived USING (file_path)
WHERE llegada IS NULL OR llegada > stage_day
"""


def _missed(files: DataFrame) -> DataFrame:
    return files.where(F.col("stage_day").isNotNull() & (F.col("llegada").isNull() | (F.col("llegada") > F.col("stage_day"))))


def _known(files: DataFrame) -> DataFrame:
    """One row per file: first day announced, first day arrived."""
    return files.groupBy("file_path").agg(F.min("stage_day").alias("stage_day"), F.min("llegada").alias("llegada"))


def _report_batch(changed: DataFrame, tables: BatchTables) -> None:
    changed = tables.write("files", changed)
    clock = tables.before("clock", CLOCK).union(changed.select("latest"))
    clock = tables.write("clock", clock.agg(F.max("today").alias("today")))
    waiting = _missed(_known(tables.before("waiting", FILES).union(changed.select("file_path", "stage_day", "llegada"))))
    waiting = waiting.crossJoin(F.broadcast(clock))  # one row
    over = F.coalesce(F.col("stage_day") < F.col("today"), F.lit(False))
    earlier = all_batches(tables.spark, tables.folder, "reported", FILES).where(F.col("batch_id") < tables.batch_id)
    due = waiting.where(over).join(earlier.select("file_path"), "file_path", "left_anti")
    tables.write("reported", due.select("file_path", "stage_day", "llegada"))
    tables.write("waiting", waiting.where(~over).select("file_path", "stage_day", "llegada"))


def reported_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Files reported so far, each once, with the batch that reported it."""
    return all_batches(spark, out_dir, "reported", FILES)


def stream_missing_files(
    spark: SparkSession, manifest_dir: str, landing_dir: str, out_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Follow what has come since the last run, and return all missing files as if both streams ended here.

    Returns ``file_path``, the announced ``stage_day``, and ``llegada``, the later day on which the
    file arrived after all. Feed files must land in the order of their staged days.
    """
    manifest = spark.readStream.schema(MANIFEST).option("maxFilesPerTrigger", files_per_batch)
    announced = manifest.option("recursiveFileLookup", "true").parquet(manifest_dir)
    delivered = read_landing(spark, landing_dir, files_per_batch)
    no_day = F.lit(None).cast("date")
    events = announced.select("file_path", "stage_day", no_day.alias("llegada")).union(
        delivered.select("source_file", no_day, "stage_day")
    )
    files = events.groupBy("file_path").agg(
        F.min("stage_day").alias("stage_day"), F.min("llegada").alias("llegada"), F.max("llegada").alias("latest")
    )

    def report(batch: DataFrame, batch_id: int) -> None:
        _report_batch(batch, BatchTables(batch.sparkSession, out_dir, batch_id))

    _run(
        files.writeStream.outputMode("update")
        .foreachBatch(report)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/files")
    )
    return _missed(_known(all_batches(spark, out_dir, "files", FILES).select("file_path", "stage_day", "llegada")))
