"""Streaming versions of the feed jobs.

Each job reads a landing folder of staged Parquet files as a stream (files are
taken in arrival order, a bounded number per micro-batch), processes everything
available with an ``availableNow`` trigger and stops. Progress lives in the
checkpoint folder, so a stopped job restarted with the same checkpoint neither
loses nor repeats input. Sinks are exactly-once: either Spark's file sink (with
its own commit log) or a ``foreachBatch`` writer that overwrites the folder of
its batch id, which makes a replayed batch replace its own earlier output.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.functions.cleanse import clean
from podium.functions.dates import utc_date
from podium.operators.quarantine import accept, quarantine
from podium.schema import FEED_COLUMNS, STAGED_FEED_SCHEMA, STAGING_COLUMNS, UNKNOWN_KEY


def read_landing(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The landing folder (any depth of sub-folders) as a stream with the staged feed schema."""
    return (
        spark.readStream.schema(STAGED_FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A sink folder's rows, or no rows when nothing was ever written to it."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def latest_by_batch(spark: SparkSession, path: str, keys: list[str], schema=None) -> DataFrame:
    """Per key, the row of the highest batch id in a ``foreachBatch`` update log."""
    if schema is not None:
        schema = T.StructType(schema.fields + [T.StructField("batch_id", T.IntegerType())])
    log = _read_or_empty(spark, path, schema) if schema is not None else spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return best.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def stream_bronze_split(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 1) -> dict:
    """Accepted rows to ``bronze`` and rejected rows with reasons to ``quarantine``, both exactly once."""
    source = read_landing(spark, landing_dir, files_per_batch)
    bronze = accept(source).select(*FEED_COLUMNS, "stage_day")
    rejected = quarantine(source).select(*FEED_COLUMNS, *STAGING_COLUMNS, "rejection_reason")
    for name, df in (("bronze", bronze), ("quarantine", rejected)):
        _run(
            df.writeStream.format("parquet")
            .option("path", f"{out_dir}/{name}")
            .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
            .outputMode("append")
        )
    return {"bronze": spark.read.parquet(f"{out_dir}/bronze"), "quarantine": spark.read.parquet(f"{out_dir}/quarantine")}


def stream_country_medal_counts(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Running medal counts per country and medal type, updated as files arrive.

    A stateful streaming aggregate in update mode: each batch emits the keys
    whose counts changed, with their running totals, into an update log; the
    current table is the latest row per key.
    """
    source = read_landing(spark, landing_dir, files_per_batch)
    counts = accept(source).groupBy(
        F.coalesce(clean("country_medal_wikidata_id"), F.lit(UNKNOWN_KEY)).alias("wikidata_id_pais"),
        F.col("medal").alias("tipo"),
    ).agg(F.count(F.lit(1)).alias("medallas"))
    log = f"{out_dir}/updates"
    _run(
        counts.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(log))
        .option("checkpointLocation", f"{out_dir}/_checkpoints/counts")
    )
    return latest_by_batch(spark, log, ["wikidata_id_pais", "tipo"], counts.schema)


def stream_dedup_deliveries(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Each distinct row content once, with its first staged day and first extraction time.

    Content is the 46-column tuple (NULLs equal). Each batch logs its own contents once,
    and equal contents of all batches are merged when the log is read. So copies arriving
    any number of days later are recognised, and no state grows with the stream.
    """

    def firsts(rows: DataFrame, day: str, extracted: str) -> DataFrame:
        return rows.groupBy(*FEED_COLUMNS).agg(
            F.min(day).alias("first_stage_day"), F.min(extracted).alias("first_extracted_at")
        )

    log = f"{out_dir}/updates"
    write = _batch_writer(log)
    source = read_landing(spark, landing_dir, files_per_batch)
    _run(
        source.writeStream.foreachBatch(lambda batch, batch_id: write(firsts(batch, "stage_day", "extracted_at"), batch_id))
        .option("checkpointLocation", f"{out_dir}/_checkpoints/dedup")
    )
    log_schema = firsts(source, "stage_day", "extracted_at").schema
    return firsts(_read_or_empty(spark, log, log_schema), "first_stage_day", "first_extracted_at")


def late_flag(max_delay_days: int = 1):
    """A row is late when it was staged more than ``max_delay_days`` after its extraction day (UTC)."""
    return F.datediff(F.col("stage_day"), utc_date("extracted_at")) > F.lit(max_delay_days)


def stream_daily_medals(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Medals per extraction day and type; rows staged too late go to a side output.

    On-time rows feed a running count per (day, medal); late rows are written
    unchanged to ``late_rows`` and counted there. The result lists both, flagged.
    """
    source = accept(read_landing(spark, landing_dir, files_per_batch)).withColumn("late", late_flag())
    on_time = source.where(~F.col("late")).groupBy(
        utc_date("extracted_at").alias("dia"), F.col("medal").alias("tipo")
    ).agg(F.count(F.lit(1)).alias("medallas"))
    log = f"{out_dir}/updates"
    _run(
        on_time.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(log))
        .option("checkpointLocation", f"{out_dir}/_checkpoints/daily")
    )
    _run(
        source.where(F.col("late")).writeStream.format("parquet")
        .option("path", f"{out_dir}/late_rows")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/late")
        .outputMode("append")
    )
    counts = latest_by_batch(spark, log, ["dia", "tipo"], on_time.schema).select(
        "dia", "tipo", F.lit(False).alias("late"), F.col("medallas").cast("bigint").alias("medallas")
    )
    late = _read_or_empty(spark, f"{out_dir}/late_rows", source.schema).groupBy(
        utc_date("extracted_at").alias("dia"), F.col("medal").alias("tipo")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("medallas")).select("dia", "tipo", F.lit(True).alias("late"), "medallas")
    return counts.unionByName(late)
