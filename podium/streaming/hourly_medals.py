"""Medals per extraction hour from the feed stream, each hour published once, when it closes.

An hour stays open until rows extracted a day after its end have arrived with an
earlier staged day. Rows that come for it later are late: they are counted by
themselves and never change what was published. Between batches the stream keeps
the counts of open hours and the latest extraction time of each staged day, and no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.operators.quarantine import accepted_condition
from podium.streaming.batch_tables import BatchTables, all_batches
from podium.streaming.feed_stream import _run, read_landing

COUNTS = "hora timestamp, tipo string, medallas long"
DAYS = "stage_day date, latest timestamp"
HOUR = 3600

#: The same result in DuckDB over the whole feed.
HOURLY_MEDALS_SQL = """
WITH days AS (SELECT stage_day, max(extracted_at) AS latest FROM medal_feed GROUP BY stage_day),
reached AS (SELECT stage_day, max(latest) OVER (ORDER BY stage_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
            FROM days),
medals AS (SELECT stage_day, date_trunc('hour', extracted_at) AS hora, medal AS tipo FROM medal_feed
           WHERE medalist_name IS NOT NULL AND medal IN ('gold', 'silver', 'bronze'))
SELECT hora, tipo, count(*) FILTER (NOT coalesce(latest >= hora + INTERVAL 25 HOUR, false)) AS medallas,
       count(*) FILTER (coalesce(latest >= hora + INTERVAL 25 HOUR, false)) AS tardias
FROM medals JOIN reached USING (stage_day) GROUP BY hora, tipo
"""


def _closed(hour: str, latest: Column, delay_hours: int) -> Column:
    """Whether an extraction time reached so far closes the hour; False if none was reached."""
    closes = F.unix_seconds(hour) + (1 + delay_hours) * HOUR
    return F.coalesce(F.unix_micros(latest) >= closes * 1_000_000, F.lit(False))


def _count_batch(batch: DataFrame, tables: BatchTables, delay_hours: int) -> None:
    hour = F.timestamp_seconds(F.floor(F.unix_micros("extracted_at") / (HOUR * 1_000_000)) * HOUR)
    tally = batch.groupBy("stage_day", hour.alias("hora"), F.when(accepted_condition(), F.col("medal")).alias("tipo"))
    tally = tables.write("tallies", tally.agg(F.count("*").alias("medallas"), F.max("extracted_at").alias("latest")))
    days = tables.before("days", DAYS).union(tally.select("stage_day", "latest"))
    days = tables.write("days", days.groupBy("stage_day").agg(F.max("latest").alias("latest")))
    # One row per staged day: what had been reached before that day.
    earlier = Window.orderBy("stage_day").rowsBetween(Window.unboundedPreceding, -1)
    reached = days.select("stage_day", F.max("latest").over(earlier).alias("reached"))

    medals = tally.where(F.col("tipo").isNotNull()).join(reached, "stage_day")
    late = _closed("hora", F.col("reached"), delay_hours)
    tables.write("late", medals.where(late).groupBy("hora", "tipo").agg(F.sum("medallas").alias("medallas")))
    hours = tables.before("open", COUNTS).union(medals.where(~late).select("hora", "tipo", "medallas"))
    hours = hours.groupBy("hora", "tipo").agg(F.sum("medallas").alias("medallas"))
    # Rows still to come belong to the last staged day or a later one.
    last = reached.agg(F.max_by("reached", "stage_day").alias("reached"))
    hours = hours.crossJoin(F.broadcast(last)).withColumn("closed", _closed("hora", F.col("reached"), delay_hours))
    tables.write("published", hours.where("closed").select("hora", "tipo", "medallas"))
    tables.write("open", hours.where("not closed").select("hora", "tipo", "medallas"))


def published_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    """Hours published so far: ``hora``, ``tipo``, ``medallas`` and the batch that closed them."""
    return all_batches(spark, out_dir, "published", COUNTS)


def stream_hourly_medals(
    spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 1, delay_hours: int = 24
) -> DataFrame:
    """Count what has landed since the last run, and return all hours as if the stream ended here.

    Returns ``hora`` (UTC), ``tipo``, ``medallas`` and the late rows, ``tardias``. Files must land in the
    order of their staged days; a day may be spread over several files and batches.
    """

    def count(batch: DataFrame, batch_id: int) -> None:
        _count_batch(batch, BatchTables(batch.sparkSession, out_dir, batch_id), delay_hours)

    source = read_landing(spark, landing_dir, files_per_batch)
    _run(source.writeStream.foreachBatch(count).option("checkpointLocation", f"{out_dir}/_checkpoints/hours"))
    last = all_batches(spark, out_dir, "days", DAYS).agg(F.max("batch_id")).first()[0]
    still_open = all_batches(spark, out_dir, "open", COUNTS).where(F.col("batch_id") == F.lit(last))
    in_time = published_hours(spark, out_dir).union(still_open)
    late = all_batches(spark, out_dir, "late", COUNTS)
    rows = in_time.select("hora", "tipo", "medallas", F.lit(0).alias("tardias")).union(
        late.select("hora", "tipo", F.lit(0), "medallas")
    )
    return rows.groupBy("hora", "tipo").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("medallas", "tardias")])
