"""Loads of staged days into bronze and quarantine, and the work on what was quarantined.

Both tables are partitioned by staged day. Rows released from the quarantine are
kept in a third table of the same layout, which belongs to bronze: a day's released
rows can then be written again after a stop without touching its delivered rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.quarantine import accepted_condition
from podium.plans.bronze import bronze_medalists_raw, bronze_medalists_rejected, load_stamp
from podium.schema import FEED_COLUMNS, STAGED_FEED_SCHEMA
from podium.session import new_work_dir
from podium.sources.io import read_feed, read_input, write_table
from podium.sources.staging import (
    BRONZE_DIR,
    QUARANTINE_DIR,
    RELEASED_DIR,
    read_optional,
    replace_day_partitions,
    staged_days,
)


def load_days(feed: DataFrame, root: str, days: list, loaded_at: dt.datetime | None = None) -> None:
    """Replace the partitions of ``days`` under ``root`` with the accepted and rejected rows of ``feed``.

    ``feed`` holds rows of these days only. Partitions of a day without such rows are
    left empty, and rows released from an earlier delivery of a day are withdrawn.
    """
    stamp = loaded_at or dt.datetime.now(dt.timezone.utc)
    replace_day_partitions(bronze_medalists_raw(feed, stamp), f"{root}/{BRONZE_DIR}", days=days)
    replace_day_partitions(bronze_medalists_rejected(feed, stamp), f"{root}/{QUARANTINE_DIR}", days=days)
    released = read_optional(feed.sparkSession, f"{root}/{RELEASED_DIR}")
    if released is not None:
        outdated = sorted(set(days) & set(staged_days(released)))
        if outdated:
            replace_day_partitions(released.limit(0), f"{root}/{RELEASED_DIR}", days=outdated)


def _read_days(spark: SparkSession, path: str, table: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A day-partitioned table with its declared columns, also when no day was written yet."""
    schema = table(spark.createDataFrame([], STAGED_FEED_SCHEMA)).schema
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    """The bronze table under ``root``: rows accepted as delivered, and those released from quarantine."""
    delivered = _read_days(spark, f"{root}/{BRONZE_DIR}", bronze_medalists_raw)
    released = read_optional(spark, f"{root}/{RELEASED_DIR}")
    return delivered if released is None else delivered.unionByName(released)


def day_readiness(manifest: DataFrame, feed: DataFrame) -> DataFrame:
    """Per staged day, its announced files, how many of them never arrived, and its input rows.

    A file has arrived when any feed row names it as its source, whatever that row's day.
    """
    arrived = feed.select(F.col("source_file").alias("_file")).distinct()
    announced = manifest.select("stage_day", "file_path").distinct()
    files = announced.join(arrived, F.col("file_path") == F.col("_file"), "left").select(
        "stage_day",
        F.lit(1).alias("_announced"),
        F.col("_file").isNull().cast("int").alias("_missing"),
        F.lit(0).alias("_accepted"),
        F.lit(0).alias("_rows"),
    )
    rows = feed.select(
        "stage_day", F.lit(0), F.lit(0), accepted_condition().cast("int"), F.lit(1)
    )
    return files.union(rows).groupBy("stage_day").agg(
        F.sum("_announced").alias("announced_files"),
        F.sum("_missing").alias("missing_files"),
        F.sum("_accepted").alias("_accepted"),
        F.sum("_rows").alias("_rows"),
    )


def verified_stage_load(spark: SparkSession, data_dir: str, target: str | None = None, loaded_at=None) -> DataFrame:
    """Load the staged days whose announced files have all arrived, and hold back the others.

    A held day loads nothing, and what an earlier load left of it stays. Returns per
    day its announced and missing files, its status and its accepted, rejected and
    held rows, which add up to the day's input.
    """
    root = target or new_work_dir(spark, "verified-stage")
    feed = read_feed(spark, data_dir)
    held = F.col("missing_files") > 0

    def rows(counted, when):
        return F.when(when, F.col(counted)).otherwise(0)

    report = day_readiness(read_input(spark, data_dir, "stage_manifest"), feed).select(
        "stage_day",
        "announced_files",
        "missing_files",
        F.when(held, "held").otherwise("loaded").alias("status"),
        rows("_accepted", ~held).alias("accepted_rows"),
        (rows("_rows", ~held) - rows("_accepted", ~held)).alias("rejected_rows"),
        rows("_rows", held).alias("held_rows"),
    )
    report = spark.read.schema(report.schema).parquet(write_table(report, root, "stage_report"))
    days = staged_days(report.where(F.col("status") == "loaded"))
    load_days(feed.where(F.col("stage_day").isin(days)), root, days, loaded_at)
    return report


def repaired_medal(medal="medal"):
    """The medal without outer spaces and in lower case."""
    return F.lower(F.trim(F.col(medal)))


def release_quarantined(spark: SparkSession, root: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Release the quarantined rows under ``root`` that pass once their medal is repaired.

    Released rows join bronze with the repaired medal and leave the quarantine; the
    others stay. Only days with a released row are rewritten. They join bronze before they
    leave the quarantine, each day replaced as a whole, so a run that was stopped
    can be repeated and adds no row twice. Returns every row that was quarantined, with
    ``medal_repaired`` (null for a kept row) and ``status``.
    """
    quarantine = _read_days(spark, f"{root}/{QUARANTINE_DIR}", bronze_medalists_rejected)
    repaired = quarantine.withColumn("medal_repaired", repaired_medal())
    passes = accepted_condition(medal="medal_repaired")
    judged = repaired.select(
        *quarantine.columns,
        F.when(passes, F.col("medal_repaired")).alias("medal_repaired"),
        F.when(passes, "released").otherwise("kept").alias("status"),
    )
    # The quarantine changes below, so the decisions are stored first.
    decided = spark.read.schema(judged.schema).parquet(write_table(judged, new_work_dir(spark, "quarantine"), "decided"))
    released = decided.where(F.col("status") == "released")
    days = staged_days(released)
    if days:
        as_bronze = released.withColumn("medal", F.col("medal_repaired")).select(
            *FEED_COLUMNS, "stage_day", load_stamp(loaded_at).alias("_loaded_at")
        )
        replace_day_partitions(as_bronze, f"{root}/{RELEASED_DIR}", days=days)
        kept = decided.where((F.col("status") == "kept") & F.col("stage_day").isin(days))
        replace_day_partitions(kept.select(*quarantine.columns), f"{root}/{QUARANTINE_DIR}", days=days)
    return decided


def reprocess_quarantine(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load every staged day, then work off its quarantine; one row per quarantined row."""
    root = target or new_work_dir(spark, "reprocess")
    feed = read_feed(spark, data_dir)
    load_days(feed, root, staged_days(feed))
    return release_quarantined(spark, root).select(
        "medalist_wikidata_id", "event_wikidata_id", "medal", "medal_repaired", "stage_day", "source_file", "status"
    )
