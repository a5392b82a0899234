"""Staged loads: day partitions replaced atomically, and a keyed table merged day by day.

Partitions are written through Spark's file committer with dynamic partition
overwrite: a job's new day partitions replace the old ones only at job commit,
so a stop midway leaves the previous state readable, and a rerun of a day
replaces that day's partition and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.history import latest_per_key

BRONZE_DIR = "bronze_medalists_raw"
QUARANTINE_DIR = "bronze_medalists_rejected"
RELEASED_DIR = "bronze_medalists_released"


def read_optional(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None


@contextmanager
def _open_files(spark: SparkSession, most: int = 100) -> Iterator[None]:
    """Let each task write up to ``most`` partitions side by side, so that it need not sort its rows by partition."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def replace_day_partitions(df: DataFrame, path: str, day_col: str = "stage_day", days: list | None = None) -> None:
    """Overwrite the partitions of ``days`` with the rows of ``df``; other days stay as they were.

    A day in ``days`` without rows in ``df`` is left empty, so nothing of an earlier
    load of it remains. By default only the days present in ``df`` are replaced.
    """
    with _open_files(df.sparkSession):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(day_col)
            .parquet(path)
        )
    if days:
        filled = set(staged_days(df, day_col))
        for day in days:
            if day not in filled:
                df.drop(day_col).limit(0).write.mode("overwrite").parquet(f"{path}/{day_col}={day}")


def staged_days(feed: DataFrame, day_col: str = "stage_day") -> list:
    """The distinct staged days of a feed, in order (a short list: one value per day)."""
    return [r[0] for r in feed.select(day_col).distinct().orderBy(day_col).collect()]


class KeyedDayTable:
    """A keyed table merged day by day, stored as per-day deltas plus compacted snapshots.

    Merging a day writes that day's winning row per key into its own partition
    (``deltas/stage_day=D``), replacing only that partition, so a day's merge costs
    in proportion to the day, not to the table, and rerunning a day rewrites the
    same partition (a no-op). The table is read as the base snapshot plus the
    newer deltas, keeping per key the row that is last by ``order_cols``.
    :meth:`compact` folds the deltas into a new snapshot (``snapshots/upto=D``,
    published atomically at job commit) to keep reads short.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, order_cols: list[str], payload: list[str], day_col: str = "stage_day"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.order_cols = order_cols
        self.payload = payload
        self.day_col = day_col
        self.delta_path = f"{self.root}/deltas"
        self.snapshot_path = f"{self.root}/snapshots"

    def _columns(self) -> list[str]:
        return [self.key, *self.order_cols, *[p for p in self.payload if p not in self.order_cols]]

    def merge(self, rows: DataFrame, days: list) -> None:
        """Merge ``days``: each day's delta partition becomes exactly the day's winners among ``rows``.

        A day merged again replaces what it held before, also when it has no rows now.
        Re-merging a day already folded into the snapshot refreshes the snapshot
        at once, so the table always reflects every day's latest delta.
        """
        per_day = rows.select(*self._columns()).withColumn("_day", F.col(self.day_col))
        winners = latest_per_key(per_day, [self.key, "_day"], self.order_cols, self.payload)
        replace_day_partitions(winners.withColumnRenamed("_day", "delta_day"), self.delta_path, "delta_day", days)
        upto = self.snapshot_day()
        if upto is not None:
            if days and min(days) <= upto:
                self.compact()

    def snapshot_day(self):
        """The last day folded into the current snapshot, or None."""
        snaps = read_optional(self.spark, self.snapshot_path)
        return None if snaps is None else snaps.select(F.max("upto")).first()[0]

    def pending_days(self) -> int:
        """How many merged days are not yet in the snapshot."""
        deltas = read_optional(self.spark, self.delta_path)
        if deltas is None:
            return 0
        upto = self.snapshot_day()
        newer = deltas if upto is None else deltas.where(F.col("delta_day") > F.lit(upto))
        return newer.select("delta_day").distinct().count()

    def read(self) -> DataFrame | None:
        snaps = read_optional(self.spark, self.snapshot_path)
        deltas = read_optional(self.spark, self.delta_path)
        if snaps is None and deltas is None:
            return None
        if deltas is not None and deltas.isEmpty():  # every merged day was sent again without rows
            return deltas.select(*self._columns())
        parts = []
        upto = None
        if snaps is not None:
            upto = snaps.select(F.max("upto")).scalar()
            parts.append(snaps.where(F.col("upto") == upto).select(*self._columns()))
        if deltas is not None:
            newer = deltas if upto is None else deltas.where(F.col("delta_day") > upto)
            parts.append(newer.select(*self._columns()))
        both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return latest_per_key(both, [self.key], self.order_cols, self.payload)

    def compact(self) -> None:
        """Fold every day's delta into a new snapshot covering all merged days."""
        deltas = read_optional(self.spark, self.delta_path)
        if deltas is None:
            return
        last_day = max(filter(None, [deltas.agg(F.max("delta_day")).first()[0], self.snapshot_day()]), default=None)
        if last_day is None:
            return
        current = latest_per_key(deltas.select(*self._columns()), [self.key], self.order_cols, self.payload)
        replace_day_partitions(current.withColumn("upto", F.lit(last_day).cast("date")), self.snapshot_path, "upto", [last_day])
