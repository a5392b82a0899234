"""Sessions: events of one user that follow each other without a long gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessions(df: DataFrame, user: str, at: str, gap_seconds: int, sets: dict[str, str | Column] | None = None) -> DataFrame:
    """One row per session: ``user``, its ``first`` and ``last`` event, the number of ``events``, and distinct values.

    An event belongs to the session before it if it comes at most ``gap_seconds`` later.
    ``sets`` names columns of distinct values to gather as arrays. Events within one
    period of ``gap_seconds`` always share a session, so they are first combined
    per user and period, before the shuffle where possible: a user with very many
    events brings only one row per period to the task that puts sessions together.
    """
    sets = sets or {}
    micros = F.unix_micros(at)
    periods = df.groupBy(F.col(user), F.floor(micros / (gap_seconds * 1_000_000)).alias("_period")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("events"),
        *[F.collect_set(c).alias(name) for name, c in sets.items()],
    )
    in_order = Window.partitionBy(user).orderBy("_period")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    periods = periods.withColumn("_opens", F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)).cast("long"))
    periods = periods.withColumn("_session", F.sum("_opens").over(in_order))
    return periods.groupBy(user, "_session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"),
        *[F.array_distinct(F.flatten(F.collect_list(name))).alias(name) for name in sets],
    ).drop("_session")
