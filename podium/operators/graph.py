"""Transitive closure of a parent-link graph by iterated joins (breadth first)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import ensure_checkpoint_dir


def ancestors(edges: DataFrame, child: str = "child", parent: str = "parent", max_rounds: int | None = None) -> DataFrame:
    """All ``(node, ancestor, distance)`` pairs reachable by one or more edges, with the fewest edges.

    Semi-naive breadth-first expansion: each round joins only the pairs found in
    the previous round with the edges, and drops pairs already known, so a pair is
    first found at its shortest distance and cycles end when a round finds nothing
    new. A node never lists itself. Each round's result is checkpointed to the
    session's checkpoint folder, which keeps the plan short and lets a lost
    executor recompute one round instead of the whole history. Only a row count
    per round reaches the driver.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(child).alias("_c"), F.col(parent).alias("_p")).where(
        F.col("_c").isNotNull() & F.col("_p").isNotNull() & (F.col("_c") != F.col("_p"))
    ).distinct()
    e = e.checkpoint(eager=True)
    known = e.select(F.col("_c").alias("node"), F.col("_p").alias("ancestor"), F.lit(1).alias("distance"))
    known = known.checkpoint(eager=True)
    frontier = known
    rounds = 1
    while True:
        if max_rounds is not None and rounds >= max_rounds:
            break
        step = frontier.join(e, frontier["ancestor"] == e["_c"], "inner").select(
            F.col("node"), F.col("_p").alias("ancestor"), (F.col("distance") + 1).alias("distance")
        )
        step = step.where(F.col("node") != F.col("ancestor")).groupBy("node", "ancestor").agg(
            F.min("distance").alias("distance")
        )
        new = step.join(known, ["node", "ancestor"], "left_anti").checkpoint(eager=True)
        if new.isEmpty():
            break
        known = known.unionByName(new).checkpoint(eager=True)
        frontier = new
        rounds += 1
    return known.select("node", "ancestor", F.col("distance").cast("int").alias("distance"))
