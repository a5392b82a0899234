"""Competition ranking (1, 2, 2, 4) computed without gathering the table into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.session import ensure_checkpoint_dir


def competition_rank(df: DataFrame, key_cols: list[str], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1 + the number of rows whose key is strictly larger (keys compared descending).

    Rows are first reduced to distinct keys with their multiplicity. The distinct
    keys are range-partitioned in descending order; each range computes a running
    count locally, and the per-range totals (one row per partition, a proven small
    bound) give each range its offset. A global ``rank()`` window would instead
    send every row to a single task. Keys must not be NULL.

    The input and the ranged keys are checkpointed (to the session's checkpoint
    folder), so the input is computed once, and the running counts and the range
    totals are read from one materialized copy.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    order = [F.col(c).desc() for c in key_cols]
    keys = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n"))
    ranged = keys.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    in_part = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(in_part), F.lit(0))).checkpoint(eager=True)
    totals = local.groupBy("_part").agg(F.sum("_n").alias("_part_rows"))
    offsets = totals.select(
        "_part",
        F.coalesce(
            F.sum("_part_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    ranked_keys = local.join(F.broadcast(offsets), "_part").select(
        *key_cols, (F.lit(1) + F.col("_offset") + F.col("_before")).cast("int").alias(name)
    )
    return df.join(ranked_keys, key_cols, "inner").select(*df.columns, name)
