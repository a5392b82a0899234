"""History: validity intervals of changing attributes, what was valid on a day, and which intervals overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(daily: DataFrame, key: str | list[str], day: str, values: list[str]) -> DataFrame:
    """Collapse one row per ``(key, day)`` into versions of equal consecutive values.

    A version starts on a day whose values differ (NULL-safe) from the key's
    previous day with rows; ``valid_to`` is the next version's first day (NULL for
    the last) and ``is_current`` marks the last. Windows are partitioned by key and
    hold at most one row per day for it, so a hot key stays small.
    """
    keys = [key] if isinstance(key, str) else list(key)
    by_day = Window.partitionBy(*keys).orderBy(day)
    tup = F.struct(*[F.col(v) for v in values])
    prev = F.lag(tup).over(by_day)
    starts = daily.withColumn("_prev", prev).where(F.col("_prev").isNull() | ~tup.eqNullSafe(F.col("_prev")))
    nxt = F.lead(day).over(by_day)
    return starts.select(
        *keys, *values, F.col(day).alias("valid_from"), nxt.alias("valid_to")
    ).withColumn("is_current", F.col("valid_to").isNull())


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, day: str, values: list[str]) -> DataFrame:
    """All ``rows`` with ``values`` of the key's version that was valid on the row's day, NULL where there is none.

    ``versions`` has ``valid_from`` (first day) and ``valid_to`` (first day after it, or NULL)
    per key, without overlaps; ``values`` may name these too. A row's columns of the same
    names are replaced. Only the distinct keys and days of ``rows`` meet the
    versions, in one sorted pass per key, so a row never meets more than one version.
    The result is joined back by key and day: a key with very many rows is
    spread over its days, and the lookup is small enough to be broadcast for most data.
    """
    version = F.struct("valid_to", F.struct(*[F.col(v) for v in values]).alias("values"))
    wanted = rows.select(F.col(key).alias("_key"), F.col(day).alias("_day")).dropna().distinct()
    starts = versions.select(F.col(key).alias("_key"), F.col("valid_from").alias("_day"), version.alias("_version"))
    timeline = wanted.withColumn("_wanted", F.lit(True)).unionByName(starts, allowMissingColumns=True)
    # Rows of one day are peers, so a version counts from its first day on.
    until_now = Window.partitionBy("_key").orderBy("_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = timeline.withColumn("_version", F.last("_version", ignorenulls=True).over(until_now)).where("_wanted")
    ended = F.col("_version.valid_to") <= F.col("_day")
    lookup = timeline.where(F.col("_version").isNotNull() & ~F.coalesce(ended, F.lit(False)))
    lookup = lookup.select("_key", "_day", F.col("_version.values").alias("_values"))
    joined = rows.join(lookup, (F.col(key) == F.col("_key")) & (F.col(day) == F.col("_day")), "left")
    return joined.select(*[c for c in rows.columns if c not in values], *[F.col("_values")[v].alias(v) for v in values])


def overlapping_pairs(intervals: DataFrame, keys: list[str], id: str, start: str, end: str, bucket_days: int = 32) -> DataFrame:
    """Each pair of intervals that share ``keys`` and at least a day, but belong to different ids.

    Intervals run from the date ``start`` to before the date ``end``, or without end if that is
    NULL. Returns the keys, ``first_id`` < ``second_id``, and ``start`` and ``end`` of the shared
    days. Intervals are dealt to buckets of ``bucket_days`` and meet only there; a
    pair counts in the bucket where its shared days begin, so it comes once. An
    interval without end reaches to the last bucket in which any interval begins.
    """
    bucket = lambda day: F.floor(F.unix_date(day) / bucket_days)
    last = intervals.agg(F.max(bucket(F.col(start))).alias("_last"))  # one row
    within = F.least(F.coalesce(bucket(F.date_sub(end, 1)), F.col("_last")), F.col("_last"))
    dealt = intervals.where(F.col(end).isNull() | (F.col(end) > F.col(start))).crossJoin(F.broadcast(last))
    dealt = dealt.withColumn("_bucket", F.explode(F.sequence(bucket(F.col(start)), within)))
    sides = [
        dealt.select(*keys, "_bucket", F.struct(F.col(id).alias("id"), F.col(start).alias("start"), F.col(end).alias("end")).alias(side))
        for side in ("a", "b")
    ]
    begins, ends = F.greatest("a.start", "b.start"), F.least("a.end", "b.end")  # NULL ends are passed over
    pairs = sides[0].join(sides[1], [*keys, "_bucket"]).where(
        (F.col("a.id") < F.col("b.id")) & (bucket(begins) == F.col("_bucket")) & (ends.isNull() | (begins < ends))
    )
    return pairs.select(
        *keys, F.col("a.id").alias("first_id"), F.col("b.id").alias("second_id"), begins.alias(start), ends.alias(end)
    )


def latest_per_key(df: DataFrame, key, order_cols: list[str], payload: list[str]) -> DataFrame:
    """Per key, the row that is last by ``order_cols`` (then by payload, for a deterministic pick).

    An aggregate (``max`` of a struct), so it combines on the map side before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [p for p in payload if p not in order_cols and p not in keys]
    packed = F.struct(*[F.col(c) for c in order_cols], *[F.col(p) for p in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_w"))
    return best.select(*keys, *[F.col("_w")[c].alias(c) for c in order_cols + rest])
