"""Feed monitoring: missing-value profile, quarantine trend, duplicate deliveries, manifest reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.cleanse import clean
from podium.functions.dates import utc_date
from podium.operators.quarantine import accept, accepted_condition, rejection_reason
from podium.schema import FEED_COLUMNS, MISSING


def feed_missing_profile(feed: DataFrame, columns=FEED_COLUMNS) -> DataFrame:
    """Per feed column: rows, real NULLs, ``'NA'``, ``''``, all-space values, and distinct other values.

    The feed is unpivoted to ``(column, value)`` and counted per distinct pair;
    the partial aggregate before the shuffle collapses repeated values, so even a
    column with one hot value sends one row per task. Every figure then follows
    from the small per-value counts: the missing kinds are sums over the special
    values, and the distinct count is the number of other values.
    """
    pairs = feed.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    )
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    spaces = v.rlike(r"\A +\z")
    other = v.isNotNull() & (v != F.lit(MISSING)) & (v != F.lit("")) & ~spaces

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("filas"),
        total(v.isNull()).alias("nulos"),
        total(v == F.lit(MISSING)).alias("na"),
        total(v == F.lit("")).alias("vacios"),
        total(spaces).alias("solo_espacios"),
        F.count_if(other).cast("bigint").alias("distintos"),
    )


def rejected_reason_summary(feed: DataFrame) -> DataFrame:
    """Rejected rows per staged day and reason, with their share of the day's feed rows."""
    tagged = feed.select(
        "stage_day",
        F.when(~accepted_condition(), rejection_reason()).alias("rejection_reason"),
    )
    per_reason = tagged.groupBy("stage_day", "rejection_reason").agg(F.count(F.lit(1)).alias("rows"))
    day_rows = F.sum("rows").over(Window.partitionBy("stage_day"))
    return (
        per_reason.withColumn("_day_rows", day_rows)
        .where(F.col("rejection_reason").isNotNull())
        .select("stage_day", "rejection_reason", "rows", (F.col("rows") / F.col("_day_rows")).alias("cuota"))
    )


def _content(columns=FEED_COLUMNS):
    return F.struct(*[F.col(c) for c in columns])


def duplicate_delivery_report(feed: DataFrame, columns=FEED_COLUMNS) -> DataFrame:
    """Per staged day: rows, distinct contents, repeats within the day, and re-deliveries of earlier content.

    Content is the whole 46-column tuple (NULLs equal), compared by its 256-bit digest. Rows are
    first reduced to one per (content, day); the first day of each content is then
    a window over at most one row per staged day of that content.
    """
    per_day = feed.groupBy(F.unhex(F.sha2(F.to_json(_content(columns)), 256)).alias("_content"), "stage_day").agg(F.count(F.lit(1)).alias("_n"))
    first_day = F.min("stage_day").over(Window.partitionBy("_content"))
    marked = per_day.withColumn("_first", first_day)
    return marked.groupBy("stage_day").agg(
        F.sum("_n").cast("bigint").alias("filas"),
        F.count(F.lit(1)).cast("bigint").alias("distintos"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repetidas"),
        F.coalesce(F.sum(F.when(F.col("stage_day") > F.col("_first"), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("reentregadas"),
    )


def manifest_reconcile(manifest: DataFrame, feed: DataFrame) -> DataFrame:
    """Staging files announced versus delivered: ``missing``, ``unannounced``, ``count_mismatch`` or ``ok``."""
    latest = manifest.groupBy(F.col("file_path").alias("_path")).agg(
        F.max_by(
            F.struct("declared_rows", "stage_day"),
            F.struct("arrived_at", "declared_rows"),
        ).alias("_m")
    )
    announced = latest.select("_path", F.col("_m.declared_rows").alias("declared_rows"), F.col("_m.stage_day").alias("_mday"))
    delivered = feed.groupBy(F.col("source_file").alias("_file")).agg(
        F.count(F.lit(1)).alias("delivered_rows"), F.min("stage_day").alias("_fday")
    )
    joined = announced.join(delivered, announced["_path"] == delivered["_file"], "full_outer")
    delivered_rows = F.coalesce("delivered_rows", F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_path").isNotNull() & F.col("_file").isNull(), "missing")
        .when(F.col("_path").isNull(), "unannounced")
        .when(F.col("declared_rows") != delivered_rows, "count_mismatch")
        .otherwise("ok")
    )
    return joined.select(
        F.coalesce("_path", "_file").alias("file_path"),
        F.coalesce("_mday", "_fday").alias("stage_day"),
        F.col("declared_rows").cast("bigint").alias("declared_rows"),
        delivered_rows.alias("delivered_rows"),
        status.alias("status"),
    )


def delivery_delay_profile(feed: DataFrame) -> DataFrame:
    """Per staged day, how many rows arrived 0, 1, 2, ... days after their extraction day (UTC).

    Shows how late the source delivers, which sets the late-row threshold of the
    streaming daily counts. ``cuota`` is the share of the staged day's rows.
    """
    delay = F.datediff(F.col("stage_day"), utc_date("extracted_at"))
    per = feed.groupBy("stage_day", delay.alias("retraso_dias")).agg(F.count(F.lit(1)).alias("filas"))
    day_rows = F.sum("filas").over(Window.partitionBy("stage_day"))
    return per.select(
        "stage_day",
        F.col("retraso_dias").cast("int").alias("retraso_dias"),
        F.col("filas").cast("bigint").alias("filas"),
        (F.col("filas") / day_rows).alias("cuota"),
    )


def file_withdrawal_impact(feed: DataFrame) -> DataFrame:
    """Per staging file: its rows, its medals, and the medals that no other file delivers.

    A medal is an athlete in an event. Each of the three counts combines where it is read,
    so a file or medal with very many rows is never gathered in one task.
    """
    rows = feed.groupBy("source_file").agg(
        F.count("*").alias("filas"), F.count_if(accepted_condition()).alias("aceptadas")
    )
    medal = ["_athlete", "_event"]
    delivered = accept(feed).select(
        "source_file", clean("medalist_wikidata_id").alias("_athlete"), clean("event_wikidata_id").alias("_event")
    ).dropna(subset=medal).distinct()
    held = delivered.groupBy("source_file").agg(F.count("*").alias("medallas"))
    files = delivered.groupBy(*medal).agg(F.count("*").alias("_files"), F.min("source_file").alias("source_file"))
    only = files.where(F.col("_files") == 1).groupBy("source_file").agg(F.count("*").alias("medallas_unicas"))
    counts = rows.unionByName(held, allowMissingColumns=True).unionByName(only, allowMissingColumns=True)
    figures = ["filas", "aceptadas", "medallas", "medallas_unicas"]
    return counts.groupBy("source_file").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures])
