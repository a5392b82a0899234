"""Data checks: each returns the violating rows (or values) as a DataFrame; empty means pass.

Checks are aggregates or anti joins over whole tables, so they run distributed;
only the small per-check failure counts are ever brought back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.where(F.col(col).isNull())


def unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values held by more than one row, with their row count (``occurrences``)."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    """Distinct non-NULL values, compared as text, outside ``values``, with their row count."""
    text = F.col(col).cast("string")
    return (
        df.where(text.isNotNull() & ~text.isin(*[str(v) for v in values]))
        .groupBy(text.alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def relationship(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct non-NULL child values absent from the parent column, with their child row count."""
    values = child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    keys = parent.select(F.col(parent_col).alias("_k")).where(F.col("_k").isNotNull())
    return values.join(keys, values["value"] == keys["_k"], "left_anti")


def unique_combination(df: DataFrame, cols) -> DataFrame:
    """Column combinations held by more than one row, with their row count."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def out_of_range(df: DataFrame, col: str, lo, hi) -> Column:
    """Predicate: the value is non-NULL and outside ``[lo, hi]`` (bounds pass)."""
    c = F.col(col)
    return c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi)))


def date_range(df: DataFrame, col: str, lo: str, hi: str) -> DataFrame:
    """Rows whose date is outside ``[lo, hi]``."""
    return df.where(out_of_range(df, col, F.to_date(F.lit(lo)), F.to_date(F.lit(hi))))


def coordinates(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Rows with a latitude outside [-90, 90] or a longitude outside [-180, 180]; NULL passes."""
    return df.where(out_of_range(df, lat, -90, 90) | out_of_range(df, lon, -180, 180))


def parts_sum(df: DataFrame, total: str, parts) -> DataFrame:
    """Rows whose total differs from the sum of its parts, with that sum as ``suma_calculada``."""
    s = None
    for p in parts:
        s = F.col(p) if s is None else s + F.col(p)
    return df.withColumn("suma_calculada", s).where(F.col(total) != F.col("suma_calculada"))


def row_count_gap(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row with ``diferencia`` = |count(a) - count(b)| when the counts differ, else no row.

    Both counts are computed in one job as scalar subqueries over a one-row table.
    """
    spark = a.sparkSession
    gap = F.abs(a.select(F.count(F.lit(1))).scalar() - b.select(F.count(F.lit(1))).scalar())
    return spark.range(1).select(gap.cast("bigint").alias("diferencia")).where(F.col("diferencia") != 0)


def id_format(frames: dict, prefix: str = "Q", exempt: dict | None = None) -> DataFrame:
    """Ids not starting with ``prefix``, across tables: ``{table: (frame, id column)}``.

    ``exempt`` maps a table to values that pass there (such as the unknown member).
    NULL ids are not reported; repeated rows give repeated output rows.
    """
    exempt = exempt or {}
    out = None
    for table, (frame, col) in frames.items():
        ids = F.col(col)
        bad = ids.isNotNull() & ~ids.startswith(prefix)
        if exempt.get(table):
            bad = bad & ~ids.isin(*exempt[table])
        part = frame.where(bad).select(F.lit(table).alias("tabla"), ids.alias("id"))
        out = part if out is None else out.unionByName(part)
    return out


def status(failures: Column, severity: Column) -> Column:
    """``pass`` with no failures, else ``fail`` for error severity and ``warn`` for warn severity."""
    return F.when(failures == 0, "pass").when(severity == "warn", "warn").otherwise("fail")
