"""Measures of the semantic model as aggregate Columns, plus calendars and drill-downs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.dates import month_name, quarter_label


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num, den, default: float = 0.0) -> Column:
    """``num / den`` as double, ``default`` when the divisor is 0 or NULL."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), F.lit(default))


def ratio_or_null(num, den) -> Column:
    """``num / den`` as double, NULL when the divisor is NULL or 0."""
    den = _col(den).cast("double")
    return F.when(den != 0, _col(num).cast("double") / den)


def count_rows() -> Column:
    return F.count(F.lit(1))


def count_where(cond: Column) -> Column:
    return F.count_if(cond)


def distinct_count_with_nulls(c) -> Column:
    """Exact distinct count in which NULL counts as one value."""
    return F.count_distinct(F.struct(_col(c).alias("v")))


def bounds(df: DataFrame, c: str) -> DataFrame:
    """One row with the minimum and maximum of a column."""
    return df.agg(F.min(c).alias("lo"), F.max(c).alias("hi"))


def calendar(df: DataFrame, date_col: str, month_names=None) -> DataFrame:
    """Every day from 1 January of the first year to 31 December of the last year of ``date_col``.

    Days are generated per year after the years are spread over partitions, so
    no single task produces the whole range.
    """
    years = bounds(df, date_col).where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.year("lo"), F.year("hi"))).alias("anio")
    )
    days = years.repartition("anio").select(
        F.explode(
            F.sequence(F.make_date("anio", F.lit(1), F.lit(1)), F.make_date("anio", F.lit(12), F.lit(31)))
        ).alias("fecha")
    )
    names = {} if month_names is None else {"names": month_names}
    return days.select(
        "fecha",
        F.year("fecha").alias("anio"),
        F.month("fecha").alias("mes_numero"),
        month_name(F.month("fecha"), **names).alias("mes"),
        F.quarter("fecha").alias("trimestre_numero"),
        quarter_label(F.quarter("fecha")).alias("trimestre"),
        F.dayofmonth("fecha").alias("dia"),
    )


def date_drilldown(df: DataFrame, date_col: str, measures: dict) -> DataFrame:
    """Measures by year, quarter, month and day with subtotals (a rollup), naming each level.

    ``measures`` maps names to additive aggregates over rows; the rows are first
    reduced to one per date so the rollup expands only the per-date summary.
    """
    per_day = (
        df.where(F.col(date_col).isNotNull())
        .groupBy(date_col)
        .agg(*[m.alias(n) for n, m in measures.items()])
        .select(
            F.year(date_col).alias("anio"),
            F.quarter(date_col).alias("trimestre"),
            F.month(date_col).alias("mes"),
            F.dayofmonth(date_col).alias("dia"),
            *measures.keys(),
        )
    )
    rolled = per_day.rollup("anio", "trimestre", "mes", "dia").agg(
        *[F.sum(n).cast("bigint").alias(n) for n in measures], F.grouping_id().alias("_g")
    )
    level = (
        F.when(F.col("_g") == 0, "dia")
        .when(F.col("_g") == 1, "mes")
        .when(F.col("_g") == 3, "trimestre")
        .when(F.col("_g") == 7, "anio")
        .otherwise("total")
    )
    return rolled.select(level.alias("nivel"), "anio", "trimestre", "mes", "dia", *measures.keys())


def exclude(df: DataFrame, col: str, values) -> DataFrame:
    """Inverted selection: drop rows whose value is one of ``values`` (NULL values are kept)."""
    return df.where(~F.coalesce(F.col(col).isin(*values), F.lit(False)))


def join_calendar(df: DataFrame, date_col: str, days: DataFrame, day_col: str = "fecha") -> DataFrame:
    """Left-join a day calendar on the date part of ``date_col``.

    Every row of ``df`` is kept. The calendar holds one row per day of the data's
    year span; adaptive execution broadcasts it once it has measured it small.
    """
    cal = days.withColumnRenamed(day_col, "_day")
    out = df.join(cal, F.to_date(F.col(date_col)) == F.col("_day"), "left")
    return out.drop("_day")


def summarize(df: DataFrame, measures: dict, by=(), totals: bool = False) -> DataFrame:
    """Evaluate named aggregate measures per group, optionally with subtotals and a grand total.

    With ``totals``, groups form a rollup over ``by`` (totals are recomputed from
    rows, never summed from group values, so distinct counts stay exact) and a
    ``nivel`` column gives the number of grouping columns in effect.
    """
    by = list(by)
    aggs = [m.alias(n) for n, m in measures.items()]
    if not by:
        return df.agg(*aggs)
    if not totals:
        return df.groupBy(*by).agg(*aggs)
    rolled = df.rollup(*by).agg(*aggs, F.grouping_id().alias("_g"))
    level = F.lit(len(by)) - F.bit_count(F.col("_g"))
    return rolled.select(*by, level.cast("int").alias("nivel"), *measures.keys())


def fact_measures(dim_pais: DataFrame | None = None, ref_year: int = 2024, filters: dict | None = None) -> dict:
    """The semantic model's named measures as aggregate Columns over the fact (with athlete sex joined).

    ``filters`` maps fact columns to conditions that rows must meet to count. The
    measures of female and male medals set their own filter on ``sexo``, which
    replaces the given one. ``paises`` counts country names of the country
    dimension (not of the fact), so it is only included when the dimension is given.
    """
    from podium.functions.dates import age_at

    def kept(**own: Column) -> Column:
        return reduce(Column.__and__, ({**(filters or {}), **own}).values(), F.lit(True))

    total = F.count_if(kept())
    athletes = F.count_distinct(F.when(kept(), F.col("id_atleta")))
    medals = {m: F.count_if(kept() & (F.col("tipo_medalla") == m)) for m in ("gold", "silver", "bronze")}
    female, male = (F.count_if(kept(sexo=F.col("sexo") == sex)) for sex in ("female", "male"))
    out = {
        "total": total,
        "atletas": athletes,
        "deportes": F.count_distinct(F.when(kept(), F.struct("nombre_deporte"))),
        "oro": medals["gold"],
        "plata": medals["silver"],
        "bronce": medals["bronze"],
        "edad_media": F.avg(F.when(kept(), age_at("fecha_nacimiento", ref_year))),
        "femeninas": female,
        "masculinas": male,
        "cuota_femenina": safe_ratio(female, total),
        "medallas_por_atleta": safe_ratio(total, athletes),
        "cuota_oro": safe_ratio(medals["gold"], total),
    }
    if dim_pais is not None:
        out["paises"] = dim_pais.select(distinct_count_with_nulls("nombre")).scalar()
    return out
