"""The report's tables: headline cards, charts, slicers, rankings and analyses over the star.

Each function takes the fact (``fact_core``: the fact with the attributes of its
joined dimension rows) and, where needed, dimensions, and returns the table
behind one visual or analysis. Measures follow the semantic model: counts are
per fact row (per medal per team member), ratios are 0 on a zero divisor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.dates import age_at, age_band
from podium.operators.ranking import competition_rank
from podium.operators.semantic import (
    calendar,
    count_rows,
    date_drilldown,
    distinct_count_with_nulls,
    exclude,
    fact_measures,
    summarize,
    ratio_or_null,
    safe_ratio,
)

# The band produced by a missing birth date when blanks count as year 0; the chart hides it.
BLANK_DATE_BAND = "2020-2024"


def _is(col: str, value: str) -> Column:
    return F.col(col) == F.lit(value)


def countries_represented(dim_pais: DataFrame) -> Column:
    """Distinct country names in the dimension (unknown member included) as a scalar subquery."""
    return dim_pais.select(distinct_count_with_nulls("nombre")).scalar()


def kpi_cards(fact: DataFrame, dim_pais: DataFrame) -> DataFrame:
    return fact.agg(
        count_rows().alias("total_medallas"),
        countries_represented(dim_pais).cast("bigint").alias("paises_representados"),
        F.avg(age_at("fecha_nacimiento")).alias("edad_media"),
        F.count_if(_is("sexo", "female")).alias("medallas_femeninas"),
        F.count_if(_is("sexo", "male")).alias("medallas_masculinas"),
    )


MEASURE_ORDER = [
    "total", "atletas", "paises", "deportes", "oro", "plata", "bronce", "edad_media",
    "femeninas", "masculinas", "cuota_femenina", "medallas_por_atleta", "cuota_oro",
]


def measure_summary(fact: DataFrame, dim_pais: DataFrame) -> DataFrame:
    """All thirteen measures over the whole fact, as one row."""
    measures = fact_measures(dim_pais)
    out = summarize(fact, {name: measures[name] for name in MEASURE_ORDER})
    return out.withColumn("paises", F.col("paises").cast("bigint"))


# Filter values of the report's sex and medal slicers; the last of each keeps all rows.
SEX_FILTERS = ["female", "male", "todos"]
MEDAL_FILTERS = ["gold", "silver", "bronze", "todas"]


def measures_by_filter(fact: DataFrame) -> DataFrame:
    """The measures per sport under each combination of the sex and medal slicers."""

    def choices(values: list[str]) -> Column:
        return F.explode(F.array(*map(F.lit, values)))

    def chosen(field: str, choice: str, everything: str) -> Column:
        return (F.col(choice) == everything) | F.coalesce(F.col(field) == F.col(choice), F.lit(False))

    used = ["nombre_deporte", "id_atleta", "tipo_medalla", "sexo", "fecha_nacimiento"]
    filtered = fact.select(*used, choices(SEX_FILTERS).alias("filtro_sexo")).select(
        "*", choices(MEDAL_FILTERS).alias("filtro_medalla")
    )
    measures = fact_measures(
        filters={
            "sexo": chosen("sexo", "filtro_sexo", "todos"),
            "tipo_medalla": chosen("tipo_medalla", "filtro_medalla", "todas"),
        }
    )
    named = {"medallas": measures["total"]} | {
        name: measures[name]
        for name in (
            "atletas", "oro", "plata", "bronce", "edad_media", "medallas_por_atleta", "cuota_oro", "femeninas", "masculinas",
        )
    }
    return summarize(filtered, named, ["nombre_deporte", "filtro_sexo", "filtro_medalla"])


def medals_by_sport(fact: DataFrame) -> DataFrame:
    return fact.groupBy("nombre_deporte").agg(count_rows().alias("medallas")).orderBy(F.desc("medallas"))


def medals_by_age_band(fact: DataFrame) -> DataFrame:
    banded = fact.select(age_band(age_at("fecha_nacimiento")).alias("banda_edad"))
    kept = exclude(banded.where(F.col("banda_edad").isNotNull()), "banda_edad", [BLANK_DATE_BAND])
    return kept.groupBy("banda_edad").agg(count_rows().alias("medallas")).orderBy("banda_edad")


def _country_names(dim_pais: DataFrame) -> DataFrame:
    return dim_pais.select(F.col("id_pais").alias("_pid"), F.col("nombre").alias("nombre_pais"))


def medalist_detail(fact: DataFrame, dim_pais: DataFrame) -> DataFrame:
    """Distinct (athlete, medal, sport, event, country name), each fact row paired with every name of its country."""
    cols = ["nombre_atleta", "tipo_medalla", "nombre_deporte", "nombre_evento"]
    names = _country_names(dim_pais)
    joined = fact.select(*cols, "id_pais").join(F.broadcast(names), F.col("id_pais") == F.col("_pid"), "inner")
    return joined.select(*cols, "nombre_pais").distinct().orderBy("nombre_atleta")


def medal_map_points(fact: DataFrame) -> DataFrame:
    """Medals per athlete name and medal type, at the mean birthplace of the distinct athletes."""
    per_athlete = fact.groupBy("nombre_atleta", "tipo_medalla", "id_atleta").agg(
        count_rows().alias("_n"), F.max("lat_nacimiento").alias("_lat"), F.max("lon_nacimiento").alias("_lon")
    )
    return per_athlete.groupBy("nombre_atleta", "tipo_medalla").agg(
        F.sum("_n").cast("bigint").alias("medallas"), F.avg("_lat").alias("lat"), F.avg("_lon").alias("lon")
    )


def _by_country_name(fact: DataFrame, dim_pais: DataFrame) -> DataFrame:
    """Per country name: distinct athletes, fact rows and gold rows, each fact row paired with every name of its id.

    The fact is reduced to one row per (country id, athlete) before the join, so
    the join and the final grouping see far fewer rows than the fact.
    """
    per_pair = fact.groupBy("id_pais", "id_atleta").agg(
        count_rows().alias("_n"), F.count_if(_is("tipo_medalla", "gold")).alias("_gold")
    )
    names = _country_names(dim_pais)
    joined = per_pair.join(names, per_pair["id_pais"] == names["_pid"], "inner")
    per_name_athlete = joined.groupBy("nombre_pais", "id_atleta").agg(
        F.sum("_n").alias("_n"), F.sum("_gold").alias("_gold")
    )
    return per_name_athlete.groupBy("nombre_pais").agg(
        F.count("id_atleta").alias("atletas"),
        F.sum("_n").cast("bigint").alias("medallas"),
        F.sum("_gold").cast("bigint").alias("_oro"),
    )


def country_efficiency_rank(fact: DataFrame, dim_pais: DataFrame) -> DataFrame:
    per = _by_country_name(fact, dim_pais)
    return per.select("nombre_pais", safe_ratio("medallas", "atletas").alias("medallas_por_atleta")).orderBy(
        F.desc("medallas_por_atleta")
    )


def country_efficiency(fact: DataFrame, dim_pais: DataFrame) -> DataFrame:
    per = _by_country_name(fact, dim_pais)
    return per.select(
        "nombre_pais",
        "atletas",
        "medallas",
        safe_ratio("medallas", "atletas").alias("medallas_por_atleta"),
        safe_ratio("_oro", "medallas").alias("cuota_oro"),
    ).orderBy(F.desc("atletas"))


def discipline_list(fact: DataFrame) -> DataFrame:
    return fact.select("nombre_disciplina").distinct().orderBy("nombre_disciplina")


def athlete_list(fact: DataFrame) -> DataFrame:
    return fact.select("nombre_atleta").distinct().orderBy("nombre_atleta")


def known_country_ranking(dim_pais: DataFrame) -> DataFrame:
    known = dim_pais.where(F.col("es_pais_conocido")).select(
        "id_pais", "nombre", "total_medallas", "medallas_oro", "medallas_plata", "medallas_bronce"
    )
    return competition_rank(known, ["total_medallas"], "posicion")


def age_band_by_athlete(dim_atleta: DataFrame) -> DataFrame:
    aged = dim_atleta.select("id_atleta", age_at("fecha_nacimiento").alias("edad"))
    return aged.select("id_atleta", "edad", age_band("edad").alias("banda_edad"))


def gender_split_by_country(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("id_pais").agg(
        count_rows().alias("medallas"),
        F.count_if(_is("sexo", "female")).alias("femeninas"),
        F.count_if(_is("sexo", "male")).alias("masculinas"),
    )
    return agg.select(
        "*",
        (F.col("medallas") - F.col("femeninas") - F.col("masculinas")).alias("otras"),
        safe_ratio("femeninas", "medallas").alias("cuota_femenina"),
    )


def mean_age_by_sport(fact: DataFrame) -> DataFrame:
    age = age_at("fecha_nacimiento")
    return fact.groupBy("nombre_deporte").agg(
        count_rows().alias("medallas"), F.count(age).alias("con_edad"), F.avg(age).alias("edad_media")
    )


def birthplace_centroids(fact: DataFrame) -> DataFrame:
    """Per country, its distinct medalists and the mean of their valid birthplace coordinates."""
    athletes = fact.select("id_pais", "id_atleta", "lat_nacimiento", "lon_nacimiento").dropDuplicates(
        ["id_pais", "id_atleta"]
    )
    lat, lon = F.col("lat_nacimiento"), F.col("lon_nacimiento")
    return athletes.groupBy("id_pais").agg(
        F.count(F.lit(1)).alias("atletas"),
        F.avg(F.when(lat.between(-90, 90), lat)).alias("lat"),
        F.avg(F.when(lon.between(-180, 180), lon)).alias("lon"),
    )


def sport_country_matrix(fact: DataFrame) -> DataFrame:
    return fact.groupBy("nombre_deporte", "id_pais").agg(
        F.count_if(_is("tipo_medalla", "gold")).alias("oro"),
        F.count_if(_is("tipo_medalla", "silver")).alias("plata"),
        F.count_if(_is("tipo_medalla", "bronze")).alias("bronce"),
        count_rows().alias("total"),
    )


def top_medalists(fact: DataFrame, top: int = 100) -> DataFrame:
    """Athletes ranked by total, then gold, then silver; every athlete with position <= ``top`` (ties kept)."""
    per = fact.groupBy("id_atleta").agg(
        F.max("nombre_atleta").alias("nombre"),
        F.count_if(_is("tipo_medalla", "gold")).alias("oro"),
        F.count_if(_is("tipo_medalla", "silver")).alias("plata"),
        F.count_if(_is("tipo_medalla", "bronze")).alias("bronce"),
        count_rows().alias("total"),
    )
    ranked = competition_rank(per, ["total", "oro", "plata"], "posicion")
    return ranked.where(F.col("posicion") <= top).select(
        "id_atleta", "nombre", "oro", "plata", "bronce", "total", "posicion"
    )


def region_medal_density(fact: DataFrame, dim_nuts: DataFrame) -> DataFrame:
    medals = fact.where(F.col("id_nuts2").isNotNull()).groupBy("id_nuts2").agg(count_rows().alias("medals"))
    sizes = dim_nuts.groupBy(F.col("id_nuts2").alias("_r")).agg(
        F.max("poblacion_nuts2").alias("poblacion"), F.max("pib_nuts2").alias("pib")
    )
    joined = medals.join(sizes, medals["id_nuts2"] == sizes["_r"], "left")
    return joined.select(
        "id_nuts2",
        "medals",
        "poblacion",
        "pib",
        ratio_or_null(F.col("medals") * F.lit(1_000_000), "poblacion").alias("medals_per_million"),
        ratio_or_null(F.col("medals") * F.lit(1_000), "pib").alias("medals_per_gdp_billion"),
    )


def birth_calendar(dim_atleta: DataFrame) -> DataFrame:
    return calendar(dim_atleta, "fecha_nacimiento")


def birth_date_drilldown(fact: DataFrame) -> DataFrame:
    return date_drilldown(fact, "fecha_nacimiento", {"medallas": count_rows()})


def approx_unique_medalists_by_country(fact: DataFrame, precision: int = 14) -> DataFrame:
    """Distinct medalists per country from one sketch of fixed size per country, in one pass over the fact.

    With 2^14 registers the error is under 1%; counts of a few hundred come out exact.
    """
    sketch = F.hll_sketch_agg("id_atleta", precision)
    return fact.groupBy("id_pais").agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("atletas"))


def approx_median_age_by_sport(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median age per sport from a bounded-memory quantile sketch (rank error about n / accuracy)."""
    aged = fact.select("nombre_deporte", age_at("fecha_nacimiento").alias("_age")).where(F.col("_age").isNotNull())
    return aged.groupBy("nombre_deporte").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_age", 0.5, accuracy).cast("int").alias("edad_mediana"),
    )
