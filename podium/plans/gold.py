"""Gold layer: the star schema (four dimensions and the medal fact).

The athlete and event dimensions grow with the feed, so their joins are left to
Spark, which splits skewed partitions. The country and region dimensions are bounded by
fixed code lists: the fact broadcasts them, since Spark would measure them only
after it has shuffled all medals for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.cleanse import surrogate_key
from podium.operators.dimensional import flatten_hierarchy, with_counts


def country_counts(medal_col: str = "tipo") -> dict:
    """Medal counts kept on the country dimension: name -> aggregate."""
    return {
        "total_medallas": F.count(F.lit(1)),
        "medallas_oro": F.count_if(F.col(medal_col) == "gold"),
        "medallas_plata": F.count_if(F.col(medal_col) == "silver"),
        "medallas_bronce": F.count_if(F.col(medal_col) == "bronze"),
    }


def dim_pais(pais: DataFrame, medalla: DataFrame) -> DataFrame:
    dim = pais.withColumnRenamed("wikidata_id_pais", "id_pais")
    return with_counts(dim, "id_pais", medalla, "wikidata_id_pais", country_counts())


def dim_atleta(atleta: DataFrame, lugar: DataFrame) -> DataFrame:
    places = lugar.select(
        F.col("wikidata_id_lugar").alias("_lugar"),
        F.col("nombre").alias("lugar_nacimiento"),
        F.col("nombre_ubicado_en").alias("region_nacimiento"),
        F.col("latitud").alias("lat_nacimiento"),
        F.col("longitud").alias("lon_nacimiento"),
        F.col("id_nuts3").alias("id_nuts3_nacimiento"),
    )
    joined = atleta.join(places, atleta["wikidata_id_lugar"] == places["_lugar"], "left")
    return joined.select(
        F.col("wikidata_id_atleta").alias("id_atleta"),
        "nombre",
        "enlace",
        "fecha_nacimiento",
        "sexo",
        "lugar_nacimiento",
        "region_nacimiento",
        "lat_nacimiento",
        "lon_nacimiento",
        "id_nuts3_nacimiento",
    )


def dim_evento(evento: DataFrame, disciplina: DataFrame, deporte: DataFrame) -> DataFrame:
    """Event -> discipline -> sport, flattened; parent ids come from the joined side."""
    disc = disciplina.select(
        F.col("wikidata_id_disciplina").alias("id_disciplina"),
        F.col("nombre").alias("nombre_disciplina"),
        F.col("wikidata_id_deporte").alias("_sport_of_discipline"),
    )
    sport = deporte.select(F.col("wikidata_id_deporte").alias("id_deporte"), F.col("nombre").alias("nombre_deporte"))
    out = evento.join(disc, evento["wikidata_id_disciplina"] == disc["id_disciplina"], "left")
    out = out.join(sport, out["_sport_of_discipline"] == sport["id_deporte"], "left")
    return out.select(
        F.col("wikidata_id_evento").alias("id_evento"),
        F.col("nombre").alias("nombre_evento"),
        F.col("enlace").alias("enlace_evento"),
        "id_disciplina",
        "nombre_disciplina",
        "id_deporte",
        "nombre_deporte",
    )


def dim_nuts(region_nuts: DataFrame) -> DataFrame:
    """Each level-3 region with its ancestors as columns, walked by id only."""
    leaf = region_nuts.where(F.col("nivel") == 3).select(
        F.col("id_nuts").alias("id_nuts3"),
        F.col("nombre").alias("nombre_nuts3"),
        F.col("poblacion").alias("poblacion_nuts3"),
        F.col("pib").alias("pib_nuts3"),
        F.col("id_nuts_padre"),
    )
    out = flatten_hierarchy(
        region_nuts,
        "id_nuts",
        "id_nuts_padre",
        leaf,
        [
            {"id_nuts2": "id_nuts", "nombre_nuts2": "nombre", "poblacion_nuts2": "poblacion", "pib_nuts2": "pib"},
            {"id_nuts1": "id_nuts", "nombre_nuts1": "nombre"},
            {"id_nuts0": "id_nuts", "nombre_nuts0": "nombre"},
        ],
    )
    return out.select(
        "id_nuts3", "nombre_nuts3", "poblacion_nuts3", "pib_nuts3",
        "id_nuts2", "nombre_nuts2", "poblacion_nuts2", "pib_nuts2",
        "id_nuts1", "nombre_nuts1", "id_nuts0", "nombre_nuts0",
    )


FACT_COLUMNS = [
    "id_medalla", "tipo_medalla", "id_atleta", "nombre_atleta", "fecha_nacimiento", "id_pais",
    "id_delegacion", "id_evento", "nombre_evento", "nombre_disciplina", "nombre_deporte",
    "id_nuts3", "id_nuts2", "id_nuts1", "id_nuts0",
]

WIDE_FACT_COLUMNS = [
    "id_medalla", "tipo_medalla", "id_atleta", "nombre_atleta", "fecha_nacimiento", "sexo",
    "lugar_nacimiento", "region_nacimiento", "lat_nacimiento", "lon_nacimiento",
    "id_pais", "nombre_pais", "codigo_iso2_pais", "codigo_iso3_pais", "codigo_coi_pais",
    "id_delegacion", "nombre_delegacion", "id_evento", "nombre_evento", "nombre_disciplina",
    "nombre_deporte", "id_nuts3", "nombre_nuts3", "id_nuts2", "nombre_nuts2", "id_nuts1",
    "nombre_nuts1", "id_nuts0", "nombre_pais_nuts",
]


def fact_core(medalla: DataFrame, atleta: DataFrame, pais: DataFrame, evento: DataFrame, nuts: DataFrame) -> DataFrame:
    """The medal fact with every attribute of the joined dimension rows.

    Athlete, country and event are required (inner joins; several matches multiply
    a medal); the region is optional and found through the athlete's birthplace.
    Report queries read their extra attributes (sex, coordinates, country name)
    from here instead of joining the dimensions again.
    """
    a = atleta.select(
        F.col("id_atleta").alias("_a_id"),
        F.col("id_atleta"),
        F.col("nombre").alias("nombre_atleta"),
        "fecha_nacimiento",
        "sexo",
        "lugar_nacimiento",
        "region_nacimiento",
        "lat_nacimiento",
        "lon_nacimiento",
        "id_nuts3_nacimiento",
    )
    p = pais.select(
        F.col("id_pais"),
        F.col("nombre").alias("nombre_pais"),
        F.col("codigo_iso2").alias("codigo_iso2_pais"),
        F.col("codigo_iso3").alias("codigo_iso3_pais"),
        F.col("codigo_coi").alias("codigo_coi_pais"),
    ).withColumnRenamed("id_pais", "_p_id")
    e = evento.select(
        F.col("id_evento").alias("_e_id"),
        F.col("id_evento"),
        "nombre_evento",
        "nombre_disciplina",
        "nombre_deporte",
    )
    n = nuts.select(
        F.col("id_nuts3").alias("_n_id"),
        "id_nuts3", "nombre_nuts3", "id_nuts2", "nombre_nuts2", "id_nuts1", "nombre_nuts1",
        "id_nuts0", F.col("nombre_nuts0").alias("nombre_pais_nuts"),
    )
    m = medalla.select(
        F.col("tipo").alias("tipo_medalla"),
        "wikidata_id_atleta",
        "wikidata_id_pais",
        F.col("wikidata_id_delegacion").alias("id_delegacion"),
        "wikidata_id_evento",
    )
    out = m.join(a, m["wikidata_id_atleta"] == a["_a_id"], "inner")
    out = out.join(e, out["wikidata_id_evento"] == e["_e_id"], "inner")
    out = out.join(F.broadcast(p), out["wikidata_id_pais"] == p["_p_id"], "inner").withColumnRenamed("_p_id", "id_pais")
    out = out.join(F.broadcast(n), out["id_nuts3_nacimiento"] == n["_n_id"], "left")
    out = out.drop("_a_id", "_e_id", "_n_id", "wikidata_id_atleta", "wikidata_id_pais", "wikidata_id_evento")
    # The joins would shuffle the keys at full length, since hashes hardly compress.
    return out.select(surrogate_key("id_atleta", "id_evento").alias("id_medalla"), "*")


def fact_medalla(core: DataFrame) -> DataFrame:
    return core.select(*FACT_COLUMNS)


def fact_medalla_wide(core: DataFrame, delegacion: DataFrame) -> DataFrame:
    """The documented 29-column fact: one row per fact row, with the delegation's smallest name."""
    names = delegacion.groupBy(F.col("wikidata_id_delegacion").alias("_d_id")).agg(
        F.min("nombre").alias("nombre_delegacion")
    )
    out = core.join(names, core["id_delegacion"] == names["_d_id"], "left")
    return out.select(*WIDE_FACT_COLUMNS)
