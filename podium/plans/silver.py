"""Silver layer: cleaned, typed entities extracted from the bronze rows.

Every value read from the feed is cleaned first (``'NA'`` becomes NULL); text is
never trimmed or recased. Entities keep whole-row ``DISTINCT`` semantics, so a
key spelled two ways gives two rows, which the checks then report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.cleanse import clean, nullify, safe_date, safe_double, surrogate_key
from podium.operators.dimensional import add_unknown, best_row, extract_entity, stack_levels
from podium.schema import MISSING, UNKNOWN_KEY

# Unknown members appended to the entities that facts default to.
UNKNOWN_COUNTRY = {"wikidata_id_pais": UNKNOWN_KEY, "nombre": "País Desconocido", "es_pais_conocido": False}
UNKNOWN_SPORT = {"wikidata_id_deporte": UNKNOWN_KEY, "nombre": "Deporte Desconocido"}
UNKNOWN_DISCIPLINE = {
    "wikidata_id_disciplina": UNKNOWN_KEY,
    "nombre": "Disciplina Desconocida",
    "wikidata_id_deporte": UNKNOWN_KEY,
}

# The one event whose discipline is fixed by rule: event id -> discipline id.
FIXED_EVENT_DISCIPLINE = ("Q128645552", "Q109317225")


def silver_pais(bronze: DataFrame) -> DataFrame:
    countries = extract_entity(
        bronze,
        {
            "wikidata_id_pais": clean("country_medal_wikidata_id"),
            "nombre": clean("country_medal"),
            "codigo_iso2": clean("country_medal_code2"),
            "codigo_iso3": clean("country_medal_code3"),
            "codigo_coi": clean("country_medal_ioc_country_code"),
        },
        require=["wikidata_id_pais"],
    ).withColumn("es_pais_conocido", F.lit(True))
    return add_unknown(countries, UNKNOWN_COUNTRY)


def silver_delegacion(bronze: DataFrame) -> DataFrame:
    return extract_entity(
        bronze,
        {
            "wikidata_id_delegacion": clean("delegation_wikidata_id"),
            "nombre": clean("delegation_name"),
            "enlace": clean("delegation_link"),
            "wikidata_id_pais": clean("country_medal_wikidata_id"),
        },
        require=["wikidata_id_delegacion"],
    )


def silver_deporte(bronze: DataFrame) -> DataFrame:
    sports = extract_entity(
        bronze,
        {"wikidata_id_deporte": clean("sport_wikidata_id"), "nombre": clean("sport")},
        require=["wikidata_id_deporte"],
    )
    return add_unknown(sports, UNKNOWN_SPORT)


def silver_disciplina(bronze: DataFrame) -> DataFrame:
    """One row per discipline id: the row with the smallest name in code-point order, NULLs last."""
    rows = bronze.select(
        clean("event_part_of_wikidata_id").alias("wikidata_id_disciplina"),
        clean("event_part_of").alias("nombre"),
        clean("sport_wikidata_id").alias("wikidata_id_deporte"),
    ).where(F.col("wikidata_id_disciplina").isNotNull())
    best = best_row(
        rows, "wikidata_id_disciplina", [(F.col("nombre"), True)], ["nombre", "wikidata_id_deporte"]
    )
    return add_unknown(best, UNKNOWN_DISCIPLINE)


def default_discipline(col="event_part_of_wikidata_id"):
    """Discipline id with ``'NA'`` and ``''`` as missing, and missing as the unknown member."""
    return F.coalesce(nullify(col, (MISSING, "")), F.lit(UNKNOWN_KEY))


def _event_rows(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        clean("event_wikidata_id").alias("wikidata_id_evento"),
        clean("event_name").alias("nombre"),
        clean("event_link").alias("enlace"),
        default_discipline().alias("wikidata_id_disciplina"),
    ).where(F.col("wikidata_id_evento").isNotNull())


def silver_evento(bronze: DataFrame) -> DataFrame:
    event, discipline = FIXED_EVENT_DISCIPLINE
    rows = _event_rows(bronze).withColumn(
        "wikidata_id_disciplina",
        F.when(F.col("wikidata_id_evento") == event, F.lit(discipline)).otherwise(F.col("wikidata_id_disciplina")),
    )
    return rows.distinct()


def latest_overrides(overrides: DataFrame) -> DataFrame:
    """Per event, the discipline of the latest decision; ties go to the smallest discipline id."""
    return best_row(
        overrides,
        "event_wikidata_id",
        [(-F.unix_micros("decided_at"), True), (F.col("discipline_wikidata_id"), True)],
        ["discipline_wikidata_id"],
    )


def silver_evento_with_overrides(bronze: DataFrame, overrides: DataFrame) -> DataFrame:
    """Events whose discipline comes from a table of manual fixes instead of a fixed rule.

    Events are reduced to distinct rows before the join, so only one row per event
    spelling meets the (small, per-event) override table.
    """
    events = _event_rows(bronze).distinct()
    fixes = latest_overrides(overrides).withColumnRenamed("event_wikidata_id", "_ev")
    joined = events.join(fixes, events["wikidata_id_evento"] == fixes["_ev"], "left")
    return joined.select(
        "wikidata_id_evento",
        "nombre",
        "enlace",
        F.coalesce(F.col("discipline_wikidata_id"), F.col("wikidata_id_disciplina")).alias("wikidata_id_disciplina"),
    ).distinct()


# Region levels: (level, id column, name column, parent id column, population, GDP).
REGION_LEVELS = [
    (0, "nuts0_id", "nuts0_name", None, None, None),
    (1, "nuts1_id", "nuts1_name", "nuts0_id", None, None),
    (2, "nuts2_id", "nuts2_name", "nuts1_id", "nuts2_population", "nuts2_gdp"),
    (3, "nuts3_id", "nuts3_name", "nuts2_id", "nuts3_population", "nuts3_gdp"),
]


def silver_region_nuts(bronze: DataFrame) -> DataFrame:
    """Region tree nodes of all four levels from one scan, with max population and GDP per node row."""
    null_text = F.lit(None).cast("string")
    null_number = F.lit(None).cast("double")
    levels = []
    for level, id_col, name_col, parent_col, pop_col, gdp_col in REGION_LEVELS:
        levels.append(
            {
                "id_nuts": clean(id_col),
                "nivel": F.lit(level).cast("int"),
                "nombre": clean(name_col),
                "id_nuts_padre": clean(parent_col) if parent_col else null_text,
                "poblacion": safe_double(clean(pop_col)) if pop_col else null_number,
                "pib": safe_double(clean(gdp_col)) if gdp_col else null_number,
            }
        )
    nodes = stack_levels(bronze, levels).where(F.col("id_nuts").isNotNull())
    return nodes.groupBy("id_nuts", "nivel", "nombre", "id_nuts_padre").agg(
        F.max("poblacion").alias("poblacion"), F.max("pib").alias("pib")
    )


def silver_lugar(bronze: DataFrame) -> DataFrame:
    """Per place, the whole row with the lowest parsed latitude, NULLs last."""
    rows = bronze.select(
        clean("place_of_birth_wikidata_id").alias("wikidata_id_lugar"),
        clean("place_of_birth").alias("nombre"),
        clean("place_of_birth_located_in_wikidata_id").alias("wikidata_id_ubicado_en"),
        clean("place_of_birth_located_in").alias("nombre_ubicado_en"),
        safe_double(clean("lat")).alias("latitud"),
        safe_double(clean("lon")).alias("longitud"),
        clean("nuts3_id").alias("id_nuts3"),
    ).where(F.col("wikidata_id_lugar").isNotNull())
    payload = ["nombre", "wikidata_id_ubicado_en", "nombre_ubicado_en", "latitud", "longitud", "id_nuts3"]
    return best_row(rows, "wikidata_id_lugar", [(F.col("latitud"), True)], payload)


def silver_atleta(bronze: DataFrame) -> DataFrame:
    """Per athlete id (NULL ids form one group), the whole row with the earliest valid birth date."""
    rows = bronze.select(
        clean("medalist_wikidata_id").alias("wikidata_id_atleta"),
        clean("medalist_name").alias("nombre"),
        clean("medalist_link").alias("enlace"),
        safe_date(clean("date_of_birth")).alias("fecha_nacimiento"),
        clean("sex_or_gender").alias("sexo"),
        clean("place_of_birth_wikidata_id").alias("wikidata_id_lugar"),
    )
    payload = ["nombre", "enlace", "fecha_nacimiento", "sexo", "wikidata_id_lugar"]
    return best_row(rows, "wikidata_id_atleta", [(F.col("fecha_nacimiento"), True)], payload)


def silver_medalla(bronze: DataFrame) -> DataFrame:
    """One medal row per bronze row with athlete and event ids; repeats are kept, not removed."""
    rows = bronze.select(
        clean("medalist_wikidata_id").alias("wikidata_id_atleta"),
        clean("event_wikidata_id").alias("wikidata_id_evento"),
        clean("delegation_wikidata_id").alias("wikidata_id_delegacion"),
        F.coalesce(clean("country_medal_wikidata_id"), F.lit(UNKNOWN_KEY)).alias("wikidata_id_pais"),
        F.col("medal").alias("tipo"),
    ).where(F.col("wikidata_id_atleta").isNotNull() & F.col("wikidata_id_evento").isNotNull())
    return rows.select(
        surrogate_key("wikidata_id_atleta", "wikidata_id_evento").alias("id_medalla"),
        "wikidata_id_atleta",
        "wikidata_id_evento",
        "wikidata_id_delegacion",
        "wikidata_id_pais",
        "tipo",
    )


def id_from_link(link) -> Column:
    """The entity id after the last ``/`` of a link; NULL unless that part is ``Q`` and digits only."""
    return F.nullif(F.regexp_extract(link, r"(?s)\A.*/(Q[0-9]+)\z", 1), F.lit(""))


def recovered_medals(accepted: DataFrame) -> DataFrame:
    """Accepted rows that lack an athlete or event id, with the ids that their links give.

    Has the columns of ``silver_medalla`` (its key is NULL while an id is unknown),
    ``stage_day`` and ``recuperada``: whether both ids are known now.
    """
    athlete, event = clean("medalist_wikidata_id"), clean("event_wikidata_id")
    rows = accepted.where(athlete.isNull() | event.isNull()).select(
        F.coalesce(athlete, id_from_link("medalist_link")).alias("wikidata_id_atleta"),
        F.coalesce(event, id_from_link("event_link")).alias("wikidata_id_evento"),
        clean("delegation_wikidata_id").alias("wikidata_id_delegacion"),
        F.coalesce(clean("country_medal_wikidata_id"), F.lit(UNKNOWN_KEY)).alias("wikidata_id_pais"),
        F.col("medal").alias("tipo"),
        "stage_day",
    )
    key = surrogate_key("wikidata_id_atleta", "wikidata_id_evento")
    return rows.select(key.alias("id_medalla"), "*", key.isNotNull().alias("recuperada"))
