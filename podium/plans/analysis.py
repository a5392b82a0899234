"""Analyses beyond the report: official medal table, saved cross-filters, region roll-ups,
birthplace region imputation and country attribute history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.cleanse import clean
from podium.operators.graph import ancestors
from podium.operators.history import validity_intervals
from podium.operators.ranking import competition_rank
from podium.operators.semantic import safe_ratio
from podium.operators.spatial import nearest_within
from podium.operators.dimensional import best_row
from podium.session import ensure_checkpoint_dir
from podium.schema import UNKNOWN_KEY


def team_medal_table(bronze: DataFrame) -> DataFrame:
    """Medal table counting a team win once per (event, delegation, medal), credited to each country on its rows."""
    medals = bronze.select(
        clean("event_wikidata_id").alias("_ev"),
        clean("delegation_wikidata_id").alias("_del"),
        F.col("medal").alias("_medal"),
        F.coalesce(clean("country_medal_wikidata_id"), F.lit(UNKNOWN_KEY)).alias("wikidata_id_pais"),
    ).where(F.col("_ev").isNotNull() & F.col("_del").isNotNull()).distinct()
    table = medals.groupBy("wikidata_id_pais").agg(
        F.count_if(F.col("_medal") == "gold").alias("gold"),
        F.count_if(F.col("_medal") == "silver").alias("silver"),
        F.count_if(F.col("_medal") == "bronze").alias("bronze"),
        F.count(F.lit(1)).alias("total"),
    )
    return competition_rank(table, ["gold", "silver", "bronze"], "rank")


# Report fields a saved selection may filter on, read from the fact row.
FACT_SELECTION_FIELDS = ["nombre_disciplina", "nombre_deporte", "tipo_medalla"]
COUNTRY_NAME_FIELD = "nombre_pais"
# Columns of the fact that the cross-filtered report reads.
CROSS_FILTER_COLUMNS = [*FACT_SELECTION_FIELDS, "id_atleta", "id_pais", "sexo"]


def cross_filtered_report(fact: DataFrame, dim_pais: DataFrame, selections: DataFrame) -> DataFrame:
    """Efficiency measures over the fact rows each saved selection keeps.

    A selection keeps rows whose field equals one of its chosen values ignoring
    case. For fact fields each row has one value, so the kept rows of a selection
    are the disjoint union of the rows of its distinct lower-cased values; for the
    country name, they are the rows of every country id having a matching name.
    A unit is such a lower-cased value or country id. Units of a selection share no
    rows, so medals add up; only an athlete may have medals in several units. The
    athletes are therefore numbered, and each unit keeps a bitmap of them: a
    selection's athletes are the bits in the union of its units' bitmaps. Selections are reduced
    to their distinct, sorted unit sets first. So selections meet units and
    bitmaps of 32,768 athletes each, never single athletes or rows. The bitmaps of the same
    athletes lie together, and the selections, a small table, go to them: only counts leave.
    """
    flags = [
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("tipo_medalla") == "gold").alias("_gold"),
        F.count_if(F.col("sexo") == "female").alias("_fem"),
        F.count_if(F.col("sexo") == "male").alias("_male"),
    ]
    sums = ("_n", "_gold", "_fem", "_male")
    unit_rows = fact.select(
        "id_atleta", "tipo_medalla", "sexo", "id_pais",
        F.inline(
            F.array(
                *[F.struct(F.lit(f).alias("_field"), F.lower(F.col(f)).alias("_unit")) for f in FACT_SELECTION_FIELDS],
                F.struct(F.lit(COUNTRY_NAME_FIELD).alias("_field"), F.col("id_pais").alias("_unit")),
            )
        ),
    ).where(F.col("_unit").isNotNull())
    numbers = fact.select("id_atleta").distinct().withColumn("_number", F.monotonically_increasing_id())
    ensure_checkpoint_dir(fact.sparkSession)
    numbers = numbers.checkpoint()  # an athlete keeps its number if a task is run again
    summary = unit_rows.groupBy("_field", "_unit").agg(*flags)
    bitmaps = unit_rows.select("_field", "_unit", "id_atleta").distinct().join(numbers, "id_atleta").groupBy(
        "_field", "_unit", F.bitmap_bucket_number("_number").alias("_bucket")
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_number")).alias("_bits"))
    chosen = selections.select(
        "selection_id", F.col("field").alias("_field"), F.explode("chosen").alias("_value")
    ).select("selection_id", "_field", F.lower("_value").alias("_lv"))
    fact_units = chosen.where(F.col("_field") != COUNTRY_NAME_FIELD).select(
        "selection_id", "_field", F.col("_lv").alias("_unit")
    )
    names = dim_pais.select(F.lower("nombre").alias("_lname"), F.col("id_pais").alias("_unit")).where(
        F.col("_lname").isNotNull()
    )
    country_units = chosen.where(F.col("_field") == COUNTRY_NAME_FIELD).join(
        names, F.col("_lv") == F.col("_lname"), "inner"
    ).select("selection_id", "_field", "_unit")
    units = fact_units.unionByName(country_units).where(F.col("_unit").isNotNull())
    sel_sets = units.groupBy("selection_id", "_field").agg(F.sort_array(F.collect_set("_unit")).alias("_set"))
    sets = sel_sets.select("_field", "_set").distinct()

    set_units = sets.select("_field", "_set", F.explode("_set").alias("_unit"))
    medals = set_units.join(summary, ["_field", "_unit"]).groupBy("_field", "_set").agg(*[F.sum(c).alias(c) for c in sums])
    together = bitmaps.repartition("_bucket").join(F.broadcast(set_units), ["_field", "_unit"]).groupBy("_field", "_set", "_bucket").agg(
        F.bitmap_count(F.bitmap_or_agg("_bits")).alias("_athletes")
    )
    set_measures = medals.join(
        together.groupBy("_field", "_set").agg(F.sum("_athletes").alias("_athletes")), ["_field", "_set"]
    )
    filtered = sel_sets.join(set_measures, ["_field", "_set"], "inner").select(
        "selection_id",
        F.col("_n").alias("medallas"),
        F.col("_athletes").alias("atletas"),
        "_gold",
        F.col("_fem").alias("femeninas"),
        F.col("_male").alias("masculinas"),
    )
    overall = {"_all_n": "_n", "_all_gold": "_gold", "_all_fem": "_fem", "_all_male": "_male"}
    totals = fact.agg(*flags)
    keep_all = F.col("chosen").isNull() | (F.size("chosen") == 0)
    base = selections.select("selection_id", keep_all.alias("_all"))
    out = base.join(filtered, "selection_id", "left").select(
        "*", *[totals.select(column).scalar().alias(name) for name, column in overall.items()],
        numbers.agg(F.count("*")).scalar().alias("_all_atletas"),
    )

    def pick(all_col, sel_col):
        return F.when(F.col("_all"), F.coalesce(F.col(all_col), F.lit(0))).otherwise(
            F.coalesce(F.col(sel_col), F.lit(0))
        ).cast("bigint")

    medallas, atletas, gold = pick("_all_n", "medallas"), pick("_all_atletas", "atletas"), pick("_all_gold", "_gold")
    return out.select(
        "selection_id",
        medallas.alias("medallas"),
        atletas.alias("atletas"),
        safe_ratio(medallas, atletas).alias("medallas_por_atleta"),
        safe_ratio(gold, medallas).alias("cuota_oro"),
        pick("_all_fem", "femeninas").alias("femeninas"),
        pick("_all_male", "masculinas").alias("masculinas"),
    )


def region_ancestry(region_nuts: DataFrame) -> DataFrame:
    """Every ancestor of every region node at any depth, with the fewest parent links to it."""
    edges = region_nuts.select(F.col("id_nuts").alias("child"), F.col("id_nuts_padre").alias("parent"))
    closure = ancestors(edges, "child", "parent")
    return closure.select(
        F.col("node").alias("id_nuts"), F.col("ancestor").alias("ancestro"), F.col("distance").alias("distancia")
    )


def region_medal_rollup(region_nuts: DataFrame, fact: DataFrame, ancestry: DataFrame | None = None) -> DataFrame:
    """Medals credited to each region node, counting its own and all descendant regions' medals.

    Medals are counted per birth region first; each count is then credited to the
    region itself and to each of its distinct ancestors, so a medal counts at most
    once per node.
    """
    ancestry = region_ancestry(region_nuts) if ancestry is None else ancestry
    per_region = fact.where(F.col("id_nuts3_nacimiento").isNotNull()).groupBy(
        F.col("id_nuts3_nacimiento").alias("_r")
    ).agg(F.count(F.lit(1)).alias("_n"))
    nodes = region_nuts.select("id_nuts").distinct()
    credit_to = nodes.select(F.col("id_nuts").alias("_r"), F.col("id_nuts").alias("_to")).unionByName(
        ancestry.select(F.col("id_nuts").alias("_r"), F.col("ancestro").alias("_to"))
    )
    credited = per_region.join(credit_to, "_r", "inner").groupBy("_to").agg(F.sum("_n").alias("_n"))
    out = nodes.join(credited, nodes["id_nuts"] == credited["_to"], "left")
    return out.select("id_nuts", F.coalesce("_n", F.lit(0)).cast("bigint").alias("medallas"))


def impute_place_region(lugar: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """For places without a level-3 region, the region of the nearest place that has one, within the radius."""
    in_range = F.col("latitud").between(-90, 90) & F.col("longitud").between(-180, 180)
    candidates = lugar.where(F.col("id_nuts3").isNull() & in_range)
    sources = lugar.where(F.col("id_nuts3").isNotNull() & in_range)
    nearest = nearest_within(
        candidates,
        sources,
        radius_km,
        cand_cols=("wikidata_id_lugar", "latitud", "longitud"),
        src_cols=("wikidata_id_lugar", "latitud", "longitud", "id_nuts3"),
    )
    return nearest.select(
        "wikidata_id_lugar", F.col("id_nuts3").alias("id_nuts3_imputado"), F.col("distance_km").alias("distancia_km")
    )


COUNTRY_ATTRIBUTES = ["nombre", "codigo_iso2", "codigo_iso3", "codigo_coi"]


def country_history_snapshot(bronze_with_time: DataFrame) -> DataFrame:
    """Validity intervals of each country's attributes across staged days.

    Per country and day, the row with the latest extraction time gives the day's
    values (ties to the smallest value tuple, NULLs first); equal consecutive days
    form one version.
    """
    rows = bronze_with_time.select(
        clean("country_medal_wikidata_id").alias("wikidata_id_pais"),
        "stage_day",
        F.unix_micros("extracted_at").alias("_ts"),
        clean("country_medal").alias("nombre"),
        clean("country_medal_code2").alias("codigo_iso2"),
        clean("country_medal_code3").alias("codigo_iso3"),
        clean("country_medal_ioc_country_code").alias("codigo_coi"),
    ).where(F.col("wikidata_id_pais").isNotNull())
    daily = best_row(
        rows,
        ["wikidata_id_pais", "stage_day"],
        [(-F.col("_ts"), False)] + [(F.col(c), False) for c in COUNTRY_ATTRIBUTES],
        COUNTRY_ATTRIBUTES,
    )
    versions = validity_intervals(daily, "wikidata_id_pais", "stage_day", COUNTRY_ATTRIBUTES)
    return versions.select("wikidata_id_pais", *COUNTRY_ATTRIBUTES, "valid_from", "valid_to", "is_current")


def country_medal_progression(bronze_with_time: DataFrame) -> DataFrame:
    """Medals per country and staged day, with the running total over the staging period.

    Medal rows are accepted rows with athlete and event ids (repeats kept), the
    country defaulting to the unknown member. Rows are first counted per
    (country, day); the running total is a window over at most one row per day
    of each country.
    """
    rows = bronze_with_time.where(clean("medalist_wikidata_id").isNotNull() & clean("event_wikidata_id").isNotNull())
    per_day = rows.groupBy(
        F.coalesce(clean("country_medal_wikidata_id"), F.lit(UNKNOWN_KEY)).alias("wikidata_id_pais"), "stage_day"
    ).agg(F.count(F.lit(1)).alias("medallas_dia"))
    running = F.sum("medallas_dia").over(
        Window.partitionBy("wikidata_id_pais").orderBy("stage_day").rowsBetween(Window.unboundedPreceding, 0)
    )
    return per_day.select(
        "wikidata_id_pais",
        "stage_day",
        F.col("medallas_dia").cast("bigint").alias("medallas_dia"),
        running.cast("bigint").alias("medallas_acumuladas"),
    )


def delegation_medal_table(bronze: DataFrame, delegacion: DataFrame) -> DataFrame:
    """Medal table per delegation (team entry), a team win counted once per (event, medal).

    Medals are the distinct (event, delegation, medal) among accepted rows with
    both ids; the delegation's name is its smallest name. Ranked by gold, silver
    and bronze, equal triples sharing the smallest rank.
    """
    medals = bronze.select(
        clean("event_wikidata_id").alias("_ev"),
        clean("delegation_wikidata_id").alias("wikidata_id_delegacion"),
        F.col("medal").alias("_medal"),
    ).where(F.col("_ev").isNotNull() & F.col("wikidata_id_delegacion").isNotNull()).distinct()
    table = medals.groupBy("wikidata_id_delegacion").agg(
        F.count_if(F.col("_medal") == "gold").alias("gold"),
        F.count_if(F.col("_medal") == "silver").alias("silver"),
        F.count_if(F.col("_medal") == "bronze").alias("bronze"),
        F.count(F.lit(1)).alias("total"),
    )
    names = delegacion.groupBy(F.col("wikidata_id_delegacion").alias("_d")).agg(F.min("nombre").alias("nombre"))
    named = table.join(names, table["wikidata_id_delegacion"] == names["_d"], "left").select(
        "wikidata_id_delegacion", "nombre", "gold", "silver", "bronze", "total"
    )
    return competition_rank(named, ["gold", "silver", "bronze"], "rank")


def athlete_career_span(bronze_with_time: DataFrame) -> DataFrame:
    """Per athlete: medals by type, distinct events and sports, and the first and last staged day seen.

    A medal is a distinct (athlete, event, medal) among accepted rows with both
    ids, so repeated deliveries count once. The first level groups by that
    triple (partial aggregation folds repeats before the shuffle); the second
    groups the much smaller medal rows per athlete.
    """
    rows = bronze_with_time.select(
        clean("medalist_wikidata_id").alias("wikidata_id_atleta"),
        clean("event_wikidata_id").alias("_ev"),
        F.col("medal").alias("_medal"),
        clean("sport_wikidata_id").alias("_sport"),
        "stage_day",
    ).where(F.col("wikidata_id_atleta").isNotNull() & F.col("_ev").isNotNull())
    medals = rows.groupBy("wikidata_id_atleta", "_ev", "_medal").agg(
        F.min("_sport").alias("_sport"),
        F.min("stage_day").alias("_first"),
        F.max("stage_day").alias("_last"),
    )
    return medals.groupBy("wikidata_id_atleta").agg(
        F.count_if(F.col("_medal") == "gold").alias("gold"),
        F.count_if(F.col("_medal") == "silver").alias("silver"),
        F.count_if(F.col("_medal") == "bronze").alias("bronze"),
        F.count(F.lit(1)).alias("total"),
        F.count_distinct("_ev").alias("eventos"),
        F.count_distinct("_sport").alias("deportes"),
        F.min("_first").alias("primer_dia"),
        F.max("_last").alias("ultimo_dia"),
    )


def birth_country_flow(accepted: DataFrame) -> DataFrame:
    """Medals per country credited and athlete's country of birth, with each birth country's share."""
    medals = accepted.select(
        clean("country_medal_nuts_code").alias("pais_medalla"),
        clean("nuts0_id").alias("pais_nacimiento"),
        clean("medalist_wikidata_id").alias("_athlete"),
    ).dropna(subset=["pais_medalla", "pais_nacimiento"])
    flows = medals.groupBy("pais_medalla", "pais_nacimiento").agg(
        F.count(F.lit(1)).alias("medallas"), F.count_distinct("_athlete").alias("atletas")
    )
    all_births = F.sum("medallas").over(Window.partitionBy("pais_medalla"))
    return flows.withColumn("cuota", F.col("medallas") / all_births)


# Id columns of the feed, and the attributes that one id should have one value of.
ENTITY_ATTRIBUTES = {
    "medalist_wikidata_id": [
        "medalist_name", "medalist_link", "date_of_birth", "sex_or_gender", "place_of_birth_wikidata_id",
    ],
    "place_of_birth_wikidata_id": [
        "place_of_birth", "place_of_birth_located_in_wikidata_id", "place_of_birth_located_in", "lat", "lon", "nuts3_id",
    ],
    "country_medal_wikidata_id": [
        "country_medal", "country_medal_code2", "country_medal_code3", "country_medal_ioc_country_code",
    ],
    "delegation_wikidata_id": ["delegation_name", "delegation_link", "country_medal_wikidata_id"],
    "event_wikidata_id": ["event_name", "event_link", "event_part_of_wikidata_id"],
    "event_part_of_wikidata_id": ["event_part_of", "sport_wikidata_id"],
    "sport_wikidata_id": ["sport"],
}


def entity_conflicts(accepted: DataFrame) -> DataFrame:
    """Attributes for which the feed gives one entity several values, and the rows outside the commonest one.

    Rows are counted by value before anything else, so an entity on many rows is
    combined where it is read.
    """
    stated = F.array(
        *[
            F.struct(
                F.lit(key).alias("columna_id"),
                clean(key).alias("id"),
                F.lit(attribute).alias("atributo"),
                clean(attribute).alias("_value"),
            )
            for key, attributes in ENTITY_ATTRIBUTES.items()
            for attribute in attributes
        ]
    )
    values = accepted.select(F.inline(stated)).dropna(subset=["id", "_value"])
    counted = values.groupBy("columna_id", "id", "atributo", "_value").agg(F.count(F.lit(1)).alias("_n"))
    return (
        counted.groupBy("columna_id", "id", "atributo")
        .agg(
            F.count(F.lit(1)).alias("valores"),
            F.sum("_n").alias("filas"),
            (F.sum("_n") - F.max("_n")).alias("en_minoria"),
        )
        .where(F.col("valores") > 1)
    )


def event_podiums(accepted: DataFrame) -> DataFrame:
    """The delegations that won gold, silver and bronze in every event, each once per medal; gaps are empty lists."""
    delegation = clean("delegation_wikidata_id")
    winners = {"oro": "gold", "plata": "silver", "bronce": "bronze"}
    return accepted.withColumn("id_evento", clean("event_wikidata_id")).dropna(subset=["id_evento"]).groupBy("id_evento").agg(
        F.min(clean("event_name")).alias("nombre_evento"),
        *[
            F.sort_array(F.collect_set(F.when(F.col("medal") == medal, delegation))).alias(name)
            for name, medal in winners.items()
        ],
    )
