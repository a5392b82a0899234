"""Runnable jobs. Each takes ``(spark, data_dir)``, where ``data_dir`` holds the input
Parquet tables (``medal_feed``, ``check_rules``, ...), and returns a DataFrame.

Table and report jobs build the star schema lazily from the feed and return the
requested table; Spark computes only what that table needs. Jobs with side
effects (builds, daily loads, merges) write under a fresh folder inside the
session's ``spark.checkpoint.dir`` unless a target folder is given.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from podium.operators.dependencies import column_dependencies as find_dependencies
from podium.operators.dimensional import keep_known
from podium.operators.quarantine import accept
from podium.plans import analysis as A
from podium.plans import athletes as ATH
from podium.plans import checks as C
from podium.plans import country_versions as V
from podium.plans import map_sections as MAP
from podium.plans import monitoring as MON
from podium.plans import reports as R
from podium.plans import silver as S
from podium.plans.builds import (
    bi_refresh,
    check_suite,
    daily_stage_load,
    full_build,
    incremental_medal_upsert,
    write_tables,
)
from podium.plans.publishing import publish_reports
from podium.plans.stage_loads import reprocess_quarantine, verified_stage_load
from pyspark.sql import functions as F

from podium.functions.cleanse import clean
from podium.operators.semantic import bounds, calendar, distinct_count_with_nulls, fact_measures, join_calendar, summarize
from podium.operators.sessions import sessions
from podium.plans.model import BUILT_TABLES, TABLE_KEYS, MedalModel
from podium.schema import FEED_COLUMNS, STAGING_COLUMNS
from podium.session import new_work_dir
from podium.sources.io import read_feed, read_input, write_table

__all__ = [
    "BUILT_TABLES", "bi_refresh", "check_suite", "daily_stage_load", "full_build", "incremental_medal_upsert", "publish_reports",
    "reprocess_quarantine", "verified_stage_load",
]


def _model(spark: SparkSession, data_dir: str) -> MedalModel:
    return MedalModel.from_dir(spark, data_dir)


# ---------------------------------------------------------------- bronze, silver, gold tables


def _stored(table, name, target):
    """Write a table, replacing the previous one in ``target``, and read it back."""
    root = target or new_work_dir(table.sparkSession, "table")
    return table.sparkSession.read.parquet(write_table(table, root, name))


def bronze_medalists_raw(spark, data_dir, target=None):
    return _stored(_model(spark, data_dir).bronze_medalists_raw, "bronze_medalists_raw", target)


def bronze_medalists_rejected(spark, data_dir, target=None):
    return _stored(_model(spark, data_dir).bronze_medalists_rejected, "bronze_medalists_rejected", target)


def silver_pais(spark, data_dir):
    return _model(spark, data_dir).silver_pais


def silver_delegacion(spark, data_dir):
    return _model(spark, data_dir).silver_delegacion


def silver_deporte(spark, data_dir):
    return _model(spark, data_dir).silver_deporte


def silver_disciplina(spark, data_dir):
    return _model(spark, data_dir).silver_disciplina


def silver_evento(spark, data_dir):
    return _model(spark, data_dir).silver_evento


def silver_region_nuts(spark, data_dir):
    return _model(spark, data_dir).silver_region_nuts


def silver_lugar(spark, data_dir):
    return _model(spark, data_dir).silver_lugar


def silver_atleta(spark, data_dir):
    return _model(spark, data_dir).silver_atleta


def silver_medalla(spark, data_dir):
    return _model(spark, data_dir).silver_medalla


def recover_medal_ids(spark, data_dir, target=None):
    """Write the medal table completed with medals whose missing ids their links give; returns the rows that lacked one."""
    accepted = accept(read_feed(spark, data_dir))
    recovered = S.recovered_medals(accepted)
    medals = S.silver_medalla(accepted)
    _stored(medals.union(recovered.where("recuperada").select(*medals.columns)), "silver_medalla", target)
    return recovered.drop("wikidata_id_delegacion")


def apply_event_overrides(spark, data_dir):
    m = _model(spark, data_dir)
    return S.silver_evento_with_overrides(m.bronze_medalists_raw, read_input(spark, data_dir, "event_overrides"))


def dim_pais(spark, data_dir):
    return _model(spark, data_dir).dim_pais


def dim_atleta(spark, data_dir):
    return _model(spark, data_dir).dim_atleta


def dim_evento(spark, data_dir):
    return _model(spark, data_dir).dim_evento


def dim_nuts(spark, data_dir):
    return _model(spark, data_dir).dim_nuts


def _star(spark, data_dir):
    """A model whose small dimensions are stored, so that Spark knows their sizes before it joins the medals to them."""
    model, root = _model(spark, data_dir), new_work_dir(spark, "dimensions")
    small = write_tables({name: model.table(name) for name in ("dim_pais", "dim_evento", "dim_nuts")}, root)
    return MedalModel.from_tables({"medal_feed": model.feed, **small})


def fact_medalla(spark, data_dir):
    return _star(spark, data_dir).fact_medalla


def fact_medalla_wide(spark, data_dir):
    return _star(spark, data_dir).fact_medalla_wide


def layer_row_counts(spark, data_dir, built=None):
    return C.layer_row_counts(_check_tables(spark, data_dir, built), TABLE_KEYS)


# ---------------------------------------------------------------- checks


def _rules(spark, data_dir):
    return read_input(spark, data_dir, "check_rules")


def _check_tables(spark, data_dir, built):
    """The feed and all built tables: those that a build stored under ``built``, or else derived from the feed."""
    model = MedalModel.from_storage(spark, built) if built else _model(spark, data_dir)
    return {"medal_feed": read_feed(spark, data_dir), **model.tables()}


def check_source_rules(spark, data_dir):
    return C.check_source_rules(read_feed(spark, data_dir))


def check_summary_by_layer(spark, data_dir):
    """Build every table, run every declared check and roll the report up per layer."""
    return C.check_summary_by_layer(check_suite(spark, data_dir))


def check_key_not_null(spark, data_dir, built=None):
    return C.check_key_not_null(_check_tables(spark, data_dir, built), _rules(spark, data_dir))


def check_key_unique(spark, data_dir, built=None):
    return C.check_key_unique(_check_tables(spark, data_dir, built), _rules(spark, data_dir))


def check_accepted_values(spark, data_dir, built=None):
    return C.check_accepted_values(_check_tables(spark, data_dir, built), _rules(spark, data_dir))


def check_relationships(spark, data_dir, built=None):
    return C.check_relationships(_check_tables(spark, data_dir, built), _rules(spark, data_dir))


def check_athlete_event_unique(spark, data_dir):
    return C.check_athlete_event_unique(_model(spark, data_dir).silver_medalla)


def check_birth_date_range(spark, data_dir):
    return C.check_birth_date_range(_model(spark, data_dir).silver_atleta)


def check_coordinates(spark, data_dir):
    return C.check_coordinates(_model(spark, data_dir).silver_lugar)


def check_parts_sum(spark, data_dir):
    return C.check_parts_sum(_model(spark, data_dir).dim_pais)


def check_rows_bronze_silver(spark, data_dir):
    m = _model(spark, data_dir)
    return C.Q.row_count_gap(m.bronze_medalists_raw, m.silver_medalla)


def check_rows_silver_gold(spark, data_dir):
    m = _model(spark, data_dir)
    return C.Q.row_count_gap(m.silver_medalla, m.fact_medalla)


def check_id_format(spark, data_dir):
    return C.check_id_format(_model(spark, data_dir))


# ---------------------------------------------------------------- reports and analyses


def kpi_cards(spark, data_dir):
    m = _model(spark, data_dir)
    return R.kpi_cards(m.fact_core, m.dim_pais)


def measure_summary(spark, data_dir):
    m = _model(spark, data_dir)
    return R.measure_summary(m.fact_core, m.dim_pais)


def measures_by_filter(spark, data_dir):
    return R.measures_by_filter(_model(spark, data_dir).fact_core)


def medals_by_sport(spark, data_dir):
    return R.medals_by_sport(_model(spark, data_dir).fact_core)


def medals_by_age_band(spark, data_dir):
    return R.medals_by_age_band(_model(spark, data_dir).fact_core)


def medalist_detail(spark, data_dir):
    m = _model(spark, data_dir)
    return R.medalist_detail(m.fact_core, m.dim_pais)


def medal_map_points(spark, data_dir):
    return R.medal_map_points(_model(spark, data_dir).fact_core)


def country_efficiency_rank(spark, data_dir):
    m = _model(spark, data_dir)
    return R.country_efficiency_rank(m.fact_core, m.dim_pais)


def country_efficiency(spark, data_dir):
    m = _model(spark, data_dir)
    return R.country_efficiency(m.fact_core, m.dim_pais)


def discipline_list(spark, data_dir):
    return R.discipline_list(_model(spark, data_dir).fact_core)


def athlete_list(spark, data_dir):
    return R.athlete_list(_model(spark, data_dir).fact_core)


def known_country_ranking(spark, data_dir):
    return R.known_country_ranking(_model(spark, data_dir).dim_pais)


def cross_filtered_report(spark, data_dir):
    m = _star(spark, data_dir)
    fact = _stored(m.fact_core.select(*A.CROSS_FILTER_COLUMNS), "medals", None)
    return A.cross_filtered_report(fact, m.dim_pais, read_input(spark, data_dir, "report_selections"))


def birth_calendar(spark, data_dir):
    return R.birth_calendar(_model(spark, data_dir).dim_atleta)


def birth_date_drilldown(spark, data_dir):
    return R.birth_date_drilldown(_model(spark, data_dir).fact_core)


def age_band_by_athlete(spark, data_dir):
    return R.age_band_by_athlete(_model(spark, data_dir).dim_atleta)


def gender_split_by_country(spark, data_dir):
    return R.gender_split_by_country(_model(spark, data_dir).fact_core)


def mean_age_by_sport(spark, data_dir):
    return R.mean_age_by_sport(_model(spark, data_dir).fact_core)


def birthplace_centroids(spark, data_dir):
    return R.birthplace_centroids(_model(spark, data_dir).fact_core)


def sport_country_matrix(spark, data_dir):
    return R.sport_country_matrix(_model(spark, data_dir).fact_core)


def top_medalists(spark, data_dir):
    return R.top_medalists(_model(spark, data_dir).fact_core)


def region_medal_density(spark, data_dir):
    m = _model(spark, data_dir)
    return R.region_medal_density(m.fact_core, m.dim_nuts)


def team_medal_table(spark, data_dir):
    return A.team_medal_table(_model(spark, data_dir).bronze_medalists_raw)


def delegation_medal_table(spark, data_dir):
    m = _model(spark, data_dir)
    return A.delegation_medal_table(m.bronze_medalists_raw, m.silver_delegacion)


def region_ancestry(spark, data_dir):
    return A.region_ancestry(_model(spark, data_dir).silver_region_nuts)


def region_medal_rollup(spark, data_dir):
    m = _model(spark, data_dir)
    return A.region_medal_rollup(m.silver_region_nuts, m.fact_core)


def impute_place_region(spark, data_dir):
    return A.impute_place_region(_model(spark, data_dir).silver_lugar)


def approx_unique_medalists_by_country(spark, data_dir):
    return R.approx_unique_medalists_by_country(_model(spark, data_dir).fact_core)


def approx_median_age_by_sport(spark, data_dir):
    return R.approx_median_age_by_sport(_model(spark, data_dir).fact_core)


def country_medal_progression(spark, data_dir):
    return A.country_medal_progression(accept(read_feed(spark, data_dir)))


def birth_country_flow(spark, data_dir):
    return A.birth_country_flow(accept(read_feed(spark, data_dir)))


def entity_conflicts(spark, data_dir):
    return A.entity_conflicts(accept(read_feed(spark, data_dir)))


def athlete_career_span(spark, data_dir):
    return A.athlete_career_span(accept(read_feed(spark, data_dir)))


def country_history_snapshot(spark, data_dir, target=None):
    history = A.country_history_snapshot(accept(read_feed(spark, data_dir)))
    return _stored(history, "country_history_snapshot", target)


def medal_country_as_of(spark, data_dir):
    accepted = accept(read_feed(spark, data_dir))
    return V.medal_country_as_of(accepted, country_history_snapshot(spark, data_dir))


def country_code_overlaps(spark, data_dir):
    return V.country_code_overlaps(country_history_snapshot(spark, data_dir))


def athletes_with_region(spark, data_dir):
    """Athletes born in a region of the region dimension: those that region reports can place."""
    model = _model(spark, data_dir)
    return keep_known(model.dim_atleta, model.dim_nuts, "id_nuts3_nacimiento", "id_nuts3")


# ---------------------------------------------------------------- monitoring


def feed_missing_profile(spark, data_dir):
    return MON.feed_missing_profile(read_feed(spark, data_dir))


def rejected_reason_summary(spark, data_dir):
    return MON.rejected_reason_summary(read_feed(spark, data_dir))


def duplicate_delivery_report(spark, data_dir):
    return MON.duplicate_delivery_report(read_feed(spark, data_dir))


def manifest_reconcile(spark, data_dir):
    return MON.manifest_reconcile(read_input(spark, data_dir, "stage_manifest"), read_feed(spark, data_dir))


def delivery_delay_profile(spark, data_dir):
    return MON.delivery_delay_profile(read_feed(spark, data_dir))


# ---------------------------------------------------------------- operators as jobs over the feed


def clean_feed(spark, data_dir):
    """The whole feed with the missing sentinel ``'NA'`` turned into NULL in every text column."""
    feed = read_feed(spark, data_dir)
    return feed.select(*[clean(c).alias(c) for c in FEED_COLUMNS], *STAGING_COLUMNS)


def table_scan(spark, data_dir):
    """A full scan of the staged feed with its declared all-text schema."""
    return read_feed(spark, data_dir)


def table_materialize(spark, data_dir, target=None):
    """Write the medal fact as a table under ``target`` (or a fresh work folder) and read it back."""
    root = target or new_work_dir(spark, "tables")
    return spark.read.parquet(write_table(_model(spark, data_dir).fact_medalla, root, "fact_medalla"))


def calendar_join(spark, data_dir):
    """Each fact row with the calendar attributes of the athlete's birth date (NULL when undated)."""
    m = _model(spark, data_dir)
    return join_calendar(m.fact_medalla, "fecha_nacimiento", calendar(m.dim_atleta, "fecha_nacimiento"))


def date_bounds(spark, data_dir):
    """Earliest and latest birth date among the athletes."""
    return bounds(_model(spark, data_dir).dim_atleta, "fecha_nacimiento").select(
        F.col("lo").alias("fecha_min"), F.col("hi").alias("fecha_max")
    )


def measures_by(spark, data_dir):
    """The fact's measures per sport and medal type, with sport subtotals and a grand total."""
    measures = fact_measures()
    return summarize(_model(spark, data_dir).fact_core, measures, ["nombre_deporte", "tipo_medalla"], totals=True)


def _measure(spark, data_dir, name):
    m = _model(spark, data_dir)
    measures = fact_measures(m.dim_pais)
    return m.fact_core.agg(measures[name].alias(name))


def total_medals(spark, data_dir):
    return _measure(spark, data_dir, "total")


def unique_medalists(spark, data_dir):
    return _measure(spark, data_dir, "atletas")


def countries_represented(spark, data_dir):
    return _model(spark, data_dir).dim_pais.select(distinct_count_with_nulls("nombre").alias("paises"))


def unique_sports(spark, data_dir):
    return _measure(spark, data_dir, "deportes")


def gold_medals(spark, data_dir):
    return _measure(spark, data_dir, "oro")


def silver_medals(spark, data_dir):
    return _measure(spark, data_dir, "plata")


def bronze_medals(spark, data_dir):
    return _measure(spark, data_dir, "bronce")


def mean_age(spark, data_dir):
    return _measure(spark, data_dir, "edad_media")


def female_share(spark, data_dir):
    return _measure(spark, data_dir, "cuota_femenina")


def medals_per_athlete(spark, data_dir):
    return _measure(spark, data_dir, "medallas_por_atleta")


def female_medals(spark, data_dir):
    return _measure(spark, data_dir, "femeninas")


def male_medals(spark, data_dir):
    return _measure(spark, data_dir, "masculinas")


def gold_share(spark, data_dir):
    return _measure(spark, data_dir, "cuota_oro")


# ---------------------------------------------------------------- athletes and report users


def top_athletes_by_country(spark, data_dir):
    return ATH.top_athletes_by_country(accept(read_feed(spark, data_dir)), silver_atleta(spark, data_dir))


def medalists_by_period(spark, data_dir, target=None):
    folder = target or new_work_dir(spark, "daily-medalists")
    feed = read_feed(spark, data_dir)
    ATH.store_daily_medalists(feed, accept(feed), folder)
    return ATH.medalists_by_period(spark, folder)


def same_athlete_candidates(spark, data_dir):
    return ATH.same_athlete_candidates(_stored(silver_atleta(spark, data_dir), "silver_atleta", None))


def report_visits(spark, data_dir, gap_hours=24):
    """Visits of report users: saved selections that follow each other within ``gap_hours``."""
    visits = sessions(
        read_input(spark, data_dir, "report_selections"), "session_key", "made_at", gap_hours * 3600, {"pages": "page"}
    )
    return visits.select(
        "session_key", F.col("first").alias("inicio"), F.col("last").alias("fin"), F.col("events").alias("selecciones"),
        F.size("pages").cast("bigint").alias("paginas"),
    )


# ---------------------------------------------------------------- events, staging files, map, columns


def event_podiums(spark, data_dir):
    return A.event_podiums(accept(read_feed(spark, data_dir)))


def file_withdrawal_impact(spark, data_dir):
    return MON.file_withdrawal_impact(read_feed(spark, data_dir))


def map_section_medals(spark, data_dir, target=None):
    """Store the medals for the map under ``target`` and count them per section."""
    folder = target or new_work_dir(spark, "map")
    MAP.store_map_medals(_star(spark, data_dir).fact_core, folder)
    return MAP.map_section_medals(spark, folder)


def column_dependencies(spark, data_dir):
    """Which feed columns determine which others, to decide how the wide feed splits into entity tables."""
    found = find_dependencies(read_feed(spark, data_dir), {c: clean(c) for c in FEED_COLUMNS})
    return found.toDF("columna_1", "columna_2", "dependiente", "filas")
