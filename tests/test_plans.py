"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io
import os

import pytest

from podium.operators.quarantine import accept
from podium.plans import jobs
from podium.plans.analysis import country_history_snapshot
from podium.plans.model import MedalModel
from podium.sources.io import read_feed

# Jobs that only build a DataFrame (no writes or streams while planning).
PLAN_ONLY_JOBS = [
    "silver_pais", "silver_delegacion", "silver_deporte",
    "silver_disciplina", "silver_evento", "silver_region_nuts", "silver_lugar", "silver_atleta", "silver_medalla",
    "apply_event_overrides", "dim_pais", "dim_atleta", "dim_evento", "dim_nuts", "fact_medalla",
    "fact_medalla_wide", "layer_row_counts", "team_medal_table", "region_medal_density", "check_source_rules",
    "check_athlete_event_unique", "check_birth_date_range", "check_coordinates", "check_parts_sum",
    "check_rows_bronze_silver", "check_rows_silver_gold", "check_id_format", "kpi_cards", "measure_summary",
    "medals_by_sport", "medals_by_age_band", "medalist_detail", "medal_map_points", "country_efficiency_rank",
    "country_efficiency", "discipline_list", "athlete_list", "cross_filtered_report", "birth_calendar",
    "birth_date_drilldown", "age_band_by_athlete", "gender_split_by_country", "mean_age_by_sport",
    "birthplace_centroids", "sport_country_matrix", "impute_place_region", "feed_missing_profile",
    "rejected_reason_summary", "duplicate_delivery_report", "manifest_reconcile",
    "approx_unique_medalists_by_country", "approx_median_age_by_sport", "delivery_delay_profile",
    "country_medal_progression", "delegation_medal_table", "clean_feed", "calendar_join", "measures_by",
    "athlete_career_span",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("extended")
    return buf.getvalue()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", PLAN_ONLY_JOBS)
def test_no_python_in_plans(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir))
    assert not any(node in text for node in PYTHON_NODES), name


def test_no_python_in_tables_before_they_are_stored(spark, data_dir):
    model = MedalModel.from_dir(spark, data_dir)
    history = country_history_snapshot(accept(read_feed(spark, data_dir)))
    for table in (model.bronze_medalists_raw, model.bronze_medalists_rejected, history):
        assert not any(node in plan_text(table) for node in PYTHON_NODES)


def test_region_levels_come_from_one_scan(spark, data_dir):
    physical = plan_text(jobs.silver_region_nuts(spark, data_dir)).split("== Physical Plan ==")[1]
    assert physical.count("FileScan") == 1


def test_best_row_is_an_aggregate_not_a_window(spark, data_dir):
    physical = plan_text(jobs.silver_atleta(spark, data_dir)).split("== Physical Plan ==")[1]
    assert "Window" not in physical
    assert "partial_min" in physical


def test_bronze_filter_and_columns_reach_the_scan(spark, data_dir):
    physical = plan_text(MedalModel.from_dir(spark, data_dir).bronze_medalists_raw).split("== Physical Plan ==")[1]
    assert "IsNotNull(medalist_name)" in physical and "In(medal" in physical
    sport = plan_text(jobs.silver_deporte(spark, data_dir)).split("== Physical Plan ==")[1]
    schema = sport.split("ReadSchema: ")[1].split("\n")[0]
    assert "sport_wikidata_id" in schema and "nuts3_id" not in schema
