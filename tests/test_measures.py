"""Single-measure jobs agree with the measure summary; operator jobs keep their row laws."""

import os

import pytest
from pyspark.sql import functions as F

from podium.plans import jobs
from podium.schema import FEED_COLUMNS


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "odd")


def test_single_measures_match_summary(spark, data_dir):
    summary = jobs.measure_summary(spark, data_dir).first().asDict()
    singles = {
        "total": jobs.total_medals, "atletas": jobs.unique_medalists, "paises": jobs.countries_represented,
        "deportes": jobs.unique_sports, "oro": jobs.gold_medals, "plata": jobs.silver_medals,
        "bronce": jobs.bronze_medals, "edad_media": jobs.mean_age, "cuota_femenina": jobs.female_share,
        "medallas_por_atleta": jobs.medals_per_athlete, "femeninas": jobs.female_medals,
        "masculinas": jobs.male_medals, "cuota_oro": jobs.gold_share,
    }
    for name, fn in singles.items():
        value = fn(spark, data_dir).first()[0]
        assert value == pytest.approx(summary[name]) if isinstance(value, float) else value == summary[name], name


def test_measures_by_rollup_total_matches_whole_fact(spark, data_dir):
    out = jobs.measures_by(spark, data_dir)
    total = out.where(F.col("nivel") == 0).first()
    whole = jobs.measure_summary(spark, data_dir).first()
    assert total.total == whole.total and total.atletas == whole.atletas
    per_sport = out.where(F.col("nivel") == 1).agg(F.sum("total")).first()[0]
    assert per_sport == whole.total


def test_clean_feed_and_calendar_join(spark, data_dir):
    cleaned = jobs.clean_feed(spark, data_dir)
    assert cleaned.count() == jobs.table_scan(spark, data_dir).count()
    assert cleaned.where(F.greatest(*[(F.col(c) == "NA").cast("int") for c in FEED_COLUMNS]) == 1).count() == 0
    joined = jobs.calendar_join(spark, data_dir)
    fact = jobs.fact_medalla(spark, data_dir)
    assert joined.count() == fact.count()
    assert joined.where(F.col("fecha_nacimiento").isNotNull() & F.col("anio").isNull()).count() == 0
    bounds = jobs.date_bounds(spark, data_dir).first()
    atleta = jobs.dim_atleta(spark, data_dir).agg(F.min("fecha_nacimiento"), F.max("fecha_nacimiento")).first()
    assert (bounds.fecha_min, bounds.fecha_max) == (atleta[0], atleta[1])
