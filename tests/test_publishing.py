"""Report tables from stored gold tables, build comparison, slicer filters and feed analyses. All rows are made up."""

import tempfile

from podium.plans import analysis as A
from podium.plans import jobs
from podium.plans.model import GOLD_TABLES, MedalModel
from podium.plans.publishing import compare_builds
from podium.plans.reports import measures_by_filter
from tests.feeds import make_feed, row


def test_published_reports_equal_those_from_the_feed(spark, data_root):
    source, target = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="published-")
    summary = {r.informe: r for r in jobs.publish_reports(spark, source, target).collect()}
    assert len(summary) == 9
    assert len({summary[n].medallas for n in ("kpi_cards", "medals_by_sport", "medal_map_points")}) == 1
    assert summary["athlete_list"].medallas is None
    for name in ("medals_by_sport", "country_efficiency", "medalist_detail"):
        stored, direct = spark.read.parquet(f"{target}/reports/{name}"), getattr(jobs, name)(spark, source)
        assert stored.count() == summary[name].filas
        assert stored.exceptAll(direct).isEmpty() and direct.exceptAll(stored).isEmpty()


def test_compare_builds(spark):
    def gold(*rows):
        return MedalModel(make_feed(spark, rows)).tables(GOLD_TABLES)

    production = gold(row(), row(medalist_wikidata_id="Q7"), row(medalist_wikidata_id="Q8"))
    development = gold(row(), row(), row(medalist_wikidata_id="Q7"), row(medalist_wikidata_id="Q9"))
    same = {r.tabla: tuple(r)[1:] for r in compare_builds(production, production).collect()}
    assert same["fact_medalla"] == (0, 0, 0, 3) and same["dim_atleta"] == (0, 0, 0, 3)
    changed = {r.tabla: tuple(r)[1:] for r in compare_builds(development, production).collect()}
    assert changed["fact_medalla"] == (1, 1, 1, 1)  # the repeated medal counts as changed
    assert changed["dim_atleta"] == (1, 1, 0, 2)
    assert changed["dim_pais"] == (0, 0, 1, 1)  # the unknown country is equal


def test_measures_by_filter(spark):
    rows = [
        row(), row(medal="silver"),
        row(medalist_wikidata_id="Q7", sex_or_gender="male", date_of_birth="NA"),
        row(medalist_wikidata_id="Q8", sex_or_gender="NA", date_of_birth="2000-01-01"),
    ]
    found = measures_by_filter(MedalModel(make_feed(spark, rows)).fact_core).collect()
    assert len(found) == 12
    got = {(r.filtro_sexo, r.filtro_medalla): tuple(r)[3:] for r in found}
    assert got["todos", "todas"] == (4, 3, 3, 1, 0, (34 + 34 + 24) / 3, 4 / 3, 0.75, 2, 1)
    assert got["male", "gold"] == (1, 1, 1, 0, 0, None, 1.0, 1.0, 1, 1)  # female medals ignore the filter on sex
    assert got["female", "bronze"] == (0, 0, 0, 0, 0, None, 0.0, 0.0, 0, 0)


def test_birth_country_flow_and_conflicts(spark):
    rows = [
        row(country_medal_nuts_code="AB"), row(country_medal_nuts_code="AB"),
        row(country_medal_nuts_code="AB", nuts0_id="CD", medalist_wikidata_id="NA", medalist_name="Other"),
        row(country_medal_nuts_code="NA", medalist_name="Ana T"), row(nuts0_id=None, medalist_name="NA"),
    ]
    feed = make_feed(spark, rows)
    flow = sorted(map(tuple, A.birth_country_flow(feed).collect()))
    assert flow == [("AB", "AB", 2, 1, 2 / 3), ("AB", "CD", 1, 0, 1 / 3)]
    conflicts = list(map(tuple, A.entity_conflicts(feed).collect()))
    assert conflicts == [("medalist_wikidata_id", "Q1", "medalist_name", 2, 3, 1)]
