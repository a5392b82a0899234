"""Loads and reports whose tasks must stay small when the feed is large."""

import re

from pyspark.sql import functions as F

from podium.plans.analysis import cross_filtered_report
from podium.plans.model import GOLD_TABLES, MedalModel
from podium.plans.monitoring import duplicate_delivery_report
from podium.plans.publishing import compare_builds, report_tables
from podium.sources.io import read_raw_csv, write_csv_text, write_table
from podium.sources.staging import replace_day_partitions
from tests.feeds import make_feed, row


def test_csv_without_line_breaks_in_values_is_read_in_parts(spark, tmp_path):
    rows = [(str(i), 'say "x"' if i % 2 else None) for i in range(2000)]
    path = write_csv_text(spark.createDataFrame(rows, "a string, b string").coalesce(1), str(tmp_path / "plain"))
    broken = rows + [("two\nlines", "")]
    other = write_csv_text(spark.createDataFrame(broken, "a string, b string").coalesce(1), str(tmp_path / "broken"))
    sizes = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in sizes}
    try:
        for name, value in sizes.items():
            spark.conf.set(name, value)
        back = read_raw_csv(spark, path, ["a", "b"])
        assert back.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
        back = read_raw_csv(spark, other, ["a", "b"])
        assert sorted(map(tuple, back.collect()), key=str) == sorted(broken, key=str)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_delivery_report_does_not_shuffle_texts(spark):
    rows = [(1, "x", None), (1, "x", None), (2, "x", None), (2, None, "x"), (2, "", "x")]
    feed = spark.createDataFrame(rows, "day int, a string, b string")
    feed = feed.select(F.date_add(F.lit("2024-07-23").cast("date"), F.col("day")).alias("stage_day"), "a", "b")
    report = duplicate_delivery_report(feed, ["a", "b"])
    assert sorted(tuple(r)[1:] for r in report.collect()) == [(2, 1, 1, 0), (3, 3, 0, 1)]
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "sha2" in plan


def test_day_partitions_are_written_without_sorting_rows(spark, tmp_path):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    days = spark.range(50).select("id", F.date_add(F.lit("2024-07-24").cast("date"), (F.col("id") % 5).cast("int")).alias("stage_day"))
    replace_day_partitions(days, str(tmp_path / "days"))
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = runs.apply(runs.size() - 1).physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert spark.conf.get(name) == before
    assert spark.read.parquet(str(tmp_path / "days")).groupBy("stage_day").count().where("count = 10").count() == 5


def test_saved_selections_do_not_shuffle_athlete_bitmaps(spark):
    rows = [("a", "x", "gold", "1", "P", "male"), ("a", "y", "gold", "1", "P", "male"), ("b", "Y", "silver", "2", "P", "female")]
    fact = spark.createDataFrame(
        rows, "nombre_disciplina string, nombre_deporte string, tipo_medalla string, id_atleta string, id_pais string, sexo string"
    )
    countries = spark.createDataFrame([("P", "Land")], "id_pais string, nombre string")
    chosen = [(1, "nombre_deporte", ["X", "y"]), (2, "nombre_pais", ["land"]), (3, "tipo_medalla", ["gold"]), (4, "tipo_medalla", None)]
    report = cross_filtered_report(fact, countries, spark.createDataFrame(chosen, "selection_id long, field string, chosen array<string>"))
    assert sorted(tuple(r)[:3] for r in report.collect()) == [(1, 3, 2), (2, 3, 2), (3, 2, 1), (4, 3, 2)]
    plan = re.sub(r"#\d+L?", "", report._jdf.queryExecution().executedPlan().toString())
    assert "hashpartitioning(_bucket" in plan and "hashpartitioning(_field, _set, _bucket" not in plan


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_tables_pack_hexadecimal_keys(spark, tmp_path):
    keys = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("key")).coalesce(1)
    path = write_table(keys, str(tmp_path), "keys")
    assert sum(file.stat().st_size for file in (tmp_path / "keys").glob("*.parquet")) < 24 * 20_000
    assert spark.read.parquet(path).exceptAll(keys).isEmpty()


def test_fact_is_not_shuffled_by_country_or_region(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, -1)  # as if every table were large
        stored = MedalModel.from_tables(MedalModel(make_feed(spark, [row()])).tables())
        assert stored.fact_core.count() == 1
        plan = plan_of(stored.fact_core)
    finally:
        spark.conf.set(name, before)
    assert "hashpartitioning(wikidata_id_atleta" in plan and "hashpartitioning(wikidata_id_evento" in plan
    assert "hashpartitioning(id_nuts3_nacimiento" not in plan and plan.count("BroadcastHashJoin") >= 2


def test_fact_makes_medal_keys_after_its_joins(spark):
    model = MedalModel(make_feed(spark, [row(), row(medalist_wikidata_id="Q7")]))
    keys = sorted(r.id_medalla for r in model.silver_medalla.select("id_medalla").collect())
    assert sorted(r.id_medalla for r in model.fact_medalla.select("id_medalla").collect()) == keys
    plan = plan_of(model.fact_medalla)
    assert plan.count("md5(") == 1 and plan.index("md5(") < plan.index("Join")


def test_reports_join_athletes_only_for_their_attributes(spark):
    rows = make_feed(spark, [row(), row(medalist_wikidata_id="Q7", sex_or_gender="male")])
    reports = report_tables(MedalModel(rows).tables(GOLD_TABLES) | {"fact_medalla": spark.createDataFrame(
        [("Q1", "Ana", "gold", "x", "y", "z", "Q100")],
        "id_atleta string, nombre_atleta string, tipo_medalla string, nombre_deporte string, nombre_evento string, "
        "nombre_disciplina string, id_pais string",
    ).withColumn("fecha_nacimiento", F.lit("1990-01-01").cast("date"))})
    joined = {name for name, table in reports.items() if "Join" in plan_of(table)}
    assert joined == {"kpi_cards", "medal_map_points", "medalist_detail", "country_efficiency_rank", "country_efficiency"}


def test_compared_builds_do_not_shuffle_texts(spark):
    def gold(**changed):
        return MedalModel(make_feed(spark, [row(**changed)])).tables(GOLD_TABLES)

    found = compare_builds(gold(event_link=""), gold(event_link=None))
    assert {r.tabla: tuple(r)[1:] for r in found.collect()}["dim_evento"] == (0, 0, 1, 0)  # an empty text is not a missing one
    assert "hashpartitioning(_key#" in plan_of(found) and not re.search(r"hashpartitioning\([^)]*enlace_evento", plan_of(found))
