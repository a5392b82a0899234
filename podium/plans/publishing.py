"""Work on stored gold tables: publishing the report's tables, and comparing two builds before a release."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.plans import reports as R
from podium.plans.builds import build_tables, write_tables
from podium.plans.model import GOLD_TABLES, TABLE_KEYS
from podium.session import new_work_dir
from podium.sources.io import read_feed, read_table


def read_gold(spark: SparkSession, root: str) -> dict:
    """The five gold tables stored under ``root``."""
    return {name: read_table(spark, root, name) for name in GOLD_TABLES}


def report_tables(gold: dict) -> dict:
    """Every table of the report, from the gold tables alone.

    Only the tables that show attributes of the athlete (one row per id) join them to the fact.
    """
    athletes = gold["dim_atleta"].select("id_atleta", "sexo", "lat_nacimiento", "lon_nacimiento")
    fact, countries = gold["fact_medalla"], gold["dim_pais"]
    with_athletes = fact.join(athletes, "id_atleta", "left")
    return {
        "kpi_cards": R.kpi_cards(with_athletes, countries),
        "medals_by_sport": R.medals_by_sport(fact),
        "medals_by_age_band": R.medals_by_age_band(fact),
        "medalist_detail": R.medalist_detail(fact, countries),
        "medal_map_points": R.medal_map_points(with_athletes),
        "country_efficiency_rank": R.country_efficiency_rank(fact, countries),
        "country_efficiency": R.country_efficiency(fact, countries),
        "discipline_list": R.discipline_list(fact),
        "athlete_list": R.athlete_list(fact),
    }


def publish_reports(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the gold tables, then write every report table from them under ``reports``.

    Returns per report table its rows and the sum of its medal counts (NULL for a
    table without one).
    """
    root = target or new_work_dir(spark, "publish")
    build_tables(spark, read_feed(spark, data_dir), root)
    published = write_tables(report_tables(read_gold(spark, root)), f"{root}/reports")

    def summary(name: str, table: DataFrame) -> DataFrame:
        medals = next((c for c in ("medallas", "total_medallas") if c in table.columns), None)
        total = F.coalesce(F.sum(medals), F.lit(0)) if medals else F.lit(None)
        return table.agg(
            F.lit(name).alias("informe"), F.count(F.lit(1)).alias("filas"), total.cast("bigint").alias("medallas")
        )

    return reduce(DataFrame.union, (summary(name, table) for name, table in published.items()))


def compare_builds(development: dict, production: dict) -> DataFrame:
    """Per gold table, the keys found in one build only, changed, and equal.

    A key is equal when both builds hold the same rows of it equally often. NULL is
    a key like any other. Rows are counted before they are shuffled, and keys and
    texts are compared by 128-bit digests.
    """

    def compare(name: str) -> DataFrame:
        texts = [c for c, kind in development[name].dtypes if kind == "string"]
        others = [c for c in development[name].columns if c not in texts]
        digests = [F.unhex(F.md5(TABLE_KEYS[name])).alias("_key"), F.unhex(F.md5(F.to_json(F.struct(*texts)))).alias("_texts")]
        sides = [
            build[name].select(*digests, *others, F.lit(dev).alias("_dev"), F.lit(1 - dev).alias("_prod"))
            for build, dev in ((development, 1), (production, 0))
        ]
        rows = sides[0].union(sides[1]).groupBy("_key", "_texts", *others).agg(F.sum("_dev").alias("_dev"), F.sum("_prod").alias("_prod"))
        keys = rows.groupBy("_key").agg(
            (F.sum("_dev") > 0).alias("_in_dev"),
            (F.sum("_prod") > 0).alias("_in_prod"),
            F.bool_and(F.col("_dev") == F.col("_prod")).alias("_same"),
        )
        both = F.col("_in_dev") & F.col("_in_prod")
        return keys.agg(
            F.lit(name).alias("tabla"),
            F.count_if(~F.col("_in_prod")).alias("solo_desarrollo"),
            F.count_if(~F.col("_in_dev")).alias("solo_produccion"),
            F.count_if(both & ~F.col("_same")).alias("cambiadas"),
            F.count_if(F.col("_same")).alias("iguales"),
        )

    return reduce(DataFrame.union, map(compare, GOLD_TABLES))
