"""Reports on the history of country attributes: medals as they were reported, and codes held twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.cleanse import clean
from podium.functions.dates import utc_date
from podium.operators.history import as_of_join, overlapping_pairs, validity_intervals
from podium.plans.analysis import COUNTRY_ATTRIBUTES

CODES = ["codigo_iso2", "codigo_iso3", "codigo_coi"]


def medal_country_as_of(accepted: DataFrame, versions: DataFrame) -> DataFrame:
    """Every accepted row with its country's name and codes as they were on the day of extraction.

    With these a past report can be reproduced although countries have been renamed
    since. Medals without a country, or from before its first version, have none.
    """
    medals = accepted.select(
        clean("medalist_wikidata_id").alias("wikidata_id_atleta"),
        clean("event_wikidata_id").alias("wikidata_id_evento"),
        clean("country_medal_wikidata_id").alias("wikidata_id_pais"),
        F.col("medal").alias("tipo"),
        "extracted_at",
        utc_date("extracted_at").alias("_extracted_on"),
    )
    values = [*COUNTRY_ATTRIBUTES, "valid_from"]
    return as_of_join(medals, versions, "wikidata_id_pais", "_extracted_on", values).drop("_extracted_on")


def country_code_overlaps(versions: DataFrame) -> DataFrame:
    """Pairs of countries that held the same code at the same time, with the days on which they did.

    Wherever data is matched by code, the medals of such countries get mixed up.
    """
    codes = F.explode(F.array(*[F.struct(F.lit(c).alias("tipo_codigo"), F.col(c).alias("codigo")) for c in CODES]))
    held = versions.select("wikidata_id_pais", "valid_from", codes.alias("code"))
    held = held.select("wikidata_id_pais", F.col("valid_from").alias("day"), "code.*")
    # Versions that differ in other columns only make one period.
    periods = validity_intervals(held, ["wikidata_id_pais", "tipo_codigo"], "day", ["codigo"])
    periods = periods.where(F.col("codigo").isNotNull())
    pairs = overlapping_pairs(periods, ["tipo_codigo", "codigo"], "wikidata_id_pais", "valid_from", "valid_to")
    return pairs.select(
        "tipo_codigo", "codigo", F.col("first_id").alias("pais_1"), F.col("second_id").alias("pais_2"),
        F.col("valid_from").alias("desde"), F.col("valid_to").alias("hasta"),
    )
