"""Small hand-made feeds for tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from podium.schema import FEED_COLUMNS, STAGED_FEED_SCHEMA

BASE_ROW = {
    "medalist_wikidata_id": "Q1",
    "medalist_link": "https://example.org/Q1",
    "medalist_name": "Ana Test",
    "medal": "gold",
    "delegation_wikidata_id": "Q200",
    "delegation_link": "https://example.org/Q200",
    "delegation_name": "Team One",
    "country_medal_wikidata_id": "Q100",
    "country_medal": "Testland",
    "country_medal_code2": "TL",
    "country_medal_code3": "TLD",
    "country_medal_ioc_country_code": "TLD",
    "date_of_birth": "1990-05-01",
    "place_of_birth_wikidata_id": "Q500",
    "place_of_birth": "Town",
    "place_of_birth_located_in_wikidata_id": "Q600",
    "place_of_birth_located_in": "Province",
    "lat": "40.0",
    "lon": "-3.0",
    "sex_or_gender": "female",
    "event_wikidata_id": "Q2",
    "event_link": "https://example.org/Q2",
    "event_name": "Race 100 m",
    "event_part_of_wikidata_id": "Q300",
    "event_part_of": "Athletics",
    "sport_wikidata_id": "Q400",
    "sport": "athletics",
    "nuts0_id": "AB",
    "nuts0_name": "Country AB",
    "nuts1_id": "AB1",
    "nuts1_name": "Region AB1",
    "nuts2_id": "AB12",
    "nuts2_name": "Region AB12",
    "nuts3_id": "AB123",
    "nuts3_name": "Region AB123",
    "nuts2_population": "1000",
    "nuts3_population": "100",
    "nuts2_gdp": "50",
    "nuts3_gdp": "5",
}

DAY = dt.date(2024, 7, 24)
AT = dt.datetime(2024, 7, 24, 10, 0, 0)


def row(**changes) -> dict:
    out = {c: "NA" for c in FEED_COLUMNS}
    out.update(BASE_ROW)
    out.update({"source_file": "landing/2024-07-24/a.parquet", "stage_day": DAY, "extracted_at": AT})
    out.update(changes)
    return out


def make_feed(spark, rows: list[dict]):
    names = [f.name for f in STAGED_FEED_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], STAGED_FEED_SCHEMA)
