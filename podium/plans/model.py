"""The whole medal star schema as one lazily built set of DataFrames.

``MedalModel`` wires the bronze, silver and gold functions together. Each table
is built once per model object and reused, so a query that reads several tables
plans the shared parts once (Spark then reuses the identical shuffles). Nothing
runs until an action; a query only computes the tables and columns it reads.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from podium.plans import bronze as B
from podium.plans import gold as G
from podium.plans import silver as S
from podium.sources.io import read_feed, read_table

SILVER_TABLES = [
    "silver_pais", "silver_delegacion", "silver_deporte", "silver_disciplina", "silver_evento",
    "silver_region_nuts", "silver_lugar", "silver_atleta", "silver_medalla",
]
GOLD_TABLES = ["dim_pais", "dim_atleta", "dim_evento", "dim_nuts", "fact_medalla"]
BRONZE_TABLES = ["bronze_medalists_raw", "bronze_medalists_rejected"]
BUILT_TABLES = BRONZE_TABLES + SILVER_TABLES + GOLD_TABLES

# Declared key column of each built table (bronze and quarantine declare none).
TABLE_KEYS = {
    "silver_pais": "wikidata_id_pais",
    "silver_delegacion": "wikidata_id_delegacion",
    "silver_deporte": "wikidata_id_deporte",
    "silver_disciplina": "wikidata_id_disciplina",
    "silver_evento": "wikidata_id_evento",
    "silver_region_nuts": "id_nuts",
    "silver_lugar": "wikidata_id_lugar",
    "silver_atleta": "wikidata_id_atleta",
    "silver_medalla": "id_medalla",
    "dim_pais": "id_pais",
    "dim_atleta": "id_atleta",
    "dim_evento": "id_evento",
    "dim_nuts": "id_nuts3",
    "fact_medalla": "id_medalla",
}


class MedalModel:
    """Bronze, silver and gold tables derived from one staged feed DataFrame."""

    def __init__(self, feed: DataFrame, loaded_at: dt.datetime | None = None):
        self.feed = feed
        self.loaded_at = loaded_at

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, loaded_at: dt.datetime | None = None) -> "MedalModel":
        return cls(read_feed(spark, data_dir), loaded_at)

    @classmethod
    def from_tables(cls, tables: dict) -> "MedalModel":
        """A model whose tables are already built (for example read back from storage)."""
        model = cls(tables.get("medal_feed"))
        for name, df in tables.items():
            model.__dict__[name] = df
        return model

    @classmethod
    def from_storage(cls, spark: SparkSession, root: str) -> "MedalModel":
        """The tables that a build wrote under ``root``; nothing is derived from the feed again."""
        return cls.from_tables({name: read_table(spark, root, name) for name in BUILT_TABLES})

    # bronze
    @cached_property
    def bronze_medalists_raw(self) -> DataFrame:
        return B.bronze_medalists_raw(self.feed, self.loaded_at)

    @cached_property
    def bronze_medalists_rejected(self) -> DataFrame:
        return B.bronze_medalists_rejected(self.feed, self.loaded_at)

    # silver
    @cached_property
    def silver_pais(self) -> DataFrame:
        return S.silver_pais(self.bronze_medalists_raw)

    @cached_property
    def silver_delegacion(self) -> DataFrame:
        return S.silver_delegacion(self.bronze_medalists_raw)

    @cached_property
    def silver_deporte(self) -> DataFrame:
        return S.silver_deporte(self.bronze_medalists_raw)

    @cached_property
    def silver_disciplina(self) -> DataFrame:
        return S.silver_disciplina(self.bronze_medalists_raw)

    @cached_property
    def silver_evento(self) -> DataFrame:
        return S.silver_evento(self.bronze_medalists_raw)

    @cached_property
    def silver_region_nuts(self) -> DataFrame:
        return S.silver_region_nuts(self.bronze_medalists_raw)

    @cached_property
    def silver_lugar(self) -> DataFrame:
        return S.silver_lugar(self.bronze_medalists_raw)

    @cached_property
    def silver_atleta(self) -> DataFrame:
        return S.silver_atleta(self.bronze_medalists_raw)

    @cached_property
    def silver_medalla(self) -> DataFrame:
        return S.silver_medalla(self.bronze_medalists_raw)

    # gold
    @cached_property
    def dim_pais(self) -> DataFrame:
        return G.dim_pais(self.silver_pais, self.silver_medalla)

    @cached_property
    def dim_atleta(self) -> DataFrame:
        return G.dim_atleta(self.silver_atleta, self.silver_lugar)

    @cached_property
    def dim_evento(self) -> DataFrame:
        return G.dim_evento(self.silver_evento, self.silver_disciplina, self.silver_deporte)

    @cached_property
    def dim_nuts(self) -> DataFrame:
        return G.dim_nuts(self.silver_region_nuts)

    @cached_property
    def fact_core(self) -> DataFrame:
        return G.fact_core(self.silver_medalla, self.dim_atleta, self.dim_pais, self.dim_evento, self.dim_nuts)

    @cached_property
    def fact_medalla(self) -> DataFrame:
        return G.fact_medalla(self.fact_core)

    @cached_property
    def fact_medalla_wide(self) -> DataFrame:
        return G.fact_medalla_wide(self.fact_core, self.silver_delegacion)

    def table(self, name: str) -> DataFrame:
        if name in ("medal_feed", "source"):
            return self.feed
        return getattr(self, name)

    def tables(self, names=BUILT_TABLES) -> dict:
        return {name: self.table(name) for name in names}
