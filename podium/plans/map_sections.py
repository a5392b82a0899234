"""Medals stored for the report's map, so that a section of it reads only what lies near."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.spatial import curve_position

SECTION = 10  # degrees of latitude and longitude
COLUMNS = ["id_medalla", "tipo_medalla", "id_atleta", "nombre_atleta", "lat_nacimiento", "lon_nacimiento"]


def _section(degrees: Column) -> Column:
    return (F.floor(degrees / SECTION) * SECTION).cast("int")


def store_map_medals(fact: DataFrame, folder: str) -> None:
    """Store the medals whose athlete has a birthplace on the map, one folder per section.

    Within a section, medals follow a curve through the plane, so each file and row group
    covers a small area, and a section with very many medals is written by several tasks.
    """
    lat, lon = F.col("lat_nacimiento"), F.col("lon_nacimiento")
    mapped = fact.select(*COLUMNS).where(lat.between(-90, 90) & lon.between(-180, 180)).withColumns(
        {"lat_desde": _section(lat), "lon_desde": _section(lon), "_curve": curve_position(lat, lon)}
    )
    order = ["lat_desde", "lon_desde", "_curve", "id_medalla"]
    ordered = mapped.repartitionByRange(*order).sortWithinPartitions(*order).drop("_curve")
    ordered.write.mode("overwrite").partitionBy("lat_desde", "lon_desde").parquet(folder)


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    kinds = {"lat_nacimiento": "double", "lon_nacimiento": "double", "lat_desde": "int", "lon_desde": "int"}
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in [*COLUMNS, "lat_desde", "lon_desde"])
    return spark.read.schema(schema).parquet(folder)


def read_map_medals(spark: SparkSession, folder: str, south: float, north: float, west: float, east: float) -> DataFrame:
    """The stored medals in a rectangle of the map, limits included; folders of distant sections are not opened."""
    lat, lon = F.col("lat_nacimiento").between(south, north), F.col("lon_nacimiento").between(west, east)
    near = F.col("lat_desde").between(_section(F.lit(south)), _section(F.lit(north))) & F.col("lon_desde").between(
        _section(F.lit(west)), _section(F.lit(east))
    )
    return _stored(spark, folder).where(near & lat & lon).select(*COLUMNS)


def map_section_medals(spark: SparkSession, folder: str) -> DataFrame:
    """Medals by type and different athletes in each section that has any."""
    kinds = {"oro": "gold", "plata": "silver", "bronce": "bronze"}
    return _stored(spark, folder).groupBy("lat_desde", "lon_desde").agg(
        F.count("*").alias("medallas"),
        *[F.count_if(F.col("tipo_medalla") == medal).alias(name) for name, medal in kinds.items()],
        F.count_distinct("id_atleta").alias("atletas"),
    )
