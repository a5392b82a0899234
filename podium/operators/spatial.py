"""Nearest neighbour within a radius on the sphere, as a grid-bucketed equi-join, and an order that keeps near points together."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def great_circle_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def curve_position(lat: Column, lon: Column) -> Column:
    """Where a point lies on a Z-order curve over the map: near points mostly have near positions.

    Latitude and longitude become 16-bit numbers, whose bits are interleaved.
    """

    def spread(share: Column) -> Column:
        bits = F.floor(share * 65535).cast("long")
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits

    return F.shiftleft(spread((lat + 90) / 180), 1).bitwiseOR(spread((lon + 180) / 360))


def _cells(lat: Column, lon: Column, size: float):
    """Integer cell coordinates of the point's unit vector in a cubic grid of edge ``size``."""
    phi, lam = F.radians(lat), F.radians(lon)
    x = F.cos(phi) * F.cos(lam)
    y = F.cos(phi) * F.sin(lam)
    z = F.sin(phi)
    return [F.floor(v / F.lit(size)).cast("long") for v in (x, y, z)]


def nearest_within(
    candidates: DataFrame,
    sources: DataFrame,
    radius_km: float,
    cand_cols=("id", "lat", "lon"),
    src_cols=("id", "lat", "lon", "value"),
    radius_of_sphere_km: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """For each candidate, the nearest source within ``radius_km`` (ties to the smallest source id).

    Points are placed in a 3-D grid over their unit vectors whose cell edge is the
    chord of the search radius, so any two points within the radius lie in the
    same or adjacent cells; this holds at the poles and across the date line.
    Each candidate probes its 27 neighbouring cells with an equi-join on the cell,
    every pair found is measured exactly, and the closest is kept with a per-key
    ``min`` aggregate. No candidate or source is capped.

    Returns ``(id, value, distance_km)`` for every candidate; value and distance
    are NULL when no source is within the radius.
    """
    cid, clat, clon = cand_cols
    sid, slat, slon, sval = src_cols
    chord = 2.0 * math.sin(radius_km / (2.0 * radius_of_sphere_km))
    size = chord
    sx, sy, sz = _cells(F.col(slat), F.col(slon), size)
    src = sources.select(
        F.col(sid).alias("_sid"), F.col(slat).alias("_slat"), F.col(slon).alias("_slon"),
        F.col(sval).alias("_sval"), sx.alias("_cx"), sy.alias("_cy"), sz.alias("_cz"),
    )
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    cx, cy, cz = _cells(F.col(clat), F.col(clon), size)
    cand = candidates.select(
        F.col(cid).alias("_cid"), F.col(clat).alias("_clat"), F.col(clon).alias("_clon"),
        cx.alias("_x"), cy.alias("_y"), cz.alias("_z"),
    )
    probes = (
        cand.withColumn("_dx", F.explode(offsets))
        .withColumn("_dy", F.explode(offsets))
        .withColumn("_dz", F.explode(offsets))
        .select(
            "_cid", "_clat", "_clon",
            (F.col("_x") + F.col("_dx")).alias("_cx"),
            (F.col("_y") + F.col("_dy")).alias("_cy"),
            (F.col("_z") + F.col("_dz")).alias("_cz"),
        )
    )
    pairs = probes.join(src, ["_cx", "_cy", "_cz"], "inner").select(
        "_cid",
        great_circle_km("_clat", "_clon", "_slat", "_slon", radius_of_sphere_km).alias("_d"),
        "_sid",
        "_sval",
    ).where(F.col("_d") <= F.lit(radius_km))
    best = pairs.groupBy("_cid").agg(F.min(F.struct("_d", "_sid", "_sval")).alias("_b"))
    out = cand.select("_cid").join(best, "_cid", "left")
    return out.select(
        F.col("_cid").alias(cid), F.col("_b._sval").alias(sval), F.col("_b._d").alias("distance_km")
    )
