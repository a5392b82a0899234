"""Operators checked against brute-force versions on small inputs."""

import math
import random

from pyspark.sql import functions as F

from podium.operators.dimensional import best_row
from podium.operators.graph import ancestors
from podium.operators.ranking import competition_rank
from podium.operators.semantic import calendar, date_drilldown
from podium.operators.spatial import EARTH_RADIUS_KM, nearest_within


def test_competition_rank_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(f"k{i}", rnd.randint(0, 6), rnd.randint(0, 3)) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, a int, b int").repartition(5)
    got = {r.id: r.pos for r in competition_rank(df, ["a", "b"], "pos").collect()}
    for rid, a, b in rows:
        want = 1 + sum(1 for _, a2, b2 in rows if (a2, b2) > (a, b))
        assert got[rid] == want


def _bfs_closure(edges):
    out = {}
    nodes = {c for c, _ in edges}
    adj = {}
    for c, p in edges:
        if c != p:
            adj.setdefault(c, set()).add(p)
    for n in nodes:
        seen, frontier, d = {}, {n}, 0
        while frontier:
            d += 1
            nxt = set()
            for x in frontier:
                for p in adj.get(x, ()):
                    if p not in seen and p != n:
                        seen[p] = d
                        nxt.add(p)
            frontier = nxt
        for p, dist in seen.items():
            out[(n, p)] = dist
    return out


def test_ancestors_match_bfs_with_cycles(spark):
    rnd = random.Random(3)
    edges = [(f"n{rnd.randint(0, 25)}", f"n{rnd.randint(0, 25)}") for _ in range(45)]
    edges += [("a", "b"), ("b", "c"), ("c", "a"), ("x", "x")]
    df = spark.createDataFrame(edges, "child string, parent string")
    got = {(r.node, r.ancestor): r.distance for r in ancestors(df).collect()}
    assert got == _bfs_closure(edges)


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_within_matches_brute_force(spark):
    rnd = random.Random(11)
    centers = [(40.0, -3.0), (89.9, 10.0), (0.0, 179.9), (0.0, -179.9), (-60.0, 45.0)]
    pts = []
    for i in range(400):
        c = centers[i % len(centers)]
        pts.append((f"p{i:03d}", c[0] + rnd.uniform(-0.6, 0.6), c[1] + rnd.uniform(-0.6, 0.6)))
    pts = [(i, max(-90.0, min(90.0, la)), ((lo + 180) % 360) - 180) for i, la, lo in pts]
    cands = pts[:150]
    srcs = [(i, la, lo, f"R{i}") for i, la, lo in pts[150:]]
    cdf = spark.createDataFrame(cands, "id string, lat double, lon double")
    sdf = spark.createDataFrame(srcs, "id string, lat double, lon double, value string")
    got = {r.id: (r.value, r.distance_km) for r in nearest_within(cdf, sdf, 50.0).collect()}
    for cid, la, lo in cands:
        best = None
        for sid, sla, slo, val in srcs:
            d = _haversine((la, lo), (sla, slo))
            if d <= 50.0 and (best is None or (d, sid) < best[:2]):
                best = (d, sid, val)
        if best is None:
            assert got[cid] == (None, None)
        else:
            assert got[cid][0] == best[2] and math.isclose(got[cid][1], best[0], rel_tol=1e-9)


def test_best_row_prefers_non_null_then_smallest(spark):
    df = spark.createDataFrame(
        [("a", None, "x"), ("a", 3, "y"), ("a", 2, "z"), ("b", None, "q"), (None, 1, "n"), (None, 0, "m")],
        "k string, v int, p string",
    )
    got = {r.k: (r.v, r.p) for r in best_row(df, "k", [(F.col("v"), True)], ["v", "p"]).collect()}
    assert got == {"a": (2, "z"), "b": (None, "q"), None: (0, "m")}


def test_best_row_takes_known_values_of_tied_rows(spark):
    df = spark.createDataFrame(
        [("a", 1, None, "x"), ("a", 1, "female", "z"), ("a", 1, "female", "y"), ("b", None, None, "q"), ("b", None, None, None)],
        "k string, v int, p string, q string",
    )
    got = {r.k: (r.p, r.q) for r in best_row(df, "k", [(F.col("v"), True)], ["p", "q"]).collect()}
    assert got == {"a": ("female", "y"), "b": (None, "q")}


def test_calendar_covers_whole_years(spark):
    df = spark.createDataFrame([("2001-03-04",), ("2003-07-01",), (None,)], "d string").select(F.to_date("d").alias("d"))
    cal = calendar(df, "d")
    assert cal.count() == 365 * 3
    first = cal.orderBy("fecha").first()
    assert (first.anio, first.mes, first.trimestre, first.dia) == (2001, "enero", "Qtr 1", 1)
    empty = spark.createDataFrame([(None,)], "d date")
    assert calendar(empty, "d").count() == 0


def test_date_drilldown_levels(spark):
    df = spark.createDataFrame([("2001-03-04",), ("2001-03-04",), ("2001-11-30",)], "d string").select(
        F.to_date("d").alias("d")
    )
    out = {(r.nivel, r.anio, r.trimestre, r.mes, r.dia): r.n for r in date_drilldown(df, "d", {"n": F.count(F.lit(1))}).collect()}
    assert out[("total", None, None, None, None)] == 3
    assert out[("anio", 2001, None, None, None)] == 3
    assert out[("trimestre", 2001, 1, None, None)] == 2
    assert out[("mes", 2001, 4, 11, None)] == 1
    assert out[("dia", 2001, 1, 3, 4)] == 2


def test_summarize_with_totals_and_exclude(spark):
    from podium.operators.semantic import exclude, summarize

    df = spark.createDataFrame(
        [("a", "x", 1), ("a", "y", 1), ("b", "x", 2), ("b", None, 3)], "g string, h string, v int"
    )
    out = summarize(df, {"n": F.count(F.lit(1)), "d": F.count_distinct("v")}, ["g", "h"], totals=True)
    got = {(r.g, r.h, r.nivel): (r.n, r.d) for r in out.collect()}
    assert got[(None, None, 0)] == (4, 3)
    assert got[("a", None, 1)] == (2, 1)
    assert got[("b", None, 2)] == (1, 1)
    kept = exclude(df, "h", ["x"]).collect()
    assert sorted((r.g, r.h) for r in kept) == sorted([("a", "y"), ("b", None)], key=str)


def test_join_calendar_keeps_rows(spark):
    from podium.operators.semantic import join_calendar

    df = spark.createDataFrame([("2001-03-04",), (None,)], "d string").select(F.to_date("d").alias("d"))
    out = join_calendar(df, "d", calendar(df, "d")).collect()
    assert len(out) == 2
    assert {r.mes for r in out} == {"marzo", None}


def test_utc_date_ignores_session_time_zone(spark):
    import datetime as dt

    from podium.functions.dates import utc_date

    df = spark.createDataFrame([(dt.datetime(2024, 7, 24, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2024, 7, 24)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
