"""Hand-made edge cases for the bronze, silver and gold tables and their checks."""

import datetime as dt

from pyspark.sql import functions as F

from podium.functions.cleanse import safe_date, safe_double, surrogate_key
from podium.operators.dimensional import keep_known
from podium.plans import checks as C
from podium.plans.model import MedalModel
from podium.plans.monitoring import rejected_reason_summary
from tests.feeds import DAY, make_feed, row


def model_of(spark, rows):
    return MedalModel(make_feed(spark, rows), loaded_at=dt.datetime(2024, 8, 1))


def test_quarantine_reasons_and_partition_law(spark):
    rows = [
        row(medalist_name=None),
        row(medal=None),
        row(medal="Gold"),
        row(medal="NA"),
        row(medalist_name=None, medal="platinum"),
        row(medalist_name="NA", medalist_wikidata_id="Q999"),
        row(medal=" gold"),
        row(),
    ]
    m = model_of(spark, rows)
    reasons = sorted(r[0] for r in m.bronze_medalists_rejected.select("rejection_reason").collect())
    assert reasons == sorted([
        "medalist_name es NULL",
        "medal inválido: NULL",
        "medal inválido: Gold",
        "medal inválido: NA",
        "medalist_name es NULL | medal inválido: platinum",
        "medal inválido:  gold",
    ])
    assert m.bronze_medalists_raw.count() + m.bronze_medalists_rejected.count() == len(rows)
    stamps = m.bronze_medalists_raw.select("_loaded_at").distinct().collect()
    assert len(stamps) == 1
    names = {r[0]: r[1] for r in m.silver_atleta.select("wikidata_id_atleta", "nombre").collect()}
    assert names.pop("Q999") is None and list(names.values()) == ["Ana Test"]


def test_safe_casts(spark):
    df = spark.createDataFrame(
        [("1999-02-30", "123,000"), ("1999-03-04", "123456.0"), ("1999", "1e5"), ("21/08/1998", " 12"),
         ("2000-02-29", ".5"), ("", "5."), (None, "-7"), ("1999-03-04 x", "NaN")],
        "d string, n string",
    )
    got = df.select(safe_date("d").alias("d"), safe_double("n").alias("n")).collect()
    assert [r.d for r in got] == [None, dt.date(1999, 3, 4), None, None, dt.date(2000, 2, 29), None, None, None]
    assert [r.n for r in got] == [None, 123456.0, None, None, 0.5, 5.0, -7.0, None]


def test_surrogate_key_example(spark):
    df = spark.createDataFrame([("Q1", "Q2"), (None, "Q2")], "a string, b string")
    got = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    assert got == ["1c2107fb9f7fdcb119a113b2bb2e1d7b", None]


def test_earliest_birth_date_row_survives(spark):
    m = model_of(spark, [
        row(date_of_birth="NA", medalist_link="l1"),
        row(date_of_birth="2001-05-01", medalist_link="l2"),
        row(date_of_birth="1999-03-04", medalist_link="l3"),
        row(medalist_wikidata_id="Q9", date_of_birth="1999-02-30"),
    ])
    rows = {r.wikidata_id_atleta: r for r in m.silver_atleta.collect()}
    assert rows["Q1"].fecha_nacimiento == dt.date(1999, 3, 4) and rows["Q1"].enlace == "l3"
    assert rows["Q9"].fecha_nacimiento is None


def test_null_athlete_ids_collapse_and_rows_gap(spark):
    m = model_of(spark, [row(medalist_wikidata_id="NA"), row(medalist_wikidata_id=None), row()])
    ids = [r[0] for r in m.silver_atleta.select("wikidata_id_atleta").collect()]
    assert sorted(ids, key=str) == sorted(["Q1", None], key=str)
    assert m.silver_medalla.count() == 1
    gap = C.Q.row_count_gap(m.bronze_medalists_raw, m.silver_medalla).collect()
    assert [r.diferencia for r in gap] == [2]


def test_lowest_latitude_row_survives_and_coordinates_check(spark):
    m = model_of(spark, [
        row(lat="NA", place_of_birth="A"),
        row(lat="41.0", place_of_birth="B"),
        row(lat="40.5", place_of_birth="C"),
        row(place_of_birth_wikidata_id="Q501", lat="90"),
        row(place_of_birth_wikidata_id="Q502", lat="999"),
        row(place_of_birth_wikidata_id="Q503", lat="abc"),
    ])
    rows = {r.wikidata_id_lugar: r for r in m.silver_lugar.collect()}
    assert rows["Q500"].nombre == "C" and rows["Q500"].latitud == 40.5
    assert rows["Q503"].latitud is None
    flagged = [r.wikidata_id_lugar for r in C.check_coordinates(m.silver_lugar).collect()]
    assert flagged == ["Q502"]


def test_unknown_country_and_delegation(spark):
    m = model_of(spark, [row(country_medal_wikidata_id="NA", country_medal="NA")])
    assert [r.wikidata_id_pais for r in m.silver_medalla.collect()] == ["N/A"]
    assert [r.wikidata_id_pais for r in m.silver_delegacion.collect()] == [None]
    fact = m.fact_medalla.collect()
    assert [r.id_pais for r in fact] == ["N/A"]


def test_two_spellings_fan_out(spark):
    m = model_of(spark, [row(), row(medalist_wikidata_id="Q7", country_medal="Testland Alt")])
    assert m.dim_pais.where("id_pais = 'Q100'").count() == 2
    assert m.fact_medalla.count() == 4
    dup = C.Q.unique(m.silver_pais, "wikidata_id_pais").collect()
    assert [(r.value, r.occurrences) for r in dup] == [("Q100", 2)]
    assert [r.diferencia for r in C.Q.row_count_gap(m.silver_medalla, m.fact_medalla).collect()] == [2]


def test_repeated_athlete_event(spark):
    m = model_of(spark, [row(), row()])
    assert m.silver_medalla.count() == 2
    assert C.check_athlete_event_unique(m.silver_medalla).collect()[0].occurrences == 2
    assert C.Q.row_count_gap(m.bronze_medalists_raw, m.silver_medalla).count() == 0


def test_fixed_event_discipline_and_empty_discipline(spark):
    m = model_of(spark, [
        row(event_wikidata_id="Q128645552", event_part_of_wikidata_id="Q300"),
        row(event_wikidata_id="Q3", event_part_of_wikidata_id=""),
    ])
    ev = {r.wikidata_id_evento: r.wikidata_id_disciplina for r in m.silver_evento.collect()}
    assert ev == {"Q128645552": "Q109317225", "Q3": "N/A"}
    disc = {r.wikidata_id_disciplina for r in m.silver_disciplina.collect()}
    assert "" in disc and "N/A" in disc
    flagged = [(r.tabla, r.id) for r in C.check_id_format(m).collect()]
    assert flagged == [("silver_disciplina", "")]


def test_region_maxima_and_missing_parent(spark):
    m = model_of(spark, [
        row(nuts3_population="10", nuts3_gdp="7"),
        row(nuts3_population="20", nuts3_gdp="5"),
        row(nuts3_id="AB999", nuts2_id="NA", nuts3_name="Lonely"),
    ])
    n3 = {r.id_nuts: r for r in m.silver_region_nuts.where("nivel = 3").collect()}
    assert (n3["AB123"].poblacion, n3["AB123"].pib) == (20.0, 7.0)
    dims = {r.id_nuts3: r for r in m.dim_nuts.collect()}
    assert dims["AB999"].id_nuts2 is None and dims["AB999"].id_nuts0 is None
    assert dims["AB123"].id_nuts0 == "AB"


def test_empty_feed_keeps_unknown_members(spark):
    m = model_of(spark, [])
    assert [r.wikidata_id_pais for r in m.silver_pais.collect()] == ["N/A"]
    assert [r.wikidata_id_deporte for r in m.silver_deporte.collect()] == ["N/A"]
    assert [r.wikidata_id_disciplina for r in m.silver_disciplina.collect()] == ["N/A"]
    pais = m.dim_pais.collect()
    assert len(pais) == 1 and pais[0].total_medallas == 0 and pais[0].medallas_oro == 0


def test_parts_sum_and_birth_date_range(spark):
    dim = spark.createDataFrame(
        [("Q1", "A", 4, 1, 1, 1), ("Q2", "B", 3, 1, 1, 1)],
        "id_pais string, nombre string, total_medallas bigint, medallas_oro bigint, medallas_plata bigint, medallas_bronce bigint",
    )
    assert [(r.id_pais, r.suma_calculada) for r in C.check_parts_sum(dim).collect()] == [("Q1", 3)]
    m = model_of(spark, [row(date_of_birth="2008-12-31"), row(medalist_wikidata_id="Q8", date_of_birth="2009-01-01")])
    assert [r.wikidata_id_atleta for r in C.check_birth_date_range(m.silver_atleta).collect()] == ["Q8"]


def test_results_do_not_depend_on_partitioning(spark):
    rows = [row(medalist_wikidata_id=f"Q{i % 5}", event_wikidata_id=f"Q{i % 7}", lat=str(i % 3)) for i in range(60)]
    feed = make_feed(spark, rows)
    a = MedalModel(feed, dt.datetime(2024, 8, 1)).fact_medalla
    b = MedalModel(feed.repartition(7), dt.datetime(2024, 8, 1)).fact_medalla
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.where(F.col("id_medalla").isNull()).count() == 0


def test_athlete_career_span_counts_repeated_deliveries_once(spark):
    from podium.operators.quarantine import accept
    from podium.plans.analysis import athlete_career_span

    later = DAY + dt.timedelta(days=3)
    feed = make_feed(
        spark,
        [
            row(),
            row(stage_day=later),  # the same medal delivered again on a later day
            row(event_wikidata_id="Q3", medal="silver", sport_wikidata_id="NA"),
            row(event_wikidata_id="NA", medal="bronze"),  # no event id: not a medal
            row(medalist_wikidata_id="NA"),  # no athlete id: not counted
            row(medalist_wikidata_id="Q9", medal="unknown"),  # rejected medal value
        ],
    )
    out = [r.asDict() for r in athlete_career_span(accept(feed)).collect()]
    assert out == [
        {
            "wikidata_id_atleta": "Q1", "gold": 1, "silver": 1, "bronze": 0, "total": 2,
            "eventos": 2, "deportes": 1, "primer_dia": DAY, "ultimo_dia": later,
        }
    ]


def test_numbers_and_dates_with_a_trailing_line_break_do_not_parse(spark):
    texts = spark.createDataFrame([("12.5\n", "1990-05-01\n"), ("12.5", "1990-05-01")], "n string, d string")
    parsed = texts.select(safe_double("n"), safe_date("d")).collect()
    assert tuple(parsed[0]) == (None, None) and None not in tuple(parsed[1])


def test_coordinate_bounds(spark):
    places = [("Q1", 90.0, 180.0), ("Q2", -90.0, -180.0), ("Q3", 90.1, 0.0), ("Q4", -90.1, 0.0), ("Q5", 0.0, 180.1),
              ("Q6", 0.0, -180.1), ("Q7", None, None)]
    table = spark.createDataFrame(places, "wikidata_id_lugar string, latitud double, longitud double")
    table = table.selectExpr("*", "'x' nombre", "'x' enlace")
    assert sorted(r.wikidata_id_lugar for r in C.check_coordinates(table).collect()) == ["Q3", "Q4", "Q5", "Q6"]


def test_rejected_rows_per_reason(spark):
    feed = make_feed(spark, [row(), row(medal="platinum"), row(medal="platinum"), row(medalist_name=None)])
    found = sorted((r.rows, r.cuota) for r in rejected_reason_summary(feed).collect())
    assert found == [(1, 0.25), (2, 0.5)]


def test_only_rows_with_a_known_key_stay(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("a", 4)], "k string, n int")
    known = spark.createDataFrame([("a",), ("a",), ("c",)], "id string")
    assert sorted(r.n for r in keep_known(rows, known, "k", "id").collect()) == [1, 4]
