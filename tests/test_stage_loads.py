"""Loading verified days, releasing quarantined rows, and recovering missing ids. All rows are made up for the tests."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from podium.plans import jobs
from podium.plans.builds import daily_stage_load
from podium.plans.stage_loads import read_bronze, release_quarantined
from podium.sources.staging import QUARANTINE_DIR, RELEASED_DIR, replace_day_partitions
from tests.feeds import DAY, make_feed, row

OTHER = dt.date(2024, 7, 25)


def land(spark, rows, announced=()):
    source = tempfile.mkdtemp(prefix="landed-")
    make_feed(spark, rows).write.mode("overwrite").parquet(f"{source}/medal_feed.parquet")
    manifest = spark.createDataFrame(list(announced), "stage_day date, file_path string")
    manifest.write.mode("overwrite").parquet(f"{source}/stage_manifest.parquet")
    return source


def test_days_with_missing_files_are_held_and_keep_their_earlier_load(spark):
    target = tempfile.mkdtemp(prefix="verified-")
    rows = [row(source_file="a"), row(source_file="a", medal="Gold"), row(source_file="b", stage_day=OTHER)]
    complete = land(spark, rows, [(DAY, "a"), (DAY, "a"), (OTHER, "b")])
    got = {r.stage_day: tuple(r)[1:] for r in jobs.verified_stage_load(spark, complete, target).collect()}
    assert got == {DAY: (1, 0, "loaded", 1, 1, 0), OTHER: (1, 0, "loaded", 1, 0, 0)}

    empty_day = dt.date(2024, 7, 26)
    late = land(spark, rows[:1] * 3 + [row(source_file="new", stage_day=OTHER, medal=None)], [(DAY, "a"), (DAY, "late"), (empty_day, "a")])
    got = {r.stage_day: tuple(r)[1:] for r in jobs.verified_stage_load(spark, late, target).collect()}
    assert got == {
        DAY: (2, 1, "held", 0, 0, 3),
        OTHER: (0, 0, "loaded", 0, 1, 0),
        empty_day: (1, 0, "loaded", 0, 0, 0),
    }
    assert [r.stage_day for r in read_bronze(spark, target).collect()] == [DAY]


def test_an_empty_feed_loads_nothing(spark):
    source = land(spark, [])
    assert jobs.verified_stage_load(spark, source).count() == 0
    assert jobs.reprocess_quarantine(spark, source).count() == 0


def test_released_rows_move_to_bronze_once_even_after_a_stop(spark):
    target = tempfile.mkdtemp(prefix="released-")
    rows = [row(), row(medal=" GOLD "), row(medal=" GOLD "), row(medal="\tgold"), row(medal="Silver", medalist_name=None),
            row(medal="platinum", stage_day=OTHER), row(medal=None, stage_day=OTHER)]
    source = land(spark, rows)
    daily_stage_load(spark, source, target=target)
    # A run that stopped after its first step: released rows are in bronze and still in quarantine.
    half = spark.read.parquet(f"{target}/{QUARANTINE_DIR}").where(F.col("medal") == " GOLD ")
    released = half.drop("source_file", "extracted_at", "rejection_reason").withColumn("medal", F.lit("gold"))
    replace_day_partitions(released, f"{target}/{RELEASED_DIR}", days=[DAY])

    first = release_quarantined(spark, target)
    assert sorted((r.medal_repaired or "", r.status) for r in first.collect()) == [("", "kept")] * 4 + [("gold", "released")] * 2
    again = release_quarantined(spark, target)
    assert {r.status for r in again.collect()} == {"kept"} and again.count() == 4
    assert [r.medal for r in read_bronze(spark, target).collect()] == ["gold"] * 3

    # The day sent again replaces its released rows too.
    assert daily_stage_load(spark, land(spark, [row()]), day=DAY, target=target).count() == 1


def test_missing_ids_come_from_links(spark):
    target = tempfile.mkdtemp(prefix="recovered-")
    link = "https://example.org/entity/"
    rows = [
        row(),
        row(medalist_wikidata_id="NA", medalist_link=link + "Q77"),
        row(medalist_wikidata_id=None, medalist_link=link + "Q77\n"),
        row(event_wikidata_id="NA", event_link="Q5"),
        row(event_wikidata_id="NA", event_link=link + "Q5", medalist_link=link + "Q99", country_medal_wikidata_id="NA"),
        row(event_wikidata_id="NA", event_link=link + "Q5x"),
    ]
    got = jobs.recover_medal_ids(spark, land(spark, rows), target).collect()
    found = sorted((r.wikidata_id_atleta or "", r.wikidata_id_evento or "", r.wikidata_id_pais, r.recuperada) for r in got)
    assert found == [
        ("", "Q2", "Q100", False), ("Q1", "", "Q100", False), ("Q1", "", "Q100", False),
        ("Q1", "Q5", "N/A", True), ("Q77", "Q2", "Q100", True),
    ]
    assert all((r.id_medalla is not None) == r.recuperada for r in got)
    assert spark.read.parquet(f"{target}/silver_medalla").count() == 3
