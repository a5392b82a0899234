"""Streams that publish as they go: stopped midway, they end with the same result and repeat nothing."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from podium.sources.io import read_feed
from podium.streaming import hourly_medals, missing_files
from tests.compare import assert_same
from tests.feeds import make_feed, row


@pytest.fixture(scope="module")
def days(spark, data_root):
    feed = read_feed(spark, os.path.join(data_root, "odd"))
    return feed, sorted(r[0] for r in feed.select("stage_day").distinct().collect())


def land(feed, days, folder):
    for day in days:
        feed.where(F.col("stage_day") == F.lit(day)).repartition(2).write.parquet(f"{folder}/{day}")


def test_hours_are_published_once(spark, data_root, days, tmp_path):
    feed, all_days = days
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(feed, all_days[:9], landing)
    hourly_medals.stream_hourly_medals(spark, landing, out, files_per_batch=5)
    first = set(map(tuple, hourly_medals.published_hours(spark, out).collect()))
    land(feed, all_days[9:], landing)
    result = hourly_medals.stream_hourly_medals(spark, landing, out, files_per_batch=7)
    assert_same(result, hourly_medals.HOURLY_MEDALS_SQL, os.path.join(data_root, "odd"))
    published = list(map(tuple, hourly_medals.published_hours(spark, out).collect()))
    assert first and first < set(published)
    assert len({r[:2] for r in published}) == len(published)
    final = {(r.hora, r.tipo): r.medallas for r in result.collect()}
    assert all(final[hour, kind] == medals for hour, kind, medals, _ in published)
    # Nothing new has landed: nothing changes.
    assert_same(
        hourly_medals.stream_hourly_medals(spark, landing, out), hourly_medals.HOURLY_MEDALS_SQL, os.path.join(data_root, "odd")
    )


def test_late_to_the_microsecond(spark, tmp_path):
    """Made-up rows around the moment at which the hour from 10 to 11 closes."""
    at = lambda day, *time: dt.datetime(2024, 8, day, *time, tzinfo=dt.timezone.utc)
    staged = lambda day, when, **other: row(stage_day=dt.date(2024, 8, day), extracted_at=when, **other)
    rows = [
        staged(1, at(1, 10, 59)), staged(2, at(2, 10, 59, 59, 999999)), staged(3, at(1, 10, 0)),
        staged(3, at(2, 11, 0), medal="NA"), staged(3, at(1, 10, 1)), staged(4, at(1, 10, 2)),
    ]
    feed = make_feed(spark, rows)
    land(feed, [dt.date(2024, 8, d) for d in (1, 2, 3, 4)], str(tmp_path / "landing"))
    result = hourly_medals.stream_hourly_medals(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
    found = {r.hora.astimezone(dt.timezone.utc).replace(tzinfo=None): (r.medallas, r.tardias) for r in result.collect()}
    assert found == {dt.datetime(2024, 8, 1, 10): (3, 1), dt.datetime(2024, 8, 2, 10): (1, 0)}


@pytest.mark.parametrize("manifest_first", [True, False])
def test_missing_files_are_reported_once(spark, data_root, days, tmp_path, manifest_first):
    feed, all_days = days
    data_dir, landing, announced, out = (str(tmp_path / name) for name in ("data", "landing", "announced", "out"))
    os.makedirs(data_dir)
    os.symlink(os.path.join(data_root, "odd", "medal_feed.parquet"), f"{data_dir}/medal_feed.parquet")
    # Made up: files that are announced twice and never come, and files that are announced for the day before.
    lost = [(f"landing/lost-{i}", all_days[i % len(all_days)], 1, None, None) for i in range(0, 60, 7)] * 2
    early_days = feed.select("source_file", F.date_sub("stage_day", 1).alias("stage_day")).distinct().orderBy("source_file")
    lost += [(r.source_file, r.stage_day, 1, None, None) for r in early_days.limit(6).collect()]
    manifest = spark.read.parquet(os.path.join(data_root, "odd", "stage_manifest.parquet"))
    manifest = manifest.union(spark.createDataFrame(lost, manifest.schema)).repartition(6)
    pq.write_table(manifest.toArrow(), f"{data_dir}/stage_manifest.parquet")
    early = F.col("stage_day") < F.lit(all_days[12])
    if manifest_first:
        manifest.write.parquet(f"{announced}/all")
        land(feed, all_days[:12], landing)
    else:
        manifest.where(early).limit(5).write.parquet(f"{announced}/few")
        land(feed, all_days, landing)
    missing_files.stream_missing_files(spark, announced, landing, out, files_per_batch=4)
    if manifest_first:
        land(feed, all_days[12:], landing)
    else:
        manifest.write.parquet(f"{announced}/all")
    result = missing_files.stream_missing_files(spark, announced, landing, out, files_per_batch=9)
    assert_same(result, missing_files.MISSING_FILES_SQL, data_dir)
    reported = [r.file_path for r in missing_files.reported_files(spark, out).collect()]
    over = [r.file_path for r in result.collect() if r.stage_day < all_days[-1]]
    assert sorted(reported) == sorted(over) and len(reported) > 3
