"""Jobs with side effects or without exact SQL: staged loads, merges, CSV, streams, builds, sketches."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from podium.plans import builds as B
from podium.plans import checks as C
from podium.plans import jobs
from podium.plans.model import MedalModel
from podium.schema import FEED_COLUMNS
from podium.sources.io import MissingColumnsError, read_feed, read_raw_csv, write_csv_text
from podium.streaming import feed_stream as FS
from tests.compare import rows_of
from tests.feeds import DAY, make_feed, row


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _multiset(df, cols):
    return sorted(rows_of(df.select(*cols)), key=repr)


def test_daily_stage_load_replaces_only_its_day_and_reruns_cleanly(spark, odd):
    target = tempfile.mkdtemp(prefix="stage-")
    feed = read_feed(spark, odd)
    days = [r[0] for r in feed.select("stage_day").distinct().orderBy("stage_day").collect()]
    B.daily_stage_load(spark, odd, target=target)
    day = days[len(days) // 2]
    again = B.daily_stage_load(spark, odd, day=day, target=target)
    again = B.daily_stage_load(spark, odd, day=day, target=target)
    bronze = spark.read.parquet(f"{target}/bronze_medalists_raw")
    rejected = spark.read.parquet(f"{target}/bronze_medalists_rejected")
    day_feed = feed.where(F.col("stage_day") == F.lit(day))
    assert again.count() == bronze.where(F.col("stage_day") == F.lit(day)).count()
    n_day = bronze.where(F.col("stage_day") == F.lit(day)).count() + rejected.where(F.col("stage_day") == F.lit(day)).count()
    assert n_day == day_feed.count()
    assert bronze.count() + rejected.count() == feed.count()
    model = MedalModel(feed)
    assert _multiset(bronze, FEED_COLUMNS + ["stage_day"]) == _multiset(model.bronze_medalists_raw, FEED_COLUMNS + ["stage_day"])
    assert bronze.select("_loaded_at").distinct().count() <= 2


def test_incremental_upsert_day_by_day_equals_one_pass_and_rerun_is_noop(spark, small):
    target = tempfile.mkdtemp(prefix="upsert-")
    feed = read_feed(spark, small)
    days = [r[0] for r in feed.select("stage_day").distinct().orderBy("stage_day").collect()]
    for day in days:
        B.incremental_medal_upsert(spark, small, target=target, day=day)
    stepwise = B.incremental_medal_upsert(spark, small, target=target, day=days[0])
    one_pass = B.incremental_medal_upsert(spark, small, target=tempfile.mkdtemp(prefix="upsert1-"))
    assert sorted(rows_of(stepwise)) == sorted(rows_of(one_pass))
    assert stepwise.count() == stepwise.select("id_medalla").distinct().count()


def test_checks_and_reports_over_stored_tables(spark, small):
    built = tempfile.mkdtemp(prefix="built-")
    B.check_suite(spark, small, target=built)
    checks = ("check_key_not_null", "check_key_unique", "check_accepted_values", "check_relationships", "layer_row_counts")
    for check in (getattr(jobs, name) for name in checks):
        stored = check(spark, small, built=built)
        assert sorted(map(repr, rows_of(stored))) == sorted(map(repr, rows_of(check(spark, small))))
        scanned = {os.path.dirname(f).rsplit("/", 1)[-1] for f in stored.inputFiles()}
        assert scanned <= {*jobs.BUILT_TABLES, os.path.basename(small.rstrip("/"))}
    model = MedalModel.from_storage(spark, built)
    assert rows_of(model.fact_medalla.groupBy("id_pais").count().orderBy("id_pais")) == rows_of(
        jobs.fact_medalla(spark, small).groupBy("id_pais").count().orderBy("id_pais")
    )


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up values exercising quotes, separators, line breaks, spaces, case and Unicode.
    tricky = ['a,"b"', "line\nbreak", "  padded  ", "", None, "NA", "é", "tab\tx", "\\"]
    rows = [row(medalist_name=v, medal=tricky[(i + 1) % len(tricky)]) for i, v in enumerate(tricky)]
    feed = make_feed(spark, rows).select(*FEED_COLUMNS)
    path = tempfile.mkdtemp(prefix="csv-") + "/feed"
    write_csv_text(feed, path)
    back = read_raw_csv(spark, path)
    assert sorted(rows_of(back), key=repr) == sorted(rows_of(feed), key=repr)


def test_csv_files_with_other_column_orders_are_read_by_name(spark):
    path = tempfile.mkdtemp(prefix="csv layouts-") + "/feed"
    feeds = [make_feed(spark, [row(medalist_name=f"athlete {i}", medal=f"m{i}")]).select(*FEED_COLUMNS) for i in range(3)]
    write_csv_text(feeds[0], f"{path}/a")
    write_csv_text(feeds[1].select(*reversed(FEED_COLUMNS)), f"{path}/b")
    write_csv_text(feeds[2].select("medal", F.lit("more").alias("further"), *[c for c in FEED_COLUMNS if c != "medal"]), f"{path}/c")
    back = read_raw_csv(spark, f"{path}/*")
    assert sorted(rows_of(back), key=repr) == sorted((r for f in feeds for r in rows_of(f)), key=repr)
    write_csv_text(feeds[0].drop("medal"), f"{path}/d")
    with pytest.raises(MissingColumnsError):
        read_raw_csv(spark, f"{path}/*")


def test_csv_missing_column_is_rejected(spark):
    feed = make_feed(spark, [row()]).select(*FEED_COLUMNS).drop("medal")
    path = tempfile.mkdtemp(prefix="csv-") + "/feed"
    write_csv_text(feed, path)
    with pytest.raises(MissingColumnsError):
        read_raw_csv(spark, path)


def _land(spark, data_dir):
    landing = tempfile.mkdtemp(prefix="landing-")
    feed = read_feed(spark, data_dir)
    for day in [r[0] for r in feed.select("stage_day").distinct().orderBy("stage_day").collect()]:
        feed.where(F.col("stage_day") == F.lit(day)).write.parquet(f"{landing}/{day}")
    return landing


def test_streams_match_batch_and_survive_restart(spark, small):
    landing = _land(spark, small)
    out = tempfile.mkdtemp(prefix="stream-")
    model = MedalModel(read_feed(spark, small))
    split = FS.stream_bronze_split(spark, landing, out, files_per_batch=5)
    cols = FEED_COLUMNS + ["stage_day"]
    assert _multiset(split["bronze"], cols) == _multiset(model.bronze_medalists_raw, cols)
    qcols = [c for c in model.bronze_medalists_rejected.columns if c != "_loaded_at"]
    assert _multiset(split["quarantine"], qcols) == _multiset(model.bronze_medalists_rejected, qcols)
    again = FS.stream_bronze_split(spark, landing, out, files_per_batch=5)
    assert again["bronze"].count() == split["bronze"].count()

    counts = FS.stream_country_medal_counts(spark, landing, tempfile.mkdtemp(prefix="stream-"), files_per_batch=3)
    want = model.silver_medalla.count()
    assert counts.agg(F.sum("medallas")).first()[0] == model.bronze_medalists_raw.count()
    assert want <= model.bronze_medalists_raw.count()

    dedup = FS.stream_dedup_deliveries(spark, landing, tempfile.mkdtemp(prefix="stream-"), files_per_batch=3)
    feed = read_feed(spark, small)
    expected = feed.groupBy(*FEED_COLUMNS).agg(
        F.min("stage_day").alias("first_stage_day"), F.min("extracted_at").alias("first_extracted_at")
    )
    assert _multiset(dedup, dedup.columns) == _multiset(expected, dedup.columns)

    daily = FS.stream_daily_medals(spark, landing, tempfile.mkdtemp(prefix="stream-"), files_per_batch=3)
    accepted = model.bronze_medalists_raw.count()
    assert daily.agg(F.sum("medallas")).first()[0] == accepted


def test_check_suite_agrees_with_individual_checks(spark, small):
    suite = {r.rule_id: r for r in jobs.check_suite(spark, small).collect()}
    assert len(suite) == 74
    for r in suite.values():
        assert r.status == ("pass" if r.failures == 0 else ("warn" if r.severity == "warn" else "fail"))
    not_null = {r.rule_id: r.failures for r in jobs.check_key_not_null(spark, small).collect()}
    for rid, n in not_null.items():
        assert suite[rid].failures == n
    unique = jobs.check_key_unique(spark, small).groupBy("rule_id").count().collect()
    for r in unique:
        assert suite[r.rule_id].failures == r["count"]
    orphans = jobs.check_relationships(spark, small).groupBy("rule_id").agg(F.sum("rows").alias("n")).collect()
    for r in orphans:
        assert suite[r.rule_id].failures == r.n


def layer_of(table_name):
    return "gold" if table_name.startswith(("dim_", "fact_")) else table_name.split("_")[0]


def test_check_summary_by_layer_adds_up_the_rule_report(spark, small):
    suite = jobs.check_suite(spark, small).collect()
    layers = {r.layer: r for r in C.check_summary_by_layer(spark.createDataFrame(suite)).collect()}
    assert None not in layers
    assert sum(r.rules for r in layers.values()) == len(suite)
    assert sum(r.failures for r in layers.values()) == sum(r.failures for r in suite)
    for name, r in layers.items():
        rules = [s for s in suite if layer_of(s.table_name) == name]
        assert r.rules == len(rules), name
        assert r.errors == sum(s.status == "fail" for s in rules)
        assert r.warnings == sum(s.status == "warn" for s in rules)
        assert r.status == ("fail" if r.errors else "warn" if r.warnings else "pass")


def test_full_build_stops_on_errors(spark, small):
    report = {r.table_name: r for r in jobs.full_build(spark, small).collect()}
    assert "bronze_medalists_raw" in report
    suite = jobs.check_suite(spark, small)
    silver_errors = suite.where((F.col("status") == "fail") & F.col("table_name").startswith("silver")).count()
    if silver_errors:
        assert "fact_medalla" not in report


def test_approximate_queries_within_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    model = MedalModel(read_feed(spark, data_dir))
    exact = {r.id_pais: r.n for r in model.fact_medalla.groupBy("id_pais").agg(F.count_distinct("id_atleta").alias("n")).collect()}
    approx = {r.id_pais: r.atletas for r in jobs.approx_unique_medalists_by_country(spark, data_dir).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n
    ages = model.fact_medalla.select("nombre_deporte", (2024 - F.year("fecha_nacimiento")).alias("age")).where("age is not null")
    groups = {}
    for r in ages.collect():
        groups.setdefault(r.nombre_deporte, []).append(r.age)
    for r in jobs.approx_median_age_by_sport(spark, data_dir).collect():
        vals = sorted(groups[r.nombre_deporte])
        n = len(vals)
        assert r.n == n
        tol = max(1, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.edad_mediana]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= tol


def test_region_medal_rollup_matches_brute_force(spark, small):
    model = MedalModel(read_feed(spark, small))
    got = {r.id_nuts: r.medallas for r in jobs.region_medal_rollup(spark, small).collect()}
    parents = {}
    for r in model.silver_region_nuts.select("id_nuts", "id_nuts_padre").distinct().collect():
        if r.id_nuts_padre is not None:
            parents.setdefault(r.id_nuts, set()).add(r.id_nuts_padre)

    def ups(n):
        seen, stack = set(), [n]
        while stack:
            for p in parents.get(stack.pop(), ()):
                if p not in seen and p != n:
                    seen.add(p)
                    stack.append(p)
        return seen | {n}

    want = {n: 0 for n in got}
    for r in model.fact_core.select("id_nuts3_nacimiento").collect():
        if r.id_nuts3_nacimiento is not None:
            for n in ups(r.id_nuts3_nacimiento):
                if n in want:
                    want[n] += 1
    assert got == want


def test_streams_on_a_landing_without_accepted_rows(spark):
    # Made-up rows that all fail the bronze rules.
    rows = [row(medal="platinum"), row(medalist_name=None)]
    landing = tempfile.mkdtemp(prefix="landing-")
    make_feed(spark, rows).write.parquet(f"{landing}/2024-07-24")
    counts = FS.stream_country_medal_counts(spark, landing, tempfile.mkdtemp(prefix="stream-"))
    assert counts.count() == 0
    daily = FS.stream_daily_medals(spark, landing, tempfile.mkdtemp(prefix="stream-"))
    assert daily.count() == 0
    dedup = FS.stream_dedup_deliveries(spark, landing, tempfile.mkdtemp(prefix="stream-"))
    assert dedup.count() == 2


def test_incremental_upsert_remerge_after_compaction(spark, small):
    target = tempfile.mkdtemp(prefix="upsert-")
    feed = read_feed(spark, small)
    days = [r[0] for r in feed.select("stage_day").distinct().orderBy("stage_day").collect()]
    for day in days[:3]:
        B.incremental_medal_upsert(spark, small, target=target, day=day, compact_every=2)
    B.incremental_medal_upsert(spark, small, target=target, day=days[0], compact_every=2)
    for day in days[3:]:
        B.incremental_medal_upsert(spark, small, target=target, day=day, compact_every=2)
    got = B.incremental_medal_upsert(spark, small, target=target, day=days[-1], compact_every=2)
    want = B.incremental_medal_upsert(spark, small, target=tempfile.mkdtemp(prefix="upsert1-"))
    assert sorted(rows_of(got)) == sorted(rows_of(want))


def test_resent_day_leaves_only_its_new_rows(spark):
    """A made-up day is sent three times: two medals, then one rejected row, then one medal."""
    source, target = (tempfile.mkdtemp(prefix=f"resent-{n}-") for n in ("in", "out"))
    other = dt.date(2024, 7, 25)
    sent = [
        ([row(), row(medalist_wikidata_id="Q7"), row(stage_day=other)], 2, 0, 1),
        ([row(medal="platinum"), row(stage_day=other)], 0, 1, 0),
        ([row(medalist_wikidata_id="Q8"), row(stage_day=other)], 1, 0, 1),
    ]
    for compact_every, (rows, accepted, rejected, medals) in zip((1, 9, 9), sent):
        make_feed(spark, rows).write.mode("overwrite").parquet(f"{source}/medal_feed.parquet")
        assert B.daily_stage_load(spark, source, day=DAY, target=target).count() == accepted
        quarantine = spark.read.schema("stage_day date, medal string").parquet(f"{target}/bronze_medalists_rejected")
        assert quarantine.where(F.col("stage_day") == F.lit(DAY)).count() == rejected
        B.incremental_medal_upsert(spark, source, day=other, target=target, compact_every=compact_every)
        merged = B.incremental_medal_upsert(spark, source, day=DAY, target=target, compact_every=compact_every)
        assert merged.where(F.col("stage_day") == F.lit(DAY)).count() == medals  # the other day has the first athlete's
        assert merged.where(F.col("stage_day") == F.lit(other)).count() == 1


def test_stored_tables_replace_the_previous_ones(spark, odd):
    target = tempfile.mkdtemp(prefix="stored-")
    for job in (jobs.bronze_medalists_raw, jobs.bronze_medalists_rejected, jobs.country_history_snapshot):
        first, again = job(spark, odd, target).count(), job(spark, odd, target).count()
        assert first == again == spark.read.parquet(f"{target}/{job.__name__}").count() > 0
