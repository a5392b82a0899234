"""Jobs that write tables: the full layered build, the check suite, the report import,
daily staged loads and the incremental medal merge."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.cleanse import clean, surrogate_key
from podium.functions.dates import age_at, age_band
from podium.operators.quarantine import accept
from podium.operators.semantic import calendar
from podium.plans import checks as C
from podium.plans.model import BRONZE_TABLES, GOLD_TABLES, SILVER_TABLES, MedalModel
from podium.plans.stage_loads import load_days, read_bronze
from podium.schema import UNKNOWN_KEY
from podium.session import new_work_dir
from podium.sources.io import read_feed, read_input, write_table
from podium.sources.staging import KeyedDayTable, staged_days

LAYERS = [("bronze", BRONZE_TABLES), ("silver", SILVER_TABLES), ("gold", GOLD_TABLES)]

# Tables of a layer that can be written at the same time: each wave reads only
# tables written by earlier waves (the fact needs the four dimensions).
WAVES = {
    "bronze": [BRONZE_TABLES],
    "silver": [SILVER_TABLES],
    "gold": [[t for t in GOLD_TABLES if t != "fact_medalla"], ["fact_medalla"]],
}

# Independent tables written concurrently, as separate Spark jobs sharing the cluster.
BUILD_THREADS = 4


def write_tables(tables: dict, root: str, threads: int = BUILD_THREADS) -> dict:
    """Write independent tables concurrently, replacing earlier ones; returns them read back from storage."""
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(tables)))) as pool:
        paths = dict(zip(tables, pool.map(lambda name: write_table(tables[name], root, name), tables)))
    return {name: df.sparkSession.read.parquet(paths[name]) for name, df in tables.items()}


def build_tables(
    spark: SparkSession,
    feed: DataFrame,
    root: str,
    rules: DataFrame | None = None,
    stop_on_error: bool = True,
    loaded_at: dt.datetime | None = None,
    threads: int = BUILD_THREADS,
) -> dict:
    """Write the bronze, silver and gold tables layer by layer under ``root``.

    Each layer is built from the previous layer's written tables (read back), so
    every table is computed once and later layers start from a short lineage.
    Independent tables of a layer are written by ``threads`` concurrent jobs.
    With ``rules``, the checks on a layer's tables run right after it is written;
    an error-level failure stops the later layers when ``stop_on_error``, while
    warnings never do. Returns ``{"tables": {name: df}, "checks": df or None,
    "stopped_after": layer or None}``.
    """
    rule_list = C.load_rules(rules) if rules is not None else []
    if loaded_at is None:
        loaded_at = dt.datetime.now(dt.timezone.utc)
    stored = {"medal_feed": feed}
    model = MedalModel(feed, loaded_at)
    summaries = []
    stopped = None
    for layer, names in LAYERS:
        for wave in WAVES[layer]:
            stored.update(write_tables(model.tables(wave), root, threads))
            model = MedalModel.from_tables(stored)
            model.loaded_at = loaded_at
        if rule_list:
            layer_tables = set(names) | ({"source"} if layer == "bronze" else set())
            layer_rules = [r for r in rule_list if r["table_name"] in layer_tables]
            if layer_rules:
                layer_rules_df = rules.where(F.col("rule_id").isin([r["rule_id"] for r in layer_rules]))
                summary = C.check_summary(stored, layer_rules_df)
                path = write_table(summary, root, f"_checks_{layer}")
                summary = spark.read.parquet(path)
                summaries.append(summary)
                if stop_on_error and summary.where(F.col("status") == "fail").limit(1).count() > 0:
                    stopped = layer
                    break
    checks = None
    for s in summaries:
        checks = s if checks is None else checks.unionByName(s)
    return {"tables": stored, "checks": checks, "stopped_after": stopped}


def full_build(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild every table from the whole feed and run the declared checks, stopping on errors.

    Returns one row per built table: layer, name, rows and the error and warning
    failures of its checks; tables of layers that were not built are absent.
    """
    root = target or new_work_dir(spark, "build")
    result = build_tables(spark, read_feed(spark, data_dir), root, _rules(spark, data_dir), stop_on_error=True)
    rows = []
    layer_of = {name: layer for layer, names in LAYERS for name in names}
    for name, df in result["tables"].items():
        if name == "medal_feed":
            continue
        rows.append(
            df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(layer_of[name]).alias("layer"), F.lit(name).alias("table_name"), "row_count"
            )
        )
    report = rows[0]
    for r in rows[1:]:
        report = report.unionByName(r)
    checks = result["checks"]
    if checks is None:
        return report.select("*", F.lit(0).cast("bigint").alias("errors"), F.lit(0).cast("bigint").alias("warnings"))
    per_table = checks.groupBy(F.col("table_name").alias("_t")).agg(
        F.count_if(F.col("status") == "fail").cast("bigint").alias("errors"),
        F.count_if(F.col("status") == "warn").cast("bigint").alias("warnings"),
    )
    out = report.join(per_table, report["table_name"] == per_table["_t"], "left")
    return out.select(
        "layer", "table_name", "row_count",
        F.coalesce("errors", F.lit(0)).alias("errors"), F.coalesce("warnings", F.lit(0)).alias("warnings"),
    )


def _rules(spark, data_dir):
    return read_input(spark, data_dir, "check_rules")


def check_suite(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build every table, then run every declared check; warnings and errors never stop it."""
    root = target or new_work_dir(spark, "checks")
    result = build_tables(spark, read_feed(spark, data_dir), root)
    summary = C.check_summary(result["tables"], _rules(spark, data_dir))
    return spark.read.parquet(write_table(summary, root, "check_summary"))


def bi_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Import the five gold tables into the report model with the age band and both birth calendars.

    Writes ``report_model/{table}`` for the gold tables (the fact with ``edad`` and
    ``banda_edad``), ``calendar_fact`` and ``calendar_athlete``; returns the
    imported fact.
    """
    root = target or new_work_dir(spark, "report-model")
    result = build_tables(spark, read_feed(spark, data_dir), root)
    tables = result["tables"]
    model_root = f"{root}/report_model"
    fact = tables["fact_medalla"]
    fact = fact.select("*", age_at("fecha_nacimiento").alias("edad")).withColumn("banda_edad", age_band("edad"))
    for name in ["dim_pais", "dim_atleta", "dim_evento", "dim_nuts"]:
        write_table(tables[name], model_root, name)
    write_table(calendar(tables["fact_medalla"], "fecha_nacimiento"), model_root, "calendar_fact")
    write_table(calendar(tables["dim_atleta"], "fecha_nacimiento"), model_root, "calendar_athlete")
    return spark.read.parquet(write_table(fact, model_root, "fact_medalla"))


def daily_stage_load(spark: SparkSession, data_dir: str, day=None, target: str | None = None, loaded_at=None) -> DataFrame:
    """Load staged days into bronze and quarantine, replacing only those days' partitions.

    With ``day``, only that day is loaded; without, every staged day is loaded in
    one job. Accepted rows go to ``bronze_medalists_raw/stage_day=D`` and rejected
    rows, with reasons, to ``bronze_medalists_rejected/stage_day=D``. Partitions are
    replaced atomically at job commit, so a rerun after a stop leaves exactly one
    copy of the day's rows. A day sent again without accepted or without rejected
    rows leaves none of its old ones. Returns the bronze rows of the loaded days.
    """
    root = target or new_work_dir(spark, "stage")
    feed = read_feed(spark, data_dir)
    if day is not None:
        feed = feed.where(F.col("stage_day") == F.lit(day).cast("date"))
    load_days(feed, root, staged_days(feed) if day is None else [day], loaded_at)
    out = read_bronze(spark, root)
    if day is not None:
        out = out.where(F.col("stage_day") == F.lit(day).cast("date"))
    return out


MEDAL_TABLE_PAYLOAD = ["wikidata_id_atleta", "wikidata_id_evento", "wikidata_id_delegacion", "wikidata_id_pais", "tipo"]


def day_medals(feed: DataFrame) -> DataFrame:
    """Keyed medal rows of staged feed rows (accepted, with athlete and event ids)."""
    rows = accept(feed).select(
        clean("medalist_wikidata_id").alias("wikidata_id_atleta"),
        clean("event_wikidata_id").alias("wikidata_id_evento"),
        clean("delegation_wikidata_id").alias("wikidata_id_delegacion"),
        F.coalesce(clean("country_medal_wikidata_id"), F.lit(UNKNOWN_KEY)).alias("wikidata_id_pais"),
        F.col("medal").alias("tipo"),
        "stage_day",
        "extracted_at",
    ).where(F.col("wikidata_id_atleta").isNotNull() & F.col("wikidata_id_evento").isNotNull())
    return rows.withColumn("id_medalla", surrogate_key("wikidata_id_atleta", "wikidata_id_evento"))


def incremental_medal_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None, day=None, compact_every: int = 8
) -> DataFrame:
    """Merge staged days into a medal table keyed by ``id_medalla``; later deliveries replace earlier ones.

    A key's row is replaced by a row of a later staged day, or of the same day
    with a later extraction time. With ``day``, only that day is merged; without,
    every staged day is merged, each into its own delta partition, in one job.
    Rerunning a merged day replaces what the day held before, also by nothing. After a
    backfill, or once ``compact_every`` merged days are pending, the deltas are
    folded into a snapshot; the table read is the snapshot plus newer deltas.
    """
    root = target or new_work_dir(spark, "medal-upsert")
    table = KeyedDayTable(spark, f"{root}/medal_table", "id_medalla", ["stage_day", "extracted_at"], MEDAL_TABLE_PAYLOAD)
    feed = read_feed(spark, data_dir)
    if day is not None:
        feed = feed.where(F.col("stage_day") == F.lit(day).cast("date"))
    table.merge(day_medals(feed), staged_days(feed) if day is None else [day])
    if day is None or table.pending_days() >= compact_every:
        table.compact()
    columns = ["id_medalla", *MEDAL_TABLE_PAYLOAD, "stage_day", "extracted_at"]
    current = table.read()
    if current is None:
        return spark.createDataFrame([], day_medals(feed).select(*columns).schema)
    return current.select(*columns)
